"""Check digit and checksum validation for ruling out false-positive credentials and account numbers."""

import base64
import hashlib
import json
import string
import zlib

# The Base62, Bitcoin Base58 and Bech32 alphabets.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# The generator of the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = 0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces. A valid IBAN has remainder 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def has_crc32_suffix(token: str) -> bool:
    """Check whether ``prefix_<body><six characters>`` ends with the Base62-encoded CRC-32 of its body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    expanded_prefix = (
        [ord(char) >> 5 for char in prefix] + [0] + [ord(char) & 31 for char in prefix]
    )
    checksum = 1
    for value in expanded_prefix + [BECH32.index(char) for char in data]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (top_bits >> bit & 1)
    return checksum == 1


def has_jwt_header(token: str) -> bool:
    """Check whether the part before the first dot is a Base64URL-encoded JSON object with an ``alg`` key."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def _decode_base_n(text: str, alphabet: str) -> int:
    value = 0
    for char in text:
        value = value * len(alphabet) + alphabet.index(char)
    return value
