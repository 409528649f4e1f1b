"""Strict parsing of the ``properties`` JSON string using only built-in Spark expressions.

Input is valid only if it is exactly one well-formed JSON object. Everything else parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object; false for null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel, which is the second element only if the text is one complete value.
    The variant parser is the fastest but rejects duplicate keys, so input it rejects goes to a fallback check.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    fast_check = (
        F.try_variant_get(F.try_parse_json(wrapped_json), "$[1]", "string") == sentinel
    )
    is_strict = F.from_json(text, "unparsed string", _STRICT_JSON_OPTIONS)[
        "unparsed"
    ].isNull()
    fallback_check = (F.get_json_object(wrapped_json, "$[1]") == sentinel) & is_strict
    return F.when(
        text.rlike(r"^\s*\{"), F.coalesce(fast_check, fallback_check, F.lit(False))
    ).otherwise(False)


def json_members(text: Column, *names: str) -> Column:
    """Parse the named top-level members into a struct of variants, preserving their JSON types."""
    return F.from_json(
        F.when(is_json_object(text), text),
        ", ".join(f"`{name}` variant" for name in names),
    )


def json_number(member: Column, number_type: str) -> Column:
    """Cast a variant to ``number_type``; null if it overflows or is not a JSON number (e.g. a quoted number)."""
    is_number = F.schema_of_variant(member).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(member, "$", number_type))


def parse_tagged_members(text: Column) -> Column:
    """Parse all top-level members into a map, to be decoded with ``member_name`` and ``member_type``.

    Parsing members as strings drops the quotes that distinguish ``"5"`` from ``5``, so every JSON string
    is first tagged with an ``s`` prefix. A value's first character then identifies its type.
    """
    tagged_json = F.regexp_replace(
        F.when(is_json_object(text), text), _JSON_STRING_PATTERN, '"s$1"'
    )
    return F.from_json(tagged_json, "map<string, string>")


def member_name(marked_name: Column) -> Column:
    """Strip the tag prefix from a key returned by ``parse_tagged_members``."""
    return F.substr(marked_name, F.lit(2))


def member_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value from ``parse_tagged_members``."""
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
