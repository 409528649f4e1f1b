"""Tests that encoding matches the SentencePiece library and decoding restores the text."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from reachmart.llm import tokenization
from reachmart.llm.piece_model import load_piece_model
from reachmart.llm.reports import default_piece_model_path
from reachmart.llm.tokenization import (
    decode_batch,
    decode_ids,
    encode_batch,
    encode_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    allocating_under,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_rows

FRAGMENTS = st.sampled_from(
    [" ", "  ", "▁", "\n", "a", "the", "ing", "=", "*", "-", "<s>", "<0x41>", "é", "1"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(default_piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_piece_model_path())


@pytest.fixture
def proto() -> ModelProto:
    return ModelProto.FromString(Path(default_piece_model_path()).read_bytes())


@pytest.fixture
def unigram_path(proto, tmp_path) -> str:
    rng = random.Random(2)
    non_byte_pieces = [piece for piece in proto.pieces if piece.type != piece.BYTE]
    unigram_proto = ModelProto(
        pieces=non_byte_pieces, trainer_spec=TrainerSpec(model_type=TrainerSpec.UNIGRAM)
    )
    for piece in unigram_proto.pieces:
        piece.score = -rng.randrange(2**12, 2**14) / 2**10
    (path := tmp_path / "unigram.model").write_bytes(unigram_proto.SerializeToString())
    return str(path)


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_random_texts_match_sentencepiece_and_round_trip(model, library, texts):
    ids = encode_batch(pa.array(texts), model)
    assert ids.to_pylist() == library.encode(texts)
    assert decode_batch(ids, model).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_single_concatenated_and_repeated_pieces_match_sentencepiece(model, library):
    pieces = list(map(library.id_to_piece, range(len(library))))
    rng = random.Random(1)
    repetitive_texts = [
        f"x{unit * count}y"
        for unit in (" ", "=", "-", "ab", "th")
        for count in (*range(40), 254, 255, 256, 700)
    ]
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=4)) for _ in range(10_000)),
        *repetitive_texts,
    ]
    assert encode_batch(pa.array(texts), model).to_pylist() == library.encode(texts)


def test_unigram_model_without_byte_fallback_matches_sentencepiece(unigram_path):
    texts = [
        "  spaced   out ",
        "",
        " ",
        "un\U000e0041\U000e0042known \n\n",
        "Maximum likelihood picks the pieces.",
    ]
    ids = encode_batch(pa.array(texts), load_piece_model(unigram_path))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=unigram_path).encode(
        texts
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_words_longer_than_window_match_sentencepiece(monkeypatch, unigram_path, kind):
    path = unigram_path if kind == "unigram" else default_piece_model_path()
    model = load_piece_model(path)
    library = SentencePieceProcessor(model_file=path)
    texts = [
        "-" * 331,
        prose(3, 20).replace(" ", ""),
        "internationalization" * 3,
        "un" + "\U000e0041" * 9 + "known",
    ]
    for window_size in (3, 16, 17, 300):
        monkeypatch.setattr(tokenization, "WINDOW_CHARACTERS", window_size)
        assert encode_batch(pa.array(texts), model).to_pylist() == library.encode(texts)


def test_windowing_limits_memory_for_long_repetitive_input(monkeypatch, model, library):
    monkeypatch.setattr(tokenization, "WINDOW_CHARACTERS", 1000)
    text = "-" * 20_000
    with allocating_under(250 * len(text)):
        ids = encode_batch(pa.array([text]), model)
    assert ids.to_pylist() == [library.encode(text)]


def test_rejects_model_with_pieces_spanning_words(proto, tmp_path):
    proto.pieces.add(piece="of▁the")
    (path := tmp_path / "phrases.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="span words"):
        load_piece_model(path)


def test_edge_case_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), "a▁mark"]
    encoded_df = encode_texts(
        with_clashing_columns(make_documents_df(spark, texts), "token_ids"), model
    )
    result_df = encoded_df.select(
        "doc_id", "token_ids", "n_tokens", "lossless", decode_ids("token_ids", model)
    )
    expected_ids = [library.encode(text or "") for text in texts]
    assert to_sorted_rows(result_df) == [
        (doc_id, ids, len(ids), texts[doc_id] != "a▁mark", library.decode(ids))
        for doc_id, ids in enumerate(expected_ids)
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    id_arrays = [
        None,
        [],
        [1, *hello_ids, 2],
        [library.piece_to_id("<0xFF>")],
        [None, -1, 10**6],
    ]
    decoded_df = make_df(
        spark, enumerate(id_arrays), "key long, ids array<int>"
    ).select("key", decode_ids("ids", model))
    assert [text for _, text in to_sorted_rows(decoded_df)] == [
        None,
        "",
        "hello",
        "�",
        " ⁇ " * 3,
    ]
