"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are concatenated and indexed in a suffix array. A binary search for each
vocabulary piece gives the range of its occurrences, each of which is a lattice edge between two text
positions. The edges are sorted by position and relaxed for all words at once, and the best path through a word
is its encoding. See ``piece_model`` for why this holds for BPE as well as for unigram models.
"""

from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.llm.arrays import (
    to_list_array,
    expand_ranges,
    lengths_to_offsets,
    slices_by_weight,
    is_run_start,
    segment_sum,
)
from reachmart.llm.frames import BATCH_BYTES, map_texts, with_struct_fields
from reachmart.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel
from reachmart.llm.suffix_array import SEPARATOR, SuffixArray, add_separators
from reachmart.llm.words import (
    SPACE,
    texts_to_bytes,
    code_points,
    bytes_to_texts,
    surround,
)

# A batch's distinct words are indexed this many characters at a time. Longer words span several windows.
WINDOW_CHARACTERS = 2**18
_EDGES_PER_BATCH = 2**16
_DECODE_BATCH_SIZE = 2**20

# Segments up to this length use vectorized relaxation; the rare longer ones are relaxed one edge at a time.
_MAX_VECTORIZED_LENGTH = 254
_EMPTY_PATH = -1


def encode_texts(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless``, replacing any existing columns with those names.

    The ids match SentencePiece's output, without BOS or EOS tokens. Null and empty texts have no tokens.
    ``lossless`` is true if decoding reproduces the text; it is false if the text contains the space marker
    U+2581, or anything that the model trims or can't represent. Texts are encoded whole, without a shuffle.
    Duplicate rows are preserved, and empty input produces empty output.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = encode_batch(texts, model)
        return [ids, ids.value_lengths(), pc.equal(decode_batch(ids, model), texts)]

    output_schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return with_struct_fields(
        documents, map_texts(text, encode, output_schema, BATCH_BYTES)
    )


def decode_ids(token_ids: str | Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control pieces are omitted, null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes decode to replacement characters.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return pc.if_else(ids.is_valid(), decode_batch(ids, model), None)

    return F.arrow_udf(decode, "string")(token_ids)


def encode_batch(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    texts = texts.cast(pa.string())
    if model.trims_spaces:
        texts = pc.utf8_rtrim(
            pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
            " " + SPACE_MARK,
        )
    if model.adds_prefix:
        texts = pc.if_else(pc.equal(texts, ""), "", surround(texts, " ", ""))
    data, offsets = texts_to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))

    # No piece contains a space after a non-space character, so each run of spaces starts a new word.
    is_space = np.frombuffer(data, np.uint8) == SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = bytes_to_texts(data, word_offsets).dictionary_encode()

    chunks = slices_by_weight(
        pc.binary_length(words.dictionary).to_numpy() + 1, WINDOW_CHARACTERS
    )
    encoded = [
        pa.array([], pa.list_(pa.int32())),
        *(_encode_words(words.dictionary[chunk], model) for chunk in chunks),
    ]
    ids_per_word = pa.concat_arrays(encoded).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(np.searchsorted(word_offsets, offsets)),
        ids_per_word.values,
    )


def decode_batch(ids: pa.ListArray, model: PieceModel) -> pa.StringArray:
    counts = ids.value_lengths().fill_null(0).to_numpy()
    decoded = [
        _decode(ids[chunk].flatten(), counts[chunk], model)
        for chunk in slices_by_weight(counts, _DECODE_BATCH_SIZE)
    ]
    return pa.concat_arrays([pa.array([], pa.string()), *decoded])


def _decode(values: pa.Array, counts: np.ndarray, model: PieceModel) -> pa.StringArray:
    ids = values.fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = texts_to_bytes(model.surfaces.take(ids))
    offsets = piece_offsets[lengths_to_offsets(counts)]
    starts, ends = offsets[:-1].copy(), offsets[1:]
    if model.adds_prefix or model.trims_spaces:
        non_empty = starts < ends
        starts[non_empty] += model.opens_with_mark[
            ids[np.searchsorted(piece_offsets, starts[non_empty], "right") - 1]
        ]
    texts = pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _encode_words(words: pa.StringArray, model: PieceModel) -> pa.ListArray:
    codepoints, lengths = code_points(words)
    symbols, offsets = add_separators(codepoints + 1, lengths)
    lattice = _Lattice(symbols, model)
    lattice.relax()
    pieces = lattice.best_pieces()

    # Uncovered characters use byte fallback if the model has it; otherwise each run becomes one unknown piece.
    unknown_positions = np.flatnonzero(~lattice.is_covered & (symbols != SEPARATOR))
    if model.byte_ids is None:
        unknown_positions = unknown_positions[
            is_run_start(unknown_positions - np.arange(len(unknown_positions)))
        ]
        fallback_counts = np.ones(len(unknown_positions), np.int64)
        fallback_ids = model.unknown_id
    else:
        unknown_codepoints = (symbols[unknown_positions] - 1).astype("<u4")
        fallback_counts = (
            np.searchsorted([0x80, 0x800, 0x10000], unknown_codepoints, "right") + 1
        )
        fallback_ids = model.byte_ids[
            np.frombuffer(
                unknown_codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
    counts = (pieces != NO_PIECE).astype(np.int64)
    counts[unknown_positions] = fallback_counts
    ids = np.repeat(pieces, counts)
    ids[ids == NO_PIECE] = fallback_ids
    return to_list_array(ids, segment_sum(counts, np.diff(offsets)))


class _Edges(NamedTuple):
    """Occurrences of ``pieces``, spanning positions ``starts`` through ``lasts`` inclusive."""

    starts: np.ndarray
    lasts: np.ndarray
    pieces: np.ndarray

    def pick(self, selector: np.ndarray) -> Self:
        return self._make(column[selector] for column in self)


class _Lattice:
    """Viterbi search for the best paths through the piece lattice of a text.

    Boundaries that no edge crosses split the text into segments whose paths are independent.
    A run of one repeated character has about a dozen edges per position, so only one window's edges are
    held in memory at a time.
    """

    def __init__(self, symbols: np.ndarray, model: PieceModel) -> None:
        self.symbols = symbols
        self.model = model
        size = len(symbols)
        self.is_covered = np.zeros(size, bool)

        # Score and last piece of the best path ending at each position. The extra slot holds the empty path.
        self.best = np.append(np.full(size, -np.inf), 0)
        self.last_piece = np.full(size + 1, NO_PIECE, np.int32)
        # Predecessor of each position: the index of the path that an edge starting there extends.
        self.before = np.arange(_EMPTY_PATH, size, dtype=np.int32)

    def relax(self) -> None:
        for window_start in range(0, len(self.symbols), WINDOW_CHARACTERS):
            window = slice(
                window_start, min(window_start + WINDOW_CHARACTERS, len(self.symbols))
            )
            self._relax_in_steps(window, self._match(window))

    def best_pieces(self) -> np.ndarray:
        """Backtrack the best paths and return the piece that ends at each position, or ``NO_PIECE``."""
        path_pieces = np.full(len(self.symbols), NO_PIECE, np.int32)
        last_positions = np.flatnonzero(
            (self.before[1:] == _EMPTY_PATH) & self.is_covered
        )
        while len(last_positions):
            path_pieces[last_positions] = pieces = self.last_piece[last_positions]
            last_positions = self.before[
                last_positions + 1 - self.model.lengths[pieces]
            ]
            last_positions = last_positions[last_positions != _EMPTY_PATH]
        return path_pieces

    def _match(self, window: slice) -> _Edges:
        """Mark the segment boundaries in a window and return the edges that end in it, shortest pieces first.

        The index extends past both ends by the maximum piece length, so it covers every edge overlapping the window.
        """
        model = self.model
        max_piece_length = int(self.model.lengths.max())
        offset = max(0, window.start - max_piece_length)
        text = np.pad(
            self.symbols[offset : window.stop + max_piece_length],
            (0, 1),
            constant_values=SEPARATOR,
        )
        index = SuffixArray(text, max_piece_length)
        longest_match = np.zeros(len(text), np.int32)
        starts = [np.zeros(0, np.int32)]
        pieces = [np.zeros(0, np.int32)]
        for length, matched_pieces, low, high in index.search(
            model.spellings, model.spelling_offsets[:-1]
        ):
            is_full_match = model.lengths[matched_pieces] == length
            starts.append(
                index.positions(low[is_full_match], high[is_full_match]).astype(
                    np.int32
                )
            )
            pieces.append(
                np.repeat(
                    matched_pieces[is_full_match].astype(np.int32),
                    (high - low)[is_full_match],
                )
            )
            longest_match[starts[-1]] = length

        positions = np.arange(len(text))
        local_window = slice(window.start - offset, window.stop - offset)
        is_segment_end = (
            np.maximum.accumulate(positions + longest_match) <= positions + 1
        )
        self.before[1:][window][is_segment_end[local_window]] = _EMPTY_PATH
        self.is_covered[window] = longest_match[local_window] > 0

        starts = np.concatenate(starts) + offset
        pieces = np.concatenate(pieces)
        last_positions = starts + (model.lengths - 1).astype(np.int32)[pieces]
        return _Edges(starts, last_positions, pieces).pick(
            (window.start <= last_positions) & (last_positions < window.stop)
        )

    def _relax_in_steps(self, window: slice, edges: _Edges) -> None:
        """Relax edges in order of their end position within their segment. Ties go to the longest piece."""
        positions = np.arange(window.stop - window.start)
        depths = positions - np.maximum.accumulate(
            positions * (self.before[window] == _EMPTY_PATH)
        )
        steps = np.minimum(depths, _MAX_VECTORIZED_LENGTH + 1).astype(np.uint8)[
            edges.lasts - window.start
        ]
        edge_order = np.argsort(steps, kind="stable")
        for step, edge_indices in enumerate(
            np.split(edge_order, np.cumsum(np.bincount(steps))[:-1])
        ):
            if step > _MAX_VECTORIZED_LENGTH:
                self._relax_one_by_one(
                    edges,
                    edge_indices[np.argsort(edges.lasts[edge_indices], kind="stable")],
                )
                continue
            starts, last_positions, pieces = edges.pick(edge_indices)
            predecessors = self.before[starts]
            scores = self.best[predecessors] + self.model.gains(
                self.last_piece[predecessors], pieces
            )
            np.maximum.at(self.best, last_positions, scores)
            is_best = scores == self.best[last_positions]
            self.last_piece[last_positions[is_best]] = pieces[is_best]

    def _relax_one_by_one(self, edges: _Edges, order: np.ndarray) -> None:
        gain = cache(
            lambda previous, piece: float(
                self.model.gains(np.array([previous]), np.array([piece]))[0]
            )
        )
        best_scores = memoryview(self.best)
        last_piece = memoryview(self.last_piece)
        for batch_start in range(0, len(order), _EDGES_PER_BATCH):
            starts, last_positions, pieces = edges.pick(
                order[batch_start : batch_start + _EDGES_PER_BATCH]
            )
            for predecessor, position, piece in zip(
                self.before[starts].tolist(), last_positions.tolist(), pieces.tolist()
            ):
                if (
                    score := best_scores[predecessor]
                    + gain(last_piece[predecessor], piece)
                ) >= best_scores[position]:
                    best_scores[position], last_piece[position] = score, piece
