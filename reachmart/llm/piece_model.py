"""A SentencePiece vocabulary and the transition scores between consecutive pieces.

In a unigram model, a piece's score is its log probability. In a BPE model, a sequence of pieces is the
encoding of its text if and only if each adjacent pair, encoded on its own, yields the same pair (Berglund and
van der Merwe, 2023). A piece therefore scores zero after a compatible piece and negative infinity otherwise,
and for both model types the highest-scoring path through a text's pieces is its encoding.
"""

import math
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from reachmart.llm.arrays import lengths_to_offsets
from reachmart.llm.suffix_array import add_separators
from reachmart.llm.words import code_points

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
NO_PIECE = -1


@dataclass(frozen=True)
class _MergeTrace:
    """The BPE merges that build each piece from its characters, as consecutive states starting at ``first_state``.

    Each state stores its ``leftmost`` and ``rightmost`` part and the score of the next merge, which is
    negative infinity once the piece is fully merged. ``pairs`` lists all pairs of pieces that can be merged.
    """

    first_state: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_score: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in BPE order and check that no cross-boundary merge takes priority."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(pending):
            pair_indices = self._index.get_indexer(
                self.rightmost[left] << 32 | self.leftmost[right]
            )
            boundary_score = np.where(
                pair_indices < 0, -np.inf, self.pair_scores[pair_indices]
            )
            left_score = self.next_score[left]
            right_score = self.next_score[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_first = left_score >= right_score
            pending = pending[is_active]
            left = (left + left_first)[is_active]
            right = (right + ~left_first)[is_active]
        return is_compatible

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary arrays indexed by piece ID. ``spellings`` holds the matchable pieces as code points + 1, with separators."""

    spellings: np.ndarray
    spelling_offsets: np.ndarray
    scores: np.ndarray
    merges: _MergeTrace | None
    surfaces: pa.BinaryArray
    opens_with_mark: np.ndarray
    byte_ids: np.ndarray | None
    unknown_id: int
    adds_prefix: bool
    trims_spaces: bool

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.spelling_offsets) - 1

    def gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's transition score after ``previous``, which is ``NO_PIECE`` at the start of a path."""
        if self.merges is None:
            return self.scores[pieces]
        transition_scores = np.zeros(len(pieces))
        non_initial = np.flatnonzero(previous != NO_PIECE)
        pair_ids, pairs = pd.factorize(
            previous[non_initial].astype(np.int64) << 32 | pieces[non_initial]
        )
        transition_scores[
            non_initial[
                ~self.merges.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[pair_ids]
            ]
        ] = -np.inf
        return transition_scores


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a BPE or unigram ``.model`` file. The file only needs to be available on the driver.

    Raises ``ValueError`` if this encoder cannot reproduce the model's output, e.g. if it has normalization rules.
    """
    model = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    texts = [
        entry.piece.replace(SPACE_MARK, " ") if entry.type == piece_types.NORMAL else ""
        for entry in model.pieces
    ]
    unsupported = {
        "a type other than BPE or unigram": trainer.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "normalization rules": bool(normalizer.precompiled_charsmap)
        or not normalizer.escape_whitespaces,
        "user-defined or unused pieces": any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ),
        "pieces that span words": trainer.treat_whitespace_as_suffix
        or any(re.search("[^ ] ", text) for text in texts),
        "characters that are no piece of their own": not set("".join(texts))
        <= set(texts),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Can't encode with {path}, which has {' and '.join(reasons)}")

    scores = [entry.score for entry in model.pieces]
    surfaces = [text.encode() for text in texts]
    byte_ids = {}
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.BYTE:
            surfaces[piece_id] = bytes.fromhex(entry.piece[3:5])
            byte_ids[surfaces[piece_id][0]] = piece_id
    unknown_id = next(
        piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == piece_types.UNKNOWN
    )
    surfaces[unknown_id] = trainer.unk_surface.encode()
    starts_with_space = np.array([text.startswith(" ") for text in texts])
    merges = None
    if trainer.model_type == TrainerSpec.BPE:
        texts, merges = _trace_merges(texts, scores)

    codepoints, lengths = code_points(pa.array(texts))
    return PieceModel(
        *add_separators(codepoints + 1, lengths),
        np.array(scores),
        merges,
        pa.array(surfaces, pa.binary()),
        starts_with_space,
        (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if trainer.byte_fallback
            else None
        ),
        unknown_id,
        normalizer.add_dummy_prefix,
        normalizer.remove_extra_whitespaces,
    )


def _trace_merges(
    texts: list[str], scores: list[float]
) -> tuple[list[str], _MergeTrace]:
    """Run BPE on every piece and record its merges. Pieces that BPE can never produce are returned as empty strings."""
    piece_ids = {text: piece_id for piece_id, text in enumerate(texts) if text}
    piece_scores = {text: scores[piece_id] for text, piece_id in piece_ids.items()}
    reachable = []
    states = []
    state_counts = []
    pair_scores = {NO_PIECE: -math.inf}
    for text in texts:
        parts, first_state = list(text), len(states)
        while parts:
            merge_scores = [
                piece_scores.get(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_score = max(merge_scores, default=-math.inf)
            states.append((piece_ids[parts[0]], piece_ids[parts[-1]], best_score))
            if best_score == -math.inf:
                break
            merge_index = merge_scores.index(best_score)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        reachable.append(text if len(parts) == 1 else "")
        state_counts.append(len(states) - first_state)
        for split in range(1, len(text)):
            if text[:split] in piece_ids and text[split:] in piece_ids:
                pair_scores[piece_ids[text[:split]] << 32 | piece_ids[text[split:]]] = (
                    piece_scores[text]
                )
    columns = *zip(*states), list(pair_scores), list(pair_scores.values())
    return reachable, _MergeTrace(
        lengths_to_offsets(state_counts)[:-1], *map(np.array, columns)
    )
