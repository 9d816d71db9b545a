"""A SentencePiece vocabulary and a shared-prefix Viterbi search that segments words into pieces.

The word boundary marker is represented by a space throughout. In a unigram model the best path has the
highest sum of piece scores. BPE scores are merge ranks, so their sum is meaningless. For BPE, a transition
between two pieces is allowed if merging their characters yields exactly those two pieces; the only
path made of such transitions is the BPE segmentation of the whole word. In both models the state at a
position depends only on the prefix, so words with a common prefix share it.
"""

import math
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import run_offsets

WORD_MARK = "▁"

# SentencePiece scores an unknown character this far below its rarest piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Model data needed for encoding and decoding. ``surfaces`` holds the bytes that each id decodes to."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    marks_first_word: bool


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        self[key] = value = self._compute(key)
        return value


class _Piece:
    """A vocabulary piece, or an out-of-vocabulary character encoded with byte fallback."""

    __slots__ = (
        "length",
        "score",
        "ids_backwards",
        "may_follow",
        "_scores",
        "_merges",
        "_is_whole",
    )

    def __init__(self, text: str, vocabulary: Vocabulary, unknown_score: float) -> None:
        self.length = len(text)
        self.score = vocabulary.scores.get(text, unknown_score)
        self._scores = vocabulary.scores
        fallback_ids = [vocabulary.byte_ids[byte] for byte in reversed(text.encode())]
        self.ids_backwards = array(
            "i", [vocabulary.ids[text]] if text in vocabulary.ids else fallback_ids
        )
        self.may_follow = _MemoDict(self._stays_apart_from)

        # Record the piece's BPE merge history: each merge's score, and the first and last symbols before it.
        symbols, self._merges = list(text), []
        while True:
            pair_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-math.inf)
            self._merges.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                break
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        self._is_whole = len(symbols) == 1

    def _stays_apart_from(self, previous: "_Piece | None") -> bool:
        """Replay both pieces' merges, highest score then leftmost first, and check that no merge crosses the boundary."""
        left = right = 0
        while previous and self._is_whole:
            (left_score, _, last), (right_score, first, _) = (
                previous._merges[left],
                self._merges[right],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                break
            left, right = (
                (left + 1, right) if left_score >= right_score else (left, right + 1)
            )
        return self._is_whole


class PrefixViterbi:
    """Segments sorted words into pieces, caching pieces and state transitions across calls.

    A prefix's segmentation is stored in ``cuts`` as ``(last piece, backpointer, score)``. An automaton finds
    the pieces ending at each character; its state is the longest suffix that is a prefix of some piece.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._vocabulary = vocabulary
        self._beginnings = {
            piece[:length]
            for piece in vocabulary.ids
            for length in range(1, len(piece) + 1)
        }
        self._pieces = _MemoDict(lambda text: _Piece(text, vocabulary, unknown_score))
        self._states = _MemoDict(
            lambda suffix: _MemoDict(
                lambda character: self._advance(suffix + character)
            )
        )

    def encode(self, sorted_words: np.ndarray) -> pa.Array:
        """Return each word's token ids. Sorted order traverses the word trie depth-first, segmenting each node once."""
        extend = _bpe_segmentation if self._vocabulary.is_bpe else _best_segmentation
        states = [self._states[""]]
        cuts = [(None, None, 0.0)]
        reversed_ids = array("i")
        offsets = array("i", [0])
        for word, prefix_length in zip(
            sorted_words, _common_prefix_lengths(sorted_words).tolist()
        ):
            del states[prefix_length + 1 :], cuts[prefix_length + 1 :]
            state = states[-1]
            for character in word[prefix_length:]:
                state, endings = state[character]
                states.append(state)
                cuts.append(extend(cuts, endings))
            piece, backpointer, _ = cuts[-1]
            while piece:
                reversed_ids += piece.ids_backwards
                piece, backpointer, _ = backpointer
            offsets.append(len(reversed_ids))
        return pa.ListArray.from_arrays(
            len(reversed_ids) - np.flip(offsets), np.flip(reversed_ids)
        )[::-1]

    def _advance(self, text: str) -> tuple[_MemoDict, list[_Piece]]:
        """Return the next state and the pieces ending here, from the longest down to the last character alone."""
        suffixes = [
            text[start:]
            for start in range(len(text) - 1)
            if text[start:] in self._beginnings
        ]
        endings = [suffix for suffix in suffixes if suffix in self._vocabulary.ids]
        return self._states[[*suffixes, text[-1]][0]], [
            self._pieces[ending] for ending in [*endings, text[-1]]
        ]


def _best_segmentation(cuts: list[tuple], endings: list[_Piece]) -> tuple:
    piece = max(endings, key=lambda piece: cuts[-piece.length][2] + piece.score)
    return piece, cuts[-piece.length], cuts[-piece.length][2] + piece.score


def _bpe_segmentation(cuts: list[tuple], endings: list[_Piece]) -> tuple:
    for piece in endings:
        backpointer = cuts[-piece.length]
        if piece.may_follow[backpointer[0]]:
            return piece, backpointer, 0.0
    raise AssertionError("Merging gives every prefix exactly one cut")


def _common_prefix_lengths(words: np.ndarray) -> np.ndarray:
    """Return the length of each word's longest common prefix with the previous word."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64)
    offsets = run_offsets(lengths)
    prefix_lengths = np.zeros_like(lengths)
    matching = np.arange(1, len(words))
    depth = 0
    while len(
        matching := matching[
            np.minimum(lengths[matching], lengths[matching - 1]) > depth
        ]
    ):
        matching = matching[
            code_points[offsets[matching] + depth]
            == code_points[offsets[matching - 1] + depth]
        ]
        prefix_lengths[matching] = depth = depth + 1
    return prefix_lengths
