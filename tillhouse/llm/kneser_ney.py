"""Character 4-gram models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

Each n-gram is packed into 64 bits, 16 per symbol, with the last symbol in the lowest bits. A right
shift gives its context, and a bitmask gives its lower-order suffix.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import run_offsets, splitmix64

ORDER = 4

_SYMBOL_BITS = 16
_SPACE = ord(" ")


def _encode_symbol(character: str) -> int:
    """Encode a character as a 16-bit symbol, lowercasing letters and marks and mapping the rest to a space.

    Code points beyond 16 bits are mapped into the surrogate range, which valid text never uses.
    """
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point < 1 << _SYMBOL_BITS else 0xD800 + code_point % 0x800


def _gram_suffix(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * n_symbols) - 1)


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the n-grams ending at each symbol, and the n-gram count per text.

    Each text is normalized to words followed by a single space. Texts without letters have no n-grams.
    """
    padded_texts = [
        text + " " if any(map(str.isalpha, text)) else " " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, np.uint16)
    symbol_lookup[unique_code_points] = [
        _encode_symbol(chr(code_point)) for code_point in unique_code_points
    ]
    symbols = symbol_lookup[code_points]

    in_word = symbols != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    lengths = np.add.reduceat(
        keep_mask,
        run_offsets(np.array([len(text) for text in padded_texts])),
        dtype=np.int64,
    )
    stream = np.concatenate([np.full(ORDER - 1, _SPACE, np.uint16), symbols[keep_mask]])
    ngrams = np.zeros(lengths.sum(), np.uint64)
    for offset in range(ORDER):
        ngrams <<= _SYMBOL_BITS
        ngrams |= stream[offset : offset + len(ngrams)]

    # Truncate each text's first n-grams at the preceding space so context does not leak from the previous text.
    starts = run_offsets(lengths)[lengths > 0]
    for position in range(ORDER - 2):
        ngrams[starts + position] = _gram_suffix(
            ngrams[starts + position], position + 2
        )
    return ngrams, lengths


@dataclass(frozen=True)
class HashArray:
    """A read-only map from n-grams to floats, using 12 bytes per entry and binary search for lookups."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = splitmix64(ngrams)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's value (0 if missing) and a boolean mask of the n-grams found."""
        hashes = splitmix64(ngrams)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        found = self.hashes[indices] == hashes
        return np.where(found, self.values[indices], 0), found


@dataclass(frozen=True)
class CharacterModel:
    """N-gram probabilities (``costs``) and backoff weights (``escapes``) as ``-log2`` values, from order 1 up."""

    costs: tuple[HashArray, ...]
    escapes: tuple[HashArray, ...]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model from distinct highest-order n-grams and their counts. Lower orders use continuation counts."""
        counts_by_order = [(ngrams, counts)]
        for order in range(ORDER - 1, 0, -1):
            counts_by_order.append(
                np.unique(
                    _gram_suffix(counts_by_order[-1][0], order), return_counts=True
                )
            )

        model = cls((), ())
        for ngrams, counts in reversed(counts_by_order):
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
            )
            contexts, context_idx, n_successors = np.unique(
                ngrams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            backoff_weights = discount * n_successors / totals
            probabilities = (counts - discount) / totals[context_idx] + backoff_weights[
                context_idx
            ] * np.exp2(-model.bits(ngrams))
            model = cls(
                (*model.costs, HashArray.of(ngrams, -np.log2(probabilities))),
                (*model.escapes, HashArray.of(contexts, -np.log2(backoff_weights))),
            )
        return model

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``-log2`` of the probability of each n-gram's last symbol given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order in range(len(self.costs), 0, -1):
            suffixes = _gram_suffix(ngrams[pending], order)
            cost, found = self.costs[order - 1].get(suffixes)
            bits[pending] += cost
            pending = pending[~found]
            bits[pending] += self.escapes[order - 1].get(
                suffixes[~found] >> _SYMBOL_BITS
            )[0]
        bits[pending] += _SYMBOL_BITS
        return bits
