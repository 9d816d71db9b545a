"""Word shingle sets, with SuperMinHash signatures and exact Jaccard comparison."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import concat_ranges, run_offsets, splitmix64

_UNSET = np.uint64(np.iinfo(np.uint64).max)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts: a flat array of 64-bit hashes, sorted per text, and each set's size."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ``width``-word shingles from ASCII-lowercased texts. A text with fewer words is one shingle."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )
        counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
        )

        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        starts = run_offsets(counts + width)
        padded = np.zeros(counts.sum() + width * len(texts), np.uint64)
        padded[concat_ranges(starts, counts)] = vocab_hashes[words.indices.to_numpy()]
        windows = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            windows = splitmix64(windows ^ padded[offset : offset + len(windows)])

        counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        hashes = windows[concat_ranges(starts, counts)]
        text_ids = np.repeat(np.arange(len(texts)), counts)
        for text_hashes in np.split(hashes, run_offsets(counts)[1:]):
            text_hashes.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
        return cls(
            hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Identical shingle sets have the same digest."""
        return [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(self.hashes, run_offsets(self.sizes)[1:])
        ]

    def signatures(self, length: int) -> np.ndarray:
        """Compute a SuperMinHash signature per text (Ertl, 2017); the slot match rate estimates Jaccard similarity.

        Each shingle permutes the slots and proposes ``rank + fraction`` for the slot at each rank. It can
        therefore update only one slot per rank, which lowers the variance. All shingles advance one Fisher-Yates
        step at a time. A text stops early once all its slots are set, since later ranks cannot lower them.
        """
        signatures = np.full((len(self.sizes), length), _UNSET)
        permutations = np.tile(
            np.arange(length, dtype=np.min_scalar_type(length - 1)), len(self.hashes)
        )
        state = self.hashes
        text_ids = self.owners()
        offsets = np.arange(len(self.hashes)) * length
        unfinished = self.sizes > 0
        for rank in range(length):
            if not len(state):
                break
            state = splitmix64(state)
            swap_indices = (
                offsets
                + rank
                + ((state & 0xFFFFFFFF) * (length - rank) >> 32).astype(np.intp)
            )
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[offsets + rank]
            np.minimum.at(
                signatures.reshape(-1),
                text_ids * length + slots,
                state >> 32 | rank << 32,
            )
            unfinished[unfinished] = signatures[unfinished].max(axis=1) == _UNSET
            is_active = unfinished[text_ids]
            state = state[is_active]
            text_ids = text_ids[is_active]
            offsets = offsets[is_active]
        return signatures

    def groups(self, threshold: Fraction) -> np.ndarray:
        """Return the lowest index in each text's component, linking pairs with Jaccard similarity >= ``threshold``."""
        text_ids, shingles = self._deviations()
        diff_sizes = np.bincount(text_ids, minlength=len(self.sizes))
        posting_sizes = np.bincount(shingles)
        postings = text_ids[np.argsort(shingles)]
        posting_starts = run_offsets(posting_sizes)

        roots = np.arange(len(self.sizes))
        for text_id, diff in enumerate(
            np.split(shingles[np.argsort(text_ids)], run_offsets(diff_sizes)[1:])
        ):
            overlap = np.bincount(
                postings[concat_ranges(posting_starts[diff], posting_sizes[diff])],
                minlength=len(roots),
            )
            distance = diff_sizes + diff_sizes[text_id] - 2 * overlap
            total = self.sizes + self.sizes[text_id]
            is_similar = threshold.denominator * (
                total - distance
            ) >= threshold.numerator * (total + distance)
            matched_roots = np.unique(roots[is_similar & (total > 0)])
            if len(matched_roots) > 1:
                roots[np.isin(roots, matched_roots)] = matched_roots[0]
        return roots

    def _deviations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's symmetric difference from the majority shingle set, as (text indices, shingle ids).

        These diffs preserve the symmetric difference between any two texts and are small for near-duplicates.
        """
        _, shingles, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        majority = 2 * doc_freq > len(self.sizes)
        text_ids = self.owners()
        is_majority = majority[shingles]
        is_missing = np.ones((len(self.sizes), majority.sum()), bool)
        is_missing[
            text_ids[is_majority], (np.cumsum(majority) - 1)[shingles[is_majority]]
        ] = False
        rows, cols = np.nonzero(is_missing)
        return (
            np.r_[text_ids[~is_majority], rows],
            np.r_[shingles[~is_majority], np.flatnonzero(majority)[cols]],
        )
