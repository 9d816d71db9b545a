"""Small NumPy routines that several operators use inside their tasks."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers one-to-one. The constants are those of the SplitMix64 generator."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins if runs of these lengths lie end to end."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, end to end."""
    return np.repeat(starts - run_offsets(lengths), lengths) + np.arange(lengths.sum())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probability for given log-odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
