"""A small character-level CNN that classifies a string using its surrounding context."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import run_offsets, sigmoid

# Number of characters per input window for the left context, the value and the right context.
BEFORE, WINDOW, AFTER = 24, 32, 8

_EMBEDDING = 12
_KERNEL = 4
_FILTERS = 40
_HIDDEN = 32
_BATCH_SIZE = 64

# Offset added to a character's ASCII code when it is part of the value rather than the context.
_IN_VALUE_FLAG = 128


class Snippet(NamedTuple):
    before: str
    value: str
    after: str


def _windows(snippet: Snippet) -> list[tuple[str, int]]:
    """Split the value into chunks and return a ``(padded chunk with context, chunk length)`` pair for each."""
    before = snippet.before[-BEFORE:].rjust(BEFORE)
    value = snippet.value
    after = snippet.after[:AFTER]
    last_start = max(len(value) - WINDOW, 0)
    chunks = [
        value[start : start + WINDOW]
        for start in [*range(0, last_start, WINDOW), last_start]
    ]
    return [
        (before + (chunk + after).ljust(WINDOW + AFTER), len(chunk)) for chunk in chunks
    ]


def _encode(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character codes of all windows and the window count per snippet."""
    windows = [_windows(snippet) for snippet in snippets]
    texts, lengths = zip(
        *(window for snippet_windows in windows for window in snippet_windows)
    )
    codes = (
        np.frombuffer("".join(texts).encode("ascii", "replace"), np.uint8)
        .reshape(len(texts), -1)
        .copy()
    )
    codes[:, BEFORE : BEFORE + WINDOW][
        np.arange(WINDOW) < np.array(lengths)[:, None]
    ] += _IN_VALUE_FLAG
    return codes, np.array([len(snippet_windows) for snippet_windows in windows])


@dataclass(frozen=True)
class CharacterNetwork:
    """A CNN with embedding, convolution, pooling (global max and mean over the value) and two dense layers."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, snippets: Sequence[Snippet], labels: np.ndarray, steps: int = 1000
    ) -> "CharacterNetwork":
        """Minimize the logistic loss with Adam."""
        rng = np.random.default_rng(0)
        network = cls(_initial_weights(rng))
        codes, window_counts = _encode(snippets)
        offsets = run_offsets(window_counts)
        first_moments, second_moments = (
            {name: np.zeros_like(w) for name, w in network.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            learning_rate = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            windows = codes[offsets[batch] + rng.integers(window_counts[batch])]
            for name, gradient in network.gradients(windows, labels[batch]).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                network.weights[name] -= (
                    learning_rate
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )
        return network

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the log-odds for each snippet, averaged over all of its windows."""
        codes, window_counts = _encode(snippets)
        scores = [
            self.forward(codes[start : start + 512])["logits"]
            for start in range(0, len(codes), 512)
        ]
        return (
            np.add.reduceat(np.concatenate(scores), run_offsets(window_counts))
            / window_counts
        )

    def forward(self, codes: np.ndarray) -> dict[str, np.ndarray]:
        """Run a forward pass on a batch of windows and return each layer's output."""
        weights = self.weights
        num_positions = codes.shape[1] - _KERNEL + 1
        embedded = weights["embedding"][codes]
        patches = np.concatenate(
            [embedded[:, shift : shift + num_positions] for shift in range(_KERNEL)],
            axis=2,
        )
        feature_maps = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        )
        value_mask = (codes[:, None, 1 : num_positions + 1] >= _IN_VALUE_FLAG).astype(
            feature_maps.dtype
        )
        pool_weights = value_mask / np.maximum(value_mask.sum(axis=2, keepdims=True), 1)
        pooled = np.concatenate(
            [feature_maps.max(axis=1), (pool_weights @ feature_maps)[:, 0]], axis=1
        )
        hidden = np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0)
        logits = hidden @ weights["output"] + weights["output_bias"]
        return dict(
            patches=patches,
            maps=feature_maps,
            shares=pool_weights,
            pooled=pooled,
            hidden=hidden,
            logits=logits,
        )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the mean loss and return its gradient with respect to each weight."""
        weights = self.weights
        activations = self.forward(codes)
        feature_maps = activations["maps"]
        grad_logits = (sigmoid(activations["logits"]) - labels) / len(codes)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (
            activations["hidden"] > 0
        )
        grad_max_pool, grad_mean_pool = np.split(
            grad_hidden @ weights["dense"].T, 2, axis=1
        )
        grad_maps = activations["shares"].swapaxes(1, 2) * grad_mean_pool[:, None]
        grad_maps[
            np.arange(len(codes))[:, None],
            feature_maps.argmax(axis=1),
            np.arange(_FILTERS),
        ] += grad_max_pool
        grad_maps *= feature_maps > 0
        grad_chars = np.zeros((*codes.shape, _EMBEDDING), feature_maps.dtype)
        for shift, grad_slice in enumerate(
            np.split(grad_maps @ weights["filters"].T, _KERNEL, axis=2)
        ):
            grad_chars[:, shift : shift + feature_maps.shape[1]] += grad_slice
        grad_embedding = [
            np.bincount(codes.ravel(), grad, 2 * _IN_VALUE_FLAG)
            for grad in grad_chars.reshape(-1, _EMBEDDING).T
        ]
        return {
            "embedding": np.transpose(grad_embedding),
            "filters": (activations["patches"].swapaxes(1, 2) @ grad_maps).sum(axis=0),
            "filter_bias": grad_maps.sum(axis=(0, 1)),
            "dense": activations["pooled"].T @ grad_hidden,
            "dense_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ activations["hidden"],
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _initial_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Return He-initialized weights.

    Embeddings are seeded with character-class features so that rare characters need few training examples.
    """
    embedding = rng.normal(0, 0.3, (2 * _IN_VALUE_FLAG, _EMBEDDING))
    for code, row in enumerate(embedding):
        character = chr(code % _IN_VALUE_FLAG)
        row[:5] = (
            code >= _IN_VALUE_FLAG,
            character.isdigit(),
            character.isupper(),
            character.islower(),
            character in "aeiou",
        )
    shapes = {
        "filters": (_KERNEL * _EMBEDDING, _FILTERS),
        "dense": (2 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN,),
    }
    weights = {
        name: rng.normal(0, (2 / shape[0]) ** 0.5, shape)
        for name, shape in shapes.items()
    }
    weights |= {
        "filter_bias": np.zeros(_FILTERS),
        "dense_bias": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {
        name: values.astype(np.float32)
        for name, values in (weights | {"embedding": embedding}).items()
    }
