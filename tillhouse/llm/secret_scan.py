"""Credential detection using regex rules for obvious cases and a character-level CNN for other candidates."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sigmoid
from tillhouse.llm.batches import with_computed_columns
from tillhouse.llm.char_cnn import AFTER, BEFORE, CharacterNetwork, Snippet
from tillhouse.llm.frames import lot, sample_at_most, text_or_empty
from tillhouse.llm.secret_examples import example_findings
from tillhouse.llm.spans import replace_spans

# Each rule is (pattern, capture group of the secret, minimum secret length). A span covers the whole match.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}

# Span kind for secrets detected by the model.
MODEL_KIND = "model"

MASK = "[SECRET]"

# Values at least this long are key-like; shorter ones are password-like. Each class has its own threshold.
_MIN_KEY_LENGTH = 16

# Candidates are long tokens with mixed case or both letters and digits, plus any value after a credential keyword.
_LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
_NON_PROSE_PATTERN = re.compile(
    "[a-z][A-Z]|[A-Za-z][^A-Za-z0-9]?[0-9]|[0-9][^A-Za-z0-9]?[A-Za-z]"
)
_NAMED_VALUES = (
    r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|[_-]key|apikey|auth)"
    r"""["']?\x20*(?:=>|[:=])\x20*["']?([^\s"']{6,})""",
    r"""Bearer\x20([^\s"']{8,})""",
    r"://[^\s:/@]+:([^\s/@]{4,})@",
)


@dataclass(frozen=True)
class SecretScanner:
    """A classifier with Platt scaling coefficients and separate thresholds for short and long values."""

    network: CharacterNetwork
    scaling: np.ndarray
    thresholds: np.ndarray

    def judge(self, snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibrated probability that each value is a secret, and whether it meets the threshold."""
        probs = sigmoid(np.polyval(self.scaling, self.network.logits(snippets)))
        return probs, probs >= self.thresholds[_length_classes(snippets)]


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``, ordered by start and then by kind, and ``redacted``, the text with those spans masked.

    Each span includes the model's ``probability``. Matches of :data:`RULES` are always reported;
    other candidates are reported if they meet their threshold and are not already covered by a span.

    Runs in one pass without a shuffle and never truncates texts or values. Null or empty text has
    no spans and is left unchanged. Duplicate rows get the same result, and empty input yields empty
    output. Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    schema = (
        "spans array<struct<start: int, end: int, kind: string, probability: double>>"
    )
    scanned = with_computed_columns(
        docs,
        text_or_empty(text_column),
        partial(_find_spans, scanner or default_scanner()),
        schema,
    )
    redacted = replace_spans(
        F.make_valid_utf8(text_column),
        F.col("spans"),
        lambda kind, span_text: F.lit(MASK),
    )
    return scanned.withColumn("redacted", redacted)


def train_scanner(
    findings: DataFrame, recall: float = 0.98, max_findings: int = 50_000
) -> SecretScanner:
    """Fit a scanner on a sample of at most ``max_findings`` rows of ``before``, ``value``, ``after``, ``is_secret``.

    A quarter of the sample is held out to calibrate the probabilities and choose the highest
    thresholds that achieve the target ``recall``. Rows with a null value or label are ignored.
    """
    text_cols = [text_or_empty(name).alias(name) for name in Snippet._fields]
    labelled = findings.dropna(subset=["value", "is_secret"]).select(
        *text_cols, "is_secret"
    )
    sample = sample_at_most(labelled, max_findings, lot(0, *Snippet._fields)).collect()
    return _fit([(Snippet(*row[:3]), bool(row.is_secret)) for row in sample], recall)


@cache
def default_scanner() -> SecretScanner:
    """Return a scanner trained on synthetic findings in common formats, targeting 98% recall."""
    return _fit(example_findings(16_000), recall=0.98)


def _length_classes(snippets: Sequence[Snippet]) -> np.ndarray:
    return np.array(
        [len(snippet.value) >= _MIN_KEY_LENGTH for snippet in snippets], int
    )


def _fit(findings: Sequence[tuple[Snippet, bool]], recall: float) -> SecretScanner:
    snippets = [snippet for snippet, _ in findings]
    labels = np.array([label for _, label in findings], bool)
    holdout_size = len(findings) // 4
    if len(set(labels[:holdout_size])) < 2:
        raise ValueError(
            "Too few findings: the held-out quarter needs both secrets and harmless values"
        )
    network = CharacterNetwork.fit(snippets[holdout_size:], labels[holdout_size:])

    snippets = snippets[:holdout_size]
    labels = labels[:holdout_size]
    logits = network.logits(snippets)
    scaling = _platt_scaling(logits, labels)
    probs = sigmoid(np.polyval(scaling, logits[labels]))
    classes = _length_classes(snippets)[labels]
    class_probs = [
        probs[classes == length_class] if length_class in classes else probs
        for length_class in (0, 1)
    ]
    return SecretScanner(
        network,
        scaling,
        np.array([np.quantile(p, 1 - recall, method="lower") for p in class_probs]),
    )


def _platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept by Newton's method, with L2 regularization to handle separable data."""
    design = np.vander(logits, 2)
    scaling = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ scaling)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        scaling -= np.linalg.solve(hessian, design.T @ (probs - labels) + scaling)
    return scaling


def _find_candidates(
    chunk: pa.Array, texts: list[str]
) -> Iterator[tuple[int, tuple[int, int], tuple[int, int], str]]:
    """Yield (row index, reported span, value span, kind) for each candidate."""

    def search(pattern: str) -> Iterator[tuple[int, re.Match]]:
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python can.
        for row in np.flatnonzero(pc.match_substring_regex(chunk, pattern)):
            yield from (
                (row, match) for match in re.finditer(pattern, texts[row], re.ASCII)
            )

    for kind, (pattern, group, min_length) in RULES.items():
        yield from (
            (row, m.span(), m.span(group), kind)
            for row, m in search(pattern)
            if len(m[group]) >= min_length
        )
    yield from (
        (row, m.span(), m.span(), MODEL_KIND)
        for row, m in search(_LONG_TOKEN_PATTERN)
        if _NON_PROSE_PATTERN.search(m[0])
    )
    for pattern in _NAMED_VALUES:
        yield from (
            (row, m.span(1), m.span(1), MODEL_KIND)
            for row, m in search(pattern)
            if MASK not in m[1]
        )


def _find_spans(scanner: SecretScanner, chunk: pa.Array) -> list[list]:
    texts = chunk.to_pylist()
    kinds = [*RULES, MODEL_KIND]
    spans = [[] for _ in texts]
    max_ends = [0] * len(texts)
    candidates = sorted(
        _find_candidates(chunk, texts),
        key=lambda c: (c[1][0], kinds.index(c[3]), -c[1][1]),
    )
    if candidates:
        snippets = [
            Snippet(
                texts[row][max(start - BEFORE, 0) : start],
                texts[row][start:end],
                texts[row][end : end + AFTER],
            )
            for row, _, (start, end), _ in candidates
        ]
        for (row, (start, end), _, kind), prob, is_secret in zip(
            candidates, *scanner.judge(snippets)
        ):
            if kind != MODEL_KIND or is_secret and end > max_ends[row]:
                spans[row].append((start, end, kind, prob))
                max_ends[row] = max(max_ends[row], end)
    return [spans]
