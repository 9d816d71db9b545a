"""Column expressions for finding, formatting and replacing text spans.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive),
and a ``kind``. The expressions run in near-linear time in the text length and the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, which Spark does not guarantee inside a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the aggregate of earlier blocks.
    """

    def fold(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0), lambda acc, x: combine(acc, x))

    def split_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(numbers), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(numbers, start + 1, _SCAN_BLOCK_SIZE)
        )

    def extend(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan(blocks: Column, totals: Column) -> Column:
        def scan_block(block: Column, index: Column) -> Column:
            return F.slice(
                F.aggregate(block, F.array(fold(F.slice(totals, 1, index))), extend),
                2,
                _SCAN_BLOCK_SIZE,
            )

        return F.flatten(F.transform(blocks, scan_block))

    return let(
        let(values, split_blocks),
        lambda blocks: let(
            F.transform(blocks, fold), lambda totals: scan(blocks, totals)
        ),
    )


def matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches. Matches must be non-empty."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(values, prefix_scan(lengths, operator.add), build_match)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(kind, span_text)``.

    Where spans overlap, the earlier one takes precedence, with ties going to the longer one. Fully
    covered spans are dropped. Text without spans, including null, is returned unchanged.
    """

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            start = F.greatest(span.start, prev_end)
            replaced = F.concat(
                slice_text(prev_end, start),
                replacement(span.kind, slice_text(start, span.end)),
            )
            return F.when(span.end > prev_end, replaced)

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    def replace(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            F.split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: rebuild_text(chars, sorted_spans, ends)
            ),
        )

    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span.start, (-span.end).alias("longest"), span.alias("span")
        ),
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(keyed)["span"], replace)
    ).otherwise(text)


def placeholder(kind: Column) -> Column:
    """Return the placeholder for a masked span, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
