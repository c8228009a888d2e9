"""Find, format and redact text spans with Spark expressions.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are zero-based code point indices,
and ``end`` is exclusive. All operations run in roughly linear time, regardless of the span count.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40

_UTF32_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str, prefilters: Sequence[str] = ()) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match ``""``.

    Each match has ``start``, ``end``, ``value`` and a short context ``before`` and ``after`` it.
    Spark does not report match offsets, so they are computed from the cumulative lengths of matches
    and gaps. If ``prefilters`` are given, texts containing none of those substrings are skipped.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            let(segment_lengths, lambda lengths: prefix_scan(lengths, operator.add)),
            build_match,
        )

    match_spans = let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: spans_if(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        ),
    )
    return (
        spans_if(reduce(operator.or_, map(text.contains, prefilters)), match_spans)
        if prefilters
        else match_spans
    )


def spans_if(condition: Column, spans: Column) -> Column:
    """Evaluate ``spans`` only if the cheaper ``condition`` holds; else return an empty array."""
    return F.when(condition, spans).otherwise(F.array())


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by kind in the order of ``kinds``, then by end."""

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(span["start"], rank, span["end"], span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``<KIND>`` placeholder.

    ``spans`` must be sorted. Overlapping spans share the first span's placeholder.
    """

    def rebuild_text(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_units = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_MARK), code_units), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def redact(sorted_spans: Column) -> Column:
        # Fixed-width UTF-32 allows direct indexing; slicing a string scans from the beginning.
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: rebuild_text(sorted_spans, max_ends, utf32),
            ),
        )

    return let(
        spans,
        lambda sorted_spans: F.when(
            F.size(sorted_spans) > 0, redact(sorted_spans)
        ).otherwise(text),
    )
