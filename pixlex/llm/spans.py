"""Column expressions for text spans. A span has a zero-based ``start`` and an exclusive ``end``, in code points.

All expressions run in near-linear time, even on long texts with many spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

# Java's decoder strips a leading byte order mark (BOM). Prepending this one preserves a BOM that starts a substring.
UTF32_MARK = b"\x00\x00\xfe\xff"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running sums of an array of non-negative numbers, or its running maxima with ``F.greatest``.

    Each step doubles the range that an element covers (Hillis and Steele, 1986). Appending to an array element by
    element would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return evaluate_once(
        values,
        lambda arr: aggregate(sequence(lit(0), _log2(size(arr))), arr, scan_step),
    )


def cut(text: Column, spans: Column) -> Column:
    """Extract the substring of ``text`` for each span. A fixed-width encoding avoids rescanning from the start."""

    def extract_substring(encoded: Column, s: Column) -> Column:
        span_bytes = substr(encoded, s["start"] * 4 + 1, (s["end"] - s["start"]) * 4)
        return decode(concat(lit(UTF32_MARK), span_bytes), "UTF-32")

    return evaluate_once(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda s: extract_substring(encoded, s)),
    )


def span(start: Column, end: Column, **fields: Column) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        *[value.alias(name) for name, value in fields.items()]
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of every leftmost, non-overlapping match.

    The pattern must not match the empty string.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            matches,
            ends,
            lambda value, end: span(end - length(value), end, value=value),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``replacement``, skipping spans fully covered by earlier ones."""

    def apply_replacements(sorted_spans: Column, max_ends: Column) -> Column:
        def get_prev_end(i: Column) -> Column:
            return coalesce(get(max_ends, i - 1), lit(0))

        starts = array_append(sorted_spans["start"], length(text))
        gaps = transform(
            starts,
            lambda start, i: span(get_prev_end(i), greatest(start, get_prev_end(i))),
        )
        replacements = transform(
            sorted_spans,
            lambda s, i: when(s["end"] > get_prev_end(i), s["replacement"]),
        )
        return array_join(
            zip_with(
                cut(text, gaps),
                replacements,
                lambda gap, repl: concat_ws("", gap, repl),
            ),
            "",
        )

    return evaluate_once(
        sort_array(spans),
        lambda sorted_spans: evaluate_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: apply_replacements(sorted_spans, max_ends),
        ),
    )


def _log2(count: Column) -> Column:
    return length(F.bin(count)) - 1
