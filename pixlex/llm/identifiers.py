"""Pattern-based detection of personal identifiers (PII) using Spark expressions.

The patterns run in linear time and constant stack space on input of any length: their quantifiers avoid backtracking,
and a match is attempted only at the start of a run of its leading characters or at the end of the previous match.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    transform,
    when,
)

from pixlex.llm.spans import evaluate_once, find_match_spans, span

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# CARD and PHONE over-match when another number is adjacent. These length-bounded patterns cover that case.
UNBROKEN_CARD = r"(?<![0-9])[0-9]{16,19}(?![0-9])"
BOUNDED_PHONE = r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])"
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"


def find_identifiers(text: Column) -> Column:
    """Return all identifier spans sorted by start offset, each with its ``kind`` and normalized ``entity``.

    Each of the ``KINDS`` is matched independently, so spans may overlap. Matches that fail validation are dropped. A
    card or phone number inside a dropped match is recovered with the kind ``number``.
    """

    def find_spans(
        kind: str,
        pattern: str,
        is_valid: Callable[[Column], Column],
        normalize: Callable[[Column], Column],
    ) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, pattern), lambda m: is_valid(m["value"])
        )
        return transform(
            valid_matches,
            lambda m: span(
                m["start"], m["end"], kind=lit(kind), entity=normalize(m["value"])
            ),
        )

    def add_fallback_spans(primary_spans: Column) -> Column:
        fallback_spans = concat(
            find_spans("number", UNBROKEN_CARD, _is_card, _extract_digits),
            find_spans("number", BOUNDED_PHONE, _is_phone, _extract_digits),
        )
        sorted_spans = sort_array(concat(primary_spans, fallback_spans))
        return evaluate_once(
            sorted_spans,
            lambda spans: F.filter(
                spans,
                lambda current, idx: ~_duplicates_adjacent_span(spans, current, idx),
            ),
        )

    primary_spans = concat(
        find_spans("email", EMAIL, isnotnull, lower),
        find_spans("ip", IP, lambda value: value.rlike(OCTETS), lambda value: value),
        find_spans("card", CARD, _is_card, _extract_digits),
        find_spans("phone", PHONE, _is_phone, _extract_digits),
    )
    return when(
        text.rlike("[0-9@]"), evaluate_once(primary_spans, add_fallback_spans)
    ).otherwise(array())


def _duplicates_adjacent_span(spans: Column, current: Column, idx: Column) -> Column:
    """Check whether a ``number`` span duplicates a span of another kind. Duplicates are adjacent after sorting."""
    matches_neighbour = [
        get(spans, idx + offset)
        .dropFields("kind")
        .eqNullSafe(current.dropFields("kind"))
        for offset in (-1, 1)
    ]
    return (current["kind"] == "number") & (matches_neighbour[0] | matches_neighbour[1])


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_card(value: Column) -> Column:
    """Check for 16 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    weighted = transform(digits, lambda digit, idx: digit * (idx % 2 + 1))
    checksum = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)
