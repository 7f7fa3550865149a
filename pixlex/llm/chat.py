r"""Format conversations as training text with a loss mask, using only native Spark expressions.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged into one message,
delimited by ``<|im_sep|>`` so they can be parsed back. Text is escaped by inserting a backslash between ``<`` and ``|``,
in addition to any already there. This prevents marker injection and changes nothing else. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from pixlex.llm.spans import evaluate_once, cut, prefix_scan, span
from pixlex.llm.tables import text_or_empty

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
MAX_TURN_NUMBER = (1 << 63) - 1


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Return one row per ``conv_id`` with the ``formatted`` text and ``loss_spans`` covering the trained role's texts.

    Turns are ordered by ``turn`` (nulls last), with ties broken by ``role`` and ``text``. A null role or text is treated
    as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` are dropped. Other columns are
    ignored. Use ``format_parts`` if a conversation may be too long for a single column value.
    """
    parts = format_parts(turns, trained_role, turns_per_part)
    is_single_part = col("opens") & col("closes")
    sorted_parts = sort_array(
        collect_list(struct("part", "formatted", "loss_spans"))
    ).alias("parts")
    end_offsets = prefix_scan(transform("parts.formatted", lambda text: length(text)))

    def shift_spans(part: Column, end: Column) -> Column:
        return evaluate_once(
            end - length(part["formatted"]),
            lambda offset: transform(
                part["loss_spans"],
                lambda s: span(s["start"] + offset, s["end"] + offset),
            ),
        )

    text = array_join("parts.formatted", "")
    spans = flatten(zip_with("parts", end_offsets, shift_spans))
    multipart_chats = (
        parts.filter(~is_single_part)
        .groupBy("conv_id")
        .agg(sorted_parts)
        .select("conv_id", text, spans)
    )
    return (
        parts.filter(is_single_part)
        .select("conv_id", "formatted", "loss_spans")
        .union(multipart_chats)
    )


def format_parts(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Like ``format_chats``, but return one row per ``part`` of ``turns_per_part`` consecutive turn numbers.

    This distributes a very long conversation across tasks. Concatenating its parts in order gives its exact formatted
    text. ``opens`` and ``closes`` flag the first and last part, and ``role_before`` is the previous part's last role.
    """
    turn = coalesce(col("turn").cast("long"), lit(MAX_TURN_NUMBER)).alias("turn")
    valid_turns = turns.select(
        "conv_id", turn, text_or_empty("role"), text_or_empty()
    ).filter("conv_id IS NOT NULL")
    grouped = valid_turns.withColumn(
        "part", call_function("div", col("turn"), lit(turns_per_part))
    )
    grouped = grouped.groupBy("conv_id", "part")

    # A message can span part boundaries. This window processes only one row per part and excludes the text.
    part_window = Window.partitionBy("conv_id").orderBy("part")
    boundaries = grouped.agg(
        F.max(struct("turn", "role"))["role"].alias("last_role")
    ).select(
        "conv_id",
        "part",
        lag("last_role").over(part_window).alias("role_before"),
        lead("part").over(part_window).isNull().alias("closes"),
    )
    turns_by_part = grouped.agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )

    def build_segments(message: Column, index: Column) -> Column:
        """Pair each escaped text in a message with its marker prefix and training flag."""
        role = message["role"]
        prev_role = col("role_before")
        header = _header(role)
        opening = when((index == 0) & prev_role.isNull(), header).when(
            (index == 0) & (prev_role == role), SEPARATOR
        )
        opening = opening.otherwise(concat(lit(END), header))

        def build_segment(text: Column, text_index: Column) -> Column:
            prefix = when(text_index == 0, opening).otherwise(SEPARATOR)
            return struct(
                prefix.alias("lead"),
                escape(text).alias("text"),
                (role == trained_role).alias("trained"),
            )

        return transform(message["texts"], build_segment)

    rendered = transform("pieces", lambda seg: concat(seg["lead"], seg["text"]))
    ends = prefix_scan(
        transform("pieces", lambda seg: length(seg["lead"]) + length(seg["text"]))
    )
    spans = zip_with(
        "pieces",
        ends,
        lambda seg, end: when(seg["trained"], span(end - length(seg["text"]), end)),
    )
    parts = turns_by_part.join(boundaries.hint("shuffle_hash"), ["conv_id", "part"])
    return parts.withColumn(
        "pieces", flatten(transform(merge_turns(col("turns")), build_segments))
    ).select(
        "conv_id",
        "part",
        col("role_before").isNull().alias("opens"),
        "closes",
        "role_before",
        concat(array_join(rendered, ""), when(col("closes"), END).otherwise("")).alias(
            "formatted"
        ),
        array_compact(spans).alias("loss_spans"),
    )


def merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of an ordered array into messages with ``role`` and ``texts`` fields."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        preceding = F.slice(messages, 1, size(messages) - 1)
        extended_message = last.withField(
            "texts", array_append(last["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = when(
            last["role"] == turn["role"], array_append(preceding, extended_message)
        )
        return merged.otherwise(array_append(messages, new_message))

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its (``role``, ``text``) turns."""

    def parse_message(header_and_body: Column) -> Column:
        role = url_decode(substr(header_and_body[0], lit(len(START) + 1)))
        texts = split(header_and_body[1], re.escape(SEPARATOR))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = array_remove(split(formatted, re.escape(END)), "")
    return flatten(
        transform(
            messages,
            lambda message: evaluate_once(split(message, "\n", 2), parse_message),
        )
    )


def parse_part(formatted: Column, role_before: Column) -> Column:
    """Parse one ``format_parts`` row into turns. Later parts get a temporary empty ``role_before`` turn as a prefix."""
    turns = parse_turns(concat_ws("", _header(role_before), formatted))
    return F.filter(turns, lambda _, index: role_before.isNull() | (index > 0))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss spans."""
    return transform(cut(formatted, loss_spans), unescape)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _header(role: Column) -> Column:
    return concat(lit(START), url_encode(role), lit("\n"))
