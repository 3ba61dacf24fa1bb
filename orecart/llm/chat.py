"""Format conversations for training using only native Spark expressions.

Consecutive turns with the same role are merged into one message, separated by a marker::

    <turn>user<text>Hello.<next>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

Markers inside a role or text are escaped with a backslash after the ``<``, even if they already have backslashes
there. All other content is unchanged. This prevents text from injecting a turn and makes the format reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    isnotnull,
    lag,
    lead,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

OPEN = "<turn>"
TEXT = "<text>"
NEXT = "<next>"
CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|next|/turn)>)"

LOSS_ROLE = "assistant"
TURNS_PER_SEGMENT = 64


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def format_conversations(turns: DataFrame, loss_role: str = LOSS_ROLE) -> DataFrame:
    """Return ``conv_id``, formatted ``text`` and ``loss_spans`` for each conversation. See ``format_segments``."""
    segments = format_segments(turns, loss_role)

    def add_segment(acc: Column, segment: Column) -> Column:
        shifted = transform(
            segment["loss_spans"],
            lambda span: span.withField("start", span["start"] + acc["chars"]),
        )
        return _span_accumulator(
            acc["chars"] + F.length(segment["text"]), concat(acc["spans"], shifted)
        )

    spans = aggregate("segments", _empty_span_accumulator(), add_segment)[
        "spans"
    ].alias("loss_spans")
    conversations = segments.groupBy("conv_id").agg(
        _collect_sorted("segment", "text", "loss_spans").alias("segments")
    )
    return conversations.select(
        "conv_id", array_join("segments.text", "").alias("text"), spans
    )


def format_segments(turns: DataFrame, loss_role: str = LOSS_ROLE) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows in segments, so no task holds an entire long chat.

    Each ``segment`` covers a range of turn numbers; concatenating their ``text`` in order gives the conversation.
    ``loss_spans`` holds the zero-based ``start`` and ``length`` of each ``loss_role`` text, in code points within the
    segment. ``open_role`` is set if the segment continues a message, and ``whole`` if the conversation has no others.

    Each row is one turn, and turns are never truncated or deduplicated. Null turn numbers sort last, with ties broken
    by role and text. A null role or text is treated as empty, and rows with a null id form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    turns_df = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("chat"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ],
    ).withColumn("segment", expr(f"turn DIV {TURNS_PER_SEGMENT}"))
    grouped_df = turns_df.groupBy("chat", "segment").agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )
    segments = grouped_df.join(
        _find_segment_continuations(turns_df), ["chat", "segment"]
    ).withColumn("messages", _merged(col("turns")))
    parts = transform(
        "messages",
        lambda message, index: _render_message_parts(message, index, loss_role),
    )
    segments = segments.withColumn("strings", flatten(parts))

    def add_part(acc: Column, part: Column) -> Column:
        length = F.length(part["text"]).cast("bigint")
        updated_spans = array_append(
            acc["spans"], struct(acc["chars"].alias("start"), length.alias("length"))
        )
        return _span_accumulator(
            acc["chars"] + length,
            when(part["learned"], updated_spans).otherwise(acc["spans"]),
        )

    spans = aggregate("strings", _empty_span_accumulator(), add_part)["spans"].alias(
        "loss_spans"
    )
    text = array_join("strings.text", "").alias("text")
    return segments.select("chat.conv_id", "segment", text, spans, "open_role", "whole")


def _collect_sorted(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _find_segment_continuations(turns_df: DataFrame) -> DataFrame:
    """Find messages that continue across segment boundaries, without reading the text column."""
    turn_role = struct("turn", "role")
    window = Window.partitionBy("chat").orderBy("segment")
    first_role = F.min(turn_role)["role"].alias("first")
    last_role = F.max(turn_role)["role"].alias("last")
    boundaries = turns_df.groupBy("chat", "segment").agg(first_role, last_role)
    prev_role = lag("last").over(window)
    next_role = lead("first").over(window)
    return boundaries.select(
        "chat",
        "segment",
        when(prev_role == col("first"), col("first")).alias("open_role"),
        next_role.eqNullSafe(col("last")).alias("runs_on"),
        (prev_role.isNull() & next_role.isNull()).alias("whole"),
    )


def _merged(turns: Column) -> Column:
    def add_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        updated_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        merged = array_append(F.slice(messages, 1, size(messages) - 1), updated_message)
        appended = array_append(
            messages,
            struct(turn["role"].alias("role"), array(turn["text"]).alias("texts")),
        )
        return when(last_message["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_message_parts(
    message: Column, message_index: Column, loss_role: str
) -> Column:
    """Render a message as an array of markers and texts, each flagged for whether it contributes to the loss."""

    def make_part(text: Column, in_loss_mask: Column = lit(False)) -> Column:
        return struct(text.alias("text"), in_loss_mask.alias("learned"))

    def render_turn(text: Column, turn_index: Column) -> Column:
        is_continuation = (turn_index > 0) | (
            (message_index == 0) & isnotnull("open_role")
        )
        marker = when(is_continuation, NEXT).otherwise(
            concat(lit(OPEN), escape(message["role"]), lit(TEXT))
        )
        return array(
            make_part(marker), make_part(escape(text), message["role"] == loss_role)
        )

    end_marker = when(
        (message_index == size("messages") - 1) & col("runs_on"), ""
    ).otherwise(CLOSE)
    return array_append(
        flatten(transform(message["texts"], render_turn)), make_part(end_marker)
    )


def _span_accumulator(num_chars: Column, spans: Column) -> Column:
    return struct(num_chars.alias("chars"), spans.alias("spans"))


def _empty_span_accumulator() -> Column:
    return _span_accumulator(
        lit(0).cast("bigint"),
        array().cast("array<struct<start: bigint, length: bigint>>"),
    )


def parse_turns(text: Column, open_role: Column | None = None) -> Column:
    """Parse each turn's ``role`` and ``text`` from a formatted conversation, or a segment given its ``open_role``."""

    def parse_message(message: Column, index: Column) -> Column:
        fields = split(substring_index(message, CLOSE, 1), f"{TEXT}|{NEXT}")
        role = when(index > 0, unescape(substring_index(message, TEXT, 1))).otherwise(
            open_role
        )
        texts = F.filter(fields, lambda _, i: i > 0)
        return transform(
            texts,
            lambda field: struct(role.alias("role"), unescape(field).alias("text")),
        )

    return flatten(transform(split(text, OPEN), parse_message))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss mask, with no separator between spans."""
    return array_join(
        transform(
            loss_spans, lambda x: unescape(substring(text, x["start"] + 1, x["length"]))
        ),
        "",
    )


def audit_segments(segments: DataFrame) -> DataFrame:
    """Compute checksums of formatted segments for validation against the source data before training.

    For each conversation, return ``n_turns`` and ``turns_sha256`` of the parsed turns (each as role, newline, text,
    newline); ``loss_chars`` and ``loss_sha256`` of the loss text; and ``formatted_chars``. SHA-256 cannot be partially
    aggregated, so multi-segment conversations are regrouped. Single-segment conversations skip that shuffle.
    """
    parsed_turns = parse_turns(col("text"), col("open_role"))
    serialized_turns = transform(
        parsed_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed_df = segments.withColumn("turns", serialized_turns).select(
        "conv_id",
        "segment",
        "whole",
        size("turns").cast("bigint").alias("n_turns"),
        array_join("turns", "").alias("said"),
        extract_loss_text(col("text"), col("loss_spans")).alias("learned"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    text_aggs = [
        array_join(_collect_sorted("segment", name)[name], "").alias(name)
        for name in ("said", "learned")
    ]
    sum_aggs = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    merged_df = (
        parsed_df.filter("NOT whole").groupBy("conv_id").agg(*text_aggs, *sum_aggs)
    )
    return (
        parsed_df.filter("whole")
        .select(*merged_df.columns)
        .union(merged_df)
        .select(
            "conv_id",
            "n_turns",
            sha2("said", 256).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
