"""Render a DataFrame of conversation turns as training text with a loss mask."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from review_ledger.llm.chat.template import ChatTemplate
from review_ledger.llm.common.tasks import map_slices
from review_ledger.operators.joins import SkewedKey
from review_ledger.sources.files import materialize, scratch_table


def format_conversations(
    turns: DataFrame, template: ChatTemplate, *, turns_per_segment: int = 1024
) -> DataFrame:
    """Render `conv_id, turn, role, text` as `conv_id, segment, is_split, text, loss_spans`.

    Each conversation normally produces one row. Conversations with more than `turns_per_segment`
    rows are split into segments and rendered in parallel; concatenating their texts in `segment`
    order gives the same result as rendering the whole conversation. `loss_spans` marks the
    generated parts of a row's text, as `start` and `end` offsets in code points.

    Rows are ordered by turn (nulls last), then by role and text; duplicates are kept. A null role
    or text is treated as an empty string, and rows with a null id form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    messages = turns.select(
        # Wrap the key in a struct so that joins on it are null-safe.
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            coalesce("role", lit("")).alias("role"),
            coalesce("text", lit("")).alias("text"),
        ).alias("message"),
    )
    turn_counts = messages.groupBy("conversation").count()
    oversized = materialize(
        turn_counts.filter(col("count") > turns_per_segment), "long-conversations"
    )
    if oversized.isEmpty():
        return _render_segments(
            _group_whole_conversations(messages), template, is_split=False
        )

    # Row ids distinguish duplicate rows; materializing keeps them stable across task retries.
    messages = materialize(
        messages.withColumn("number", monotonically_increasing_id()), "turns"
    )
    skewed_key = SkewedKey(messages, ["conversation"], spread_by=["number"])
    unsplit_df = _render_segments(
        _group_whole_conversations(skewed_key.join(messages, oversized, "anti")),
        template,
        is_split=False,
    )
    segments = _split_into_segments(
        skewed_key.join(messages, oversized, "semi"), turns_per_segment
    )
    return unsplit_df.union(_render_segments(segments, template, is_split=True))


def _group_whole_conversations(df: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    position_columns = {"segment": zero, "before": zero, "total": size("messages")}
    return _collect_messages(df, "conversation").withColumns(position_columns)


def _split_into_segments(df: DataFrame, segment_size: int) -> DataFrame:
    """Sort globally, then split each partition into segments of at most `segment_size` rows."""
    with scratch_table(df, "long-turns") as staged_df:
        sorted_df = staged_df.orderBy("conversation", "message", "number")
        numbered_df = sorted_df.withColumn("number", monotonically_increasing_id())
        segmented_df = numbered_df.withColumn(
            "run", col("number") - col("number") % segment_size
        )
        segmented_df = materialize(segmented_df.drop("number"), "segments")

    conversation_window = Window.partitionBy("conversation")
    cumulative_window = conversation_window.orderBy("run")
    segment_positions = (
        segmented_df.groupBy("conversation", "run")
        .count()
        .withColumn("segment", count("*").over(cumulative_window) - 1)
        .withColumn("before", F.sum("count").over(cumulative_window) - col("count"))
        .withColumn("total", F.sum("count").over(conversation_window))
    )
    return _collect_messages(segmented_df, "conversation", "run").join(
        segment_positions, ["conversation", "run"]
    )


def _collect_messages(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(sort_array(collect_list("message")).alias("messages"))


def _render_segments(
    segments: DataFrame, template: ChatTemplate, is_split: bool
) -> DataFrame:
    def render_slices(slices: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        for messages, *keys, offsets, totals in slices:
            rendered = (
                template.render(
                    [(turn["role"], turn["text"]) for turn in segment.as_py()],
                    *position,
                )
                for segment, *position in zip(
                    messages, offsets.to_pylist(), totals.to_pylist()
                )
            )
            yield *keys, *zip(*rendered)

    input_df = segments.select(
        "messages", "conversation.conv_id", "segment", "before", "total"
    )
    schema = (
        f"conv_id {input_df.schema['conv_id'].dataType.simpleString()}, segment bigint, "
        "text string, loss_spans array<struct<start: bigint, end: bigint>>"
    )
    # Add `is_split` as a literal so that filtering on it prunes the other branch of the union.
    return map_slices(input_df, render_slices, schema).select(
        "conv_id", "segment", lit(is_split).alias("is_split"), "text", "loss_spans"
    )
