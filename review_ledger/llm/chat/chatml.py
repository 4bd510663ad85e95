"""The ChatML template, and an audit that parses and checksums formatted conversations."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from review_ledger.llm.chat.escaping import ControlTokenEscaper, unescape_newlines
from review_ledger.llm.chat.template import ChatTemplate
from review_ledger.llm.common.tasks import map_slices

START, END = "<|im_start|>", "<|im_end|>"

TEMPLATE = r"""
{%- for message in messages -%}
    {{ start }}{{ one_line(message.role) }}{{ "\n" }}
    {%- if message.role == "assistant" -%}
        {% generation %}{{ message.text }}{{ end if learn_end else "" }}{% endgeneration %}
        {{- "" if learn_end else end }}
    {%- else -%}
        {{ message.text }}{{ end }}
    {%- endif -%}
    {{ "\n" }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ start + "assistant\n" }}{% endif -%}
"""

_ESCAPE = ControlTokenEscaper([START, END])
_TURN_PATTERN = re.compile(
    rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_ROWS_PER_BATCH = 4096


def chatml(
    *, add_generation_prompt: bool = False, learn_end: bool = False
) -> ChatTemplate:
    """Build a ChatML template whose loss mask covers the assistant's messages.

    `learn_end` extends the mask to their end markers. `add_generation_prompt` appends the header of
    a new assistant turn for the model to complete.
    """
    options = {"add_generation_prompt": add_generation_prompt, "learn_end": learn_end}
    return ChatTemplate(TEMPLATE, [START, END], {"start": START, "end": END, **options})


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse ChatML text back into its original `(role, content)` pairs."""
    turns = (map(_ESCAPE.unescape, match) for match in _TURN_PATTERN.findall(text))
    return [(unescape_newlines(role), content) for role, content in turns]


def compute_audit_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests for each conversation using only its formatted text and loss mask.

    `turns_sha256` hashes the role and content of each of the `n_turns` turns, both terminated by a
    newline. `loss_sha256` and `loss_chars` cover the unescaped text under the mask. Partial digests
    cannot be merged, so the segments of a split conversation are streamed through one task in order.
    """

    def digest_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Iterable]:
        segments = (
            row for columns in batches for row in zip(*(c.to_pylist() for c in columns))
        )
        digests = (
            (conv_id, *_compute_digests(group))
            for conv_id, group in groupby(segments, itemgetter(2))
        )
        while batch := list(islice(digests, _ROWS_PER_BATCH)):
            yield zip(*batch)

    split_df = formatted_df.filter("is_split").repartition("conv_id")
    input_dfs = formatted_df.filter("NOT is_split"), split_df.sortWithinPartitions(
        "conv_id", "segment"
    )
    schema = (
        f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, n_turns bigint, "
        "turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    unsplit_digests_df, split_digests_df = (
        map_slices(df.select("text", "loss_spans", "conv_id"), digest_partition, schema)
        for df in input_dfs
    )
    return unsplit_digests_df.union(split_digests_df)


def _compute_digests(segments: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans, _ in segments:
        formatted_chars += len(text)
        for role, content in parse_turns(text):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in spans:
            loss_text = _ESCAPE.unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
