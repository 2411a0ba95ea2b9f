"""Format conversations for training, with a loss mask over the assistant's messages.

Each conversation is split into parts that cover a bounded range of turn numbers, so different tasks
can render them. Most conversations fit in one part; for the rest, concatenating the parts gives the
full text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    count,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from waymark.llm.expressions import or_empty
from waymark.llm.templates import Template
from waymark.operators.joins import union_all

TURNS_PER_PART = 256
ROWS_PER_BATCH = 1000

SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(SPAN_TYPE)})
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the settings needed to parse its output.

    The template's ``escape`` filter escapes the ``control_strings``, which must have at least two
    characters and no backslash. ``turn_pattern`` captures a turn's ``text`` and either its ``role``
    or a ``marker`` that ``marked_roles`` maps to a role.
    """

    source: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    marked_roles: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)

    def compile(self) -> Template:
        """Compile the template with its constants and the ``escape`` filter."""
        first_char_patterns = [
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        ]
        escape_pattern = re.compile("|".join([r"\\", *first_char_patterns]))

        def escape(text: str) -> str:
            """Double each backslash, and insert one *inside* each control string to break it up."""
            return escape_pattern.sub(r"\g<0>\\", text)

        return Template(self.source, self.constants, {"escape": escape})

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn."""
        for turn in map(
            re.Match.groupdict, re.finditer(self.turn_pattern, formatted, re.DOTALL)
        ):
            role = self.marked_roles.get(turn.get("marker")) or unescape(turn["role"])
            yield role, unescape(turn["text"])


def unescape(text: str) -> str:
    """Reverse the ``escape`` filter."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT = ChatFormat(
    source="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- set text = message.content | escape %}
            {%- if message.role == 'user' %}
                {{- '[INST]' ~ text ~ '[/INST]' }}
            {%- elif message.role == 'assistant' %}
                {{- '[REPLY]' }}{% generation %}{{ text }}{% endgeneration %}{{ eos_token }}
            {%- else %}
                {{- '[ROLE]' ~ message.role | escape ~ '[TEXT]' ~ text ~ '[/TEXT]' }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[REPLY]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    turn_pattern=(
        r"\[(?:(?P<marker>INST|REPLY)|ROLE\](?P<role>.*?)\[TEXT)\]"
        r"(?P<text>.*?)(?:\[/INST\]|</s>|\[/TEXT\])"
    ),
    marked_roles={"INST": "user", "REPLY": "assistant"},
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, a zero-based ``part`` index, ``n_parts``, ``text`` and its
    ``loss_spans`` in code points. Messages are ordered by turn with nulls last, then by role and
    text. Duplicate rows are kept as separate messages. A null role or text is treated as empty, and
    rows with a null ID form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    template = chat_format.compile()

    @arrow_udf(from_arrow_type(RENDERED_TYPE))
    def render(messages: pa.Array, n_before: pa.Array, n_after: pa.Array) -> pa.Array:
        parts = zip(messages, n_before.to_pylist(), n_after.to_pylist())
        return pa.array(
            [template.render(m.as_py(), *position) for m, *position in parts],
            RENDERED_TYPE,
        )

    # A struct join key makes the join null-safe and preserves the partitioning of both sides.
    turn_range = call_function("div", col("turn").cast("long"), lit(turns_per_part))
    part_key = struct("conv_id", turn_range.alias("range")).alias("key")
    message = struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("content")
    )
    parts = turns.groupBy(part_key).agg(
        sort_array(collect_list(message)).alias("messages")
    )

    conversation_window = Window.partitionBy("key.conv_id")
    running_window = conversation_window.orderBy(asc_nulls_last("key.range"))
    part_sizes = turns.groupBy(part_key).count()
    part_positions = part_sizes.select(
        "key",
        (row_number().over(running_window) - 1).alias("part"),
        count("*").over(conversation_window).alias("n_parts"),
        (F.sum("count").over(running_window) - col("count")).alias("before"),
        (
            F.sum("count").over(conversation_window)
            - F.sum("count").over(running_window)
        ).alias("after"),
    )
    parts_with_positions = parts.join(part_positions, "key")
    rendered = parts_with_positions.withColumn(
        "out", render("messages", "before", "after")
    )
    return rendered.select("key.conv_id", "part", "n_parts", "out.*")


def audit_conversations(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations and compute checksums to reconcile with the source.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over every role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss
    spans; and ``formatted_chars``. Only multi-part conversations are shuffled, and their parts are
    hashed incrementally, one at a time.
    """

    def audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in chat_format.read_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(AUDIT_SCHEMA.names, values))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        rows = (
            audit_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(chunk, AUDIT_SCHEMA)
            for chunk in batched(rows, ROWS_PER_BATCH)
        )

    parts = formatted.select("conv_id", "part", "n_parts", "text", "loss_spans")
    multi_part = parts.where("n_parts > 1").repartition("conv_id")
    ordered_dfs = [
        parts.where("n_parts = 1"),
        multi_part.sortWithinPartitions("conv_id", "part"),
    ]
    return union_all(
        df.mapInArrow(audit_partition, from_arrow_schema(AUDIT_SCHEMA))
        for df in ordered_dfs
    )
