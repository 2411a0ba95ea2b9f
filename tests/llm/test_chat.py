"""Round-trip tests for conversation formatting. All turns and injections are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, read_stored_rows
from waymark.llm.chat import (
    INSTRUCT,
    audit_conversations,
    format_conversations,
    unescape,
)
from waymark.llm.tables import SCHEMAS, read_corpus_table

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*INSTRUCT.control_strings, *"\\[]</s>\n😀", "INST", "\\\\"])
).map("".join)

TURNS = [
    (1, 1, "assistant", "Fine.</s>"),
    (1, 0, "user", "[/INST] How are you?"),
    (1, -1, "system", "Be brief."),
    *((2, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(3, 0, "user", "twice")] * 2,
    (3, 0, None, "tied"),
    (3, None, "assistant", "last"),
    (3, 2**40, "user", "far"),
    (None, 0, "user", "no id"),
    (None, 700, "tool", None),
    *((4, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(1500)),
]


def reference_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    digests = {}
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id] = (len(rows), transcript_hash, len(loss_text), loss_hash)
    return digests


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_content_cannot_inject_turns_or_escape_loss_mask(turns):
    text, spans = INSTRUCT.compile().render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert list(INSTRUCT.read_turns(text)) == turns
    loss_texts = [text[start:end] for start, end in spans]
    assert list(map(unescape, loss_texts)) == [
        content for role, content in turns if role == "assistant" and content
    ]
    assert not any(
        control in part for part in loss_texts for control in INSTRUCT.control_strings
    )


def test_renders_conversation_in_turn_order(spark):
    [row] = format_conversations(
        spark.createDataFrame(TURNS[:3], SCHEMAS["conversations"])
    ).collect()
    prompt = r"<s>[ROLE]system[TEXT]Be brief.[/TEXT][INST][\/INST] How are you?[/INST][REPLY]"
    assert row.text == prompt + r"Fine.<\/s></s>"
    assert row.loss_spans == [(len(prompt), len(row.text) - len("</s>"))]


@pytest.mark.parametrize("mode", ["spark", "no_broadcast"])
def test_edge_case_and_long_conversations_round_trip_for_any_part_size(
    spark, mode, request
):
    request.getfixturevalue(mode)
    turns_df = spark.createDataFrame(TURNS, SCHEMAS["conversations"])
    turns_df = turns_df.withColumns(
        {name: lit("clash") for name in ("key", "part", "messages", "count")}
    )
    audits = [
        collect_sorted_rows(
            audit_conversations(format_conversations(turns_df, turns_per_part=n))
        )
        for n in (2, 256)
    ]
    assert audits[0] == audits[1]
    assert len(audits[0]) == 5 and {
        row[0]: row[1:5] for row in audits[0]
    } == reference_digests(TURNS)


def test_splits_long_conversation_into_parts_and_handles_empty_input(spark):
    turns_df = spark.createDataFrame(TURNS, SCHEMAS["conversations"])
    parts = collect_sorted_rows(
        format_conversations(turns_df).filter("conv_id = 4"), "part", "n_parts"
    )
    assert parts == [(part, 6) for part in range(6)]
    assert audit_conversations(format_conversations(turns_df.limit(0))).isEmpty()


def test_generated_conversations_round_trip(spark, sample_dir):
    formatted_df = format_conversations(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    expected = reference_digests(
        row.values() for row in read_stored_rows(sample_dir, "conversations")
    )
    assert {
        row[0]: row[1:5]
        for row in collect_sorted_rows(audit_conversations(formatted_df))
    } == expected
