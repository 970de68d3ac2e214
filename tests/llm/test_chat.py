"""Chat formatting, by a hand-worked example and by exact round trips. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from curvematch.llm.chat import ChatTemplate, format_conversations
from curvematch.llm.queries import audit_conversations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_rows

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def reference_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_merges_consecutive_same_role_turns_and_limits_loss_to_replies(spark):
    rows = [
        (1, 3, "assistant", "é"),
        (1, 0, "system", "S"),
        (1, 2, "user", "</s>\\"),
        (1, 1, "user", "U"),
    ]
    rows += [(1, 4, "assistant", "B"), (1, 5, "tool", None)]
    [row] = collect_records(format_conversations(make_turns_df(spark, rows)))
    assert row["formatted"] == (
        r"<s><<SYS>>S<</SYS>>[INST]U[SEP]<\/s>\\[/INST][REPLY]é[SEP]B</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert row["loss_spans"] == [{"start": 52, "end": 54}, {"start": 59, "end": 60}]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    controls = ChatTemplate().controls
    fragments = [
        *controls,
        *(token[:2] for token in controls),
        *(token[1:] for token in controls),
    ]
    fragments += ["\\", "\n", "<", "[", "$1", "😀", " ", ""]
    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]\\"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)),
        ]
    ]
    rows += rows[:50] + [
        (99, turn, rng.choice(roles), f"turn {turn}") for turn in range(20_000)
    ]
    rows += [
        (100 + row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_sample_table("conversations")
    ]
    audit_df = audit_conversations(
        with_clashing_columns(
            make_turns_df(spark, rows), "turns", "pieces", "formatted"
        )
    )
    assert_no_python_or_cross_join(audit_df)
    assert_rows(audit_df.drop("formatted_chars"), reference_audit(rows))


def test_escapes_control_tokens_in_turn_text(spark):
    rows = [
        (-7, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(["user", "assistant"])
    ]
    [row] = collect_records(format_conversations(make_turns_df(spark, rows)))
    assert [
        row["formatted"].count(token) for token in ("</s>", "[INST]", "[/INST]")
    ] == [1, 1, 1]
    assert_rows(
        audit_conversations(make_turns_df(spark, rows)).drop("formatted_chars"),
        reference_audit(rows),
    )


def test_splits_long_conversations_into_segments(spark):
    template = ChatTemplate(markers={"bot": ("<bot>", "</bot>")}, trained_role="bot")
    segments_df = format_conversations(
        make_turns_df(spark, [(1, turn, "bot", "x") for turn in range(5)]), template, 2
    )
    trained_texts = template.read_trained_texts(col("formatted"), col("loss_spans"))
    assert_rows(
        segments_df.select("segment", trained_texts),
        [(0, ["x", "x"]), (1, ["x", "x"]), (2, ["x"])],
    )


def test_empty_input_returns_no_conversations(spark):
    assert_rows(audit_conversations(make_turns_df(spark, [])), [])


@pytest.mark.parametrize("separator", ["|", "[INST]", "INST", "]x[", "<\\>"])
def test_rejects_ambiguous_templates(separator):
    with pytest.raises(ValueError):
        ChatTemplate(separator=separator)
