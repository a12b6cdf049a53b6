"""Round-trip tests for conversation formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException

from reelkin.llm import queries
from reelkin.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from reelkin.llm.corpus import SCHEMAS
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    runs_in_jvm,
    read_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    "### ",
    "#",
    ": ",
    ":",
    "</turn>",
    "<",
    "/turn>",
    "\\",
    "\n",
    " ",
    "assistant",
    "$1",
    "🙂",
    "<|a|>",
    "=>",
]


def make_conversations(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMAS["conversations"])


def compute_expected_digests(rows) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    digests = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash)
        )
    return digests


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 1, "assistant", "\\### user: </turn> ok"), (1, 0, "user", "# Hi: <b>")]
    (row,) = format_conversations(make_conversations(spark, rows)).collect()
    escaped = r"\\#\## user: <\/turn> ok"
    assert (
        row["formatted"]
        == f"### user: # Hi: <b></turn>\n### assistant: {escaped}</turn>\n"
    )
    assert [
        row["formatted"][start : start + length] for start, length in row["loss_spans"]
    ] == [escaped]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "=>", "<|z|>")]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    adversarial_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(7))) for _ in range(1_500)
    ]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS, "\\### x</turn>" * 20_000]
    roles = [
        rng.choice(["assistant", None, rng.choice(adversarial_texts)]) for _ in texts
    ]
    rows = [
        (n // 5, n % 5, role, text) for n, (role, text) in enumerate(zip(roles, texts))
    ]
    rows += [
        (None, None, "user", "late"),
        (None, 3, "user", "b"),
        (None, 3, "user", "a"),
        (None, 3, "user", "a"),
    ]
    formatted = format_conversations(
        with_conflicting_columns(make_conversations(spark, rows)), template
    )
    assert_same_rows(
        compute_conversation_digests(formatted, template).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_long_conversations_are_segmented_losslessly(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"### {turn}") for turn in range(700)
    ]
    rows += [(None, 0, "assistant", "again")] * 600 + [(2, 0, "user", "short")]
    formatted = format_conversations(make_conversations(spark, rows))
    segments = formatted.orderBy("segment").collect()
    assert max(row["formatted"].count("</turn>") for row in segments) == 256
    assert [row["conv_id"] for row in segments if row["whole"]] == [2]
    assert_same_rows(
        compute_conversation_digests(formatted).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_rejects_conflicting_template_markers(spark):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(closing="\n\n")
    with pytest.raises(PySparkException, match="no escaping"):
        format_conversations(
            make_conversations(spark, [(1, 0, "user", "hi")]),
            ChatTemplate(closing="### end"),
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(make_conversations(spark, []))
    ).isEmpty()


def test_sample_conversations_match_expected_digests(spark, small_tables):
    digests = compute_conversation_digests(
        queries.formatted_conversations(spark, small_tables)
    )
    rows = [
        tuple(row.values()) for row in read_table_rows(small_tables, "conversations")
    ]
    assert_same_rows(digests.drop("formatted_chars"), compute_expected_digests(rows))
    assert runs_in_jvm(digests)
