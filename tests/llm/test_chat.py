"""Tests for chat formatting and parsing. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cohortwise.functions.sql import create_small_df
from cohortwise.llm import chat, jobs
from tests.helpers import assert_same_rows
from tests.llm.corpus import with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "text>",
    "\n",
    "$1",
    "😀",
    " ",
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return create_small_df(spark, rows, schema).repartition(3)


def reference_digests(rows) -> list[dict]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            }
        )
    return digests


def assert_round_trips(spark, rows) -> None:
    actual = jobs.chat_digests(with_clashing_columns(make_turns_df(spark, rows)))
    assert_same_rows(actual.drop("formatted_chars"), reference_digests(rows))


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 9, "assistant", "a < b"),
        (1, 10, "assistant", "</turn>"),
        (1, 2, "user", "😀?"),
    ]
    [row] = chat.format_conversations(make_turns_df(spark, rows)).collect()
    assert row.formatted == (
        "<turn>user<text>😀?</turn>\n<turn>assistant<text>a < b<text><\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a < b",
        "<\\/turn>",
    ]


def test_text_and_role_cannot_inject_markers(spark):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 7)))

    roles = [
        rng.choice(["user", "assistant", "assistant", make_adversarial_text()])
        for _ in range(3000)
    ]
    assert_round_trips(
        spark,
        [(n % 300, n, role, make_adversarial_text()) for n, role in enumerate(roles)],
    )


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, "no role"),
        (1, 1, "assistant", None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (None, 0, "assistant", "<" + "\\" * 300_000 + "turn"),
        (None, None, None, None),
        (2, None, "user", "after all pieces"),
    ]
    rows += [
        (2, n - 700, ["user", "assistant"][n % 5 > 0], f"turn {n}") for n in range(1500)
    ]
    assert_round_trips(spark, rows)


def test_splits_long_conversation_into_bounded_chunks(spark):
    rows = [(1, n, "user", "x") for n in range(10)] + [
        (2, 1000 * n, "user", "x") for n in range(4)
    ]
    parsed_df = chat.parse_conversations(
        chat.format_conversations(make_turns_df(spark, rows), turns_per_piece=4)
    )
    chunk_sizes = {
        (row.conv_id, row.piece): len(row.turns) for row in parsed_df.collect()
    }
    assert chunk_sizes == {(1, 0): 4, (1, 1): 4, (1, 2): 2, (2, None): 4}


@pytest.mark.parametrize("turns_per_piece", [1, 4])
def test_concatenated_chunks_match_unchunked_conversation(spark, turns_per_piece):
    roles = ["user", "assistant", "assistant", "user", None, None, *["<turn>"] * 4]
    rows = [(1, n, role, f"turn {n}") for n, role in enumerate(roles)]
    turns_df = make_turns_df(
        spark, rows + [(1, 99, "assistant", f"{'x' * 80}{n}") for n in range(10)]
    )
    [expected] = chat.parse_conversations(chat.format_conversations(turns_df)).collect()
    chunked_df = chat.format_conversations(turns_df, turns_per_piece=turns_per_piece)
    text, spans, turns = "", [], []
    for chunk in sorted(
        chat.parse_conversations(chunked_df).collect(), key=lambda row: row.piece
    ):
        spans += [
            (start + len(text), end + len(text)) for start, end in chunk.loss_spans
        ]
        text, turns = text + chunk.formatted, turns + chunk.turns
    assert (text, spans, turns) == (
        expected.formatted,
        expected.loss_spans,
        expected.turns,
    )


def test_block_spanning_chunks_has_one_pair_of_markers(spark):
    rows = [(1, n, "user", "x") for n in range(chat.TURNS_PER_CHUNK + 1)]
    [row] = jobs.chat_digests(make_turns_df(spark, rows)).collect()
    assert row.formatted_chars == len(f"<turn>user{'<text>x' * len(rows)}</turn>\n")


def test_empty_input_returns_no_conversations(spark):
    assert_round_trips(spark, [])
