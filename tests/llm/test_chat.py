"""Tests for chat formatting. The inline chat turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from leaselens.llm.chat import (
    ChatFormat,
    escape,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from leaselens.llm.jobs import audit_chat_windows, chat_windows
from leaselens.session import create_small_df
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, data_dir, read_input_rows, get_executed_plan

FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "turn>",
    "/",
    "\n",
    "$1",
    "🌿",
    "a",
]


def conversations(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return (
        with_colliding_columns(turns_df)
        .withColumns({"row": F.lit(0), "tokens": F.lit(0)})
        .repartition(3)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def digest_conversations(rows):
    return [
        compute_digests(conv_id, [row[2:] for row in turns])
        for conv_id, turns in groupby(rows, lambda row: row[0])
    ]


def test_escaping_removes_all_markers_and_is_reversible(spark):
    rng = random.Random(0)
    texts_df = create_small_df(
        spark,
        [("".join(rng.choices(FRAGMENTS, k=6)),) for _ in range(3000)],
        "text string",
    )
    escaped_col = escape(F.col("text"))
    for text, escaped, restored in texts_df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert restored == text and not re.search("<(turn|text|/turn)>", escaped)


@pytest.mark.parametrize("task_bytes", [0, ChatFormat.task_bytes])
@pytest.mark.parametrize("history_turns", [0, 2])
def test_windows_keep_system_turn_and_history_within_token_budget(
    cluster, history_turns, task_bytes
):
    rng = random.Random(1)

    def make_turns(n_turns):
        sizes = [rng.choice([3, 3, 9, 25, 60, 130]) for _ in range(n_turns)]
        return [
            (("user", "assistant")[n % 2], str(n).ljust(size, "é"))
            for n, size in enumerate(sizes)
        ]

    def count_tokens(turns):
        return sum(len(role) + len(text) + 4 for role, text in turns)

    turns_by_conv = {
        1: [("system", "be kind"), *make_turns(300)],
        2: make_turns(40),
        3: [("user", "x" * 40), ("assistant", "y" * 39)],
    }
    rows = [
        (conv_id, 10 * pos, *turn)
        for conv_id, turns in turns_by_conv.items()
        for pos, turn in enumerate(turns)
    ]
    windows_df = ChatFormat(100, 35, history_turns, F.length, task_bytes).windows(
        conversations(cluster, rows)
    )
    parsed_cols = {
        "turns": parse_turns(F.col("text")),
        "learned": extract_loss_texts(F.col("text"), F.col("loss_spans")),
    }

    offsets = dict.fromkeys(turns_by_conv, 0)
    for window in windows_df.withColumns(parsed_cols).orderBy("first_turn").collect():
        all_turns, start, turns = (
            turns_by_conv[window.conv_id],
            offsets[window.conv_id],
            [tuple(turn) for turn in window.turns],
        )
        new_turns, system = (
            turns[window.n_repeated :],
            all_turns[: start > 0 and window.conv_id == 1],
        )
        history = all_turns[max(start - history_turns, len(system)) : start]
        while history and (
            count_tokens(history) > 35
            or count_tokens(system + history + new_turns) > 100
        ):
            history.pop(0)
        assert (window.first_turn, turns) == (
            start + 1,
            system + history + all_turns[start : start + len(new_turns)],
        )
        assert window.n_tokens == count_tokens(turns) and (
            window.n_tokens <= 100 or len(new_turns) == 1
        )
        assert window.learned == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert window.conv_id != 3 or turns == all_turns
        offsets[window.conv_id] += len(new_turns)
    assert offsets == {conv_id: len(turns) for conv_id, turns in turns_by_conv.items()}


@pytest.mark.parametrize("task_bytes", [0, 1000, ChatFormat.task_bytes])
def test_edge_case_turns_round_trip(cluster, task_bytes):
    rows = [
        *[
            (1, 0, "system", "long " * 300),
            (1, 1, None, "no role"),
            (1, 2, "assistant", None),
            (1, 3, "user", ""),
        ],
        *[
            (2, 0, "assistant", "a"),
            (2, 0, "assistant", "b"),
            (2, 0, "user", "a"),
            (2, None, "assistant", "last"),
        ],
        *[(3, -1, "assistant", "again")] * 30,
        *[
            (4, 0, "".join(FRAGMENTS), "".join(FRAGMENTS)),
            (4, 1, "assistant", "".join(FRAGMENTS) * 20_000),
        ],
        *[
            (5, 0, "system", "alone"),
            (None, 0, "user", "whose?"),
            (None, 1, "assistant", "nobody's"),
        ],
    ]
    chat_format = ChatFormat(max_tokens=40, task_bytes=task_bytes)
    audit_df = audit_chat_windows(
        chat_format.windows(conversations(cluster, rows[::-1]))
    )
    assert_same_rows(
        audit_df.drop("formatted_chars").collect(), digest_conversations(rows)
    )


def test_empty_input_returns_no_windows(spark):
    assert ChatFormat().windows(conversations(spark, [])).collect() == []


def test_typical_conversations_are_formatted_and_audited_with_one_shuffle(spark):
    audit_df = audit_chat_windows(chat_windows(spark, data_dir("sf0.001")))
    assert get_executed_plan(audit_df).count("hashpartitioning") == 1


def test_job_round_trips_without_python_udfs(spark, monkeypatch):
    plans, df_class = [], type(spark.range(1))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    audit_df = audit_chat_windows(chat_windows(spark, data_dir("sf0.01")))
    rows = sorted(
        tuple(row.values()) for row in read_input_rows("sf0.01", "conversations")
    )
    assert_same_rows(
        audit_df.drop("formatted_chars").collect(), digest_conversations(rows)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(audit_df)]),
    )
