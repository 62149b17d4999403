"""Test chat window round trips, token budgets and loss masks on synthetic turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm import chat
from riskframe.llm.chat_template import CONTROL_STRINGS
from riskframe.sources.tables import local_table
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import assert_same_rows, collect_by_key, collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET, HISTORY = 120, 25


def _build_turns() -> list[tuple]:
    """Build the rows of each conversation in turn order."""
    rng = random.Random(8)
    fragments = [*CONTROL_STRINGS, "<\\s>", "[\\\\INST]", "<", "[", "\\", "s>"]
    fragments += ["$1", "%s", "\n", "𝒳 ", "ok "]
    rows = []
    for conv_id, n_turns in [(1, 600), (None, 9), *((n, n % 9) for n in range(2, 40))]:
        for turn in range(n_turns):
            role = (
                ("assistant", "user")[turn % 2]
                if turn or not (conv_id or 0) % 2
                else "system"
            )
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    "".join(rng.choices(fragments, k=rng.randint(0, 12))),
                )
            )
    return [
        *rows,
        (0, 0, "system", generate_text(1, 500)),
        (0, 1, "assistant", generate_text(2, 50_000)),
        (50, 0, None, None),
        (50, 1, "tool[TEXT]", "\\" * 20_000 + "<" + "\\" * 20_000),
        (50, 2, "assistant", None),
        (50, 2, "assistant", "twice"),
        (50, 2, "assistant", "twice"),
        (50, 2, "system", "late"),
        (50, None, "user", "unnumbered"),
    ]


TURNS = _build_turns()


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _assert_round_trip(windows) -> None:
    conversations = defaultdict(list)
    for conv_id, _, role, text in TURNS:
        conversations[conv_id].append((role or "", text or ""))
    digests = collect_by_key(chat.conversation_digests(windows), "conv_id")
    assert digests.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        expected = [len(turns), _sha256(transcript), len(targets), _sha256(targets)]
        assert list(digests[conv_id].values())[1:5] == expected


@pytest.fixture(scope="module")
def windows(spark):
    turns_df = with_colliding_columns(
        local_table(spark, TURNS[::-1], SCHEMA).repartition(3)
    )
    return chat.format_windows(turns_df, BUDGET, HISTORY)


def test_round_trip_recovers_each_turn_and_target_once(windows):
    _assert_round_trip(windows)


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(windows, capsys):
    chat.conversation_digests(windows).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_round_trip_when_every_turn_exceeds_budget(spark):
    _assert_round_trip(chat.format_windows(local_table(spark, TURNS, SCHEMA), 1, 0))


def test_conversations_split_across_partitions_produce_same_windows(
    spark, windows, at_scale, monkeypatch
):
    monkeypatch.setattr(chat, "_MAX_WHOLE_BYTES", 800)
    result_df = chat.format_windows(local_table(spark, TURNS, SCHEMA), BUDGET, HISTORY)
    assert_same_rows(collect_rows(result_df), collect_rows(windows))


def test_windows_respect_budget_and_retain_system_turn(windows):
    rows = collect_rows(windows)
    assert all(row["n_tokens"] <= BUDGET for row in rows if not row["over_budget"])
    assert {row["conv_id"] for row in rows if row["over_budget"]} == {0, 50}
    long_conv_rows = [row for row in rows if row["conv_id"] == 1]
    assert (
        len(long_conv_rows) > 50
        and len({row["text"].partition("[/SYS]")[0] for row in long_conv_rows}) == 1
    )
    assert any(row["n_repeated"] > 1 for row in long_conv_rows)


def test_repeated_history_is_excluded_from_loss_spans(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns_df = local_table(
        spark, [(1, n, role, f"t{n}") for n, role in enumerate(roles)], SCHEMA
    )
    windows_df = chat.format_windows(
        turns_df, 50, 10, text_tokens=F.lit(8), train_end_marker=True
    )
    assert [
        (row.text, [row.text[start:end] for start, end in row.loss_spans])
        for row in windows_df.orderBy("first_turn").collect()
    ] == [
        ("[SYS]t0[/SYS][INST]t1[/INST]<s>t2</s>", ["t2</s>"]),
        ("[SYS]t0[/SYS]<s>t2</s>[INST]t3[/INST]<s>t4</s>", ["t4</s>"]),
        ("[SYS]t0[/SYS]<s>t4</s>[INST]t5[/INST]<s>t6</s>", ["t6</s>"]),
    ]


def test_empty_input_produces_no_windows(spark):
    assert chat.conversation_digests(
        chat.format_windows(local_table(spark, [], SCHEMA))
    ).isEmpty()
