"""Test rule metrics against a Python reference, and policies and ablations on known cases."""

import random
from collections import Counter

from riskframe.llm import quality_rules as rules
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_by_key, collect_rows

# Synthetic texts, each paired with the rules it is expected to fail.
CASES = [
    (generate_text(1, 50), set()),
    (generate_text(2, 49), {"too_short"}),
    (
        f"{generate_text(3, 26)} x {generate_text(4, 46)} y {generate_text(3, 26)}",
        {"repeated_phrases", "some_repeated_phrases"},
    ),
    (
        f"{generate_text(3, 25)} x {generate_text(4, 48)} y {generate_text(3, 25)}",
        {"some_repeated_phrases"},
    ),
    (generate_text(5, 60).replace(" ", "| "), {"symbols"}),
    (generate_text(6, 10).replace(" ", "# "), {"symbols", "too_short"}),
    (generate_text(7, 60) + "\nmenu" * 3, {"some_repeated_lines"}),
    (generate_text(7, 60) + "\nmenu" * 4, {"some_repeated_lines", "repeated_lines"}),
    (generate_text(8, 60).upper(), {"shouting"}),
    (" ".join(map(str, range(100, 160))), {"mostly_digits"}),
    (" ".join(word * 4 for word in generate_text(9, 60).split()), {"odd_word_length"}),
]


def _expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _make_cases_df(spark):
    return documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    fragments = ["a", "b", "A", "é𝒳", "<#>", " ", " ", "\n", "\r\n", "\t", " ", "\x85"]
    corpus = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ] + EDGE_CASE_DOCS
    corpus.append((0, f"{generate_text(1, 40_000)} " * 3))
    ledger_df = rules.evaluate_rules(with_colliding_columns(documents(spark, corpus)))
    rows = collect_rows(ledger_df)
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert Counter(tuple(row[name] for name in columns) for row in rows) == Counter(
        (doc_id, *_expected_metrics(text)) for doc_id, text in corpus
    )
    assert_input_columns_preserved(ledger_df, rows, ["n_words", "failure_bits"])


def test_persisted_ledger_supports_every_policy(spark, output):
    ledger_df = rules.write_ledger(_make_cases_df(spark), str(output))
    for policy in (rules.BASE_POLICY, rules.STANDARD_POLICY, rules.STRICT_POLICY):
        rows = collect_by_key(rules.apply_policy(ledger_df, policy), "doc_id")
        for doc_id, (_, failed_rules) in enumerate(CASES):
            assert rows[doc_id]["failure_bits"] == sum(
                rules.RULE_BITS[rule] for rule in failed_rules
            )
            assert rows[doc_id]["kept"] == failed_rules.isdisjoint(policy.rules)


def test_ablations_count_rejections_unique_to_each_rule(spark):
    rows = collect_by_key(
        rules.rule_ablations(rules.evaluate_rules(_make_cases_df(spark))), "rule"
    )
    symbols_bit = rules.RULE_BITS["symbols"]
    short_bit = rules.RULE_BITS["too_short"]
    assert set(rows) == set(rules.STANDARD_POLICY.rules)
    assert list(rows["symbols"].values())[2:] == [
        2,
        1,
        60,
        symbols_bit,
        symbols_bit | short_bit,
    ]
    assert list(rows["too_short"].values())[2:] == [
        2,
        1,
        49,
        short_bit,
        symbols_bit | short_bit,
    ]


def test_filter_computes_metrics_once_without_python_udfs(spark, capsys):
    filtered_df = rules.drop_rejected(_make_cases_df(spark))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("[^\\x20") == 1 and "Python" not in plan
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 3, 6]


def test_empty_input_produces_empty_ledger(spark):
    assert (
        rules.rule_ablations(rules.write_ledger(documents(spark, []))).collect() == []
    )
