"""Heuristic quality rules, kept in a ledger of failure bits.

Reading the texts is the costly part, so every rule is evaluated once and the ledger stores one bit
per rule beside the measurements. A policy is a mask over those bits. Applying a policy, comparing
two, or asking what a rule contributes reads only the ledger. Everything is built-in SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.columns import (
    ROW_COLUMN,
    WORD_PATTERN,
    let,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from riskframe.sources.scratch import stage

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# When each rule fails. Its place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "some_repeated_lines": "100 * n_dup_lines > 20 * n_lines",
    "some_repeated_phrases": "100 * n_repeat_words > 20 * n_words",
}

RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules whose failure rejects a document. A changed policy gets a new version."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def failures(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "odd_word_length",
        "shouting",
        "mostly_digits",
    ),
)
STRICT_POLICY = Policy(
    "strict-1", (*STANDARD_POLICY.rules, "some_repeated_lines", "some_repeated_phrases")
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the `MEASUREMENTS` of each whole text, and `failure_bits` with a bit per failed rule.

    Words are runs of anything but ASCII white space, and `word_chars` counts their code points.
    Lines count if they have a word; `n_dup_lines` are equal to an earlier one. `n_repeat_words` lie
    in a three-word window that the text has more than once.

    A null or empty text measures 0 throughout and is too short. Each row is judged alone, whatever
    its id and however often it repeats. No rows give none.
    """
    return unpack_rows(_with_rule_results(docs), *MEASUREMENTS, "failure_bits")


def write_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store `doc_id` with the results of `evaluate_rules` at a new path, or as a scratch table."""
    ledger = evaluate_rules(docs.select("doc_id", "text")).drop("text")
    if path is None:
        return stage(ledger, "rule-ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the verdict `kept`, and the `policy_version` that gave it."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The rows that the policy keeps, unchanged, in one pass and without a shuffle."""
    return unpack_rows(_with_rule_results(docs).filter(policy.keeps()))


def rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (STANDARD_POLICY,)
) -> DataFrame:
    """What each rule contributes to each policy; no rows for an empty ledger.

    `failed` documents break the rule. `regained` of them, with `regained_words`, break no other
    rule of the policy and would be kept without this one. `always_with` and `ever_with` are the
    bits that all, and that any, of the failed documents have.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (F.col("failure_bits").bitwiseAND(RULE_BITS[rule]) != 0).alias("fails"),
            (policy.failures() == RULE_BITS[rule]).alias("fails_alone"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed_bits = F.when(F.col("fails"), F.col("failure_bits"))

    def total(amount: str, where: str) -> Column:
        return F.sum(F.when(F.col(where), F.col(amount)).otherwise(0))

    by_rule = patterns.select("*", F.inline(F.array(*cases))).groupBy(
        "policy_version", "rule"
    )
    return by_rule.agg(
        total("documents", "fails").alias("failed"),
        total("documents", "fails_alone").alias("regained"),
        total("words", "fails_alone").alias("regained_words"),
        F.bit_and(failed_bits).alias("always_with"),
        F.bit_or(failed_bits).alias("ever_with"),
    )


def _with_rule_results(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    measured = F.transform(F.array(words), lambda bound: _measure_text(text, bound))
    # As a generator, the measurements are not copied into every filter that reads one of them.
    rows = pack_rows(docs, text=text_or_empty()).select(
        ROW_COLUMN, F.inline_outer(measured)
    )
    bits = sum(
        F.expr(failure).cast("long") * RULE_BITS[rule]
        for rule, failure in RULES.items()
    )
    return rows.withColumn("failure_bits", bits)


def _measure_text(text: Column, words: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    values = (
        F.size(words),
        F.length(F.array_join(words, "")),
        F.regexp_count(text, F.lit("[#*$%&|<>]")),
        F.regexp_count(text, F.lit(r"\p{Lu}")),
        F.regexp_count(text, F.lit("[0-9]")),
        F.size(lines),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        F.when(F.size(words) > 3, _count_words_in_repeated_windows(words)).otherwise(0),
    )
    named = zip(MEASUREMENTS, values, strict=True)
    return F.struct(*(value.cast("long").alias(name) for name, value in named))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Exact in n log n: windows are sorted by a short hash, and only those that tie by words."""

    def window(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.xxhash64(*window(start)), 32) + start,
    )
    suspects = F.transform(
        _filter_duplicate_keys(hashed, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0x7FFFFFFF).cast("int"),
    )
    spelled = F.transform(
        suspects,
        lambda start: F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("at")
        ),
    )
    covered = F.transform(
        _filter_duplicate_keys(spelled, lambda entry: entry["words"]),
        lambda entry: F.sequence(entry["at"], entry["at"] + 2),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicate_keys(entries: Column, key) -> Column:
    """The entries whose key, which leads their sort order, another entry has too."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, place: (key(entry) == key(F.get(ordered, place - 1)))
            | (key(entry) == key(F.get(ordered, place + 1))),
        )

    return let(F.sort_array(entries), beside_an_equal)
