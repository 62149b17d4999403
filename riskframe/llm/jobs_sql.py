"""DuckDB SQL reference implementations of the exact corpus jobs, not designed to scale."""

from string import ascii_lowercase, ascii_uppercase

from riskframe.llm.columns import WORD_PATTERN
from riskframe.llm.quality_rules import BASE_POLICY, RULE_BITS, RULES, STANDARD_POLICY

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _word_ngrams(width: int | str) -> str:
    """Build a SQL expression listing all n-grams of `width` words from the word list `w`."""
    return f"[array_to_string(w[i : i + {width} - 1], ' ') FOR i IN range(1, len(w) - {width} + 2)]"


BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, width, unnest({_word_ngrams("width")}) AS words
    FROM (SELECT item_id, {_ALPHANUMERIC} AS w, least(len(w), 13) AS width FROM benchmark)
    WHERE width > 0),
docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest({_word_ngrams("width")}) AS words, unnest(range(len(w) - width + 1)) AS start
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS named,
        string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM (
        SELECT doc_id, item, unnest(range(start, start + width)) AS place
        FROM windows JOIN items USING (words))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(named, 0) AS n_items,
    sha256(coalesce(names, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

_FAILURE_BITS = " + ".join(
    f"({condition})::BIGINT * {RULE_BITS[rule]}" for rule, condition in RULES.items()
)

RULE_VERDICTS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD_PATTERN}') AS w,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
repeats AS (
    SELECT doc_id, unnest(range(start, start + 3)) AS place
    FROM (
        FROM (
            SELECT doc_id, unnest({_word_ngrams(3)}) AS words, unnest(range(len(w) - 2)) AS start
            FROM docs)
        QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1)),
ledger AS (
    SELECT doc_id, len(w) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
        len(regexp_extract_all(whole, '[0-9]')) AS n_digits,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words, {_FAILURE_BITS} AS failure_bits
    FROM docs
    LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeated FROM repeats GROUP BY doc_id)
    USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failure_bits & {BASE_POLICY.mask}) <> 0 AS base_failed, (failure_bits & {STANDARD_POLICY.mask}) = 0 AS kept,
    failure_bits, '{STANDARD_POLICY.version}' AS policy_version
FROM ledger"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, if(len(w) = 0, [], list_distinct({_word_ngrams("least(len(w), 5)")})) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '{WORD_PATTERN}') AS w FROM documents)),
postings AS MATERIALIZED (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY 1) USING (doc_id)"""
