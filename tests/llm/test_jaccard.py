"""Test the Jaccard join and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from riskframe.llm import jaccard
from riskframe.llm.components import connected_components
from riskframe.operators.lookups import measure
from riskframe.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    assert_input_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_rows


def _build_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 30)
    edits = [rng.sample(range(150), rng.randint(1, 5)) for _ in range(120)]
    texts = [
        replace_words(base_text, positions, f"n{n}_")
        for n, positions in enumerate(edits)
    ]
    texts += [generate_text(3, 80)] * 40 + [
        generate_text(3, 80).upper().replace(" ", "\n")
    ]
    texts += [
        f"{shared_prefix} {generate_text(100 + n, rng.randint(1, 40))}"
        for n in range(60)
    ]
    # Add a chain where only close neighbours match, and pairs at and just below the threshold.
    texts += [
        " ".join(generate_text(4, 300).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [
        generate_text(5, 104),
        generate_text(5, 84),
        generate_text(6, 104),
        generate_text(6, 83),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS, (None, generate_text(5, 104))]


CORPUS = _build_corpus()


def _shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def _links(sets: list[frozenset], min_percent: int) -> list[tuple[int, int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= min_percent * (len(sets[a]) + len(sets[b]) - n)
    ]


def _duplicate_groups(
    rows: list[tuple], shingle_size: int = 5, min_percent: int = 80
) -> list[set[int]]:
    """Return the row indices in each row's near-duplicate group."""
    groups = [{index} for index in range(len(rows))]
    for a, b, _ in _links(
        [_shingles(text, shingle_size) for _, text in rows], min_percent
    ):
        merged = groups[a] | groups[b]
        for member in merged:
            groups[member] = merged
    return groups


def _expected_duplicates(
    rows: list[tuple], shingle_size: int = 5, min_percent: int = 80
) -> Counter:
    groups = _duplicate_groups(rows, shingle_size, min_percent)
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (doc_id, len(_shingles(text, shingle_size)), min_id)
        for (doc_id, text), min_id in zip(rows, min_ids)
    )


def test_groups_match_brute_force(spark):
    groups_df = jaccard.near_duplicate_groups(
        with_colliding_columns(documents(spark, CORPUS))
    )
    assert Counter(map(tuple, groups_df.collect())) == _expected_duplicates(CORPUS)


def test_groups_match_brute_force_with_small_tiles_and_salted_joins(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_SETS", 16)
    groups_df = jaccard.near_duplicate_groups(documents(spark, CORPUS[:200]), 3, 88)
    assert Counter(map(tuple, groups_df.collect())) == _expected_duplicates(
        CORPUS[:200], 3, 88
    )


@pytest.fixture(scope="module")
def joined(spark) -> tuple[jaccard.JaccardJoin, list[tuple]]:
    """Return a Jaccard join using row indices as document IDs, and its brute-force matches."""
    texts = [text for _, text in CORPUS[:240] + EDGE_CASE_DOCS[:6]]
    join = jaccard.JaccardJoin.of(documents(spark, enumerate(texts)))
    return join, _links([_shingles(text, 5) for text in texts], 80)


def test_links_lists_all_matches_between_distinct_sets_with_overlap(joined):
    join, pairs = joined
    set_keys = {row.doc_id: row.set_key for row in join.members.collect()}
    cross_set_pairs = [
        (set_keys[a], set_keys[b], n) for a, b, n in pairs if set_keys[a] != set_keys[b]
    ]
    expected = {(frozenset(keys), n) for *keys, n in cross_set_pairs}
    actual = [
        (frozenset((row.left, row.right)), row.shared) for row in join.links().collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_link_counts_include_exact_and_near_duplicates(joined):
    join, pairs = joined
    degrees = Counter(doc_id for a, b, _ in pairs for doc_id in (a, b))
    actual = sorted(join.link_counts().select("doc_id", "n_links").collect())
    assert actual == [(doc_id, degrees[doc_id]) for doc_id in range(246)]


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = jaccard.drop_near_duplicates(
        with_colliding_columns(documents(spark, CORPUS))
    )
    rows = collect_rows(deduplicated_df)
    expected = {
        min((CORPUS[n] for n in group), key=lambda row: (row[0] is None, row[0]))
        for group in _duplicate_groups(CORPUS)
    }
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(expected)
    assert_input_columns_preserved(deduplicated_df, rows)


def test_empty_input_produces_no_groups(spark):
    assert jaccard.near_duplicate_groups(documents(spark, [])).collect() == []


def test_zero_threshold_is_rejected(spark):
    with pytest.raises(ValueError, match="min_percent"):
        jaccard.JaccardJoin.of(documents(spark, []), min_percent=0)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (7, 7),
        (None, 3),
    ]
    roots_df = connected_components(
        measure(local_table(spark, edges, "a long, b long"))
    ).rows
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 500), 999], 200
    )
    assert sorted(roots_df.collect()) == sorted(expected.items())
