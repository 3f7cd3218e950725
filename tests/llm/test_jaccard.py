import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_reference_sql,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, data_folder, random_texts, to_row_tuples
from tidewatch.llm import jaccard
from tidewatch.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tidewatch.llm.queries import jaccard_components


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def expected_similar_pairs(shingle_sets, threshold):
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and Fraction(*pair[2:]) >= Fraction(str(threshold))
    ]


def generate_near_duplicates(count, seed):
    """Generate texts by lightly editing earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(size, size).split() for size in (12, 40, 90, 400)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 60)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 2)] = (
                generate_text(rng.randint(0, 2), rng.random()).upper().split()
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (2, 0.5)])
def test_groups_match_brute_force_reference(table, width, threshold):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *generate_near_duplicates(250, width),
        *random_texts(["a ", "B\n", "c"], 150, 25),
    ]
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in enumerate(texts, -3)
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _, _ in expected_similar_pairs(shingle_sets, threshold):
        low, high = sorted((components[a], components[b]))
        components = (
            components
            if low == high
            else {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
        )
    groups_df = find_near_duplicate_groups(
        table(DOCS_SCHEMA, enumerate(texts, -3)), width, threshold
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, len(shingle_sets[doc_id]), components[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(table):
    base_words = generate_text(23, 1).split()
    # The second text shares exactly 85% of the first text's 20 shingles; the third falls just below the threshold.
    texts = [
        " ".join(base_words),
        " ".join(base_words[:20]),
        " ".join(base_words[:19]),
        *generate_near_duplicates(200, 7),
    ]
    shingle_sets = [shingles(text, 4) for text in texts]
    pairs_df, members_df = find_similar_pairs(
        table(DOCS_SCHEMA, enumerate(texts)), 4, 0.85
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, len(s), shingle_sets.index(s))
            for doc_id, s in enumerate(shingle_sets)
        ],
    )
    assert_same_rows(
        pairs_df,
        expected_similar_pairs({shingle_sets.index(s): s for s in shingle_sets}, 0.85),
    )
    assert [pair for pair in to_row_tuples(pairs_df) if pair[0] == 0] == [
        (0, 1, 17, 20)
    ]


def test_large_cluster_needs_linear_comparisons_without_duplicate_pairs(
    table, monkeypatch
):
    compared_pairs = []
    original_verified = jaccard._PrefixJoin.verified

    def spy_verified(join, pairs_df):
        compared_pairs.extend(to_row_tuples(pairs_df))
        return original_verified(join, pairs_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "verified", spy_verified)
    groups_df = find_near_duplicate_groups(
        table(DOCS_SCHEMA, [(i, f"{generate_text(150, 0)} {i}") for i in range(1500)])
    )
    assert to_row_tuples(groups_df.select("component_id").distinct()) == [(0,)]
    assert len(compared_pairs) == len(set(compared_pairs)) <= 2 * 1500


def test_handles_duplicate_rows_null_ids_and_column_collisions(table):
    rows = [
        (1, "a b", 7, 7),
        (1, "a b", 7, 7),
        (2, "A  b", 7, 7),
        (None, "a b", 7, 7),
        (3, None, 7, 7),
        (4, "", 7, 7),
    ]
    docs_df = table(f"{DOCS_SCHEMA}, component_id int, size int", rows)
    assert_same_rows(
        drop_near_duplicates(docs_df), [row for row in rows if row[0] != 2]
    )


def test_empty_input_produces_no_groups(table):
    assert find_near_duplicate_groups(table(DOCS_SCHEMA, [])).count() == 0


def test_jaccard_components_matches_reference_sql(spark):
    expected = run_reference_sql(
        "jaccard_components",
        pa.Table.from_pylist(read_table_rows("sf0.01", "documents")),
    )
    assert_same_rows(jaccard_components(spark, data_folder("sf0.01")), expected)
