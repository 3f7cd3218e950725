from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import read_table_rows
from tests.support import assert_same_rows, data_folder, to_row_tuples
from tidewatch.llm import neighbours
from tidewatch.llm.hilbert import HilbertCurves, hilbert_keys
from tidewatch.llm.neighbours import find_nearest_neighbours
from tidewatch.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(result, vectors, every, k):
    """Validate the scores and ranks in ``result`` and return recall@k against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result, hits = sorted(to_row_tuples(result)), 0
    assert [row[:2] for row in result] == list(
        product(range(0, len(unit_vectors), every), range(1, k + 1))
    )
    for start in range(0, len(result), k):
        query_id, (_, _, ids, scores) = result[start][0], zip(
            *result[start : start + k]
        )
        cosines = (unit_vectors @ unit_vectors[query_id]).round(12)
        cosines[query_id] = -2
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-11) and list(
            scores
        ) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-cosines, kind="stable")[:k]))
    return hits / len(result)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_duplicate_vectors_do_not_skew_curve_positions():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 8))
    vectors[:2000] = vectors[0]
    positions = HilbertCurves.fit(vectors[::3], 2).positions(
        vectors, rng.random(6000), curve=1
    )
    assert np.bincount((positions * 20).astype(int)).max() < 1.5 * 6000 / 20


def test_neighbours_are_independent_of_range_size(table, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(1500, 8))
    df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    large_range_result = find_nearest_neighbours(
        df, F.col("vec_id") % 20 == 0, k=3, n_curves=4
    )
    monkeypatch.setattr(neighbours, "BYTES_PER_RANGE", vectors[:3].nbytes)
    small_range_result = find_nearest_neighbours(
        df, F.col("vec_id") % 20 == 0, k=3, n_curves=4
    )
    assert_same_rows(small_range_result, large_range_result)
    assert (
        validate_and_compute_recall(small_range_result, vectors, every=20, k=3) >= 0.9
    )


def test_recall_on_skewed_clusters_with_small_samples(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=6000)] + 0.7 * rng.normal(
        size=(6000, 24)
    )
    vectors[rng.random(6000) < 1 / 3] = vectors[7]
    df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        df,
        F.col("vec_id") % 20 == 0,
        k=10,
        n_curves=12,
        sample_rows=1500,
        sample_queries=60,
    )
    assert validate_and_compute_recall(result, vectors, 20, 10) >= 0.9


def test_handles_invalid_vectors_ties_duplicate_rows_and_column_collisions(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1e200, 0.0]),
        (2, [1e-200, 0.0]),
        *[(1, [-3.0, 4.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    df = table(
        f"{VECTORS_SCHEMA}, vector int, draw int",
        [(*row, 0, 0) for row in [*rows, *enumerate(invalid_vectors, 10)]],
    )
    result = find_nearest_neighbours(df, ~F.col("vec_id").between(1, 3), k=5)
    assert_same_rows(result, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -0.6)])


def test_vectors_of_different_dimensions_are_searched_separately(table):
    common_dim_rows = [(0, [1.0, 0.0]), (1, [3.0, 4.0]), (2, [0.0, 1.0])]
    rare_dim_rows = [(10, [0.0, 0.0, 1.0]), (11, [0.0, 3.0, 4.0]), (20, [1.0])]
    result = find_nearest_neighbours(
        table(VECTORS_SCHEMA, common_dim_rows + rare_dim_rows),
        F.col("vec_id") % 10 == 0,
        k=5,
        n_curves=2,
    )
    assert_same_rows(result, [(0, 1, 1, 0.6), (0, 2, 2, 0.0), (10, 1, 11, 0.8)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_result_is_empty_without_rows_candidates_or_queries(table, rows):
    result = find_nearest_neighbours(
        table(VECTORS_SCHEMA, rows), F.col("vec_id") == 0, k=5
    )
    assert (result.columns, result.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_query_recall_is_at_least_90_percent(spark):
    rows = sorted(read_table_rows("sf0.1", "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, data_folder("sf0.1")), vectors, 50, 5
        )
        >= 0.9
    )
