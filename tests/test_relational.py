"""Tests for the general operators: edge cases, and partition balance when one key holds a third of the rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, to_row_tuples
from tidewatch.operators import aggregates, cells, joins, layout, ranking
from tidewatch.operators.components import connected_components
from tidewatch.operators.profiles import resolve_identity_groups


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE and auto-broadcast so that small shuffles show how rows would be partitioned at scale."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        df.select(F.spark_partition_id()).toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_skewed_df(spark, num_rows: int):
    return spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_regular_join(table, how):
    sizes = {
        "left hot": (40, 2),
        "right hot": (1, 40),
        "both": (3, 3),
        "left only": (30, 0),
        "right only": (0, 30),
    }
    sizes |= {"cold": (1, 1), "cold left": (1, 0), "cold right": (0, 1), None: (9, 2)}
    left = table(
        "key string, a int",
        [(key, i // 2) for key, size in sizes.items() for i in range(size[0])],
    )
    right = table(
        "key string, b int",
        [(key, i) for key, size in sizes.items() for i in range(size[1])],
    )
    assert_same_rows(
        joins.salted_join(left, right, ["key"], how, rows_per_task=2),
        left.join(right, "key", how),
    )


def test_salted_join_splits_hot_key(spark, unmerged_partitions):
    right = spark.range(-1, 30_000).toDF("key")
    joined_df = joins.salted_join(
        make_skewed_df(spark, 30_000), right, ["key"], "full", rows_per_task=100
    )
    assert (
        largest_partition_fraction(joined_df)
        < 0.2
        < 1 / 3
        < largest_partition_fraction(
            make_skewed_df(spark, 30_000).join(right, "key", "full")
        )
    )


def test_lookup_table_is_broadcast_only_if_measured_size_is_small(spark, join_strategy):
    lookup_df = joins.prepare_lookup_table(spark.range(10))
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(spark.range(10**12).join(lookup_df, "id"))
    ) == (join_strategy == "broadcast")
    assert (joins.collect_if_small(spark.range(10)) is None) == (
        join_strategy == "shuffled"
    )


def test_cogroup_keeps_duplicates_and_returns_empty_arrays_for_unmatched_keys(table):
    left = table(
        "key string, a string", [("x", "b"), ("x", "B"), ("x", "b"), ("y", "")]
    )
    right = table("key string, b int", [("x", 1), ("z", 2)])
    unmatched = [("y", [""], []), ("z", [], [2])]
    assert_same_rows(
        joins.cogroup(left, right, "key", "a", "b"),
        [("x", ["B", "b", "b"], [1]), *unmatched],
    )
    expected_pages = [
        ("x", 1, ["B", "b"], [1]),
        ("x", 2, ["b"], []),
        *[(key, 1, a, b) for key, a, b in unmatched],
    ]
    assert_same_rows(
        joins.cogroup_paginated(left, right, "key", "a", "b", page_size=2),
        expected_pages,
    )


def test_cogroup_paginated_splits_duplicates_across_pages(table):
    left = table("key int, a int", [(0, value) for value in [1, *[2] * 9, 3]])
    pages_df = joins.cogroup_paginated(
        left, table("key int, b int", []), "key", "a", "b", page_size=3
    )
    assert_same_rows(
        pages_df.select("page_no", "a"),
        enumerate([[1, 2, 2], [2, 2, 2], [2, 2, 2], [2, 3]], 1),
    )


def test_tiled_cross_join_returns_each_pair_once(spark):
    joined_df = joins.tiled_cross_join(
        spark.range(7).toDF("a"), spark.range(5).toDF("b")
    )
    assert "Cartesian" not in get_executed_plan(
        joined_df
    ) and "NestedLoop" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, [(a, b) for a in range(7) for b in range(5)])


def test_running_sum_matches_window_sum_and_splits_hot_key(spark, unmerged_partitions):
    df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id") % 7)
    )
    increment = F.col("id") % 5 - 1
    summed_df = ranking.running_sum(
        df, "total", increment, ["key"], [F.desc("id")], rows_per_task=85
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    assert_same_rows(summed_df, df.withColumn("total", F.sum(increment).over(window)))
    assert (
        largest_partition_fraction(summed_df.filter(F.col("total").isNotNull())) < 0.2
    )


def test_global_row_numbers_follow_partition_order(spark, unmerged_partitions):
    numbered_df = ranking.add_global_row_number(
        make_skewed_df(spark, 6000), "number", ["key", "id"]
    )
    actual = to_row_tuples(numbered_df.select("key", "id", "number"))
    assert actual == sorted(actual) and [row[2] for row in actual] == list(
        range(1, 6001)
    )
    assert largest_partition_fraction(numbered_df) < 0.2


def test_take_smallest_keeps_duplicates(table):
    df = table("name string, value int", [("c", 30), ("a", -1), ("a", -1), ("b", 20)])
    assert to_row_tuples(ranking.take_smallest(df, ["value"], 3)) == [
        (1, "a", -1),
        (2, "a", -1),
        (3, "b", 20),
    ]
    assert to_row_tuples(ranking.take_smallest(df.limit(0), ["value"], 3)) == []


@pytest.mark.parametrize(
    "factors, expected",
    [
        (range(10, 90, 10), (8, 1, math.log10(4_032_000_000_000))),
        ([-(2**31)] * 401 + [None], (401, -1, 401 * 31 * math.log10(2))),
        ([5, 0, -1], (3, 0, None)),
        ([], (0, 1, 0.0)),
    ],
)
def test_log_product_avoids_overflow(table, factors, expected):
    df = table("value int", [(factor,) for factor in factors])
    assert_same_rows(aggregates.log_product(df, df.value), [expected])


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return set(to_row_tuples(layout.sample_by_id(df, "id", 0.25, seed)))

    sample = collect_sample(spark.range(10_000), 1)
    assert (
        sample
        == collect_sample(spark.range(10_000).repartition(3), 1)
        != collect_sample(spark.range(10_000), 2)
    )
    assert abs(len(sample) - 2500) < 150


def test_spread_repartitions_only_if_cores_would_be_idle(spark):
    df = spark.range(0, 800, numPartitions=8)
    assert layout.spread(df) is df
    assert largest_partition_fraction(layout.spread(df.coalesce(1))) < 0.2
    assert largest_partition_fraction(layout.spread(df.filter(F.col("id") < 100))) < 0.2


def test_filter_does_not_duplicate_compute_once_expression(spark):
    df = layout.compute_once(spark.range(10), costly=F.md5(F.col("id").cast("string")))
    assert get_executed_plan(df.filter(F.col("costly") > "a")).count("md5(") == 1


@pytest.mark.parametrize("edges_per_cell", [30, 1000])
def test_connected_components_of_chain_star_and_cycle(table, edges_per_cell):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(200, 300)],
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    components_df = connected_components(
        table("a int, b int", [*edges, (601, 600), (700, 700)]), edges_per_cell
    )
    groups_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("vertex"))
    )
    assert_same_rows(
        groups_df,
        [(0, sorted(chain)), (200, [*range(200, 300), 500]), (600, [600, 601, 602])],
    )


def test_identity_groups_link_names_by_shared_non_empty_phone(table):
    # Names and phone numbers are synthetic test data.
    phones = [
        ("b", "1"),
        ("c", "1"),
        ("c", "2"),
        ("c", "2"),
        ("Z", "2"),
        ("d", ""),
        ("e", ""),
        ("f", "01"),
    ]
    expected = [
        *[(name, "Z", 3) for name in "Zbc"],
        *[(name, name, 1) for name in "def"],
    ]
    assert_same_rows(
        resolve_identity_groups(table("user_name string, phone string", phones)),
        expected,
    )


def test_latest_version_determines_cell_state(table):
    operations = [
        ("put", "nulled", 1, "old"),
        ("put", "nulled", 2, None),
        ("put", "deleted", 5, "x"),
        ("delete", "deleted", 5, None),
        ("put", "deleted", 4, "late"),
        ("delete", "again", 5, None),
        ("put", "again", 5, "new"),
        ("delete", "absent", 1, None),
        *[("get", key, 0, None) for key in ("nulled", "deleted", "again", "Again")],
    ]
    rows = [
        (request_id, op, key, "info", "name", *rest)
        for request_id, (op, key, *rest) in enumerate(operations)
    ]
    requests_df = table("cell_requests", rows * 2)
    live_df = cells.filter_live_cells(
        cells.newest_versions(cells.to_cell_versions(requests_df))
    )
    scanned_df = cells.scan_family(live_df, "info", ["name", "city"])
    assert_same_rows(scanned_df, [("nulled", None, None), ("again", "new", None)])
    expected_lookups = [
        (8, True, 2, None),
        (9, False, None, None),
        (10, True, 5, "new"),
        (11, False, None, None),
    ]
    assert_same_rows(
        cells.look_up_cells(requests_df.filter(F.col("op") == "get"), live_df),
        expected_lookups,
    )
