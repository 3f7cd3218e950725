"""Tests for the physical plan properties that keep the main queries efficient on large tables."""

import re
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.support import data_folder, get_executed_plan
from tidewatch.plans.catalog import discover_queries
from tidewatch.session import overridden


@pytest.fixture
def query(spark):
    """Yield a function that builds a query by name with automatic broadcast joins disabled."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: discover_queries()[name](spark, data_folder("sf0.001"))


def test_review_term_matches_avoids_python_udfs_and_shuffle_by_game(query):
    plan = get_executed_plan(query("review_term_matches"))
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["msg_id"]
    assert "game_name" not in plan


def test_comment_watch_words_has_single_python_eval(query):
    assert get_executed_plan(query("comment_watch_words")).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    ["word_count", "recent_history", "log_error_rates", "item_distinct_users_approx"],
)
def test_single_shuffle_follows_map_side_reduction(query, name):
    _, map_side_plan = get_executed_plan(query(name)).split("Exchange")
    assert re.search("partial_|Partial", map_side_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(query):
    plan = get_executed_plan(query("cell_count_totals"))
    assert (
        "EqualTo(op,put)" in plan
        and "EqualTo(family,statistics)" in plan
        and "version_ms" not in plan
    )
    assert "EqualTo(family,info)" in get_executed_plan(query("cell_family_scan"))
    assert "ReadSchema: struct<line:string>" in get_executed_plan(query("word_count"))


def test_exported_files_are_sorted_when_read_in_name_order(spark, query):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(query("sorted_address_export").inputFiles())
    rows = [
        row for file in files for row in pq.read_table(urlsplit(file).path).to_pylist()
    ]
    assert len(files) > 1 and [row["sort_no"] for row in rows] == list(
        range(1, len(rows) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (row["user_name"], row["line_id"]))
