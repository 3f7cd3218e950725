import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import read_table_rows, split_words
from tests.support import (
    assert_same_rows,
    data_folder,
    get_executed_plan,
    to_row_tuples,
)
from tidewatch.llm.mixing import assign_copies, mix_documents, plan_mix
from tidewatch.llm.queries import build_cyclic_weights, source_mix

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes, weights):
    """Compute weighted targets, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def group_by_source(df):
    grouped = defaultdict(list)
    for row in df.toArrow().to_pylist():
        grouped[row["source"]].append(row)
    return grouped


def assert_near_targets(grouped, weights):
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in grouped.items()
    }
    for source, target in expected_targets(sizes, weights).items():
        rows = grouped[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(0 <= row["copies"] <= 3 for row in rows)
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 0.01


def test_sampling_rates_are_tilted_by_size_and_meet_targets(table):
    counts = {"hot": 900, "B": 150, "a": 2, "é": 170, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "w " * (doc_id * 37 % 90))
        for doc_id, source in enumerate(sources)
    ]
    docs = table(
        SOURCE_DOCS_SCHEMA,
        [*rows, (-1, "hot", "w " * 20_000), (-2, "void", None), (-3, "void", "")],
    )
    plan = plan_mix(docs, build_cyclic_weights(docs))
    grouped = group_by_source(assign_copies(docs, plan))
    assert_near_targets(grouped, {"B": 1, "a": 2, "hot": 3, "void": 1, "é": 2, None: 3})
    for source, tilt in to_row_tuples(plan.select("source", "tilt")):
        source_rows = grouped[source]
        assert sum(row["size"] * row["rate"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], abs=0.01
        )
        assert all(
            row["rate"] == pytest.approx(math.exp(min(tilt * row["size"], math.log(3))))
            for row in source_rows
        )

    mixed = mix_documents(docs, plan)
    copies = {
        row["doc_id"]: row["copies"]
        for source_rows in grouped.values()
        for row in source_rows
    }
    assert Counter(row[0] for row in to_row_tuples(mixed)) == Counter(copies)
    assert not any(
        operator in get_executed_plan(mixed)
        for operator in ("Python", "Arrow", "hashpartitioning")
    )
    repartitioned = docs.repartition(3)
    assert_same_rows(
        mix_documents(
            repartitioned, plan_mix(repartitioned, build_cyclic_weights(repartitioned))
        ),
        mixed,
    )


def test_handles_unweighted_sources_duplicate_rows_null_ids_and_column_collisions(
    table, join_strategy
):
    rows = [
        (1, "a", "x y", 0, 0),
        (1, "a", "x y", 0, 0),
        (None, None, "x y z w", 0, 0),
        (2, "off", "x " * 8, 0, 0),
    ]
    docs = table(f"{SOURCE_DOCS_SCHEMA}, size int, copies int", rows)
    plan = plan_mix(
        docs,
        table(
            WEIGHTS_SCHEMA,
            [("a", 0.5), ("a", 0.5), (None, 1.0), ("off", None), ("absent", 5.0)],
        ),
    )
    assert_same_rows(mix_documents(docs, plan), rows[:3] * 2)


def test_empty_input_returns_empty_mix(table):
    docs = table(SOURCE_DOCS_SCHEMA, [])
    assert assign_copies(docs, plan_mix(docs, build_cyclic_weights(docs))).count() == 0


def test_query_samples_each_source_close_to_target(spark):
    grouped = group_by_source(source_mix(spark, data_folder("sf0.01")))
    assert_near_targets(
        grouped, {source: i % 3 + 1 for i, source in enumerate(sorted(grouped))}
    )
    result = [row for rows in grouped.values() for row in rows]
    assert all(row["taken"] == row["size"] * row["copies"] for row in result)
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows("sf0.01", "documents")
    }
    assert {row["doc_id"]: row["size"] for row in result} == sizes
