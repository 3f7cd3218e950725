import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_reference_sql,
    generate_text,
    read_table_rows,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    get_executed_plan,
    random_texts,
    to_row_tuples,
)
from tidewatch.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    RuleProfile,
    apply_rules,
    first_rejection,
    filter_by_rules,
    profile_rules,
)
from tidewatch.llm.queries import quality_verdicts

REPORT_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_hand_computed_values(table):
    texts = ["a b c a b c d", "a a a a", "a a a", "x <y>\n\nx <y>\n \nx <y> ", None]
    result = apply_rules(
        table(DOCS_SCHEMA, enumerate(texts)), report=REPORT_METRICS
    ).select("doc_id", *REPORT_METRICS)
    expected = [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
        (3, 6, 12, 6, 1, 6),
        (4, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(result, expected)


def test_edge_case_texts_match_reference_sql(table):
    docs = table(
        DOCS_SCHEMA,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts([*"ab É#😀  \n\t ", "ab ", "a b "], 150, 300),
            ]
        ),
    )
    expected = [
        (*row[:6], row[7])
        for row in run_reference_sql("quality_verdicts", docs.toArrow())
    ]
    assert_same_rows(
        apply_rules(docs, report=REPORT_METRICS).select(
            "doc_id", *REPORT_METRICS, "kept"
        ),
        expected,
    )


def test_each_rule_rejects_matching_low_quality_text(table):
    clean_text = generate_text(200, 0)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(49, 1),
        "repeated_words": f"{generate_text(40, 2)} " * 2,
        "symbols": clean_text.replace(" ", "* "),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "word_length": " ".join(
            generate_text(12, seed).replace(" ", "") for seed in range(60)
        ),
        "repeated_lines": clean_text + "\nshare" * 10,
    }
    docs = table(
        "doc_id bigint, expected string, text string",
        [(0, *item) for item in texts_by_rule.items()],
    )
    assert_same_rows(
        apply_rules(docs).select("expected", "rejected_by"),
        [(name, name) for name in texts_by_rule],
    )
    filtered_docs = filter_by_rules(docs)
    assert to_row_tuples(filtered_docs) == [(0, None, clean_text)]
    assert not any(
        operator in get_executed_plan(filtered_docs)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    rules = [
        Rule(name, (metric,), F.isnull)
        for name, metric in zip("abcd", ("slow", "quick", "twin", "quick"))
    ]
    rejections = {
        frozenset("a"): 50,
        frozenset("bc"): 20,
        frozenset("d"): 1,
        frozenset(): 900,
    }
    profile = RuleProfile({"slow": 9000.0, "quick": 1000.0, "twin": 1100.0}, rejections)
    assert [rule.name for rule in profile.order(rules)] == list("bdac")
    assert profile.order(rules, known=["slow"])[0].name == "a"


def test_profile_rules_measures_cost_and_selectivity(table):
    docs = table(
        DOCS_SCHEMA,
        [
            (doc_id, generate_text(10 if doc_id % 4 == 0 else 3000, doc_id))
            for doc_id in range(40)
        ],
    )
    profile = profile_rules(docs, DEFAULT_RULES)
    assert profile.rejections == {frozenset(): 30, frozenset(["too_short"]): 10}
    assert profile.nanoseconds["n_repeat_words"] > profile.nanoseconds["n_lines"] > 0


def test_rules_short_circuit_after_first_rejection(table):
    raising_rule = Rule(
        "never", ("n_lines",), lambda _: F.raise_error("reached").cast("boolean")
    )
    rejected_by = first_rejection([DEFAULT_RULES[0], raising_rule], {})
    assert to_row_tuples(table(DOCS_SCHEMA, [(1, "short")]).select(rejected_by)) == [
        ("too_short",)
    ]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(table):
    schema = f"{DOCS_SCHEMA}, kept string, n_words string, rules string"
    docs = table(schema, [(None, generate_text(60, 0), "x", "y", "z")] * 2)
    assert (
        to_row_tuples(
            apply_rules(docs, report=["n_words"]).select("kept", "n_words", "rules")
        )
        == [(True, 60, "z")] * 2
    )
    assert apply_rules(table(schema, [])).count() == 0


def test_query_matches_reference_sql_and_labels(spark):
    result = quality_verdicts(spark, data_folder("sf0.01")).toArrow()
    assert_same_rows(
        result,
        run_reference_sql(
            "quality_verdicts",
            pa.Table.from_pylist(read_table_rows("sf0.01", "documents")),
        ),
    )
    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in read_table_rows("sf0.01", "labels")
    }
    labelled_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labelled_rows
    ) >= 0.99 * len(labelled_rows)
