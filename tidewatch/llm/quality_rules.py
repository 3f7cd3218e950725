"""Heuristic quality rules, evaluated as a cascade that short-circuits on a document's first rejection.

Profiling a sample gives the cost of each metric and shows which rules reject which documents. The rules are then
ordered by rejections per unit cost, conditional on the preceding rules (Babu et al., "Adaptive ordering of pipelined
stream filters", 2004). The order affects performance, never whether a document is kept. All rules are row-level
Spark SQL expressions, so the documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import bind, has_word, index_range, sanitize_text, words
from tidewatch.operators.layout import sample_by_id

WINDOW_WORDS = 3
SAMPLE_DOCUMENTS = 1000
# Cost of evaluating a rule once its metrics have been computed.
_COMPARISON_NANOSECONDS = 10.0


def _characters(character_class: str) -> Callable[[Column], Column]:
    return lambda text: F.length(text) - F.length(
        F.regexp_replace(text, f"{character_class}+", "")
    )


def _count_duplicate_lines(text: Column) -> Column:
    return bind(
        F.filter(F.split(text, "\n"), has_word),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` occurs more than once. Items must sort primarily by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i + 1)))
            | (key(item) == key(F.get(sorted_items, i - 1))),
        )

    return bind(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact match."""

    def find_repeated_ngram_starts(tokens: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

        def resolve_ngram(packed_hash: Column) -> Column:
            start = packed_hash.bitwiseAND(2**31 - 1).cast("int")
            return F.struct(
                F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
            )

        starts = index_range(F.size(tokens) - (WINDOW_WORDS - 1))
        packed_hashes = F.transform(
            starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31) + start
        )
        candidates = F.transform(
            _find_duplicates_by_key(packed_hashes, lambda item: F.shiftright(item, 31)),
            resolve_ngram,
        )
        return F.sort_array(
            _find_duplicates_by_key(candidates, lambda item: item["words"])["start"]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    return bind(bind(words(text), find_repeated_ngram_starts), count_covered_words)


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": lambda text: F.length(
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    ),
    "n_symbols": _characters("[#*$%&|<>]"),
    "n_capitals": _characters(r"\p{Lu}"),
    "n_non_letters": _characters(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
    "n_lines": lambda text: F.size(F.filter(F.split(text, "\n"), has_word)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule. The ``rejects`` predicate takes one column per :data:`METRICS` key listed in ``measures``."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def test(self, metrics: Mapping[str, Column] | DataFrame) -> Column:
        return self.rejects(*(metrics[name] for name in self.measures))


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda n_words: n_words < 50),
    Rule(
        "repeated_words",
        ("n_repeat_words", "n_words"),
        lambda n_repeated, n_words: 100 * n_repeated > 50 * n_words,
    ),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "symbols",
        ("n_symbols", "n_words"),
        lambda n_symbols, n_words: 100 * n_symbols > 15 * n_words,
    ),
    Rule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda n_capitals, n_chars: 100 * n_capitals > 30 * n_chars,
    ),
    Rule(
        "few_letters",
        ("n_non_letters", "word_chars"),
        lambda n_non_letters, n_chars: 100 * n_non_letters > 50 * n_chars,
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda n_chars, n_words: ~n_chars.between(2 * n_words, 20 * n_words),
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda n_repeated, n_lines: 100 * n_repeated > 70 * n_lines,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: the mean runtime of each metric, and the number of documents each set of rules rejects."""

    nanoseconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule], known: Collection[str] = ()) -> list[Rule]:
        """Order rules greedily by rejections of remaining documents per unit cost of the metrics not yet computed."""
        pending_rules, computed_metrics, remaining_counts, ordered_rules = (
            list(rules),
            set(known),
            dict(self.rejections),
            [],
        )

        def rejections_per_cost(rule: Rule) -> float:
            # A pseudocount of 0.5 ranks the cheapest first among rules that reject no remaining sample documents.
            rejected = 0.5 + sum(
                count for names, count in remaining_counts.items() if rule.name in names
            )
            cost = sum(
                self.nanoseconds[name]
                for name in rule.measures
                if name not in computed_metrics
            )
            return rejected / (cost + _COMPARISON_NANOSECONDS)

        while pending_rules:
            best_rule = max(pending_rules, key=rejections_per_cost)
            pending_rules.remove(best_rule)
            ordered_rules.append(best_rule)
            computed_metrics.update(best_rule.measures)
            remaining_counts = {
                names: count
                for names, count in remaining_counts.items()
                if best_rule.name not in names
            }
        return ordered_rules


def _compute_metric(name: str) -> Column:
    return METRICS[name](sanitize_text()).cast("long")


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_DOCUMENTS
) -> RuleProfile:
    """Evaluate every rule on about ``sample_size`` documents, timing each metric on the executors."""

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    metric_names = list(dict.fromkeys(name for rule in rules for name in rule.measures))
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample_df = sample_by_id(docs.select("doc_id", "text"), "doc_id", fraction, seed=0)
    timed_df = sample_df.select(
        *[
            F.array(nano_time(), _compute_metric(name), nano_time()).alias(name)
            for name in metric_names
        ]
    )
    metrics = {name: timed_df[name][1] for name in metric_names}
    failed_rules = F.array_compact(
        F.array(*[F.when(rule.test(metrics), rule.name) for rule in rules])
    )
    stats = (
        timed_df.groupBy(failed_rules.alias("rules"))
        .agg(
            F.count("*").alias("documents"),
            *[
                F.sum(timed_df[name][2] - timed_df[name][0]).alias(name)
                for name in metric_names
            ],
        )
        .collect()
    )
    n_sampled = max(sum(row.documents for row in stats), 1)
    return RuleProfile(
        {name: sum(row[name] for row in stats) / n_sampled for name in metric_names},
        {frozenset(row.rules): row.documents for row in stats},
    )


def first_rejection(rules: Sequence[Rule], known: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Metrics are computed lazily on first use."""
    if not rules:
        return F.lit(None).cast("string")
    missing_metric = next(
        (name for name in rules[0].measures if name not in known), None
    )
    if missing_metric:
        return bind(
            _compute_metric(missing_metric),
            lambda value: first_rejection(rules, {**known, missing_metric: value}),
        )
    return F.when(rules[0].test(known), rules[0].name).otherwise(
        first_rejection(rules[1:], known)
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics named in ``report``, which are computed for every document.

    If several rules would reject a document, ``rejected_by`` names the first one evaluated, which depends on profiled
    timings. Null text is treated as empty and therefore too short. Rows are evaluated independently, including
    duplicates. Existing columns are preserved unless an added column has the same name.
    """
    ordered_rules = profile_rules(docs, rules, sample_size).order(rules, known=report)
    metrics_df = docs.withColumns({name: _compute_metric(name) for name in report})
    evaluated_df = metrics_df.withColumn(
        "rejected_by",
        first_rejection(ordered_rules, {name: F.col(name) for name in report}),
    )
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that :func:`apply_rules` would mark as ``kept``, unchanged."""
    return docs.filter(
        first_rejection(
            profile_rules(docs, rules, sample_size).order(rules), {}
        ).isNull()
    )
