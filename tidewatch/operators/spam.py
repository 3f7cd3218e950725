"""Spam filtering by Unicode script, length limit, and an editable table of regex patterns with shared macros."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import starmap
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.markup import strip_tags
from tidewatch.functions.prefilter import contains_any, extract_literal_prefixes
from tidewatch.functions.text import HAN
from tidewatch.operators.layout import compute_once
from tidewatch.session import materialize
from tidewatch.sources.tables import from_rows

MAX_LENGTH = 10_000
# Number of patterns compiled into the query plan at a time. Larger tables take multiple passes over the reviews.
PAGE_SIZE = 1000

_MACRO_REFERENCE_PATTERN = "<[^>]+>"


def _expand_macros(entries: DataFrame) -> DataFrame:
    """Expand each pattern's macros by literal substitution, or set ``fault`` if it cannot be expanded."""
    macros = (
        entries.filter((F.col("kind") == "macro") & F.col("body").isNotNull())
        .groupBy(F.col("macro_name").alias("piece"))
        .agg(F.max_by("body", "entry_id").alias("macro_body"))
    )
    fragments = entries.filter(F.col("kind") == "pattern").select(
        F.col("entry_id").alias("pattern_id"),
        "topic",
        F.posexplode_outer(
            F.regexp_extract_all(
                "body", F.lit(f"{_MACRO_REFERENCE_PATTERN}|[^<]+|<"), 0
            )
        ).alias("place", "piece"),
    )
    text = F.when(
        F.col("piece").rlike(f"^{_MACRO_REFERENCE_PATTERN}"), F.col("macro_body")
    ).otherwise(F.col("piece"))
    ordered_texts = F.sort_array(F.collect_list(F.struct("place", text.alias("text"))))[
        "text"
    ]
    error = F.when(F.count("piece") == 0, "empty").when(
        F.count(text) < F.count("piece"), "unknown_macro"
    )
    return (
        fragments.join(macros, "piece", "left")
        .groupBy("pattern_id", "topic")
        .agg(
            F.when(error.isNull(), F.array_join(ordered_texts, "")).alias("expanded"),
            error.alias("fault"),
        )
    )


def _is_valid_regex(spark: SparkSession, regex: str) -> bool:
    try:
        spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException:
        return False
    return True


class SpamPattern(NamedTuple):
    pattern_id: int
    topic: str | None
    expanded: str


class PatternPage:
    """A page of patterns evaluated in a single pass. Patterns that fail to compile are skipped."""

    def __init__(self, spark: SparkSession, rows: Iterable[tuple]):
        self.patterns = [
            pattern
            for pattern in starmap(SpamPattern, rows)
            if _is_valid_regex(spark, pattern.expanded)
        ]

    @cached_property
    def suspect(self) -> Column:
        """Prefiltered text: ``_searched`` if it contains any pattern's literal prefix, otherwise null."""
        prefixes = {
            prefix
            for pattern in self.patterns
            for prefix in extract_literal_prefixes(pattern.expanded)
        }
        return F.when(contains_any(F.col("_searched"), prefixes), F.col("_searched"))

    @cached_property
    def tests(self) -> list[Column]:
        """One expression per pattern, in order, that evaluates to the pattern ID on a match and null otherwise."""
        text = F.col("_searched")
        prefiltered_text = F.col("_suspect")
        return [
            F.when(
                (prefiltered_text if extract_literal_prefixes(regex) else text).rlike(
                    regex
                ),
                pattern_id,
            )
            for pattern_id, _, regex in self.patterns
        ]


class _StoredPages:
    """Paginates a large pattern table, fetching one page to the driver at a time."""

    def __init__(self, patterns: DataFrame):
        self._patterns = materialize(patterns)

    def __iter__(self) -> Iterator[PatternPage]:
        remaining = self._patterns
        while rows := remaining.orderBy("pattern_id").take(PAGE_SIZE):
            yield PatternPage(remaining.sparkSession, rows)
            remaining = self._patterns.filter(F.col("pattern_id") > rows[-1].pattern_id)


@dataclass(frozen=True)
class SpamPolicy:
    """Requires a review to contain a ``script`` character, be shorter than ``max_length``, and match no pattern."""

    pages: Iterable[PatternPage] = ()
    script: str = HAN
    max_length: int = MAX_LENGTH

    @classmethod
    def from_table(
        cls, entries: DataFrame, script: str = HAN, max_length: int = MAX_LENGTH
    ) -> SpamPolicy:
        """Build a policy from a table of macros and patterns, skipping invalid patterns."""
        patterns = _expand_macros(entries).filter(F.col("fault").isNull()).drop("fault")
        first_rows = patterns.orderBy("pattern_id").take(PAGE_SIZE + 1)
        pages = (
            [PatternPage(entries.sparkSession, first_rows)]
            if len(first_rows) <= PAGE_SIZE
            else _StoredPages(patterns)
        )
        return cls(pages, script, max_length)

    def judge(self, reviews: DataFrame) -> DataFrame:
        """Add the rejection ``reason`` (null for accepted reviews) and the first matching ``pattern_id``.

        The first failed check sets the reason: ``malformed``, ``no_han``, ``too_long`` or ``pattern``. The
        script check uses the raw text; the length and pattern checks use the text with tags stripped.
        """
        results = self._search(
            reviews,
            F.lit(None).cast("bigint"),
            lambda match_exprs: F.coalesce("_found", *match_exprs),
        )
        reason = F.when(F.col("_found").isNotNull(), "pattern").otherwise(
            F.col("reason")
        )
        return results.withColumn("reason", reason).withColumnRenamed(
            "_found", "pattern_id"
        )

    def keep(self, reviews: DataFrame) -> DataFrame:
        """Return the reviews that pass every check."""
        return (
            self.judge(reviews)
            .filter(F.col("reason").isNull())
            .select(*reviews.columns)
        )

    def topics(self, spark: SparkSession) -> DataFrame:
        """Return the ``pattern_id`` and ``topic`` of each valid pattern."""
        schema = "pattern_id bigint, topic string"
        topics_df = from_rows(spark, [], schema)
        for page_index, page in enumerate(self.pages):
            previous = materialize(topics_df) if page_index else topics_df
            topics_df = previous.union(
                from_rows(spark, [pattern[:2] for pattern in page.patterns], schema)
            )
        return topics_df

    def pattern_hits(self, reviews: DataFrame) -> DataFrame:
        """Count the reviews each pattern matches: in total (``found``), first (``decided``) and exclusively (``alone``)."""
        empty_ids = F.array().cast("array<bigint>")
        results = self._search(
            reviews,
            empty_ids,
            lambda match_exprs: F.array_union("_found", F.array(*match_exprs)),
        )
        hits = (
            results.select(F.array_compact("_found").alias("ids"))
            .select(
                F.size("ids").alias("finds"),
                F.posexplode("ids").alias("place", "pattern_id"),
            )
            .groupBy("pattern_id")
            .agg(
                F.count("*").alias("found"),
                F.count_if(F.col("place") == 0).alias("decided"),
                F.count_if(F.col("finds") == 1).alias("alone"),
            )
        )
        return (
            self.topics(reviews.sparkSession).join(hits, "pattern_id", "left").fillna(0)
        )

    def _search(
        self, reviews: DataFrame, start: Column, add: Callable[[list[Column]], Column]
    ) -> DataFrame:
        """Set ``reason`` from the non-pattern checks, then accumulate pattern matches in ``_found``.

        ``start`` is the initial value of ``_found``, and ``add`` merges each page's match expressions into it.
        """
        text = F.col("_searched")
        reason = (
            F.when(F.col("review").isNull() | F.col("review_seg").isNull(), "malformed")
            .when(~F.col("review").rlike(self.script), "no_han")
            .when(F.length(text) >= self.max_length, "too_long")
        )
        cleaned = reviews.withColumn(
            "_searched", strip_tags(F.col("review"))
        ).withColumn("reason", reason)
        results = cleaned.withColumns(
            {"_searched": F.when(F.col("reason").isNull(), text), "_found": start}
        )
        for page_index, page in enumerate(self.pages):
            previous = materialize(results) if page_index else results
            prefiltered = compute_once(
                previous, reason=F.col("reason"), _searched=text, _suspect=page.suspect
            )
            results = compute_once(prefiltered, _found=add(page.tests)).drop("_suspect")
        return results.drop("_searched")


def build_pattern_report(entries: DataFrame) -> DataFrame:
    """Report each pattern's ``expanded`` text and ``status``: usable, invalid, unknown_macro or empty."""
    usable = (
        SpamPolicy.from_table(entries)
        .topics(entries.sparkSession)
        .select("pattern_id", F.lit("usable"))
    )
    report = _expand_macros(entries).join(
        usable.toDF("pattern_id", "status"), "pattern_id", "left"
    )
    return report.withColumn(
        "status", F.coalesce("fault", "status", F.lit("invalid"))
    ).drop("fault")
