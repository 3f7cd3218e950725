"""Exact Jaccard similarity self-join of documents on their word shingles.

Candidate pairs come from joining documents on their prefix shingles, ordered rarest first. Length, positional and
suffix filters prune most candidates using a few summary values (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008), and each remaining pair is verified once against its full shingle sets.
Documents with identical sets form an equivalence class, represented in the join by its smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.shingles import (
    PARITY_COLUMNS,
    select_texts_with_ids,
    pack_shingle_sets,
    compute_rare_first_prefixes,
)
from tidewatch.operators.components import connected_components
from tidewatch.operators.joins import salted_join
from tidewatch.session import scratch_tables, store

SHINGLE_WORDS = 5
THRESHOLD = 0.8


class _PrefixJoin:
    """Stages of the prefix-filtered similarity join. ``keep`` materializes DataFrames that are reused.

    Most joins here look up one small materialized row per key, so adaptive query execution can handle skewed
    keys. Many-to-many joins and joins that attach full shingle sets are salted.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        keep: Callable[[DataFrame], DataFrame],
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.keep = keep
        self.documents = keep(compute_rare_first_prefixes(docs, width, self.threshold))
        self.classes = keep(
            self.documents.filter(F.size("prefix") > 0)
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"))
        )
        self.entries = keep(self._entries())
        candidate_ids = self.entries.select(
            F.col("entry.id").alias("doc_id")
        ).distinct()
        texts = select_texts_with_ids(docs).join(
            candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi"
        )
        self.sets = keep(
            pack_shingle_sets(
                texts.groupBy("doc_id").agg(F.max("text").alias("text")), width
            )
        )

    def _largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match a set of ``size``, given ``overlap`` shared shingles."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            F.call_function(
                "div", overlap * (numerator + denominator), F.lit(numerator)
            )
            - size
        )

    def _entries(self) -> DataFrame:
        """Return the prefix entries that could form a pair, each with its ``key`` and that key's two ``pivots``."""
        max_match_size = self._largest_partner(F.col("remaining"), F.col("size")).alias(
            "reach"
        )
        entries = self.classes.select("id", "size", F.inline("prefix")).select(
            "key",
            F.struct("id", "size", "remaining", max_match_size, *PARITY_COLUMNS).alias(
                "entry"
            ),
        )
        entry = F.col("entry")
        # The entry with the largest reach is a cluster's original, if any; a random entry represents the majority.
        best_pivot = F.min_by(entry, F.struct(-entry.reach, entry.id))
        random_pivot = F.min_by(entry, F.xxhash64(entry.id))
        keys = entries.groupBy("key").agg(
            F.count("*").alias("members"),
            F.min(entry.size).alias("least_size"),
            F.max(entry.reach).alias("most_reach"),
            F.array(best_pivot, random_pivot).alias("pivots"),
        )
        keys = self.keep(
            keys.filter(
                (F.col("members") > 1) & (F.col("most_reach") >= F.col("least_size"))
            )
        )
        can_match = (entry.reach >= F.col("least_size")) & (
            entry.size <= F.col("most_reach")
        )
        return (
            entries.join(keys, "key").filter(can_match).select("key", "entry", "pivots")
        )

    def candidates(self, entry_pairs: DataFrame) -> DataFrame:
        """Return the distinct id pairs ``a < b`` whose ``entry`` and ``other`` pass all filters.

        The bounds hold at the first shingle two sets share, which guarantees that no matching pair is missed.
        """
        x, y = F.col("entry"), F.col("other")
        shorter = F.least(x.size, y.size)
        longer = F.greatest(x.size, y.size)
        length_filter = (
            shorter * self.threshold.denominator >= longer * self.threshold.numerator
        )
        positional_filter = (y.size <= x.reach) & (x.size <= y.reach)
        # Each differing parity bit implies at least one shingle that is in only one of the two suffixes.
        unmatched = sum(
            F.bit_count(x[name].bitwiseXOR(y[name])) for name in PARITY_COLUMNS
        )
        suffix_filter = y.size <= self._largest_partner(
            F.shiftright(x.remaining + y.remaining - unmatched, 1), x.size
        )
        filtered = entry_pairs.filter(
            (x.id != y.id) & length_filter & positional_filter & suffix_filter
        )
        return filtered.select(
            F.least(x.id, y.id).alias("a"), F.greatest(x.id, y.id).alias("b")
        ).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the materialized ``pairs`` that meet the threshold, with their ``overlap`` and ``union`` sizes."""

        def compute_overlap(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.zeros((2, len(batch)), np.int64)
                for row, packed_sets in enumerate(batch["both"]):
                    merged = np.sort(
                        np.frombuffer(packed_sets.as_buffer(), np.uint64), kind="stable"
                    )
                    overlap = np.count_nonzero(merged[1:] == merged[:-1])
                    sizes[:, row] = overlap, len(merged) - overlap
                yield pa.record_batch(
                    [batch["a"], batch["b"], *sizes], ["a", "b", "overlap", "union"]
                )

        for side in ("a", "b"):
            pairs = salted_join(pairs, self.sets.toDF(side, f"set_{side}"), [side])
        joined = pairs.select("a", "b", F.concat("set_a", "set_b").alias("both"))
        overlaps = joined.mapInArrow(
            compute_overlap, "a bigint, b bigint, overlap bigint, union bigint"
        )
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return overlaps.filter(
            F.col("overlap") * denominator >= F.col("union") * numerator
        )

    def components(self) -> DataFrame:
        """Compute the similarity graph's connected components without enumerating every edge in a cluster.

        Comparing each entry with its key's pivots connects a near-duplicate cluster in linear time. After that,
        only entries outside their key's largest group need to be compared with the others.
        """
        keep = self.keep
        pivot_pairs = keep(
            self.candidates(
                self.entries.select("entry", F.explode("pivots").alias("other"))
            )
        )
        groups = connected_components(self.verified(pivot_pairs))

        labelled = self.entries.join(
            groups, F.col("entry.id") == F.col("vertex"), "left"
        )
        labelled = keep(
            labelled.select(
                "key", "entry", F.coalesce("component", "entry.id").alias("group")
            )
        )
        largest = F.max_by("group", F.struct("count", "group")).alias("largest")
        key_stats = (
            labelled.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(largest, F.count("*").alias("groups"))
        )
        multi_group = keep(
            labelled.join(keep(key_stats.filter(F.col("groups") > 1)), "key")
        )
        minority_entries = multi_group.filter(F.col("group") != F.col("largest"))
        others = multi_group.select(
            "key", F.col("entry").alias("other"), F.col("group").alias("other_group")
        )
        is_canonical_pair = (F.col("other_group") == F.col("largest")) | (
            F.col("other_group") < F.col("group")
        )
        entry_pairs = salted_join(minority_entries, others, ["key"]).filter(
            is_canonical_pair
        )
        cross_group_edges = self.verified(
            keep(
                self.candidates(entry_pairs).join(pivot_pairs, ["a", "b"], "left_anti")
            )
        )
        return connected_components(cross_group_edges.select("a", "b").union(groups))

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``class_id``, the smallest id with the same non-empty set."""
        joined = self.documents.join(
            self.classes.select("fingerprint", "id"), "fingerprint", "left"
        )
        return joined.groupBy("doc_id").agg(
            F.max("size").alias("n_shingles"),
            F.min(F.coalesce("id", "doc_id")).alias("class_id"),
        )


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents belonging to each set.

    Pairs have class ids ``a < b`` and their ``overlap`` and ``union`` sizes. Members have ``doc_id``, ``n_shingles``
    and ``class_id``. The pair count is quadratic in the size of a near-duplicate cluster, so unless you need the
    pairs themselves, prefer :func:`find_near_duplicate_groups`, which also documents the matching rules.
    """
    with scratch_tables(docs.sparkSession) as keep:
        join = _PrefixJoin(docs, width, threshold, keep)
        entries = join.entries.select("key", "entry")
        entry_pairs = salted_join(entries, entries.toDF("key", "other"), ["key"])
        pairs = keep(
            join.candidates(entry_pairs.filter(F.col("entry.id") < F.col("other.id")))
        )
        return store(join.verified(pairs)), store(join.members())


def find_near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingles are its distinct n-grams of ``width`` words, with A to Z lower-cased; a shorter text is
    one shingle. Two documents are connected if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A text that is null or has no words has an empty set and matches nothing. Rows that share a ``doc_id`` are
    treated as duplicates and produce one row; rows with a null id are dropped. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as keep:
        join = _PrefixJoin(docs, width, threshold, keep)
        grouped = join.members().join(
            join.components(), F.col("class_id") == F.col("vertex"), "left"
        )
        return store(
            grouped.select(
                "doc_id",
                "n_shingles",
                F.coalesce("component", "class_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows whose near-duplicate group contains a smaller ``doc_id``, leaving the other rows unchanged."""
    groups = find_near_duplicate_groups(docs, width, threshold)
    duplicates = groups.filter(F.col("component_id") != F.col("doc_id")).select(
        "doc_id"
    )
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
