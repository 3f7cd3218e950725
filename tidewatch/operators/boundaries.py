"""A word boundary model, trained on segmented text by aggregation and applied row by row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import HAN_RANGE, sliding
from tidewatch.operators.joins import prepare_lookup_table, share_with_tasks
from tidewatch.operators.lattice import code_points_to_strings
from tidewatch.operators.segmentation import Lexicon
from tidewatch.session import store

# Pseudo-count given to the overall boundary rate when smoothing the rate of a rare character.
_PRIOR_WEIGHT = 2
_CODE_POINTS = 0x110000
_MODEL_COLUMNS = "before int, after int, log_odds double"


def _extract_char_pairs(df: DataFrame, segmented_col: str) -> DataFrame:
    """Return ``before``, ``after`` and ``cut`` for each pair of adjacent code points in tab-separated text."""
    characters = df.select(
        F.split(F.regexp_replace(segmented_col, "\t\t+", "\t"), "").alias("all")
    )
    is_boundary = F.col("b") == "\t"
    after = F.when(is_boundary, F.col("c")).otherwise(F.col("b"))
    return (
        characters.select(F.inline(sliding("all", ["a", "b", "c"])))
        .where((F.col("a") != "\t") & after.isNotNull())
        .select(
            F.ascii("a").alias("before"),
            F.ascii(after).alias("after"),
            is_boundary.alias("cut"),
        )
    )


def _log_odds(rates: Column, prior: float) -> Column:
    """Return an aggregate expression for the log odds of the mean of ``rates``, smoothed towards ``prior``."""
    rate = (F.coalesce(F.sum(rates), F.lit(0)) + _PRIOR_WEIGHT * prior) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    return F.log(rate / (1 - rate))


class _Gaps(NamedTuple):
    """Concatenated texts with tabs removed. The flags describe the gap before each code point."""

    codes: np.ndarray
    row: np.ndarray
    inside_text: np.ndarray
    had_tab: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Gaps:
        codes = np.frombuffer(
            "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        non_tab_idx = np.flatnonzero(codes != ord("\t"))
        row_idx = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())[
            non_tab_idx
        ]
        return cls(
            codes[non_tab_idx],
            row_idx,
            np.diff(row_idx, prepend=-1) == 0,
            np.diff(non_tab_idx, prepend=-1) > 1,
        )

    def tokens(self, is_boundary: np.ndarray, num_rows: int) -> pa.Array:
        starts = np.flatnonzero(is_boundary | ~self.inside_text)
        offsets = pa.array(
            np.searchsorted(self.row[starts], np.arange(num_rows + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, code_points_to_strings(self.codes, starts)
        )


class _Scorer:
    """An array-backed copy of the model table for vectorized scoring."""

    def __init__(self, table: pa.Table):
        before, after = (
            table[name].fill_null(-1).to_numpy().astype(np.int64)
            for name in ("before", "after")
        )
        self._rows = pd.Index(self._key(before, after))
        self._log_odds = np.append(table["log_odds"].to_numpy(), 0.0)

    @staticmethod
    def _key(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return (before + 1) * (_CODE_POINTS + 1) + after + 1

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        """Predict whether there is a word boundary before each code point."""
        after = codes.astype(np.int64)
        wildcard = np.full_like(after, -1)
        keys = (
            self._key(left, right)
            for left in (wildcard, np.roll(after, 1))
            for right in (wildcard, after)
        )
        return sum(self._log_odds[self._rows.get_indexer(key)] for key in keys) >= 0


class BoundaryModel:
    """A model of the probability of a word boundary between two characters.

    A frequent pair is classified by its own counts. A rare or unseen pair backs off to how often words end
    with its first character and begin with its second, counted over distinct pairs so that a few frequent
    words do not dominate.

    The model is a table of additive ``log_odds``: an intercept row, one row per code point ``before`` or ``after``
    a gap, and one per pair that overrides its characters' prediction. Other pairs need no row, which keeps it small.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        self._scorer = share_with_tasks(table, _Scorer)

    @classmethod
    def train(
        cls, df: DataFrame, segmented_col: str, path: str | None = None
    ) -> BoundaryModel:
        """Train on a column of tab-separated tokens, and save the model if a ``path`` is given."""
        gaps = _extract_char_pairs(df, segmented_col).groupBy("before", "after")
        pairs = store(
            gaps.agg(F.count("*").alias("seen"), F.count_if("cut").alias("cuts"))
        )
        rate = F.col("cuts") / F.col("seen")
        intercept = pairs.agg(_log_odds(rate, 0.5)).first()[0]
        weight = _log_odds(rate, float(1 / (1 + np.exp(-intercept)))) - intercept
        char_weights = pairs.groupingSets(
            [["before"], ["after"]], "before", "after"
        ).agg(weight.alias("log_odds"))
        char_weights = prepare_lookup_table(char_weights)

        scored_pairs = pairs
        for side in ("before", "after"):
            scored_pairs = scored_pairs.join(
                char_weights.select(side, F.col("log_odds").alias(f"{side}_odds")), side
            )
        backoff_score = intercept + F.col("before_odds") + F.col("after_odds")
        is_boundary = (F.col("cuts") + 1 / (1 + F.exp(-backoff_score))) / (
            F.col("seen") + 1
        ) >= 0.5
        correction = (F.when(is_boundary, 1).otherwise(-1) - backoff_score).alias(
            "log_odds"
        )
        overrides = scored_pairs.where(is_boundary != (backoff_score >= 0)).select(
            "before", "after", correction
        )

        intercept_row = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(None), F.lit(None), F.lit(intercept)
        )
        return cls(store(overrides.union(char_weights).union(intercept_row), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoundaryModel:
        return cls(spark.read.schema(_MODEL_COLUMNS).parquet(path))

    def cut(self, df: DataFrame, key: str, text_col: str) -> DataFrame:
        """Return each row's ``key`` and the predicted ``tokens`` of ``text_col``. Tabs are stripped before scoring."""
        return df.select(key, self._tokens(F.col(text_col), only_lone_han=False))

    def join_unknown_words(self, df: DataFrame, key: str) -> DataFrame:
        """Merge adjacent single-character Han ``tokens`` left by a lexicon where the model predicts one word."""
        return df.select(
            key, self._tokens(F.array_join("tokens", "\t"), only_lone_han=True)
        )

    def accuracy(self, df: DataFrame, segmented_col: str) -> float | None:
        """Return the fraction of character gaps in tab-separated text that the model classifies correctly."""
        scorer = self._scorer

        @F.arrow_udf("struct<right: bigint, gaps: bigint>")
        def count_correct(texts: pa.Array) -> pa.Array:
            gaps = _Gaps.of(texts)
            is_correct = gaps.inside_text & (scorer().cuts(gaps.codes) == gaps.had_tab)
            counts = [
                np.bincount(gaps.row[mask], minlength=len(texts))
                for mask in (is_correct, gaps.inside_text)
            ]
            return pa.StructArray.from_arrays(counts, ["right", "gaps"])

        gap_counts = df.select(
            count_correct(_sanitize_utf8(F.col(segmented_col))).alias("tally")
        )
        return gap_counts.agg(
            F.try_divide(F.sum("tally.right"), F.sum("tally.gaps"))
        ).first()[0]

    def _tokens(self, text: Column, only_lone_han: bool) -> Column:
        scorer = self._scorer

        @F.arrow_udf("array<string>")
        def tokenize(texts: pa.Array) -> pa.Array:
            gaps = _Gaps.of(texts)
            is_boundary = scorer().cuts(gaps.codes)
            if only_lone_han:
                is_start = gaps.had_tab | ~gaps.inside_text
                is_lone_han = (
                    is_start
                    & np.roll(is_start, -1)
                    & (gaps.codes >= HAN_RANGE.start)
                    & (gaps.codes < HAN_RANGE.stop)
                )
                is_boundary = np.where(
                    is_lone_han & np.roll(is_lone_han, 1), is_boundary, is_start
                )
            return gaps.tokens(is_boundary, len(texts))

        return tokenize(_sanitize_utf8(text)).alias("tokens")


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def segment_with_unknown_words(
    df: DataFrame, key: str, text_col: str, lexicon: Lexicon, model: BoundaryModel
) -> DataFrame:
    """Segment text into ``tokens`` with a general dictionary, using ``model`` to merge out-of-vocabulary words."""
    return model.join_unknown_words(
        lexicon.cut_most_probable(df.select(key, text_col), text_col), key
    )
