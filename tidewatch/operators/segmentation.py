"""Segment unspaced text into words using a lexicon, and fit the lexicon to a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import HAN
from tidewatch.operators.joins import share_with_tasks
from tidewatch.operators.lattice import Lattice, Trie, build_trie
from tidewatch.operators.layout import compute_once
from tidewatch.session import materialize

# A lattice uses about 100 bytes per character, so large batches of text are processed in row slices.
_SLICE_BYTES = 2**19

CompiledLexicon = tuple[Trie, pa.Array, np.ndarray]
SegmentFn = Callable[[Lattice, np.ndarray], pa.Array]


def build_lexicon_entries(word_lists: DataFrame) -> DataFrame:
    """Deduplicate lexicon entries by ``word``, using the maximum frequency (at least 1) as ``weight``."""
    lexicon_words = word_lists.filter(
        (F.col("list_name") == "lexicon") & (F.col("word") != "")
    )
    return lexicon_words.groupBy("word").agg(
        F.greatest(F.max("freq"), F.lit(1)).cast("double").alias("weight")
    )


def parse_dictionary_entries(lines: DataFrame) -> DataFrame:
    """Parse each dictionary ``line`` into a word and optional frequency, then apply :func:`build_lexicon_entries`."""
    fields = F.split(F.trim("line"), r"\s+")
    parsed = lines.select(
        F.get(fields, 0).alias("word"),
        F.get(fields, 1).try_cast("bigint").alias("freq"),
    )
    return build_lexicon_entries(parsed.withColumn("list_name", F.lit("lexicon")))


def _compile_lexicon(entries: pa.Table) -> CompiledLexicon:
    """Return the trie, words and log probabilities for ``entries``. Out-of-vocabulary tokens have weight 1."""
    words = entries["word"].combine_chunks()
    weights = entries["weight"].to_numpy()
    log_probs = np.log(np.append(weights, 1.0) / max(weights.sum(), 2.0))
    return build_trie(words.to_pylist()), words, log_probs


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // _SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


class Lexicon:
    """A tokenizer backed by a table of ``word`` and ``weight``.

    Each worker holds the lexicon as a trie, so text is tokenized without a shuffle. Tabs are treated as spaces.
    """

    def __init__(self, entries: DataFrame):
        self._compiled = share_with_tasks(entries, _compile_lexicon)

    @classmethod
    def from_word_lists(cls, word_lists: DataFrame) -> Lexicon:
        return cls(build_lexicon_entries(word_lists))

    def cut_longest(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``tokens`` using forward maximum matching, falling back to an ASCII run, then a single character."""
        return self._cut(
            df,
            text_col,
            "tokens",
            "array<string>",
            lambda lattice, _: lattice.longest_cut(),
        )

    def cut_for_search(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``tokens`` from :meth:`cut_longest`, plus lexicon words of two or more characters nested in its words.

        Each token has a ``word``, a code point offset ``start_at`` and an ``is_inner`` flag. Tokens are sorted
        by offset and length.
        """
        result_type = "array<struct<word: string, start_at: int, is_inner: boolean>>"
        return self._cut(
            df, text_col, "tokens", result_type, lambda lattice, _: lattice.search_cut()
        )

    def cut_most_probable(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the most probable unigram segmentation as ``tokens`` and its log probability as ``best_score``."""
        result_type = "struct<best_score: double, tokens: array<string>>"
        return self._cut(df, text_col, "_cut", result_type, Lattice.best_cut).select(
            *df.columns, "_cut.*"
        )

    def expected_uses(self, run_counts: DataFrame) -> DataFrame:
        """Return partial sums of each ``word``'s expected count (``uses``) over a table of ``run`` and ``copies``."""
        get_compiled = self._compiled

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trie, words, log_probs = get_compiled()
            for batch in batches:
                for row_slice in _iter_slices(batch["run"]):
                    lattice = Lattice(batch["run"][row_slice], trie)
                    counts = lattice.expected_uses(
                        log_probs, batch["copies"][row_slice].to_numpy()
                    )
                    nonzero_ids = np.flatnonzero(counts)
                    yield pa.record_batch(
                        [words.take(nonzero_ids), counts[nonzero_ids]],
                        names=["word", "uses"],
                    )

        return run_counts.mapInArrow(
            compute_expected_counts, "word string, uses double"
        )

    def _cut(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str,
        result_type: str,
        segment_fn: SegmentFn,
    ) -> DataFrame:
        get_compiled = self._compiled

        @F.arrow_udf(result_type)
        def segment(texts: pa.Array) -> pa.Array:
            trie, _, log_probs = get_compiled()
            return pa.concat_arrays(
                [
                    segment_fn(Lattice(texts[row_slice], trie), log_probs)
                    for row_slice in _iter_slices(texts)
                ]
            )

        return compute_once(
            df,
            **{
                output_col: segment(
                    F.replace(F.make_valid_utf8(text_col), F.lit("\t"), F.lit(" "))
                )
            },
        )


def reestimate_lexicon(
    corpus: DataFrame, text_col: str, entries: DataFrame, iterations: int = 3
) -> DataFrame:
    """Fit the weights of the Han words in ``entries`` to a corpus by expectation-maximization.

    The vocabulary is those words plus every Han character in the corpus. Each iteration sets a word's weight
    to 1 plus its expected count over all segmentations of each run of Han characters. Duplicate runs are
    segmented only once.
    """
    han_runs = corpus.select(
        F.explode(F.regexp_extract_all(text_col, F.lit(f"{HAN}+"), 0)).alias("run")
    )
    run_counts = materialize(han_runs.groupBy("run").agg(F.count("*").alias("copies")))
    characters = run_counts.select(
        F.explode(F.split("run", "")).alias("word"), F.lit(1.0).alias("weight")
    )
    han_words = entries.filter(F.col("word").rlike(rf"^{HAN}+\z"))
    weights = (
        han_words.unionByName(characters)
        .groupBy("word")
        .agg(F.max("weight").alias("weight"))
    )
    for _ in range(iterations):
        weights = materialize(weights)
        partial_counts = (
            Lexicon(weights)
            .expected_uses(run_counts)
            .union(weights.select("word", F.lit(1.0)))
        )
        weights = partial_counts.groupBy("word").agg(F.sum("uses").alias("weight"))
    return weights
