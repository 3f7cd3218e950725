"""Approximate nearest neighbour search by cosine similarity, using windows on multiple shifted Hilbert curves.

Vectors that are close on a curve are close in space, and each curve misses different close pairs (Liao, Lopez
and Leutenegger, "High dimensional similarity search with space filling curves", 2001). Every vector is mapped to a
position on every curve, the curves are range-partitioned across the cluster, and each query scans the window
around its own position. The top candidates from all windows are merged and ranked by exact cosine similarity.

The required window width depends on the data, so it is calibrated: brute-force search finds the true neighbours of
a bounded sample of the queries, and the smallest width that achieves the target recall on that sample is used.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import pack_binary, run_starts, unpack_binary
from tidewatch.llm.hilbert import HilbertCurves
from tidewatch.llm.sampling import bounded_sample
from tidewatch.operators.layout import get_shuffle_partitions
from tidewatch.operators.ranking import top_per_key
from tidewatch.session import scratch_tables, store
from tidewatch.sources.tables import from_rows

log = logging.getLogger(__name__)

# A query is replicated to every range its window overlaps, so ranges are as large as comfortably fits in a task.
BYTES_PER_RANGE = 32 * 2**20
# Each curve shuffles a copy of the vectors, so process only a few at a time to limit disk usage.
CURVES_PER_PASS = 3
_SCORES_PER_BLOCK = 2**20
_MIN_WINDOW_ROWS = 16
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CURVE_POSITION_SCHEMA = "curve int, range bigint, is_query boolean, position double, vec_id bigint, vector binary"


@dataclass(frozen=True)
class _VectorLayout:
    """Binary layout of packed vectors. The input precision is preserved so that packing does not change scores."""

    size: int
    dtype: type

    @property
    def rows_per_range(self) -> int:
        return max(BYTES_PER_RANGE // (8 * self.size), 1)

    def units(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = (
            unpack_binary(column, self.dtype)[0]
            .reshape(-1, self.size)
            .astype(np.float64)
        )
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _pack_vectors(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["vector"].flatten().to_numpy().astype(dtype)
        offsets = batch["vector"].offsets.to_numpy()
        yield batch.set_column(
            0, "vector", pack_binary(values, offsets.astype(np.int64) - offsets[0])
        )


def _prepare_vectors(vectors: DataFrame, is_query: Column) -> tuple[DataFrame, type]:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    dtype = np.float32 if is_float32 else np.float64
    columns = [
        vector.alias("vector"),
        F.col("vec_id").cast("long"),
        is_query.eqNullSafe(True).alias("is_query"),
    ]
    packed_df = valid_df.select(*columns)
    packed_df = packed_df.mapInArrow(
        partial(_pack_vectors, dtype=dtype),
        "vector binary, vec_id bigint, is_query boolean",
    )
    deduped_df = packed_df.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.max("is_query").alias("is_query")
    )
    dim = (F.octet_length("vector") / np.dtype(dtype).itemsize).cast("int")
    return (
        deduped_df.withColumns(
            {
                "draw": F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / 2**53,
                "size": dim,
            }
        ),
        dtype,
    )


def _collect_sample(df: DataFrame, count: int) -> pa.Table:
    return bounded_sample(df, "vec_id", count).toArrow()


def _find_top_k(
    queries: Iterable[pa.RecordBatch],
    candidates: pa.RecordBatch,
    layout: _VectorLayout,
    k: int,
    reach: float | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` candidates, within radius ``reach`` if given, adding ``query_id`` and ``score``."""
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_vectors = layout.units(candidates["vector"])
    block_size = max(_SCORES_PER_BLOCK // max(len(candidates), 1), 1)
    for block in (
        batch.slice(start, block_size)
        for batch in queries
        for start in range(0, len(batch), block_size)
    ):
        query_ids = block["vec_id"].to_numpy()
        query_vectors = layout.units(block["vector"])
        is_eligible = query_ids[:, None] != candidate_ids
        if reach is not None:
            is_eligible &= (
                np.abs(
                    block["position"].to_numpy()[:, None]
                    - candidates["position"].to_numpy()
                )
                <= reach
            )
        approx_scores = np.where(
            is_eligible, query_vectors @ candidate_vectors.T, -np.inf
        )
        kth_score = (
            np.partition(approx_scores, -k, axis=1)[:, [-k]]
            if len(candidate_ids) > k
            else -np.inf
        )
        # Matrix multiplication rounding depends on the block, so rescore the shortlist in a fixed summation order.
        query_idx, candidate_idx = np.nonzero(
            is_eligible & (approx_scores >= kth_score - 1e-12)
        )
        scores = np.zeros(len(candidate_idx))
        for axis in range(layout.size):
            scores += (
                query_vectors[query_idx, axis] * candidate_vectors[candidate_idx, axis]
            )
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        matches = candidates.take(candidate_idx[top_k]).append_column(
            "query_id", pa.array(query_ids[query_idx[top_k]])
        )
        yield matches.append_column("score", pa.array(scores[top_k]))


def _rank_pairs(pairs_df: DataFrame, k: int) -> DataFrame:
    return top_per_key(pairs_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _estimate_search_radius(
    df: DataFrame,
    queries: pa.Table,
    curves: HilbertCurves,
    layout: _VectorLayout,
    k: int,
    recall: float,
) -> float:
    """Estimate the window radius, as a fraction of a curve, needed to achieve the target ``recall``."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), layout.rows_per_range):
                yield from _find_top_k(
                    queries.to_batches(),
                    batch.slice(start, layout.rows_per_range),
                    layout,
                    k,
                )

    schema = "vec_id bigint, vector binary, draw double, query_id bigint, score double"
    ground_truth = _rank_pairs(
        df.select("vec_id", "vector", "draw").mapInArrow(brute_force_search, schema), k
    ).toArrow()
    if len(ground_truth) == 0:
        return 0.0
    queries = queries.sort_by("vec_id")
    aligned_queries = queries.take(
        np.searchsorted(
            queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
    )
    sides = [
        (layout.units(side["vector"]), side["draw"].to_numpy())
        for side in (aligned_queries, ground_truth)
    ]
    distances = [
        np.abs(np.subtract(*(curves.positions(*side, curve) for side in sides)))
        for curve in range(len(curves))
    ]
    return float(np.quantile(np.min(distances, axis=0), recall, method="higher"))


def _place(
    batches: Iterator[pa.RecordBatch],
    curves: HilbertCurves,
    chosen: range,
    layout: _VectorLayout,
    ranges: int,
    reach: float,
) -> Iterator[pa.RecordBatch]:
    """Assign rows to ranges on the ``chosen`` curves, replicating each query to every range its window overlaps."""
    for batch in batches:
        unit_vectors = layout.units(batch["vector"])
        draws = batch["draw"].to_numpy()
        radii = reach * batch["is_query"].to_numpy(zero_copy_only=False)
        for curve in chosen:
            positions = curves.positions(unit_vectors, draws, curve)
            first, last = (
                np.clip((positions + sign * radii) * ranges, 0, ranges - 1).astype(int)
                for sign in (-1, 1)
            )
            row_idx = np.repeat(np.arange(len(batch)), last - first + 1)
            replicated = batch.take(row_idx)
            yield pa.record_batch(
                {
                    "curve": np.full(len(row_idx), curve, np.int32),
                    "range": first[row_idx]
                    + np.arange(len(row_idx))
                    - np.searchsorted(row_idx, row_idx),
                    "is_query": replicated["is_query"],
                    "position": positions[row_idx],
                    "vec_id": replicated["vec_id"],
                    "vector": replicated["vector"],
                }
            )


def _split_by_range(
    batches: Iterator[pa.RecordBatch], ranges: int
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches into candidate and query slices per range, with range ids unique across curves."""
    for batch in batches:
        range_ids = (
            batch["curve"].to_numpy().astype(np.int64) * ranges
            + batch["range"].to_numpy()
        )
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*run_starts(2 * range_ids + is_query), len(batch)]
        ):
            yield range_ids[start], is_query[start], batch.slice(start, stop - start)


def _search(
    batches: Iterator[pa.RecordBatch],
    layout: _VectorLayout,
    ranges: int,
    reach: float,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Buffer each range's candidates, which sort first, then stream its queries and score them in blocks."""
    for _, runs in groupby(_split_by_range(batches, ranges), key=lambda run: run[0]):
        candidates = []
        for is_query, parts in groupby(runs, key=lambda run: run[1]):
            if not is_query:
                candidates = [part for *_, part in parts]
            elif candidates:
                for matches in _find_top_k(
                    (part for *_, part in parts),
                    pa.concat_batches(candidates),
                    layout,
                    k,
                    reach,
                ):
                    yield matches.select(["query_id", "vec_id", "score"])


def _generate_candidate_pairs(
    df: DataFrame,
    count: int,
    curves: HilbertCurves,
    layout: _VectorLayout,
    reach: float,
    k: int,
) -> Iterator[DataFrame]:
    """Yield one DataFrame per batch of curves, holding the top ``k`` candidates from each query's windows."""
    min_ranges = count // layout.rows_per_range + 1
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(int(0.5 / reach), min_ranges)
    n_partitions = min(
        max(CURVES_PER_PASS * min_ranges, parallelism), get_shuffle_partitions(df)
    )
    range_kwargs = {"layout": layout, "ranges": n_ranges, "reach": reach}
    combined_df = df.withColumn("is_query", F.lit(False)).union(df.filter("is_query"))
    for first_curve in range(0, len(curves), CURVES_PER_PASS):
        curve_ids = range(len(curves))[first_curve : first_curve + CURVES_PER_PASS]
        assigned_df = combined_df.mapInArrow(
            partial(_place, curves=curves, chosen=curve_ids, **range_kwargs),
            _CURVE_POSITION_SCHEMA,
        )
        # Ranges are balanced, so each partition gets consecutive ones. Sampling for bounds would run _place twice.
        range_id = (F.col("curve") - first_curve).cast("long") * n_ranges + F.col(
            "range"
        )
        partition_id = F.floor(
            range_id * n_partitions / (len(curve_ids) * n_ranges)
        ).cast("int")
        sorted_df = assigned_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("curve", "range", "is_query")
        yield sorted_df.mapInArrow(partial(_search, k=k, **range_kwargs), _PAIR_SCHEMA)


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    recall: float = 0.97,
    n_curves: int = 32,
    sample_rows: int = 16_384,
    sample_queries: int = 256,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each row where ``is_query`` is true, excluding itself.

    ``vectors`` must have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``, the double-precision cosine similarity; ties go to the smaller ``vec_id``. The curves are fitted
    on at most ``sample_rows`` rows, and the windows are calibrated for ``recall`` on at most ``sample_queries``
    queries. Every row is indexed. The resolution of window positions is limited to ``1 / sample_rows``.

    Vectors are grouped by dimension, and each group is searched with its own curves, samples and windows. A row
    is dropped if its id is null, or its vector is null, all zeros, or has a null or non-finite component. Rows are
    deduplicated by id. Other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    with scratch_tables(vectors.sparkSession) as materialize:
        valid_df, dtype = _prepare_vectors(vectors, is_query)
        valid_df = materialize(valid_df)
        pairs_df = from_rows(vectors.sparkSession, [], _PAIR_SCHEMA)
        dim_stats_df = valid_df.groupBy("size").agg(
            F.count("*").alias("count"), F.max("is_query").alias("asked")
        )
        for dim, count, _ in dim_stats_df.filter(
            F.col("asked") & (F.col("count") > 1)
        ).collect():
            group_df, layout = valid_df.filter(F.col("size") == dim).drop(
                "size"
            ), _VectorLayout(dim, dtype)
            curves = HilbertCurves.fit(
                layout.units(_collect_sample(group_df, sample_rows)["vector"]), n_curves
            )
            estimated_radius = _estimate_search_radius(
                group_df,
                _collect_sample(group_df.filter("is_query"), sample_queries),
                curves,
                layout,
                k,
                recall,
            )
            radius = max(estimated_radius, max(_MIN_WINDOW_ROWS, 2 * k) / count)
            log.info(
                "For a recall of %g on the sample, a window holds %.2g of the rows",
                recall,
                min(2 * radius, 1),
            )
            for candidates_df in _generate_candidate_pairs(
                group_df, count, curves, layout, radius, k
            ):
                pairs_df = pairs_df.union(materialize(candidates_df))
        deduped_df = pairs_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return store(
            _rank_pairs(deduped_df, k).select("query_id", "rank", "vec_id", "score")
        )
