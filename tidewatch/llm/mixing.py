"""Mix sources to target weights by entropy balancing, implemented entirely in Spark SQL.

Among all document sampling rates that give each source its target word count, those closest in relative entropy
to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one ``tilt`` per source
(Hainmueller, "Entropy balancing for causal effects", 2012). A downsampled source therefore drops its long documents
first, and an upsampled source repeats them first. The tilts are found by solving the convex dual with Newton's
method, and the rates are then rounded to integer copy counts.

A plan has one row per source, and a document's copy count depends only on its own row and the plan. All sums are
pre-aggregated by size or priority bucket, so skewed sources add no extra cost, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.columns import (
    restore_input_columns,
    alias_input_columns,
    sanitize_text,
    words,
)
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.session import scratch_tables, store

_STEPS_PER_JOB = 8
_MAX_JOBS = 12
# At this tilt magnitude, every document with at least one word is either dropped or repeated max_copies times.
_MAX_TILT = 1000.0
_PRIORITY_BITS = 40
_SLOT_BITS = 10


def _size_columns() -> list[Column]:
    """Return the per-document mixing columns. The source is wrapped in a struct to make joins null-safe."""
    draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.length("text")), 12) + 0.5
    ) / 2**52
    size = F.size(words(sanitize_text())).cast("long")
    return [F.struct("source").alias("group"), size.alias("size"), draw.alias("draw")]


def _rate() -> Column:
    return F.least(
        F.exp(F.col("tilt") * F.col("size")), F.col("max_copies").cast("double")
    )


def _sampling_priority() -> Column:
    """Return the integer priority for rounding up rates within a source, using Rosén's Pareto sampling."""
    fraction = _rate() - F.floor(_rate())
    draw = F.col("draw")
    numerator = draw * (1 - fraction)
    priority = numerator / (numerator + fraction * (1 - draw))
    return F.when(
        fraction > 0,
        F.least(F.floor(priority * 2**_PRIORITY_BITS), F.lit(2**_PRIORITY_BITS - 1)),
    )


def _allocate_targets(sources: DataFrame, share: float) -> Column:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its capacity."""
    capacity = F.col("source_size") * F.col("max_copies")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        remaining_words = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return F.least(weight * scale, capacity.cast("double"))
        scale = next_scale


def _initialize_tilts(sizes: DataFrame) -> DataFrame:
    """Initialize each ``tilt`` to the endpoint of its search interval that is closest to zero."""
    log_ratio = F.log(F.try_divide("target", "source_size"))
    saturated_tilt = F.when(F.col("target") <= 0, -_MAX_TILT).when(
        F.col("target") >= F.col("source_size") * F.col("max_copies"), _MAX_TILT
    )
    inner = F.coalesce(saturated_tilt, F.try_divide(log_ratio, "longest"))
    outer = F.coalesce(saturated_tilt, log_ratio)
    return sizes.withColumns(
        {"tilt": inner, "low": F.least(inner, outer), "high": F.greatest(inner, outer)}
    )


def _newton_step(sizes: DataFrame) -> DataFrame:
    """Run one Newton step for all sources, falling back to bisection if it would leave the search interval."""
    by_source = Window.partitionBy("group")
    expected = F.col("words") * _rate()
    curvature = F.when(_rate() < F.col("max_copies"), expected * F.col("size"))
    totals = sizes.withColumns(
        {
            "mass": F.sum(expected).over(by_source),
            "curvature": F.sum(curvature).over(by_source),
        }
    )

    mass = F.col("mass")
    target = F.col("target")
    tilt = F.col("tilt")
    converged = F.abs(mass - target) <= 1e-3 + 1e-9 * target
    low = F.when(mass < target, tilt).otherwise(F.col("low"))
    high = F.when(mass > target, tilt).otherwise(F.col("high"))
    # Take the step in log space, since log(mass) is nearly linear in the tilt.
    proposal = tilt + F.log(F.try_divide(target, mass)) * F.try_divide(
        mass, "curvature"
    )
    next_tilt = (
        F.when(converged, tilt)
        .when(proposal.between(low, high), proposal)
        .otherwise((low + high) / 2)
    )
    return totals.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
    )


def _refine_cutoffs(doc_sizes: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Resolve the next bits of each ``cut``: the priority bucket that exhausts the source's ``spare`` word budget."""
    bucketed = doc_sizes.join(prepare_lookup_table(plan), "group").withColumn(
        "slot", F.shiftright(_sampling_priority(), shift)
    )
    buckets = (
        bucketed.filter(F.shiftright("slot", _SLOT_BITS) == F.col("cut"))
        .groupBy("group", "spare", "slot")
        .agg(F.sum("size").alias("at_cut"))
    )
    preceding_words = F.sum("at_cut").over(
        Window.partitionBy("group").orderBy("slot")
    ) - F.col("at_cut")
    within_budget = buckets.withColumn(
        "spare", F.col("spare") - preceding_words
    ).filter(F.col("spare") >= 0)
    cutoffs = within_budget.groupBy("group").agg(
        F.max("slot").alias("cut"),
        F.min("spare").alias("spare"),
        F.max_by("at_cut", "slot").alias("at_cut"),
    )
    return plan.drop("cut", "spare", "at_cut").join(cutoffs, "group", "left")


def _solve_tilts(sizes: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    sizes = _initialize_tilts(sizes)
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            sizes = _newton_step(sizes)
        sizes = keep(sizes)
        if sizes.filter(~F.col("solved")).isEmpty():
            return sizes
    raise ArithmeticError(
        f"the tilts were not found in {_MAX_JOBS * _STEPS_PER_JOB} steps"
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Plan a mix of ``share`` times the total word count, weighting each ``source`` by its ``weight`` in ``weights``.

    No document is sampled more than ``max_copies`` times; a source's shortfall is redistributed among the others.
    Null is treated as a regular source. A source with a missing, null or non-positive weight contributes no words,
    and multiple weights for a source are summed. The plan has ``source``, ``source_size``, ``target``,
    ``max_copies``, ``tilt`` and ``cut``, the priority below which a rate is rounded up. This cutoff keeps each
    source within half a document of its target, counting duplicate rows as one document.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(F.struct("source").alias("group"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    with scratch_tables(docs.sparkSession) as keep:
        doc_sizes = keep(docs.select(*_size_columns()))
        sources = doc_sizes.groupBy("group").agg(
            F.sum("size").alias("source_size"), F.max("size").alias("longest")
        )
        sources = sources.join(source_weights, "group", "left").fillna({"weight": 0.0})
        sources = keep(sources.withColumn("max_copies", F.lit(int(max_copies))))
        sizes = doc_sizes.groupBy("group", "size").agg(F.sum("size").alias("words"))
        sizes = _solve_tilts(
            sizes.join(
                sources.withColumn("target", _allocate_targets(sources, share)), "group"
            ),
            keep,
        )

        remaining_words = F.greatest(
            F.col("target") - F.sum(F.col("words") * F.floor(_rate())), F.lit(0.0)
        )
        plan_cols = ["source_size", "target", "max_copies", "tilt"]
        plan = keep(
            sizes.groupBy("group", *plan_cols).agg(
                remaining_words.alias("spare"), F.lit(0).alias("cut")
            )
        )
        for shift in reversed(range(0, _PRIORITY_BITS, _SLOT_BITS)):
            plan = keep(_refine_cutoffs(doc_sizes, plan, shift))
        cutoff = F.coalesce(
            F.col("cut") + (2 * F.col("spare") >= F.col("at_cut")).cast("int"), F.lit(0)
        )
        return store(plan.select("group.source", *plan_cols, cutoff.alias("cut")))


def _with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents to their source's plan and add ``rate`` and ``copies``, preserving input columns under aliases."""
    plan_lookup = prepare_lookup_table(
        plan.withColumn("group", F.struct("source")).drop("source")
    )
    joined = docs.select(
        *alias_input_columns(docs), "doc_id", "source", *_size_columns()
    ).join(plan_lookup, "group", "left")
    rate = F.when(F.col("tilt").isNotNull(), _rate()).otherwise(0.0)
    copies = F.floor(rate) + F.when(_sampling_priority() < F.col("cut"), 1).otherwise(0)
    return joined.withColumns({"rate": rate, "copies": copies.cast("int")})


def assign_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` per document.

    ``size`` is the word count. A null or empty text has size 0 and is sampled once. Duplicate rows each get the same
    number of copies, and sources missing from the plan get none. Other columns are ignored.
    """
    return _with_copy_counts(docs, plan).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to its copy count from :func:`assign_copies`."""
    repeated = _with_copy_counts(docs, plan).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return repeated.select(*restore_input_columns(docs))
