"""Resample sources to target mixture weights by entropy balancing, using only DataFrame operations.

Based on Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all sampling rates that meet each source's
token target, exponential tilting minimises the KL divergence from sampling every document once:
``rate = min(max_copies, exp(tilt * size))``, with one tilt per source. Both upsampling and downsampling therefore
affect long documents most. The tilts minimise a convex dual with a diagonal Hessian, solved by Newton's method with
one aggregation per iteration. The rates are then rounded to integer copy counts.

Per-source parameters stay in DataFrames. Spark broadcasts them when they are small enough, avoiding a text shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.documents import uniform, word_count
from cupel.operators.joins import lookup
from cupel.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_TOLERANCE = 1e-5
_MAX_STEPS = 200


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for every row.

    ``weights`` maps each ``source`` to its weight, defaulting to zero. A sequence of weights is instead assigned
    cyclically to the sources in code point order. Null counts as a source and sorts last.

    The token budget is ``total_share`` times the sum of ``size``, which defaults to the word count. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed by weight to the other sources.
    A source's sampled size differs from its target by at most half the size of one document. Documents with a null or
    zero size, such as null or empty texts, get one copy. Rows with the same id and size get the same copy count. The
    result is deterministic for the same rows and seed.
    """
    sizes = materialize(_prepare_sized_rows(docs, size).drop("row"), "sizes")
    plan = _with_copy_counts(
        sizes,
        _fit_sampling_params(sizes, weights, total_share, max_copies, seed),
        max_copies,
        seed,
    )
    return plan.select(
        "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its copy count from ``plan_mix``."""
    rows = _prepare_sized_rows(docs, size)
    source_params = _fit_sampling_params(
        materialize(rows.drop("row"), "sizes"), weights, total_share, max_copies, seed
    )
    plan = _with_copy_counts(rows, source_params, max_copies, seed)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _prepare_sized_rows(docs: DataFrame, size: Column | None) -> DataFrame:
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    return docs.select(
        "doc_id",
        F.struct("source").alias("key"),
        size.alias("size"),
        F.struct("*").alias("row"),
    )


def _fit_sampling_params(
    sizes: DataFrame, weights: Weights, total_share: float, max_copies: int, seed: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, ``tilt`` and priority ``cutoff`` for rounding up."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or total_share < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs weights and a share that are not negative, and at least one copy"
        )
    histogram = materialize(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("tokens")),
        "size-histogram",
    )
    source_stats = histogram.groupBy("key").agg(
        F.sum("tokens").alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("smallest"),
        F.try_divide(
            F.sum(F.col("tokens").cast("double") * F.col("size")), F.sum("tokens")
        ).alias("typical"),
    )
    targets = _with_targets(
        source_stats.withColumn("weight", _source_weight(weights)),
        total_share,
        max_copies,
    )
    tilts = _solve_dual(histogram, targets, max_copies)
    return materialize(
        lookup(tilts, _find_priority_cutoffs(sizes, tilts, max_copies, seed), ["key"]),
        "mix",
    )


def _source_weight(weights: Weights) -> Column:
    source = F.col("key.source")
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(arg)
            for name, value in weights.items()
            if name is not None
            for arg in (name, float(value))
        ]
        mapped = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), source
        )
        return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.coalesce(mapped, F.lit(0.0))
        )
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _with_targets(
    source_stats: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weight, subject to a cap per source (water-filling).

    Sources saturate in ascending order of cap per unit weight. Each source yields a candidate level: the tokens per
    unit weight that remain if all preceding sources are saturated. No candidate exceeds the true level, so the
    maximum is the solution.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_copies)).otherwise(0.0)
    preceding = Window.orderBy(F.try_divide(cap, weight), "key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_sources = Window.partitionBy()
    remaining_tokens = total_share * F.sum("source_size").over(
        all_sources
    ) - F.zeroifnull(F.sum(cap).over(preceding))
    remaining_weight = F.sum(weight).over(all_sources) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    levels = source_stats.withColumn(
        "level", F.try_divide(remaining_tokens, remaining_weight)
    )
    return levels.withColumn(
        "target", F.least(cap, weight * F.max("level").over(all_sources))
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(1.0)


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt``, which is -inf for an excluded source and +inf for a source at its cap."""
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    initial_tilt = (
        F.when(ratio == 0, -math.inf)
        .when(ratio >= max_copies, math.inf)
        .otherwise(F.ln(ratio) / F.col("typical"))
    )
    # At this tilt even the smallest document reaches the target mean rate, so it and zero bracket the root.
    tilt_bound = F.ln(ratio) / F.col("smallest")
    state = targets.select(
        "key",
        "source_size",
        "target",
        initial_tilt.alias("tilt"),
        F.least(tilt_bound, F.lit(0.0)).alias("low"),
        F.greatest(tilt_bound, F.lit(0.0)).alias("high"),
    )
    for _ in range(_MAX_STEPS):
        state = materialize(_newton_step(histogram, state, max_copies), "tilts")
        if state.filter(~F.col("solved")).isEmpty():
            return state.select("key", "source_size", "target", "tilt")
    raise ArithmeticError(f"The rates of a source did not settle in {_MAX_STEPS} steps")


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Run one Newton iteration per source, falling back to bisection if the step would leave the bracket."""
    rate = _sampling_rate(max_copies)
    sums = (
        lookup(histogram, state, ["key"])
        .groupBy("key", "source_size", "target", "tilt", "low", "high")
        .agg(
            F.sum(rate * F.col("tokens")).alias("expected"),
            F.sum(
                F.when(rate < max_copies, rate * F.col("tokens") * F.col("size"))
            ).alias("hessian"),
        )
    )
    tilt = F.col("tilt")
    target = F.col("target")
    expected = F.col("expected")
    gradient = expected - target
    converged = F.abs(gradient) <= _TOLERANCE * target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    # Compute the step in log space: it is equivalent near the root and converges faster far from it.
    newton_tilt = tilt - F.try_divide(
        expected * F.ln(F.try_divide(expected, target)), "hessian"
    )
    next_tilt = (
        F.when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    next_state = sums.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
    )
    return next_state.drop("expected", "hessian")


def _with_priority(
    rows: DataFrame, source_params: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add the sampling ``rate`` and a ``priority`` from 0 to 1. Rows with lower values are rounded up first.

    Uses Pareto sampling (Rosén, 1997), so the probability of rounding up closely matches the rate's fractional part.
    """
    with_rates = lookup(rows, source_params, ["key"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    fraction = F.col("rate") % 1
    draw = uniform(seed, "doc_id", "size")
    odds_numerator = draw * (1 - fraction)
    odds_denominator = fraction * (1 - draw)
    return with_rates.withColumn(
        "priority",
        F.when(fraction > 0, odds_numerator / (odds_numerator + odds_denominator)),
    )


def _find_priority_cutoffs(
    sizes: DataFrame, tilts: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Find the priority cutoff at which rounding up meets each source's target, and whether it is inclusive.

    The search first narrows to one priority bucket, so no task sorts more than a small fraction of a large source.
    """
    num_bands = math.isqrt(sizes.count()) + 1
    rows = _with_priority(sizes, tilts, max_copies, seed).withColumn(
        "band", F.floor(F.col("priority") * num_bands)
    )
    band_totals = rows.groupBy("key", "target", "band").agg(
        F.sum("size").alias("tokens"),
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
    )
    deficit = F.col("target") - F.sum("certain").over(Window.partitionBy("key"))
    cutoff_bands = _find_cutoff_group(
        band_totals.withColumn("missing", F.greatest(deficit, F.lit(0.0))), "band"
    ).drop("tokens")
    candidates = lookup(rows, cutoff_bands, ["key", "band"], "inner")
    cutoffs = _find_cutoff_group(
        candidates.groupBy("key", "missing", "priority").agg(
            F.sum("size").alias("tokens")
        ),
        "priority",
    )
    reduces_error = 2 * F.col("missing") > F.col("tokens")
    return cutoffs.select(
        "key", F.col("priority").alias("cutoff"), reduces_error.alias("with_cutoff")
    )


def _find_cutoff_group(groups: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first group where cumulative ``tokens`` exceed ``missing``, and the deficit before it."""
    preceding = (
        Window.partitionBy("key")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_deficit = F.col("missing") - F.zeroifnull(F.sum("tokens").over(preceding))
    with_deficit = groups.filter(F.col(order_col).isNotNull()).withColumn(
        "missing", remaining_deficit
    )
    is_cutoff = (F.col("missing") >= 0) & (F.col("missing") < F.col("tokens"))
    return with_deficit.filter(is_cutoff).select("key", order_col, "missing", "tokens")


def _with_copy_counts(
    rows: DataFrame, source_params: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    priority = F.col("priority")
    cutoff = F.coalesce("cutoff", F.lit(math.inf))
    should_round_up = (priority < cutoff) | (
        (priority == cutoff) & F.col("with_cutoff")
    )
    copies = F.floor("rate") + F.when(should_round_up, 1).otherwise(0)
    return _with_priority(rows, source_params, max_copies, seed).withColumn(
        "copies", copies.cast("int")
    )
