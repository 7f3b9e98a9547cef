"""Query duration regression model that distinguishes unexpectedly slow statements from those that read more data."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import timestamp
from cupel.operators.joins import lookup

_MEBIBYTE = 2**20
# Approximate scan size in MiB below which startup overhead dominates the duration and above which read time does.
_STARTUP_MEBIBYTES = 32
# Shrinkage prior: a cluster's mean residual gets 50% weight at this many training statements.
_CLUSTER_PRIOR_STATEMENTS = 5
# Clamp predictions to between 1 ms and e^30 ms to guard against extreme byte counts.
_MAX_LOG_MS = 30.0


def flag_slow_statements(
    statements: DataFrame, train_before: datetime, slow_factor: float = 5.0
) -> DataFrame:
    """Train on statements started before ``train_before`` and compute ``predicted_ms`` for the later ones.

    The model regresses log duration on features of the bytes read from cache and cloud, plus a write indicator.
    A per-cluster mean residual then corrects for cluster speed, which scales to any number of clusters. A statement
    is flagged ``unusually_slow`` if its duration exceeds ``slow_factor`` times the prediction.
    """
    duration = F.col("execution_duration_ms")
    features = _build_features()
    has_bytes = (
        F.col("metrics.read_bytes_from_cache").isNotNull()
        & F.col("metrics.read_bytes_from_cloud").isNotNull()
    )
    features_df = statements.filter((duration > 0) & has_bytes).withColumns(
        {**features, "label": F.log(duration)}
    )
    is_training = F.col("start_time") < timestamp(train_before)
    train_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        scoring_df = scoring_df.limit(0)
        log_pred = F.lit(0.0)
    else:
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = LinearRegression(regParam=1e-4, solver="normal").fit(
            assembled_df.select("features", "label")
        )
        log_pred = sum(
            (
                F.col(name) * float(coef)
                for name, coef in zip(features, model.coefficients)
            ),
            model.intercept,
        )

    cluster_offsets = train_df.groupBy("cluster_id").agg(
        (
            F.sum(F.col("label") - log_pred)
            / (F.count("*") + _CLUSTER_PRIOR_STATEMENTS)
        ).alias("cluster_offset")
    )
    log_ms = F.greatest(
        F.lit(0.0),
        F.least(log_pred + F.zeroifnull("cluster_offset"), F.lit(_MAX_LOG_MS)),
    )
    return (
        lookup(scoring_df, cluster_offsets, ["cluster_id"])
        .select("query_id", duration, F.exp(log_ms).alias("predicted_ms"))
        .withColumn("unusually_slow", duration > slow_factor * F.col("predicted_ms"))
    )


def _build_features() -> dict[str, Column]:
    cache_mib = F.greatest(F.col("metrics.read_bytes_from_cache"), F.lit(0)) / _MEBIBYTE
    cloud_mib = F.greatest(F.col("metrics.read_bytes_from_cloud"), F.lit(0)) / _MEBIBYTE
    return {
        "log_cloud": F.log1p(cloud_mib),
        "log_total": F.log1p(cache_mib + cloud_mib),
        "log_beyond_start_up": F.log1p((cache_mib + cloud_mib) / _STARTUP_MEBIBYTES),
        "cloud_share": cloud_mib / (cache_mib + cloud_mib + 1),
        "writes": F.col("written_table").isNotNull().cast("double"),
    }
