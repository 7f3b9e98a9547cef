"""Refund risk scoring based on the features available when an order is placed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import epoch_micros, timestamp
from cupel.gold.models import with_product
from cupel.operators.changes import max_row_per_key
from cupel.session import materialize

_VERSION_COLUMNS = (
    "customer_id",
    "product_id",
    "amount",
    "country_code",
    "order_status",
    "referrer_campaign",
)
_FEATURES = ["category", "country_code", "referred", "log_amount"]
_NUM_HASHED_FEATURES = 2**12
# L2 penalty weight, in units of orders. It shrinks the coefficients of rare categories and has less effect as the
# training set grows.
_REGULARIZATION_STRENGTH = 2.0


def score_refund_risk(
    changes: DataFrame, products: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on orders first seen before ``train_before``, and predict ``refund_probability`` for the newer orders.

    The model is a logistic regression on an order's first version: its amount, country, product category and whether
    it was referred by a campaign. Orders with identical features and label are aggregated into one weighted row, so
    the cost of a solver iteration doesn't grow with the history. ``refunded`` is returned for evaluation only and is
    not used as a feature.
    """
    orders = materialize(_build_order_features(changes, products), "order-features")
    is_training = F.col("first_seen_at") < timestamp(train_before)
    label = F.col("refunded").cast("double").alias("label")
    training_df = materialize(
        orders.filter(is_training).groupBy(*_FEATURES, label).count(), "refund-examples"
    )
    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    total = sum(label_counts.values())
    scoring_df = orders.filter(~is_training)
    if len(label_counts) < 2:
        probability = F.lit((label_counts.get(1.0, 0) + 1) / (total + 2))
    else:
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        )
        reg_param = _REGULARIZATION_STRENGTH / total
        regression = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
        )
        scoring_df = regression.fit(hasher.transform(training_df)).transform(
            hasher.transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "order_id", "first_seen_at", "refunded", probability.alias("refund_probability")
    )


def _build_order_features(changes: DataFrame, products: DataFrame) -> DataFrame:
    versions = max_row_per_key(
        changes.select("order_id", "updated_at", *_VERSION_COLUMNS),
        ["order_id", "updated_at"],
    )
    sortable_features = F.struct(
        (-epoch_micros(F.col("updated_at"))).alias("earliness"),
        "product_id",
        "country_code",
        F.col("referrer_campaign").isNotNull().cast("double").alias("referred"),
        F.round(F.log1p("amount"), 1).alias("log_amount"),
    )
    orders = versions.groupBy("order_id").agg(
        F.min("updated_at").alias("first_seen_at"),
        F.bool_or(F.col("order_status").eqNullSafe("REFUNDED")).alias("refunded"),
        F.max(sortable_features).alias("first"),
    )
    enriched_orders = with_product(
        orders.select("order_id", "first_seen_at", "refunded", "first.*"), products
    )
    return enriched_orders.select("order_id", "first_seen_at", "refunded", *_FEATURES)
