"""Tests for external sources and synthetic landing data."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cupel.sources import synthetic
from cupel.sources.external import ExternalSource
from tests.support import assert_rows, minute, settings


def test_external_source_reads_file_from_config(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text("product_id;category\nP1;TOYS\n")
    source = ExternalSource.from_config(
        {"format": "csv", "path": path, "header": True, "sep": ";"}
    )
    assert_rows(source.read(spark), [("P1", "TOYS")])


@pytest.mark.parametrize(
    ("bounds", "split"),
    [((3, 90), ("id", "3", "90")), ((None, None), (None, None, None))],
)
def test_jdbc_read_is_partitioned_using_queried_bounds(bounds, split):
    session = Mock()
    session.read.load.return_value.first.return_value = bounds
    # The URL and password are dummy test values.
    source = ExternalSource.database(
        "jdbc:postgresql://db.example/shop", "products", "id", 4, password="open-sesame"
    )
    source.read(session)
    bounds_options, read_options = (
        call.kwargs for call in session.read.load.call_args_list
    )
    assert "MIN(id)" in bounds_options["dbtable"]
    assert "partitionColumn" not in bounds_options
    assert (
        tuple(map(read_options.get, ("partitionColumn", "lowerBound", "upperBound")))
        == split
    )
    assert "open-sesame" not in repr(source)


def test_synthetic_data_has_expected_defect_rates(spark):
    def get_match_rate(df, condition):
        return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]

    orders_df = synthetic.generate_orders(spark, 100_000, minute(0))
    customers_df = synthetic.generate_customers(spark, 100_000, minute(0))
    assert get_match_rate(orders_df, "order_id IS NULL") == pytest.approx(0.02, rel=0.1)
    assert get_match_rate(orders_df, "referrer_campaign IS NOT NULL") == pytest.approx(
        0.10, rel=0.1
    )
    assert get_match_rate(orders_df, "length(country_code) > 2") == pytest.approx(
        1 / 9, rel=0.1
    )
    assert 0 < get_match_rate(orders_df, "amount <= 0") < 0.03
    assert get_match_rate(customers_df, "email NOT LIKE '%@%'") == pytest.approx(
        0.05, rel=0.1
    )
    assert orders_df.join(
        synthetic.generate_products(spark, minute(0)), "product_id", "left_anti"
    ).isEmpty()


def test_synthetic_data_depends_on_seed_not_partitioning(spark):
    def generate_rows(seed, num_partitions):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}):
            return synthetic.generate_orders(spark, 50, minute(0), seed).collect()

    assert generate_rows(1, "1") == generate_rows(1, "7") != generate_rows(2, "7")
