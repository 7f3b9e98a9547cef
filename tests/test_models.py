"""Tests for the gold SQL models and data tests declared in a pipeline spec."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel.functions.times import to_instant
from cupel.governance.access import read_as
from cupel.governance.masks import Masking
from cupel.plans.models import run_declared_tests, update_models
from cupel.plans.spec import SpecError, parse_spec
from cupel.sources.datasets import dataset_path
from tests.support import assert_rows, export, make_df, minute, stopped_before_commit

MINUTES_PER_DAY = 1440


def make_spec(*models, **sources):
    bronze = {"layer": "bronze", "tables": [{"name": "sales", "source_path": "sales"}]}
    return parse_spec(
        {
            "pipelines": [{"layer": "gold", "tables": list(models)}, bronze],
            "sources": sources,
        }
    )


@pytest.fixture
def sell(spark, warehouse):
    def append_sales(*rows):
        sales_df = make_df(
            spark, rows, "product_id string, units int, at timestamp_ntz"
        )
        time_columns = {
            "day": F.col("at").cast("date"),
            "instant": to_instant(F.col("at")),
        }
        warehouse.table("bronze.sales").append(sales_df.withColumns(time_columns))

    return append_sales


def test_models_read_warehouse_tables_external_sources_and_other_models(
    tmp_path, warehouse, sell
):
    export_dir = export(
        tmp_path / "export", products=[{"product_id": "P1", "list_price": Decimal(2)}]
    )
    total_model = {
        "name": "total",
        "sql": "SELECT int(sum(worth)) AS worth FROM {priced}",
    }
    priced_model = {
        "name": "priced",
        "sql": "SELECT product_id, units * list_price AS worth FROM {sales} LEFT JOIN {products} USING (product_id)",
        "clustering_keys": "product_id",
        "tests": {
            "unique": "product_id",
            "not_null": "worth",
            "relationships": {"product_id": "sales.product_id"},
        },
    }
    spec = make_spec(
        total_model,
        priced_model,
        products={"path": dataset_path(export_dir, "products")},
    )
    update_models(spec, warehouse)
    assert not warehouse.tables()

    sell(("P1", 3, None), ("P1", 1, None), ("P2", 1, None))
    for _ in range(2):
        update_models(spec, warehouse)
    assert_rows(warehouse.table("gold.total").read(), [(8,)])
    assert warehouse.table("gold.priced").state().cluster_by == ["product_id"]
    results_df = run_declared_tests(spec.tables.values(), warehouse).select(
        "test_name", "failures"
    )
    assert_rows(results_df, [("unique", 1), ("not_null", 1), ("relationships", 0)])


def test_full_refresh_applies_sql_changes_atomically(warehouse, sell):
    sell(("P1", 3, None))
    update_models(
        make_spec({"name": "mart", "sql": "SELECT product_id, units FROM {sales}"}),
        warehouse,
    )
    updated_spec = make_spec(
        {"name": "mart", "sql": "SELECT string(units) AS units FROM {sales}"}
    )
    with stopped_before_commit(warehouse.table("gold.mart")):
        update_models(updated_spec, warehouse)
    assert_rows(warehouse.table("gold.mart").read(), [("P1", 3)])
    update_models(updated_spec, warehouse)
    assert_rows(warehouse.table("gold.mart").read(), [("3",)])


@pytest.mark.parametrize("sequence_by", ["at", "day", "instant"])
def test_incremental_model_upserts_rows_within_lookback_window(
    warehouse, sell, sequence_by
):
    incremental_config = {
        "unique_key": "product_id",
        "sequence_by": sequence_by,
        "lookback": "2d",
    }
    spec = make_spec(
        {
            "name": "last_sales",
            "sql": "SELECT * FROM {sales}",
            "incremental": incremental_config,
        }
    )
    sell(("kept", 1, minute(0)), ("changed", 1, minute(2 * MINUTES_PER_DAY)))
    update_models(spec, warehouse)
    sell(
        ("too late", 2, minute(0)),
        ("late", 2, minute(MINUTES_PER_DAY)),
        ("changed", 2, minute(3 * MINUTES_PER_DAY)),
    )
    for _ in range(2):
        update_models(spec, warehouse)
    result_df = warehouse.table("gold.last_sales").read()
    assert_rows(
        result_df.select("product_id", "units"),
        [("kept", 1), ("late", 2), ("changed", 2)],
    )


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ({"sql": "SELECT colour FROM {sales}"}, "colour"),
        ({"clustering_keys": "colour"}, "colour"),
        ({"incremental": {"unique_key": "colour", "sequence_by": "at"}}, "colour"),
        (
            {"incremental": {"unique_key": "product_id", "sequence_by": "units"}},
            "date or timestamp",
        ),
    ],
)
def test_model_with_invalid_columns_is_rejected_before_write(
    warehouse, sell, mistake, complaint
):
    sell(("P1", 3, None))
    with pytest.raises(SpecError, match=complaint):
        update_models(
            make_spec({"name": "mart", "sql": "SELECT * FROM {sales}", **mistake}),
            warehouse,
        )
    assert not warehouse.table("gold.mart").exists()


def test_model_filters_input_by_watermark_without_double_counting(warehouse, sell):
    model = {
        "name": "sold",
        "schema": "product_id string, units bigint, at timestamp_ntz",
        "incremental": {
            "unique_key": "product_id",
            "sequence_by": "at",
            "new_rows_of": {"sales": "at"},
        },
        "sql": """
            SELECT product_id, sum(units) AS units, max(at) AS at
            FROM (SELECT product_id, units, at FROM {sales} WHERE at > {mark} UNION ALL SELECT * FROM {this})
            GROUP BY ALL""",
    }
    sell(("P1", 1, datetime.min), ("P2", 5, minute(0)))
    update_models(make_spec(model), warehouse)
    sell(("P1", 2, minute(MINUTES_PER_DAY)), ("P1", 100, minute(0)))
    with stopped_before_commit(warehouse.table("gold.sold")):
        update_models(make_spec(model), warehouse)
    for _ in range(2):
        update_models(make_spec(model), warehouse)
    assert_rows(
        warehouse.table("gold.sold").read(),
        [("P1", 3, minute(MINUTES_PER_DAY)), ("P2", 5, minute(0))],
    )


def test_built_in_models_run_before_downstream_models(spark, warehouse):
    spec = make_spec(
        {"name": "counted", "sql": "SELECT count(*) AS n FROM {dim_products}"},
        {"name": "dim_products"},
    )
    products_table = warehouse.table("gold.dim_products")
    update_models(
        spec,
        warehouse,
        {"dim_products": lambda: products_table.replace(spark.range(3))},
    )
    assert_rows(warehouse.table("gold.counted").read(), [(3,)])


@pytest.mark.parametrize(
    ("protection", "setting"),
    [
        ({"mask.product_id": "redact"}, "masks"),
        ({"readers": "[]"}, "readers"),
        ({"row_filters": "{}"}, "row_filters"),
    ],
)
def test_model_reading_protected_table_must_declare_access_policy(
    warehouse, sell, protection, setting
):
    sell(("P1", 3, None))
    warehouse.table("bronze.sales").set_properties(protection)
    with pytest.raises(SpecError, match=setting):
        update_models(
            make_spec({"name": "mart", "sql": "SELECT product_id FROM {sales}"}),
            warehouse,
        )
    assert not warehouse.table("gold.mart").exists()


def test_model_reading_masked_columns_must_declare_valid_masks(warehouse, sell):
    sell(("P1", 3, None))
    warehouse.table("bronze.sales").set_properties({"mask.product_id": "redact"})
    mart = {"name": "mart", "sql": "SELECT product_id AS product FROM {sales}"}
    for masks, expected_error in (
        ({}, "product_id"),
        ({"misspelt": "redact"}, "misspelt"),
    ):
        with pytest.raises(SpecError, match=expected_error):
            update_models(make_spec({**mart, "masks": masks}), warehouse)
    update_models(make_spec({**mart, "masks": {"product": "redact"}}), warehouse)
    assert_rows(
        read_as(warehouse.table("gold.mart"), ["analysts"], Masking(salt="made up")),
        [("REDACTED",)],
    )
