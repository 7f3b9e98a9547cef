"""End-to-end pipeline tests, from landing files to silver and gold tables. All personal data is synthetic."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from cupel.audit.event_log import EVENT_LOG_TABLE
from cupel.audit.runs import summarize_runs
from cupel.governance.access import read_as
from cupel.governance.masks import Masking
from cupel.plans import shop
from cupel.plans.nightly import RULE_AUDIT_TABLE, TEST_RESULTS_TABLE, run_nightly
from cupel.plans.run import describe_tables, run_spec
from cupel.plans.spec import Spec, SpecError, parse_spec
from cupel.sources.datasets import dataset_path
from cupel.sources.external import ExternalSource
from tests.support import assert_rows, export, minute, stopped_before_commit


def write_landing_json(folder, filename, *records):
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        json.dumps(record, default=lambda ts: ts.isoformat()) for record in records
    ]
    (folder / filename).write_text("\n".join(lines))


def make_chained_spec(schema=None, **latest_overrides):
    """Build a spec that chains a bronze table, a validation-only silver table and a CDC silver table."""
    rules = {"positive": {"expr": "size > 0", "action": "DROP"}}
    cdc_config = {"enabled": True, "key": "id", "sequence_by": "at"}
    silver = [
        {
            "name": "latest",
            "source_table": "checked",
            "cdc": cdc_config,
            **latest_overrides,
        },
        {"name": "checked", "source_table": "raw", "expectations": rules},
    ]
    bronze = [
        {
            "name": "raw",
            "source_path": "things",
            "schema": schema,
            "clustering_keys": ["at"],
        }
    ]
    return parse_spec(
        {
            "pipelines": [
                {"layer": "silver", "tables": silver},
                {"layer": "bronze", "tables": bronze},
            ]
        }
    )


def test_spec_without_schema_waits_for_files_and_evolves_schema(
    spark, tmp_path, warehouse
):
    spec = make_chained_spec(comment="Things now", tags={"classification": "internal"})

    def run():
        return describe_tables(
            spec, run_spec(spark, spec, str(tmp_path), warehouse.root)
        ).drop("layer")

    assert_rows(
        run(),
        [
            (name, 0, None, None)
            for name in ("bronze.raw", "silver.checked", "silver.latest")
        ],
    )
    write_landing_json(
        tmp_path / "things",
        "1.json",
        *({"id": size, "size": size, "at": minute(1)} for size in range(3))
    )
    run()
    write_landing_json(
        tmp_path / "things",
        "2.json",
        {"id": 1, "size": 5, "at": minute(2), "colour": "red"},
    )
    expected = [("bronze.raw", 4, 3), ("silver.checked", 3, 2), ("silver.latest", 2, 2)]
    assert_rows(run(), [(*counts, minute(2)) for counts in expected])

    latest_table = warehouse.table("silver.latest")
    state = latest_table.state()
    assert_rows(
        latest_table.read().select("id", "size", "colour"),
        [(1, 5, "red"), (2, 2, None)],
    )
    assert state.properties == {
        "quality": "silver",
        "classification": "internal",
        "comment": "Things now",
    }
    run()
    assert latest_table.state() == state


@pytest.mark.parametrize(
    "mistake",
    [
        {"clustering_keys": ["colour"]},
        {"required_columns": ["colour"]},
        {
            "expectations": {
                "coloured": {"expr": "colour IS NOT NULL", "action": "WARN"}
            }
        },
    ],
)
def test_unknown_columns_are_rejected_before_loading(
    spark, tmp_path, warehouse, mistake
):
    write_landing_json(tmp_path / "things", "1.json", {"id": 1})
    with pytest.raises(SpecError, match="colour"):
        run_spec(
            spark,
            make_chained_spec("id int, size int, at timestamp_ntz", **mistake),
            str(tmp_path),
            warehouse.root,
        )
    assert not warehouse.tables()


def test_source_with_start_at_column_requires_custom_validity_columns(
    spark, tmp_path, warehouse
):
    def run(**cdc_overrides):
        cdc_config = {
            "enabled": True,
            "type": "SCD2",
            "key": "id",
            "sequence_by": "at",
            **cdc_overrides,
        }
        run_spec(
            spark, make_chained_spec(cdc=cdc_config), str(tmp_path), warehouse.root
        )

    write_landing_json(
        tmp_path / "things",
        "1.json",
        {"id": 1, "size": 1, "at": 1, "start_at": "noon", "_metadata": {"v": 1}},
    )
    with pytest.raises(SpecError, match="validity_columns"):
        run()
    run(validity_columns=["__START_AT", "__END_AT"])
    write_landing_json(
        tmp_path / "things", "2.json", {"id": 1, "size": 1, "at": 2, "start_at": "dusk"}
    )
    run(validity_columns=["__START_AT", "__END_AT"])
    history_df = (
        warehouse.table("silver.latest")
        .read()
        .select("start_at", "__START_AT", "__END_AT")
    )
    assert_rows(history_df, [("noon", 1, 2), ("dusk", 2, None)])


def test_removing_group_from_row_filters_revokes_access(spark, tmp_path, warehouse):
    write_landing_json(tmp_path / "things", "1.json", {"id": 1}, "no object")

    def count_rows_visible_to_former_group(**row_filters):
        table = {"name": "raw", "source_path": "things", "row_filters": row_filters}
        spec = parse_spec({"pipelines": [{"layer": "bronze", "tables": [table]}]})
        run_spec(spark, spec, str(tmp_path), warehouse.root)
        return read_as(
            warehouse.table("bronze.raw"), ["former"], Masking(salt="made up")
        ).count()

    assert count_rows_visible_to_former_group(former=True, current=True) == 1
    assert count_rows_visible_to_former_group(current=True) == 0
    unreadable = warehouse.table("bronze.raw__unreadable")
    assert (
        unreadable.read().count(),
        read_as(unreadable, ["former"], Masking(salt="made up")).count(),
    ) == (1, 0)


def test_nightly_run_is_skipped_without_order_files(tmp_path, warehouse):
    write_landing_json(tmp_path / "orders", "_SUCCESS")
    assert not run_nightly(warehouse, str(tmp_path), ExternalSource.file("never read"))
    assert not warehouse.tables()


def test_nightly_run_resumes_after_failure_then_loads_incrementally(
    tmp_path, warehouse
):
    landing = tmp_path / "landing"
    export_dir = export(
        tmp_path / "export",
        products=[{"product_id": "P1", "list_price": Decimal("9.995")}],
    )
    products = ExternalSource.file(dataset_path(export_dir, "products"))

    def make_order(order_id, amount, updated_at, customer_id="C1"):
        keys = {"order_id": order_id, "customer_id": customer_id, "product_id": "P1"}
        return {**keys, "amount": amount, "updated_at": updated_at}

    def read_fct_orders():
        return (
            warehouse.table("gold.fct_orders")
            .read()
            .select("order_id", "gross_amount", "customer_email")
        )

    first_batch = [
        make_order("A", 1, minute(5)),
        make_order("B", -1, minute(5)),
        make_order(None, 1, None),
    ]
    write_landing_json(landing / "orders", "1.json", *first_batch)
    (landing / "customers").mkdir()
    (landing / "customers" / "1.csv").write_text(
        "email,customer_id,updated_at\na@shop.example,C1,2026-01-01T00:00:00"
    )
    with stopped_before_commit(warehouse.table("gold.dim_products")):
        run_nightly(warehouse, str(landing), products)
    assert not {"gold.fct_orders", TEST_RESULTS_TABLE, RULE_AUDIT_TABLE} & set(
        warehouse.tables()
    )
    with stopped_before_commit(warehouse.table(RULE_AUDIT_TABLE)):
        run_nightly(warehouse, str(landing), products)

    assert run_nightly(warehouse, str(landing), products)
    assert_rows(read_fct_orders(), [("A", 1.0, "a@shop.example")])
    assert warehouse.table("silver.clean_orders__rejects").read().count() == 1
    assert warehouse.table(TEST_RESULTS_TABLE).read().count() == 8
    audit_df = (
        warehouse.table(RULE_AUDIT_TABLE).read().filter("flow_name = 'clean_orders'")
    )
    expected = [
        ("pk_not_null", 0.0),
        ("positive_amount", 50.0),
        ("valid_country", 100.0),
    ]
    assert_rows(
        audit_df.select("rule_name", "expectation_failure_percentage"), expected
    )

    write_landing_json(
        landing / "orders",
        "2.json",
        make_order("A", 2, minute(6)),
        make_order("late", 3, minute(1), "unknown"),
    )
    assert run_nightly(warehouse, str(landing), products, lookback=timedelta(days=1))
    assert_rows(read_fct_orders(), [("A", 2.0, "a@shop.example"), ("late", 3.0, None)])
    failed_tests_df = warehouse.table(TEST_RESULTS_TABLE).read().filter("NOT passed")
    assert_rows(
        failed_tests_df.select("test_name", "column_name"),
        [("relationships", "customer_id")],
    )
    runs_df = summarize_runs(warehouse.table(EVENT_LOG_TABLE).read())
    assert_rows(
        runs_df.select("final_state", "output_rows"),
        [("COMPLETED", 2), ("COMPLETED", 2)],
    )


def test_spec_adds_grants_marts_and_tests_to_nightly_run(tmp_path, warehouse):
    facts = {"name": "fct_orders", "readers": "finance", "clustering_keys": "order_id"}
    mart = {
        "name": "takings",
        "sql": "SELECT sum(gross_amount) AS total FROM {fct_orders}",
    }
    mart |= {"readers": "finance", "masks": {}}
    gold = parse_spec(
        {
            "pipelines": [
                {
                    "layer": "gold",
                    "tables": [facts, {**mart, "tests": {"not_null": "total"}}],
                }
            ]
        }
    )
    products = ExternalSource.file(
        dataset_path(export(tmp_path / "export"), "products")
    )
    write_landing_json(
        tmp_path / "orders",
        "1.json",
        {"order_id": "A", "amount": 2, "updated_at": minute(1)},
    )
    capture = replace(shop.ORDER_FLOW.capture, validity=("valid_from", "valid_to"))
    orders = replace(shop.CLEAN_ORDERS, flow=replace(shop.ORDER_FLOW, capture=capture))

    with pytest.raises(SpecError, match="needs the table"):
        run_nightly(warehouse, str(tmp_path), products, gold)
    spec = Spec({**shop.SPEC.tables, orders.name: orders, **gold.tables})
    assert run_nightly(warehouse, str(tmp_path), products, spec)
    assert_rows(warehouse.table("gold.takings").read(), [(2.0,)])
    assert warehouse.table(TEST_RESULTS_TABLE).read().filter("passed").count() == 9
    state = warehouse.table("gold.fct_orders").state()
    assert state.cluster_by == ["order_id"]
    assert (
        state.properties.items()
        >= {"readers": '["finance"]', "mask.customer_email": "email"}.items()
    )
