"""The nightly pipeline: load landing files through bronze, silver and gold, then run data tests and the rule audit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.types import StructType

from cupel.audit.event_log import logged_run
from cupel.audit.runs import rule_audit
from cupel.gold import tables as gold
from cupel.gold.incremental import get_incremental_cutoff, merge_facts
from cupel.plans import shop
from cupel.plans.models import TEST_RESULTS_TABLE, run_declared_tests, update_models
from cupel.plans.run import (
    check_columns,
    resolve_source_path,
    update_bronze,
    update_silver,
)
from cupel.plans.spec import Spec, SpecError
from cupel.sources.external import ExternalSource
from cupel.storage.warehouse import Warehouse

RULE_AUDIT_TABLE = "audit.rule_audit"


def run_nightly(
    warehouse: Warehouse,
    landing_dir: str,
    products: ExternalSource,
    spec: Spec = shop.SPEC,
    lookback: timedelta | None = None,
) -> bool:
    """Run the full pipeline if any order files have landed, and return whether it ran.

    An error stops all downstream stages. Rerunning resumes without duplicating rows, so a scheduler can simply retry.
    Failed data tests don't raise: they are recorded in ``audit.data_test_results``. This run's rule results are
    recorded in ``audit.rule_audit``.

    The fact table is fully rebuilt, or merged incrementally if ``lookback`` is set. A custom ``spec`` must declare the
    same table names as the shop's, with change data capture (CDC) in silver.
    """
    _check_shop_tables(spec)
    if not resolve_source_path(
        spec.tables[shop.RAW_ORDERS.name].source, landing_dir
    ).has_files(warehouse.spark):
        return False
    check_columns(spec, warehouse)
    with logged_run(warehouse, "nightly") as log:
        update_bronze(spec, landing_dir, warehouse)
        update_silver(spec, warehouse, log)
        _update_star_schema(spec, warehouse, products, lookback)
        update_models(spec, warehouse)
        test_results = run_declared_tests(
            [*gold.STAR_SCHEMA_SPEC.tables.values(), *spec.tables.values()], warehouse
        )
        log.file_report(test_results, warehouse.table(TEST_RESULTS_TABLE))
        log.file_report(rule_audit(log.events()), warehouse.table(RULE_AUDIT_TABLE))
    return True


def _check_shop_tables(spec: Spec) -> None:
    for required in shop.SPEC.tables.values():
        declared = spec.tables.get(required.name)
        if not declared or declared.layer != required.layer:
            raise SpecError(f"The nightly run needs the table {required.full_name}")
        if declared.flow and not declared.flow.capture:
            raise SpecError(
                f"The nightly run needs change capture on {required.full_name}"
            )


def _update_star_schema(
    spec: Spec,
    warehouse: Warehouse,
    products: ExternalSource,
    lookback: timedelta | None,
) -> None:
    """Build the star schema. Grants and masks apply before any rows are written; clustering from the next run."""
    star_tables = [table for table in spec.in_layer("gold") if not table.model]
    for star_table in star_tables:
        warehouse.table(star_table.full_name).define(
            StructType(), properties=star_table.properties
        )
    customers = warehouse.table(shop.CLEAN_CUSTOMERS.full_name).read()
    orders = warehouse.table(shop.CLEAN_ORDERS.full_name)
    cdc = spec.tables[shop.CLEAN_ORDERS.name].flow.capture
    gold.refresh_dimensions(warehouse, customers, products.read(warehouse.spark))
    if lookback is None:
        gold.refresh_facts(warehouse, cdc.current(orders.read()))
    else:
        merge_facts(
            warehouse,
            cdc.current(
                orders.read_after(
                    "updated_at", get_incremental_cutoff(warehouse, lookback)
                )
            ),
        )
    for star_table in star_tables:
        warehouse.table(star_table.full_name).define(
            StructType(), cluster_by=star_table.cluster_by
        )
