"""Load, maintain, share and audit a warehouse of bronze, silver and gold tables.

Each command runs once and exits, so a scheduler can trigger and retry it.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel.audit.event_log import EVENT_LOG_TABLE
from cupel.audit.runs import summarize_runs
from cupel.functions.columns import union_with_label
from cupel.functions.times import parse_duration, utc_now
from cupel.gold.incremental import repair_customer_emails
from cupel.gold.tables import STAR_SCHEMA_SPEC
from cupel.governance.access import query_as
from cupel.governance.masks import Masking
from cupel.governance.retention import enforce_retention, get_tables_with_retention
from cupel.governance.sharing import publish_share
from cupel.maintenance.compaction import DEFAULT_RETENTION, maintain_all
from cupel.maintenance.layout import gold_layout
from cupel.operators.expectations import RuleViolation
from cupel.plans import shop
from cupel.plans.live import update_live_tables
from cupel.plans.models import run_declared_tests
from cupel.plans.nightly import run_nightly
from cupel.plans.run import describe_tables, run_spec
from cupel.plans.spec import CONFIG_SUFFIXES, Spec, SpecError, load_config, load_spec
from cupel.session import build_session, cached
from cupel.sources.external import ExternalSource
from cupel.sources.synthetic import generate_landing_files
from cupel.storage.warehouse import Warehouse
from cupel.streaming.bronze import SchemaDriftError

# Exit codes, in addition to 0 for success and argparse's 2 for invalid arguments.
REFUSED = 1
NOTHING_LANDED = 3
TESTS_FAILED = 4

_QUERY_PACKAGES = ("streaming", "gold", "quality", "governance", "audit")

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the tables"},
    "--landing": {"required": True, "help": "folder in which files land"},
    "--spec": {
        "help": "TOML, YAML or JSON file that declares the tables; by default the shop's"
    },
    "--products": {
        "required": True,
        "help": "Parquet export of the products, or a file that configures their source",
    },
    "--lookback": {
        "type": parse_duration,
        "help": "merge the fact incrementally and look back this far, as in 3d",
    },
    "--retain": {
        "type": parse_duration,
        "default": DEFAULT_RETENTION,
        "help": "how long superseded files stay; by default 168h",
    },
    "--salt-file": {
        "required": True,
        "type": Path,
        "help": "file that holds the secret salt of hashed values",
    },
    "--group": {
        "action": "append",
        "default": [],
        "help": "a group of the reader; may be repeated",
    },
    "--table": {"default": "gold.fct_orders", "help": "table to share"},
    "--to": {"required": True, "help": "folder that the recipient reads"},
    "--data": {"required": True, "help": "folder of exported datasets"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
    "--customers": {"type": int, "default": 150, "help": "number of customer rows"},
    "--orders": {"type": int, "default": 1000, "help": "number of order rows"},
    "--seed": {
        "type": int,
        "default": 0,
        "help": "the same seed draws the same values",
    },
    "name": {"help": "a name that the command 'queries' lists"},
    "statement": {
        "help": "a query in which gold.fct_orders is called gold_fct_orders, and so on"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (
        SpecError,
        RuleViolation,
        SchemaDriftError,
        FileNotFoundError,
        PermissionError,
    ) as error:
        print(f"cupel: {error}", file=sys.stderr)
        return REFUSED


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs and reports that run on exported datasets, keyed by name."""
    modules = [import_module(f"cupel.{package}.queries") for package in _QUERY_PACKAGES]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(query_fn).parameters)[:2] == ["spark", "data_dir"]
    }


def _check(options: Namespace) -> None:
    """Validate a spec without starting Spark, and list its tables in execution order."""
    print(
        "\n".join(table.full_name for table in _resolve_spec(options).tables.values())
    )


def _run(options: Namespace) -> None:
    """Update the bronze tables, silver tables and SQL models declared in a spec."""
    spec = _resolve_spec(options)
    _write_or_show(
        describe_tables(
            spec, run_spec(build_session(), spec, options.landing, options.warehouse)
        ),
        options,
    )


def _nightly(options: Namespace) -> int:
    """Update bronze and silver, build and test gold, and audit the run."""
    if options.products.endswith(CONFIG_SUFFIXES):
        product_source = ExternalSource.from_config(load_config(options.products))
    else:
        product_source = ExternalSource.file(options.products)
    spec = _resolve_spec(options)
    if run_nightly(
        _open_warehouse(options),
        options.landing,
        product_source,
        spec,
        options.lookback,
    ):
        return 0
    print(f"cupel: No order files have landed in {options.landing}", file=sys.stderr)
    return NOTHING_LANDED


def _repair(options: Namespace) -> None:
    """Update stale customer emails in an incrementally loaded fact table, and count the repairs by reason."""
    _write_or_show(
        repair_customer_emails(_open_warehouse(options)).groupBy("reason").count(),
        options,
    )


def _live(options: Namespace) -> None:
    """Update the live totals, hourly counts and alerts from bronze and the event log."""
    update_live_tables(_open_warehouse(options))


def _runs(options: Namespace) -> None:
    """List a warehouse's pipeline runs, newest first, with duration, final state and rows written."""
    events_df = _open_warehouse(options).table(EVENT_LOG_TABLE).read()
    _write_or_show(
        summarize_runs(events_df).orderBy("started_at", ascending=False), options
    )


def _test(options: Namespace) -> int:
    """Run the data tests declared in a spec, defaulting to the star schema tests."""
    tables = (
        load_spec(options.spec) if options.spec else STAR_SCHEMA_SPEC
    ).tables.values()
    if not any(table.tests for table in tables):
        raise SpecError("The spec declares no tests")
    with cached(run_declared_tests(tables, _open_warehouse(options))) as results_df:
        _write_or_show(results_df, options)
        return 0 if results_df.filter("NOT passed").isEmpty() else TESTS_FAILED


def _layout(options: Namespace) -> None:
    """Report how well the gold tables are clustered."""
    _write_or_show(gold_layout(_open_warehouse(options)), options)


def _maintain(options: Namespace) -> None:
    """Compact and recluster all tables, and list unreferenced files."""
    _write_or_show(
        maintain_all(_open_warehouse(options), retain=options.retain), options
    )


def _retention(options: Namespace) -> None:
    """Delete expired rows from tables that have a retention tag."""
    now = utc_now()
    tables = get_tables_with_retention(_open_warehouse(options))
    reports = {name: enforce_retention(table, now) for name, table in tables.items()}
    if reports:
        _write_or_show(union_with_label("table_name", reports), options)


def _share(options: Namespace) -> None:
    """Publish a masked copy of a table to a recipient's directory."""
    masking_config = _load_masking_config(options)
    warehouse = _open_warehouse(options)
    publish_share(
        warehouse.table(options.table), options.to, masking_config, options.group
    )


def _sql(options: Namespace) -> None:
    """Run a SQL query on the warehouse, applying the column masks and row filters for the given groups."""
    masking_config = _load_masking_config(options)
    warehouse = _open_warehouse(options)
    _write_or_show(
        query_as(warehouse, options.statement, options.group, masking_config), options
    )


def _generate(options: Namespace) -> None:
    """Generate synthetic customer and order landing files with injected defects, plus a product export."""
    generate_landing_files(
        build_session(),
        options.landing,
        options.customers,
        options.orders,
        utc_now(),
        options.seed,
    )


def _queries(options: Namespace) -> None:
    """List the jobs and reports that run on exported datasets."""
    for name, query_fn in get_query_registry().items():
        print(f"{name:28}{inspect.getdoc(query_fn).splitlines()[0]}")


def _query(options: Namespace) -> int:
    """Run one job or report on exported datasets."""
    query_fn = get_query_registry().get(options.name)
    if query_fn is None:
        print(
            f"cupel: Unknown query {options.name!r}; the command 'queries' lists them",
            file=sys.stderr,
        )
        return REFUSED
    _write_or_show(query_fn(build_session(), options.data), options)
    return 0


_COMMANDS = {
    "check": (_check, "--spec"),
    "run": (_run, "--landing", "--warehouse", "--spec", "--output"),
    "nightly": (
        _nightly,
        "--landing",
        "--warehouse",
        "--products",
        "--spec",
        "--lookback",
    ),
    "repair": (_repair, "--warehouse", "--output"),
    "live": (_live, "--warehouse"),
    "runs": (_runs, "--warehouse", "--output"),
    "test": (_test, "--warehouse", "--spec", "--output"),
    "layout": (_layout, "--warehouse", "--output"),
    "maintain": (_maintain, "--warehouse", "--retain", "--output"),
    "retention": (_retention, "--warehouse", "--output"),
    "share": (_share, "--warehouse", "--table", "--to", "--salt-file", "--group"),
    "sql": (_sql, "statement", "--warehouse", "--salt-file", "--group", "--output"),
    "generate": (_generate, "--landing", "--customers", "--orders", "--seed"),
    "queries": (_queries,),
    "query": (_query, "name", "--data", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _resolve_spec(options: Namespace) -> Spec:
    return load_spec(options.spec) if options.spec else shop.SPEC


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _load_masking_config(options: Namespace) -> Masking:
    return Masking(salt=options.salt_file.read_text(encoding="utf-8").strip())


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=80)
