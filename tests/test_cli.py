"""End-to-end CLI tests, from generating synthetic data to publishing a masked share."""

import pytest

from cupel import cli
from cupel.governance.sharing import read_share


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command in the test Spark session, assert its exit code and return the captured output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, exit_code=0):
        assert cli.main([str(arg) for arg in args]) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_nightly_workflow_end_to_end(spark, run, tmp_path, warehouse):
    landing_args = ("--landing", tmp_path / "landing")
    warehouse_args = ("--warehouse", warehouse.root)
    nightly_args = (
        "nightly",
        *landing_args,
        *warehouse_args,
        "--products",
        tmp_path / "landing" / "products",
    )
    (tmp_path / "salt").write_text("made up for the test\n")
    salt_args = ("--salt-file", tmp_path / "salt")

    assert "No order files" in run(*nightly_args, exit_code=cli.NOTHING_LANDED)
    run("generate", *landing_args, "--orders", 500, "--customers", 20_000)
    run(*nightly_args)
    assert "silver.clean_orders" in run("run", *landing_args, *warehouse_args)
    assert "email_changed" not in run("repair", *warehouse_args)
    run("live", *warehouse_args)
    live_order_count = sum(
        row["order_count"]
        for row in warehouse.table("gold.live_revenue").read().collect()
    )
    assert live_order_count == warehouse.table("gold.fct_orders").read().count()
    assert not warehouse.table("silver.hourly_order_changes").read().isEmpty()
    assert run("runs", *warehouse_args).count("COMPLETED") == 2
    assert "relationships" in run("test", *warehouse_args, exit_code=cli.TESTS_FAILED)
    assert "needs_rewrite" in run("layout", *warehouse_args)
    assert "files_after" in run("maintain", *warehouse_args)
    assert warehouse.table("gold.dim_customers").files().count() == 1
    silver_state = warehouse.table("silver.clean_orders").state()
    run("run", *landing_args, *warehouse_args)
    assert warehouse.table("silver.clean_orders").state() == silver_state
    assert "bronze.raw_orders" in run("retention", *warehouse_args)

    email_query = (
        "SELECT customer_email FROM gold_fct_orders WHERE customer_email IS NOT NULL"
    )
    assert "@" not in run("sql", email_query, *warehouse_args, *salt_args)
    assert "@" in run(
        "sql", email_query, *warehouse_args, *salt_args, "--group", "payroll_admins"
    )
    assert "Not a valid query" in run(
        "sql",
        "DESCRIBE FUNCTION mask_email",
        *warehouse_args,
        *salt_args,
        exit_code=cli.REFUSED,
    )
    run("share", *warehouse_args, *salt_args, "--to", tmp_path / "share")
    assert (
        read_share(spark, str(tmp_path / "share")).count()
        == warehouse.table("gold.fct_orders").read().count()
        > 0
    )


def test_queries_are_listed_and_run_by_name(spark, run, data_dir, tmp_path):
    assert "spend_report" in run("queries")
    run("query", "spend_report", "--data", data_dir, "--output", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 50
    assert "Unknown query" in run(
        "query", "read_dataset", "--data", data_dir, exit_code=cli.REFUSED
    )


def test_check_reports_invalid_spec_in_one_line(run, tmp_path):
    assert run("check").split()[-2:] == [
        "silver.clean_orders",
        "silver.clean_customers",
    ]
    (tmp_path / "spec.toml").write_text('[[pipelines]]\nlayer = "tin"\ntables = []')
    assert run(
        "check", "--spec", tmp_path / "spec.toml", exit_code=cli.REFUSED
    ).startswith("cupel: Unknown layer")
