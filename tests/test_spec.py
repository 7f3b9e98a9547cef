"""Tests for spec parsing and validation. These do not need a Spark session."""

import json
from datetime import timedelta

import pytest

from cupel.operators.changes import ChangeCapture
from cupel.operators.expectations import Action
from cupel.plans import shop
from cupel.plans.spec import SpecError, load_spec, parse_spec
from cupel.sources.landing import SchemaEvolutionMode, LandingSource

CDC_CONFIG = {"enabled": True, "key": "id", "sequence_by": "at"}


def config(bronze=None, silver=None, layer="silver"):
    """Build a spec config that declares a silver table before its bronze source table."""
    return {
        "pipelines": [
            {
                "layer": layer,
                "tables": [{"name": "clean", "source_table": "raw", **(silver or {})}],
            },
            {
                "layer": "BRONZE",
                "tables": [{"name": "raw", "source_path": "things", **(bronze or {})}],
            },
        ]
    }


def config_with_gold_table(**overrides):
    return {
        "pipelines": [
            {"layer": "gold", "tables": [{"name": "mart", **overrides}]},
            *config()["pipelines"],
        ]
    }


def test_sql_model_is_ordered_after_its_dependencies():
    sql = "SELECT * FROM {clean} JOIN {prices} USING (id) WHERE code RLIKE '[A-Z]{{2}}'"
    spec = parse_spec(
        {
            **config_with_gold_table(sql=sql, readers="analysts"),
            "sources": {"prices": {"path": "/prices"}},
        }
    )
    assert list(spec.tables) == ["raw", "clean", "mart"]
    assert spec.tables["mart"].inputs == ["clean", "prices"]
    assert spec.tables["mart"].properties == {
        "quality": "gold",
        "readers": '["analysts"]',
    }


def test_defaults_and_dependency_order():
    spec = parse_spec(config())
    assert [table.full_name for table in spec.tables.values()] == [
        "bronze.raw",
        "silver.clean",
    ]
    assert spec.tables["raw"].source == LandingSource(
        "things", "json", None, SchemaEvolutionMode.ADD_COLUMNS, csv_header=False
    )
    assert spec.tables["raw"].properties == {
        "quality": "bronze",
        "pii": "false",
        "comment": "Loaded from things",
    }
    assert spec.tables["clean"].flow.capture is None


@pytest.mark.parametrize(
    ("cdc", "capture"),
    [
        ({"key": "id", "sequence_by": "at"}, None),
        (CDC_CONFIG, ChangeCapture(("id",), "at")),
        (
            {**CDC_CONFIG, "type": "scd2", "key": ["a", "b"]},
            ChangeCapture(("a", "b"), "at", keep_history=True),
        ),
        (
            {**CDC_CONFIG, "except_columns": ["_file_path"]},
            ChangeCapture(("id",), "at", except_columns=("file_path",)),
        ),
    ],
)
def test_parses_cdc_config(cdc, capture):
    assert (
        parse_spec(config(silver={"cdc": cdc})).tables["clean"].flow.capture == capture
    )


@pytest.mark.parametrize(
    ("broken", "complaint"),
    [
        (config(layer="tin"), "Unknown layer 'tin'"),
        (
            config(silver={"expectations": {"r": {"expr": "true", "action": "shout"}}}),
            "Unknown action 'shout'",
        ),
        (config(silver={"expectations": {"r": "true"}}), "must be a mapping"),
        (config(silver={"cdc": {**CDC_CONFIG, "type": "SCD3"}}), "Unknown change type"),
        (config(silver={"cdc": {"enabled": True, "key": "id"}}), "lacks the settings"),
        (
            config(silver={"cdc": {**CDC_CONFIG, "except_columns": ["id"]}}),
            "can't leave them out",
        ),
        (config(silver={"source_table": "elsewhere"}), "Unknown source table"),
        (config(silver={"source_table": "clean"}), "in a circle"),
        (config(silver={"name": "raw"}), "declared twice"),
        (config(silver={"name": "../clean"}), "A name is"),
        (config(silver={"masks": {"email": "blur"}}), "Unknown mask"),
        (config(silver={"clustering_key": "id"}), "unknown settings"),
        (config(bronze={"file_format": "xls"}), "Unknown file format"),
        (config(bronze={"tags": {"retention": "a while"}}), "Expected a duration"),
        (
            config(bronze={"topic": {"subscribe": "things"}}),
            "either a source_path or a topic",
        ),
        (config(silver={"tests": {"sorted": "id"}}), "unknown settings"),
        (
            config(silver={"tests": {"relationships": {"id": "raw"}}}),
            "points at table.column",
        ),
        (
            config(silver={"tests": {"relationships": {"id": "elsewhere.id"}}}),
            "Unknown source table",
        ),
        (config(silver={"masks": ["email"]}), "masks must be a mapping"),
        ({**config(), "sources": {"prices": "/prices"}}, "prices must be a mapping"),
        (config_with_gold_table(), "needs sql"),
        (config_with_gold_table(sql="SELECT * FROM clean"), "names no table"),
        (
            config_with_gold_table(sql="SELECT * FROM {elsewhere}"),
            "Unknown source table",
        ),
        (config_with_gold_table(sql="SELECT * FROM {mart}"), "in a circle"),
        (
            config_with_gold_table(
                sql="SELECT * FROM {clean}", incremental={"unique_key": "id"}
            ),
            "lacks the settings",
        ),
        (
            config_with_gold_table(
                incremental={"unique_key": "id", "sequence_by": "at"}
            ),
            "Only a table with sql",
        ),
    ],
)
def test_rejects_invalid_specs(broken, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_spec(broken)


@pytest.mark.parametrize("suffix", [".json", ".yaml"])
def test_loads_spec_from_file(tmp_path, suffix):
    dump = json.dumps if suffix == ".json" else pytest.importorskip("yaml").safe_dump
    path = tmp_path / f"spec{suffix}"
    path.write_text(
        dump(
            config(
                silver={
                    "expectations": {
                        "known": {"expr": "id IS NOT NULL", "action": "drop"}
                    }
                }
            )
        )
    )
    assert load_spec(path).tables["clean"].flow.rules[0].action is Action.DROP
    path.write_text("{")
    with pytest.raises(SpecError, match="Can't read"):
        load_spec(path)


def test_kafka_options_are_excluded_from_repr():
    # The password is a dummy test value.
    kafka_config = {
        "source_path": None,
        "schema": "id string",
        "topic": {"kafka.ssl.key.password": "open-sesame"},
    }
    source = parse_spec(config(bronze=kafka_config)).tables["raw"].source
    assert source.format == "kafka"
    assert "open-sesame" not in repr(source)


def test_shop_spec():
    assert [rule.action for rule in shop.ORDER_FLOW.rules] == [
        Action.FAIL,
        Action.DROP,
        Action.WARN,
    ]
    assert shop.ORDER_FLOW.capture.keep_history
    assert not shop.CUSTOMER_FLOW.capture.keep_history
    assert shop.RAW_ORDERS.watermark == timedelta(minutes=10)
