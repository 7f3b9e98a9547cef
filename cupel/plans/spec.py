"""Pipeline spec: declares bronze, silver and gold tables and is fully validated before any data is loaded.

See ``shop.toml`` in this package for a complete example, and the README for all settings.
"""

from __future__ import annotations

import json
import re
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from graphlib import CycleError, TopologicalSorter
from importlib import resources
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql.types import StructType

from cupel.functions.times import parse_duration
from cupel.governance import tags
from cupel.governance.masks import MASKS
from cupel.operators.changes import ChangeCapture
from cupel.operators.data_tests import DataTest, NotNull, Relationship, Unique
from cupel.operators.expectations import Action, Rule
from cupel.operators.flow import Flow
from cupel.operators.sql_model import MARK, THIS, IncrementalConfig, SqlModel
from cupel.sources.external import ExternalSource
from cupel.sources.landing import SchemaEvolutionMode, LandingSource
from cupel.sources.topic import TopicSource

CONFIG_SUFFIXES = (".toml", ".json", ".yaml", ".yml")

# Star schema tables are built by ``cupel.gold``, so they need no SQL.
_STAR_TABLES = ("dim_customers", "dim_products", "fct_orders")
_FILE_FORMATS = ("json", "csv", "text", "xml", "parquet", "orc", "avro", "binaryFile")
_ACCESS_POLICY_SETTINGS = frozenset({"masks", "row_filters", "readers"})
_COMMON_SETTINGS = {
    "comment",
    "clustering_keys",
    "watermark",
    "tags",
    "tests",
    *_ACCESS_POLICY_SETTINGS,
}
_LAYER_SETTINGS = {
    "bronze": {
        *(
            "source_path",
            "format",
            "file_format",
            "cloud_files_format",
            "csv_header",
            "reader_options",
        ),
        *("schema", "schema_evolution_mode", "max_files_per_batch", "topic"),
    },
    "silver": {"source_table", "expectations", "required_columns", "cdc"},
    "gold": {"sql", "incremental", "schema"},
}
# A spec may also refer to the ingestion metadata columns with a leading underscore.
_COLUMN_ALIASES = {"_file_path": "file_path", "_ingestion_ts": "ingestion_ts"}

_Choice = TypeVar("_Choice", bound=str)


class SpecError(ValueError):
    """Raised when a spec is invalid."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Bronze tables have a ``source``; silver tables have an ``upstream`` name and a ``flow``.

    Gold tables have a SQL ``model``, except for the star schema tables built by ``cupel.gold``.
    ``protections`` names the access policy settings the table declares (``masks``, ``row_filters``, ``readers``).
    """

    name: str
    layer: str
    source: LandingSource | TopicSource | None = None
    upstream: str | None = None
    flow: Flow | None = None
    model: SqlModel | None = None
    tests: tuple[DataTest, ...] = ()
    cluster_by: tuple[str, ...] = ()
    watermark: timedelta | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    protections: frozenset[str] = frozenset()

    @property
    def full_name(self) -> str:
        """The layer-qualified table name used in the warehouse."""
        return f"{self.layer}.{self.name}"

    @property
    def inputs(self) -> list[str]:
        """The names of the tables and external sources that this table depends on."""
        if self.model:
            return self.model.inputs
        return [self.upstream] if self.upstream else []

    def require_columns(
        self, label: str, names: Iterable[str], schema: StructType
    ) -> None:
        """Raise ``SpecError`` if any of the named columns is missing from ``schema``."""
        if unknown := [name for name in names if name not in schema.names]:
            raise SpecError(f"Table {self.name}: Unknown {label} {unknown}")


@dataclass(frozen=True)
class Spec:
    """Table definitions keyed by name in dependency order, and the external ``sources`` used by SQL models."""

    tables: Mapping[str, TableSpec]
    sources: Mapping[str, ExternalSource] = field(default_factory=dict)

    def in_layer(self, *layers: str) -> list[TableSpec]:
        """Return the tables in the given layers."""
        return [table for table in self.tables.values() if table.layer in layers]

    def streamed_from(self, name: str) -> list[TableSpec]:
        """Return the silver tables directly downstream of the named table."""
        return [table for table in self.tables.values() if table.upstream == name]


def load_config(path: str | Path) -> Any:
    """Read a ``.toml``, ``.json`` or ``.yaml`` config file. YAML requires PyYAML."""
    path = Path(path)
    if path.suffix not in CONFIG_SUFFIXES:
        raise SpecError(f"Expected a .toml, .json or .yaml file, got {path}")
    parse = {".toml": tomllib.loads, ".json": json.loads}.get(path.suffix, _parse_yaml)
    try:
        return parse(path.read_text(encoding="utf-8"))
    except ValueError as error:
        raise SpecError(f"Can't read {path}: {error}") from None


def load_spec(path: str | Path) -> Spec:
    """Load and validate a spec file."""
    return parse_spec(load_config(path))


def packaged_spec(package: str, name: str) -> Spec:
    """Load a TOML spec from package resources. Zipped packages are supported."""
    return parse_spec(
        tomllib.loads(
            resources.files(package).joinpath(name).read_text(encoding="utf-8")
        )
    )


def parse_spec(config: Mapping[str, Any]) -> Spec:
    """Parse and validate a spec from nested mappings. Layers, actions and SCD types are case-insensitive."""
    tables: dict[str, TableSpec] = {}
    settings = _validate_settings(
        config, "The spec", required={"pipelines"}, optional={"sources"}
    )
    sources = {
        name: ExternalSource.from_config(_require_mapping(source, f"Source {name}"))
        for name, source in _get_entries(settings, "sources")
    }
    for pipeline in settings["pipelines"]:
        pipeline = _validate_settings(
            pipeline, "A pipeline", required={"layer", "tables"}, optional={"name"}
        )
        layer = _parse_choice(pipeline["layer"], _LAYER_SETTINGS, "layer")
        for table_config in pipeline["tables"]:
            table = _table(table_config, layer)
            if table.name in tables or table.name in sources:
                raise SpecError(f"Table {table.name} is declared twice")
            tables[table.name] = table
    _check_inputs(tables, sources)
    return Spec({name: tables[name] for name in _dependency_order(tables)}, sources)


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError:
        raise ValueError("YAML needs the package PyYAML") from None
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from None


def _table(config: Any, layer: str) -> TableSpec:
    settings = _validate_settings(
        config, f"A {layer} table", {"name"}, _COMMON_SETTINGS | _LAYER_SETTINGS[layer]
    )
    name = str(settings["name"])
    try:
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise SpecError(
                "A name is a letter followed by letters, digits and underscores"
            )
        if name in (THIS, MARK):
            raise SpecError("This name has a meaning of its own in the SQL of models")
        if layer == "silver" and "source_table" not in settings:
            raise SpecError("A silver table needs a source_table")
        return TableSpec(
            name=name,
            layer=layer,
            source=_parse_source(settings) if layer == "bronze" else None,
            upstream=settings.get("source_table"),
            flow=_parse_flow(name, settings) if layer == "silver" else None,
            model=_parse_model(name, settings) if layer == "gold" else None,
            tests=_parse_tests(name, settings.get("tests", {})),
            cluster_by=_columns(settings.get("clustering_keys", ())),
            watermark=(
                parse_duration(settings["watermark"])
                if "watermark" in settings
                else None
            ),
            properties=_parse_properties(layer, settings),
            protections=_ACCESS_POLICY_SETTINGS.intersection(settings),
        )
    except ValueError as error:
        raise SpecError(f"Table {name}: {error}") from None


def _parse_source(settings: dict[str, Any]) -> LandingSource | TopicSource:
    if ("topic" in settings) == ("source_path" in settings):
        raise SpecError("A bronze table needs either a source_path or a topic")
    if "topic" in settings:
        if "schema" not in settings:
            raise SpecError("A topic needs the schema of its payloads")
        options = {name: str(value) for name, value in _get_entries(settings, "topic")}
        return TopicSource(settings["schema"], options.pop("format", "kafka"), options)
    file_format = settings.get("file_format", settings.get("cloud_files_format"))
    if file_format is None:
        file_format = (
            settings["format"]
            if str(settings.get("format")).lower() in _FILE_FORMATS
            else "json"
        )
    return LandingSource(
        path=settings["source_path"],
        # Formats that aren't built into Spark are specified by their fully qualified class name.
        file_format=(
            file_format
            if "." in str(file_format)
            else _parse_choice(file_format, _FILE_FORMATS, "file format")
        ),
        schema=settings.get("schema"),
        evolution=_parse_choice(
            settings.get("schema_evolution_mode", SchemaEvolutionMode.ADD_COLUMNS),
            SchemaEvolutionMode,
            "evolution mode",
        ),
        csv_header=_parse_bool(settings.get("csv_header", False), "csv_header"),
        max_files_per_batch=int(
            settings.get("max_files_per_batch", LandingSource.max_files_per_batch)
        ),
        reader_options={
            name: str(value) for name, value in _get_entries(settings, "reader_options")
        },
    )


def _parse_flow(name: str, settings: dict[str, Any]) -> Flow:
    rules = []
    for rule_name, rule_config in _get_entries(settings, "expectations"):
        rule = _validate_settings(
            rule_config, f"Rule {rule_name}", required={"expr", "action"}
        )
        rules.append(
            Rule(
                rule_name, rule["expr"], _parse_choice(rule["action"], Action, "action")
            )
        )
    cdc = _parse_change_capture(settings["cdc"]) if "cdc" in settings else None
    return Flow(name, tuple(rules), cdc, _columns(settings.get("required_columns", ())))


def _parse_change_capture(config: Any) -> ChangeCapture | None:
    allowed_settings = {
        "enabled",
        "type",
        "key",
        "sequence_by",
        "except_columns",
        "validity_columns",
    }
    cdc = _validate_settings(config, "Change capture", optional=allowed_settings)
    keep_history = (
        _parse_choice(cdc.get("type", "SCD1"), ("SCD1", "SCD2"), "change type")
        == "SCD2"
    )
    if not _parse_bool(cdc.get("enabled", False), "enabled"):
        return None
    _validate_settings(
        cdc,
        "Change capture",
        required={"key", "sequence_by"},
        optional=allowed_settings,
    )
    keys, (sequence_by,) = _columns(cdc["key"]), _columns(str(cdc["sequence_by"]))
    except_columns = _columns(cdc.get("except_columns", ()))
    if not keys or {*keys, sequence_by} & set(except_columns):
        raise SpecError(
            "Change capture needs its key and sequence columns, and can't leave them out"
        )
    validity_columns = _columns(cdc.get("validity_columns", ChangeCapture.validity))
    if len(validity_columns) != 2:
        raise SpecError("The validity_columns are a start and an end")
    return ChangeCapture(
        keys, sequence_by, keep_history, except_columns, validity_columns
    )


def _parse_model(name: str, settings: dict[str, Any]) -> SqlModel | None:
    if "sql" not in settings:
        if "incremental" in settings:
            raise SpecError("Only a table with sql can be declared incremental")
        if name not in _STAR_TABLES:
            raise SpecError(
                f"A gold table needs sql, unless it is one of {', '.join(_STAR_TABLES)}"
            )
        return None
    incremental_config = (
        _parse_incremental_config(settings["incremental"])
        if "incremental" in settings
        else None
    )
    model = SqlModel(settings["sql"], incremental_config, settings.get("schema"))
    if not model.inputs:
        raise SpecError("The sql names no table in braces")
    if not incremental_config and model.names & {THIS, MARK}:
        raise SpecError("Only an incremental table can use {this} and {mark}")
    if THIS in model.names and not model.schema:
        raise SpecError("A table that uses {this} needs a schema for its first run")
    if incremental_config and (
        unreferenced := sorted(set(incremental_config.new_rows_of) - set(model.inputs))
    ):
        raise SpecError(f"The sql does not read {unreferenced}")
    return model


def _parse_incremental_config(config: Any) -> IncrementalConfig:
    settings = _validate_settings(
        config,
        "An incremental table",
        {"unique_key", "sequence_by"},
        {"lookback", "new_rows_of"},
    )
    lookback = parse_duration(settings.get("lookback", "0s"))
    new_rows_of = dict(_get_entries(settings, "new_rows_of"))
    return IncrementalConfig(
        _columns(settings["unique_key"]), settings["sequence_by"], lookback, new_rows_of
    )


def _parse_tests(name: str, config: Any) -> tuple[DataTest, ...]:
    settings = _validate_settings(
        config, "The tests", optional={Unique.name, NotNull.name, Relationship.name}
    )
    tests = [
        test_cls(name, column)
        for test_cls in (Unique, NotNull)
        for column in _columns(settings.get(test_cls.name, ()))
    ]
    for column, target in _get_entries(settings, Relationship.name):
        parent, _, parent_column = str(target).partition(".")
        if not parent_column:
            raise SpecError(f"A relationship points at table.column, got {target!r}")
        tests.append(Relationship(name, column, parent, parent_column))
    return tuple(tests)


def _parse_properties(layer: str, settings: dict[str, Any]) -> dict[str, str]:
    declared_tags = _validate_settings(
        settings.get("tags", {}),
        "The tags",
        optional={tags.PII, tags.RETENTION, tags.CLASSIFICATION},
    )
    properties = {
        tags.QUALITY: layer,
        **{name: str(value) for name, value in declared_tags.items()},
    }
    if layer == "bronze" or tags.PII in declared_tags:
        properties[tags.PII] = str(
            _parse_bool(declared_tags.get(tags.PII, False), "pii")
        ).lower()
    tags.get_retention_period(properties)
    source = settings.get("source_table") or settings.get("source_path") or "a topic"
    if layer != "gold" or "comment" in settings:
        properties[tags.COMMENT] = settings.get("comment", f"Loaded from {source}")
    if "watermark" in settings:
        properties[tags.WATERMARK] = settings["watermark"]
    if "readers" in settings:
        properties[tags.READERS] = json.dumps(sorted(_parse_names(settings["readers"])))
    for column, mask in _get_entries(settings, "masks"):
        properties[tags.MASK_PREFIX + column] = _parse_choice(mask, MASKS, "mask")
    if "row_filters" in settings:
        properties[tags.ROW_FILTERS] = json.dumps(
            {
                group: str(predicate)
                for group, predicate in settings["row_filters"].items()
            }
        )
    return properties


def _check_inputs(
    tables: Mapping[str, TableSpec], sources: Mapping[str, ExternalSource]
) -> None:
    for table in tables.values():
        parent_tables = [
            test.to for test in table.tests if isinstance(test, Relationship)
        ]
        input_tables = [
            name for name in table.inputs if not (table.model and name in sources)
        ]
        if unknown := [
            name for name in (*input_tables, *parent_tables) if name not in tables
        ]:
            raise SpecError(f"Table {table.name}: Unknown source table {unknown[0]!r}")
        upstream = tables.get(table.upstream)
        if upstream and (
            upstream.layer == "gold" or (upstream.flow and upstream.flow.capture)
        ):
            raise SpecError(
                f"Table {table.name}: Only append-only tables can be streamed, and {upstream.name} is none"
            )


def _dependency_order(tables: Mapping[str, TableSpec]) -> list[str]:
    dependencies = {name: table.inputs for name, table in tables.items()}
    try:
        return [
            name
            for name in TopologicalSorter(dependencies).static_order()
            if name in tables
        ]
    except CycleError as error:
        raise SpecError(
            f"Tables read each other in a circle: {error.args[1]}"
        ) from None


def _validate_settings(
    value: Any, label: str, required: Iterable[str] = (), optional: Iterable[str] = ()
) -> dict[str, Any]:
    settings = {
        name: setting
        for name, setting in _require_mapping(value, label).items()
        if setting is not None
    }
    if missing := set(required) - set(settings):
        raise SpecError(f"{label} lacks the settings {sorted(missing)}")
    if unknown := set(settings) - {*required, *optional}:
        raise SpecError(f"{label} has the unknown settings {sorted(unknown)}")
    return settings


def _require_mapping(value: Any, label: str) -> Mapping[str, Any]:
    if not isinstance(value, Mapping):
        raise SpecError(f"{label} must be a mapping, not a {type(value).__name__}")
    return value


def _get_entries(settings: Mapping[str, Any], name: str) -> Iterable[tuple[str, Any]]:
    """Return the key-value pairs of an optional setting with user-defined keys."""
    return _require_mapping(settings.get(name, {}), f"The setting {name}").items()


def _parse_choice(value: Any, choices: Iterable[_Choice], label: str) -> _Choice:
    choices_by_name = {choice.lower(): choice for choice in choices}
    if str(value).lower() not in choices_by_name:
        raise SpecError(
            f"Unknown {label} {value!r}; choose from {', '.join(choices_by_name.values())}"
        )
    return choices_by_name[str(value).lower()]


def _parse_bool(value: Any, label: str) -> bool:
    return _parse_choice(value, ("true", "false"), f"value of {label}") == "true"


def _parse_names(value: str | Iterable[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def _columns(value: str | Iterable[str]) -> tuple[str, ...]:
    return tuple(_COLUMN_ALIASES.get(name, name) for name in _parse_names(value))
