"""Masks, row filters, shares and retention. The salt, addresses and phone numbers are made up for the tests."""

import hashlib
import json
from datetime import timedelta
from unittest.mock import patch

import duckdb
import pytest

from cupel.governance import sharing
from cupel.governance.access import register_secure_views, query_as, read_as
from cupel.governance.masks import Masking
from cupel.governance.retention import enforce_retention, get_tables_with_retention
from cupel.storage.folder import Folder
from tests.support import SimulatedCrash, assert_rows, at, make_df, minute

MASKING = Masking(salt="it's \\ ${salt}", privileged_group="admins")
PEOPLE_SCHEMA = "id int, Email string, phone string, rescued_data string"
UNMASKED_ROWS = [(1, " Ada@shop.example", "555-0100", "{}"), (2, None, "12", None)]
HASHED_EMAIL = hashlib.sha256(f" Ada@shop.example{MASKING.salt}".encode()).hexdigest()
MASKED_ROWS = [
    (1, HASHED_EMAIL, "XXX-XXX-0100", "REDACTED"),
    (2, None, "XXX-XXX-12", None),
]


@pytest.fixture
def people(spark, warehouse):
    table = warehouse.table("silver.people")
    table.append(make_df(spark, UNMASKED_ROWS, PEOPLE_SCHEMA))
    table.set_properties({"pii": "true"})
    return table


def test_masking_depends_on_table_properties_and_user_groups(people):
    assert_rows(read_as(people, ["analysts"], MASKING), MASKED_ROWS)
    assert_rows(read_as(people, ["analysts", "admins"], MASKING), UNMASKED_ROWS)
    people.set_properties({"pii": "false"})
    assert_rows(read_as(people, [], MASKING), UNMASKED_ROWS)
    people.set_properties({"mask.phone": "redact"})
    assert_rows(
        read_as(people, [], MASKING).select("phone"), [("REDACTED",), ("REDACTED",)]
    )


def test_secure_views_expose_only_masked_values(spark, warehouse, people):
    register_secure_views(warehouse, ["analysts"], MASKING)
    assert spark.sql("SELECT * FROM silver_people WHERE email LIKE '%@%'").isEmpty()
    assert_rows(
        spark.sql(
            "SELECT id FROM silver_people WHERE email = mask_email(' Ada@shop.example')"
        ),
        [(1,)],
    )
    assert_rows(
        spark.sql("SELECT mask_phone('555-0100'), mask_phone(NULL)"),
        [("XXX-XXX-0100", None)],
    )


def test_readers_allowlist_denies_access_to_other_groups(spark, warehouse, people):
    people.set_properties({"readers": '["analysts"]'})
    register_secure_views(warehouse, ["analysts"], MASKING)
    assert_rows(spark.table("silver_people"), MASKED_ROWS)
    register_secure_views(warehouse, ["admins"], MASKING)
    assert not spark.catalog.tableExists("silver_people")
    with pytest.raises(PermissionError):
        sharing.publish_share(people, f"{warehouse.root}/share", MASKING)


def test_salt_is_required_and_excluded_from_repr():
    assert MASKING.salt not in repr(MASKING)
    with pytest.raises(ValueError, match="salt"):
        Masking(salt="")


@pytest.mark.parametrize(
    ("groups", "ids"),
    [([], []), (["other"], []), (["low"], [1]), (["low", "all"], [1, 2])],
)
def test_row_filters_return_rows_allowed_for_any_user_group(people, groups, ids):
    row_filters = {"low": "id < 2", "all": "true"}
    assert_rows(read_as(people, groups, MASKING, row_filters).select("id"), zip(ids))
    people.set_properties({"row_filters": json.dumps(row_filters)})
    assert_rows(read_as(people, groups, MASKING).select("id"), zip(ids))


def test_share_is_replaced_atomically_and_external_readers_see_no_duplicates(
    spark, tmp_path, people
):
    def read_share_with_duckdb():
        current_snapshot = (share_dir / "CURRENT").read_text().strip()
        return duckdb.read_parquet(
            f"{share_dir}/{current_snapshot}/*.parquet"
        ).fetchall()

    share_dir = tmp_path / "share"
    sharing.publish_share(people, str(share_dir), MASKING)
    people.append(make_df(spark, [(3, None, None, None)], PEOPLE_SCHEMA))
    with patch.object(Folder, "write", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        sharing.publish_share(people, str(share_dir), MASKING)
    assert_rows(read_share_with_duckdb(), MASKED_ROWS)
    sharing.publish_share(people, str(share_dir), MASKING)
    assert_rows(read_share_with_duckdb(), [*MASKED_ROWS, (3, None, None, None)])
    assert_rows(sharing.read_share(spark, str(share_dir)), read_share_with_duckdb())
    assert (
        spark.read.parquet(f"{share_dir}/*/*.parquet")
        .filter("email LIKE '%@%'")
        .isEmpty()
    )


def test_query_as_allows_only_queries_on_secure_views(spark, warehouse, people):
    def run_as_analyst(statement):
        return query_as(warehouse, statement, ["analysts"], MASKING)

    assert (
        run_as_analyst(
            "WITH p AS (FROM silver_people SELECT *) SELECT * FROM p ORDER BY id DESC;"
        ).collect()
        == MASKED_ROWS[::-1]
    )
    spark.range(1).write.saveAsTable("not_a_view")
    rejected_statements = [
        "DESCRIBE FUNCTION EXTENDED mask_email",
        "EXPLAIN EXTENDED SELECT * FROM silver_people",
        f"SELECT * FROM parquet.`{people.path}/appended/*`",
        "SELECT (SELECT max(id) FROM not_a_view)",
        "SELECT TRANSFORM(id) USING 'cat' FROM silver_people",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT colour FROM silver_people",
    ]
    for statement in rejected_statements:
        with pytest.raises(PermissionError) as exc_info:
            run_as_analyst(statement)
        assert MASKING.salt.encode().hex() not in str(exc_info.value).lower()


def test_change_feed_resyncs_drifted_replica(spark, warehouse):
    schema = "id int, value string, at timestamp_ntz"
    days = [minute(1440 * day) for day in range(3)]
    old_df = make_df(
        spark, [(1, "same", days[0]), (2, None, days[1]), (3, "gone", days[2])], schema
    )
    new_df = make_df(
        spark,
        [(1, "same", days[0]), (2, "filled", days[1]), (4, "added", None)],
        schema,
    )
    replica = warehouse.table("remote.things")
    feed = warehouse.table("inbox.things")
    replica.replace(old_df)
    expected_drift = [
        (days[0].date(), 1, 1, True),
        (days[1].date(), 1, 1, False),
        (days[2].date(), 0, 1, False),
    ]
    assert_rows(
        sharing.detect_replica_drift(new_df, replica.read(), "at"),
        [*expected_drift, (None, 1, 0, False)],
    )
    sharing.publish_change_feed(old_df, new_df, ["id"], feed)
    for _ in range(2):
        sharing.apply_change_feed(feed.read(), ["id"], replica)
        assert_rows(replica.read(), new_df)


@pytest.mark.parametrize("store", ["append", "replace"])
def test_retention_property_is_enforced_with_microsecond_precision(
    spark, warehouse, store
):
    as_of, cutoff = at("2026-04-01"), at("2025-04-01")
    expired_ts = cutoff - timedelta(microseconds=1)
    table = warehouse.table("bronze.things")
    getattr(table, store)(
        make_df(
            spark, [(expired_ts,), (cutoff,), (cutoff,)], "ingestion_ts timestamp_ntz"
        )
    )
    assert not get_tables_with_retention(warehouse)
    table.set_properties({"retention": "365d"})
    assert list(get_tables_with_retention(warehouse)) == ["bronze.things"]
    with patch.object(Folder, "write", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        enforce_retention(table, as_of)
    april_summary = (cutoff.date(), 2, 2, 0)
    assert_rows(
        enforce_retention(table, as_of),
        [(at("2025-03-01").date(), 1, 0, 1), april_summary],
    )
    assert_rows(enforce_retention(table, as_of), [april_summary])
