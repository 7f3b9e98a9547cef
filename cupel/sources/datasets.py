"""Readers for the shop's feeds and the platform's system tables, exported to one directory as ``<name>.parquet``.

An export may be a single file or a directory of files. Explicit schemas are required for streaming reads and avoid
a schema inference job in batch reads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Export time of the datasets, and the default as-of time for report lookback windows such as "the last 30 days".
EXPORTED_AT = datetime(2026, 4, 1)

_FILE_LINES = (
    "file_name string, line_no bigint, landed_at timestamp_ntz, line_text string"
)

SCHEMAS = {
    "raw_orders": """
        order_id string, customer_id string, product_id string, amount double, country_code string,
        order_status string, updated_at timestamp_ntz, referrer_campaign string,
        file_path string, ingestion_ts timestamp_ntz""",
    "raw_customers": """
        customer_id string, first_name string, last_name string, email string, updated_at timestamp_ntz,
        rescued_data string, file_path string, ingestion_ts timestamp_ntz""",
    "order_file_lines": _FILE_LINES,
    "customer_file_lines": _FILE_LINES,
    "order_messages": """
        partition_no bigint, message_offset bigint, appended_at timestamp_ntz, message_key binary, payload binary""",
    "shipment_file_rows": """
        file_name string, row_no bigint, landed_at timestamp_ntz,
        shipment_id bigint, order_id string, tracking_no string, carrier string, scan_status string,
        scanned_at timestamp_ntz, promised_on date, parcel_count int, weight_kg double, freight_cost decimal(12,2),
        destination struct<country_code: string, postal_code: string>, handling array<string>, signed_for boolean""",
    "products": """
        product_id string, product_name string, category string, list_price decimal(14,4), supplier_id string,
        updated_at timestamp_ntz""",
    "warehouse_bookings": "booking_id bigint, order_id string, booked_amount decimal(12,2), booked_on date",
    "billing_usage": """
        record_id string, workspace_id bigint, usage_date date, sku_name string,
        usage_metadata struct<cluster_id: string>, usage_quantity double,
        pricing struct<default_list_price: double>, billing_origin_product string""",
    "flow_event_log": """
        event_id string, event_time timestamp_ntz, run_id string, event_type string, message string, details string""",
    "query_history": """
        query_id string, workspace_id bigint, cluster_id string, user_name string, statement_text string,
        start_time timestamp_ntz, total_duration_ms bigint, compilation_duration_ms bigint,
        execution_duration_ms bigint,
        metrics struct<native_cpu_time_ms: bigint, read_bytes_from_cache: bigint, read_bytes_from_cloud: bigint>,
        read_tables array<string>, written_table string""",
    "access_audit": """
        audit_id string, event_time timestamp_ntz, workspace_id bigint, user_name string, service_name string,
        action_name string, request_params struct<recipient: string, share_name: string, table_name: string>,
        response struct<status: string>""",
    "group_members": "member_name string, group_name string, member_type string",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset in an export directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def dataset_pattern(data_dir: str, name: str) -> str:
    """Return ``dataset_path`` as a glob pattern, which a file stream requires in order to read a single file."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream. Existing data arrives in a single micro-batch, so none of it counts as late."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        dataset_pattern(data_dir, name)
    )
