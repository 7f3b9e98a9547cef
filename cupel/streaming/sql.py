"""Batch equivalents of the streaming jobs in DuckDB SQL, used as reference queries in tests."""

from cupel.audit.sql import EGRESS_AUDIT, RULE_RESULTS
from cupel.gold.sql import DIM_PRODUCTS
from cupel.plans.sql import (
    ORDER_FIELDS,
    current_customers,
    order_by_desc,
    json_object,
    valid_orders,
)

_MESSAGES = f"(SELECT *, try(decode(payload)) AS text, {json_object('text')} AS doc FROM order_messages)"

BRONZE_TOPIC_INGEST = f"""
    SELECT partition_no, message_offset, appended_at,
           CASE WHEN payload IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'unreadable' ELSE 'parsed' END AS outcome,
           {ORDER_FIELDS}
    FROM {_MESSAGES}
"""

SILVER_ORDERS_CHECKED = (
    "SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND amount > 0"
)

WATERMARK_HOURLY_COUNTS = """
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, order_status,
           count(*) AS change_count, sum(amount) AS total_amount
    FROM (SELECT *, date_trunc('hour', updated_at) AS window_start FROM raw_orders)
    WHERE window_end <= (SELECT max(updated_at) - INTERVAL 10 MINUTE FROM raw_orders)
    GROUP BY ALL
"""

WATERMARK_DEDUP = "SELECT DISTINCT * EXCLUDE (file_path, ingestion_ts) FROM raw_orders WHERE updated_at IS NOT NULL"

STREAM_STALLED_ORDERS = f"""
    WITH changes AS {valid_orders()}
    SELECT DISTINCT order_id, updated_at AS pending_at, updated_at + INTERVAL 72 HOUR AS deadline_at
    FROM changes w
    WHERE order_status = 'PENDING'
      AND deadline_at < (SELECT max(updated_at) - INTERVAL 10 MINUTE FROM changes)
      AND NOT EXISTS (
          SELECT 1 FROM changes a
          WHERE a.order_id = w.order_id AND a.updated_at > w.updated_at
            AND a.updated_at <= w.updated_at + INTERVAL 72 HOUR)
"""

STREAM_MULTI_SOURCE_MERGE = f"""
    WITH records AS (
        SELECT {json_object("line_text")} AS doc, 'files' AS source_name FROM order_file_lines
        UNION ALL SELECT doc, 'topic' FROM {_MESSAGES}
    ), changes AS (SELECT {ORDER_FIELDS}, source_name FROM records)
    SELECT * FROM {valid_orders("changes")}
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC,
                 {order_by_desc("customer_id, product_id, amount, country_code, order_status, source_name")}
    ) = 1
"""

STREAM_ENRICHED_ORDERS = f"""
    SELECT partition_no, message_offset, m.order_id, m.customer_id, m.product_id, m.amount, m.updated_at,
           c.email AS customer_email, p.category, p.list_price AS baseline_price
    FROM {valid_orders(f"({BRONZE_TOPIC_INGEST})")} m
    LEFT JOIN {current_customers()} c ON c.customer_id = m.customer_id
    LEFT JOIN ({DIM_PRODUCTS}) p ON p.product_id = m.product_id
"""

STREAM_RULE_ALERTS = f"""
    WITH windows AS (
        SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start, flow_name, rule_name,
               CAST(sum(passed_records) AS BIGINT) AS passed_records,
               CAST(sum(failed_records) AS BIGINT) AS failed_records
        FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {RULE_RESULTS})
        WHERE passed_records IS NOT NULL AND failed_records IS NOT NULL
        GROUP BY ALL
    )
    SELECT *, 100.0 * failed_records / (passed_records + failed_records) AS failure_percentage FROM windows
    WHERE passed_records + failed_records >= 100 AND failed_records * 10 > passed_records + failed_records
"""

STREAM_EGRESS_SESSIONS = f"""
    WITH marked AS (
        SELECT *, CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY sharing_recipient ORDER BY event_time)
                                          + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
        FROM ({EGRESS_AUDIT}) WHERE sharing_recipient IS NOT NULL
    ), numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY sharing_recipient ORDER BY event_time) AS session_no FROM marked
    )
    SELECT sharing_recipient AS recipient, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS request_count, count(*) FILTER (request_status <> '200') AS failed_requests,
           count(DISTINCT shared_table) AS table_count
    FROM numbered GROUP BY sharing_recipient, session_no
"""
