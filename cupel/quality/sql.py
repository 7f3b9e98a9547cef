"""DuckDB reference queries used to test the data quality checks and ingestion reports."""

from cupel.plans.sql import (
    current_customers,
    current_orders,
    json_object,
    seconds,
    valid_orders,
)

_BRONZE = """(
    SELECT 'raw_orders' AS table_name, file_path, ingestion_ts, updated_at FROM raw_orders
    UNION ALL SELECT 'raw_customers', file_path, ingestion_ts, updated_at FROM raw_customers
)"""

# One row per field of each customer CSV record, with its zero-based position and its name in the file's header.
CUSTOMER_CSV_FIELDS = r"""(
    WITH tokens AS (
        SELECT *, unnest(found) AS token, generate_subscripts(found, 1) - 1 AS position
        FROM (
            SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS found
            FROM customer_file_lines WHERE regexp_matches(line_text, '\S')
        )
    ), fields AS (
        SELECT file_name, line_no, landed_at, position,
               nullif(CASE WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"') ELSE token END, '') AS text
        FROM tokens
    )
    SELECT f.*, h.text AS name
    FROM fields f LEFT JOIN (FROM fields WHERE line_no = 1) h ON h.file_name = f.file_name AND h.position = f.position
    WHERE f.line_no > 1
)"""

EXPECTATION_METRICS = """
    WITH results (flow_name, ingestion_ts, rule_name, rule_action, ok) AS (
        SELECT 'clean_orders', ingestion_ts, 'pk_not_null', 'FAIL', order_id IS NOT NULL FROM raw_orders
        UNION ALL SELECT 'clean_orders', ingestion_ts, 'positive_amount', 'DROP', amount > 0 FROM raw_orders
        UNION ALL SELECT 'clean_orders', ingestion_ts, 'valid_country', 'WARN',
                         regexp_full_match(country_code, '[A-Z][A-Z]') FROM raw_orders
        UNION ALL SELECT 'clean_customers', ingestion_ts, 'pk_not_null', 'FAIL',
                         customer_id IS NOT NULL FROM raw_customers
        UNION ALL SELECT 'clean_customers', ingestion_ts, 'valid_email', 'DROP', contains(email, '@') FROM raw_customers
    )
    SELECT flow_name, ingestion_ts, rule_name, rule_action,
           count(*) FILTER (ok) AS passed_records, count(*) FILTER (ok IS NOT TRUE) AS failed_records
    FROM results GROUP BY ALL
"""

EXPECT_FAIL_GATE = """
    SELECT ingestion_ts, count(*) AS row_count, count(*) - count(order_id) AS violations,
           CASE WHEN violations = 0 THEN 'committed' ELSE 'aborted' END AS outcome,
           CASE WHEN violations = 0 THEN count(*) FILTER (amount > 0) ELSE 0 END AS rows_committed
    FROM raw_orders GROUP BY ingestion_ts
"""

QUARANTINE_ORDERS = """
    SELECT *,
           concat_ws(',',
               CASE WHEN order_id IS NULL THEN 'pk_not_null' END,
               CASE WHEN (amount > 0) IS NOT TRUE THEN 'positive_amount' END,
               CASE WHEN regexp_full_match(country_code, '[A-Z][A-Z]') IS NOT TRUE THEN 'valid_country' END
           ) AS failed_rules,
           CASE WHEN order_id IS NULL THEN 'FAIL' ELSE 'DROP' END AS worst_action
    FROM raw_orders WHERE order_id IS NULL OR (amount > 0) IS NOT TRUE
"""

WARN_RULE_IMPACT = f"""
    WITH today AS (SELECT order_id, max(updated_at) AS latest_at FROM {valid_orders()} GROUP BY ALL),
         stricter AS (
             SELECT order_id, max(updated_at) AS surviving_at FROM {valid_orders()}
             WHERE regexp_full_match(country_code, '[A-Z][A-Z]') GROUP BY ALL
         )
    SELECT 'valid_country' AS rule_name, *, if(surviving_at IS NULL, 'vanishes', 'falls_back') AS effect
    FROM today LEFT JOIN stricter USING (order_id) WHERE surviving_at IS DISTINCT FROM latest_at
"""

REPEATED_SOURCE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, CAST({key} AS VARCHAR) AS key_value,
           count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """
    for table, key in (
        ("raw_customers", "customer_id"),
        ("products", "product_id"),
        ("warehouse_bookings", "booking_id"),
    )
)

MISSING_REQUIRED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, file_path,
           count(*) - count({name}) AS null_rows, count(*) AS file_rows
    FROM {table} GROUP BY file_path HAVING null_rows > 0
    """
    for table, names in (
        ("raw_orders", ("order_id", "customer_id", "product_id", "updated_at")),
        ("raw_customers", ("customer_id", "updated_at")),
    )
    for name in names
)

ORPHANED_ORDER_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, {key} AS missing_key, count(*) AS order_count, sum(amount) AS gross_amount,
           min(updated_at) AS first_order_date, max(updated_at) AS last_order_date
    FROM {current_orders()} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {dimension}) GROUP BY {key}
    """
    for key, dimension in (
        ("customer_id", current_customers()),
        ("product_id", "products"),
    )
)

WAREHOUSE_RECONCILIATION = f"""
    WITH expected AS (
        SELECT order_id,
               CAST(CASE WHEN order_status = 'COMPLETED' THEN amount ELSE 0 END AS DECIMAL(20, 2)) AS expected_amount
        FROM {current_orders()}
    ), booked AS (
        SELECT order_id, CAST(sum(coalesce(booked_amount, 0)) AS DECIMAL(20, 2)) AS booked_amount
        FROM (SELECT DISTINCT * FROM warehouse_bookings) WHERE order_id IS NOT NULL GROUP BY ALL
    )
    SELECT order_id,
           CASE WHEN expected_amount IS NULL THEN 'only_in_warehouse'
                WHEN booked_amount IS NULL AND expected_amount <> 0 THEN 'not_booked'
                WHEN expected_amount <> booked_amount THEN 'amount_differs' END AS finding,
           expected_amount, booked_amount
    FROM expected FULL JOIN booked USING (order_id) WHERE finding IS NOT NULL
"""

SCHEMA_DRIFT_REPORT = f"""
    WITH order_fields AS (
        SELECT *, unnest(json_keys(doc)) AS name
        FROM (SELECT *, {json_object("line_text")} AS doc FROM order_file_lines)
    ), carried AS (
        SELECT 'orders' AS feed, name, file_name, landed_at FROM order_fields
        WHERE json_extract_string(doc, name) IS NOT NULL AND name NOT IN (
            'order_id', 'customer_id', 'product_id', 'amount', 'country_code', 'order_status', 'updated_at')
        UNION ALL
        SELECT 'customers', name, file_name, landed_at FROM {CUSTOMER_CSV_FIELDS}
        WHERE text IS NOT NULL AND name NOT IN ('customer_id', 'first_name', 'last_name', 'email', 'updated_at')
    )
    SELECT feed, name AS field_name, count(*) AS record_count, count(DISTINCT file_name) AS file_count,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM carried GROUP BY ALL
"""

FILE_PROVENANCE_LEDGER = f"""
    SELECT table_name, file_path, string_split(file_path, '/')[-1] AS file_name, count(*) AS row_count,
           count(DISTINCT ingestion_ts) AS load_count,
           min(ingestion_ts) AS first_loaded_at, max(ingestion_ts) AS last_loaded_at,
           min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at
    FROM {_BRONZE} GROUP BY ALL
"""

RESENT_LANDING_FILES = """
    WITH files AS (
        SELECT feed, file_name, landed_at, list(line_text ORDER BY line_no) AS content
        FROM (SELECT 'orders' AS feed, * FROM order_file_lines UNION ALL SELECT 'customers', * FROM customer_file_lines)
        GROUP BY ALL
    )
    SELECT feed, file_name, landed_at, len(content) AS line_count,
           first(file_name) OVER (PARTITION BY feed, content ORDER BY landed_at, file_name) AS original_name
    FROM files QUALIFY file_name <> original_name
"""

BRONZE_ROW_ACCOUNTING = """
    WITH fates AS (
        SELECT ingestion_ts,
               CASE WHEN order_id IS NULL OR updated_at IS NULL THEN 'rejected'
                    WHEN (amount > 0) IS NOT TRUE THEN 'dropped'
                    WHEN row_number() OVER (PARTITION BY order_id, updated_at, amount > 0 ORDER BY ingestion_ts) = 1
                         THEN 'new'
                    ELSE 'redundant' END AS fate
        FROM raw_orders
    )
    SELECT ingestion_ts, count(*) AS row_count,
           count(*) FILTER (fate = 'rejected') AS rejected_rows, count(*) FILTER (fate = 'dropped') AS dropped_rows,
           count(*) FILTER (fate = 'new') AS new_versions, count(*) FILTER (fate = 'redundant') AS redundant_rows
    FROM fates GROUP BY ALL
"""

SOURCE_FRESHNESS = f"""
    WITH loads AS (
        SELECT table_name, CAST(ingestion_ts AS DATE) AS loaded_on, count(*) AS size, max(updated_at) AS newest
        FROM {_BRONZE} GROUP BY ALL
    ), days AS (
        SELECT table_name, unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY)) AS midnight
        FROM loads GROUP BY table_name
    )
    SELECT d.table_name, CAST(midnight AS DATE) AS load_date,
           coalesce(max(size) FILTER (loaded_on = midnight), 0) AS rows_loaded, rows_loaded = 0 AS missed,
           max(newest) AS high_water_mark, {seconds("max(newest)", "midnight + INTERVAL 4 HOUR")} / 3600 AS lag_hours
    FROM days d JOIN loads l ON l.table_name = d.table_name AND loaded_on <= midnight
    GROUP BY d.table_name, midnight
"""

LATE_ARRIVAL_REPORT = f"""
    WITH loads AS (SELECT ingestion_ts, max(updated_at) AS newest FROM raw_orders GROUP BY ALL),
    judged AS (
        SELECT ingestion_ts, updated_at,
               (SELECT max(newest) FROM loads l WHERE l.ingestion_ts < r.ingestion_ts) - INTERVAL 10 MINUTE
                   AS watermark_at,
               EXISTS (
                   SELECT 1 FROM raw_orders e
                   WHERE e.order_id = r.order_id AND e.ingestion_ts < r.ingestion_ts AND e.updated_at > r.updated_at
               ) AS overtaken
        FROM raw_orders r
    )
    SELECT ingestion_ts, count(*) AS row_count, watermark_at, count(*) FILTER (updated_at < watermark_at) AS late_rows,
           max({seconds("updated_at", "watermark_at")}) FILTER (updated_at < watermark_at) AS max_late_seconds,
           count(*) FILTER (overtaken) AS out_of_sequence_rows
    FROM judged GROUP BY ALL
"""

TOPIC_OFFSET_GAPS = """
    SELECT partition_no, message_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
           next_offset - message_offset - 1 AS missing_count, appended_at AS before_at, after_at
    FROM (
        SELECT *, lead(message_offset) OVER in_order AS next_offset, lead(appended_at) OVER in_order AS after_at
        FROM order_messages WINDOW in_order AS (PARTITION BY partition_no ORDER BY message_offset)
    )
    WHERE missing_count > 0
"""
