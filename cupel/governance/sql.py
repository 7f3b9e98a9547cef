"""DuckDB reference implementations of the governance queries, used to verify results in tests."""

from cupel.audit.sql import EGRESS_AUDIT
from cupel.gold.sql import FCT_ORDERS
from cupel.plans.sql import current_customers, current_orders, rescued_field


def _hash_email_sql(email_col: str) -> str:
    return f"sha256({email_col} || 'ENTERPRISE_PII_SALT_98765')"


MASKED_CUSTOMERS_VIEW = f"""
    SELECT 'payroll_admins' AS reader_group, customer_id, first_name, last_name, email, updated_at
    FROM {current_customers()}
    UNION ALL
    SELECT 'bi_analysts', customer_id, first_name, last_name, {_hash_email_sql("email")}, updated_at FROM {current_customers()}
"""

MASK_PHONE = f"""
    SELECT customer_id, updated_at, {rescued_field("phone")} AS privileged_phone,
           'XXX-XXX-' || right(privileged_phone, 4) AS masked_phone
    FROM raw_customers
"""

TAG_DRIVEN_MASKS = f"""
    SELECT * REPLACE ({_hash_email_sql("email")} AS email, if(rescued_data IS NULL, NULL, 'REDACTED') AS rescued_data)
    FROM raw_customers
"""

ROW_FILTERED_ORDERS = f"""
    WITH o AS (
        SELECT order_id, customer_id, product_id, amount, country_code, order_status, updated_at FROM {current_orders()}
    )
    SELECT 'europe' AS reader_name, * FROM o WHERE country_code IN ('GB', 'DE', 'FR')
    UNION ALL SELECT 'atlantic', * FROM o WHERE country_code IN ('US', 'CA', 'BR', 'GB', 'DE', 'FR')
    UNION ALL SELECT 'engineer', * FROM o
"""

GOLD_SHARE_PUBLISH = f"SELECT * REPLACE ({_hash_email_sql('customer_email')} AS customer_email) FROM ({FCT_ORDERS})"

BRONZE_RETENTION = """
    SELECT table_name, CAST(date_trunc('month', ingestion_ts) AS DATE) AS load_month, count(*) AS rows_before,
           count(*) FILTER (stays) AS rows_kept, count(*) FILTER (NOT stays) AS rows_removed
    FROM (
        SELECT 'raw_orders' AS table_name, ingestion_ts, ingestion_ts >= TIMESTAMP '2025-04-01' AS stays FROM raw_orders
        UNION ALL SELECT 'raw_customers', ingestion_ts, true FROM raw_customers
    )
    GROUP BY ALL
"""

PII_LEAK_SCAN = r"""
    WITH texts (table_name, column_name, found_in, text) AS (
        SELECT 'raw_orders', 'referrer_campaign', file_path, referrer_campaign FROM raw_orders
        UNION ALL SELECT 'query_history', 'statement_text', query_id, statement_text FROM query_history
        UNION ALL SELECT 'flow_event_log', 'message', event_id, message FROM flow_event_log
    ), counted AS (
        SELECT *, len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS found FROM texts
    )
    SELECT table_name, column_name, found_in, count(*) AS leaking_rows, CAST(sum(found) AS BIGINT) AS address_count
    FROM counted WHERE found > 0 GROUP BY ALL
"""

PII_LINEAGE_EXPOSURE = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT unnest(read_tables) AS source, written_table AS target
        FROM query_history WHERE written_table IS NOT NULL
    ), walks (table_name, hops) AS (
        SELECT 'bronze.raw_customers', 0
        UNION
        SELECT target, hops + 1 FROM walks JOIN links ON source = table_name
        WHERE hops < (SELECT count(DISTINCT target) FROM links)
    ), derived AS (SELECT table_name, min(hops) AS hops FROM walks GROUP BY ALL)
    SELECT table_name, hops, count(audit_id) AS outside_reads, count(DISTINCT sharing_recipient) AS recipient_count
    FROM derived LEFT JOIN ({EGRESS_AUDIT}) ON shared_table = table_name AND request_status = '200'
    GROUP BY ALL
"""

EFFECTIVE_GROUP_MEMBERS = """
    WITH RECURSIVE walks (user_name, group_name, hops) AS (
        SELECT member_name, group_name, 1 FROM group_members WHERE member_type = 'user'
        UNION
        SELECT user_name, m.group_name, hops + 1 FROM walks w JOIN group_members m ON m.member_name = w.group_name
        WHERE hops < (SELECT count(DISTINCT group_name) FROM group_members)
    )
    SELECT user_name, group_name, min(hops) AS hops,
           (SELECT count(*) FROM query_history q
            WHERE q.user_name = w.user_name AND list_contains(read_tables, 'silver.clean_customers')) AS customer_reads
    FROM walks w GROUP BY user_name, group_name
"""

GRANT_COMPLIANCE_AUDIT = """
    WITH RECURSIVE reached (user_name, group_name) AS (
        SELECT member_name, group_name FROM group_members WHERE member_type = 'user'
        UNION
        SELECT user_name, m.group_name FROM reached r JOIN group_members m ON m.member_name = r.group_name
    ), grants (group_name, privilege) AS (
        VALUES ('data_engineers', 'SELECT'), ('data_engineers', 'MODIFY'), ('bi_analysts', 'SELECT')
    ), needs AS (
        SELECT query_id, user_name, start_time, unnest(read_tables) AS table_name, 'SELECT' AS privilege
        FROM query_history
        UNION ALL
        SELECT query_id, user_name, start_time, written_table, 'MODIFY' FROM query_history
    )
    SELECT user_name, table_name, privilege, count(DISTINCT query_id) AS statement_count,
           min(start_time) AS first_seen_at, max(start_time) AS last_seen_at
    FROM needs ANTI JOIN (FROM reached JOIN grants USING (group_name)) USING (user_name, privilege)
    WHERE table_name IS NOT NULL GROUP BY ALL
"""
