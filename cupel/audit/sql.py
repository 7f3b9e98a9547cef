"""DuckDB SQL reference implementations of the audit reports, used by the tests to verify results."""

from cupel.plans.sql import json_object, seconds

RULE_RESULTS = f"""(
    SELECT event_time, flow_name, json_extract_string(item, '$.name') AS rule_name,
           TRY_CAST(json_extract_string(item, '$.passed_records') AS BIGINT) AS passed_records,
           TRY_CAST(json_extract_string(item, '$.failed_records') AS BIGINT) AS failed_records
    FROM (
        SELECT event_time, json_extract_string(doc, '$.flow_definition.flow_name') AS flow_name,
               unnest(json_extract(doc, '$.flow_progress.metrics.expectations[*]')) AS item
        FROM (SELECT *, {json_object("details")} AS doc FROM flow_event_log WHERE event_type = 'flow_progress')
    )
)"""

_COSTS = """(
    SELECT usage_date, sku_name, usage_metadata.cluster_id, usage_quantity * pricing.default_list_price AS cost
    FROM billing_usage WHERE billing_origin_product = 'PLATFORM' AND cost IS NOT NULL
)"""

SPEND_REPORT = """
    SELECT usage_date, sku_name, usage_metadata.cluster_id AS cluster_id, sum(usage_quantity) AS total_units,
           sum(usage_quantity * pricing.default_list_price) AS total_cost_usd
    FROM billing_usage WHERE billing_origin_product = 'PLATFORM' AND usage_date >= DATE '2026-04-01' - 30
    GROUP BY ALL
    ORDER BY total_cost_usd DESC NULLS LAST, usage_date, sku_name NULLS FIRST, cluster_id NULLS FIRST
    LIMIT 50
"""

SPEND_SPIKES = f"""
    WITH daily AS (SELECT usage_date, sku_name, cluster_id, sum(cost) AS cost_usd FROM {_COSTS} GROUP BY ALL)
    SELECT d.*, count(*) AS baseline_days, avg(e.cost_usd) AS baseline_usd, d.cost_usd / avg(e.cost_usd) AS spike_ratio
    FROM daily d JOIN daily e
      ON e.sku_name IS NOT DISTINCT FROM d.sku_name AND e.cluster_id IS NOT DISTINCT FROM d.cluster_id
     AND e.usage_date BETWEEN d.usage_date - 14 AND d.usage_date - 1
    GROUP BY d.usage_date, d.sku_name, d.cluster_id, d.cost_usd
    HAVING baseline_days >= 5 AND baseline_usd > 0 AND d.cost_usd > 2 * baseline_usd
"""

QUERY_COST_ATTRIBUTION = f"""
    WITH billed AS (SELECT usage_date, cluster_id, sum(cost) AS cost FROM {_COSTS} GROUP BY ALL),
    shares AS (
        SELECT b.usage_date, q.query_id, q.user_name,
               b.cost * coalesce(q.execution_duration_ms / sum(q.execution_duration_ms) OVER cluster_day, 1) AS cost
        FROM billed b LEFT JOIN query_history q
          ON q.cluster_id = b.cluster_id AND CAST(q.start_time AS DATE) = b.usage_date AND q.execution_duration_ms > 0
        WINDOW cluster_day AS (PARTITION BY b.usage_date, b.cluster_id)
    )
    SELECT usage_date, query_id IS NOT NULL AS attributed, user_name,
           count(query_id) AS statement_count, sum(cost) AS cost_usd
    FROM shares GROUP BY ALL
"""

SLOW_QUERIES = """
    SELECT query_id, user_name, statement_text, total_duration_ms, compilation_duration_ms, execution_duration_ms,
           metrics.*,
           100.0 * metrics.read_bytes_from_cache
               / nullif(metrics.read_bytes_from_cache + metrics.read_bytes_from_cloud, 0) AS cache_hit_ratio
    FROM query_history WHERE start_time >= TIMESTAMP '2026-03-25' AND total_duration_ms > 5000
    ORDER BY total_duration_ms DESC, query_id LIMIT 100
"""

CACHE_EFFICIENCY_DAILY = """
    WITH statements AS (
        SELECT *, metrics.read_bytes_from_cache + metrics.read_bytes_from_cloud IS NOT NULL AS has_bytes,
               compilation_duration_ms + total_duration_ms IS NOT NULL AS has_times
        FROM query_history
    )
    SELECT CAST(start_time AS DATE) AS query_date, cluster_id, count(*) AS statement_count,
           CAST(coalesce(sum(metrics.read_bytes_from_cache) FILTER (has_bytes), 0) AS BIGINT) AS cache_bytes,
           CAST(coalesce(sum(metrics.read_bytes_from_cloud) FILTER (has_bytes), 0) AS BIGINT) AS cloud_bytes,
           100.0 * cache_bytes / nullif(cache_bytes + cloud_bytes, 0) AS cache_hit_ratio,
           100.0 * sum(compilation_duration_ms) FILTER (has_times)
               / nullif(sum(total_duration_ms) FILTER (has_times), 0) AS compilation_percentage
    FROM statements GROUP BY 1, 2
"""

COSTLY_STATEMENT_SHAPES = r"""
    WITH steps AS (
        SELECT *,
               regexp_replace(statement_text, '''([^'']|'''')*''', '?', 'g') AS without_strings,
               coalesce(array_to_string(
                   [CASE WHEN regexp_full_match(token, '[0-9]+') THEN '?' ELSE token END
                    FOR token IN regexp_extract_all(without_strings, '\w+|\W+')], ''), '') AS without_numbers,
               trim(regexp_replace(without_numbers, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS spaced
        FROM query_history WHERE statement_text IS NOT NULL AND total_duration_ms IS NOT NULL
    )
    SELECT lower(regexp_replace(spaced, '\?( *[,.] *\?)+', '?', 'g')) AS statement_shape, count(*) AS statement_count,
           count(*) FILTER (total_duration_ms > 5000) AS slow_count, CAST(sum(total_duration_ms) AS BIGINT) AS total_ms,
           max(total_duration_ms) AS max_ms, count(DISTINCT user_name) AS user_count
    FROM steps GROUP BY 1 ORDER BY total_ms DESC, statement_shape LIMIT 100
"""

TABLE_USAGE_REPORT = """
    WITH reads AS (
        SELECT table_name, count(*) AS read_count, count(DISTINCT user_name) AS reader_count,
               max(start_time) AS last_read_at
        FROM (SELECT *, unnest(list_distinct(read_tables)) AS table_name FROM query_history)
        WHERE table_name IS DISTINCT FROM written_table GROUP BY ALL
    ), writes AS (
        SELECT written_table AS table_name, count(*) AS write_count, sum(total_duration_ms) AS write_ms,
               max(start_time) AS last_written_at
        FROM query_history WHERE written_table IS NOT NULL GROUP BY ALL
    )
    SELECT table_name, coalesce(read_count, 0) AS read_count, coalesce(reader_count, 0) AS reader_count, last_read_at,
           coalesce(write_count, 0) AS write_count, CAST(coalesce(write_ms, 0) AS BIGINT) AS write_ms, last_written_at,
           reads.table_name IS NULL AS unread
    FROM reads FULL JOIN writes USING (table_name)
"""

EXPECTATION_AUDIT = f"""
    SELECT *, 100.0 * failed_records / nullif(passed_records + failed_records, 0) AS expectation_failure_percentage
    FROM {RULE_RESULTS} ORDER BY event_time DESC
"""

RULE_FAILURE_TREND = f"""
    WITH daily AS (
        SELECT CAST(event_time AS DATE) AS event_date, flow_name, rule_name,
               CAST(sum(passed_records) AS BIGINT) AS passed_records,
               CAST(sum(failed_records) AS BIGINT) AS failed_records
        FROM {RULE_RESULTS} WHERE passed_records IS NOT NULL AND failed_records IS NOT NULL GROUP BY ALL
    )
    SELECT *, 100.0 * failed_records / nullif(passed_records + failed_records, 0) AS failure_percentage,
           (SELECT 100.0 * sum(w.failed_records) / nullif(sum(w.passed_records + w.failed_records), 0) FROM daily w
            WHERE w.flow_name IS NOT DISTINCT FROM d.flow_name AND w.rule_name IS NOT DISTINCT FROM d.rule_name
              AND w.event_date BETWEEN d.event_date - 6 AND d.event_date) AS week_failure_percentage
    FROM daily d
"""

RUN_SLA_REPORT = f"""
    WITH events AS (
        SELECT *, {json_object("details")} AS doc, json_extract_string(doc, '$.update_progress.state') AS state,
               CAST(json_extract_string(doc, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS written
        FROM flow_event_log WHERE run_id IS NOT NULL
    )
    SELECT run_id, min(event_time) AS started_at, max(event_time) AS last_event_at,
           {seconds("started_at", "last_event_at")} AS duration_seconds,
           first(state ORDER BY event_time DESC, event_id DESC)
               FILTER (event_type = 'update_progress' AND state IS NOT NULL) AS final_state,
           CAST(coalesce(sum(written) FILTER (event_type = 'flow_progress'), 0) AS BIGINT) AS output_rows,
           coalesce(final_state = 'COMPLETED' AND duration_seconds <= 3600, false) AS met_sla
    FROM events GROUP BY run_id
"""

EGRESS_AUDIT = """
    SELECT audit_id, event_time, action_name, request_params.recipient AS sharing_recipient, request_params.share_name,
           request_params.table_name AS shared_table, response.status AS request_status
    FROM access_audit WHERE service_name = 'catalog' AND action_name IN ('getShare', 'getTableInShare', 'accessShare')
"""
