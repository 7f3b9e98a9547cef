"""DuckDB SQL reference implementations of the gold queries, used to compute expected results in tests."""

from cupel.plans.sql import (
    ORDER_VERSIONS,
    current_customers,
    current_orders,
    loaded_before,
    rescued_field,
    seconds,
    valid_customers,
    valid_orders,
)


def build_facts_sql(orders: str, customers: str, extra: str = "") -> str:
    """Return SQL that builds fact rows from the given orders and current customers."""
    return f"""
        SELECT o.order_id, o.customer_id, o.product_id, o.amount AS gross_amount,
               TRY_CAST(o.amount * 0.08 AS DECIMAL(10, 2)) AS estimated_tax,
               TRY_CAST(o.amount * 0.92 AS DECIMAL(10, 2)) AS net_revenue,
               o.country_code, o.order_status, o.updated_at AS order_date,
               c.email AS customer_email, TRY_CAST(p.list_price AS DECIMAL(10, 2)) AS baseline_price {extra}
        FROM {orders} o
        LEFT JOIN {customers} c ON c.customer_id = o.customer_id
        LEFT JOIN products p ON p.product_id = o.product_id
    """


def build_facts_before_sql(cutoff: str) -> str:
    """Return SQL that builds fact rows from the bronze rows ingested before ``cutoff``."""
    orders = loaded_before("raw_orders", cutoff)
    customers = loaded_before("raw_customers", cutoff)
    return build_facts_sql(current_orders(orders), current_customers(customers))


def _build_incremental_loads_sql(
    first_cutoff: str, second_cutoff: str, lookback_days: int
) -> str:
    def build_upsert_sql(target: str, source_sql: str) -> str:
        return f"""
            WITH taken AS (
                SELECT * FROM ({source_sql})
                WHERE coalesce(order_date > (SELECT max(order_date) FROM {target}) - INTERVAL {lookback_days} DAY, true)
            )
            SELECT * FROM taken UNION ALL SELECT * FROM {target} WHERE order_id NOT IN (SELECT order_id FROM taken)
        """

    return f"""
        WITH after_first AS ({build_facts_before_sql(first_cutoff)}),
             after_second AS ({build_upsert_sql("after_first", build_facts_before_sql(second_cutoff))})
        SELECT * FROM ({build_upsert_sql("after_second", FCT_ORDERS)})
    """


_CATEGORIES = (
    "(SELECT product_id, coalesce(category, 'GENERAL') AS category FROM products)"
)

DIM_CUSTOMERS = f"""
    SELECT customer_id, first_name, last_name,
           upper(trim(first_name, ' ')) AS upper_first_name, upper(trim(last_name, ' ')) AS upper_last_name,
           email AS email_address, updated_at AS last_updated_at
    FROM {current_customers()}
"""

DIM_PRODUCTS = """
    SELECT product_id, trim(product_name, ' ') AS product_name, coalesce(category, 'GENERAL') AS category,
           TRY_CAST(list_price AS DECIMAL(10, 2)) AS list_price, supplier_id, updated_at AS sync_timestamp
    FROM products
"""

FCT_ORDERS = build_facts_sql(current_orders(), current_customers())

FCT_ORDER_VERSIONS = build_facts_sql(
    ORDER_VERSIONS, current_customers(), extra=", o.end_at"
)

FCT_ORDERS_INCREMENTAL = _build_incremental_loads_sql(
    "2025-10-01", "2026-01-01", lookback_days=0
)

FCT_ORDERS_LOOKBACK_MERGE = _build_incremental_loads_sql(
    "2026-01-15", "2026-02-15", lookback_days=3
)

FCT_ORDERS_CHANGE_FEED = f"""
    WITH earlier AS ({build_facts_before_sql("2026-02-01")}), later AS ({FCT_ORDERS})
    SELECT 'update_before' AS change_type, * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT CASE WHEN order_id IN (SELECT order_id FROM earlier) THEN 'update_after' ELSE 'insert' END, *
    FROM (FROM later EXCEPT FROM earlier)
"""

HIGH_WATER_MARK_MISSES = f"""
    WITH latest AS (
        SELECT order_id, updated_at AS latest_updated_at, ingestion_ts AS first_loaded_at FROM {valid_orders()}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingestion_ts) = 1
    ), loads AS (
        SELECT ingestion_ts, max(updated_at) AS newest FROM {valid_orders()} GROUP BY ALL
    ), marked AS (
        SELECT *, (SELECT max(newest) FROM loads WHERE ingestion_ts < first_loaded_at) AS mark_at FROM latest
    )
    SELECT *, {seconds("latest_updated_at", "mark_at")} AS behind_seconds FROM marked WHERE latest_updated_at <= mark_at
"""

LOOKBACK_COVERAGE = f"""
    WITH misses AS ({HIGH_WATER_MARK_MISSES}), steps AS (
        SELECT CAST(floor(behind_seconds / 86400) + 1 AS BIGINT) AS lookback_days, count(*) AS orders_gained
        FROM misses GROUP BY ALL
    )
    SELECT *, (SELECT count(*) FROM misses WHERE behind_seconds >= lookback_days * 86400) AS orders_still_missed
    FROM steps
"""

LATE_DIMENSION_REPAIR = f"""
    SELECT f.order_id, f.customer_id, f.customer_email AS old_email, c.email AS new_email,
           CASE WHEN f.customer_email IS NULL THEN 'late_customer' ELSE 'email_changed' END AS reason
    FROM ({build_facts_before_sql("2026-01-01")}) f LEFT JOIN {current_customers()} c ON c.customer_id = f.customer_id
    WHERE f.customer_email IS DISTINCT FROM c.email
"""

GOLD_DATA_TESTS = f"""
    WITH c AS ({DIM_CUSTOMERS}), p AS ({DIM_PRODUCTS}), f AS ({FCT_ORDERS})
    SELECT *, failures = 0 AS passed FROM (VALUES
        ('dim_customers', 'unique', 'customer_id',
         (SELECT count(*) FROM (SELECT 1 FROM c GROUP BY customer_id HAVING count(customer_id) > 1))),
        ('dim_products', 'unique', 'product_id',
         (SELECT count(*) FROM (SELECT 1 FROM p GROUP BY product_id HAVING count(product_id) > 1))),
        ('fct_orders', 'unique', 'order_id',
         (SELECT count(*) FROM (SELECT 1 FROM f GROUP BY order_id HAVING count(order_id) > 1))),
        ('dim_customers', 'not_null', 'customer_id', (SELECT count(*) FROM c WHERE customer_id IS NULL)),
        ('dim_products', 'not_null', 'product_id', (SELECT count(*) FROM p WHERE product_id IS NULL)),
        ('fct_orders', 'not_null', 'order_id', (SELECT count(*) FROM f WHERE order_id IS NULL)),
        ('fct_orders', 'relationships', 'customer_id',
         (SELECT count(f.customer_id) FROM f ANTI JOIN c ON c.customer_id = f.customer_id)),
        ('fct_orders', 'relationships', 'product_id',
         (SELECT count(f.product_id) FROM f ANTI JOIN p ON p.product_id = f.product_id))
    ) tests (model_name, test_name, column_name, failures)
"""

SUPPLIER_REVENUE = f"""
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, supplier_id,
           count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
           count(*) FILTER (order_status = 'REFUNDED') AS refunded_orders,
           CAST(sum(net_revenue) FILTER (order_status = 'COMPLETED') AS DECIMAL(20, 2)) AS net_revenue,
           CAST(sum(baseline_price - paid) FILTER (order_status = 'COMPLETED' AND paid < baseline_price)
                AS DECIMAL(21, 2)) AS below_list_price
    FROM (SELECT *, TRY_CAST(gross_amount AS DECIMAL(10, 2)) AS paid FROM ({FCT_ORDERS}))
    JOIN products USING (product_id)
    WHERE order_status IN ('COMPLETED', 'REFUNDED') GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
    SELECT CAST(3 - grouping(order_status) - grouping(order_month) - grouping(category) AS INTEGER) AS group_level,
           order_status, order_month, category, count(*) AS order_count, sum(amount) AS gross_amount,
           CAST(sum(TRY_CAST(amount * 0.92 AS DECIMAL(10, 2))) AS DECIMAL(20, 2)) AS net_revenue
    FROM (
        SELECT *, CAST(date_trunc('month', updated_at) AS DATE) AS order_month
        FROM {current_orders()} o LEFT JOIN {_CATEGORIES} p USING (product_id)
    )
    GROUP BY ROLLUP (order_status, order_month, category)
    HAVING count(*) > 0
"""

CUSTOMER_METRICS = f"""
    SELECT c.customer_id, count(o.order_id) AS order_count,
           count(*) FILTER (o.order_status = 'REFUNDED') AS refunded_orders,
           count(DISTINCT o.product_id) AS distinct_products, coalesce(sum(o.amount), 0) AS gross_amount,
           min(o.updated_at) AS first_order_date, max(o.updated_at) AS last_order_date
    FROM {current_customers()} c LEFT JOIN {current_orders()} o ON o.customer_id = c.customer_id
    GROUP BY ALL
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
    WITH sales AS (
        SELECT category, product_id, count(*) AS order_count, CAST(sum(net) AS DECIMAL(20, 2)) AS net_revenue
        FROM (SELECT *, TRY_CAST(amount * 0.92 AS DECIMAL(10, 2)) AS net FROM {current_orders()}) o
        JOIN {_CATEGORIES} p USING (product_id)
        WHERE order_status = 'COMPLETED' AND net IS NOT NULL
        GROUP BY ALL
    )
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC, product_id) AS INTEGER)
               AS category_rank,
           product_id, order_count, net_revenue
    FROM sales QUALIFY category_rank <= 10
"""

ORDERS_AS_OF = f"""
    SELECT order_id, customer_id, product_id, amount, country_code, order_status, updated_at AS start_at, end_at,
           NOT EXISTS (
               SELECT 1 FROM {valid_orders()} r
               WHERE r.order_id = v.order_id AND r.updated_at = v.updated_at
                 AND r.ingestion_ts <= TIMESTAMP '2026-01-01'
           ) AS restated
    FROM {ORDER_VERSIONS} v
    WHERE updated_at <= TIMESTAMP '2026-01-01' AND (end_at IS NULL OR end_at > TIMESTAMP '2026-01-01')
"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
    SELECT o.order_id, o.customer_id, o.updated_at AS order_date, c.updated_at AS customer_start_at,
           c.first_name, c.last_name, c.email
    FROM {current_orders()} o
    LEFT JOIN {valid_customers()} c ON c.customer_id = o.customer_id AND c.updated_at <= o.updated_at
    QUALIFY row_number() OVER (
        PARTITION BY o.order_id
        ORDER BY c.updated_at DESC, c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.email DESC) = 1
"""

ORDER_STATUS_TRANSITIONS = f"""
    WITH stays AS (
        SELECT order_id, order_status, updated_at FROM {ORDER_VERSIONS} WHERE order_status IS NOT NULL
        QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at)
    ), moves AS (
        SELECT order_status AS from_status, lead(order_status) OVER in_order AS to_status,
               {seconds("updated_at", "lead(updated_at) OVER in_order")} / 3600 AS hours
        FROM stays WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at)
    )
    SELECT from_status, to_status, count(*) AS transitions,
           avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS max_hours
    FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

DAILY_STATUS_BACKLOG = f"""
    WITH versions AS {ORDER_VERSIONS}, days AS (
        SELECT unnest(generate_series(CAST(min(updated_at) AS DATE), CAST(max(updated_at) AS DATE), INTERVAL 1 DAY))
               + INTERVAL 1 DAY AS midnight
        FROM versions
    )
    SELECT CAST(midnight AS DATE) - 1 AS snapshot_date, order_status, count(*) AS order_count,
           CAST(sum(CAST(amount AS DECIMAL(20, 2))) AS DECIMAL(20, 2)) AS gross_amount
    FROM days JOIN versions ON updated_at < midnight AND coalesce(end_at, 'infinity') >= midnight
    GROUP BY ALL
"""

CUSTOMERS_SNAPSHOT_HISTORY = f"""
    WITH versions AS (
        SELECT customer_id, first_name, last_name, email, updated_at FROM {valid_customers()}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, updated_at
            ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC) = 1
    ), openers AS (
        SELECT * FROM versions WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_at)
        QUALIFY first_name IS DISTINCT FROM lag(first_name) OVER in_order
             OR last_name IS DISTINCT FROM lag(last_name) OVER in_order
             OR email IS DISTINCT FROM lag(email) OVER in_order
    )
    SELECT customer_id, CAST(row_number() OVER by_start AS INTEGER) AS version_no, first_name, last_name, email,
           updated_at AS start_at, lead(updated_at) OVER by_start AS end_at
    FROM openers WINDOW by_start AS (PARTITION BY customer_id ORDER BY updated_at)
"""

RESCUED_COLUMN_BACKFILL = f"""
    SELECT customer_id,
           first(phone ORDER BY updated_at DESC, phone DESC) FILTER (phone IS NOT NULL) AS phone,
           max(updated_at) FILTER (phone IS NOT NULL) AS phone_updated_at,
           first(tier ORDER BY updated_at DESC, tier DESC) FILTER (tier IS NOT NULL) AS loyalty_tier,
           max(updated_at) FILTER (tier IS NOT NULL) AS tier_updated_at
    FROM (SELECT *, {rescued_field("phone")} AS phone, {rescued_field("loyalty_tier")} AS tier FROM {valid_customers()})
    GROUP BY customer_id
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE contacts AS (
        SELECT customer_id, lower(trim(email, ' ')) AS contact FROM {valid_customers()}
        UNION
        SELECT customer_id, regexp_replace({rescued_field("phone")}, '[^0-9]', '', 'g') AS digits
        FROM {valid_customers()} WHERE length(digits) >= 7
    ), links AS (
        SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS other FROM contacts
    ), both_ways AS (
        SELECT customer_id, other FROM links UNION SELECT other, customer_id FROM links
    ), reached (customer_id, other) AS (
        SELECT customer_id, customer_id FROM contacts
        UNION
        SELECT r.customer_id, l.other FROM reached r JOIN both_ways l ON l.customer_id = r.other
    )
    SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

SQL_MODELS_RUN = f"""
    SELECT supplier_id, CAST(date_trunc('month', opened_at) AS DATE) AS opened_month, count(*) AS order_count,
           CAST(sum(changes) AS BIGINT) AS change_count, count(completed_at) AS completed_orders,
           avg({seconds("opened_at", "completed_at")} / 3600) AS mean_hours_to_complete
    FROM (
        SELECT count(*) AS changes, max(product_id) AS product_id, min(updated_at) AS opened_at,
               min(updated_at) FILTER (order_status = 'COMPLETED') AS completed_at
        FROM {valid_orders()} GROUP BY order_id
    ) LEFT JOIN products USING (product_id)
    GROUP BY ALL
"""
