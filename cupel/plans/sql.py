"""Shared DuckDB subqueries that implement the shop pipeline's silver rules for the other ``sql`` modules.

Each ``sql`` module is a simple reference implementation of its package's queries, not tuned for performance or skew.
They are used only in tests, to verify the output of the Spark jobs.
"""

_ORDER_TIEBREAKERS = "customer_id, product_id, amount, country_code, order_status, referrer_campaign, file_path, ingestion_ts"
_CUSTOMER_TIEBREAKERS = (
    "first_name, last_name, email, rescued_data, file_path, ingestion_ts"
)


def order_by_desc(columns: str) -> str:
    """Return an ORDER BY list that sorts each column in descending order, with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def valid_orders(source: str = "raw_orders") -> str:
    """Return a subquery for the order change records that pass the quality rules."""
    return f"(SELECT * FROM {source} WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND amount > 0)"


def valid_customers(source: str = "raw_customers") -> str:
    """Return a subquery for the customer change records that pass the quality rules."""
    return f"(SELECT * FROM {source} WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL AND contains(email, '@'))"


def current_orders(source: str = "raw_orders") -> str:
    """Return a subquery for the latest valid record of each order."""
    return f"""(
        SELECT * FROM {valid_orders(source)}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, {order_by_desc(_ORDER_TIEBREAKERS)}) = 1
    )"""


def current_customers(source: str = "raw_customers") -> str:
    """Return a subquery for the latest valid record of each customer."""
    return f"""(
        SELECT * FROM {valid_customers(source)}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY updated_at DESC, {order_by_desc(_CUSTOMER_TIEBREAKERS)}) = 1
    )"""


def loaded_before(table: str, cutoff_ts: str) -> str:
    """Return a subquery for the bronze rows ingested before ``cutoff_ts``."""
    return f"(SELECT * FROM {table} WHERE ingestion_ts < TIMESTAMP '{cutoff_ts}')"


def json_object(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is a valid JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def rescued_field(field: str) -> str:
    """Return SQL that extracts a field from ``rescued_data`` as a string."""
    return f"json_extract_string({json_object('rescued_data')}, '$.{field}')"


def iso_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as an ISO timestamp without a time zone, or yields null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


ORDER_VERSIONS = f"""(
    SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS end_at
    FROM (
        SELECT * FROM {valid_orders()}
        QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY {order_by_desc(_ORDER_TIEBREAKERS)}) = 1
    )
)"""

# SELECT list that extracts the declared order columns from the JSON object in the ``doc`` column.
ORDER_FIELDS = f"""
    json_extract_string(doc, '$.order_id') AS order_id,
    json_extract_string(doc, '$.customer_id') AS customer_id,
    json_extract_string(doc, '$.product_id') AS product_id,
    CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(doc, '$.amount') AS DOUBLE) END AS amount,
    json_extract_string(doc, '$.country_code') AS country_code,
    json_extract_string(doc, '$.order_status') AS order_status,
    {iso_timestamp("json_extract_string(doc, '$.updated_at')")} AS updated_at
"""
