"""Small edge-case datasets: nulls, duplicates, conflicting versions, skewed keys and timestamps on report boundaries.

All people, addresses and corrupted records here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

_TIME_BOUNDARIES = [
    datetime(2025, 10, 1),
    datetime(2026, 1, 1),
    datetime(2026, 1, 15),
    datetime(2026, 2, 1),
]
_TIME_OFFSETS = [
    timedelta(microseconds=-1),
    timedelta(0),
    timedelta(minutes=10),
    timedelta(hours=72),
    timedelta(days=16),
]
_TIMESTAMPS = [
    None,
    *(boundary + offset for boundary in _TIME_BOUNDARIES for offset in _TIME_OFFSETS),
]
_LOAD_TIMES = [
    datetime(2025, 3, 31, 23),
    datetime(2025, 4, 1),
    *_TIME_BOUNDARIES,
    datetime(2026, 2, 15),
    datetime(2026, 3, 1),
]

_CUSTOMER_IDS = [None, "", "c1", "C1 ", *["guest"] * 12, *(f"C{i}" for i in range(30))]
_ORDER_IDS = [
    None,
    "",
    "o1",
    "Ö\U0001f600",
    "Ö\uffff",
    *["hot"] * 40,
    *(f"O{i}" for i in range(90)),
]
_ORDER_CHOICES = {
    "order_id": _ORDER_IDS,
    "customer_id": [*_CUSTOMER_IDS, "stranger"],
    "product_id": [None, "p1", *(f"P{i}" for i in range(18))],
    "amount": [
        None,
        -5.0,
        0.0,
        0.01,
        0.07,
        10.25,
        19.99,
        250.0,
        310.45,
        99_999_999.99,
        2_000_000_000.5,
    ],
    "country_code": [None, "US", "US", "DE", "BR", "us", "USA", "GB ", "FR\n", "ÜS"],
    "order_status": [
        None,
        "PENDING",
        "PENDING",
        "COMPLETED",
        "COMPLETED",
        "REFUNDED",
        "completed",
        " PENDING",
    ],
    "updated_at": _TIMESTAMPS,
    "referrer_campaign": [
        None,
        None,
        "",
        "spring",
        "a@b.example c@d.example@e.example",
        "x" * 5000 + "@far.example",
    ],
}
_CUSTOMER_CHOICES = {
    "customer_id": _CUSTOMER_IDS,
    "first_name": [None, " Ada ", "\tÉmile", "Вера"],
    "last_name": [None, "", 'Rook, "Jr"'],
    "email": [
        None,
        "no-at",
        "@",
        " M1@Shop.example",
        *(f"m{i}@shop.example" for i in range(400)),
    ],
    "updated_at": _TIMESTAMPS,
}
_RESCUED_DATA = [
    *[None] * 24,
    '{"phone": "+1 555-010-0100", "loyalty_tier": "gold"}',
    '{"phone": "1 (555) 0100100"}',
    '{"phone": 5550199}',
    '{"phone": "12", "loyalty_tier": null}',
    '{"loyalty_tier": "Tin"}',
    '{"phone": "555-01',
    '["phone"]',
]
_MALFORMED_LINES = [
    "",
    " \t",
    "not json",
    '{"order_id": "cut',
    '[{"order_id": "O1"}]',
    '{"order_id": "O1"} tail',
]
_HEADERS = [
    list(_CUSTOMER_CHOICES),
    ["updated_at", "email", "customer_id", "first_name"],
    [*_CUSTOMER_CHOICES, "phone"],
    ["loyalty_tier", *_CUSTOMER_CHOICES, "phone"],
]
_TABLES = [
    "bronze.raw_customers",
    "silver.clean_customers",
    *(f"gold.t{i}" for i in range(25)),
]
_USERS = [None, "ann", "Ann", "bo", "cy"]
_CLUSTERS = [None, "big", "big", "small"]


def generate_edge_case_datasets(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every dataset, keyed by dataset name."""
    rng = _RowGenerator(seed)
    return {
        "raw_orders": _generate_bronze_rows(rng, 500, _ORDER_CHOICES),
        "raw_customers": _generate_bronze_rows(
            rng, 120, {**_CUSTOMER_CHOICES, "rescued_data": _RESCUED_DATA}
        ),
        "order_file_lines": _generate_file_rows(
            [
                [_generate_order_line(rng) for _ in range(count)]
                for count in (1, 40, 90)
            ],
            "json",
        ),
        "customer_file_lines": _generate_file_rows(
            [_generate_customer_lines(rng, header) for header in _HEADERS]
            + [["email"]],
            "csv",
        ),
        "order_messages": _generate_messages(rng),
        "products": _generate_products(rng),
        "warehouse_bookings": _generate_bookings(rng),
        "billing_usage": _generate_usage(rng),
        "flow_event_log": _generate_events(rng),
        "query_history": _generate_query_history(rng),
        "access_audit": _generate_audit_events(rng),
        "group_members": _generate_memberships(rng),
    }


class _RowGenerator(random.Random):
    def row(self, **choices: Sequence | Callable) -> dict:
        return {
            name: values() if callable(values) else self.choice(values)
            for name, values in choices.items()
        }

    def struct(self, **choices: Sequence) -> Callable[[], dict | None]:
        return lambda: self.row(**choices) if self.random() < 0.9 else None

    def keyed(
        self, count: int, key_column: str, prefix: str, **choices: Sequence | Callable
    ) -> list[dict]:
        return [
            {key_column: f"{prefix}{i}", **self.row(**choices)} for i in range(count)
        ]


def _datetime_range(step: timedelta, start: datetime, count: int) -> list[datetime]:
    return [start + i * step for i in range(count)]


def _generate_bronze_rows(rng: _RowGenerator, count: int, choices: dict) -> list[dict]:
    """Generate bronze rows with duplicates. Most arrive in the first load after their update; the rest arrive late."""
    rows = [
        rng.row(**choices, file_path=["/in/a", "/in/b", "/other/a", "bare", "/in/"])
        for _ in range(count)
    ]
    for row in rows:
        later_loads = [
            load_time
            for load_time in _LOAD_TIMES
            if load_time >= (row["updated_at"] or datetime.min)
        ]
        row["ingestion_ts"] = (
            later_loads[0] if rng.random() < 0.6 else rng.choice(later_loads)
        )
    return rows + rng.choices(rows, k=count // 5)


def _generate_file_rows(contents: list[list[str]], extension: str) -> list[dict]:
    """Generate one row per file line. The second-to-last file is resent twice: unchanged, and with two lines swapped."""
    first, second, third, *rest = contents[-2]
    contents = [*contents, contents[-2], [first, third, second, *rest]]
    landing_times = _datetime_range(
        timedelta(days=1), datetime(2026, 3, 10), len(contents)
    )
    return [
        {
            "file_name": f"_día {landed_at.day}%.{extension}",
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": line,
        }
        for landed_at, lines in zip(landing_times, contents)
        for line_no, line in enumerate(lines, start=1)
    ]


def _timestamp_strings() -> list[str | None]:
    return [
        *(ts and ts.isoformat() for ts in _TIMESTAMPS),
        "2026-02-30T00:00:00",
        "2026-01-01 00:00:00",
    ]


def _generate_order_line(rng: _RowGenerator) -> str:
    if rng.random() < 0.12:
        return rng.choice(_MALFORMED_LINES)
    mistyped_fields = {
        "amount": [*_ORDER_CHOICES["amount"], "12.5", True, 7],
        "product_id": [*_ORDER_CHOICES["product_id"], 7, "250.0"],
    }
    new_fields = {
        "gift_wrap": [None, True],
        "sales_channel": [None, "app"],
        "shipping": [None, {"zip": "0101"}],
    }
    record = rng.row(
        **{
            **_ORDER_CHOICES,
            **mistyped_fields,
            **new_fields,
            "updated_at": _timestamp_strings(),
        }
    )
    field_names = [
        name
        for name in rng.sample(list(record), len(record))
        if record[name] is not None or rng.random() < 0.2
    ]
    return json.dumps(
        {name: record[name] for name in field_names}, ensure_ascii=rng.random() < 0.5
    )


def _generate_customer_lines(rng: _RowGenerator, header: list[str]) -> list[str]:
    choices = {
        **_CUSTOMER_CHOICES,
        "updated_at": _timestamp_strings(),
        "phone": [None, "+0155"],
        "loyalty_tier": [None, "gold"],
    }
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(header)
    for _ in range(25):
        fields = [*(rng.choice(choices[name]) for name in header), "", "surplus"]
        writer.writerow(fields[: rng.choice([0, 2, len(fields), *[len(header)] * 7])])
    return buffer.getvalue().splitlines()


def _generate_messages(rng: _RowGenerator) -> list[dict]:
    def generate_payload() -> bytes | None:
        return (
            _generate_order_line(rng).encode()
            if rng.random() < 0.9
            else rng.choice([None, b'{"order_id": "\xff"}'])
        )

    offsets = [0, 1, 2**40, *range(65_500, 65_570)]
    return [
        {
            "partition_no": partition,
            "message_offset": offset,
            **rng.row(appended_at=_LOAD_TIMES, payload=generate_payload),
        }
        for partition, count in enumerate((1, 60, 70))
        for offset in rng.sample(offsets, count)
    ]


def _generate_products(rng: _RowGenerator) -> list[dict]:
    prices = [
        None,
        *map(Decimal, ("0", "9.995", "-0.005", "99999999.9949", "99999999.995")),
    ]
    names = [None, "  ", " Pot\t"]
    categories = [None, None, "GENERAL", "GENERAL", "GENERAL", "", "toys"]
    return rng.keyed(
        16,
        "product_id",
        "P",
        product_name=names,
        category=categories,
        list_price=prices,
    )


def _generate_bookings(rng: _RowGenerator) -> list[dict]:
    amounts = [None, *map(Decimal, ("10.25", "-10.25", "250.00", "0.00"))]
    return [
        rng.row(
            booking_id=[None, -1, 1, 2**62], order_id=_ORDER_IDS, booked_amount=amounts
        )
        for _ in range(150)
    ]


def _generate_usage(rng: _RowGenerator) -> list[dict]:
    return rng.keyed(
        700,
        "record_id",
        "r",
        usage_date=[
            ts.date()
            for ts in _datetime_range(timedelta(days=1), datetime(2026, 2, 20), 30)
        ],
        sku_name=[None, "JOBS", "jobs"],
        usage_metadata=rng.struct(cluster_id=_CLUSTERS),
        usage_quantity=[None, -2.0, 0.0, 0.5, 1.0, 1.0, 3.0, 64.0],
        pricing=rng.struct(default_list_price=[None, 0.25, 0.25, 2.0]),
        billing_origin_product=[None, "platform", *["PLATFORM"] * 8],
    )


def _generate_events(rng: _RowGenerator) -> list[dict]:
    def generate_details() -> str | None:
        counts = {
            "passed_records": [None, 0, 89, 90, 900, 2**40, "many"],
            "failed_records": [None, 0, 10, 11, 2**33],
        }
        results = [
            rng.row(name=[None, "keyed", "Keyed"], **counts)
            for _ in range(rng.randrange(4))
        ]
        metrics = rng.row(
            num_output_rows=[None, 0, 2**35],
            expectations=[None, results, results, results],
        )
        details = {
            "flow_definition": rng.struct(flow_name=[None, "orders", "orders"])(),
            "update_progress": rng.struct(
                state=[None, "COMPLETED", "COMPLETED", "FAILED"]
            )(),
            "flow_progress": {"metrics": metrics},
        }
        details_json = json.dumps(details)
        return rng.choice(
            [None, details_json[:-1], f"{details_json}}}", *[details_json] * 12]
        )

    return rng.keyed(
        250,
        "event_id",
        "e",
        event_time=[
            ts
            for day in (1, 2, 7, 8)
            for ts in _datetime_range(
                timedelta(minutes=15), datetime(2026, 3, day, 23, 15), 5
            )
        ],
        run_id=[None, *(f"run{i}" for i in range(120))],
        event_type=[
            "flow_progress",
            "flow_progress",
            "update_progress",
            "FLOW_PROGRESS",
        ],
        message=[None, "fine", "mail to a@b.example failed", "a@b.c"],
        details=generate_details,
    )


def _generate_query_history(rng: _RowGenerator) -> list[dict]:
    statements = [
        "SELECT 1, 2.5 FROM t1",
        "select  7\tfrom T1 ",
        "SELECT 'it''s', 'a@b.example'",
        "SELECT 'open 12",
        "",
    ]
    durations = [None, 0, 40, 5000, 5001, 3_600_000]
    sizes = [None, 0, 2**20, 2**45]
    return rng.keyed(
        600,
        "query_id",
        "q",
        workspace_id=[None, 1],
        cluster_id=[*_CLUSTERS, "unbilled"],
        user_name=_USERS,
        statement_text=[None, *statements],
        start_time=[
            datetime(2026, 3, 24, 23, 59, 59),
            *_datetime_range(timedelta(days=3), datetime(2026, 3, 16), 9),
        ],
        total_duration_ms=durations,
        compilation_duration_ms=durations,
        execution_duration_ms=durations,
        metrics=rng.struct(
            native_cpu_time_ms=durations,
            read_bytes_from_cache=sizes,
            read_bytes_from_cloud=sizes,
        ),
        read_tables=lambda: rng.choice(
            [None, rng.choices([None, *_TABLES], k=rng.randrange(4))]
        ),
        written_table=[*[None] * 120, *_TABLES],
    )


def _generate_audit_events(rng: _RowGenerator) -> list[dict]:
    event_times = _datetime_range(timedelta(minutes=30), datetime(2026, 3, 7, 20), 50)
    return rng.keyed(
        400,
        "audit_id",
        "a",
        event_time=[
            *event_times,
            *(ts + timedelta(microseconds=1) for ts in event_times),
        ],
        service_name=["catalog", "catalog", "catalog", "Catalog"],
        action_name=["getShare", "getTableInShare", "accessShare", "getshare"],
        request_params=rng.struct(
            recipient=[None, "west", "west", "West"], table_name=[None, *_TABLES[:5]]
        ),
        response=rng.struct(status=[None, "200", "200", "403"]),
    )


def _generate_memberships(rng: _RowGenerator) -> list[dict]:
    groups = [f"g{i}" for i in range(9)]
    group_memberships = {*zip(groups, groups[1:]), ("g8", "g4"), ("g2", "g2")}
    user_memberships = {
        ("ann", "g0"),
        *((user, rng.choice(groups)) for user in _USERS[2:] * 2),
    }
    return [
        {"member_name": member, "group_name": group, "member_type": member_type}
        for member_type, memberships in (
            ("group", group_memberships),
            ("user", user_memberships),
        )
        for member, group in sorted(memberships)
    ]
