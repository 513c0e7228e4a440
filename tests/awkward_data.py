"""Generate a small edge-case dataset full of ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed JSON and the error messages. Values are sampled
from low-cardinality lists so that rows collide in every way their keys allow.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from evenkeel.queries.dataset import WAREHOUSE_TABLES

NAN, INF = float("nan"), float("inf")

# Daylight saving time starts in New York on this day: clocks skip from 02:00 to 03:00.
DST_GAP_START = datetime(2025, 3, 9, 2, 0)
TIMESTAMPS = [
    DST_GAP_START + timedelta(seconds=s)
    for s in (-1, 0, 0.000001, 0.5, 600, 600.000001, 1800, 3600)
]
MULTI_DAY_TIMESTAMPS = [
    ts + timedelta(days=days) for ts in TIMESTAMPS for days in (0, 1, 30)
]

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "a",
    "A",
    "a ",
    'q"\\,\r\n',
    "\u00e9",
    "e\u0301",
    "\U0001f600",
]
JSON = [
    None,
    '{"a":1,"b":[2,"\u00e9"]}',
    '{"b": [2, "\\u00e9"], "a": 1}',
    '{"a":',
    "[1,2]",
    "0",
]
FLOATS = [None, NAN, INF, 0.3, 0.1 + 0.2, 0.30000002, 0.0, -0.0, 1e-12, 1e31]
COUNTS = [None, 0, 1, 7, 1_000_000, 1_000_001, 10_000_000, 10_000_001, 2**35]
DEPOTS = [None, "A", "a", "A "]
DATABASES = ["big", "big", "big", "Big", "small"]
TABLES = ["t", "T", "t 1", "u", "v", "w", "\uff5e", "\U0001f600", "_migration_metadata"]
MODES = [
    "full_migration",
    "incremental_sync",
    "incremental_sync",
    "delete_recreate",
    "delta_only",
]
ERRORS = [None, "", 'no "x1" in "y', "key 12 again\nat 3", "key 7 again", "a\r\nb"]

_FLEET_VALUES = {"source_db": DATABASES, "side": ["source", "source", "dest"]}
_ACCOUNT_VALUES = {
    "row_uuid": ["u", "v"],
    "last_seen": [None, datetime(2025, 11, 2, 6, 30, 0, 5, UTC)],
    "created_at": TIMESTAMPS,
    "sponsor_id": [None, None, 0, 0, 999, *range(-120, 120, 7)],
    "email": TEXTS,
    "display_name": TEXTS,
    "account_role": [None, "admin", "Admin", ""],
    "balance": [
        None,
        Decimal("-0.50"),
        Decimal("1" * 24 + ".01"),
        Decimal("1" * 24 + ".02"),
    ],
    "score": FLOATS,
    "born": [None, date(1999, 12, 31)],
    "is_active": [None, True, False],
    "profile": JSON,
    "tags": [None, [], [""], [None], ["a", "b"], ["b", "a"], ["a,b"]],
    "avatar": [None, b"", b"\x00\xff"],
}
_ACTIVITY_VALUES = {
    "created_at": TIMESTAMPS,
    "account_id": [None, 0, 6, 13, 999],
    "action_name": ["a", "A", ""],
    "item_no": [None, 1, 2, 99],
    "depot_code": DEPOTS,
    "amount": [None, Decimal("0.01"), Decimal("-9999999999.99")],
    "latency": FLOATS,
    "detail": JSON,
    "occurred_at": MULTI_DAY_TIMESTAMPS,
}
_STOCK_VALUES = {
    "item_no": [None, -(2**40), *range(12)],
    "depot_code": DEPOTS,
    "title": [None, "", "t", "t", "t", "\U0001f600" * 60, "x" * 60 + " "],
    "on_hand": [None, 1, 1, 2**31 - 1, -(2**31), 2**31],
    "unit_cost": [
        None,
        *map(Decimal, ("1.005", "-1.005", "1.01", "9999999.9949", "9999999.995")),
    ],
    "stock_state": [None, "held", "held", "active", "Held"],
    "counted_on": [None, DST_GAP_START],
    "updated_at": [None, *TIMESTAMPS],
}
_TARGET_STOCK_VALUES = {
    "item_no": range(6),
    "depot_code": DEPOTS[1:],
    "stock_state": [None, "held"],
    "title": ["t"],
    "on_hand": [None, 1],
    "unit_cost": [None, Decimal("1.01")],
    "currency": [None, "EUR"],
    "counted_on": [None, DST_GAP_START.date()],
}
_CATALOG_TABLE_VALUES = _FLEET_VALUES | {
    "table_name": TABLES,
    "table_type": ["BASE TABLE"] * 7 + ["VIEW"],
    "table_schema": ["s", "s", "S"],
    "db_host": [None, "h", "H"],
    "row_count": COUNTS,
}
_CATALOG_COLUMN_VALUES = _FLEET_VALUES | {
    "table_name": TABLES,
    "column_name": ["ID", "id", "user_id", "Created_At", "a", "A", "b"],
    "ordinal_position": [1, 2, 5],
    "data_type": ["text", "text", "text", "BIGSERIAL", "numeric"],
    "is_nullable": ["YES", "NO"],
    "column_default": [None, None, None, "NOW()", "gen_random_uuid()"],
    "character_maximum_length": [None, 1, 20],
    "numeric_precision": [None, 9],
    "numeric_scale": [None, 0],
    "udt_name": ["text", "e", "E"],
}
_CATALOG_CONSTRAINT_VALUES = _FLEET_VALUES | {
    "table_name": TABLES,
    "constraint_kind": ["primary_key", "foreign_key", "index"],
    "constraint_name": ["k", "K", "t_pkey", "tpkey"],
    "column_name": [None, "a", "b"],
    "foreign_table_name": [None, "unlisted", *TABLES],
}
_CATALOG_ENUM_VALUES = _FLEET_VALUES | {
    "enum_name": ["e", "E", "f", "g", "h", "i"],
    "enum_label": ["", "a", "A", "a,b", "\uff5e", "\U0001f600"],
    "sort_order": [1.0, 1.5, NAN],
}
_LEDGER_VALUES = {
    "table_name": ["t", "t", "t", "T", "u"],
    "source_db": DATABASES,
    "source_host": [None, "h", "H"],
    "migration_type": MODES,
    "started_at": MULTI_DAY_TIMESTAMPS,
    "completed_at": [None, None, *MULTI_DAY_TIMESTAMPS],
    "rows_migrated": [0, 1, 2, 3, 4, *COUNTS],
    "status": [
        "completed",
        "completed",
        "completed",
        "failed",
        "failed",
        "in_progress",
        "Failed",
    ],
    "error_message": ERRORS,
    "metadata": JSON,
    "target_schema": [None, "s", "s", ""],
}
_EVENT_VALUES = {
    "run_id": [1, 1, 1, 2, 3, 2**40],
    "event_kind": [
        "run_start",
        "table_start",
        *["progress"] * 2,
        "table_finish",
        "run_finish",
    ],
    "event_time": TIMESTAMPS,
    "source_db": DATABASES,
    "migration_type": MODES,
    "attempt_id": [None, None, 1, 1, 1, 1, 2**40, *range(-20, 20)],
    "table_name": [None, *TABLES],
    "total_tables": [None, 0, 3],
    "total_rows": COUNTS,
    "rows_processed": COUNTS,
    "bytes_processed": COUNTS,
    "status": [None, "completed", "completed", "failed"],
    "error_message": ERRORS,
}


def write(output_folder, sample_folder, seed=0, rows=300):
    """Write each table using its schema from ``sample_folder``, and return the output path."""
    tables = _generate_tables(random.Random(seed), rows)
    for name in (*tables, *WAREHOUSE_TABLES):
        sample = pq.read_table(f"{sample_folder}/{name}.parquet")
        if name not in tables:
            tables[name] = [*sample.slice(0, 3).to_pylist(), {}] * min(rows, 2)
        schema = pa.schema(field.with_nullable(True) for field in sample.schema)
        pq.write_table(
            pa.Table.from_pylist(tables[name], schema),
            output_folder / f"{name}.parquet",
        )
    return str(output_folder)


def _generate_tables(rng, rows):
    def sample_rows(choices, count=rows):
        return [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(count)
        ]

    def make_near_duplicates(choices, templates):
        """Return copies of random template rows, each with one column resampled."""
        columns = rng.choices(list(choices), k=rows)
        return [
            rng.choice(templates) | {column: rng.choice(choices[column])}
            for column in columns
        ]

    def assign_ids(records, id_column="id", start=0):
        return [
            record | {id_column: row_id} for row_id, record in enumerate(records, start)
        ]

    def deduplicate(records, *key_columns):
        return list(
            {
                tuple(record[name] for name in key_columns): record
                for record in records
            }.values()
        )

    def add_duplicates(records):
        return rng.sample(records + records[::3], k=len(records) + len(records[::3]))

    account_templates = sample_rows(_ACCOUNT_VALUES, 12)
    activity_templates = sample_rows(_ACTIVITY_VALUES, 12)
    source_accounts = assign_ids(
        make_near_duplicates(_ACCOUNT_VALUES, account_templates), start=-rows // 2
    )
    updates = [
        dict([rng.choice(list(account.items()))])
        for account in sample_rows(_ACCOUNT_VALUES)
    ]
    db_key = ("source_db", "side")
    return {
        "src_accounts": [row for row in source_accounts if rng.random() < 0.9],
        "dst_accounts": [
            row | update
            for row, update in zip(source_accounts, updates)
            if rng.random() < 0.8
        ],
        "src_activity": assign_ids(
            make_near_duplicates(_ACTIVITY_VALUES, activity_templates)
        ),
        "dst_activity": make_near_duplicates(_ACTIVITY_VALUES, activity_templates),
        "src_stock": add_duplicates(sample_rows(_STOCK_VALUES, rows // 3)),
        "dst_stock": deduplicate(
            sample_rows(_TARGET_STOCK_VALUES), "item_no", "depot_code"
        ),
        "catalog_tables": deduplicate(
            sample_rows(_CATALOG_TABLE_VALUES, rows // 2), *db_key, "table_name"
        ),
        "catalog_columns": deduplicate(
            sample_rows(_CATALOG_COLUMN_VALUES, 3 * rows),
            *db_key,
            "table_name",
            "column_name",
        ),
        "catalog_constraints": add_duplicates(sample_rows(_CATALOG_CONSTRAINT_VALUES)),
        "catalog_enums": deduplicate(
            sample_rows(_CATALOG_ENUM_VALUES, rows // 2),
            *db_key,
            "enum_name",
            "enum_label",
        ),
        "sync_ledger": assign_ids(
            deduplicate(
                sample_rows(_LEDGER_VALUES), "table_name", "source_db", "started_at"
            )
        ),
        "run_events": add_duplicates(
            assign_ids(sample_rows(_EVENT_VALUES), "event_id")
        ),
    }
