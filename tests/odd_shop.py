"""Generate a small synthetic test export covering the edge cases that the tables allow.

Values are sampled from short lists, so ties and duplicates are common. Keys are skewed: one customer, one product
and one Bronze id each account for a third of the rows. Timestamps fall on boundaries that matter to the jobs.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from smeltery.shop import CATEGORIES, PLACEHOLDER_EMAIL, SCHEMAS, STATUSES
from smeltery.stamps import schema_with_metadata
from tests.support import create_arrow_table

NAMES = [
    "Ann",
    "ann",
    " Ann",
    "",
    "  ",
    "Zoé",
    "Zoé",
    "Ａ",
    "\U0001f600",
    "a\tb\nc",
    "x" * 5000,
    None,
]
COUNTRIES = ["Erewhon", "Erewhon", "EREWHON", "Erewhon ", "Utopia", "", None]
DIRTY_CATEGORIES = [*CATEGORIES, *CATEGORIES, "books", "Home ", "", None]
DIRTY_STATUSES = [*STATUSES, *["completed"] * 6, "COMPLETED", "completed ", "", None]
PRICES = [
    *map(Decimal, ["0.00", "5.00", "5.01", "9.99", "10.00", "20.00", "-3.00"]),
    None,
]
AMOUNTS = [
    *map(
        Decimal,
        [
            "0.00",
            "0.01",
            "7.50",
            "10.00",
            "10.00",
            "10.01",
            "20.00",
            "-10.00",
            "99999.99",
        ],
    ),
    None,
]
QUANTITIES = [1, 1, 1, 2, 3, 5, 6, 0, -2, None]
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 1, 59, 30),
    datetime(2025, 3, 9, 2, 59, 30),
    datetime(2025, 11, 2, 1, 59, 30),
    datetime(2025, 12, 1),
    datetime(2025, 12, 31, 23, 59, 30),
    datetime(2026, 2, 1),
    datetime(2026, 12, 31),
]
TIME_DELTAS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -1e-6, 60, 120.000001, 1800, 3600.000001)
]

# Ingestion date, timestamp and run id. Run ids are not chronological, and the last batch, like the first, has no timestamp.
BATCHES = [
    (date(2025, 4, 14), None, None),
    (date(2025, 10, 6), datetime(2025, 10, 6, 14), "run-z"),
    (date(2025, 12, 1), datetime(2025, 12, 1), "run-c"),
    (date(2026, 1, 2), datetime(2026, 1, 2, 0, 3), "run-y"),
    (date(2026, 1, 2), datetime(2026, 1, 2, 0, 3, 0, 1), "run-b"),
    (date(2026, 1, 10), datetime(2026, 1, 10), None),
    (date(2026, 1, 24), datetime(2026, 1, 24), "run-a"),
    (date(2026, 1, 24), datetime(2026, 1, 24), "run-d"),
    (date(2026, 1, 28), None, "run-e"),
]


def write_export(output_dir: Path, orders: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    row_counts = {"customers": orders // 8, "products": orders // 20, "orders": orders}

    def generate_id(table: str) -> int | None:
        uniform_id = rng.randint(1, row_counts[table] + 5)
        return rng.choices([1, None, 2**40, uniform_id], [33, 3, 1, 63])[0]

    def generate_email() -> str | None:
        address = f"person{rng.randrange(12 * row_counts['customers'])}@mail.example"
        return rng.choice(
            [
                address,
                address,
                f" {address.upper()} ",
                "n/a",
                PLACEHOLDER_EMAIL.upper(),
                None,
            ]
        )

    def generate_order() -> tuple:
        random_day = datetime(2025, 2, 1) + timedelta(days=rng.randrange(365))
        timestamp = rng.choice(
            [rng.choice(BOUNDARY_TIMESTAMPS), random_day]
        ) + rng.choice(TIME_DELTAS)
        if rng.random() < 0.15:
            return (
                1,
                1,
                1,
                Decimal("10.00"),
                "completed",
                rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_DELTAS),
            )
        values = [
            rng.choice(options)
            for options in (
                QUANTITIES,
                AMOUNTS,
                DIRTY_STATUSES,
                [timestamp] * 20 + [None],
            )
        ]
        return generate_id("customers"), generate_id("products"), *values

    value_factories = {
        "customers": lambda: (
            rng.choice(NAMES),
            rng.choice(NAMES),
            generate_email(),
            rng.choice(COUNTRIES),
        ),
        "products": lambda: (
            rng.choice(NAMES),
            rng.choice(DIRTY_CATEGORIES),
            rng.choice(PRICES),
        ),
        "orders": generate_order,
    }
    last_values = {}

    def generate_row_version(table: str, key: int | None) -> tuple:
        """Return the next version of the row for this key, randomly updating some of its values."""
        candidate_values = value_factories[table]()
        previous_values = last_values.get((table, key), candidate_values)
        last_values[table, key] = [
            new if rng.random() < 0.15 else old
            for old, new in zip(previous_values, candidate_values)
        ]
        return key, *last_values[table, key]

    for table, row_count in row_counts.items():
        bronze_rows = [
            (
                *generate_row_version(table, generate_id(table)),
                day,
                timestamp,
                run_id,
                day.year,
                day.month,
                day.day,
            )
            for day, timestamp, run_id in BATCHES
            for _ in range(0 if (table, run_id) == ("products", "run-y") else row_count)
        ]
        rng.shuffle(bronze_rows)
        source_rows = [
            generate_row_version(table, key) for key in range(1, row_count + 1)
        ]
        pq.write_table(
            create_arrow_table(schema_with_metadata(SCHEMAS[table]), bronze_rows),
            output_dir / f"bronze_{table}.parquet",
        )
        pq.write_table(
            create_arrow_table(SCHEMAS[table], source_rows),
            output_dir / f"src_{table}.parquet",
        )
    return str(output_dir)
