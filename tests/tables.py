"""Small test tables. All names, values and data quality issues are synthetic."""

from __future__ import annotations

import math
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crescendo.sources import schemas

FIRST_MONDAY = date(2020, 10, 5)

INVALID_DATES = (
    None,
    "",
    "n/a",
    "2023-02-30",
    "2022-W17",
    "2021-1-4",
    "2021-01-4 ",
    " 2021-01-04",
    "2021-01-04T00",
)
EDGE_CASE_NAMES = (
    'Say "Hi"',
    "A, B",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "  padded  ",
    "Zoë 🎵",
    "",
    None,
    "#1",
    "null",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_for_week(week: int, weekday: int = 0) -> str:
    """Return the ISO date at the given week and weekday offset from ``FIRST_MONDAY``."""
    return (FIRST_MONDAY + timedelta(weeks=week, days=weekday)).isoformat()


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append each table's records to the data directory as a new Parquet file. Missing fields are null."""
    for table, records in tables.items():
        schema = pa.schema(
            {
                name: _ARROW_TYPES[dtype]
                for name, dtype in schemas.SCHEMAS[table].items()
            }
        )
        table_dir = Path(data_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), table_dir / "_draft"
        )
        (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all feeds and saved predictions with nulls, invalid dates, duplicates and non-finite numbers.

    Artist 1 is a skewed key with about a third of the rows, many of them duplicates. Artist 6 has insufficient history.
    """
    rng = random.Random(seed)
    artist_ids = [1] * 6 + [2, 2, 3, 3, 4, 4, 5, 5, 2**40, 2**40, None]

    def random_value(dtype: str):
        if dtype == "bigint":
            return rng.choices(
                [rng.randrange(1, 10 ** rng.randrange(1, 7)), 0, -5, None],
                [20, 1, 1, 1],
            )[0]
        return rng.choices(
            [rng.randrange(1, 10**6) / 8, math.nan, math.inf, None], [20, 1, 1, 1]
        )[0]

    def make_row(table: str, artist_id: int | None, week: int) -> dict:
        weekday = rng.choices([6 if table.startswith("t") else 0, 3], [15, 1])[0]
        start_date = rng.choices(
            [date_for_week(week, weekday), rng.choice(INVALID_DATES)], [20, 1]
        )[0]
        numeric_fields = {
            name: random_value(dtype)
            for name, dtype in schemas.SCHEMAS[table].items()
            if dtype in ("bigint", "double")
        }
        return numeric_fields | {
            "artist_id": artist_id,
            "artist_name": rng.choice(EDGE_CASE_NAMES),
            "platform_name": rng.choices(
                ["Spotify", "SPOTIFY", "Spotify ", "Other", None], [20, 2, 1, 1, 1]
            )[0],
            "dma_id": rng.choices(
                [1001, 1002, 1065, 5000, -3, 2**50, None], [12, 2, 2, 1, 1, 1, 1]
            )[0],
            "genre": rng.choice(["Pop", "pop", "Pop ", "", "Électro", None]),
            "week_start_date": start_date,
            "start_date": start_date,
        }

    tables = {}
    for table in (feed for feed in schemas.FEEDS if feed != schemas.ACCOUNTS):
        rows = [
            make_row(table, rng.choice(artist_ids), rng.randrange(40))
            for _ in range(300)
        ]
        duplicate = make_row(table, 1, 12) | {
            "platform_name": "Spotify",
            "week_start_date": date_for_week(12),
            "dma_id": 1001,
        }
        tables[table] = (
            rows
            + rows[:5]
            + [duplicate] * 12
            + [make_row(table, 6, week) for week in range(5)]
        )
    tables[schemas.ACCOUNTS] = [
        make_row(schemas.ACCOUNTS, artist_id, 0) | {"account_id": 100 - index}
        for index, artist_id in enumerate([1, 1, 2, 3, 3, 6, None, 2**40])
    ]
    tables[schemas.SAVED_PREDICTIONS] = [
        {
            "run_name": rng.choice(["spring", "Spring"]),
            "model": rng.choices(["ridge_regression", "random_forest"], [5, 1])[0],
            "artist_id": rng.choices([1, rng.randrange(200)], [1, 2])[0],
            "week": f"2021-W{rng.randrange(1, 9):02d}",
            "y_true": random_value("double"),
            "y_pred": random_value("double"),
        }
        for _ in range(900)
    ]
    return tables
