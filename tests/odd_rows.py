"""Inject edge-case rows into a copy of the standard tables. All injected values are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns per table. The first column is also a unique key, except in the feed tables.
REQUIRED_COLUMNS = {
    "race_entries": ["entry_id", "year", "meeting_key", "session_key_race"],
    "track_sessions": ["session_key", "year"],
    "session_results": ["session_key", "fetched_at"],
    "starting_grids": ["session_key", "fetched_at"],
    "session_drivers": ["session_key", "fetched_at"],
    "season_race_rows": ["line_id", "year"],
    "season_quali_rows": ["line_id", "year"],
    "archive_results": ["result_id"],
    "archive_races": ["race_id"],
    "weekend_rows": ["row_id", "meeting_key", "year"],
    "circuit_profiles": ["session_key", "year"],
    "forecast_log": ["forecast_id", "model_name", "scored_at"],
    "upcoming_entries": ["upcoming_id", "year", "meeting_key", "session_key_race"],
}
FEEDS = ("session_results", "starting_grids", "session_drivers")

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -3.0,
    0.5,
    2.5,
    10.75,
    20.5,
    99.0,
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "７",
        "3\n",
        "\t3",
        " 3 ",
        "+3.",
        ".5e1",
        "12.5",
        "-0",
    ),
    *(
        "9007199254740993",
        "1:",
        " 1 : 30.5 ",
        "-1:30",
        "1:2:3",
        "[]",
        "[1, null, 0.5]",
        '[1, "2"]',
        "[1,",
        "[NaN]",
    ),
    *(
        'a "quoted", text',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "back\\slash\\",
        '\\"',
        '"',
        "#1",
        "\\N",
        "null",
    ),
    *(
        '"position":"3"',
        "Race ",
        "RACE",
        "Race\n",
        "qualifying",
        "Écurie",
        "🏁",
        "～",
        "a.b",
        "x" * 5000,
    ),
]
EDGE_CASE_LISTS = [None, [], [0.5], [0.05] * 20, [None] + [0.05] * 19, [math.nan] * 20]


def _sample_edge_case_value(data_type: pa.DataType, rng: random.Random) -> object:
    if pa.types.is_floating(data_type):
        return rng.choice(EDGE_CASE_NUMBERS)
    if pa.types.is_string(data_type):
        return rng.choice(EDGE_CASE_STRINGS)
    return rng.choice(EDGE_CASE_LISTS) if pa.types.is_list(data_type) else None


def _corrupt_row(row: dict, fields: list[pa.Field], rng: random.Random) -> dict:
    return row | {
        field.name: _sample_edge_case_value(field.type, rng)
        for field in rng.sample(fields, 2)
    }


def write_tables_with_edge_cases(
    source_dir: Path, target_dir: Path, seed: int = 1
) -> str:
    """Write a shuffled copy of each table, adding corrupted copies of random rows and duplicates of a single row."""
    rng = random.Random(seed)
    for name, required_columns in REQUIRED_COLUMNS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        rows = source_table.to_pylist()
        nullable_fields = [
            field for field in source_table.schema if field.name not in required_columns
        ]
        extra_rows = [
            _corrupt_row(rng.choice(rows), nullable_fields, rng)
            for _ in range(len(rows) // 2)
        ]
        extra_rows += [rows[len(rows) // 2]] * (3 if name in FEEDS else len(rows) // 2)
        if name not in FEEDS:
            next_key = max(row[required_columns[0]] for row in rows) + 1
            extra_rows = [
                {**row, required_columns[0]: key}
                for key, row in enumerate(extra_rows, start=next_key)
            ]
        rows += extra_rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
