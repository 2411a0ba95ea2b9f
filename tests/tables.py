"""Small raw tables for tests. All names, addresses and visits are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from waymark.sources.schemas import RAW_TABLE_SCHEMAS

WORKED_EXAMPLE = {
    "continents": [(0, "-"), (1, "Asia"), (2, "Europe")],
    "regions": [(0, "-", 0), (1, "East Asia", 1), (2, "Western Europe", 2)],
    "countries": [(0, "-", 0), (1, "Japan", 1), (2, "France", 2)],
    "cities": [(0, "-", 0), (1, "Kyoto", 1), (2, "Lyon", 2)],
    "visit_modes": list(
        enumerate(["-", "Business", "Couples", "Family", "Friends", "Solo"])
    ),
    "attraction_types": [(1, "Beach"), (2, "Museum"), (3, "Park")],
    "attractions": [
        (10, 1, "Bay", "a"),
        (20, 2, "Gallery", "b"),
        (30, 3, "Garden", "c"),
        (40, 3, "Garden", "d"),
        (50, 1, "Cove", None),
    ],
    "users": [
        (1, 1, 1, 1, 1),
        (2, 2, 2, 2, 2),
        (3, 1, 1, 1, 2),
        (4, 2, 2, 2, 0),
        (5, 1, 1, 1, None),
    ],
    # Only the first 12 visits are valid.
    "visits": [
        (1, 1, 2022, 1, 3, 10, 5),
        (2, 1, 2022, 6, 3, 20, 3),
        (3, 1, 2023, 12, 2, 20, 5),
        (4, 2, 2022, 3, 2, 10, 4),
        (5, 2, 2022, 7, 2, 20, 4),
        (6, 2, 2023, 9, 1, 30, 5),
        (7, 3, 2000, 8, 4, 20, 2),
        (8, 3, 2025, 11, 4, 30, 4),
        (9, 3, 2023, 5, 5, 40, 3),
        (10, 4, 2023, 6, 2, 40, 5),
        (11, 5, 2023, 2, 5, 50, 1),
        (12, 6, 2023, 10, 3, 10, 4),
        (13, 1, 2023, 4, 0, 30, 4),
        (14, 1, 2023, 4, 3, 30, None),
        (15, 2, 2023, 4, 3, 40, 6),
        (16, 2, 1999, 4, 3, 40, 4),
        (17, 3, 2026, 4, 3, 10, 4),
        (18, 3, 2023, 13, 3, 10, 4),
    ],
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "Unknown",
    "NA",
    "null",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "#hash",
    "nul\x00byte",
    "﻿mark",
    "Écomusée",
    "～ wide",
    "🎡" * 26,
    "long " * 2000,
    "transaction_id",
]


def generate_edge_case_tables(
    visit_count: int = 900, seed: int = 7
) -> dict[str, list[tuple]]:
    """Extend the worked example's lookup tables with orphaned keys, a hot user and a hot attraction."""
    rng = random.Random(seed)
    user_ids = [0, -3, 2**63 - 1, -(2**63), *range(1, 90)]
    attraction_ids = [0, -7, 2**63 - 1, *range(1, 45)]

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def sample_skewed_id(ids):
        return maybe_corrupt(
            ids[5] if rng.random() < 1 / 3 else rng.choice(ids), None, 777, 778
        )

    def sample_lookup_id():
        return rng.choice([None, 0, 1, 2, 3, 4, 5, 6, 99])

    def maybe_corrupt_float(value):
        return maybe_corrupt(value, None, math.nan, math.inf, -math.inf, -1.0)

    def sample_category(*categories):
        return rng.choice(
            [*categories, None, "", categories[0].upper(), f" {categories[0]}"]
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    visits = [
        (
            rng.choice([-1, 1]) * (2**40 + i),
            sample_skewed_id(user_ids),
            maybe_corrupt(rng.randint(2000, 2025), None, 22, 1999, 2026),
            maybe_corrupt(rng.choice([1, 2, 3, 5, 6, 7, 8, 12]), None, 0, 13),
            maybe_corrupt(rng.randint(1, 6), None, 0, 7, 99),
            sample_skewed_id(attraction_ids),
            maybe_corrupt(rng.choice([1, 2, 3, 4, 4, 4, 5, 5, 5]), None, 0, 6),
        )
        for i in range(visit_count)
    ]
    trip_requests = [
        (
            request_id,
            sample_category("Solo", "Family"),
            sample_category("Europe", "Unknown"),
            sample_category("East Asia", "Western Europe"),
            sample_category("Park", "park"),
            maybe_corrupt(2024, None, 24),
            rng.choice([None, *range(14)]),
            maybe_corrupt_float(rng.uniform(1, 5)),
            maybe_corrupt(100, None, -1),
            maybe_corrupt_float(rng.uniform(1, 5)),
            maybe_corrupt(5, None, 2**62 + 1),
            rng.choice([None, None, 1, 9]),
        )
        for request_id in range(120)
    ]
    recommendation_requests = [
        (
            request_id,
            rng.choice([None, 5000, *user_ids]),
            sample_category("content", "collaborative", "collaborative", "hybrid"),
            rng.choice([None, -1, 5, 7, 10, 20, 100]),
        )
        for request_id in range(150)
    ]
    texts = [None, "Garden", "Garden", "garden", *EDGE_CASE_STRINGS]
    return {
        "continents": [
            *WORKED_EXAMPLE["continents"],
            (3, None),
            (4, "Asia"),
            (5, "asia"),
        ],
        "regions": [
            *WORKED_EXAMPLE["regions"],
            (3, None, 5),
            (4, "East Asia", 3),
            (5, "Adrift", 0),
        ],
        "countries": [
            *WORKED_EXAMPLE["countries"],
            (3, None, 3),
            (4, "Japan", 4),
            (5, "Lost", 77),
        ],
        "cities": [
            *WORKED_EXAMPLE["cities"],
            (3, None, 3),
            (4, "", 4),
            (5, "NA", 5),
            (6, "Nowhere", None),
        ],
        "visit_modes": [*WORKED_EXAMPLE["visit_modes"], (6, "Solo"), (7, None)],
        "attraction_types": [
            *WORKED_EXAMPLE["attraction_types"],
            *[(0, "park"), (4, None), (5, "🎡"), (6, "～")],
        ],
        "attractions": [
            (
                attraction_id,
                sample_lookup_id(),
                texts[i % len(texts)],
                texts[-i % len(texts)],
            )
            for i, attraction_id in enumerate(attraction_ids)
        ],
        "users": [
            (user_id, *(sample_lookup_id() for _ in range(4)))
            for user_id in [*user_ids, 4000]
        ],
        "visits": add_duplicates(visits),
        "trip_requests": add_duplicates(trip_requests),
        "recommendation_requests": add_duplicates(recommendation_requests),
    }


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(RAW_TABLE_SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
