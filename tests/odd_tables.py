"""Small input tables that cover edge cases. All data, including the corrupted files, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import add_rows

NAN, INF = math.nan, math.inf

TAGS = [
    "Elevator",
    "ELEVATOR",
    " Doorman",
    "No Fee",
    "no fee",
    "Cats Welcome",
    "cats",
    "No pets",
    "Petite Terrace",
    "Pre-War",
    "CAFÉ downstairs",
    "Тихий Двор",
    "roof\npets ok",
    "** POOL * GARAGE **",
    "",
    None,
]
TEXTS = [
    None,
    "",
    " ",
    "plain words",
    ' a, "b"\\ \t',
    "line\r\nbreak\rand\nmore",
    "#first",
    "南向き 🌿 x",
    "null",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "2024-02-30 10:15:00",
    "2024-03-12T08:41:07",
    "2024-03-09 24:00:00",
    "2024-03-09 01:02:03\n",
]
EDGE_CASE_POSITIONS = [
    (None, 10.0),
    (NAN, NAN),
    (INF, 10.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.001, 0.0),
    (-0.0004, 0.0003),
    (89.9999, 15.0),
    (89.9998, -170.0),
    (5.0, 179.9998),
    (5.0, -179.9997),
    (95.0, 10.0),
    (95.0002, 10.0),
]
EDGE_CASE_PRICES = [None, -1, 0, 1000, 10_000, 999_999]
EDGE_CASE_CELLS = ["12", 2.0, 3, True, ["a", 1], {"a": 1}]
EDGE_CASE_BODIES = [
    None,
    "",
    "[]",
    "null",
    "{}",
    '{"price": null}',
    '{"price": {}}',
    '{"price": [1]}',
]
RULES = {
    "^roof": "roof",
    "^pets": "pets",
    "cats?": "pets",
    "café|двор": "abroad",
    "Elevator": "never",
    "z*": "any",
}


def make_listing(rng: random.Random, listing_id: int) -> dict:
    """Generate a listing with skewed keys: a hot manager, building, position and timestamp each cover about a third of rows."""

    def is_hot() -> bool:
        return rng.random() < 1 / 3

    def maybe_edge_case(
        edge_cases: list, default: object, probability: float = 0.15
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    position = (
        round(44 + rng.randrange(30) / 1e4, 4),
        round(-62 + rng.randrange(30) / 1e4, 4),
    )
    latitude, longitude = (
        (44.001, -61.999)
        if is_hot()
        else maybe_edge_case(EDGE_CASE_POSITIONS, position, probability=0.3)
    )
    created = datetime(2024, 3, 1) + timedelta(
        hours=6 * rng.randrange(80), seconds=rng.choice([0, 0, 1])
    )
    unpadded_created = f"{created.year}-{created.month}-{created.day} {created.hour}:{created.minute}:{created.second}"
    return {
        "listing_id": listing_id,
        "manager_id": (
            "big"
            if is_hot()
            else maybe_edge_case(
                [None, "", "BIG", "big "], f"m{int(rng.expovariate(0.12))}"
            )
        ),
        "building_id": (
            None
            if is_hot()
            else maybe_edge_case(["0", ""], f"b{int(rng.expovariate(0.1))}")
        ),
        "latitude": latitude,
        "longitude": longitude,
        "price": (
            None
            if 12 <= created.day <= 14
            else maybe_edge_case(EDGE_CASE_PRICES, rng.randrange(20, 70) * 100)
        ),
        "bedrooms": maybe_edge_case([None], rng.randrange(3)),
        "bathrooms": maybe_edge_case([None, NAN, 0.0], rng.choice([1.0, 1.5])),
        # The hot timestamp falls in New York's daylight saving time gap.
        "created": (
            "2024-03-10 02:30:00"
            if is_hot()
            else maybe_edge_case(
                EDGE_CASE_TIMES, maybe_edge_case([unpadded_created], str(created))
            )
        ),
        "features": maybe_edge_case([None], rng.choices(TAGS, k=rng.randrange(5))),
        "photos": maybe_edge_case(
            [None], rng.choices(["a.jpg", "", None], k=rng.randrange(4))
        ),
        "street_address": rng.choice(TEXTS),
        "description": rng.choice(TEXTS),
        "interest_level": maybe_edge_case(
            [None, "", "High", "low "], rng.choice(["low", "low", "medium", "high"])
        ),
    }


def make_patch(rng: random.Random, patch_id: int) -> dict:
    listing = make_listing(rng, 7 if rng.random() < 1 / 3 else rng.randrange(-60, 450))
    updates = {name: value for name, value in listing.items() if rng.random() < 0.4}
    patched_at = datetime(2024, 6, rng.randrange(1, 4))
    return {
        **updates,
        "patch_id": patch_id,
        "listing_id": listing["listing_id"],
        "patched_at": patched_at,
    }


def make_export(rng: random.Random, file_id: int) -> dict:
    rows = {
        str(key): make_listing(rng, rng.randrange(60))
        for key in rng.sample(range(30), rng.randrange(1, 12))
    }
    document = {}
    for name in [*next(iter(rows.values())), "area.sqft", "Price"]:
        if rng.random() < 0.93:
            keys = [
                key for key in rng.sample(sorted(rows), len(rows)) if rng.random() < 0.9
            ]
            values = {key: rows[key].get(name, rng.randrange(9)) for key in keys}
            values = {
                key: None if value in (NAN, INF) else value
                for key, value in values.items()
            }
            mistyped_values = {
                key: rng.choice(EDGE_CASE_CELLS) for key in keys if rng.random() < 0.04
            }
            document[name] = values | mistyped_values
    body = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [*EDGE_CASE_BODIES, body[:-9], body + " {}"]
    return {
        "file_id": file_id,
        "kind": rng.choice(["train", "train", "test"]),
        "received_at": datetime(2024, 6, rng.randrange(1, 4)),
        "body": (
            malformed_bodies[file_id] if 0 <= file_id < len(malformed_bodies) else body
        ),
    }


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::5], len(rows + rows[::5]))

    feed = [
        {**make_listing(rng, listing_id), "sent_at": datetime(2024, 6, 1)}
        for listing_id in range(1000, 1200)
    ]
    return {
        "train_listings": [
            make_listing(rng, listing_id) for listing_id in range(-50, 400)
        ],
        "test_listings": [
            make_listing(rng, listing_id) for listing_id in range(350, 520)
        ],
        "listing_feed": shuffle_with_duplicates(feed),
        "listing_patches": shuffle_with_duplicates(
            [make_patch(rng, patch_id) for patch_id in range(300)]
        ),
        "listing_files": [make_export(rng, file_id) for file_id in range(-3, 40)],
        "tag_rules": [
            {"tag_regex": pattern, "flag_name": flag} for pattern, flag in RULES.items()
        ],
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for table, rows in tables.items():
        for part in range(2):
            add_rows(folder, table, rows[part::2])
    return str(folder)
