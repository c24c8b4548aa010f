"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys, invalid timestamps and unusual text.

All users, songs and log lines are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from playmart.functions.epoch import (
    CALENDAR_END_MS,
    CALENDAR_START_MS,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
)
from playmart.sources.formats import LOG_FORMAT
from tests.support import write_tables

NEW_YEAR_MS = 1_735_689_600_000

TITLES = ["Hit"] * 8 + [
    "hit",
    "Hit ",
    "Hti",
    "Café",
    "Café",
    "A  B",
    "a b",
    "夜",
    "🎵 Up",
    "",
    "Lost",
    "Ｚ",
    None,
]
ARTIST_NAMES = ["Star"] * 5 + ["STAR", "Zoë", "Duo", "Trio", "𝒳", "", "Nobody", None]
SONG_IDS = [*(f"S{number}" for number in range(14)), "S0", "S0", "SＺ", "S𝒳", None]
ARTIST_IDS = [*(f"A{number}" for number in range(7)), "A0", "A0", "AＺ", "A𝒳", None]
USER_IDS = [417] * 4 + [1, 2, 3, 4, -5, 2**40]
PAGES = ["NextSong"] * 9 + [
    "nextsong",
    "Home",
    "Like",
    "Dislike",
    "Advert",
    "Upgrade",
    "ConfirmUpgrade",
    None,
]
LEVELS = ["free", "free", "paid", "paid", "Paid", None]
LOCATIONS = ["Here", "Here", "There", "here", "", None]
USER_AGENTS = ["Mobile/1", '"autoMOBILE"', "MOBİLE", "Desktop", "", None]
LENGTHS = [200.0, 200.0, 201.5, 203.5, 205.6, 0.4, 0.0, -1.0, 86_400.0, 86_400.5, None]
IMPLAUSIBLE_TIMESTAMPS = [
    0,
    -1,
    -1_500,
    999,
    CALENDAR_START_MS + 9 * DAY_MS,
    CALENDAR_END_MS - 9 * DAY_MS,
]
EDGE_CASE_TIMESTAMPS = [
    *IMPLAUSIBLE_TIMESTAMPS,
    None,
    CALENDAR_START_MS - 1,
    CALENDAR_END_MS,
    2**63 - 1,
    -(2**63),
]
COORDINATES = [
    (10.0, 179.99),
    (10.0, -179.99),
    (89.9, 0.0),
    (89.9, 180.0),
    (10.1, 180.0),
    (91.0, 0.0),
    (None, 5.0),
]
EDGE_CASE_BODIES = [
    "",
    "  ",
    "[]",
    "null",
    '{"ts": 1',
    "{} {}",
    '{"ts": "soon", "status": 1.5, "year": "MMXX"}',
    '{"status": 99999999999, "year": 1999.5}',
    '{"userId": " 7 ", "ts": "5", "song": 1999, "title": 1999, "duration": " 1.5 ", "Page": "x"}',
    '{"extra": {"ts": "x"}, "flags": [1], "beta": true}',
    json.dumps(
        {"song": "é" * 129, "title": "a" + "🎵" * 70, "song_id": "S1", "duration": 1}
    ),
]


def write(output_dir: Path, seed: int = 0) -> str:
    """Write all eight input tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    close_account_event = {"user_id": 3, "page": "CloseAccount"}
    return write_tables(
        output_dir,
        staging_events=_add_duplicates(rng, [*events(rng, 700), close_account_event]),
        staging_songs=_add_duplicates(rng, [_generate_song(rng) for _ in range(45)]),
        log_lines=_generate_log_lines(rng),
        song_files=_generate_song_files(rng),
        past_songplays=_generate_songplays(rng),
        past_users=[row for row in events(rng, 14) if row["user_id"] is not None],
        past_songs=list(
            filter(_is_complete_song, (_generate_song(rng) for _ in range(20)))
        ),
        past_artists=[
            {
                "artist_id": rng.choice(ARTIST_IDS[:-1]),
                "name": rng.choice(ARTIST_NAMES[:-1]),
            }
            for _ in range(8)
        ],
    )


def events(rng: random.Random, count: int) -> list[dict]:
    """Generate unordered staging events with timestamps clustered around midnight on a few dates."""

    def generate_timestamp() -> int | None:
        midnight_ms = NEW_YEAR_MS + rng.choice([-40, -9, -2, -2, 0, 5]) * DAY_MS
        valid_ts = (
            midnight_ms
            - HOUR_MS
            + rng.randrange(120) * MINUTE_MS
            + rng.choice([0, 0, 0, 1])
        )
        return rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.08 else valid_ts

    return [
        {
            "artist": rng.choice(ARTIST_NAMES),
            "first_name": rng.choice(["Ann", "Ann", "Ｚ", "𝒳", None]),
            "gender": rng.choice(["F", "M", "m", "", None]),
            "item_in_session": rng.choice([*range(30), 2**31 - 1, -(2**31), None]),
            "last_name": rng.choice(["Lee", None]),
            "length": rng.choice(LENGTHS),
            "level": rng.choice(LEVELS),
            "location": rng.choice(LOCATIONS),
            "page": rng.choice(PAGES),
            "registration": rng.choice(
                [float(NEW_YEAR_MS - rng.randrange(65) * DAY_MS), 1e300, -1e300, None]
            ),
            "session_id": rng.choice([1, 1, 2, 3, None]),
            "song": rng.choice(TITLES),
            "status": rng.choice([200, 200, 399, 400, 500, None]),
            "ts": generate_timestamp(),
            "user_agent": rng.choice(USER_AGENTS),
            "user_id": rng.choice([*USER_IDS, None]),
        }
        for _ in range(count)
    ]


def _generate_song(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    return {
        "artist_id": rng.choice(ARTIST_IDS),
        "artist_latitude": latitude,
        "artist_location": rng.choice(LOCATIONS),
        "artist_longitude": longitude,
        "artist_name": rng.choice(
            [name for name in ARTIST_NAMES if name != "Nobody"][3:]
        ),
        "duration": rng.choice(LENGTHS),
        "song_id": rng.choice(SONG_IDS),
        "title": rng.choice(
            [title for title in TITLES if title not in ("Lost", "Hti")][4:]
        ),
        "year": rng.choice([0, -3, 1989, 1990, 1999, 2000, None]),
    }


def _generate_songplays(rng: random.Random) -> list[dict]:
    dates = [
        datetime(2024, 7, 30) + timedelta(day_offset)
        for day_offset in (0, 1, 2, 3, 8, 16, 50)
    ]
    plays = [
        {
            "start_time": rng.choice(dates) + timedelta(hours=rng.randrange(24)),
            "user_id": rng.choice(USER_IDS),
            "level": rng.choice(LEVELS),
            "song_id": rng.choice(SONG_IDS),
            "artist_id": rng.choice(ARTIST_IDS),
            "session_id": rng.choice([1, 1, *range(2, 9), None]),
            "location": rng.choice(LOCATIONS),
            "user_agent": rng.choice(USER_AGENTS),
        }
        for _ in range(400)
    ]
    return [
        {**play, "songplay_id": 3 * i}
        for i, play in enumerate(_add_duplicates(rng, plays))
    ]


def _generate_log_lines(rng: random.Random) -> list[dict]:
    records = [
        {LOG_FORMAT.keys[name][0]: value for name, value in event.items()}
        for event in events(rng, 120)
    ]
    bodies = _add_duplicates(rng, [*map(json.dumps, records), *EDGE_CASE_BODIES])
    file_names = [
        "02/2025-02-27-a",
        "02/2025-02-30-a",
        "03/2025-03-02-a",
        "03/2025-03-20-a",
        "03/undated",
    ]
    lines = [
        {"file_path": f"logs/2025/{rng.choice(file_names)}.json", "body": body}
        for body in bodies
    ]
    lines += [
        {"file_path": "logs/2025/03/2025-03-03-blank.json", "body": ""},
        {
            "file_path": "logs/2025/03/2025-03-04-clean.json",
            "body": json.dumps(records[0]),
        },
    ]
    return [{**line, "line_no": line_no} for line_no, line in enumerate(lines, start=1)]


def _generate_song_files(rng: random.Random) -> list[dict]:
    songs = [
        *(_generate_song(rng) for _ in range(25)),
        {**_generate_song(rng), "song_id": "S99", "title": "Lost", "duration": 1.0},
    ]
    bodies = [
        *(json.dumps(song, indent=rng.choice([None, 1])) for song in songs),
        *EDGE_CASE_BODIES,
    ]
    return [
        {"file_path": f"songs/A/B/C/{i}.json", "body": body}
        for i, body in enumerate(bodies)
    ]


def _is_complete_song(row: dict) -> bool:
    return None not in (row["song_id"], row["title"], row["duration"])


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
