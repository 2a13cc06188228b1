"""Generate a small test dataset of edge cases and malformed rows.

All data is synthetic, including the deliberately corrupted text and bytes.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import add_rows, utc_timestamp

HUB_ID = 1
DEVICE_IDS = [HUB_ID, HUB_ID, HUB_ID, 2, 3, 4, 5, 6, -7, 2**40]

# Boundaries for the year filter, DST transitions, the time window, and night and noon cutoffs.
BOUNDARY_TIMESTAMPS = [
    utc_timestamp(text)
    for text in (
        "2023-01-01 00:00",
        "2023-12-31 16:00",
        "2024-03-10 07:00",
        "2024-10-01 00:00",
        "2024-10-29 00:00",
        "2024-11-03 06:00",
        "2024-11-04 16:00",
        "2024-11-04 17:00",
        "2024-11-05 18:00",
        "2024-11-06 00:00",
    )
]

INVALID_TIMESTAMPS = [
    "",
    "2024-11",
    "2024-11-04",
    "2024-11-04 16:00:00",
    "2024-11-04T16:00:00",
    "2024-11-04 16:00:00Z",
    "2024-11-04t16:00:00z",
    "2024-11-04T16:00:1 Z",
    "2024-11-04T16:00:1.Z",
    "2024-11-04T16:00:1ZZ",
    "2024-11-4T16:00:000Z",
    " 024-11-04T16:00:00Z",
    "0000-11-04T16:00:00Z",
    "2024-11-04T24:00:00Z",
    "2024-11-04T16:60:00Z",
    "2024-11-04T16:00:60Z",
    "2023-02-29T16:00:00Z",
    "2024-11-04T16:00:00.5Z",
    "2024-11-04T16:00:00+18:01",
    "2024-11-04T16:00:00+05:60",
    "2024-11-04T16:00:00+0530",
    "2024-11-04T16:00:00Z ",
    "２０２４-11-04T16:00:00Z",
    "2024-11-04T16:02024-11-04T16:00:00Z",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-11-05T10:00:00+18:00",
    "2024-10-28T06:00:00-18:00",
    "2024-10-29T05:29:59.999+05:30",
    "2024-11-04T16:00:00-00:00",
    "2024-02-29T23:59:59.999Z",
    "1969-12-31T23:59:59.500Z",
    "1970-01-01T00:00:23Z",
    "1901-06-01T12:00:00Z",
    "2025-01-02T03:04:05Z",
]
INVALID_COUNTS = [
    "",
    "0",
    "-3",
    "+3",
    " 3",
    "3 ",
    "3.0",
    "32768",
    "9" * 30,
    '"3',
    '""3""',
    "3,",
    "x",
]
MALFORMED_LINES = [
    b"datetime,rotations",
    b"\x00" * 70_000,
    b",",
    b'"',
    b"\\x00",
    b"\x85",
]
EDGE_CASE_COUNTS = ['"6"', "007", "0" * 40 + "5", "32767", "1\x003"]


def _format_timestamp(ts: datetime) -> str:
    timespec = "milliseconds" if ts.microsecond else "seconds"
    return ts.isoformat(timespec=timespec).replace("+00:00", "Z")


def _truncate_to_hour(ts: datetime) -> datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def make_raw_reading(
    device_id: int, raw_ts: str | None, count: int | None, file_ts: datetime
) -> tuple:
    """Build a ``readings`` row whose file hour and date columns are derived from ``file_ts``."""
    return (
        device_id,
        raw_ts,
        count,
        _truncate_to_hour(file_ts),
        file_ts.year,
        file_ts.month,
        file_ts.day,
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for boundary in BOUNDARY_TIMESTAMPS:
        for device_id in rng.sample(DEVICE_IDS, 6):
            event_time = boundary - timedelta(seconds=rng.choice([0, 90, 180, 600]))
            for _ in range(12):
                count = rng.choice([1, 40, 90, 800, 2372, 2373, 32767, 0, -5, None])
                rows.append(
                    make_raw_reading(
                        device_id, _format_timestamp(event_time), count, event_time
                    )
                )
                event_time += timedelta(
                    seconds=rng.choice([0, 0.001, 59.999, 60, 90, 90.001, 3600])
                )
    for device_id in (2, 3):
        for days_ago in range(30):
            event_time = utc_timestamp("2024-11-06 03:00") - timedelta(
                days=days_ago + 12 * (device_id - 2)
            )
            count = rng.choice([0, 24, 25, 100, 100, 100, 100, 300, 301])
            rows.append(
                make_raw_reading(
                    device_id, _format_timestamp(event_time), count, event_time
                )
            )
    for raw_ts in [
        *INVALID_TIMESTAMPS,
        None,
        "2024-11-04T16:00:00Z\n",
        *EDGE_CASE_TIMESTAMPS * 3,
    ]:
        rows.append(
            make_raw_reading(
                rng.choice(DEVICE_IDS), raw_ts, 11, rng.choice(BOUNDARY_TIMESTAMPS)
            )
        )
    rows += [
        make_raw_reading(
            4, "2024-11-04T20:00:00Z", 13, utc_timestamp("2022-12-31 23:00")
        ),
        make_raw_reading(8, "2024-11", 5, BOUNDARY_TIMESTAMPS[0]),
        make_raw_reading(
            9, "2024-11-05T01:00:00Z", 1, utc_timestamp("2024-11-05 01:00")
        ),
    ]
    # Duplicate one hub row so that its total mileage exceeds half the Earth's circumference.
    rows += [
        make_raw_reading(HUB_ID, "2024-11-04T16:00:00Z", 32767, BOUNDARY_TIMESTAMPS[6])
    ] * 1000
    rng.shuffle(rows)
    return rows


def _generate_pulses(rng: random.Random) -> list[tuple]:
    gaps = [0, 0.001, 0.04, 0.099, 0.1, 1, 10, 10.001, 60, 180, 180.001, 1500]
    delays = [0, 1, 1, 1, 599, 600, 600.001, 30 * 3600, -90, -3 * 3600]
    rows = []
    for boundary in BOUNDARY_TIMESTAMPS[4:8]:
        for device_id in rng.sample(DEVICE_IDS, 5):
            event_time = boundary - timedelta(seconds=rng.choice([0, 10, 60, 1800]))
            for _ in range(60):
                received_at = event_time + timedelta(seconds=rng.choice(delays))
                ts = None if rng.random() < 0.03 else event_time
                rows.append(
                    (
                        device_id,
                        ts,
                        rng.choice([1, 1, 1, 1, 0, 0, 2, None]),
                        received_at,
                    )
                )
                event_time += timedelta(seconds=rng.choice(gaps))
    now = max(row[3] for row in rows)
    rows += [
        (8, now - timedelta(minutes=10), 0, now),
        (9, now - timedelta(minutes=10), 1, now),
        (10, now - timedelta(minutes=10, milliseconds=1), 1, now),
        (11, None, 1, now + timedelta(hours=1)),
    ]
    return sorted(rows, key=lambda row: row[3])


def _generate_file_content(rng: random.Random, hour: datetime) -> bytes:
    def random_timestamp() -> str:
        return _format_timestamp(
            hour + timedelta(seconds=rng.choice([0, 7, 61.5, 3599, 3599.999]))
        )

    def random_line() -> bytes:
        return rng.choice(
            [
                *(
                    f"{random_timestamp()},{rng.randint(1, 99)}".encode()
                    for _ in range(6)
                ),
                f'"{random_timestamp()}",{rng.choice(EDGE_CASE_COUNTS)}'.encode(),
                f"{random_timestamp()},{rng.choice(INVALID_COUNTS)}".encode(),
                f"{rng.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)},4".encode(),
                f"{_format_timestamp(hour + timedelta(hours=1))},4".encode(),
                f"{random_timestamp()},12"[: rng.randint(1, 23)].encode()
                + f"\x00\x00{random_timestamp()},9".encode(),
                rng.choice([b"\xff\xfe", b"\xe2\x82", b"\xef\xbb\xbf"])
                + f"{random_timestamp()},8".encode(),
                rng.choice(MALFORMED_LINES),
            ]
        )

    line_endings = [b"\n", b"\n", b"\n", b"\r\n", b"\r", b"\n\n", b""]
    return b"".join(
        random_line() + rng.choice(line_endings)
        for _ in range(rng.choice([0, 1, 5, 12]))
    )


def _generate_hour_files(rng: random.Random) -> list[tuple]:
    invalid_names = [
        "notes.txt",
        ".csv",
        "2024-11-04.csv",
        "2024-11-04-24.csv",
        "2023-02-29-01.csv",
        "2024-11-04-16.CSV",
        "2024-11-04-16.old.csv",
        "2024-11-04-16.csv\n",
    ]
    rows = []
    for file_id in rng.sample(range(-50, 1000), 200):
        hour = rng.choice(BOUNDARY_TIMESTAMPS) - timedelta(
            hours=rng.choice([0, 0, 1, 5])
        )
        name = (
            rng.choice(invalid_names)
            if rng.random() < 0.1
            else f"{hour:%Y-%m-%d-%H}.csv"
        )
        received_at = hour + timedelta(
            seconds=rng.choice([10.5, 3600 + 660.9, 3600 + 661, 90_000])
        )
        rows.append(
            (
                file_id,
                rng.choice([*DEVICE_IDS, 12]),
                name,
                received_at,
                _generate_file_content(rng, hour),
            )
        )
    return rows


MARKERS = [
    (HUB_ID, "2024-11-05-18"),
    (2, "2024-11-04-17"),
    (3, "2024-11-04"),
    (4, "2024-11-04-1"),
    (5, None),
    (6, "\x00" * 13),
    (-7, "2024-11-05-18\n"),
    (2**40, "2030-01-01-00"),
    (13, "2024-02-30"),
]


def _generate_stored_files(rng: random.Random) -> list[tuple]:
    stored_at = BOUNDARY_TIMESTAMPS[-1]
    files = [
        (
            device_id,
            f"rotations/{hour:year=%Y/month=%m/day=%d/%Y-%m-%d-%H}.csv",
            _generate_file_content(rng, hour),
        )
        for device_id in sorted(set(DEVICE_IDS))
        for hour in [
            *BOUNDARY_TIMESTAMPS,
            utc_timestamp("2024-07-01 00:00"),
            utc_timestamp("2024-10-31 11:00"),
        ]
    ]
    corrupt_line = b"2024-10-31T12:00:00Z,1\x00\n"
    duplicate_lines = b"2024-11-05T01:00:00Z,1\n" * 2
    files += [
        (
            2,
            "rotations/year=2024/month=10/day=31/2024-10-31-12.csv",
            corrupt_line + b"," * 30_000,
        ),
        (2, "rotations/year=2024/month=06/day=30/2024-06-30-11.csv", b"\x00\x00"),
        (2, "rotations/year=2024/month=10/day=30/2024-10-31-02.csv", corrupt_line),
        (2, "rotations/year=2024/month=09/day=31/2024-09-31-02.csv", corrupt_line),
        (2, "rotations/year=2024/month=10/day=31/2024-10-31-02.csv.bak", corrupt_line),
        (2, "rotations/2024-10-31-02.csv", corrupt_line),
        (2, "", corrupt_line),
        (9, "rotations/year=2024/month=11/day=05/2024-11-05-01.csv", duplicate_lines),
    ]
    return [
        (n, device_id, key, stored_at, content)
        for n, (device_id, key, content) in enumerate(files)
    ]


DEVICES = [
    (HUB_ID, " hub ", "hamster", "America/New_York", "0", "0"),
    (2, 'Zoë "Z", Jr.\n', "mouse", "Asia/Kathmandu", "+0.01", "179.99"),
    (3, "", None, "Nowhere/Burrow", "89.95", "0"),
    (4, None, "all", "America/St_Johns", "-90", "-180"),
    (5, "five", "unknown", "+05:00", "0.0", "-0"),
    (6, "six", "mouse", "europe/berlin", "0,5", "NaN"),
    (8, "never ran", "degu", None, "0", "0.5"),
    (9, "nine", "hamster", "Australia/Lord_Howe", "90.1", "1e1"),
    (2**40, "far", "hamster", "Africa/Monrovia", "-45", "-120"),
]


def _generate_places(rng: random.Random) -> list[tuple]:
    coords = [
        (0, 0),
        (0, 0),
        (0, 0.5),
        (0, 1),
        (0, -1),
        (0, 180),
        (0, -180),
        (90, 10),
        (-90, 0),
    ]
    for lat, lon, lon_spread in [(0, 0, 1), (0, 180, 1), (89.5, 0, 180)] * 40:
        jittered_lon = lon + rng.uniform(-lon_spread, lon_spread)
        coords.append(
            (
                round(lat + rng.uniform(-0.5, 0.5), 3),
                round((jittered_lon + 180) % 360 - 180, 3),
            )
        )
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    coords += [(0.1, 0.1)] * 8 + [(None, 0), (0, 181), (float("nan"), 0)]
    ids = rng.sample(range(1, 400), len(coords))
    names = ["Town", 'Ö, "old"', "", None]
    wiki_ids = ["W1", "W2", "W3", "W4", "W5", None]
    return [
        (place_id, rng.choice(names), *coord, rng.choice(wiki_ids))
        for place_id, coord in zip(ids, coords)
    ]


def _generate_articles() -> list[tuple]:
    def make_link(site: str, title: str | None, url: str | None) -> dict:
        return {"site": site, "title": title, "url": url}

    enwiki_link = make_link("enwiki", "Town", "https://en.example.org/Town")
    return [
        (
            "W1",
            [
                make_link("enwikivoyage", "Trip", "u"),
                make_link("enwiki", "No url", None),
                None,
                enwiki_link,
            ],
        ),
        ("W2", [make_link("enwiki", None, "https://en.example.org/2"), enwiki_link]),
        ("W3", []),
        ("W4", None),
    ]


def _generate_responses(rng: random.Random, places: list[tuple]) -> list[tuple]:
    def random_entry() -> object:
        place_id, name, lat, lon, wiki_id = rng.choice(places[:12])
        fields = {
            "id": rng.choice(
                [place_id] * 6 + [1000, 1001, str(place_id), 5.0, True, None]
            ),
            "name": rng.choice([name, name, 'Neu \\ "ß" 🐹', 7, ["x"], None]),
            "latitude": rng.choice(
                [lat, lat, lat, 1e-7, 12.345678901234, 91, "1.5", None]
            ),
            "longitude": rng.choice([lon, lon, lon, -180]),
            "wikiDataId": rng.choice([wiki_id, wiki_id, "W9", {"a": 1}]),
        }
        return rng.choice([fields] * 8 + [{}, None, 3])

    def random_body() -> str | None:
        last_link = {
            "rel": "last",
            "href": rng.choice(["/b", "/b", "/b", "/a", "/B", None, 5]),
        }
        links = rng.choice(
            [
                [{"rel": "first", "href": "/a"}, 1, last_link, last_link],
                [last_link],
                [],
                "last",
            ]
        )
        data = rng.choice(
            [[random_entry() for _ in range(3)]] * 4 + [[], None, {"id": 1}]
        )
        text = json.dumps(
            {"data": data, "links": links}, ensure_ascii=rng.random() < 0.5
        )
        malformed_bodies = [
            text[:-1],
            text + "]",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
            "",
            None,
        ]
        return (
            rng.choice(malformed_bodies)
            if rng.random() < 0.2
            else rng.choice([text, f" {text}\n"])
        )

    return [
        (
            response_id,
            rng.choice([0, rng.randrange(60)]),
            rng.choice(DEVICE_IDS),
            rng.choice(BOUNDARY_TIMESTAMPS[:3]),
            rng.choice(["/a", "/b"]),
            rng.choice([200] * 8 + [429, None]),
            random_body(),
        )
        for response_id in range(400)
    ]


def _generate_measurements(rng: random.Random) -> list[tuple]:
    times = [
        None,
        *BOUNDARY_TIMESTAMPS,
        *(boundary + timedelta(seconds=90) for boundary in BOUNDARY_TIMESTAMPS),
    ]
    sizes = [1, 6.5, 11, 60, 0, 0.99, 216, None, float("nan")]
    return [
        (
            measurement_id,
            rng.choice(DEVICE_IDS[:-2]),
            rng.choice(times),
            rng.choice(sizes),
        )
        for measurement_id in rng.sample(range(500), 60)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    bounds = [None] + [
        datetime.fromisoformat(text)
        for text in (
            "1900-01-01 00:00",
            "2024-03-10 02:30",
            "2024-11-03 01:00",
            "2024-11-03 01:00:00.000001",
            "2024-11-04 11:00",
            "2024-11-04 11:59:59.999999",
            "2024-11-04 12:00",
            "2024-11-20 00:00",
        )
    ]
    return [
        (
            request_id,
            rng.choice([*DEVICE_IDS, 99]),
            rng.choice(bounds),
            rng.choice(bounds),
        )
        for request_id in range(300)
    ]


def _generate_sessions(rng: random.Random) -> list[tuple]:
    times = [*BOUNDARY_TIMESTAMPS, None]
    return [
        (n, rng.choice(DEVICE_IDS), rng.choice(times), rng.choice(times))
        for n in range(20)
    ]


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    places = _generate_places(rng)
    return {
        "readings": _generate_readings(rng),
        "pulses": _generate_pulses(rng),
        "hour_files": _generate_hour_files(rng),
        "markers": list(MARKERS),
        "stored_files": _generate_stored_files(rng),
        "devices": list(DEVICES),
        "wheel_measurements": _generate_measurements(rng),
        "range_requests": _generate_requests(rng),
        "place_responses": _generate_responses(rng, places),
        "places": places,
        "place_articles": _generate_articles(),
        "backup_files": _generate_stored_files(rng),
        "feed_sessions": _generate_sessions(rng),
    }


def write(data_dir: Path, seed: int = 0) -> None:
    """Generate all input tables and write them to ``data_dir``."""
    for name, rows in generate_tables(seed).items():
        add_rows(data_dir, name, rows)
