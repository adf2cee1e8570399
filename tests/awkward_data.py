"""A small synthetic test dataset with many edge cases.

Timestamps fall on and one microsecond either side of every threshold, positions cluster around the
receiver, the antimeridian and a pole, and every column has nulls and the extreme values of its type.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from skyledger.schemas import WIRE
from tests.support import START, make_feed_line, write_dataset

NAN, INF = float("nan"), float("inf")
TICK = timedelta(microseconds=1)

ADDRESSES = ["A061D9"] * 6 + [
    "a061d9",
    "A0025A",
    "A0025A",
    "ADF7C8",
    "A00001",
    "7C0001",
    "A05ED9",
]
EDGE_CASE_ADDRESSES = [
    *(None, "", " A061D9", "~A00001", "A0000G"),
    *("A00000", "AFFFFF", "A061D9\n", "-A0001", "é"),
]
TAILS = ["N12345"] * 4 + [
    "N10",
    "N1",
    "N123AB",
    "N2",
    "N",
    "N113XD",
    "n12345",
    "N1 ",
    "",
    None,
]
CALLSIGNS = [
    "ABC12   ",
    "abc12",
    " XYZ9",
    "XYZ77",
    "N12345",
    "n10 ",
    "   ",
    '"Q"',
    "É1",
    None,
]
POSITIONS = [
    *((40.0, -105.0), (40.02, -105.01), (40.3, -104.6)),
    *((0.0, 179.999), (0.0, -179.999), (89.999, 10)),
]
EDGE_CASE_COORDINATES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -33.9,
    85.0,
    90.0,
    106.0,
    180.0,
    -180.0,
    255.0,
]

EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "0",
        "-1",
        "+7",
        "007",
        "0400",
        "32767",
        "32768",
        "-32768",
        "29999",
        "2147483648",
    ),
    *(
        "9" * 40,
        "1.5",
        "-64.5",
        ".5",
        "5.",
        ".",
        "1e3",
        "1E+2",
        "1e",
        "1e39",
        "1e999",
        "32767.5",
    ),
    *("nan", "inf", "1_0", "1.5d", "0x1", " 1", "١", "x", '"a"', "é", "a\rb", "1\n"),
    *(
        "2024/02/29",
        "2023/02/29",
        "2024-1-5",
        "2024/1-05",
        "2024/13/01",
        "2024/04/31",
        "24/01/01",
    ),
    *(
        "0000/01/01",
        "2024",
        "3:04:05",
        "23:59:59.999999",
        "24:00:00",
        "03:04",
        "03:04:05.",
    ),
    *("03:04:05.1234567", "03:60:00"),
]

UPLOADS = [
    *(
        (1, "N7", True),
        (1, "n10", None),
        (2, "N8", True),
        (2, None, True),
        (3, "N10", True),
    ),
    *((4, "N9", True), (4, "N9", True), (5, "N8", False), (6, "", False)),
]

AIRFIELDS = [
    (7, "Twin", 40.02, -105.0),
    (3, "Twin", 40.02, -105.0),
    (4, "Far", 40.36, -104.6),
    (5, "Seam", 0.0, 180.0),
    (6, "Pole", 90.0, 0.0),
    (1, "Lost", 40.0, None),
    (2, "Wrapped", 40.0, 255.0),
]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    times = _generate_timestamps(rng, 900)
    lines = _generate_lines(rng)
    return write_dataset(
        folder,
        squitters=_generate_messages(rng, times),
        feed_lines=[
            (line_id, text, rng.choice(times)) for line_id, text in enumerate(lines)
        ],
        feed_reads=_generate_reads(rng, lines, times),
        flight_log=[
            (3 * index - 5, *_generate_flight(rng, times)) for index in range(90)
        ],
        flight_entries=_generate_flight_entries(rng, times),
        plane_tracker=[
            ("N12345", False),
            ("N10", True),
            ("N1", None),
            ("N", True),
            ("n2", True),
        ],
        tracker_uploads=UPLOADS,
        tracker_changes=_generate_watchlist_changes(rng, times),
        fleet=[
            (rng.choice(TAILS), rng.choice(["Ada", "ada", None]), "piston")
            for _ in range(25)
        ],
        airfields=AIRFIELDS,
    )


def _generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    thresholds = [timedelta(minutes=minutes) for minutes in (2, 5, 10, 15, 60, 180)]
    times = [START]
    for index in range(1, count):
        step = timedelta(seconds=rng.choice([1, 4, 10, 10, 30, 60]))
        if rng.random() < 0.06:
            step = rng.choice(thresholds)
        if index % 200 == 0:
            step = timedelta(days=rng.choice([1, 7, 9]))
        times.append(times[-1] + step)
    return [time + rng.choice([0, 0, 0, 0, 1, -1]) * TICK for time in times]


def _generate_messages(rng: random.Random, times: list[datetime]) -> list[dict]:
    rows = [
        _generate_message(rng, index, time)
        for index, time in enumerate(times)
        for _ in range(rng.choice([1, 2, 4]))
    ]
    rows += rng.sample(rows, 100) + [rows[0]] * 50
    rng.shuffle(rows)
    return rows


def _generate_message(rng: random.Random, index: int, time: datetime) -> dict:
    def sample_value(fill_rate: float, value, edge_cases: list):
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.04
            else value if rng.random() < fill_rate else None
        )

    lat, lon = (
        POSITIONS[index // 25 % len(POSITIONS)] if rng.random() < 0.95 else POSITIONS[0]
    )
    generated_at = time - timedelta(
        hours=7, seconds=rng.choice([0, 0, 0.5, 60, 60.5, 61])
    )
    time_of_day = generated_at.strftime("%H:%M:%S.%f")
    return {
        "message_type": sample_value(1, "MSG", [None, "A,B"]),
        "transmission_type": sample_value(1, rng.randint(1, 3), [None]),
        "session_id": 1,
        "aircraft_id": 1,
        "hex_ident": sample_value(1, rng.choice(ADDRESSES), EDGE_CASE_ADDRESSES),
        "generated_date": sample_value(
            1, generated_at.date(), [None, date(1970, 1, 1)]
        ),
        "generated_time": sample_value(
            1, time_of_day, [None, "24:00:00.000000", "3:04:05"]
        ),
        "logged_date": generated_at.date(),
        "logged_time": time_of_day,
        "callsign": rng.choice(CALLSIGNS) if rng.random() < 0.2 else "",
        "altitude": sample_value(
            0.7, rng.choice([7000, 7500, 7501, 8000]), [-(2**31), 2**31 - 1, -1]
        ),
        "ground_speed": sample_value(
            0.4, rng.choice([0.0, 99.9, 250.5]), [NAN, INF, 3e38]
        ),
        "track": sample_value(
            0.6, 22.5 * index % 360, [NAN, -1.0, 0.0, 180.0, 360.0, 361.0]
        ),
        "lat": sample_value(0.7, lat - rng.randrange(4) / 200, EDGE_CASE_COORDINATES),
        "lon": sample_value(0.95, lon, EDGE_CASE_COORDINATES),
        "vertical_rate": sample_value(
            0.4, [300, 301, -300, -301][index // 40 % 4], [-32768, 32767]
        ),
        "squawk": sample_value(0.2, rng.choice([0, 400, 1200]), [7500, 7600, 7700, -1]),
        "emergency": sample_value(0.3, 0, [-1, 1]),
        "is_on_ground": sample_value(0.6, -(index // 12 % 2), [0, 1]),
        "parsed_time": sample_value(
            1, time, [None, time, datetime(1969, 12, 31, 23, 59, 59)]
        ),
    }


def _generate_lines(rng: random.Random) -> list[str | None]:
    valid_position = {"lat": "40.5", "lon": "-105.5"}
    lines = [
        make_feed_line(**valid_position | {name: text})
        for name in WIRE.names
        for text in EDGE_CASE_FIELDS
    ]
    lines += [
        make_feed_line(hex_ident=rng.choice(ADDRESSES), callsign="ABC12   ") + "\r"
        for _ in range(99)
    ]
    lines += [
        make_feed_line(lat="x"),
        make_feed_line(lat="1", session_id=""),
        make_feed_line(logged_time="", squawk="99999"),
    ]
    lines += [
        None,
        "",
        "\r\r",
        " ",
        ",",
        make_feed_line() + ",",
        make_feed_line()[:9] + make_feed_line() + "\r" + make_feed_line(lat="x"),
    ]
    return lines + [make_feed_line() * 400, make_feed_line(callsign="z" * 40_000)]


def _generate_reads(
    rng: random.Random, lines: list[str | None], times: list[datetime]
) -> list[tuple]:
    encoded_lines = [text.encode() for text in lines[:-2] if text is not None]
    invalid_utf8 = [
        make_feed_line(callsign="é").encode("latin-1"),
        b"\xff",
        b"\xed\xa0\x80",
        b"\xc3\r\xa9",
    ]
    reads, read_id = [], -40
    for connection_id in range(4):
        payloads = (
            rng.sample(encoded_lines, 40)
            + invalid_utf8
            + [b"", b"\r", make_feed_line(callsign="é€").encode()]
        )
        stream = b"\r\n".join(rng.sample(payloads, len(payloads))) + b"\n" * (
            connection_id % 2
        )
        while stream:
            chunk_size = rng.choice([0, 1, 2, 30, 70, 400])
            read_id += rng.choice([1, 1, 900, 2**33])
            reads.append(
                (read_id, connection_id, stream[:chunk_size], rng.choice(times))
            )
            stream = stream[chunk_size:]
    return reads + rng.sample(reads, 9)


def _generate_flight(rng: random.Random, times: list[datetime]) -> tuple:
    start_index = rng.randrange(len(times) - 20)
    start = times[start_index]
    end = times[start_index + rng.randrange(-2, 20)]
    tail = rng.choice(TAILS)
    if tail not in ("N12345", "N1") and rng.random() < 0.3:
        end = rng.choice(
            [datetime(2025, 4, 1), datetime(2026, 3, 9), start + timedelta(hours=25)]
        )
    pilot = rng.choice(["Ada", " ada ", "ADA", "Émile", "", " ", None])
    return tail, pilot, rng.choice([start] * 9 + [None]), rng.choice([end] * 4 + [None])


def _generate_flight_entries(rng: random.Random, times: list[datetime]) -> list[tuple]:
    entry_ids = [-(2**63), 2**63 - 1, *range(-5, 20), *rng.sample(range(99, 2**50), 9)]
    log_ids = [None, None, 1, 4, 7, 8]
    return [
        (
            entry_id,
            rng.choice(log_ids),
            *_generate_flight(rng, times),
            rng.choice(times[:3]),
        )
        for entry_id in entry_ids
    ]


def _generate_watchlist_changes(
    rng: random.Random, times: list[datetime]
) -> list[tuple]:
    change_times = rng.sample(times, 25)
    states = [True, True, False, None]
    changes = [
        (
            change_id,
            rng.choice(TAILS),
            rng.choice(states),
            rng.random() < 0.2,
            rng.choice(change_times),
        )
        for change_id in range(80)
    ]
    return changes + changes[:9]
