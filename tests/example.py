"""Sixteen synthetic feed lines, a flight log and a watch list, with hand-computed results."""

from datetime import datetime

from tests.support import make_feed_line


def make_timestamp(day: int, hour: int, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute, second)


LINES = [
    (1, make_feed_line(callsign="TEST1   "), make_timestamp(1, 10)),
    (
        2,
        make_feed_line(altitude="8000", lat="41.0", lon="-105.0"),
        make_timestamp(1, 10, 5),
    ),
    (
        3,
        make_feed_line(ground_speed="120.5", track="270.0", vertical_rate="-64.5"),
        make_timestamp(1, 10, 30),
    ),
    (4, make_feed_line(callsign="TEST1   "), make_timestamp(1, 11)),
    (5, make_feed_line(callsign="TEST1   "), make_timestamp(2, 2)),
    (
        6,
        make_feed_line(
            message_type="SG",
            hex_ident="a061d9",
            generated_date="2024-1-3",
            squawk="0400",
        ),
        make_timestamp(3, 12),
    ),
    (
        7,
        make_feed_line(hex_ident="A0025A", lat="0.0", lon="-105.0"),
        make_timestamp(1, 10, 10),
    ),
    (
        8,
        make_feed_line(hex_ident="ADF7C8", lat="40.0", lon="-105.0"),
        make_timestamp(1, 10, 15),
    ),
    (
        9,
        make_feed_line(hex_ident="7C0001", lat="-33.9", lon="151.2"),
        make_timestamp(1, 10, 20),
    ),
    (
        10,
        make_feed_line(hex_ident="A00001", flight_id="", generated_time="3:25:00"),
        make_timestamp(1, 10, 25),
    ),
    (11, make_feed_line()[:35], make_timestamp(1, 10, 26)),
    (12, make_feed_line() + ",0", make_timestamp(1, 10, 26, 1)),
    (13, make_feed_line(altitude="x"), make_timestamp(1, 10, 26, 2)),
    (14, make_feed_line(flight_id="111111"), make_timestamp(1, 10, 26, 3)),
    (15, make_feed_line(lat="41.0"), make_timestamp(1, 10, 26, 4)),
    (16, make_feed_line(generated_date=""), make_timestamp(1, 10, 26, 5)),
]

REJECT_REASONS = ["field_count"] * 2 + [
    "bad_number",
    "out_of_range",
    "lat_without_lon",
    "bad_header",
]

FLIGHTS = [
    (1, "N12345", "pilot_a", make_timestamp(1, 10), make_timestamp(1, 11)),
    (2, "N12345", "pilot_b", make_timestamp(1, 10, 20), make_timestamp(1, 10, 40)),
    (3, "N10", "pilot_c", make_timestamp(1, 10), None),
    (4, None, "pilot_d", make_timestamp(1, 0), make_timestamp(1, 23, 59)),
]

WATCHLIST = [("N10", True), ("N12345", False), ("N1", None), ("N2", True)]

LINE_ID_BY_ARRIVAL = {arrival: line_id for line_id, _, arrival in LINES}
