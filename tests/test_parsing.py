"""Tests for feed line validation and casting. Lines are synthetic, many deliberately malformed."""

from datetime import UTC, date, datetime, timedelta

import pytest

from skyledger.operators import parsing
from skyledger.operators.reassembly import reassemble_lines
from skyledger.schemas import FEED_LINES, FEED_READS, SQUITTERS
from tests.example import LINES, REJECT_REASONS
from tests.support import RECEIVER, at, make_df, make_feed_line, collect_sorted_tuples

VALIDATION_CASES = [
    (
        make_feed_line(
            altitude="+7", track=".5", ground_speed="5.", lat="1e1", lon="-1E+1"
        ),
        None,
    ),
    (make_feed_line(lat="106", lon="255"), None),
    (make_feed_line(lon="5"), None),
    (
        make_feed_line(
            vertical_rate="32767.4", flight_id="-32768", altitude="2147483647"
        ),
        None,
    ),
    (make_feed_line(generated_date="2024/02/29", logged_date="2024-2/3"), None),
    (make_feed_line(altitude="1\r2"), None),
    (" ", "field_count"),
    (make_feed_line(callsign='"A,B"'), "field_count"),
    (make_feed_line(altitude="1.0"), "bad_number"),
    (make_feed_line(altitude=" 1"), "bad_number"),
    (make_feed_line(altitude="١"), "bad_number"),
    (make_feed_line(track="nan"), "bad_number"),
    (make_feed_line(track="1.5d"), "bad_number"),
    (make_feed_line(is_on_ground="0\n"), "bad_number"),
    (make_feed_line(lat="1", squawk="x", session_id=""), "bad_number"),
    (make_feed_line(lat="1", squawk="99999", session_id=""), "lat_without_lon"),
    (make_feed_line(squawk="99999", session_id=""), "bad_header"),
    (make_feed_line(squawk="99999", generated_date="2023/02/29"), "bad_header"),
    (make_feed_line(logged_date="0000/01/01"), "bad_header"),
    (make_feed_line(logged_time="24:00:00"), "bad_header"),
    (make_feed_line(logged_time="03:00:00.1234567"), "bad_header"),
    (make_feed_line(session_id="2147483648"), "out_of_range"),
    (make_feed_line(vertical_rate="32767.5"), "out_of_range"),
    (make_feed_line(track="1e39"), "out_of_range"),
    (make_feed_line(lat="1", lon="1e999"), "out_of_range"),
]


def make_feed_lines_df(spark, lines):
    return make_df(
        spark, [(line_id, text, at()) for line_id, text in enumerate(lines)], FEED_LINES
    )


@pytest.mark.parametrize("ending", ["", "\r"])
def test_parses_example_lines(spark, ending):
    lines = make_df(
        spark, [(n, text + ending, time) for n, text, time in LINES], FEED_LINES
    )
    messages = parsing.ingest(lines, RECEIVER, "arrival")
    assert messages.dtypes[2:] == [
        (field.name, field.dataType.simpleString()) for field in SQUITTERS
    ]
    assert parsing.count_ingested(messages).first().rows_added == 10

    rows = {row.line_id: row for row in messages.collect()}
    assert [rows[n].n_num for n in range(1, 11)] == ["N12345"] * 6 + [
        "N10",
        "N10",
        None,
        "N1",
    ]
    assert (rows[1].callsign, rows[3].vertical_rate) == ("TEST1   ", -65)
    assert (rows[6].message_type, rows[6].hex_ident, rows[6].squawk) == (
        "MSG",
        "a061d9",
        400,
    )
    assert rows[6].generated_date == date(2024, 1, 3)
    assert (rows[10].callsign, rows[10].flight_id, rows[10].distance_nm) == (
        "",
        None,
        None,
    )
    assert rows[10].generated_time == "03:25:00.000000"

    rejected = collect_sorted_tuples(
        parsing.get_rejected_messages(lines, "arrival"), "line_id", "value", "reason"
    )
    assert rejected == [
        (n, text + ending, reason)
        for (n, text, _), reason in zip(LINES[10:], REJECT_REASONS)
    ]


def test_each_line_is_ignored_accepted_or_rejected_with_first_failure_reason(spark):
    lines = make_feed_lines_df(
        spark, [text for text, _ in VALIDATION_CASES] + [None, "", "\r\r"]
    )
    accepted = [
        (line_id, None)
        for (line_id,) in collect_sorted_tuples(
            parsing.ingest(lines, RECEIVER), "line_id"
        )
    ]
    rejected = collect_sorted_tuples(
        parsing.get_rejected_messages(lines), "line_id", "reason"
    )
    assert sorted(accepted + rejected) == list(
        enumerate(reason for _, reason in VALIDATION_CASES)
    )


def test_rejects_exactly_the_invalid_calendar_dates(spark):
    dates = [
        f"{y}/{m:02}/{d:02}" for y in (2023, 2024) for m in range(14) for d in range(33)
    ]
    valid_dates = {
        f"{date(2023, 1, 1) + timedelta(days=n):%Y/%m/%d}" for n in range(731)
    }
    rejected = parsing.get_rejected_messages(
        make_feed_lines_df(spark, [make_feed_line(logged_date=day) for day in dates])
    )
    assert {
        dates[line_id] for (line_id,) in collect_sorted_tuples(rejected, "line_id")
    } == set(dates) - valid_dates


def test_arrival_time_defaults_to_current_utc_time(spark):
    before = datetime.now(UTC).replace(tzinfo=None)
    arrival_time = parsing.with_arrival_time(spark.range(1)).first().parsed_time
    assert before <= arrival_time <= datetime.now(UTC).replace(tzinfo=None)


def test_line_reassembly_is_independent_of_read_boundaries(spark):
    sent_lines = ["é€ one\r".encode(), b"", b"\xff two\r", b"x" * 40, b"unfinished"]
    stream = b"\n".join(sent_lines)
    read_sizes = (1, 2, 7, 100)
    reads = [
        (size * 1_000_000 + start * 1000, size, stream[start : start + size], at(start))
        for size in read_sizes
        for start in range(0, len(stream), size)
    ]
    lines = reassemble_lines(make_df(spark, reads + reads[::3], FEED_READS))
    actual = collect_sorted_tuples(
        lines.selectExpr("connection_id", "line_no", "binary(value)", "arrival")
    )

    end_offsets = [offset for offset, byte in enumerate(stream) if byte == 10] + [
        len(stream) - 1
    ]
    assert actual == [
        (size, line_no, text, at(end_offset // size * size))
        for size in read_sizes
        for line_no, (text, end_offset) in enumerate(
            zip(sent_lines, end_offsets), start=1
        )
    ]
