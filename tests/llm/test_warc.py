"""Tests for WARC archives and the capture index. Pages are synthetic; some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import shutil

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from skyledger.llm import capture_index
from skyledger.llm.capture_index import capture_histories, loser_tree_merge, url_key
from skyledger.llm.warc import (
    read_archives,
    read_crawl,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def round_trip_archives(spark, folder, pages, **options):
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        {"text": lit(1), "salt": lit("")}
    )
    write_archives(
        pages_df, str(folder), timestamp_seconds(-col("page_id") % 7 + 9), **options
    )
    return read_archives(spark, str(folder))


def make_warc_record(
    record_type,
    day,
    block,
    *extra_headers,
    content_type="application/http;msgtype=response",
):
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:uuid:00000000-0000-0000-0000-00000000000{day}>",
        f"WARC-Date: 2020-01-0{day}T00:00:00Z",
        "WARC-Target-URI: http://crawled.example/",
        f"Content-Type: {content_type}",
        f"Content-Length:{len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("least", [0, 4])
def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path, least):
    htmls = [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER, generate_text(1, 100_000)] * 3
    pages = [(i, f"http://é.example/{i}\r\nX: y", html) for i, html in enumerate(htmls)]
    records_df = round_trip_archives(
        spark, tmp_path, pages, min_revisit_bytes=least, archive_bytes=999
    )
    records_by_id = collect_by_id(records_df, "page_id")
    payloads = [(html or "").encode() for html in htmls]
    last_id_by_payload = {payload: i for i, payload in enumerate(payloads)}
    assert len(records_by_id) == len(pages)
    for i, payload in enumerate(payloads):
        row = records_by_id[i]
        is_revisit = last_id_by_payload[payload] != i and len(payload) >= least
        expected = (
            ("revisit", last_id_by_payload[payload], None)
            if is_revisit
            else ("response", None, payload)
        )
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
        assert (
            row["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert row["payload_bytes"] == len(payload)
        assert row["url"] == f"http://%C3%A9.example/{i}%0D%0AX:%20y"
        member = (tmp_path / row["archive"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        assert gzip.decompress(member).startswith(
            f"WARC/1.1\r\nWARC-Type: {expected[0]}".encode()
        )


def test_resolve_revisits_restores_all_payloads(spark, tmp_path):
    pages = [
        (i, "u", html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER] * 3)
    ]
    resolved_df = resolve_revisits(
        round_trip_archives(spark, tmp_path, pages, min_revisit_bytes=4)
    )
    assert collect_sorted_tuples(resolved_df, "page_id", "payload") == [
        (i, (h or "").encode()) for i, _, h in pages
    ]


def test_builds_capture_history_from_crawler_archives(spark, tmp_path):
    digest_header = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(b'old').digest()).decode()}"
    crawl_files = {
        "later crawl.warc.gz": [
            make_warc_record(
                "response", 3, b"HTTP/1.0 200 OK\nServer: \xff\nbroken\n\nnew\n\n"
            ),
            make_warc_record(
                "revisit", 2, b"", digest_header, "WARC-Refers-To: <urn:uuid:1>"
            ),
            make_warc_record("revisit", 4, b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        ],
        "first.warc.gz": [
            make_warc_record("warcinfo", 5, b"software: made up"),
            make_warc_record(
                "response", 6, b"crawled.example. IN A", content_type="text/dns"
            ),
            make_warc_record("request", 7, b"GET / HTTP/1.1\r\n\r\n"),
            make_warc_record(
                "response", 1, b"HTTP/1.1 200 OK\r\n\r\nold", digest_header
            ),
        ],
        "notes.txt": [b"no archive"],
    }
    for name, records in crawl_files.items():
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records)))

    history = capture_histories(
        resolve_revisits(read_crawl(spark, str(tmp_path)))
    ).collect()
    assert [(row.record_type, row.payload_bytes, row.payload) for row in history] == [
        ("response", 3, b"old"),
        ("revisit", None, b"old"),
        ("response", 5, b"new\n\n"),
        ("revisit", None, None),
    ]
    assert {(row.page_id, row.refers_to) for row in history} == {(None, None)}


def test_read_crawl_raises_when_records_share_gzip_member(spark, tmp_path):
    records = [
        make_warc_record("response", day, b"HTTP/1.1 200 OK\r\n\r\n") for day in (1, 2)
    ]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    with pytest.raises(PythonException, match="gzip member to itself"):
        read_crawl(spark, str(tmp_path)).collect()


def test_preserves_null_ids_and_duplicate_rows(spark, tmp_path):
    pages = [(None, None, "a"), (1, "u", "a"), (1, "u", "a"), (None, "v", "b")]
    records_df = capture_histories(round_trip_archives(spark, tmp_path, pages))
    assert collect_sorted_tuples(records_df, "page_id", "url", "refers_to") == [
        (None, "about:invalid", 1),
        (None, "v", None),
        *[(1, "u", None)] * 2,
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert capture_histories(round_trip_archives(spark, tmp_path, [])).collect() == []


def test_ignores_orphan_files_and_raises_on_truncated_archive(spark, tmp_path):
    records_df = round_trip_archives(spark, tmp_path, [(1, "u", generate_text(1, 500))])
    (archive,) = tmp_path.glob("*.warc.gz")
    shutil.copy(archive, tmp_path / "abandoned.warc.gz")
    assert records_df.count() == 1
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(PythonException, match="cut off"):
        records_df.collect()


def test_histories_are_globally_sorted_and_hot_url_spans_partitions(spark, tmp_path):
    urls = [
        f"https://s{i % 40}.example/{i % 3}" if i % 2 else "hot.example"
        for i in range(900)
    ]
    records_df = round_trip_archives(
        spark, tmp_path, [(i - 9, url, str(i % 50)) for i, url in enumerate(urls)]
    )
    index_df = capture_histories(records_df, range_rows=50).withColumn(
        "task", spark_partition_id()
    )
    rows = index_df.collect()
    keys = [(row.url_key, row.captured_at, row.page_id) for row in rows]
    assert len(set(keys)) == 900 and keys == sorted(keys)
    assert [row.position for row in rows] == sorted({row.position for row in rows})
    assert len({row.task for row in rows if row.url == "hot.example"}) > 5


def test_long_urls_reduce_range_boundary_sample_and_preserve_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(capture_index, "SAMPLED_BYTES", 100_000)
    records_df = round_trip_archives(
        spark, tmp_path, [(i, "long.example/" + "a" * 5000, "") for i in range(400)]
    )
    rows = capture_histories(records_df, range_rows=2).collect()
    keys = [(row.captured_at, row.page_id) for row in rows]
    assert len(keys) == 400 and keys == sorted(keys)
    assert 1 < len({row.position >> 32 for row in rows}) < 60


def test_url_key_canonicalizes_equivalent_urls(spark):
    urls = [
        "https://WWW.Example.org:443/A/?y=1&x=2#top",
        "http://me@example.org./a?x=2&y=1",
    ]
    keys_df = spark.range(1).select(
        *(url_key(lit(url)) for url in [*urls, "m.example.org:81"])
    )
    assert list(keys_df.first()) == [
        *["org,example)/a?x=2&y=1"] * 2,
        "org,example,m:81)/",
    ]


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merge_is_stable(runs):
    merged = [
        (runs[run_index][offset], run_index, offset)
        for run_index, offset in loser_tree_merge(runs)
    ]
    assert merged == sorted(
        (value, i, j) for i, run in enumerate(runs) for j, value in enumerate(run)
    )
