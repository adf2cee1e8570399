"""Read and write web pages as WARC 1.1 archives with deduplicated payloads.

Each record is a separate gzip member, so it can be fetched by offset. Every task attempt writes to
unique file names, and only files from the successful attempt are committed to the folder's
manifest. Readers use the manifest, so a lost executor causes no missing or duplicate records.
Archives written by a crawler have no manifest and are discovered by listing their folder.
"""

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    pmod,
    sha2,
    struct,
    substring_index,
    timestamp_add,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.frames import get_shuffle_partitions, materialize, workspace
from skyledger.llm.texts import chunk_batches
from skyledger.operators.skew import prepare_for_skew_join
from skyledger.shipping import ship_package

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

# The standard WARC profile for a revisit record whose payload is unchanged.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 23


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of `pages(page_id, url, html)` to a new folder on shared storage.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits that refer to it. Rows sharing that id
    are also responses, and null ids sort lowest. Null html defaults to an empty payload, a null URL
    to `about:invalid`, and a null `captured_at` timestamp to the epoch. The writer rolls over to a
    new archive once the current one reaches `archive_bytes`.
    """
    spark = pages.sparkSession
    ship_package(spark)
    epoch_seconds = coalesce(unix_seconds(captured_at), lit(0))
    captured_at_utc = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    payload = coalesce("html", lit("")).cast("binary")
    salted_pages = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:invalid")).cast("binary").alias("url"),
        date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("text"),
        unhex(sha2(payload, 256)).alias("content"),
        pmod(F.hash("page_id"), lit(get_shuffle_partitions(spark))).alias("salt"),
    )
    with workspace(spark, "payloads") as checkpoint:
        originals = checkpoint(
            _get_salted_originals(
                salted_pages.filter(F.length("text") >= min_revisit_bytes)
            )
        )
        records = salted_pages.join(
            originals.hint("shuffle_hash"), ["content", "salt"], "left"
        )
        write_partition = partial(
            _write_files, folder=folder, archive_bytes=archive_bytes
        )
        manifest = records.drop("content", "salt").mapInArrow(
            write_partition, "archive string, bytes long"
        )
        materialize(manifest, f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder of archives as `RECORD_SCHEMA` rows. A corrupt record or file fails the job.

    A revisit has the size and the digest (base32 SHA-1) of the full payload, but a null `payload`.
    """
    return _read_records(spark.read.parquet(f"{folder}/manifest"), folder, payloads)


def read_crawl(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a crawler's `*.warc.gz` files (one gzip member per record), like `read_archives`.

    Only HTTP responses and revisits are returned; all other records are skipped. Records have no
    `page_id`, payloads are left as sent, and a revisit's size may be unknown (null).
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    files = listing.select(substring_index("path", "/", -1), "length").toDF(
        "archive", "bytes"
    )
    return _read_records(files, folder, payloads)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` from a response with the same digest, or null if unmatched."""
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop("payload")
    payload_lookup = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    return responses.unionByName(
        revisits.join(prepare_for_skew_join(payload_lookup), "payload_digest", "left")
    )


def _read_records(files: DataFrame, folder: str, payloads: bool) -> DataFrame:
    ship_package(files.sparkSession)
    partitioned_files = files.repartition(
        get_shuffle_partitions(files.sparkSession), "archive"
    )
    read_partition = partial(_read_files, folder=folder, payloads=payloads)
    records = partitioned_files.mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
    return records if payloads else records.drop("payload")


def _get_salted_originals(salted_pages: DataFrame) -> DataFrame:
    """Return the `original` of each duplicated payload, once per salt to avoid join skew."""
    payload_window = Window.partitionBy("content")
    return (
        salted_pages.groupBy("content", "salt")
        .agg(
            F.max(struct("page_id", "url", "date")).alias("last"),
            count("*").alias("pages"),
        )
        .withColumns(
            {
                "original": F.max("last").over(payload_window),
                "all": F.sum("pages").over(payload_window),
            }
        )
        .filter(col("all") > 1)
        .select("content", "salt", "original")
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    location = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", folder))
    return FileSystem.from_uri(
        location if "://" in location else os.path.abspath(location)
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunk_batches(batches))
    members = (
        zlib.compress(_format_record(**page), wbits=_GZIP_WBITS) for page in pages
    )
    for first_member in members:
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{path}/{filename}", None, 1 << 20) as stream:
            size = stream.write(first_member)
            while size < archive_bytes and (member := next(members, None)):
                size += stream.write(member)
        yield pa.record_batch({"archive": [filename], "bytes": [size]})


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: bytes) -> str:
    return re.sub(rb"[^!-~]", lambda match: b"%%%02X" % match[0][0], url).decode()


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    match = re.match(r"<urn:page:(-?[0-9]+):", record_id)
    return int(match[1]) if match else None


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_block, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(body)


def _format_record(
    page_id: int | None, url: bytes, date: str, text: bytes, original: dict | None
) -> bytes:
    digest = _compute_digest(text)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(text),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original and original["page_id"] != page_id:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    else:
        block += text
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _parse_capture(record: bytes) -> dict | None:
    """Parse an HTTP response or revisit record. Return None for any other record."""
    headers, body = _split_headers(record)
    record_type = headers["warc-type"]
    block_bytes = int(headers["content-length"])
    if body[block_bytes:].strip():
        raise ValueError(
            f"{headers['warc-record-id']} does not have a gzip member to itself"
        )
    is_response = record_type == "response" and "application/http" in headers.get(
        "content-type", ""
    )
    if not is_response and record_type != "revisit":
        return None

    http_headers, payload = _split_headers(body[:block_bytes])
    digest_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    if is_response:
        digest = _compute_digest(payload)
        size = len(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError(
                f"The payload of {headers['warc-record-id']} does not match its digest"
            )
    else:
        length_match = re.fullmatch(
            "[0-9]{1,18}", http_headers.get("content-length", "")
        )
        digest = digest_match and digest_match[1]
        size = length_match and int(length_match[0])
        payload = None
    return {
        "page_id": _parse_page_id(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "captured_at": headers["warc-date"],
        "record_type": record_type,
        "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _iter_gzip_members(stream: BinaryIO, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member in a `size`-byte file."""
    offset, pending = 0, b""
    while offset < size:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            data = pending or stream.read(_READ_BYTES)
            pending = b""
            if not data:
                raise EOFError(
                    f"An archive is cut off in the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(data))
            length += len(data) - len(decompressor.unused_data)
        yield offset, length, b"".join(chunks)
        offset = offset + length
        pending = decompressor.unused_data


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, payloads: bool
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, buffered_bytes = [], 0
        with fs.open_input_stream(
            f"{path}/{entry['archive']}", None, 1 << 20
        ) as stream:
            for offset, length, record in _iter_gzip_members(stream, entry["bytes"]):
                if capture := _parse_capture(record):
                    location = {
                        "archive": entry["archive"],
                        "offset": offset,
                        "length": length,
                    }
                    rows.append(
                        capture | location | ({} if payloads else {"payload": None})
                    )
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
