"""Predefined queries that run the corpus operators on a directory of `<table>.parquet` inputs.

The tables are `documents(doc_id, text, lang, source, n_chars)`, `benchmark(item_id, text)`,
`labels(doc_id, quality)` and `pages(page_id, url, html)`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    timestamp_seconds,
    transform,
)

from skyledger.llm.capture_index import capture_histories
from skyledger.llm.curriculum import plan_curriculum, round_robin_scheduler
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.language import identify_language, learn_languages
from skyledger.llm.line_dedup import deduplicate_lines
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.personal_data import ENTITY_TYPES, sanitise
from skyledger.llm.quality import learn_quality, score_quality
from skyledger.llm.substring_dedup import remove_repeated_substrings
from skyledger.llm.warc import read_archives, write_archives
from skyledger.scratch import new_scratch_path

# Training starts with a uniform mix and shifts steadily, giving overall weights of 5, 2 and 1.
RAMP_UP_SCHEDULER = round_robin_scheduler([(1, 9), (1, 3), (1, 1)])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from model training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document and the terms that could re-identify it."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_entities(kind: str) -> Column:
        matching_spans = F.filter("entity_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_entities(entity_type.name) for entity_type in ENTITY_TYPES),
        sha2(format_spans(col("entity_spans")), 256).alias("base_sha256"),
        format_spans(concat("entity_spans", "term_spans")).alias("spans"),
        size("term_spans").cast("long").alias("n_term"),
        sha2(coalesce("sanitised", lit("")), 256).alias("sanitised_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = plan_curriculum(docs, RAMP_UP_SCHEDULER)
    n_sampled_words = (col("size") * size("positions")).alias("taken")
    mix = plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "positions",
    )
    return mix.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that already occur in earlier documents.

    Returns each document's removal counts and a digest of its remaining content.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = aggregate(
        "removed_spans", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, learn_languages(docs.filter(~is_held_out())))
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicate_lines(docs).select("doc_id", "n_lines", n_removed, "text")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files to shared scratch storage, then read back and index them.

    The pages have no capture timestamp, so they are all assigned the Unix epoch.
    """
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, timestamp_seconds(lit(0))
    )
    return capture_histories(read_archives(spark, archive_dir, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, learn_quality(docs, labels.filter(~is_held_out())))
    return scored.select("doc_id", is_held_out(), "score", "predicted")
