"""Jobs that return the cleaned corpus, as opposed to the reports in `queries`.

Each result has the columns of `documents`, with `n_chars` updated when the text changes, so
it can be written as the `documents.parquet` input of the next job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, size, when

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.frames import (
    pack_for_text_edit,
    pack_row,
    unpack_row,
    unpack_after_text_edit,
)
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.personal_data import sanitise
from skyledger.llm.quality import learn_quality, score_quality
from skyledger.llm.queries import read_table
from skyledger.llm.substring_dedup import remove_repeated_substrings


def without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask personal data (PII) in the documents, along with terms that could reveal it."""
    masked_df = sanitise(_read_documents_for_editing(spark, data_dir)).withColumn(
        "text", col("sanitised")
    )
    return unpack_after_text_edit(masked_df, is_changed=size("entity_spans") > 0)


def without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that already occur in earlier documents.

    Partially removed UTF-8 characters become U+FFFD, and null text stays null.
    """
    deduped_df = remove_repeated_substrings(
        _read_documents_for_editing(spark, data_dir)
    )
    text = when(
        col("row.text").isNotNull(), make_valid_utf8(col("kept").cast("string"))
    )
    return unpack_after_text_edit(deduped_df.withColumn("text", text))


def without_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(read_table(spark, data_dir, "documents"))


def without_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return unpack_after_text_edit(
        decontaminate(_read_documents_for_editing(spark, data_dir), benchmark_df)
    )


def without_poor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on all labels and keep the documents it classifies as good."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        pack_row(docs_df, "text"), learn_quality(docs_df, labels_df)
    )
    return unpack_row(scored_df.filter(col("predicted") == 1))


def _read_documents_for_editing(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_for_text_edit(read_table(spark, data_dir, "documents"))
