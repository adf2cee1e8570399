"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, when, xxhash64

from skyledger.operators.skew import prepare_for_skew_join
from skyledger.scratch import new_scratch_path

DOCUMENT_KEY_DDL = "struct<id: long, version: long>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def pack_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions, and select `columns`."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the `row` struct. `new_columns` replace columns of the same name or are appended."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): (name, col("row")[name]) for name in names}
    columns |= {name: (name, column) for name, column in new_columns.items()}
    names, values = zip(*columns.values())
    # Rename afterwards, since a lambda would resolve a column name to an alias in the same select.
    return rows.select(*(value.alias(f"_{i}") for i, value in enumerate(values))).toDF(
        *names
    )


def pack_for_text_edit(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for editing, plus a `row` struct whose `text` is the byte length."""
    row = struct("*").withField("text", octet_length("text"))
    return docs.select(row.alias("row"), "doc_id", "text")


def unpack_after_text_edit(
    rows: DataFrame, is_changed: Column | None = None
) -> DataFrame:
    """Reverse `pack_for_text_edit`, recomputing `n_chars` (if present) where `is_changed` is true.

    By default, a text counts as changed if its byte length differs from the original.
    """
    if is_changed is None:
        is_changed = octet_length("text") != col("row.text")
    updates = {"text": col("text")}
    input_schema = rows.schema["row"].dataType
    if "n_chars" in input_schema.names:
        length = F.length("text").cast(input_schema["n_chars"].dataType)
        updates["n_chars"] = when(is_changed, length).otherwise(col("row.n_chars"))
    return unpack_row(rows, **updates)


def document_key() -> Column:
    """Build the `doc` join key, which identifies a document even if its id is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    ).alias("doc")


def join_to_documents(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a narrow table (one row per `doc`) to documents, with a hash join to avoid sorting text."""
    return docs.join(attributes.hint("shuffle_hash"), "doc", how)


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once, with the key's row count in `sharers`."""
    duplicate_keys = (
        rows.groupBy(key).agg(F.count("*").alias("sharers")).filter(col("sharers") > 1)
    )
    return rows.join(prepare_for_skew_join(duplicate_keys).hint("shuffle_hash"), key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to Parquet, by default in the shared scratch directory, and read it back.

    The result survives executor loss and gives Spark size statistics, and the upstream shuffle
    files are released immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a `materialize` wrapper that writes to a temporary directory, deleted on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    table_ids = count()
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path)
    try:
        yield lambda df: materialize(df, f"{temp_dir}/{next(table_ids)}")
    finally:
        fs.delete(path, True)
