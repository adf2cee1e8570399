"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage is a function of `(spark, docs, sf_dir)`. All but the last preserve the input columns
and update `n_chars` when the text changes. Each result is materialized to shared storage before
the next stage reads it, so losing an executor never forces a completed stage to be recomputed.
All stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from skyledger.functions.common import with_pushdown_barrier
from skyledger.llm.curriculum import plan_curriculum, training_order
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.frames import (
    pack_for_text_edit,
    pack_row,
    materialize,
    unpack_row,
    unpack_after_text_edit,
    workspace,
)
from skyledger.llm.language import identify_language, learn_languages
from skyledger.llm.line_dedup import deduplicate_lines
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import RAMP_UP_SCHEDULER, is_held_out, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    Classification uses only the text, so a null or incorrect `lang` is tolerated and duplicate
    rows get the same result.
    """
    filters = learn_languages(docs.filter(~is_held_out()))
    return unpack_row(
        identify_language(pack_row(docs, "text"), filters).filter("accepted")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Null and blank texts pass through unchanged. Duplicate rows count as one document and get the
    same result.
    """
    deduped = deduplicate_lines(pack_for_text_edit(docs))
    deduped = deduped.withColumn("text", with_pushdown_barrier(col("text")))
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    return unpack_after_text_edit(deduped.filter(should_keep))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each group of exact or near duplicates.

    Texts with no words are never considered near duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are more than half contaminated.

    A document is also dropped if removing a passage would join the surrounding text into a new
    match. Rows with no match, including null texts, pass through unchanged.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return unpack_after_text_edit(decontaminate(pack_for_text_edit(docs), benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream, sorted by `position`.

    Documents appear once or twice, tagged with their `epoch`. A null source is treated as a
    separate source. Texts with no words are excluded.
    """
    return training_order(plan_curriculum(docs, RAMP_UP_SCHEDULER))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Intermediate outputs are deleted, except for the one the returned DataFrame reads from.
    """
    docs = read_table(spark, sf_dir, "documents")
    *early_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    with workspace(spark, "pipeline") as materialize_temp:
        for stage in early_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
