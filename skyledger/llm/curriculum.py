"""Mix data sources using weights that change over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation between them. The schedule's integral sets the source's share of
the word budget, and its cumulative integral sets how many of those words are consumed by each
point. The source's documents are shuffled with a seed and repeated in that order every epoch. Each
is assigned the position at which the cumulative word count reaches its midpoint.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skyledger.llm.expressions import let, prefix_scan
from skyledger.llm.frames import (
    pack_row,
    get_shuffle_partitions,
    materialize,
    unpack_row,
    workspace,
)
from skyledger.llm.texts import (
    WHITESPACE,
    Texts,
    make_text_udf,
    build_translation_table,
)
from skyledger.operators.ranking import with_exclusive_prefix_sum

_WORD_RULE = build_translation_table(WHITESPACE, ignore_case=False)

# Adds `schedule` (two or more non-negative weights) to a DataFrame of distinct `source` values.
Scheduler = Callable[[DataFrame], DataFrame]


def round_robin_scheduler(schedules: Sequence[Sequence[float]]) -> Scheduler:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    if not schedules or any(
        len(weights) < 2 or min(weights) < 0 for weights in schedules
    ):
        raise ValueError("A schedule needs at least two weights, none of them negative")
    float_schedules = [[float(weight) for weight in weights] for weights in schedules]

    def assign_schedules(sources_df: DataFrame) -> DataFrame:
        sorted_df = sources_df.orderBy(asc_nulls_last("source"))
        indexed_df = materialize(
            sorted_df.withColumn("order", monotonically_increasing_id())
        )
        ranked_df = with_exclusive_prefix_sum(indexed_df, [], "order", lit(1), "rank")
        schedule_idx = (col("rank") % len(schedules)).cast("int")
        return ranked_df.select(
            "source", lit(float_schedules)[schedule_idx].alias("schedule")
        )

    return assign_schedules


def plan_curriculum(
    docs_df: DataFrame,
    scheduler: Scheduler,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's training `positions`, from 0 to 1, one for each time it is sampled.

    The total budget is `budget` times the corpus word count. Each source is capped at `max_epochs`
    times its own word count, and the excess is redistributed by weight. Documents are never split,
    so each source ends within half a document of its target. Also adds the word counts `size`,
    `source_size` and `target`.

    Null is treated as a regular source. Sources without a schedule and documents without words are
    never sampled. Duplicate rows are treated as separate documents.
    """
    spark = docs_df.sparkSession
    # Compute each source's running total in enough blocks to parallelise it across the cluster.
    block_bits = (2 * get_shuffle_partitions(spark)).bit_length()
    sort_key = xxhash64("doc_id", lit(seed))
    keyed_df = pack_row(
        docs_df,
        struct(col("source")).alias("origin"),
        sort_key.alias("turn"),
        shiftright(sort_key, 64 - block_bits).alias("block"),
        make_text_udf(_word_counts, "long")("text").alias("size"),
    )
    with workspace(spark, "curriculum") as store:
        blocks_df = store(
            keyed_df.groupBy("origin", "block").agg(F.sum("size").alias("words"))
        )
        sizes_df = store(
            blocks_df.groupBy("origin").agg(F.sum("words").alias("source_size"))
        )
        schedules_df = scheduler(sizes_df.select("origin.source"))
        schedules_df = schedules_df.select(
            struct(col("source")).alias("origin"), "schedule"
        )
        sources_df = store(
            sizes_df.join(schedules_df, "origin", "left").withColumn(
                "due", _cumulative_integrals()
            )
        )
        offset = F.sum("words").over(
            Window.partitionBy("origin").orderBy("block")
        ) - col("words")
        offsets_df = blocks_df.select("origin", "block", offset.alias("base"))
        offsets_df = materialize(
            offsets_df.join(_with_targets(sources_df, budget, max_epochs), "origin")
        )

    window = Window.partitionBy("origin", "block").orderBy("turn", "size")
    cum_size = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoints_df = keyed_df.join(offsets_df, ["origin", "block"]).withColumn(
        "middle", col("base") + cum_size - col("size") / 2
    )
    midpoints = array(
        *(col("middle") + n * col("source_size") for n in range(max_epochs))
    )
    sampled = F.filter(
        midpoints, lambda mid: (mid <= col("target")) & (col("size") > 0)
    )
    return unpack_row(
        midpoints_df,
        **{name: col(name) for name in ("size", "source_size", "target")},
        positions=transform(sampled, lambda mid: _inverse_cdf(mid / col("target"))),
    )


def training_order(plan_df: DataFrame) -> DataFrame:
    """Explode the plan into one row per document and `epoch`, sorted by `position`."""
    packed_df = plan_df.select(
        struct("*").dropFields("positions").alias("row"), "positions"
    )
    exploded_df = packed_df.select(
        "row", posexplode("positions").alias("epoch", "position")
    )
    mix_df = unpack_row(exploded_df, epoch=col("epoch"), position=col("position"))
    return mix_df.orderBy("position", "doc_id")


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(Texts.of(texts).words(_WORD_RULE).counts)


def _cumulative_integrals() -> Column:
    """Return the cumulative integral of `schedule` at each point, using the trapezoidal rule."""
    schedule = col("schedule").cast("array<double>")

    def integrate_segment(weight: Column, idx: Column) -> Column:
        mean = (weight + get(schedule, idx - 1)) / 2
        return when(idx > 0, mean / (size(schedule) - 1)).otherwise(0.0)

    return prefix_scan(transform(schedule, integrate_segment))


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until the budget is allocated."""
    weight = coalesce(try_element_at("due", lit(-1)), lit(0.0))
    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        # Sum as decimal so the result is deterministic regardless of row order.
        uncapped_weight = F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast(
            "double"
        )
        next_scale = sources_df.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources_df.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def _inverse_cdf(fraction: Column) -> Column:
    """Invert the cumulative integral to find when `fraction` of a source's target is consumed."""
    integrals = col("due")
    schedule = col("schedule")
    n_segments = size(integrals) - 1

    def solve_in_segment(segment: Column, area: Column) -> Column:
        remainder = (area - integrals[segment]) * n_segments
        weight = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        root = sqrt(greatest(weight * weight + 2 * slope * remainder, lit(0.0)))
        return (segment + least(2 * remainder / (weight + root), lit(1.0))) / n_segments

    def invert(area: Column) -> Column:
        segment = size(F.filter(integrals, lambda integral: integral < area)) - 1
        return let(segment, lambda segment: solve_in_segment(segment, area))

    return let(fraction * integrals[n_segments], invert)
