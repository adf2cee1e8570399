from collections import Counter

import numpy as np
import pytest

from skyledger.llm.curriculum import (
    plan_curriculum,
    round_robin_scheduler,
    training_order,
)
from tests.llm.corpus import collect_by_id, make_documents_df, generate_text
from tests.support import collect_sorted_tuples

# Listed in round-robin assignment order: sources sorted by code point, nulls last.
SCHEDULES = {"B": (1, 9), "a": (4, 0, 0, 8), "é": (1, 1), None: (1, 9)}
COUNTS = {"B": 900, "a": 600, "é": 400, None: 100}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, 8 + i % 5), None, source)
        for i, source in enumerate(sources)
    ]
    return make_documents_df(
        spark, [*rows, (-1, None, None, "a"), (-2, " \n", None, "a")]
    )


def plan_with_schedules(docs, **options):
    return plan_curriculum(
        docs, round_robin_scheduler([*SCHEDULES.values()][:3]), **options
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_with_schedules(docs)


def test_targets_redistribute_shortfall_of_small_source(plan):
    # The null source is capped at 2,000 of the 30,000-word budget; the remainder is split 5:2:1.
    targets = {"B": 17_500, "a": 7_000, "é": 3_500, None: 2_000}
    rows = collect_by_id(plan)
    sampled_words = Counter()
    for row in rows.values():
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert (
            row["source_size"] == 10 * COUNTS[row["source"]]
            and len(row["positions"]) <= 2
        )
        sampled_words[row["source"]] += row["size"] * len(row["positions"])
    assert sampled_words == pytest.approx(targets, abs=6)
    assert rows[-1]["positions"] == rows[-2]["positions"] == []


def test_stream_is_sorted_and_follows_each_schedule_throughout(plan):
    stream = training_order(plan).collect()
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    position_grid = (np.arange(60_000) + 0.5) / 60_000
    for source, weights in SCHEDULES.items():
        cum_weights = np.interp(
            position_grid, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        source_rows = [row for row in stream if row.source == source]
        sizes = np.array([row.size for row in source_rows])
        expected_cdf = np.interp(
            [row.position for row in source_rows],
            position_grid,
            cum_weights / cum_weights[-1],
        )
        assert expected_cdf * source_rows[0].target == pytest.approx(
            sizes.cumsum() - sizes / 2, abs=1
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_plan_depends_on_seed_but_not_on_partitioning(docs, plan):
    positions = collect_sorted_tuples(plan, "doc_id", "positions")
    assert (
        collect_sorted_tuples(
            plan_with_schedules(docs.repartition(3)), "doc_id", "positions"
        )
        == positions
    )
    assert (
        collect_sorted_tuples(plan_with_schedules(docs, seed=1), "doc_id", "positions")
        != positions
    )


def test_budget_above_epoch_limit_selects_all_documents_with_nonzero_weight(spark):
    rows = [*[(1, "a b", None, "x")] * 2, (None, "c", None, "x"), (2, "d", None, "y")]
    plan = plan_curriculum(
        make_documents_df(spark, rows),
        round_robin_scheduler([(1, 1), (0, 0)]),
        budget=9,
    )
    assert [
        len(positions)
        for _, positions in collect_sorted_tuples(plan, "doc_id", "positions")
    ] == [2, 2, 2, 0]
