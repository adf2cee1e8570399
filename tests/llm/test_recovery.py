import pytest

import corpus_pipeline
from skyledger.llm import queries
from tests.outages import assert_recovers_from_shuffle_loss
from tests.support import sample_data

JOBS = [
    queries.personal_data,
    queries.substring_dedup,
    queries.web_archive,
    queries.quality_scores,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("run", JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_loss(spark, run):
    assert_recovers_from_shuffle_loss(spark, lambda: run(spark, sample_data("sf0.001")))
