"""Fault injection helpers that simulate the shuffle output loss caused by executor failure."""

from collections import Counter
from collections.abc import Callable
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_LOSS_INTERVAL_SECONDS = 0.3


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Invalidate all existing shuffle output by reporting its worker as lost to the scheduler."""
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    context.dagScheduler().workerRemoved("test", host, "lost on purpose")


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> None:
    """Assert that results are unchanged by repeated shuffle loss (at most once per Spark job)."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    faulted_job_ids = set()

    def inject_faults() -> None:
        while not stop_event.wait(0.02):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and faulted_job_ids.isdisjoint(active_job_ids):
                faulted_job_ids.update(active_job_ids)
                simulate_shuffle_loss(spark)
                stop_event.wait(SHUFFLE_LOSS_INTERVAL_SECONDS)

    expected = _collect_row_counts(build_df())
    injector_thread = Thread(target=inject_faults)
    injector_thread.start()
    try:
        actual = _collect_row_counts(build_df())
    finally:
        stop_event.set()
        injector_thread.join()
    assert faulted_job_ids and expected
    assert actual == expected


def _collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(repr, df.collect()))
