import pytest

from skyledger.plans import flights, lists
from tests.outages import simulate_shuffle_loss


def test_shuffle_loss_triggers_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    shuffled = (
        spark.range(0, 9, 1, 1).mapInArrow(count_calls, "id long").repartition(2, "id")
    )
    assert shuffled.collect() == shuffled.collect() and call_count.value == 1
    simulate_shuffle_loss(spark)
    assert len(shuffled.collect()) == 9 and call_count.value == 2
