"""Check that jobs return the same rows when Spark recomputes stages after losing shuffle output."""

import time

import pytest

from funnelmill.queries import behaviour, loading, upkeep
from tests.helpers import assert_same_rows, losing_shuffle_output, collect_sorted_rows

JOBS = [
    loading.fact_load,
    loading.session_rollup_timed,
    upkeep.rollup_sorted_export,
    behaviour.event_transitions,
]


def test_lost_shuffle_output_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_run(batches):
        task_runs.add(1)
        return batches

    def delay_task(batches):
        time.sleep(0.1)
        return batches

    df = spark.range(1000, numPartitions=2).mapInArrow(count_task_run, "id bigint")
    with losing_shuffle_output(spark):
        assert (
            len(
                collect_sorted_rows(
                    df.repartition(32, "id").mapInArrow(delay_task, "id bigint")
                )
            )
            == 1000
        )
    assert task_runs.value > 2


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_lost_shuffle_output_does_not_change_results(spark, shop_dir, query):
    expected = collect_sorted_rows(query(spark, shop_dir))
    with losing_shuffle_output(spark):
        recovered = collect_sorted_rows(query(spark, shop_dir))
    assert expected
    assert_same_rows(recovered, expected)
