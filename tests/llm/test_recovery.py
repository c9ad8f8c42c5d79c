"""Tests that jobs return the same results after losing all executor state."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql.functions import col

from labelgraph.llm.__main__ import JOBS


def clear_executor_state(spark):
    """Simulate executor loss by discarding all cached blocks and shuffle outputs."""
    jsc = spark.sparkContext._jsc
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())


def sorted_rows(df):
    return sorted(df.collect(), key=repr)


def run_with_executor_loss(spark, action):
    """Run `action` and return its result, clearing executor state once during each Spark job."""
    tracker = spark.sparkContext.statusTracker()
    seen_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.005).not_done:
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                clear_executor_state(spark)
    assert seen_job_ids
    return future.result()


def test_executor_loss_forces_shuffle_recomputation(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    result_df = (
        spark.range(10).mapInArrow(count_rows, "id long").groupBy(col("id") % 2).count()
    )
    expected = sorted_rows(result_df)
    assert sorted_rows(result_df) == expected and rows_processed.value == 10
    clear_executor_state(spark)
    assert sorted_rows(result_df) == expected and rows_processed.value == 20


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unchanged_by_executor_loss_after_or_during_job(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = sorted_rows(result_df)
    clear_executor_state(spark)
    assert expected and sorted_rows(result_df) == expected
    assert (
        run_with_executor_loss(spark, lambda: sorted_rows(job(spark, tiny_dir)))
        == expected
    )
