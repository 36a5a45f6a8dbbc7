"""Row-numbering and iterative jobs return the same results after executor loss."""

from threading import Timer

import pytest

from dealwright.plans.catalog import all_jobs
from tests.support.compare import assert_matches_sql


def lose_executor(spark):
    """Simulate executor loss by invalidating all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("name", ["duplicate_account_clusters", "opportunity_history"])
def test_recovers_from_executor_loss_mid_and_post_job(
    spark, sample_dir, all_groups_crowded, name
):
    # Spark allows four attempts per stage, so three executor losses cannot exhaust the retries.
    timers = [Timer(seconds, lose_executor, [spark]) for seconds in (0.5, 1.2, 2.0)]
    for timer in timers:
        timer.start()
    result = all_jobs()[name](spark, sample_dir)
    assert_matches_sql(result, name, sample_dir)
    for timer in timers:
        timer.join()

    lose_executor(spark)
    assert_matches_sql(result, name, sample_dir)
