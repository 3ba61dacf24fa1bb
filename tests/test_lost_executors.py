"""Tests that results, including random samples, are reproducible after executor loss."""

import pytest

from orecart.plans.market.jobs import target_stock_split
from orecart.plans.ratings.history import split_current
from orecart.plans.ratings.jobs import similar_movies
from orecart.plans.speeches.jobs import frequent_word_pairs
from orecart.plans.tweets.jobs import tweet_vocabulary
from orecart.sources.tables import load
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks. A local session has only one executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job", [frequent_word_pairs, tweet_vocabulary, similar_movies, target_stock_split]
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    # Factors are single precision and may be summed in a different order when recomputed.
    assert_same_rows(result_df, expected, tolerance=1e-4)
