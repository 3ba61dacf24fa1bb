"""Check that deduplication, sampling and packing results do not depend on executor state."""

import pytest

from orecart.llm import jobs
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_duplicate_groups,
        jobs.near_duplicate_classes,
        jobs.source_mix,
        jobs.packing_manifest,
    ],
)
def test_results_are_unchanged_after_losing_all_executors(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
