from collections import Counter

import pytest

from orecart.plans.speeches import jobs, sql, trends
from orecart.sources.tables import create_local_df
from tests.odd_tables import TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_tables,
    get_executed_plan,
    write_text_files,
    fetch_sql_rows,
)

EXACT_JOB_SQL = {
    jobs.speech_index_links: sql.INDEX_LINKS,
    jobs.speech_page_extract: sql.PAGE_EXTRACT,
    jobs.speech_sentences: sql.SENTENCES,
    jobs.frequent_word_pairs: sql.FREQUENT_PAIRS,
    jobs.word_pair_lift: sql.LEFT_LIFT,
    jobs.word_pair_standard_lift: sql.STANDARD_LIFT,
    jobs.yearly_word_counts: sql.YEARLY_COUNTS,
    jobs.period_word_stats: sql.PERIOD_STATISTICS,
    jobs.word_bursts: sql.BURSTS,
}


@pytest.mark.parametrize("job", EXACT_JOB_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXACT_JOB_SQL[job], data_dir)


def test_pair_metrics_match_hand_computed_values(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        speeches=[("a", "x y the y. X z"), ("b", "w")],
        stop_words=[("the", "en")],
    )
    expected = [
        ("x", "y", 2, 2, 2 / 3, 1 / 3, 2.0),
        ("x", "z", 1, 2, 1 / 3, 1 / 3, 1.0),
    ]
    assert_same_rows(jobs.frequent_word_pairs(spark, input_dir, min_count=0), expected)
    rows = jobs.word_pair_lift(spark, input_dir, min_count=0, min_lift=1).collect()
    assert [row.lift for row in rows] == pytest.approx([6, 3])


def test_periods_are_configurable(spark):
    counts = [
        (2000, "a", 1),
        (2001, "a", 3),
        (2002, "a", 5),
        (2000, "b", 2),
        (2002, "b", 6),
        (2004, "b", 99),
    ]
    counts_df = create_local_df(
        spark, counts, "year int, word string, word_count bigint"
    )
    periods = trends.Periods(first_year=2000, length=2, count=1, gap=0)
    expected_stats = [
        ("a", "2000-2002", [1, 3], 2.0, 1.0),
        ("b", "2000-2002", [2], 2.0, 2.0),
    ]
    assert_same_rows(
        trends.compute_period_statistics(counts_df, periods), expected_stats
    )
    assert_same_rows(
        trends.detect_bursts(counts_df, periods),
        [("a", "2000-2002", 2002, 2.0, 1.0, 5)],
    )


def test_word_bursts_scans_and_cleans_speeches_once(spark, tiny_dir):
    plan = get_executed_plan(jobs.word_bursts(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("regexp_replace")) == (1, 1)


def test_jobs_read_directory_of_text_files(spark, odd_dir, tmp_path):
    input_dir = write_text_files(tmp_path / "texts", TABLES["speeches"])
    assert_matches_sql(
        jobs.load_speech_folder(spark, input_dir, output=tmp_path / "out"),
        sql.CATALOGUE,
        odd_dir,
    )
    assert_matches_sql(
        jobs.word_bursts(spark, odd_dir, speech_folder=input_dir), sql.BURSTS, odd_dir
    )
    assert_matches_sql(
        jobs.word_pair_lift(spark, odd_dir, speech_folder=input_dir),
        sql.LEFT_LIFT,
        odd_dir,
    )


def test_page_extract_partitions_by_year_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        jobs.speech_page_extract(spark, odd_dir, output=tmp_path)
    partition_rows = spark.read.parquet(
        str(tmp_path / "speeches" / "status=ok" / "year=2010")
    ).collect()
    assert {row.body for row in partition_rows} == {"", "\n<h3>Étape</h3>"}
    assert spark.read.parquet(str(tmp_path / "speeches" / "status=ok")).count() == 2
    quarantined_df = spark.read.parquet(str(tmp_path / "speeches")).filter(
        "status <> 'ok'"
    )
    status_counts = Counter(row.status for row in quarantined_df.collect())
    assert status_counts == {"bad_year": 2, "no_end": 1, "no_heading": 1}


def test_incremental_pair_counts_deduplicate_overlapping_batches(
    spark, tiny_dir, tmp_path
):
    speeches = fetch_sql_rows("SELECT * FROM speeches", tiny_dir)
    first_dir = write_text_files(tmp_path / "first", speeches[:6])
    overlap_dir = write_text_files(tmp_path / "second", speeches[4:])
    for batch_dir in (first_dir, overlap_dir, first_dir):
        frequent_pairs_df = jobs.add_word_pair_counts(
            spark, tiny_dir, batch_dir, tmp_path / "store"
        )
    assert_matches_sql(frequent_pairs_df, sql.FREQUENT_PAIR_COUNTS, tiny_dir)


@pytest.mark.parametrize("error", [0.0001, 0.002])
def test_approx_frequent_pairs_are_within_error_bound(spark, data_dir, error):
    exact = {
        (left, right): count
        for left, right, count in fetch_sql_rows(sql.ALL_PAIR_COUNTS, data_dir)
    }
    tolerance = error * sum(exact.values())
    estimates = {
        (left, right): n
        for left, right, n in jobs.approx_frequent_word_pairs(
            spark, data_dir, error=error
        ).collect()
    }
    assert {
        pair for pair, count in exact.items() if count >= 2 * tolerance
    } <= estimates.keys()
    assert all(
        exact[pair] >= tolerance and abs(exact[pair] - count) <= tolerance
        for pair, count in estimates.items()
    )


def test_approx_vocabulary_size_is_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        f"SELECT year, sum(word_count), count(*) FROM ({sql.YEARLY_COUNTS}) GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    estimates = sorted(jobs.approx_yearly_vocabulary(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        abs(row.approx_distinct - n) <= max(2, 0.05 * n)
        for row, (_, _, n) in zip(estimates, exact)
    )
