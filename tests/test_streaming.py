import random

import pytest

from orecart import cli
from orecart.plans.market import sql as market_sql
from orecart.plans.postings.jobs import score_postings, train_posting_scorer
from orecart.plans.ratings import sql as rating_sql
from orecart.plans.speeches import sql as speech_sql
from orecart.plans.speeches.jobs import period_word_stats, word_bursts
from orecart.plans.tweets import sql as tweet_sql
from orecart.sources.store import Store
from orecart.streaming import jobs
from tests.odd_tables import TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_text_files,
    pairwise_auc,
    fetch_sql_rows,
    write_table,
)

# Maps each job to (streamed tables, whether it needs the word tables, reference SQL for the final result).
STREAMING_JOBS = {
    jobs.stream_book_volatility: (["order_book"], False, market_sql.BOOK_VOLATILITY),
    jobs.stream_book_trade_join: (
        ["order_book", "trades"],
        False,
        market_sql.LIQUIDITY,
    ),
    jobs.stream_tweet_sentiment: (["tweets"], True, tweet_sql.HOURLY_SENTIMENT),
    jobs.stream_word_counts: (["speeches"], True, speech_sql.YEARLY_FREQUENCIES),
    jobs.stream_rating_upsert: (["ratings"], False, rating_sql.CURRENT_RATINGS),
}


def write_input_batches(data_dir, tables, stream_dir, batch_ids) -> None:
    """Randomly split each table into three batches and write those in ``batch_ids`` as stream input files."""
    for table in tables:
        rows = fetch_sql_rows(f"SELECT * FROM {table}", data_dir)
        random.Random(table).shuffle(rows)
        for batch_id in batch_ids:
            write_table(
                stream_dir / table / f"{batch_id}.parquet", table, rows[batch_id::3]
            )


def build_job_args(job, data_dir, stream_dir) -> list[str]:
    tables, needs_word_tables, _ = STREAMING_JOBS[job]
    return [data_dir] * needs_word_tables + [
        str(stream_dir / name) for name in (*tables, "store")
    ]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_resumed_stream_matches_reference_sql(spark, small_dir, tmp_path, job):
    tables, _, sql = STREAMING_JOBS[job]
    for batch_ids in ([0, 1], [2]):
        write_input_batches(small_dir, tables, tmp_path, batch_ids)
        result_df = job(
            spark, *build_job_args(job, small_dir, tmp_path), files_per_batch=1
        )
    assert Store(spark, tmp_path / "store").last_batch() == 2
    assert not (tmp_path / "store" / "progress" / "state").exists()
    assert_matches_sql(result_df, sql, small_dir)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    tables, _, sql = STREAMING_JOBS[job]
    write_input_batches(odd_dir, tables, tmp_path, [0, 1, 2])
    original_apply = Store.apply

    def apply_then_crash(store, updates, batch):
        original_apply(store, updates, batch)
        raise RuntimeError("stopped before Spark noted the batch")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Store, "apply", apply_then_crash)
        job(spark, *build_job_args(job, odd_dir, tmp_path), files_per_batch=2)
    assert_matches_sql(
        job(spark, *build_job_args(job, odd_dir, tmp_path)), sql, odd_dir
    )


def test_trends_from_streamed_text_file_counts_match_reference_sql(
    spark, odd_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    for speeches in (TABLES["speeches"][3:], TABLES["speeches"][:3]):
        cli.main(
            [
                "stream_word_counts",
                odd_dir,
                write_text_files(tmp_path / "texts", speeches),
                store_dir,
                "--text-files",
            ]
        )
    assert_matches_sql(
        word_bursts(spark, "", count_store=store_dir), speech_sql.BURSTS, odd_dir
    )
    assert_matches_sql(
        period_word_stats(spark, "", count_store=store_dir),
        speech_sql.PERIOD_STATISTICS,
        odd_dir,
    )


def test_invalid_ratings_are_quarantined(spark, odd_dir, tmp_path):
    write_input_batches(odd_dir, ["ratings"], tmp_path, [0, 1, 2])
    jobs.stream_rating_upsert(spark, str(tmp_path / "ratings"), str(tmp_path / "store"))
    quarantined_df = spark.read.parquet(str(tmp_path / "store" / "quarantine"))
    assert_same_rows(
        quarantined_df.select("rating"), [(None,), (7.0,), (float("nan"),)]
    )


def test_streaming_posting_scores_match_batch_scores(spark, fraud_dir, tmp_path):
    model_path = str(tmp_path / "model")
    train_posting_scorer(spark, fraud_dir, model_path)
    for batch_ids in ([0, 1], [2]):
        write_input_batches(fraud_dir, ["job_postings"], tmp_path, batch_ids)
        result_df = jobs.stream_posting_scoring(
            spark,
            fraud_dir,
            str(tmp_path / "job_postings"),
            model_path,
            str(tmp_path / "store"),
        )
    scored = result_df.filter("status = 'scored'").drop("status").collect()
    assert_same_rows(scored, score_postings(spark, fraud_dir, model_path), tolerance=0)
    assert_same_rows(
        result_df.filter("status <> 'scored'"),
        [(job_id, "bad_flag", None, None) for job_id in "56"],
    )
    labels = dict(
        fetch_sql_rows("SELECT job_id, fraudulent = '1' FROM job_postings", fraud_dir)
    )
    assert len(scored) == len(labels) - 2
    assert pairwise_auc((labels[row.job_id], row.score) for row in scored) > 0.9
