"""Streaming jobs that ingest new Parquet files from a directory and incrementally update a result in ``store``.

Each job processes all new files, ``files_per_batch`` at a time, and returns the result; a rerun resumes from the
checkpoint. With ``poll_seconds`` it polls indefinitely instead. Results do not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from orecart.plans.market import book, liquidity
from orecart.plans.market.storage import BucketFeatureStore
from orecart.plans.postings.cleaning import FLAG_COLUMNS, LABEL_COLUMN, has_valid_flags
from orecart.plans.postings.fraud import FraudScorer
from orecart.plans.ratings import history
from orecart.plans.speeches import trends
from orecart.plans.tweets import corpus, sentiment
from orecart.runtime import repartition_small_scan
from orecart.sources.store import Store, Table, sum_by_key
from orecart.sources.tables import SCHEMAS, text_schema
from orecart.sources.text_files import stream_text_files
from orecart.sources.word_lists import load_polarities, load_stop_list
from orecart.streaming.runner import (
    write_stream_to_store,
    read_stream,
    create_stream_reader,
)

HOURLY_SENTIMENT = Table(
    "created_hour string, n_tweets bigint, n_positive bigint, n_neutral bigint, n_negative bigint",
    sum_by_key("created_hour"),
)
CURRENT_RATINGS = Table(SCHEMAS["ratings"], history.current)
POSTING_SCORES = Table("job_id string, score double, prediction int")


def stream_book_volatility(
    spark: SparkSession,
    quotes: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update each bucket's realized volatility, handling late and duplicate snapshots."""
    levels = (1, 2)
    prices_df = book.compute_waps(
        read_stream(spark, quotes, "order_book", files_per_batch), levels
    )
    feature_store = BucketFeatureStore(
        store, prices_df, lambda df: book.compute_realized_volatilities(df, levels)
    )
    write_stream_to_store(prices_df, feature_store, feature_store.change, poll_seconds)
    return feature_store.read("features")


def stream_book_trade_join(
    spark: SparkSession,
    quotes: str,
    trades: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a liquidity summary for each bucket with both quotes and trades, regardless of arrival order."""
    events_df = liquidity.union_quotes_and_trades(
        read_stream(spark, quotes, "order_book", files_per_batch),
        read_stream(spark, trades, "trades", files_per_batch),
    )
    feature_store = BucketFeatureStore(store, events_df, liquidity.summary)
    write_stream_to_store(events_df, feature_store, feature_store.change, poll_seconds)
    return feature_store.read("features")


def stream_tweet_sentiment(
    spark: SparkSession,
    data_dir: str,
    tweets: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of positive, neutral and negative tweets. Late tweets are counted by event time."""
    sink = Store(spark, store, hours=HOURLY_SENTIMENT)
    stop_words = load_stop_list(spark, data_dir)
    lexicon = load_polarities(spark, data_dir)

    def count_sentiments(batch_df: DataFrame) -> dict[str, DataFrame]:
        labelled_df = sentiment.with_sentiment(
            corpus.tokenize_tweets(repartition_small_scan(batch_df), stop_words),
            lexicon,
        )
        return {"hours": sentiment.count_by_hour(labelled_df)}

    write_stream_to_store(
        read_stream(spark, tweets, "tweets", files_per_batch).dropna(),
        sink,
        count_sentiments,
        poll_seconds,
    )
    return sink.read("hours")


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    speeches: str,
    store: str,
    *,
    text_files: bool = False,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update yearly word counts as speeches arrive, so trend reports need not recompute them.

    With ``text_files``, the input is one text file per speech.
    """
    sink = trends.open_count_store(spark, store)
    stop_words = load_stop_list(spark, data_dir)

    def count_words(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "words": trends.compute_yearly_frequencies(
                trends.tokenize_with_year(repartition_small_scan(batch_df), stop_words)
            )
        }

    if text_files:
        stream_df = stream_text_files(
            spark, speeches, create_stream_reader(spark, files_per_batch)
        )
    else:
        stream_df = read_stream(spark, speeches, "speeches", files_per_batch)
    write_stream_to_store(stream_df, sink, count_words, poll_seconds)
    return sink.read("words")


def stream_rating_upsert(
    spark: SparkSession,
    ratings: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest rating for each user and movie, and quarantine invalid ratings."""
    sink = Store(
        spark, store, ratings=CURRENT_RATINGS, quarantine=Table(SCHEMAS["ratings"])
    )

    def route_ratings(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "ratings": history.current(batch_df),
            "quarantine": batch_df.filter(
                f"({history.VALID_RATING_CONDITION}) IS NOT TRUE"
            ),
        }

    write_stream_to_store(
        read_stream(spark, ratings, "ratings", files_per_batch),
        sink,
        route_ratings,
        poll_seconds,
    )
    return sink.read("ratings")


def stream_posting_scoring(
    spark: SparkSession,
    data_dir: str,
    postings: str,
    model: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score incoming postings for fraud with a saved model, and quarantine those with invalid flags."""
    stream_df = read_stream(spark, postings, "job_postings", files_per_batch).drop(
        LABEL_COLUMN
    )
    sink = Store(
        spark,
        store,
        scores=POSTING_SCORES,
        quarantine=Table(text_schema(stream_df.columns)),
    )
    scorer = FraudScorer.load(spark, model)
    stop_words = load_stop_list(spark, data_dir)
    is_valid = has_valid_flags(FLAG_COLUMNS).eqNullSafe(True)

    def score_postings(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "scores": scorer.score(
                repartition_small_scan(batch_df.filter(is_valid)), stop_words
            ),
            "quarantine": batch_df.filter(~is_valid),
        }

    write_stream_to_store(stream_df, sink, score_postings, poll_seconds)
    scores_df = sink.read("scores").selectExpr(
        "job_id", "'scored' AS status", "score", "prediction"
    )
    quarantined_df = sink.read("quarantine").selectExpr(
        "job_id", "'bad_flag' AS status"
    )
    return scores_df.unionByName(quarantined_df, allowMissingColumns=True)
