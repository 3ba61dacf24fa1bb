"""Build an English corpus from raw tweets. Tweets are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from orecart.functions.arrays import with_pushdown_barrier
from orecart.functions.text import TWEET, normalize, pieces
from orecart.operators.lookup import Lookup
from orecart.plans.tweets.language import with_language
from orecart.sources.output import Output


def quarantine_incomplete(tweets: DataFrame, output: Output) -> DataFrame:
    """Write ``tweets`` partitioned by ``complete`` (true for rows with no nulls) and return the complete rows."""
    is_complete = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in tweets.columns))
    stored_df = output.table(
        "tweets", tweets.withColumn("complete", is_complete), partition_by=["complete"]
    )
    return stored_df.filter("complete").drop("complete")


def tokenize_tweets(tweets: DataFrame, stop_list: Lookup) -> DataFrame:
    """Add ``clean_text`` (no links, tags, mentions or numbers), its ``tokens``, and ``words`` (stop words removed)."""
    tokenized_df = tweets.withColumn(
        "clean_text", normalize("tweet", TWEET)
    ).withColumn("tokens", pieces("clean_text"))
    return stop_list.unlisted(tokenized_df, "tokens", "words")


def filter_english(tokenized_df: DataFrame, profiles: Lookup) -> DataFrame:
    """Return ``tweet_id`` and ``words`` for English tweets with at least one content word."""
    detected_df = with_language(tokenized_df, profiles).select(
        "tweet_id", with_pushdown_barrier(struct("words", "lang")).alias("found")
    )
    return detected_df.filter("found.lang = 'en'").select("tweet_id", "found.words")
