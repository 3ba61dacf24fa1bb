"""Word lookup tables used by the text-processing jobs."""

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_set

from orecart.operators.lookup import Lookup
from orecart.sources import files
from orecart.sources.tables import load, create_local_df

logger = logging.getLogger("orecart")


def load_stop_list(spark: SparkSession, data_dir: str) -> Lookup:
    """Load English stop words from the ``stop_words`` table, falling back to Spark's defaults if it is missing."""
    if not files.exists(spark, f"{data_dir}/stop_words.parquet"):
        logger.warning(
            "%s has no stop_words.parquet; using Spark's English stop list.", data_dir
        )
        return load_default_stop_list(spark)
    return Lookup.of_keys(
        load(spark, data_dir, "stop_words").filter("lang = 'en'").select("word")
    )


def load_default_stop_list(spark: SparkSession) -> Lookup:
    return Lookup.of_keys(
        create_local_df(
            spark, zip(StopWordsRemover.loadDefaultStopWords("english")), "word string"
        )
    )


def language_profiles(spark: SparkSession, data_dir: str) -> Lookup:
    """Load a lookup from each stop word to the languages that use it."""
    return Lookup(
        load(spark, data_dir, "stop_words").groupBy("word").agg(collect_set("lang"))
    )


def load_polarities(spark: SparkSession, data_dir: str) -> Lookup:
    """Load a lookup from each word in the sentiment lexicon to its polarity, between -1 and 1."""
    return Lookup(load(spark, data_dir, "sentiment_lexicon"))
