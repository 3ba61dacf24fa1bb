"""Deduplication of the raw ratings log by user and movie, and train/test splits of raw and current ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from orecart.functions.draws import assign_train_test_split
from orecart.operators.columns import cast_columns
from orecart.operators.joins import union_all
from orecart.operators.sampling import number_copies
from orecart.runtime import map_concurrently, materialize
from orecart.sources.output import Output

RATING_KEY = ("user_id", "movie_id")
VALID_RATING_CONDITION = "rating BETWEEN 0 AND 5"
TRAIN_FRACTION = 0.8
SEED = 17


def current(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking timestamp ties by highest rating."""
    latest_df = (
        ratings.filter(VALID_RATING_CONDITION)
        .groupBy(*RATING_KEY)
        .agg(expr("max(struct(rated_at, rating)) AS latest"))
    )
    return latest_df.select(*RATING_KEY, "latest.rating", "latest.rated_at")


def split_current(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each current rating a ``split`` of 'train' or 'test', and materialize the result."""
    return materialize(
        current(ratings).withColumn(
            "split", assign_train_test_split(RATING_KEY, train_fraction, seed)
        )
    )


def split_raw(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` to every raw row. Duplicate rows are assigned independently."""
    # Cast to string, because grouping by the numeric rating would normalize -0.0 to 0.0.
    numbered_df = number_copies(cast_columns(ratings, ["rating"], "string"))
    split_df = numbered_df.select(
        *ratings.columns,
        assign_train_test_split(numbered_df.columns, train_fraction, seed).alias(
            "split"
        )
    )
    return cast_columns(split_df, ["rating"], "double")


def write_split(split_df: DataFrame, output: Output) -> DataFrame:
    """Write the ``train`` and ``test`` directories as headerless CSV, and return the written rows with their ``split``."""

    def write_subset(split_name: str) -> DataFrame:
        return output.csv(
            split_name, split_df.filter(col("split") == split_name).drop("split")
        ).withColumn("split", lit(split_name))

    return union_all(map_concurrently(output.spark, write_subset, ("train", "test")))
