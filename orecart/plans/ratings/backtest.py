"""Backtesting of recommenders against the movies that users later rated highly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from orecart.operators.joins import join_lookup, union_all
from orecart.operators.ranking import with_row_index
from orecart.operators.top_products import top_products
from orecart.plans.ratings.factorization import PICKS, Factorizer, recommendations
from orecart.plans.ratings.history import RATING_KEY
from orecart.runtime import materialize, run_concurrently

HOLDOUT_DIVISOR = 5
MIN_LIKED_RATING = 4


def split_by_time(ratings: DataFrame) -> DataFrame:
    """Flag the most recent 20% of each user's current ratings as ``held_out``, and materialize the result."""
    ratings = materialize(ratings)
    ranked_df = with_row_index(
        ratings, "later", [desc("rated_at"), desc("movie_id")], by=["user_id"]
    )
    ranked_with_counts = join_lookup(
        ranked_df, ratings.groupBy("user_id").count(), "user_id"
    )
    return materialize(
        ranked_with_counts.selectExpr(
            *RATING_KEY, "rating", f"later < count DIV {HOLDOUT_DIVISOR} AS held_out"
        )
    )


def recommend_most_rated(train_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommend the most-rated catalogue movies that each user has not yet rated.

    Implemented as a rank-1 factor model: the user factor is 1 and the item factor is the movie's rating count.
    """
    rating_counts = (
        train_df.groupBy("movie_id").count().join(movies, "movie_id", "left_semi")
    )
    user_factors = (
        train_df.select("user_id")
        .distinct()
        .selectExpr("user_id AS `user`", "array(1D) AS vector")
    )
    item_factors = rating_counts.selectExpr(
        "movie_id AS item", "array(double(count)) AS vector"
    )
    top_items = top_products(
        user_factors,
        item_factors,
        train_df.select(*RATING_KEY).toDF("user", "item"),
        PICKS,
    )
    return top_items.toDF(*RATING_KEY, "n_ratings", "pick_rank")


def evaluate(split_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the recommendations (``picks``), hit count and NDCG per recommender and user with a relevant held-out movie."""
    train_df = split_df.filter("NOT held_out")
    relevant_df = split_df.filter(f"held_out AND rating >= {MIN_LIKED_RATING}")
    recommenders = {
        "als": lambda: recommendations(
            materialize(Factorizer(train_df).factors()), train_df, movies
        ),
        "popular": lambda: recommend_most_rated(train_df, movies),
    }
    relevant_counts = relevant_df.groupBy("user_id").agg(count("*").alias("n_relevant"))
    aggregates = (
        "sort_array(collect_list(struct(pick_rank, movie_id))).movie_id AS picks",
        "int(count(rating)) AS n_hits",
        "sum(nvl2(rating, 1 / log2(pick_rank + 1), 0)) AS gain",
    )
    ideal_dcg = f"aggregate(sequence(1, least(n_relevant, {PICKS})), 0D, (total, rank) -> total + 1 / log2(rank + 1))"

    def evaluate_recommender(name: str, recommended_df: DataFrame) -> DataFrame:
        user_metrics = (
            recommended_df.join(relevant_df, list(RATING_KEY), "left")
            .groupBy("user_id")
            .agg(*map(expr, aggregates))
        )
        return relevant_counts.join(user_metrics, "user_id", "left").selectExpr(
            f"'{name}' AS recommender",
            "user_id",
            "n_relevant",
            "coalesce(picks, array()) AS picks",
            "coalesce(n_hits, 0) AS n_hits",
            f"coalesce(gain, 0) / {ideal_dcg} AS ndcg",
        )

    return union_all(
        map(
            evaluate_recommender,
            recommenders,
            run_concurrently(split_df.sparkSession, *recommenders.values()),
        )
    )


def summary(results: DataFrame) -> DataFrame:
    metric_exprs = (
        f"avg(n_hits / {PICKS}) AS precision",
        "avg(n_hits / n_relevant) AS recall",
        "avg(ndcg) AS ndcg",
    )
    return (
        results.groupBy("recommender")
        .agg(*map(expr, metric_exprs))
        .orderBy("recommender")
    )
