"""Movie genre parsing, indexing and multi-hot encoding, and genre-based rating prediction."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    avg,
    count,
    lit,
    size,
    sort_array,
)

from orecart.functions.arrays import multi_hot, sparse_vector
from orecart.functions.text import pieces
from orecart.learning.indexer import FrequencyIndexer, FrequencyIndexerModel
from orecart.operators.joins import join_lookup
from orecart.plans.ratings.history import RATING_KEY
from orecart.runtime import materialize

TRAIN_FRACTION = 0.75


def parse_movie_genres(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title", pieces("genres", "|").alias("genre_list"))


def join_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Right-join ratings to movies, keeping one row per unrated movie and dropping ratings of unknown movies.

    Implemented as an inner join plus an anti join, because an outer join could not split a hot movie's skewed partition.
    """
    ratings = materialize(ratings.select("movie_id", "user_id", "rating"))
    movies = parse_movie_genres(movies)
    unrated_movies = movies.join(
        ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    return ratings.join(movies, "movie_id").unionByName(
        unrated_movies, allowMissingColumns=True
    )


def fit_genre_indexer(ratings: DataFrame, movies: DataFrame) -> FrequencyIndexerModel:
    """Fit an indexer that orders genres by descending rating count. Unrated movies have a weight of 1."""
    weighted_movies = (
        parse_movie_genres(movies)
        .join(ratings.groupBy("movie_id").count(), "movie_id", "left")
        .fillna({"count": 1})
    )
    return FrequencyIndexer(
        inputCols=["genre_list"], outputCols=["genre_indexes"], weightCol="count"
    ).fit(weighted_movies)


def build_genre_vectors(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add genre indexes and a multi-hot vector to each rating of a known movie. Each movie is encoded once."""
    ratings = materialize(ratings.select(*RATING_KEY, "rating"))
    indexer_model = fit_genre_indexer(ratings, movies)
    genre_vector = multi_hot("genre_indexes", indexer_model.codes.count()).alias(
        "genre_vector"
    )
    encoded_movies = indexer_model.transform(parse_movie_genres(movies)).select(
        "movie_id", "genre_indexes", genre_vector
    )
    return join_lookup(ratings, encoded_movies, "movie_id").select(
        *ratings.columns, "genre_indexes", "genre_vector"
    )


def predict_movie_ratings(train_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Predict each movie's rating by linear regression on its genres. ``prediction`` is 0 without training data.

    All ratings of a movie share the same features, so training on one row per movie (the mean rating, weighted by
    the rating count) gives the same fit.
    """
    indexer_model = FrequencyIndexer(
        inputCols=["genre_list"], outputCols=["indexes"]
    ).fit(parse_movie_genres(movies))
    active_indexes = sort_array(array_distinct("indexes"))
    features = sparse_vector(
        max(1, indexer_model.codes.count()),
        active_indexes,
        array_repeat(lit(1.0), size(active_indexes)),
    )
    rating_stats = train_df.groupBy("movie_id").agg(
        avg("rating").alias("label"), count("*").alias("weight")
    )
    encoded_movies = indexer_model.transform(parse_movie_genres(movies)).select(
        "movie_id", features.alias("features")
    )
    encoded_movies = materialize(encoded_movies.join(rating_stats, "movie_id", "left"))
    training_examples = encoded_movies.filter("weight > 0")
    if training_examples.isEmpty():
        return encoded_movies.selectExpr("movie_id", "0D AS prediction")
    # maxIter and tol apply only if collinear genres rule out the closed-form solution.
    model = LinearRegression(weightCol="weight", maxIter=1000, tol=1e-10).fit(
        training_examples
    )
    return model.transform(encoded_movies).select("movie_id", "prediction")
