"""Rating jobs over a directory of tables.

If ``ratings_csv`` is set, ratings are read from CSV with a header row instead of the ``ratings`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orecart.operators.joins import join_lookup
from orecart.plans.ratings import (
    backtest,
    blending,
    factorization,
    genres,
    history,
    similarity,
)
from orecart.plans.ratings.factorization import Factorizer, FactorStore
from orecart.plans.ratings.history import RATING_KEY
from orecart.runtime import (
    materialize,
    new_scratch_path,
    repartition_small_scan,
    run_concurrently,
)
from orecart.sources.headers import read_by_name
from orecart.sources.output import Output
from orecart.sources.tables import SCHEMAS, load

START_OF_2023 = 1_672_531_200


def rating_csv_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = history.SEED,
    output: str | None = None,
) -> DataFrame:
    """Write an 80:20 train/test split of the raw ratings to two CSV directories for downstream jobs."""
    return history.write_split(
        history.split_raw(_load_raw_ratings(spark, data_dir), seed=seed),
        Output(spark, output),
    )


def catalog_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current ratings to the movie catalogue, keeping unrated movies."""
    return genres.join_ratings(
        _load_current_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def genre_vocabulary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save a genre indexer, with the most frequently rated genres first."""
    indexer = genres.fit_genre_indexer(
        _load_current_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )
    saved_indexer = Output(spark, output).model("genre_index", indexer)
    return saved_indexer.codes.selectExpr(
        "value AS genre", "frequency", "code AS genre_index"
    )


def rating_genre_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the genres of each rated movie as indexes and as a multi-hot vector."""
    return genres.build_genre_vectors(
        _load_current_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def genre_rating_regression(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict ratings from genres alone with a linear model, and write the test set predictions."""
    split = history.split_current(
        _load_raw_ratings(spark, data_dir), genres.TRAIN_FRACTION
    )
    movie_predictions = genres.predict_movie_ratings(
        split.filter("split = 'train'"), load(spark, data_dir, "movies")
    )
    predictions = join_lookup(split, movie_predictions, "movie_id").select(
        *RATING_KEY, "rating", "split", "prediction"
    )
    blending.write_predictions(
        "genre", predictions.filter("split = 'test'"), Output(spark, output)
    )
    return predictions


def movie_pair_similarity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute and write the rating similarity of all movie pairs that share a rater."""
    return Output(spark, output).table(
        "movie_pairs",
        similarity.compute_all_pairs(_load_current_ratings(spark, data_dir)),
    )


def approx_movie_similarity(
    spark: SparkSession, data_dir: str, *, strength: int = 20
) -> DataFrame:
    """Estimate the similarity of movie pairs with at least ``strength`` shared raters, sampling the heavy raters."""
    pairs = similarity.estimate_pairs(_load_current_ratings(spark, data_dir), strength)
    return pairs.withColumnsRenamed(
        {"score": "approx_score", "strength": "approx_strength"}
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = similarity.MIN_SCORE,
    min_strength: int = similarity.MIN_STRENGTH,
    movie_id: int | None = None,
    stored_pairs: str | None = None,
) -> DataFrame:
    """Return the ten most similar movies, with their titles, for every movie or only for ``movie_id``.

    If ``stored_pairs`` points to the table written by ``movie_pair_similarity``, the ratings are not read.
    """
    if stored_pairs:
        pairs = spark.read.parquet(stored_pairs)
    elif movie_id is None:
        pairs = similarity.compute_strong_pairs(
            _load_current_ratings(spark, data_dir), min_strength + 1
        )
    else:
        pairs = similarity.compute_pairs_for_movie(
            _load_current_ratings(spark, data_dir), movie_id
        )
    return similarity.find_most_similar(
        pairs, load(spark, data_dir, "movies"), min_score, min_strength, movie_id
    )


def item_cf_predictions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict each rating with item-based collaborative filtering, and write the predictions."""
    predictions = materialize(
        similarity.predict_from_neighbours(_load_current_ratings(spark, data_dir))
    )
    blending.write_predictions("item_cf", predictions, Output(spark, output))
    return predictions


def als_rating_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Split the ratings, fit ALS on the training set, then write and evaluate the test set predictions."""
    writer = Output(spark, output)
    split = history.split_current(_load_raw_ratings(spark, data_dir, ratings_csv))
    factorizer = Factorizer(split)
    train = factorizer.ratings.filter("split = 'train'")

    def predict() -> DataFrame:
        test_predictions = materialize(
            factorizer.held_out_predictions(side_by_side=factorization.FOLDS + 1)
        )
        blending.write_predictions("als", test_predictions, writer)
        writer.report(
            "als_test_errors",
            blending.compute_error_metrics(test_predictions, {"als": "prediction"}),
        )
        return test_predictions

    def cross_validate() -> None:
        (trial,), _ = factorizer.cross_validate(
            train, [factorization.SETTING], other_fits=1
        )
        writer.report(
            "als_cross_validation",
            trial.setting | {"fold_rmse": trial.fold_scores, "rmse": trial.mean},
        )

    predictions = run_concurrently(
        spark, predict, cross_validate, lambda: history.write_split(split, writer)
    )[0]
    return train.select(*RATING_KEY, "rating", "split").unionByName(
        predictions, allowMissingColumns=True
    )


def als_grid_search(
    spark: SparkSession, data_dir: str, *, ratings_csv: str | None = None
) -> DataFrame:
    """Tune the ALS rank and regularisation by cross-validation."""
    return factorization.grid_search(
        materialize(_load_current_ratings(spark, data_dir, ratings_csv))
    )


def als_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit ALS on all current ratings and write the user and movie factors for serving."""
    ratings = materialize(_load_current_ratings(spark, data_dir, ratings_csv))
    return Output(spark, output).table("factors", Factorizer(ratings).factors())


def predict_ratings(spark: SparkSession, pairs: str, factors: str) -> DataFrame:
    """Predict ratings for a Parquet table of (user_id, movie_id) pairs using previously saved factors."""
    return factorization.with_predictions(
        spark.read.parquet(pairs), spark.read.parquet(factors)
    )


def train_factor_store(
    spark: SparkSession, data_dir: str, store: str, *, ratings_csv: str | None = None
) -> None:
    """Fit ALS on all current ratings and save the factors to a new store that supports adding users later."""
    FactorStore(spark, store).learn(_load_current_ratings(spark, data_dir, ratings_csv))


def add_new_users(spark: SparkSession, ratings: str, store: str) -> DataFrame:
    """Fold the users from a Parquet ratings table into the factor store without retraining."""
    return FactorStore(spark, store).add_users(
        history.current(spark.read.schema(SCHEMAS["ratings"]).parquet(ratings))
    )


def als_new_user_fold_in(
    spark: SparkSession,
    data_dir: str,
    *,
    joined_from: int = START_OF_2023,
    store: str | None = None,
) -> DataFrame:
    """Fit ALS on existing users, then fold in the users whose first rating is at or after ``joined_from``."""
    ratings = materialize(history.current(_load_raw_ratings(spark, data_dir)))
    is_new = (F.min("rated_at") >= joined_from).alias("is_new")
    ratings = join_lookup(ratings, ratings.groupBy("user_id").agg(is_new), "user_id")
    factor_store = FactorStore(spark, store or new_scratch_path(spark))
    factor_store.learn(ratings.filter("NOT is_new").select(*RATING_KEY, "rating"))
    return factor_store.add_users(ratings.filter("is_new"))


def als_top_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Recommend the ten unrated movies with the highest predicted ratings for each user."""
    writer = Output(spark, output)
    ratings = materialize(_load_current_ratings(spark, data_dir, ratings_csv))
    factors = writer.table("factors", Factorizer(ratings).factors())
    recommendations = factorization.recommendations(
        factors, ratings, load(spark, data_dir, "movies")
    )
    return writer.table("recommendations", recommendations)


def hybrid_rating_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict held-out ratings by blending the ALS, item-based collaborative filtering and genre models."""
    split = history.split_current(_load_raw_ratings(spark, data_dir, ratings_csv))
    return blending.hybrid(
        split, load(spark, data_dir, "movies"), Output(spark, output)
    )


def recommender_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare the individual recommenders, both blends and a constant baseline on the same held-out ratings."""
    return blending.comparison(
        hybrid_rating_predictions(
            spark, data_dir, ratings_csv=ratings_csv, output=output
        )
    )


def recommender_ranking_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backtest the top ten ALS and popularity recommendations against the movies that users later liked."""
    split = backtest.split_by_time(
        history.current(_load_raw_ratings(spark, data_dir, ratings_csv))
    )
    results = materialize(backtest.evaluate(split, load(spark, data_dir, "movies")))
    Output(spark, output).report("ranking_backtest", backtest.summary(results))
    return results


def blend_prediction_files(
    spark: SparkSession, data_dir: str, predictions: str, *, output: str | None = None
) -> DataFrame:
    """Blend the als_predictions, item_cf_predictions and genre_predictions CSV outputs of upstream jobs."""
    return blending.blend(
        _load_current_ratings(spark, data_dir), predictions, Output(spark, output)
    )


def _load_raw_ratings(
    spark: SparkSession, data_dir: str, ratings_csv: str | None = None
) -> DataFrame:
    ratings = (
        read_by_name(spark, ratings_csv, SCHEMAS["ratings"])
        if ratings_csv
        else load(spark, data_dir, "ratings")
    )
    return repartition_small_scan(ratings, *RATING_KEY)


def _load_current_ratings(
    spark: SparkSession, data_dir: str, ratings_csv: str | None = None
) -> DataFrame:
    return history.current(_load_raw_ratings(spark, data_dir, ratings_csv)).select(
        *RATING_KEY, "rating"
    )
