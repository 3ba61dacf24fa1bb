"""Ensemble of matrix factorisation ('als'), item-based collaborative filtering ('item_cf') and genre regression ('genre')."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, inline, lit, struct

from orecart.operators.joins import join_lookup
from orecart.operators.metrics import regression_metrics
from orecart.plans.ratings import genres, similarity
from orecart.plans.ratings.factorization import Factorizer
from orecart.plans.ratings.history import RATING_KEY
from orecart.runtime import map_concurrently, materialize
from orecart.sources.csv import read_csv
from orecart.sources.output import Output

PREDICTION_SCHEMA = "user_id bigint, movie_id bigint, prediction double"
MODELS = ("als", "item_cf", "genre")
ERROR_METRICS = ("mse", "rmse", "mae")

# Fall back to item-based collaborative filtering when ALS has no prediction.
BLEND_EXPR = "if(als_prediction IS NULL, item_cf_prediction, 0.6 * item_cf_prediction + 0.4 * als_prediction)"
HYBRID_EXPR = "0.6 * blend + 0.4 * genre_prediction"


def write_predictions(model_name: str, predictions: DataFrame, output: Output) -> None:
    """Write a model's predictions to the CSV path that ``blend`` reads."""
    output.csv(
        f"{model_name}_predictions", predictions.select(*RATING_KEY, "prediction")
    )


def blend(ratings: DataFrame, predictions_dir: str, output: Output) -> DataFrame:
    """Join saved predictions to the ratings on user and movie, blend them, and report error metrics for both blends.

    Predictions are read from headerless CSV in ``<predictions_dir>/<model>_predictions``. Missing or NaN values become null.
    """
    joined_df = ratings
    for model_name in MODELS:
        predictions = read_csv(
            output.spark,
            f"{predictions_dir}/{model_name}_predictions",
            PREDICTION_SCHEMA,
            header=False,
        )
        prediction_expr = f"nanvl(prediction, NULL) AS {model_name}_prediction"
        joined_df = joined_df.join(
            predictions.selectExpr(*RATING_KEY, prediction_expr),
            list(RATING_KEY),
            "left",
        )
    blended_df = materialize(
        joined_df.selectExpr("*", f"{BLEND_EXPR} AS blend").selectExpr(
            "*", f"{HYBRID_EXPR} AS hybrid"
        )
    )
    output.report(
        "blend_errors",
        compute_error_metrics(blended_df, {"blend": "blend", "hybrid": "hybrid"}),
    )
    return blended_df


def hybrid(split_df: DataFrame, movies: DataFrame, output: Output) -> DataFrame:
    """Fit all three models on the training split, write their test predictions as CSV and blend the saved predictions."""
    train_filter = "split = 'train'"
    test_filter = "split = 'test'"
    predictors = {
        "als": lambda: Factorizer(split_df).held_out_predictions(
            side_by_side=len(MODELS)
        ),
        "item_cf": lambda: similarity.predict_from_neighbours(
            split_df, known=train_filter, wanted=test_filter
        ),
        "genre": lambda: join_lookup(
            split_df.filter(test_filter),
            genres.predict_movie_ratings(split_df.filter(train_filter), movies),
            "movie_id",
        ),
    }
    map_concurrently(
        output.spark,
        lambda model_name: write_predictions(
            model_name, predictors[model_name](), output
        ),
        MODELS,
    )
    return blend(split_df.select(*RATING_KEY, "rating", "split"), output.folder, output)


def comparison(blended_df: DataFrame) -> DataFrame:
    """Compute error metrics for each model, both blends and a training-mean baseline, on test rows that all can predict."""
    train_mean = blended_df.filter("split = 'train'").agg(avg("rating")).scalar()
    test_df = (
        blended_df.filter("split = 'test'").dropna().withColumn("mean", train_mean)
    )
    prediction_columns = {name: f"{name}_prediction" for name in MODELS} | {
        name: name for name in ("blend", "hybrid", "mean")
    }
    return compute_error_metrics(test_df, prediction_columns)


def compute_error_metrics(
    df: DataFrame, prediction_columns: dict[str, str]
) -> DataFrame:
    """Compute error metrics per recommender in a single pass, ignoring null predictions.

    ``prediction_columns`` maps each recommender's name to its prediction column.
    """
    metric_structs = [
        struct(
            lit(name).alias("recommender"),
            count(column).alias("n_scored"),
            *regression_metrics("rating", column, ERROR_METRICS),
        )
        for name, column in prediction_columns.items()
    ]
    return df.agg(array(*metric_structs).alias("figures")).select(inline("figures"))
