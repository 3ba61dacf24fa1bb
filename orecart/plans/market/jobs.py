"""Market batch jobs that read from a directory of input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orecart.functions.numbers import parse_number
from orecart.operators.columns import min_max_scale
from orecart.plans.market import book, feature_table, storage, trades
from orecart.plans.market.buckets import BUCKET_KEYS, alias_exprs
from orecart.plans.market.forecasts import (
    WEIGHTED_SETTINGS,
    VolatilityModels,
    forecast,
    persistence_metrics,
)
from orecart.runtime import repartition_small_scan
from orecart.sources.csv import read_csv
from orecart.sources.headers import read_by_name
from orecart.sources.output import Output
from orecart.sources.tables import SCHEMAS, load


def book_quote_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weighted prices, spreads and volumes for every order book snapshot."""
    return book.compute_quote_metrics(_load_quotes(spark, data_dir))


def book_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log returns between consecutive snapshots of each bucket."""
    return book.compute_log_returns(_load_quotes(spark, data_dir))


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bucket's quotes into price, spread, volume and volatility features."""
    return book.features(_load_quotes(spark, data_dir))


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bucket's trades into volatility, activity, size and amount features."""
    return trades.features(_load_trades(spark, data_dir))


def trade_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend and dispersion features for each bucket's trade prices and sizes."""
    return trades.shape(_load_trades(spark, data_dir))


def trade_size_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inverse square roots of each bucket's trade and order counts, which scale like volatility."""
    return trade_features(spark, data_dir).selectExpr(
        *BUCKET_KEYS, *alias_exprs(trades.SIZE_TAU_EXPRESSIONS)
    )


def trade_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the whole-bucket trade features to [0, 1] for scale-sensitive models."""
    features = trades.features(_load_trades(spark, data_dir), stretch_starts=())
    return min_max_scale(features, features.drop(*BUCKET_KEYS).columns)


def approx_trade_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each stock's trade prices and sizes over its whole history."""
    return trades.estimate_quartiles(_load_trades(spark, data_dir))


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the quote, trade and shape features into one row per bucket."""
    return feature_table.market_features(
        _load_quotes(spark, data_dir), _load_trades(spark, data_dir)
    )


def target_stock_split(
    spark: SparkSession, data_dir: str, *, seed: int = feature_table.SPLIT_SEED
) -> DataFrame:
    """Split the targets 2:1, stratified by stock so that each stock is used for both training and evaluation."""
    return feature_table.split_targets(
        load(spark, data_dir, "volatility_targets"), seed
    )


def volatility_feature_table(
    spark: SparkSession, data_dir: str, *, targets_csv: str | None = None
) -> DataFrame:
    """Build the training table for the volatility models: every target with its split and 195 features."""
    targets = _load_targets(spark, data_dir, targets_csv)
    return feature_table.build(
        _load_quotes(spark, data_dir), _load_trades(spark, data_dir), targets
    )


def market_partitioned_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write quotes and trades partitioned by stock and return a coverage summary of the written tables."""
    tables = {name: load(spark, data_dir, name) for name in ("order_book", "trades")}
    return storage.summarise_stock_coverage(
        storage.write_partitioned_by_stock(tables, Output(spark, output))
    )


def upsert_trade_features(spark: SparkSession, delivery: str, store: str) -> DataFrame:
    """Upsert a Parquet batch of new or late-arriving trades into the trade feature store."""
    feature_store = storage.open_trade_feature_store(spark, store)
    feature_store.upsert(spark.read.schema(SCHEMAS["trades"]).parquet(delivery))
    return feature_store.read("features")


def build_model_matrix(
    spark: SparkSession, features_csv: str, *, output: str | None = None
) -> DataFrame:
    """Convert a CSV feature table with a header row into feature arrays with labels and relative-error weights."""
    return feature_table.model_matrix(
        read_csv(spark, features_csv), Output(spark, output)
    )


def naive_volatility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline, which predicts unchanged volatility, per stock and overall."""
    return persistence_metrics(
        _load_quotes(spark, data_dir), load(spark, data_dir, "volatility_targets")
    )


def volatility_linear(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict each bucket's next-period volatility with a tuned linear regression."""
    return _build_models(spark, data_dir, features_csv, output).predictions("linear")


def volatility_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict each bucket's next-period volatility with a tuned regression tree."""
    return _build_models(spark, data_dir, features_csv, output).predictions("tree")


def volatility_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict each bucket's next-period volatility with a tuned random forest."""
    return _build_models(spark, data_dir, features_csv, output).predictions("forest")


def volatility_boosted(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict each bucket's next-period volatility with tuned gradient-boosted trees."""
    return _build_models(spark, data_dir, features_csv, output).predictions("boosted")


def volatility_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rank the volatility features by their gain-based importance in the boosted model."""
    return _build_models(spark, data_dir, features_csv, output).importances()


def volatility_regressor_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Tune four regressor types on the same data and compare their validation errors."""
    return _build_models(spark, data_dir, features_csv, output).comparison()


def volatility_weighted_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    max_depth: int = WEIGHTED_SETTINGS[0].max_depth,
    output: str | None = None,
) -> DataFrame:
    """Train and save two boosted models that minimise relative error, and predict every bucket with both.

    ``max_depth`` sets the maximum tree depth for the first model only.
    """
    settings = (
        replace(WEIGHTED_SETTINGS[0], max_depth=max_depth),
        *WEIGHTED_SETTINGS[1:],
    )
    return _build_models(spark, data_dir, features_csv, output).weighted_predictions(
        settings
    )


def train_volatility_forecaster(
    spark: SparkSession, data_dir: str, model: str, *, targets_csv: str | None = None
) -> None:
    """Train a boosted model that minimises relative error and save it for inference on other buckets."""
    features = volatility_feature_table(spark, data_dir, targets_csv=targets_csv)
    VolatilityModels(features, Output(spark, model)).save_forecaster()


def forecast_volatility(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Use a saved model to forecast every bucket that has quotes and trades. No targets are needed."""
    return forecast(
        feature_table.without_targets(
            _load_quotes(spark, data_dir), _load_trades(spark, data_dir)
        ),
        model,
    )


def volatility_unlabelled_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    targets_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train and save a forecaster, then write its forecasts for the unlabelled buckets."""
    results = Output(spark, output)
    train_volatility_forecaster(
        spark, data_dir, results.folder, targets_csv=targets_csv
    )
    labelled_buckets = _load_targets(spark, data_dir, targets_csv).filter(
        parse_number("target").isNotNull()
    )
    forecasts = forecast_volatility(spark, data_dir, results.folder)
    return results.table(
        "forecasts", forecasts.join(labelled_buckets, list(BUCKET_KEYS), "left_anti")
    )


def _load_targets(
    spark: SparkSession, data_dir: str, targets_csv: str | None
) -> DataFrame:
    if targets_csv:
        return read_by_name(spark, targets_csv, SCHEMAS["volatility_targets"])
    return load(spark, data_dir, "volatility_targets")


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "order_book"), *BUCKET_KEYS)


def _load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "trades"), *BUCKET_KEYS)


def _build_models(
    spark: SparkSession, data_dir: str, features_csv: str | None, output: str | None
) -> VolatilityModels:
    if features_csv:
        features = feature_table.from_text(read_csv(spark, features_csv))
    else:
        features = volatility_feature_table(spark, data_dir)
    return VolatilityModels(features, Output(spark, output))
