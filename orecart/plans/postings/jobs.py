"""Posting jobs over a directory of tables. Set ``postings_csv`` to read a CSV with a header instead of ``job_postings``."""

from pyspark.sql import DataFrame, SparkSession

from orecart.learning.typed_matrix import TypedEncoder
from orecart.plans.postings import cleaning
from orecart.plans.postings.fraud import (
    FraudScorer,
    FraudExperiment,
    compute_roc_auc,
    compute_classification_metrics,
)
from orecart.runtime import materialize, repartition_small_scan
from orecart.sources.csv import read_csv
from orecart.sources.headers import read_by_name
from orecart.sources.output import Output
from orecart.sources.tables import SCHEMAS, load
from orecart.sources.word_lists import load_stop_list


def posting_csv_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load raw CSV exports into a postings table partitioned by validation status."""
    records = cleaning.parse_exports(
        repartition_small_scan(load(spark, data_dir, "posting_exports"))
    )
    return Output(spark, output).table("postings", records, partition_by=["status"])


def build_typed_matrix(
    spark: SparkSession, table_csv: str, *, output: str | None = None
) -> DataFrame:
    """Encode a CSV with a header (id first, label last) as feature vectors, and save the fitted encoder."""
    df = materialize(read_csv(spark, table_csv, multi_line=True, keep_empty=True))
    writer = Output(spark, output)
    TypedEncoder.fit(df).save(writer)
    return writer.table("matrix", TypedEncoder.load(spark, writer.folder).encode(df))


def encode_typed_matrix(spark: SparkSession, table_csv: str, model: str) -> DataFrame:
    """Encode a CSV with the encoder saved in the output directory of ``build_typed_matrix``."""
    return TypedEncoder.load(spark, model).encode(
        read_csv(spark, table_csv, multi_line=True, keep_empty=True)
    )


def posting_null_profile(
    spark: SparkSession, data_dir: str, *, postings_csv: str | None = None
) -> DataFrame:
    """Compute each column's null ratio and flag the columns too sparse to use."""
    return cleaning.null_profile(_load_valid_postings(spark, data_dir, postings_csv))


def posting_dense_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Write the valid postings without their sparse columns, and return them unpivoted to one value per row."""
    dense_df = cleaning.write_dense_columns(
        _load_valid_postings(spark, data_dir, postings_csv), Output(spark, output)
    )
    return dense_df.unpivot("job_id", None, "column_name", "column_value")


def posting_words(
    spark: SparkSession, data_dir: str, *, postings_csv: str | None = None
) -> DataFrame:
    """Normalize and tokenize each posting's title and description, removing stop words."""
    tokenized_df = cleaning.tokenize_postings(
        repartition_small_scan(_load_valid_postings(spark, data_dir, postings_csv)),
        load_stop_list(spark, data_dir),
    )
    return tokenized_df.select(
        "job_id", "clean_title", "clean_description", "title_words", "description_words"
    )


def posting_category_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Index flag and categorical columns by descending frequency, and save the fitted indexer."""
    return cleaning.category_codes(
        _load_valid_postings(spark, data_dir, postings_csv), Output(spark, output)
    )


def posting_undersample(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = cleaning.SEED,
    output: str | None = None
) -> DataFrame:
    """Undersample genuine postings to 6%, keep all fraudulent ones, and assign a 70:30 train/test split."""
    sampled_df = cleaning.with_sample_split(
        _load_valid_postings(spark, data_dir), seed
    ).select("job_id", "label", "split")
    Output(spark, output).report("class_counts", cleaning.class_counts(sampled_df))
    return sampled_df


def posting_text_vectors(
    spark: SparkSession, data_dir: str, *, postings_csv: str | None = None
) -> DataFrame:
    """Train separate word embeddings for titles and descriptions, and vectorize both columns."""
    return _build_experiment(spark, data_dir, postings_csv).text_vectors()


def posting_fraud_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Score every posting for fraud with a tuned logistic regression."""
    return _build_experiment(spark, data_dir, postings_csv, output).scores("logistic")


def posting_fraud_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Score every posting for fraud with a tuned linear support vector machine."""
    return _build_experiment(spark, data_dir, postings_csv, output).scores("svm")


def posting_fraud_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Score every posting for fraud with a tuned random forest."""
    return _build_experiment(spark, data_dir, postings_csv, output).scores("forest")


def posting_fraud_perceptron(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Score every posting for fraud with a multilayer perceptron."""
    return _build_experiment(spark, data_dir, postings_csv, output).scores("perceptron")


def posting_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Run a cross-validated grid search for the fraud classifiers and flag the best hyperparameters."""
    return _build_experiment(spark, data_dir, postings_csv, output).grid_search()


def posting_feature_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Explain the fraud classifiers by ranking their features."""
    return _build_experiment(spark, data_dir, postings_csv, output).feature_weights()


def posting_fraud_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Validate, balance and embed the postings, then compare four fraud classifiers on the test set."""
    postings = _load_valid_postings(spark, data_dir, postings_csv)
    writer = Output(spark, output)
    writer.report("null_profile", cleaning.null_profile(postings))
    return FraudExperiment(
        repartition_small_scan(postings), load_stop_list(spark, data_dir), writer
    ).comparison()


def train_posting_scorer(
    spark: SparkSession,
    data_dir: str,
    model: str,
    *,
    postings_csv: str | None = None,
    output: str | None = None
) -> None:
    """Train embeddings and a logistic regression, and save them to a new directory for later scoring."""
    _build_experiment(spark, data_dir, postings_csv, output).scorer().save(model)


def score_postings(
    spark: SparkSession, data_dir: str, model: str, *, postings_csv: str | None = None
) -> DataFrame:
    """Score postings that have valid flags using a saved model. Labels are not required."""
    valid_df = _load_raw_postings(spark, data_dir, postings_csv).filter(
        cleaning.has_valid_flags(cleaning.FLAG_COLUMNS)
    )
    return FraudScorer.load(spark, model).score(
        repartition_small_scan(valid_df), load_stop_list(spark, data_dir)
    )


def evaluate_fraud_predictions(spark: SparkSession, scores: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 from a Parquet table with label and prediction."""
    return compute_classification_metrics(spark.read.parquet(scores))


def evaluate_fraud_scores(spark: SparkSession, scores: str) -> DataFrame:
    """Compute the exact ROC AUC from a Parquet table with label and score."""
    return compute_roc_auc(spark.read.parquet(scores))


def _load_raw_postings(
    spark: SparkSession, data_dir: str, postings_csv: str | None
) -> DataFrame:
    if postings_csv:
        return read_by_name(
            spark, postings_csv, SCHEMAS["job_postings"], multi_line=True
        )
    return load(spark, data_dir, "job_postings")


def _load_valid_postings(
    spark: SparkSession, data_dir: str, postings_csv: str | None = None
) -> DataFrame:
    return cleaning.filter_valid(_load_raw_postings(spark, data_dir, postings_csv))


def _build_experiment(
    spark: SparkSession,
    data_dir: str,
    postings_csv: str | None,
    output: str | None = None,
) -> FraudExperiment:
    return FraudExperiment(
        repartition_small_scan(_load_valid_postings(spark, data_dir, postings_csv)),
        load_stop_list(spark, data_dir),
        Output(spark, output),
    )
