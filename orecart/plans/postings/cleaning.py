"""Loading, validating, profiling and encoding job postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when

from orecart.functions.arrays import with_pushdown_barrier
from orecart.functions.draws import in_stratified_sample, assign_train_test_split
from orecart.functions.text import PLAIN_WORDS, normalize, pieces
from orecart.learning.indexer import FrequencyIndexer
from orecart.operators.columns import all_in, missing_profile, find_sparse_columns
from orecart.operators.lookup import Lookup
from orecart.sources import csv
from orecart.sources.output import Output
from orecart.sources.tables import POSTING_COLUMNS, SCHEMAS

FLAG_COLUMNS = ("telecommuting", "has_company_logo", "has_questions")
LABEL_COLUMN = "fraudulent"
TEXT_COLUMNS = ("title", "description")
CATEGORICAL_COLUMNS = (
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "job_function",
)

MAX_NULL_RATIO = 0.01

# Sampling fractions used to balance the genuine (0) and fraudulent (1) classes.
SAMPLE_FRACTIONS = {0: 0.06, 1: 1.0}
TRAIN_FRACTION = 0.7
SEED = 0


def has_valid_flags(
    flag_columns: Sequence[str] = (*FLAG_COLUMNS, LABEL_COLUMN)
) -> Column:
    """Check that every flag is '0' or '1'. Any other value indicates misaligned fields."""
    return all_in(flag_columns, ("0", "1"))


def filter_valid(postings: DataFrame) -> DataFrame:
    return postings.filter(has_valid_flags())


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse whole CSV files (``path``, ``content``) into one row per record, with a validation ``status``.

    The status is 'bad_width' if the field count is wrong (only the id is kept), otherwise 'bad_flag' or 'ok'.
    """
    record = col("record")
    has_valid_width = col("whole")
    # Spark's CSV parser fails on records with too many fields, so parse only the id if the field count is wrong.
    fields = csv.parse_record(
        when(has_valid_width, record).otherwise(csv.extract_first_field(record)),
        SCHEMAS["job_postings"],
    )
    parsed_df = (
        exports.select(
            "path", explode(csv.split_records(col("content"))).alias("record")
        )
        .withColumn("whole", csv.count_fields(record) == len(POSTING_COLUMNS))
        .select("path", "whole", with_pushdown_barrier(fields).alias("fields"))
        .select("path", "whole", "fields.*")
    )
    status = (
        when(~has_valid_width, "bad_width")
        .when(has_valid_flags(), "ok")
        .otherwise("bad_flag")
    )
    return parsed_df.withColumn("status", status).selectExpr(
        "path",
        "status",
        "job_id",
        *[f"if(whole, {name}, NULL) AS {name}" for name in POSTING_COLUMNS[1:]],
    )


def null_profile(postings: DataFrame) -> DataFrame:
    """Return each column's null count and ratio, flagging it as ``sparse`` above ``MAX_NULL_RATIO``."""
    profile = missing_profile(postings).toDF(
        "column_name", "n_rows", "n_null", "null_ratio"
    )
    return profile.selectExpr(
        "*", f"coalesce(null_ratio > {MAX_NULL_RATIO}D, false) AS sparse"
    )


def write_dense_columns(postings: DataFrame, output: Output) -> DataFrame:
    """Write the postings without their sparse columns, and report the dropped columns."""
    sparse_columns = find_sparse_columns(postings, MAX_NULL_RATIO)
    output.report("dropped_columns", sparse_columns)
    return output.table("postings", postings.drop(*sparse_columns))


def tokenize_postings(postings: DataFrame, stop_words: Lookup) -> DataFrame:
    """Add normalized text (``clean_<column>``) and tokens without stop words (``<column>_words``) for each text column."""
    df = postings.withColumns(
        {f"clean_{column}": normalize(column, PLAIN_WORDS) for column in TEXT_COLUMNS}
    )
    for column in TEXT_COLUMNS:
        tokens_column = f"{column}_words"
        df = stop_words.unlisted(
            df.withColumn(tokens_column, pieces(f"clean_{column}")),
            tokens_column,
            tokens_column,
        )
    return df


def category_codes(postings: DataFrame, output: Output) -> DataFrame:
    """Index the label, flag and categorical columns, and save the fitted indexer for reuse."""
    columns = [LABEL_COLUMN, *FLAG_COLUMNS, *CATEGORICAL_COLUMNS]
    indexer = FrequencyIndexer(
        inputCols=columns, outputCols=[f"{name}_code" for name in columns]
    )
    indexer_model = output.model("category_codes", indexer.fit(postings))
    return indexer_model.transform(postings).select("job_id", *indexer.getOutputCols())


def with_sample_split(postings: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the numeric ``label`` and a ``split``: 'train' or 'test' within the balanced sample, else 'dropped'."""
    label = col(LABEL_COLUMN).try_cast("int")
    is_sampled = in_stratified_sample(["job_id"], label, SAMPLE_FRACTIONS, seed)
    split = when(
        is_sampled, assign_train_test_split(["job_id"], TRAIN_FRACTION, seed)
    ).otherwise("dropped")
    return postings.withColumns({"label": label, "split": split})


def class_counts(sampled_df: DataFrame) -> DataFrame:
    return (
        sampled_df.filter("split <> 'dropped'")
        .groupBy("label")
        .count()
        .orderBy("label")
    )
