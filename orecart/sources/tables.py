"""Schemas and loaders for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

POSTING_COLUMNS = (
    "job_id",
    "title",
    "location",
    "department",
    "salary_range",
    "company_profile",
    "description",
    "requirements",
    "benefits",
    "telecommuting",
    "has_company_logo",
    "has_questions",
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "job_function",
    "fraudulent",
)
TWEET_COLUMNS = (
    "tweet_id",
    "created_at",
    "tweet",
    "likes",
    "retweet_count",
    "source",
    "user_id",
    "user_location",
    "lat",
    "lon",
    "country",
    "collected_at",
)


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


SCHEMAS = {
    "order_book": (
        "stock_id bigint, time_id bigint, seconds_in_bucket int, "
        "bid_price1 double, ask_price1 double, bid_price2 double, ask_price2 double, "
        "bid_size1 int, ask_size1 int, bid_size2 int, ask_size2 int"
    ),
    "trades": "stock_id bigint, time_id bigint, seconds_in_bucket int, price double, size int, order_count int",
    "volatility_targets": "stock_id bigint, time_id bigint, target string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "job_postings": text_schema(POSTING_COLUMNS),
    "posting_exports": "path string, content string",
    "tweets": text_schema(TWEET_COLUMNS),
    "documents": "doc_id bigint, text string, lang string",
    "speeches": "path string, content string",
    "speech_pages": "url string, fetched_at timestamp_ntz, html string",
    "stop_words": "word string, lang string",
    "sentiment_lexicon": "word string, polarity double",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as model coefficients, without using Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
