"""Document keys, and helpers for joining per-key results back to the source rows."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, text_hash: bigint>"
ARROW_KEY_TYPE = pa.struct(
    {"unnumbered": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def key() -> Column:
    """Build a non-null document key that sorts by id, nulls last, and distinguishes texts that share an id."""
    fields = (
        isnull("doc_id").alias("unnumbered"),
        doc_id(),
        xxhash64(text()).alias("text_hash"),
    )
    return struct(*fields).alias("key")


def select_one_per_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``documents`` for each ``key`` in ``keys``."""
    matched_df = documents.select(key(), struct("*").alias("row")).join(
        keys.select("key"), "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        matched_df.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")
    )
