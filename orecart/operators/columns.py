"""Helpers for profiling, selecting, casting and scaling multiple columns."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField

from orecart.runtime import materialize


def all_in(columns: Sequence[str], allowed: Collection) -> Column:
    """Check that every column holds an allowed value. Evaluates to null if any is null and none is invalid."""
    return reduce(
        lambda left, right: left & right, [col(name).isin(*allowed) for name in columns]
    )


def missing_profile(df: DataFrame, nan_is_missing: bool = False) -> DataFrame:
    """Return ``column_name``, ``n_rows``, ``n_missing`` and ``missing_ratio`` for each column in a single scan."""

    def is_missing(field: StructField) -> Column:
        value = col(f"`{field.name}`")
        if nan_is_missing and isinstance(field.dataType, StringType):
            return value.isNull() | (value == "NaN")
        if nan_is_missing and isinstance(field.dataType, (FloatType, DoubleType)):
            return value.isNull() | isnan(value)
        return value.isNull()

    counts = [
        struct(
            lit(field.name).alias("column_name"),
            count_if(is_missing(field)).alias("n_missing"),
        )
        for field in df.schema
    ]
    return (
        df.agg(count("*").alias("n_rows"), array(*counts).alias("counts"))
        .select("n_rows", inline("counts"))
        .select(
            "column_name",
            "n_rows",
            "n_missing",
            try_divide("n_missing", "n_rows").alias("missing_ratio"),
        )
    )


def find_sparse_columns(df: DataFrame, max_null_ratio: float) -> list[str]:
    """Return the columns whose null ratio exceeds ``max_null_ratio``."""
    sparse_df = missing_profile(df).filter(col("missing_ratio") > max_null_ratio)
    return [row.column_name for row in sparse_df.collect()]


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the columns of a given type or its subtypes, such as ``StringType`` or ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def feature_columns(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the non-excluded columns sorted by code point, so feature vectors do not depend on schema order."""
    return sorted(set(df.columns) - set(exclude))


def cast_columns(df: DataFrame, columns: Collection[str], data_type: str) -> DataFrame:
    """Cast the given columns, preserving column order. Values that cannot be cast become null."""
    return df.selectExpr(
        *[
            (
                f"try_cast(`{name}` AS {data_type}) AS `{name}`"
                if name in columns
                else f"`{name}`"
            )
            for name in df.columns
        ]
    )


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rescale each column to [0, 1]. Constant columns become 0.5, and nulls are preserved."""
    materialized_df = materialize(cast_columns(df, columns, "double"))
    ranges = materialized_df.agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in columns]
    ).first()

    def scale_column(name: str) -> Column:
        min_value, max_value = ranges[name]
        if min_value == max_value:
            return when(col(name).isNotNull(), 0.5)
        return (col(name) - min_value) / (max_value - min_value)

    return materialized_df.withColumns({name: scale_column(name) for name in columns})
