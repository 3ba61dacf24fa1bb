"""Ranks and running totals that avoid sorting a large table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from orecart.operators.joins import join_lookup
from orecart.runtime import materialize

MAX_ROWS_IN_ONE_SORT = 100_000

Order = Sequence[Column | str]


def with_prefix_sum(
    df: DataFrame, name: str, value: Column, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group. ``order`` must have no ties within a group.

    Large inputs are range-partitioned into roughly equal partitions, regardless of group size. Prefix sums are
    computed within each partition and then offset by the total of the preceding partitions.
    """
    materialized_df = materialize(
        df.withColumn("_group", struct(*by) if by else lit(0))
    )
    if materialized_df.count() <= MAX_ROWS_IN_ONE_SORT:
        return materialized_df.withColumn(
            name,
            _exclusive_running_sum(value, Window.partitionBy("_group").orderBy(*order)),
        ).drop("_group")
    partitioned_df = materialize(
        materialized_df.repartitionByRange(*by, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_totals = partitioned_df.groupBy("_group", "_range").agg(
        F.sum(value).alias("_total")
    )
    offset = _exclusive_running_sum(
        col("_total"), Window.partitionBy("_group").orderBy("_range")
    )
    local_sum = _exclusive_running_sum(
        value, Window.partitionBy("_group", "_range").orderBy(*order)
    )
    joined_df = join_lookup(
        partitioned_df,
        partition_totals.withColumn("_offset", offset),
        ["_group", "_range"],
    )
    return joined_df.select(*df.columns, (col("_offset") + local_sum).alias(name))


def with_row_index(
    df: DataFrame, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    return with_prefix_sum(df, name, lit(1), order, by)


def top_per_group(
    df: DataFrame, name: str, order: Order, by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    return df.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(col(name) <= k)


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
