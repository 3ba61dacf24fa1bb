"""Stage intermediate tables in the shared scratch directory and compute distributed prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from orecart.functions.arrays import with_pushdown_barrier
from orecart.runtime import new_scratch_path
from orecart.session import temporary_settings

_RELEASE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 16 << 20


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table that survives executor loss, and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed and supports column pruning. It also appears in joins as a plain
    scan, which lets adaptive query execution (AQE) split skewed partitions on the other side.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with temporary_settings(spark, _RELEASE_SHUFFLE_FILES):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def hide_partitioning(df: DataFrame, join_key: str) -> DataFrame:
    """Hide the existing partitioning on ``join_key`` from the planner, so that a join on it shuffles both sides.

    AQE needs both shuffles to split skewed partitions on the other side of the join.
    """
    return df.withColumn(join_key, with_pushdown_barrier(col(join_key)))


def with_prefix_sums(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add an exclusive per-group prefix sum for each named expression in ``exprs``. ``group_col`` must be non-null.

    Rows are range-partitioned into partitions of similar size, regardless of group skew. Each partition is summed
    independently, then offset by the group's total over the preceding partitions.
    """
    ranged_df = stage_to_parquet(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = ranged_df.groupBy(group_col, "_range").agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    offsets_df = totals_df.select(
        group_col,
        "_range",
        *[F.sum(name).over(preceding_ranges).alias(name) for name in exprs]
    )
    sums = {
        name: zeroifnull(name) + zeroifnull(F.sum(expr).over(preceding_rows))
        for name, expr in exprs.items()
    }
    return (
        ranged_df.join(offsets_df, [group_col, "_range"])
        .withColumns(sums)
        .drop("_range")
    )
