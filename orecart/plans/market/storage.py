"""Market data storage: raw rows partitioned by stock, and incrementally updated bucket features."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from orecart.operators.joins import union_all
from orecart.plans.market import trades
from orecart.plans.market.buckets import (
    BUCKET_KEYS,
    SECONDS_COLUMN,
    collect_tick_series,
    explode_ticks,
)
from orecart.runtime import map_concurrently, materialize
from orecart.sources.output import Output
from orecart.sources.store import Store, Table, upsert_by_key
from orecart.sources.tables import SCHEMAS, create_local_df

# Maximum number of batch ids in the IN filter on stored ticks. Above this, a range filter is used instead.
MAX_LISTED_IDS = 1_000

_SIZE_EXPRESSIONS = {"order_book": "bigint(bid_size1) + ask_size1", "trades": "size"}


def write_partitioned_by_stock(
    tables: dict[str, DataFrame], output: Output
) -> dict[str, DataFrame]:
    """Deduplicate each table, write it partitioned by ``stock_id``, and return the written tables.

    Data is range-partitioned by bucket, so high-volume stocks are written in parallel and low-volume ones produce few files.
    """

    def write_table(name: str) -> DataFrame:
        df = tables[name]
        buckets = collect_tick_series(
            df, df.drop(*BUCKET_KEYS, SECONDS_COLUMN).columns
        ).repartitionByRange(*BUCKET_KEYS)
        return output.table(
            name,
            explode_ticks(buckets).sortWithinPartitions(*BUCKET_KEYS, SECONDS_COLUMN),
            partition_by=["stock_id"],
        )

    return dict(zip(tables, map_concurrently(output.spark, write_table, tables)))


def summarise_stock_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Return per-stock coverage statistics for the ``order_book`` and ``trades`` tables."""
    combined_df = union_all(
        table.select(
            lit(source).alias("source"),
            *BUCKET_KEYS,
            SECONDS_COLUMN,
            expr(_SIZE_EXPRESSIONS[source]).alias("size"),
        )
        for source, table in tables.items()
    )
    return combined_df.groupBy("source", "stock_id").agg(
        count("*").alias("n_rows"),
        count_distinct("time_id").alias("n_buckets"),
        F.min(SECONDS_COLUMN).alias("first_second"),
        F.max(SECONDS_COLUMN).alias("last_second"),
        F.sum("size").alias("size_sum"),
    )


class BucketFeatureStore(Store):
    """Maintains per-bucket ``features`` incrementally, handling late-arriving and duplicate ticks.

    A late tick changes the returns before and after it, so the raw ``ticks`` are also stored, clustered by time and stock.
    ``summarise`` aggregates rows with the schema of ``template_df`` to one row per bucket, and must deduplicate them.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        summarise: Callable[[DataFrame], DataFrame],
    ):
        self._summarise = summarise
        self._columns = template_df.drop(*BUCKET_KEYS, SECONDS_COLUMN).columns
        empty_df = create_local_df(
            template_df.sparkSession, [], _to_nullable_ddl(template_df)
        )
        cluster_columns = ("time_id", "stock_id")
        ticks_table = Table(
            _to_nullable_ddl(self._series(empty_df)),
            lambda df: self._series(explode_ticks(df)),
            cluster_columns,
        )
        features_table = Table(
            _to_nullable_ddl(summarise(empty_df)), upsert_by_key(*BUCKET_KEYS)
        )
        super().__init__(
            template_df.sparkSession, path, ticks=ticks_table, features=features_table
        )

    def upsert(self, batch_df: DataFrame) -> None:
        self.apply(self.change(batch_df))

    def change(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the ticks in ``batch_df`` and the recomputed features of the affected buckets."""
        batch_ticks = materialize(self._series(batch_df))
        joined_df = batch_ticks.join(
            self.ticks_near(batch_ticks).withColumnRenamed("ticks", "known"),
            list(BUCKET_KEYS),
            "left",
        )
        merged_ticks = joined_df.selectExpr(
            *BUCKET_KEYS, "inline(concat(ticks, coalesce(known, array())))"
        )
        return {"ticks": batch_ticks, "features": self._summarise(merged_ticks)}

    def ticks_near(self, buckets: DataFrame) -> DataFrame:
        """Read stored ticks filtered by the time and stock ids in ``buckets``, skipping files that cannot match."""

        def build_key_filter(key: str) -> Column:
            ids = [
                row[key]
                for row in buckets.select(key).distinct().take(MAX_LISTED_IDS + 1)
            ]
            if len(ids) > MAX_LISTED_IDS:
                return col(key).between(*buckets.agg(F.min(key), F.max(key)).first())
            return (
                expr(f"{key} IN ({', '.join(f'{x}L' for x in ids)})")
                if ids
                else lit(False)
            )

        stored_ticks = self.read("ticks")
        if not stored_ticks.inputFiles():
            return stored_ticks
        stock_filter, time_filter = map_concurrently(
            self.spark, build_key_filter, BUCKET_KEYS
        )
        return stored_ticks.filter(stock_filter & time_filter)

    def _series(self, df: DataFrame) -> DataFrame:
        return collect_tick_series(df, self._columns)


def open_trade_feature_store(spark: SparkSession, path: str) -> BucketFeatureStore:
    template_df = create_local_df(spark, [], SCHEMAS["trades"])
    return BucketFeatureStore(
        path, template_df, lambda df: trades.features(df, stretch_starts=())
    )


def _to_nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
