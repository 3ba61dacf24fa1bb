"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from orecart.sources.store import Store
from orecart.sources.tables import SCHEMAS


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    transform_batch: Callable[[DataFrame], dict[str, DataFrame]],
    poll_seconds: int | None = None,
) -> None:
    """Transform and commit each micro-batch until no new files remain, or indefinitely with ``poll_seconds``.

    Queries are stateless, so no state accumulates in memory and late rows are never dropped. The checkpoint is in the
    store's directory, and each commit records its batch ID, so a batch replayed after a restart is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch():
            store.apply(transform_batch(batch_df), batch=batch_id)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{store.folder}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
