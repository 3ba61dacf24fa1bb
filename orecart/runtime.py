"""Cluster runtime utilities: shared scratch space, reliable checkpoints and parallelism."""

import gc
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8
MAX_PARTITIONS_PER_CORE = 32

# A scan of this many partitions holds a few gigabytes at most.
REPARTITION_THRESHOLD = 32


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orecart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/orecart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can clean up unused shuffle files and cached blocks.

    Cleanup only runs once their driver-side objects are collected, which can take 30 minutes without memory pressure.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores.

    Use before expensive per-row work, or before grouping by ``keys``, which then needs no additional
    shuffle. Larger inputs are returned unchanged.
    """
    parallelism = get_parallelism(df.sparkSession)
    if (
        df.rdd.getNumPartitions() > min(parallelism, REPARTITION_THRESHOLD)
        or len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(parallelism, *keys)


def require_model_fits(spark: SparkSession, description: str, size_bytes: int) -> None:
    """Raise if a model exceeds ``spark.driver.maxResultSize``, since ``pyspark.ml`` collects and broadcasts it in full."""
    max_bytes = spark.sparkContext._jsc.getConf().getSizeAsBytes(
        "spark.driver.maxResultSize", "1g"
    )
    if max_bytes and size_bytes > max_bytes:
        raise ValueError(
            f"{description} takes {size_bytes} bytes. Raise spark.driver.maxResultSize, and the memory to match."
        )


def choose_num_partitions(spark: SparkSession, num_groups: int) -> int:
    """Choose one partition per expensive group, capped to limit scheduler overhead."""
    return min(num_groups, MAX_PARTITIONS_PER_CORE * get_parallelism(spark))


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_JOBS,
) -> list:
    """Apply ``action`` to each item, running the Spark jobs concurrently, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions as concurrent Spark jobs and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
