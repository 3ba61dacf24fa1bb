"""Read and write small files on any file system that Spark is configured for."""

import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from orecart.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and authority, as Spark's file sources report it."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_executor_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path for use in Python code on executors."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    hadoop_fs, target_path = _resolve_hadoop_path(spark, path)
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(path)
