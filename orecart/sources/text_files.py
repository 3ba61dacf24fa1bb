"""Read directories of text files into DataFrames with one row per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.streaming import DataStreamReader

from orecart.operators.joins import union_all
from orecart.runtime import get_parallelism, materialize, pickle_module_by_value
from orecart.sources.files import resolve_executor_path, qualify_path
from orecart.sources.tables import create_local_df

pickle_module_by_value(__name__)

BYTES_PER_TASK = 128 << 20

_BYTES_PER_BATCH = 16 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def read_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read non-empty files under ``input_dir`` as a relative ``path`` and raw UTF-8 ``content``.

    Spark's built-in file sources skip names starting with ``.`` or ``_`` and fail on colons, so the executors list the
    tree breadth-first and read the files directly. Only Hadoop's checksum sidecar files are excluded.
    """
    root = qualify_path(spark, input_dir).rstrip("/")
    dirs_df = create_local_df(spark, [("",)], "path string")
    dir_count = 1
    file_dfs = []
    total_bytes = 0
    while dir_count:
        partitioned_df = dirs_df.repartition(min(dir_count, get_parallelism(spark)))
        entries_df = materialize(
            partitioned_df.mapInArrow(
                lambda batches: _list_folders(root, batches), "path string, size bigint"
            )
        )
        dirs_df = entries_df.filter("size IS NULL")
        dir_count, level_bytes = entries_df.selectExpr(
            "count_if(size IS NULL)", "coalesce(sum(size), 0)"
        ).first()
        file_dfs.append(entries_df.filter("size > 0"))
        total_bytes += level_bytes
    listing_df = union_all(file_dfs).repartition(
        max(get_parallelism(spark), total_bytes // BYTES_PER_TASK), "path"
    )
    contents_df = listing_df.mapInArrow(
        lambda batches: _read_files(root, batches), "path string, content binary"
    )
    return contents_df.selectExpr("substring(path, 2) AS path", "string(content)")


def stream_text_files(
    spark: SparkSession, input_dir: str, reader: DataStreamReader
) -> DataFrame:
    """Stream each new file's ``path`` and ``content``. A ``.`` or ``_`` prefix marks an in-progress file to skip."""
    root = qualify_path(spark, input_dir).rstrip("/") + "/"
    files_df = reader.load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return files_df.select(
        substr("path", lit(len(root) + 1)).alias("path"), col("content").cast("string")
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the entries of each directory. Subdirectories have a null size."""
    filesystem, root_path = resolve_executor_path(root)
    for batch in batches:
        entries = []
        for directory in batch["path"].to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(root_path + directory)
            )
            checksum_names = {f".{info.base_name}.crc" for info in file_infos}
            included_infos = (
                info for info in file_infos if info.base_name not in checksum_names
            )
            entries += [
                {"path": f"{directory}/{info.base_name}", "size": info.size}
                for info in included_infos
            ]
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = resolve_executor_path(root)
    for batch in batches:
        paths = batch["path"].to_pylist()
        rows = []
        buffered_bytes = 0
        for path in paths:
            with filesystem.open_input_stream(
                root_path + path, compression=None
            ) as file:
                rows.append({"path": path, "content": file.read()})
            buffered_bytes += len(rows[-1]["content"])
            if buffered_bytes > _BYTES_PER_BATCH or path == paths[-1]:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
