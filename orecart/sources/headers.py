"""Read CSV files by column name, resolving each file's columns from its own header."""

import csv
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from orecart.operators.joins import broadcast_if_small
from orecart.runtime import pickle_module_by_value
from orecart.sources.csv import read_csv
from orecart.sources.files import resolve_executor_path
from orecart.sources.tables import text_schema

pickle_module_by_value(__name__)

# Alternative column names used by common dataset exports.
COLUMN_ALIASES = {"rated_at": "timestamp", "job_function": "function", "lon": "long"}

_LAYOUT_SCHEMA = pa.schema(
    {"_file": pa.string(), "_width": pa.int32(), "_places": pa.list_(pa.int32())}
)


def read_by_name(
    spark: SparkSession, path: str, schema: str, **options: bool
) -> DataFrame:
    """Read CSV files with ``HeaderedCsvSource``, raising ``ValueError`` if any file is missing a column."""
    source = HeaderedCsvSource(spark, path, schema)
    if invalid_file := source.unfit().first():
        raise ValueError(
            f"{invalid_file.file} has no column {', '.join(invalid_file.missing)}."
        )
    return source.rows(**options)


class HeaderedCsvSource:
    """A CSV file or directory. Each file may have the ``schema`` columns in any order, plus extra columns.

    If a column has no exact header match, matching ignores case and underscores, then tries ``COLUMN_ALIASES``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        columns = self._schema.names
        files_df = spark.read.load(path, "binaryFile").select(
            "path", "_metadata.file_path"
        )
        layouts_df = files_df.mapInArrow(
            lambda batches: _layouts(batches, columns),
            from_arrow_schema(_LAYOUT_SCHEMA),
        )
        self._layouts = broadcast_if_small(layouts_df)

    def unfit(self) -> DataFrame:
        """Return each ``file`` that lacks required columns, along with its ``missing`` column names."""
        missing = F.filter(
            lit(self._schema.names), lambda _, index: col("_places")[index].isNull()
        )
        return self._layouts.select(
            col("_file").alias("file"), missing.alias("missing")
        ).where("size(missing) > 0")

    def rows(self, **options: bool) -> DataFrame:
        """Read the files that have every column, passing ``options`` to ``read_csv``. Failed casts become null."""
        valid_layouts_df = self._layouts.where(
            "forall(_places, place -> place IS NOT NULL)"
        )
        fields = [
            f"_{index}"
            for index in range(valid_layouts_df.agg(F.max("_width")).first()[0] or 1)
        ]
        raw_df = read_csv(self._spark, self._path, text_schema(fields), **options)
        joined_df = raw_df.select(
            col("_metadata.file_path").alias("_file"), *fields
        ).join(valid_layouts_df, "_file")
        values_df = joined_df.select(array(*fields).alias("_values"), "_places")
        return values_df.select(
            *[
                expr(f"_values[_places[{i}]]").try_cast(f.dataType).alias(f.name)
                for i, f in enumerate(self._schema)
            ]
        )


def _layouts(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = {
            file["file_path"]: _read_header(file["path"]) for file in batch.to_pylist()
        }
        column_indices = [
            [_find_column_index(name, header) for name in columns]
            for header in headers.values()
        ]
        yield pa.record_batch(
            [list(headers), list(map(len, headers.values())), column_indices],
            _LAYOUT_SCHEMA,
        )


def _read_header(path: str) -> list[str]:
    filesystem, file_path = resolve_executor_path(path)
    with io.TextIOWrapper(
        filesystem.open_input_stream(file_path),
        "utf-8-sig",
        errors="replace",
        newline="",
    ) as file:
        return next(filter(None, csv.reader(file)), [])


def _find_column_index(name: str, header: Sequence[str]) -> int | None:
    if name in header:
        return header.index(name)
    normalized = [field.strip().lower().replace("_", "") for field in header]
    return next(
        (
            normalized.index(x)
            for x in (name.replace("_", ""), COLUMN_ALIASES.get(name))
            if x in normalized
        ),
        None,
    )
