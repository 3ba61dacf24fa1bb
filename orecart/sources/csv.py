"""Read and write RFC 4180 CSV, where quoted fields may contain commas, line breaks and doubled quotes."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    to_json,
)
from pyspark.sql.types import AtomicType, StringType, StructField

_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}

# Unicode noncharacters that should never occur in text. Using them as the null marker preserves quoted empty strings.
_SENTINEL = "\ufdd0\ufdd1\ufdd2"

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\n]*+"
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    header: bool = True,
    infer_types: bool = False,
    multi_line: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Read a CSV file or directory.

    ``schema`` is applied by position, regardless of the header; to match columns by name, see ``headers``.
    Without a schema, all columns are strings unless ``infer_types`` is set, which costs an extra scan. ``multi_line``
    supports line breaks within fields and normalizes them to LF, but each file is read by a single task.
    ``keep_empty`` distinguishes quoted empty strings from nulls.
    """
    options = _QUOTE_OPTIONS | {
        "header": header,
        "inferSchema": infer_types,
        "multiLine": multi_line,
    }
    if keep_empty:
        options["nullValue"] = _SENTINEL
    df = spark.read.csv(path, schema=schema, **options)
    if not multi_line:
        return df
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: regexp_replace(f"`{name}`", r"\r\n?", "\n") for name in string_columns}
    )


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, mode: str = "errorifexists"
) -> None:
    """Write a CSV directory, preserving whitespace. Arrays, structs and vectors are serialized as JSON."""
    df.select([_to_csv_column(field) for field in df.schema]).write.csv(
        path,
        mode=mode,
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTE_OPTIONS,
    )


def _to_csv_column(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, AtomicType):
        return column
    return to_json(
        vector_to_array(column) if isinstance(field.dataType, VectorUDT) else column
    ).alias(field.name)


def split_records(content: Column) -> Column:
    """Split a column containing a whole CSV file into records, skipping the header and empty lines."""
    records = regexp_extract_all(
        regexp_replace(content, r"\A\ufeff|\r(?=\n)", ""), lit(_RECORD_PATTERN), 0
    )
    return F.filter(records, lambda _, position: position > 0)


def count_fields(record: Column) -> Column:
    return regexp_count(concat(lit(","), record), lit(f",{_FIELD_PATTERN}"))


def extract_first_field(record: Column) -> Column:
    """Return the record's first field, preserving any quotes."""
    return regexp_extract(record, _FIELD_PATTERN, 0)


def parse_record(record: Column, schema: str) -> Column:
    """Parse a record into a struct, matching fields by position. Empty fields become null."""
    return from_csv(record, schema, _QUOTE_OPTIONS)
