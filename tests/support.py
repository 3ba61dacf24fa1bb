"""Helpers for writing small test tables and comparing results with SQL or pure-Python references."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orecart.sources.tables import SCHEMAS


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to one Parquet file using the input table's schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for table, rows in tables.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def write_text_files(data_dir: Path, files: Iterable[tuple[str, str]]) -> str:
    """Write each (path, content) pair as a file under ``data_dir``."""
    for path, content in files:
        (data_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / path).write_bytes(content.encode())
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows, tolerance)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative ``tolerance``."""
    actual, expected = (
        sorted(rows.collect() if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{tuple(actual_row)!r} is not {tuple(expected_row)!r}"


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_binomial(count: int, trials: int, probability: float) -> None:
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def pairwise_auc(scored: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC from (is_positive, score) pairs by comparing every positive with every negative."""
    scored = list(scored)
    positives, negatives = (
        [score for label, score in scored if bool(label) == target]
        for target in (True, False)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


def report(output_dir: Path, name: str):
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
