"""Merge-on-read Parquet tables, updated by appending changes instead of rewriting files in place.

Each change is written to a new directory and committed by a numbered log entry, so a job that fails mid-write leaves
the tables unchanged. Readers combine the committed directories using each table's merge rule.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from orecart.runtime import map_concurrently
from orecart.sources import files
from orecart.sources.tables import create_local_df

CHANGE_COLUMN = "change"
FOLD_AT = 8

MergeRule = Callable[[DataFrame], DataFrame]


def appended(rows: DataFrame) -> DataFrame:
    """Keep all rows from all changes (the append-only merge rule)."""
    return rows.drop(CHANGE_COLUMN)


def upsert_by_key(*keys: str) -> MergeRule:
    """Return a merge rule that keeps the row from the latest change for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = rows.drop(CHANGE_COLUMN, *keys).columns
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct(*value_cols), CHANGE_COLUMN).alias("row"))
            .select(*keys, "row.*")
        )

    return merge


def sum_by_key(*keys: str) -> MergeRule:
    """Return a merge rule that sums the non-key columns for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *[
                F.sum(name).alias(name)
                for name in rows.drop(CHANGE_COLUMN, *keys).columns
            ]
        )

    return merge


@dataclass(frozen=True)
class Table:
    """A table's schema and merge rule. The rule must be associative, as compaction applies it in stages.

    With ``cluster_by``, files are range-partitioned and sorted by those columns, so filters on them can skip files.
    """

    schema: str
    merge: MergeRule = appended
    cluster_by: Sequence[str] = ()

    def laid_out(self, rows: DataFrame) -> DataFrame:
        if not self.cluster_by:
            return rows
        return rows.repartitionByRange(*self.cluster_by).sortWithinPartitions(
            *self.cluster_by
        )


class Store:
    """A set of tables updated together atomically. Concurrent writers are not supported.

    Write cost scales with the size of the change, not of the tables. Whenever ``FOLD_AT`` directories accumulate at
    the same compaction level (``age``) they are compacted into one, so read amplification grows only logarithmically.
    """

    def __init__(self, spark: SparkSession, folder: str, **tables: Table):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.tables = tables

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table as of the latest commit. Later commits do not affect it."""
        return self._merged(table, self._last_entry()["changes"])

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._last_entry()["batch"]

    def apply(self, rows: dict[str, DataFrame], batch: int | None = None) -> None:
        """Commit ``rows``, keyed by table name, recording ``batch`` as the source micro-batch ID."""
        if rows.keys() != self.tables.keys():
            raise ValueError(
                f"A change needs rows for exactly these tables: {sorted(self.tables)}"
            )
        last_entry = self._last_entry()
        number = last_entry["number"] + 1
        changes = [*last_entry["changes"], self._write(number, rows, age=0)]
        while (
            len(changes) >= FOLD_AT and changes[-FOLD_AT]["age"] == changes[-1]["age"]
        ):
            compacted = {
                table: self._merged(table, changes[-FOLD_AT:]) for table in self.tables
            }
            changes[-FOLD_AT:] = [
                self._write(number, compacted, age=changes[-1]["age"] + 1)
            ]
        entry = {
            "number": number,
            "batch": last_entry["batch"] if batch is None else batch,
            "changes": changes,
        }
        files.write_text_atomically(
            self.spark, self._entry_path(number), json.dumps(entry)
        )

    def _last_entry(self) -> dict:
        """Find the latest log entry by exponential and binary search, which relies on consecutive entry numbers."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._entry_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return {"number": 0, "batch": -1, "changes": []}
        first_missing = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
        )
        return json.loads(
            files.read_text(self.spark, self._entry_path(first_missing - 1))
        )

    def _entry_path(self, number: int) -> str:
        return f"{self.folder}/log/{number:012d}.json"

    def _path(self, table: str, change: dict) -> str:
        return f"{self.folder}/{table}/{CHANGE_COLUMN}={change['name']}"

    def _write(self, number: int, rows: dict[str, DataFrame], age: int) -> dict:
        change = {"name": f"{number:012d}-{uuid.uuid4().hex}", "age": age}
        writers = {
            table: self.tables[table].laid_out(rows[table]).write for table in rows
        }
        map_concurrently(
            self.spark,
            lambda table: writers[table].parquet(self._path(table, change)),
            rows,
        )
        return change

    def _merged(self, table: str, changes: Sequence[dict]) -> DataFrame:
        table_spec = self.tables[table]
        if not changes:
            return create_local_df(self.spark, [], table_spec.schema)
        reader = self.spark.read.schema(f"{table_spec.schema}, {CHANGE_COLUMN} string")
        paths = [self._path(table, change) for change in changes]
        return table_spec.merge(
            reader.option("basePath", f"{self.folder}/{table}").parquet(*paths)
        )
