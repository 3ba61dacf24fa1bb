"""Lookups of array elements in tables such as stop word lists, lexicons and vocabularies."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    from_json,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from orecart.operators.joins import join_lookup
from orecart.runtime import materialize

MAX_INLINE_ENTRIES = 20_000
MAX_INLINE_ENTRY_BYTES = 256
_ENTRIES_PER_BUCKET = 3


class Lookup:
    """A two-column lookup table of unique string keys and non-null values.

    A small table is inlined into the query plan as a hash table literal, which avoids a shuffle. A larger table is
    joined to the exploded array elements. Both strategies produce the same result.
    """

    def __init__(self, table: DataFrame):
        self._table = table.toDF("_key", "_value")
        self._inline = self._as_constant()

    @classmethod
    def of_keys(cls, keys_df: DataFrame) -> "Lookup":
        """Create a membership-only lookup from a single-column DataFrame."""
        return cls(keys_df.withColumn("_listed", lit(True)))

    def values(self, df: DataFrame, keys_col: str, name: str) -> DataFrame:
        """Add an array of the values for the matched keys in ``keys_col``, preserving order and duplicates."""
        return self._select(df, keys_col, name, lambda key, value: value)

    def unlisted(self, df: DataFrame, keys_col: str, name: str) -> DataFrame:
        """Add an array of the unmatched keys in ``keys_col``, preserving order and duplicates."""
        return self._select(
            df, keys_col, name, lambda key, value: when(value.isNull(), key)
        )

    def value(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Add the lookup value for the scalar ``key`` column, or null if there is no match."""
        if self._inline is not None:
            return df.withColumn(name, self._find(col(key)))
        joined_df = join_lookup(
            df.withColumn("_key", col(key)), self._table, "_key", "left"
        )
        return joined_df.withColumn(name, col("_value")).drop("_key", "_value")

    def _select(
        self,
        df: DataFrame,
        keys_col: str,
        name: str,
        selector: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self._inline is not None:
            return df.withColumn(
                name,
                array_compact(
                    transform(keys_col, lambda key: selector(key, self._find(key)))
                ),
            )
        # Deduplicate arrays by digest, so each is looked up once and no group is larger than a single array.
        hashed_df = materialize(df.withColumn("_digest", sha2(to_json(keys_col), 256)))
        elements = (
            hashed_df.select("_digest", keys_col)
            .filter(col(keys_col).isNotNull())
            .distinct()
        )
        elements = elements.select(
            "_digest", posexplode_outer(keys_col).alias("_position", "_key")
        )
        indexed_result = struct(
            "_position", selector(col("_key"), col("_value")).alias("picked")
        )
        results_df = (
            join_lookup(elements, self._table, "_key", "left")
            .groupBy("_digest")
            .agg(
                array_compact(sort_array(collect_list(indexed_result))["picked"]).alias(
                    "_picked"
                )
            )
        )
        return (
            join_lookup(hashed_df, results_df, "_digest", "left")
            .withColumn(name, col("_picked"))
            .drop("_digest", "_picked")
        )

    def _find(self, key: Column) -> Column:
        return self._inline[pmod(F.hash(key), size(self._inline))][key]

    def _as_constant(self) -> Column | None:
        """Inline the table as an array of small maps, one per hash bucket, as Spark map lookups are linear scans."""
        entry_expr = "to_json(map(_key, _value))"
        bounded_entry_expr = f"if(octet_length({entry_expr}) <= {MAX_INLINE_ENTRY_BYTES}, {entry_expr}, NULL)"
        entries = self._table.selectExpr("hash(_key)", bounded_entry_expr).take(
            MAX_INLINE_ENTRIES + 1
        )
        if len(entries) > MAX_INLINE_ENTRIES or not all(
            entry_json for _, entry_json in entries
        ):
            return None
        buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
        for key_hash, entry_json in entries:
            buckets[key_hash % len(buckets)].update(json.loads(entry_json))
        schema = ArrayType(MapType(StringType(), self._table.schema["_value"].dataType))
        return from_json(lit(json.dumps(buckets)), schema)
