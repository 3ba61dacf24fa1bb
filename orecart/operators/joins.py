"""Join and union helpers that handle skewed keys and unexpectedly large inputs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
)

from orecart.runtime import materialize

MAX_BROADCAST_BYTES = 64 << 20
_WORD_BYTES = 8


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to ``df``, whose join key may be skewed. See ``broadcast_if_small``."""
    return df.join(
        broadcast_if_small(lookup_df), on if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize the lookup side of one or more joins and broadcast it only if its estimated size is small.

    Larger tables use a sort-merge join. Once materialized, the table appears in the plan as a plain scan, which lets
    adaptive query execution (AQE) split skewed partitions. AQE cannot do so next to an aggregate on the join key.
    """
    materialized_df = materialize(lookup_df)
    return materialized_df.hint(
        "broadcast"
        if estimate_size_in_bytes(materialized_df) <= MAX_BROADCAST_BYTES
        else "merge"
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` using a full scan."""
    fixed_bytes = _WORD_BYTES * (len(df.columns) + 1)
    row_size_expr = " + ".join(
        [f"{fixed_bytes}L", *filter(None, map(_variable_width_expr, df.schema))]
    )
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def _variable_width_expr(field: StructField) -> str | None:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return f"coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_WORD_BYTES}L * coalesce(array_size(`{field.name}`), 0)"
    if isinstance(data_type, AtomicType):
        return None
    return f"octet_length(to_json(struct(`{field.name}`)))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
