"""Time bucket helpers. A bucket is a ten-minute interval for one stock, with at most one distinct row per second."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

BUCKET_KEYS = ("stock_id", "time_id")
SECONDS_COLUMN = "seconds_in_bucket"

# Features are also computed over trailing windows, from each of these offsets to the end of the bucket.
WINDOW_START_SECONDS = (100, 200, 300, 400, 500)


def collect_tick_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect the given columns into one deduplicated ``ticks`` array per bucket, sorted by second.

    Duplicates are removed before the shuffle, so a group holds at most 600 ticks however often a row is repeated.
    All downstream per-bucket operations reuse this shuffle. Also supports streaming DataFrames.
    """
    return aggregate_by_bucket(
        df,
        {
            "ticks": f"sort_array(collect_set(struct({SECONDS_COLUMN}, {', '.join(columns)})))"
        },
    )


def explode_ticks(tick_series: DataFrame) -> DataFrame:
    """Explode each bucket's ``ticks`` array into one row per tick."""
    return tick_series.selectExpr(*BUCKET_KEYS, "inline(ticks)")


def alias_exprs(expressions: dict[str, str], prefix: str = "") -> list[str]:
    """Build aliased select expressions from a mapping of column names to SQL expressions."""
    return [
        f"{expression} AS {prefix}{name}" for name, expression in expressions.items()
    ]


def aggregate_by_bucket(
    df: DataFrame, aggregates: dict[str, str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*BUCKET_KEYS).agg(*map(expr, alias_exprs(aggregates, prefix)))


def lag_expr(column: str) -> str:
    """Return a SQL expression for the column's value at the bucket's previous tick."""
    return (
        f"lag({column}) OVER (PARTITION BY stock_id, time_id ORDER BY {SECONDS_COLUMN})"
    )


def row_id() -> Column:
    return concat_ws("-", *BUCKET_KEYS).alias("row_id")
