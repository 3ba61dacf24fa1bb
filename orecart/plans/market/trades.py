"""Per-bucket trade features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from orecart.functions.prices import inverse_root, log_return, realized_volatility
from orecart.plans.market.buckets import (
    BUCKET_KEYS,
    SECONDS_COLUMN,
    WINDOW_START_SECONDS,
    alias_exprs,
    aggregate_by_bucket,
    lag_expr,
    collect_tick_series,
    explode_ticks,
)

TRADE_COLUMNS = ("price", "size", "order_count")

# Relative tolerance for treating a price as equal to the mean, which is subject to floating-point rounding.
MEAN_TOLERANCE = 1e-12
QUARTILE_ACCURACY = 5_000

_UNIQUE_SECONDS_COLUMN = "trade_seconds_in_bucket_count_unique"
_ORDER_COUNT_COLUMN = "trade_order_count_sum"
_TAU_DIFF_EXPR = (
    f"{inverse_root(_ORDER_COUNT_COLUMN, 0.33)} - {inverse_root(_ORDER_COUNT_COLUMN)}"
)

# Inverse square roots of the activity count features; volatility scales with these.
SIZE_TAU_EXPRESSIONS = {
    "size_tau": inverse_root(_UNIQUE_SECONDS_COLUMN),
    "size_tau_200": inverse_root(f"{_UNIQUE_SECONDS_COLUMN}_200"),
    "size_tau_300": inverse_root(f"{_UNIQUE_SECONDS_COLUMN}_300"),
    "size_tau_400": inverse_root(f"{_UNIQUE_SECONDS_COLUMN}_400"),
    "size_tau2": inverse_root(_ORDER_COUNT_COLUMN),
    "size_tau2_200": _TAU_DIFF_EXPR,
    "size_tau2_300": inverse_root(_ORDER_COUNT_COLUMN, 0.5),
    "size_tau2_400": inverse_root(_ORDER_COUNT_COLUMN, 0.33),
    "size_tau2_d": _TAU_DIFF_EXPR,
}


def features(
    trades: DataFrame, stretch_starts: Sequence[int] = WINDOW_START_SECONDS
) -> DataFrame:
    """Compute ten features per bucket, plus four per time window that are null if the window has no trades."""
    ticks = explode_ticks(collect_tick_series(trades, TRADE_COLUMNS)).selectExpr(
        "*",
        f"{log_return('price', lag_expr('price'))} AS log_return",
        "price * size AS amount",
    )
    aggregates = {
        "log_return_realized_volatility": realized_volatility("log_return"),
        "seconds_in_bucket_count_unique": "count(*)",
        "size_sum": "sum(size)",
        "size_max": "bigint(max(size))",
        "size_min": "bigint(min(size))",
        "order_count_sum": "coalesce(sum(order_count), 0)",
        "order_count_max": "bigint(max(order_count))",
        "amount_sum": "sum(amount)",
        "amount_max": "max(amount)",
        "amount_min": "min(amount)",
    }
    for start in stretch_starts:
        in_window = f"{SECONDS_COLUMN} >= {start}"
        aggregates |= {
            f"log_return_realized_volatility_{start}": realized_volatility(
                "log_return", in_window
            ),
            f"seconds_in_bucket_count_unique_{start}": f"sum(if({in_window}, 1, NULL))",
            f"size_sum_{start}": f"sum(if({in_window}, size, NULL))",
            f"order_count_sum_{start}": f"sum(if({in_window}, coalesce(order_count, 0), NULL))",
        }
    return aggregate_by_bucket(ticks, aggregates, prefix="trade_")


def shape(trades: DataFrame) -> DataFrame:
    """Compute eleven features per bucket for price direction and the dispersion of prices (``_p``) and sizes (``_v``)."""
    buckets = (
        collect_tick_series(trades, TRADE_COLUMNS)
        .selectExpr(
            *BUCKET_KEYS, "ticks.price AS p", "cast(ticks.size AS array<double>) AS v"
        )
        .selectExpr(
            "*",
            "transform(p, (x, i) -> x - get(p, i - 1)) AS moves",
            *[
                f"{_array_sum(column)} / size({column}) AS mean_{column}"
                for column in "pv"
            ],
        )
        .selectExpr(
            "*",
            *[f"sort_array({column}) AS sorted_{column}" for column in "pv"],
            *[
                f"sort_array({_absolute_deviations(column, f'mean_{column}')}) AS distances_{column}"
                for column in "pv"
            ],
        )
    )
    tolerance = f"abs(mean_p) * {MEAN_TOLERANCE}"
    feature_exprs = {
        "tendency": _array_sum(
            "transform(moves, (move, i) -> coalesce(try_divide(move, p[i]) * 100 * v[i], 0))"
        ),
        "f_max": f"bigint(size(filter(p, x -> x - mean_p > {tolerance})))",
        "f_min": f"bigint(size(filter(p, x -> mean_p - x > {tolerance})))",
        "df_max": "bigint(size(filter(moves, move -> move > 0)))",
        "df_min": "bigint(size(filter(moves, move -> move < 0)))",
    }
    for column in "pv":
        q1, q3 = (
            _quantile(f"sorted_{column}", probability) for probability in (0.25, 0.75)
        )
        feature_exprs |= {
            f"abs_diff_{column}": _quantile(f"distances_{column}", 0.5),
            f"energy_{column}": f"{_array_sum(f'transform({column}, x -> x * x)')} / size({column})",
            f"inter_quartile_{column}": f"{q3} - {q1}",
        }
    return buckets.selectExpr(
        *BUCKET_KEYS, *alias_exprs(feature_exprs, prefix="trade_")
    )


def estimate_quartiles(trades: DataFrame) -> DataFrame:
    """Estimate price and size quartiles per stock with mergeable sketches, so no task needs all of a stock's rows."""
    quartile_exprs = [
        expr(
            f"percentile_approx(double({measure}), array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY}) AS {measure}"
        )
        for measure in ("price", "size")
    ]
    return (
        trades.select(*BUCKET_KEYS, SECONDS_COLUMN, "price", "size")
        .distinct()
        .groupBy("stock_id")
        .agg(count("*").alias("n_trades"), *quartile_exprs)
        .unpivot(["stock_id", "n_trades"], ["price", "size"], "measure", "q")
        .selectExpr(
            "stock_id",
            "measure",
            "n_trades",
            "q[0] AS q1",
            "q[1] AS q2",
            "q[2] AS q3",
            "q[2] - q[0] AS inter_quartile",
        )
    )


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, term) -> total + term)"


def _absolute_deviations(array_expr: str, centre: str) -> str:
    """Build SQL for absolute deviations. ``centre`` stays outside the lambda to avoid re-evaluating it per element."""
    return f"zip_with({array_expr}, array_repeat({centre}, size({array_expr})), (x, centre) -> abs(x - centre))"


def _quantile(sorted_array: str, probability: float) -> str:
    """Build SQL for the exact quantile of a sorted array, using linear interpolation."""
    position = f"(size({sorted_array}) - 1) * {probability}D"
    lower = f"{sorted_array}[int(floor({position}))]"
    upper = f"{sorted_array}[int(ceil({position}))]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 1))"
