"""Metrics and features for an order book with two price levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orecart.functions.prices import (
    log_return,
    realized_volatility,
    relative_spread,
    weighted_price,
)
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

QUOTE_COLUMNS = (
    "bid_price1",
    "ask_price1",
    "bid_price2",
    "ask_price2",
    "bid_size1",
    "ask_size1",
    "bid_size2",
    "ask_size2",
)

# Weighted average prices (WAPs): 1 and 2 weight each price by the opposite side's size, 3 and 4 by the same side's.
WAP_EXPRS = {
    1: weighted_price("bid_price1", "ask_size1", "ask_price1", "bid_size1"),
    2: weighted_price("bid_price2", "ask_size2", "ask_price2", "bid_size2"),
    3: weighted_price("bid_price1", "bid_size1", "ask_price1", "ask_size1"),
    4: weighted_price("bid_price2", "bid_size2", "ask_price2", "ask_size2"),
}
SPREAD_AND_VOLUME_EXPRS = {
    "wap_balance": "abs(wap1 - wap2)",
    "price_spread": relative_spread("bid_price1", "ask_price1"),
    "price_spread2": relative_spread("bid_price2", "ask_price2"),
    "bid_spread": "bid_price1 - bid_price2",
    "ask_spread": "ask_price1 - ask_price2",
    "bid_ask_spread": "abs((bid_price1 - bid_price2) - (ask_price1 - ask_price2))",
    "total_volume": "bigint(ask_size1) + ask_size2 + bid_size1 + bid_size2",
    "volume_imbalance": "abs(bigint(ask_size1) + ask_size2 - bid_size1 - bid_size2)",
}


def compute_quote_metrics(book: DataFrame) -> DataFrame:
    """Compute WAPs, spreads and volumes for every distinct snapshot."""
    return _with_quote_metrics(
        book.select(*BUCKET_KEYS, SECONDS_COLUMN, *QUOTE_COLUMNS).distinct()
    )


def compute_log_returns(book: DataFrame) -> DataFrame:
    """Compute each WAP's log return since the bucket's previous snapshot, or null if either price is invalid."""
    change_expr = f"wap1 - {lag_expr('wap1')} AS wap1_change"
    return _deduplicate_snapshots(compute_waps(book, list(WAP_EXPRS))).selectExpr(
        *BUCKET_KEYS, SECONDS_COLUMN, *_log_return_exprs(list(WAP_EXPRS)), change_expr
    )


def compute_waps(book: DataFrame, wap_ids: Sequence[int]) -> DataFrame:
    """Project each snapshot to its keys and the requested WAPs, the only columns needed to compute returns."""
    return book.selectExpr(*BUCKET_KEYS, SECONDS_COLUMN, *_wap_exprs(wap_ids))


def compute_realized_volatilities(
    prices: DataFrame, wap_ids: Sequence[int]
) -> DataFrame:
    """Deduplicate ``compute_waps`` output and compute ``n_quotes`` and each WAP's realized volatility per bucket."""
    returns = _deduplicate_snapshots(prices).selectExpr(
        *BUCKET_KEYS, *_log_return_exprs(wap_ids)
    )
    return aggregate_by_bucket(
        returns, {"n_quotes": "count(*)"} | _volatility_exprs(wap_ids)
    )


def features(book: DataFrame) -> DataFrame:
    """Compute 48 features per bucket. Windowed features are null if the window contains no snapshots."""
    aggregates = {}
    for name in (f"wap{wap_id}" for wap_id in WAP_EXPRS):
        aggregates |= {
            f"{name}_sum": f"coalesce(sum({name}), 0)",
            f"{name}_std": f"stddev_samp({name})",
        }
    for name in SPREAD_AND_VOLUME_EXPRS:
        aggregates |= {
            f"{name}_sum": f"coalesce(sum({name}), 0)",
            f"{name}_max": f"max({name})",
        }
    for window_start in (None, *WINDOW_START_SECONDS):
        aggregates |= _volatility_exprs(list(WAP_EXPRS), window_start)
    return aggregate_by_bucket(
        _with_quote_metrics(
            explode_ticks(collect_tick_series(book, QUOTE_COLUMNS))
        ).selectExpr("*", *_log_return_exprs(list(WAP_EXPRS))),
        aggregates,
    )


def _deduplicate_snapshots(prices: DataFrame) -> DataFrame:
    return explode_ticks(
        collect_tick_series(prices, prices.drop(*BUCKET_KEYS, SECONDS_COLUMN).columns)
    )


def _with_quote_metrics(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.selectExpr("*", *_wap_exprs(list(WAP_EXPRS)))
        .selectExpr("*", *alias_exprs(SPREAD_AND_VOLUME_EXPRS))
        .drop(*QUOTE_COLUMNS)
    )


def _wap_exprs(wap_ids: Sequence[int]) -> list[str]:
    return alias_exprs({f"wap{wap_id}": WAP_EXPRS[wap_id] for wap_id in wap_ids})


def _log_return_exprs(wap_ids: Sequence[int]) -> list[str]:
    return alias_exprs(
        {
            f"log_return{wap_id}": log_return(f"wap{wap_id}", lag_expr(f"wap{wap_id}"))
            for wap_id in wap_ids
        }
    )


def _volatility_exprs(
    wap_ids: Sequence[int], window_start: int | None = None
) -> dict[str, str]:
    predicate, suffix = (
        ("true", "")
        if window_start is None
        else (f"{SECONDS_COLUMN} >= {window_start}", f"_{window_start}")
    )
    return {
        f"log_return{wap_id}_realized_volatility{suffix}": realized_volatility(
            f"log_return{wap_id}", predicate
        )
        for wap_id in wap_ids
    }
