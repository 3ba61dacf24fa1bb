"""Per-bucket liquidity metrics from quotes and trades."""

from pyspark.sql import DataFrame

from orecart.plans.market.book import SPREAD_AND_VOLUME_EXPRS
from orecart.plans.market.buckets import (
    BUCKET_KEYS,
    SECONDS_COLUMN,
    aggregate_by_bucket,
    collect_tick_series,
    explode_ticks,
)


def union_quotes_and_trades(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Union batch or streaming quotes and trades for ``summary``. Each row has either a ``quote`` or a ``trade``."""
    spread_expr = SPREAD_AND_VOLUME_EXPRS["price_spread"]
    return quotes.selectExpr(
        *BUCKET_KEYS, SECONDS_COLUMN, f"struct({spread_expr} AS spread) AS quote"
    ).unionByName(
        trades.selectExpr(*BUCKET_KEYS, SECONDS_COLUMN, "struct(price, size) AS trade"),
        allowMissingColumns=True,
    )


def summary(both: DataFrame) -> DataFrame:
    """Compute activity, maximum spread and turnover for each bucket with both quotes and trades, ignoring duplicates.

    Aggregating the union avoids the row fan-out of joining quotes to trades.
    """
    aggregates = {
        "n_quotes": "count(quote)",
        "n_trades": "count(trade)",
        "price_spread_max": "max(quote.spread)",
        "trade_size_sum": "sum(trade.size)",
        "trade_amount_sum": "sum(trade.price * trade.size)",
    }
    return aggregate_by_bucket(
        explode_ticks(collect_tick_series(both, ["quote", "trade"])), aggregates
    ).filter("n_quotes > 0 AND n_trades > 0")
