"""DuckDB reference queries over the input tables. Tests compare the market jobs' output against them."""

_WINDOW_STARTS = {
    "": 0,
    "_100": 100,
    "_200": 200,
    "_300": 300,
    "_400": 400,
    "_500": 500,
}
_BUCKET_WINDOW = (
    "WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)"
)


def _log_return(price: str) -> str:
    log_price = f"ln(CASE WHEN {price} > 0 THEN {price} END)"
    return f"{log_price} - lag({log_price}) OVER w"


def _aggregate_since(window_start: int, aggregate: str) -> str:
    filtered_expr = (
        f"coalesce({aggregate} FILTER (seconds_in_bucket >= {window_start}), 0)"
    )
    return (
        f"CASE WHEN max(seconds_in_bucket) >= {window_start} THEN {filtered_expr} END"
    )


def _select(columns: dict[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())


QUOTE_MEASURES = """
SELECT stock_id, time_id, seconds_in_bucket,
       (bid_price1 * ask_size1 + ask_price1 * bid_size1) / nullif(bid_size1::BIGINT + ask_size1, 0) AS wap1,
       (bid_price2 * ask_size2 + ask_price2 * bid_size2) / nullif(bid_size2::BIGINT + ask_size2, 0) AS wap2,
       (bid_price1 * bid_size1 + ask_price1 * ask_size1) / nullif(bid_size1::BIGINT + ask_size1, 0) AS wap3,
       (bid_price2 * bid_size2 + ask_price2 * ask_size2) / nullif(bid_size2::BIGINT + ask_size2, 0) AS wap4,
       abs(wap1 - wap2) AS wap_balance,
       (ask_price1 - bid_price1) / nullif((ask_price1 + bid_price1) / 2, 0) AS price_spread,
       (ask_price2 - bid_price2) / nullif((ask_price2 + bid_price2) / 2, 0) AS price_spread2,
       bid_price1 - bid_price2 AS bid_spread,
       ask_price1 - ask_price2 AS ask_spread,
       abs(bid_spread - ask_spread) AS bid_ask_spread,
       ask_size1::BIGINT + ask_size2 + bid_size1 + bid_size2 AS total_volume,
       abs(ask_size1::BIGINT + ask_size2 - bid_size1 - bid_size2) AS volume_imbalance
FROM (SELECT DISTINCT * FROM order_book)
"""

_QUOTE_RETURNS = f"""
SELECT *, {_select({f"log_return{n}": _log_return(f"wap{n}") for n in (1, 2, 3, 4)})},
       wap1 - lag(wap1) OVER w AS wap1_change
FROM ({QUOTE_MEASURES}) {_BUCKET_WINDOW}
"""

BOOK_LOG_RETURNS = f"""
SELECT stock_id, time_id, seconds_in_bucket, log_return1, log_return2, log_return3, log_return4, wap1_change
FROM ({_QUOTE_RETURNS})
"""

_BOOK_COLUMNS = {
    f"{metric}_{suffix}": f"CAST({aggregate} AS {sql_type})"
    for metrics, stat_name, stat_function, sql_type in (
        ("wap1 wap2 wap3 wap4", "std", "stddev_samp", "DOUBLE"),
        (
            "wap_balance price_spread price_spread2 bid_spread ask_spread bid_ask_spread",
            "max",
            "max",
            "DOUBLE",
        ),
        ("total_volume volume_imbalance", "max", "max", "BIGINT"),
    )
    for metric in metrics.split()
    for suffix, aggregate in (
        ("sum", f"coalesce(sum({metric}), 0)"),
        (stat_name, f"{stat_function}({metric})"),
    )
} | {
    f"log_return{n}_realized_volatility{suffix}": f"sqrt({_aggregate_since(window_start, f'sum(log_return{n} ** 2)')})"
    for suffix, window_start in _WINDOW_STARTS.items()
    for n in (1, 2, 3, 4)
}

BOOK_FEATURES = f"SELECT stock_id, time_id, {_select(_BOOK_COLUMNS)} FROM ({_QUOTE_RETURNS}) GROUP BY 1, 2"

BOOK_VOLATILITY = f"""
SELECT stock_id, time_id, count(*) AS n_quotes,
       sqrt(coalesce(sum(log_return1 ** 2), 0)) AS log_return1_realized_volatility,
       sqrt(coalesce(sum(log_return2 ** 2), 0)) AS log_return2_realized_volatility
FROM ({_QUOTE_RETURNS}) GROUP BY 1, 2
"""

_TRADE_RETURNS = f"""
SELECT *, {_log_return("price")} AS log_return, price - lag(price) OVER w AS move,
       avg(price) OVER (PARTITION BY stock_id, time_id) AS mean_price,
       avg(size) OVER (PARTITION BY stock_id, time_id) AS mean_size
FROM (SELECT DISTINCT * FROM trades) {_BUCKET_WINDOW}
"""

_WHOLE_BUCKET_COLUMNS = {
    "trade_log_return_realized_volatility": "sqrt(coalesce(sum(log_return ** 2), 0))",
    "trade_seconds_in_bucket_count_unique": "count(DISTINCT seconds_in_bucket)",
    "trade_size_sum": "sum(size)::BIGINT",
    "trade_size_max": "max(size)::BIGINT",
    "trade_size_min": "min(size)::BIGINT",
    "trade_order_count_sum": "coalesce(sum(order_count), 0)::BIGINT",
    "trade_order_count_max": "max(order_count)::BIGINT",
    "trade_amount_sum": "sum(price * size)",
    "trade_amount_max": "max(price * size)",
    "trade_amount_min": "min(price * size)",
}

_TRADE_COLUMNS = _WHOLE_BUCKET_COLUMNS | {
    f"trade_{name}_{window_start}": expression
    for window_start in (100, 200, 300, 400, 500)
    for name, expression in (
        (
            "log_return_realized_volatility",
            f"sqrt({_aggregate_since(window_start, 'sum(log_return ** 2)')})",
        ),
        (
            "seconds_in_bucket_count_unique",
            _aggregate_since(window_start, "count(DISTINCT seconds_in_bucket)"),
        ),
        ("size_sum", f"CAST({_aggregate_since(window_start, 'sum(size)')} AS BIGINT)"),
        (
            "order_count_sum",
            f"CAST({_aggregate_since(window_start, 'sum(order_count)')} AS BIGINT)",
        ),
    )
}

_SHAPE_COLUMNS = {
    "trade_tendency": "coalesce(sum(move / nullif(price, 0) * 100 * size), 0)",
    "trade_f_max": "count(*) FILTER (price > mean_price + abs(mean_price) * 1e-12)",
    "trade_f_min": "count(*) FILTER (price < mean_price - abs(mean_price) * 1e-12)",
    "trade_df_max": "count(*) FILTER (move > 0)",
    "trade_df_min": "count(*) FILTER (move < 0)",
    "trade_abs_diff_p": "median(abs(price - mean_price))",
    "trade_energy_p": "avg(price ** 2)",
    "trade_inter_quartile_p": "quantile_cont(price, 0.75) - quantile_cont(price, 0.25)",
    "trade_abs_diff_v": "median(abs(size - mean_size))",
    "trade_energy_v": "avg(size ** 2)",
    "trade_inter_quartile_v": "quantile_cont(size, 0.75) - quantile_cont(size, 0.25)",
}

WHOLE_BUCKET_TRADE_FEATURES = f"""
SELECT stock_id, time_id, {_select(_WHOLE_BUCKET_COLUMNS)} FROM ({_TRADE_RETURNS}) GROUP BY 1, 2
"""

TRADE_FEATURES = f"SELECT stock_id, time_id, {_select(_TRADE_COLUMNS)} FROM ({_TRADE_RETURNS}) GROUP BY 1, 2"

TRADE_SHAPE = f"SELECT stock_id, time_id, {_select(_SHAPE_COLUMNS)} FROM ({_TRADE_RETURNS}) GROUP BY 1, 2"

SIZE_TAU = """
SELECT stock_id, time_id, sqrt(1 / c) AS size_tau,
       sqrt(1 / c200) AS size_tau_200, sqrt(1 / c300) AS size_tau_300, sqrt(1 / c400) AS size_tau_400,
       sqrt(1 / o) AS size_tau2, sqrt(0.33 / o) - sqrt(1 / o) AS size_tau2_200,
       sqrt(0.5 / o) AS size_tau2_300, sqrt(0.33 / o) AS size_tau2_400, sqrt(0.33 / o) - sqrt(1 / o) AS size_tau2_d
FROM (
    SELECT stock_id, time_id, count(*) AS c,
           nullif(count(*) FILTER (seconds_in_bucket >= 200), 0) AS c200,
           nullif(count(*) FILTER (seconds_in_bucket >= 300), 0) AS c300,
           nullif(count(*) FILTER (seconds_in_bucket >= 400), 0) AS c400,
           CASE WHEN sum(order_count) > 0 THEN sum(order_count)::DOUBLE END AS o
    FROM (SELECT DISTINCT * FROM trades) GROUP BY 1, 2
)
"""

_MIN_MAX_TEMPLATE = """
CASE WHEN {0} IS NOT NULL THEN coalesce(({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0), 0.5)
END"""

SCALED_TRADE_FEATURES = f"""
SELECT stock_id, time_id, {_select({name: _MIN_MAX_TEMPLATE.format(name) for name in _WHOLE_BUCKET_COLUMNS})}
FROM ({WHOLE_BUCKET_TRADE_FEATURES})
"""

MARKET_FEATURE_NAMES = (*_BOOK_COLUMNS, *_TRADE_COLUMNS, *_SHAPE_COLUMNS)

MARKET_FEATURES = f"""
SELECT stock_id, time_id, stock_id || '-' || time_id AS row_id, {", ".join(MARKET_FEATURE_NAMES)}
FROM ({BOOK_FEATURES}) JOIN ({TRADE_FEATURES}) USING (stock_id, time_id) JOIN ({TRADE_SHAPE}) USING (stock_id, time_id)
"""

LIQUIDITY = f"""
SELECT *
FROM (SELECT stock_id, time_id, count(*) AS n_quotes FROM ({QUOTE_MEASURES}) GROUP BY 1, 2)
JOIN (SELECT stock_id, time_id, count(*) AS n_trades FROM ({_TRADE_RETURNS}) GROUP BY 1, 2) USING (stock_id, time_id)
JOIN (SELECT stock_id, time_id, price_spread_max FROM ({BOOK_FEATURES})) USING (stock_id, time_id)
JOIN (SELECT stock_id, time_id, trade_size_sum, trade_amount_sum FROM ({TRADE_FEATURES})) USING (stock_id, time_id)
"""

STOCK_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, stock_id, count(*) AS n_rows, count(DISTINCT time_id) AS n_buckets,
           min(seconds_in_bucket) AS first_second, max(seconds_in_bucket) AS last_second,
           sum({size_expr})::BIGINT AS size_sum
    FROM (SELECT DISTINCT * FROM {table}) GROUP BY stock_id
    """
    for table, size_expr in (
        ("order_book", "bid_size1::BIGINT + ask_size1"),
        ("trades", "size"),
    )
)

TARGETS = r"""
SELECT stock_id, time_id, CASE WHEN isfinite(number) THEN number END AS target
FROM (
    SELECT stock_id, time_id,
           TRY_CAST(regexp_extract(target, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS number
    FROM volatility_targets
)
"""

PERSISTENCE_METRICS = f"""
SELECT coalesce(stock_id::VARCHAR, 'all') AS scope, count(*) AS n_buckets,
       avg((y - p) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN count(DISTINCT y) > 1 THEN 1 - mse / var_pop(y) END AS r2,
       sqrt(avg(((y - p) / nullif(y, 0)) ** 2)) AS rmspe
FROM (
    SELECT stock_id, target AS y, log_return1_realized_volatility AS p
    FROM ({BOOK_VOLATILITY}) JOIN ({TARGETS}) USING (stock_id, time_id) WHERE target IS NOT NULL
)
GROUP BY ROLLUP (stock_id) HAVING count(*) > 0
"""

UNLABELLED_BUCKETS = f"""
SELECT stock_id, time_id, row_id, log_return1_realized_volatility AS current_volatility
FROM ({MARKET_FEATURES}) ANTI JOIN (FROM ({TARGETS}) WHERE target IS NOT NULL) USING (stock_id, time_id)
"""
