"""Market microstructure formulas. A null operand or a zero divisor yields null.

The formulas are SQL strings because a feature table has hundreds of expressions. A string takes one JVM call, whereas
``Column`` arithmetic takes several per operator.
"""


def weighted_price(bid: str, bid_weight: str, ask: str, ask_weight: str) -> str:
    return f"try_divide({bid} * {bid_weight} + {ask} * {ask_weight}, bigint({bid_weight}) + {ask_weight})"


def relative_spread(bid: str, ask: str) -> str:
    """Return the bid-ask spread as a fraction of the mid price."""
    return f"try_divide({ask} - {bid}, ({ask} + {bid}) / 2)"


def log_return(price: str, previous_price: str) -> str:
    """Compute the log return, which is null unless both prices are positive."""
    return f"ln({price}) - ln({previous_price})"


def realized_volatility(log_returns: str, condition: str = "true") -> str:
    """Aggregate the rows matching ``condition`` into the square root of the sum of squared log returns.

    Null returns count as zero, so all-null returns yield 0. The result is null if no rows match.
    """
    return (
        f"sqrt(sum(if({condition}, coalesce({log_returns} * {log_returns}, 0), NULL)))"
    )


def inverse_root(count: str, scale: float = 1.0) -> str:
    """Return ``sqrt(scale / count)``, or null if the count is not positive."""
    return f"if({count} > 0, sqrt({scale}D / {count}), NULL)"
