"""Arithmetic and casts that return null or a stated default instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, try_divide, when

_DECIMAL_NUMBER = r"\A\s*+([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)\s*+\z"


def parse_number(text: Column | str) -> Column:
    """Parse decimal text as a finite double, or return null. Exponents and surrounding whitespace are allowed."""
    number = regexp_extract(text, _DECIMAL_NUMBER, 1).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def harmonic_mean(x: Column, y: Column) -> Column:
    return ratio_or_zero(2 * x * y, x + y)


def relative_error_weight(label: Column) -> Column:
    """Return the weight that converts squared error to squared relative error, or null for a zero label."""
    return try_divide(lit(1.0), label * label)
