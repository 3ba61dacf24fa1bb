"""Expressions over array columns."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    explode,
    from_json,
    lit,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap a select-list expression to block predicate pushdown, so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression. That is fine for cheap
    expressions but wasteful for a chain of regular expressions. Filters on a generator's output are not pushed down.
    """
    return explode(array(expr))


def total(array_expr: str) -> Column:
    return F.expr(f"aggregate({array_expr}, 0D, (total, term) -> total + term)")


def dot(left: str, right: str) -> Column:
    return total(f"zip_with({left}, {right}, (x, y) -> x * y)")


def element_counts(array_expr: str) -> Column:
    """Count each distinct non-null element, returning (``element``, ``occurrences``) structs in ascending order.

    The array is sorted and run-length encoded using the difference between consecutive run end indexes. A
    ``transform`` over a single-element array binds an intermediate result so that it is evaluated only once.
    """
    run_ends = "array_compact(transform(sorted, (x, i) -> if(x <=> get(sorted, i + 1), NULL, i)))"
    run_struct = "struct(sorted[last] AS element, last - coalesce(get(ends, k - 1), -1) AS occurrences)"
    runs = f"transform(array({run_ends}), ends -> transform(ends, (last, k) -> {run_struct}))[0]"
    return F.expr(
        f"transform(array(sort_array(array_compact({array_expr}))), sorted -> {runs})[0]"
    )


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the maximum element, taking the first on a tie."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def multi_hot(indices: Column | str, size: int) -> Column:
    """Return an array of length ``size`` with ones at ``indices`` and zeros elsewhere."""
    return transform(
        array_repeat(lit(0), size), lambda _, i: array_contains(indices, i).cast("int")
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ``pyspark.ml`` vector without leaving the JVM. ``indices`` must be ascending."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *[field.alias(name) for name, field in fields.items()]
    ).alias("vector")
    return from_json(
        to_json(struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]
