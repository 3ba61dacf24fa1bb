"""Per-worker caches that persist across tasks."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily creates one object per Python worker and then reuses it.

    Relies on workers retaining broadcast values between tasks. Results must not depend on state that the object
    accumulated in earlier calls.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
