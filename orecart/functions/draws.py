"""Deterministic random sampling.

Random values are hashes of the row's key, so they do not depend on partitioning, row order or task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

_MANTISSA_BITS = 53


def uniform(keys: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values, even with the same seed."""
    bits = shiftrightunsigned(
        xxhash64(lit(salt), lit(seed), *keys), 64 - _MANTISSA_BITS
    )
    return bits / float(1 << _MANTISSA_BITS)


def choice(
    keys: Sequence[Column | str], weights: Mapping[str, float], seed: int
) -> Column:
    """Sample a name from ``weights`` with probability proportional to its weight."""
    *names, last = weights
    draw = uniform(keys, seed, "/".join(weights)) * sum(weights.values())
    upper_bounds = accumulate(weights.values())
    return coalesce(
        *[when(draw < bound, name) for name, bound in zip(names, upper_bounds)],
        lit(last)
    )


def assign_train_test_split(
    keys: Sequence[Column | str], train_fraction: float, seed: int
) -> Column:
    return choice(keys, {"train": train_fraction, "test": 1 - train_fraction}, seed)


def in_stratified_sample(
    keys: Sequence[Column | str],
    label: Column,
    fractions: Mapping[int, float],
    seed: int,
) -> Column:
    """Return whether a row is in a stratified sample with per-class ``fractions``. Unlisted classes are excluded."""
    probability = coalesce(
        *[when(label == value, fraction) for value, fraction in fractions.items()],
        lit(0.0)
    )
    return uniform(keys, seed, "sample") < probability
