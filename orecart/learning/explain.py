"""Feature importance ranking."""

from collections.abc import Sequence


def rank_features(
    features: Sequence[str], weights: Sequence[float]
) -> list[tuple[str, float, int]]:
    """Return (feature, weight, rank) tuples, ranked from 1 by descending weight with ties broken by name."""
    ordered = sorted(
        zip(features, weights, strict=True), key=lambda entry: (-entry[1], entry[0])
    )
    return [
        (feature, weight, rank)
        for rank, (feature, weight) in enumerate(ordered, start=1)
    ]
