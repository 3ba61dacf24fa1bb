import math
import random
import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orecart.operators import tiles
from orecart.operators.cooccurrence import TaskBudget, Cooccurrence, plan_block_shards
from orecart.operators.tiles import Tile, pack_block_payloads
from orecart.sources.tables import create_local_df
from tests.support import assert_same_rows

BUDGETS = {
    "whole tiles": TaskBudget(),
    "small chunks": TaskBudget(pairs_in_memory=3),
    "hot tiles sharded": TaskBudget(entries=250),
    "all tiles sharded": TaskBudget(entries=40),
    "more blocks than baskets fill": TaskBudget(pairs=3),
}


def make_random_entries() -> list[tuple]:
    """Generate skewed entries: item 0 is in every basket, basket 0 contains every item, and some values are zero."""
    rng = random.Random(1)
    cells = {
        (basket, item)
        for basket in range(150)
        for item in [0, *rng.sample(range(60), rng.randrange(4))]
    }
    cells |= {(0, item) for item in range(60)}
    return [
        (basket - 5, item * 2**40 - 7, rng.randrange(6) / 2, rng.random() < 0.8)
        for basket, item in sorted(cells)
    ]


def brute_force_sums(entries) -> dict:
    baskets = defaultdict(list)
    sums = defaultdict(lambda: [0.0] * 4)
    for basket, item, value, *_ in entries:
        baskets[basket].append((item, value))
    for basket_items in baskets.values():
        for (left, x), (right, y) in combinations(sorted(basket_items), 2):
            sums[left, right] = [
                a + b for a, b in zip(sums[left, right], (1, x * y, x * x, y * y))
            ]
    return sums


@pytest.mark.parametrize("budget", BUDGETS.values(), ids=BUDGETS)
def test_pair_sums_are_independent_of_partitioning(spark, budget):
    entries = [entry[:3] for entry in make_random_entries()]
    expected = brute_force_sums(entries)
    pairs = Cooccurrence(
        create_local_df(spark, entries, "basket bigint, item bigint, value double"),
        budget,
    )
    assert_same_rows(
        pairs.pair_sums(at_least=2),
        [(*pair, *sums) for pair, sums in expected.items() if sums[0] >= 2],
    )
    assert pairs.pair_total == sum(sums[1] for sums in expected.values())
    assert pairs.value_total == sum(value for _, _, value in entries)


@pytest.mark.parametrize("budget", ["small chunks", "hot tiles sharded"])
def test_neighbour_means_use_known_entries_only(spark, budget):
    entries = [
        (*entry, not entry[3] or entry[0] % 2 == 0) for entry in make_random_entries()
    ]
    known = [entry for entry in entries if entry[3]]
    similarity = {
        pair: xy / math.sqrt(xx * yy)
        for pair, (_, xy, xx, yy) in brute_force_sums(known).items()
        if xy > 0
    }
    expected = []
    for basket, item, actual_value, _, is_requested in entries:
        neighbours = [
            (similarity.get((min(item, i), max(item, i))), value)
            for b, i, value, *_ in known
            if b == basket
        ]
        neighbours = [(weight, value) for weight, value in neighbours if weight]
        mean = (
            sum(w * v for w, v in neighbours) / sum(w for w, _ in neighbours)
            if neighbours
            else None
        )
        if is_requested:
            expected.append((basket, item, actual_value, len(neighbours), mean))
    df = create_local_df(
        spark,
        entries,
        "basket bigint, item bigint, value double, known boolean, wanted boolean",
    )
    assert_same_rows(Cooccurrence(df, BUDGETS[budget]).neighbour_means(), expected)


def test_slack_bounds_underestimation_of_sharded_sums(spark):
    entries = [
        (basket, f"word{item}", value + 1)
        for basket, item, value, _ in make_random_entries()
    ]
    exact = {pair: sums[1] for pair, sums in brute_force_sums(entries).items()}
    pairs = Cooccurrence(
        create_local_df(spark, entries, "basket bigint, item string, value double"),
        TaskBudget(entries=250),
    )
    estimates = {
        (left, right): total
        for left, right, total in pairs.pair_sums(("product",), 20, slack=10).collect()
    }
    assert {pair for pair, total in exact.items() if total >= 30} <= estimates.keys()
    assert all(
        exact[pair] - 10 <= total <= exact[pair] for pair, total in estimates.items()
    )
    assert any(total < exact[pair] for pair, total in estimates.items())


@pytest.mark.parametrize("entries", [10**7, 10**9, 10**12])
def test_tasks_stay_within_budget_with_hot_item(entries):
    budget, max_basket_size = TaskBudget(), 50_000
    bucket_sizes = [
        (0, entries // 3),
        *((bucket, entries // 6000) for bucket in range(1, 4001)),
    ]
    shard_counts = plan_block_shards(
        40.0 * entries, max_basket_size, bucket_sizes, 8000, budget
    )
    for block, n_shards in enumerate(shard_counts):
        block_size = sum(
            size for bucket, size in bucket_sizes if bucket % len(shard_counts) == block
        )
        assert 2 * block_size / n_shards <= budget.entries
    assert (max_basket_size / len(shard_counts)) ** 2 <= budget.pairs
    assert len(shard_counts) <= 32


def test_entries_are_replicated_only_to_tiles_with_cooccurring_items(spark):
    entries_df = spark.range(2000).selectExpr(
        "id DIV 2 AS basket", "id AS item", "1D AS value"
    )
    payloads = Cooccurrence(entries_df)._parcels().collect()
    assert (
        sum(
            pq.read_metadata(pa.BufferReader(payload.entries)).num_rows
            for payload in payloads
        )
        <= 2 * 2000
    )


def test_tile_memory_per_entry_is_bounded():
    batch_size, n_batches = 20_000, 10
    indices = np.arange(batch_size)
    columns = {
        "item": indices % 500,
        "value": np.ones(batch_size),
        "block": indices * 0,
        "mask": indices * 0 + 1,
    }
    tables = [
        pa.table(
            columns
            | {
                "basket": indices // 4 + batch_id * batch_size,
                "lot": indices * 0 + batch_id,
            }
        )
        for batch_id in range(n_batches)
    ]
    payloads = pa.Table.from_batches(
        [
            payload
            for table in tables
            for payload in pack_block_payloads(table, ["mask"], 1)
        ]
    )
    payloads = payloads.append_column("side", pa.repeat(0, n_batches))
    tracemalloc.start()
    try:
        n_cooccurrences = sum(
            batch["baskets"].to_numpy().sum()
            for batch in Tile(payloads, 1000).pair_sums(["baskets"])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        n_cooccurrences == 6 * n_batches * batch_size // 4
        and peak_bytes < 70 * n_batches * batch_size
    )


def measure_tile_sums_and_bytes_per_entry(
    batch_size=20_000, n_batches=10, **extra_columns
) -> tuple[pa.Table, float]:
    """Return the pair sums and peak bytes per entry for a synthetic tile.

    Each basket contains item 0 and three of 300 other items. ``extra_columns`` maps column names to values that are
    repeated to fill each batch.
    """
    indices = np.arange(batch_size)
    fill_values = {"value": [1.0], "block": [0], "mask": [1], **extra_columns}
    columns = {
        name: np.resize(values, batch_size) for name, values in fill_values.items()
    }
    columns["item"] = np.where(indices % 4, indices % 400, 0)
    tables = [
        pa.table(
            columns
            | {
                "basket": indices // 4 + batch_id * batch_size,
                "lot": indices * 0 + batch_id,
            }
        )
        for batch_id in range(n_batches)
    ]
    payloads = pa.Table.from_batches(
        [
            payload
            for table in tables
            for payload in pack_block_payloads(table, ["mask"], 1)
        ]
    )
    payloads = payloads.append_column("side", pa.repeat(0, n_batches))
    tracemalloc.start()
    try:
        sums = pa.Table.from_batches(Tile(payloads, 1000).pair_sums(["baskets"]))
        return sums, tracemalloc.get_traced_memory()[1] / (n_batches * batch_size)
    finally:
        tracemalloc.stop()


def test_tile_memory_is_bounded_with_hot_item(monkeypatch):
    monkeypatch.setattr(tiles, "_SORTED_AT_ONCE", 20_000)
    sums, bytes_per_entry = measure_tile_sums_and_bytes_per_entry()
    assert sums["baskets"].to_pylist() == [500] * 600 and bytes_per_entry < 50


def test_sampled_tile_memory_is_bounded_with_hot_item(monkeypatch):
    monkeypatch.setattr(tiles, "_SORTED_AT_ONCE", 20_000)
    sums, bytes_per_entry = measure_tile_sums_and_bytes_per_entry(
        chance=[0.5], drawn=[True] * 400 + [False] * 400
    )
    assert sums["baskets"].to_pylist() == [500] * 600 and bytes_per_entry < 65


def test_planner_adds_blocks_when_cheaper_than_sharding():
    n_entries = 40 * TaskBudget().entries // 2
    bucket_sizes = [(bucket, n_entries // 4096) for bucket in range(4096)]
    assert (
        max(plan_block_shards(50.0 * n_entries, 5000, bucket_sizes, 12, TaskBudget()))
        == 1
    )
