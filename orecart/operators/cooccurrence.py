"""Exact aggregates over items that co-occur in baskets, such as words in sentences or movies in user histories.

The sums are computed as a sparse matrix product: (items x baskets) times (baskets x items). Items are
hash-partitioned into *blocks*, and each pair of blocks forms a *tile* of the result. A task receives the entries
of its tile's blocks as packed payloads (*parcels*) and accumulates their products in bounded arrays. As a result:

* pairs within a basket are never exploded into rows; a task emits aggregated sums after applying any threshold;
* an entry is sent only to tiles where it has a co-occurring item, so replication levels off as blocks are added;
* a large basket is split across all tiles, which distributes its work over the cluster;
* a tile that is too large, due to a hot item or overall volume, is split into *shards* by basket, and the
  shards' partial sums are merged afterwards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from orecart.operators.joins import union_all
from orecart.operators.tiles import (
    COSINE_SUMS,
    Tile,
    merge_neighbour_means,
    pack_block_payloads,
)
from orecart.runtime import (
    get_parallelism,
    materialize,
    choose_num_partitions,
    run_concurrently,
)

ALL_SUMS = ("baskets", *COSINE_SUMS)

_ITEM_BUCKETS = 1 << 12
_SMALL_BLOCK_COUNT = 32
_LARGE_BLOCK_COUNT = 128
_ENTRIES_PER_PARCEL = 150_000

# Approximate size of one row of a shard's partial sums, measured in packed entries.
_ENTRIES_PER_SUM = 8


@dataclass(frozen=True)
class TaskBudget:
    """Per-task size limits. They control how the work is partitioned and never affect the result."""

    entries: int = 6_000_000
    pairs: int = 16_000_000
    pairs_in_memory: int = 125_000


class Cooccurrence:
    """Aggregates over pairs of distinct items that share a basket.

    ``entries`` has one row per basket and item, without nulls: ``basket`` (bigint), ``item`` (bigint or string)
    and ``value`` (double). ``pair_total`` is the sum of pairwise value products over all baskets, and
    ``value_total`` is the sum of all values.

    For sampled estimates, entries may also have a sampling probability, ``chance``, and a ``drawn`` flag, set if
    their basket's single random draw is below it. A pair is then included only if either entry is sampled, and is
    weighted by the inverse of the larger probability.
    """

    def __init__(self, entries: DataFrame, budget: TaskBudget = TaskBudget()):
        spark = entries.sparkSession
        self.entries = materialize(entries)
        stats, bucket_counts = run_concurrently(
            spark,
            _compute_basket_stats(self.entries).first,
            self.entries.groupBy(_item_bucket()).count().collect,
        )
        self.pair_total = stats.pair_total
        self.value_total = stats.value_total
        self._shards = plan_block_shards(
            stats.pairs, stats.longest, bucket_counts, get_parallelism(spark), budget
        )
        num_basket_buckets = math.ceil(
            max(_count_entries_per_block(bucket_counts, len(self._shards)))
            / _ENTRIES_PER_PARCEL
        )
        self._lots = max(
            num_basket_buckets, 8 * max(self._shards) if max(self._shards) > 1 else 1
        )
        self._chunk = budget.pairs_in_memory
        self._item_type = self.entries.schema["item"].dataType.simpleString()

    def pair_sums(
        self, sums: Sequence[str] = ALL_SUMS, at_least: float = 0, slack: float = 0
    ) -> DataFrame:
        """Return one row per pair ``left < right`` whose first sum meets the ``at_least`` threshold.

        The supported sums are ``baskets`` (the number containing both items), ``product`` (of the two values) and
        ``left_square`` and ``right_square`` (of each value), all over the shared baskets. With ``slack``, shards
        prune small partial sums before the shuffle, so the first sum may be underestimated by up to ``slack``.
        """
        chunk_size = self._chunk

        def aggregate_tiles(tasks: GroupedData, threshold: float) -> DataFrame:
            def compute_tile_sums(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                yield from Tile(pa.Table.from_batches(batches), chunk_size).pair_sums(
                    sums, threshold
                )

            return tasks.applyInArrow(compute_tile_sums, self._pair_schema(sums))

        def aggregate_shards(shards: GroupedData) -> DataFrame:
            pairs = aggregate_tiles(shards, slack / max(self._shards)).groupBy(
                "left", "right"
            )
            return pairs.agg(*[F.sum(name).alias(name) for name in sums]).filter(
                col(sums[0]) >= at_least
            )

        return union_all(
            aggregate_shards(tasks) if sharded else aggregate_tiles(tasks, at_least)
            for sharded, tasks in self._tasks()
        )

    def neighbour_means(self) -> DataFrame:
        """Predict entries from the other entries in their basket, weighted by item cosine similarity.

        Requires two additional flags: ``known`` entries are used to compute similarities and serve as neighbours,
        and ``wanted`` entries are the prediction targets. Returns each target's ``basket``, ``item`` and ``value``,
        its number of ``neighbours`` with positive similarity, and their weighted ``mean`` (null if there are none).
        """
        chunk_size = self._chunk
        sums_schema = "block bigint, lot bigint, sums binary"

        def aggregate_tiles(tasks: GroupedData) -> DataFrame:
            return tasks.applyInArrow(
                lambda payloads: Tile(payloads, chunk_size).neighbour_sums(),
                sums_schema,
            )

        def aggregate_shards(shards: GroupedData) -> DataFrame:
            cogrouped = shards.cogroup(self._totals_for(shards))
            return cogrouped.applyInArrow(
                lambda payloads, totals: Tile(payloads, chunk_size).neighbour_sums(
                    totals
                ),
                sums_schema,
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from merge_neighbour_means(batches).to_batches()

        sums = union_all(
            aggregate_shards(tasks) if sharded else aggregate_tiles(tasks)
            for sharded, tasks in self._tasks()
        )
        output_schema = f"basket bigint, item {self._item_type}, value double, neighbours bigint, mean double"
        return self._by_lot(sums).applyInArrow(merge_partial_sums, output_schema)

    def _totals_for(self, shards: GroupedData) -> GroupedData:
        """Return the cross-shard totals for the pairs in each shard, with one row per pair and shard."""
        chunk_size = self._chunk

        def compute_shard_sums(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in Tile(pa.Table.from_batches(batches), chunk_size).pair_sums(
                COSINE_SUMS
            ):
                yield batch.append_column("task", pa.repeat(key[0], len(batch)))

        partial_sums = shards.applyInArrow(
            compute_shard_sums, f"{self._pair_schema(COSINE_SUMS)}, task bigint"
        )
        totals = {
            name: F.sum(name).over(Window.partitionBy("left", "right"))
            for name in COSINE_SUMS
        }
        return self._grouped(partial_sums.withColumns(totals), sharded=True)

    def _parcels(self) -> DataFrame:
        """Pack ``entries`` into one row per ``block``, basket bucket (``lot``) and co-occurring ``other`` block."""
        num_blocks = len(self._shards)
        num_masks = math.ceil(min(num_blocks, _LARGE_BLOCK_COUNT) / 64)
        bit_exprs = [
            f"if(block DIV 64 % {num_masks} = {i}, shiftleft(1L, int(block % 64)), 0)"
            for i in range(num_masks)
        ]
        mask_cols = [f"mask_{i}" for i in range(num_masks)]

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from pack_block_payloads(
                pa.Table.from_batches(batches), mask_cols, num_blocks
            )

        basket_bucket = pmod(xxhash64("basket"), self._lots)
        block_entries = self.entries.withColumns(
            {"block": _item_bucket() % num_blocks}
        ).selectExpr(
            "*",
            *(
                f"bit_or({bit}) OVER (PARTITION BY basket) AS {mask}"
                for bit, mask in zip(bit_exprs, mask_cols)
            ),
        )
        schema = "block bigint, lot bigint, other bigint, entries binary"
        return self._by_lot(
            block_entries.withColumn("lot", basket_bucket)
        ).applyInArrow(pack_batches, schema)

    def _by_lot(self, df: DataFrame) -> GroupedData:
        num_partitions = choose_num_partitions(
            df.sparkSession, len(self._shards) * self._lots
        )
        return df.repartition(num_partitions, "block", "lot").groupBy("block", "lot")

    def _tasks(self) -> Iterator[tuple[bool, GroupedData]]:
        """Yield the replicated payloads grouped by destination task: unsharded tiles first, then shards."""
        shard_counts_expr = f"array({', '.join(map(str, self._shards))})"
        sharded_flags = sorted({count > 1 for count in self._shards})
        payloads = (
            materialize(self._parcels()) if len(sharded_flags) > 1 else self._parcels()
        )
        tile_payloads = payloads.selectExpr(
            "*",
            "int(least(block, other)) AS low",
            "int(greatest(block, other)) AS high",
        )
        tile_payloads = tile_payloads.selectExpr(
            "*",
            f"greatest({shard_counts_expr}[low], {shard_counts_expr}[high]) AS shards",
        )
        tile_expr = "int(high * (high + 1) DIV 2 + low)"
        for sharded in sharded_flags:
            task_expr = (
                f"pmod(lot, shards) * {self._tile_count()} + {tile_expr}"
                if sharded
                else tile_expr
            )
            routed_df = tile_payloads.filter("shards > 1" if sharded else "shards = 1")
            routed_df = routed_df.selectExpr(
                "block",
                "lot",
                "entries",
                "int(sign(block - other)) AS side",
                f"{task_expr} AS task",
            )
            yield sharded, self._grouped(routed_df, sharded)

    def _grouped(self, df: DataFrame, sharded: bool) -> GroupedData:
        """Group by task, sizing partitions by task count. Spark's byte-based sizing ignores the quadratic work."""
        spark = df.sparkSession
        if not sharded:
            return df.repartitionById(
                choose_num_partitions(spark, self._tile_count()), "task"
            ).groupBy("task")
        num_tasks = sum(
            count * num_tiles
            for num_tiles, count in enumerate(sorted(self._shards), start=1)
            if count > 1
        )
        return df.repartition(choose_num_partitions(spark, num_tasks), "task").groupBy(
            "task"
        )

    def _tile_count(self) -> int:
        return math.comb(len(self._shards) + 1, 2)

    def _pair_schema(self, sums: Sequence[str]) -> str:
        return ", ".join(
            [
                f"left {self._item_type}",
                f"right {self._item_type}",
                *(f"{name} double" for name in sums),
            ]
        )


def cosine_from_sums() -> Column:
    """Compute a pair's cosine similarity over shared baskets from its sums; 0 if either item has only zero values."""
    return expr(
        "least(coalesce(try_divide(product, sqrt(left_square * right_square)), 0), 1)"
    )


def plan_block_shards(
    pairs: float,
    max_basket_size: float,
    bucket_counts: Sequence,
    parallelism: int,
    budget: TaskBudget,
) -> list[int]:
    """Choose the number of blocks and return the shard count for each block's tiles.

    ``bucket_counts`` holds (item bucket, entry count) pairs. More blocks mean more replication, so data volume alone
    raises the block count only up to a cap, and never far beyond the typical basket size; sharding handles the rest.
    ``max_basket_size`` may require more blocks to keep the largest basket's work per tile within budget. Shards must
    shuffle all their partial sums, so blocks are also added while the savings outweigh the replication cost.
    """
    num_entries = sum(count for _, count in bucket_counts)
    if not num_entries:
        return [1]
    target_blocks = max(
        math.sqrt(2 * max(parallelism, 2 * pairs / budget.pairs)),
        4 * num_entries / budget.entries,
    )
    block_cap = min(_SMALL_BLOCK_COUNT, max(4, 4 * pairs / num_entries))
    min_blocks = min(
        math.ceil(
            max(
                min(target_blocks, block_cap), max_basket_size / math.sqrt(budget.pairs)
            )
        ),
        _ITEM_BUCKETS,
    )

    def evaluate_layout(num_blocks: int) -> tuple[float, list[int]]:
        """Return the estimated shuffle volume, in entries, and the per-block shard counts for ``num_blocks``."""
        block_sizes = _count_entries_per_block(bucket_counts, num_blocks)
        load_per_entry = max(
            2 / budget.entries, 2 * pairs / num_entries / num_blocks / budget.pairs
        )
        shard_counts = [
            max(1, math.ceil(size * load_per_entry)) for size in block_sizes
        ]
        unsharded_fraction = (
            sum(
                size
                for size, num_shards in zip(block_sizes, shard_counts)
                if num_shards == 1
            )
            / num_entries
        )
        replicated_entries = (
            num_entries
            * num_blocks
            * (1 - math.exp(-2 * pairs / num_entries / num_blocks))
        )
        return (
            replicated_entries + _ENTRIES_PER_SUM * pairs * (1 - unsharded_fraction**2),
            shard_counts,
        )

    shard_counts = evaluate_layout(min_blocks)[1]
    if max(shard_counts) == 1:
        return shard_counts
    return min(
        map(
            evaluate_layout, range(min_blocks, max(min_blocks, _LARGE_BLOCK_COUNT) + 1)
        ),
        key=lambda layout: layout[0],
    )[1]


def _count_entries_per_block(bucket_counts: Sequence, num_blocks: int) -> list[int]:
    block_sizes = [0] * num_blocks
    for bucket, count in bucket_counts:
        block_sizes[bucket % num_blocks] += count
    return block_sizes


def _item_bucket() -> Column:
    return pmod(xxhash64("item"), _ITEM_BUCKETS)


def _compute_basket_stats(entries: DataFrame) -> DataFrame:
    baskets = entries.groupBy("basket").agg(
        expr("double(count(*)) AS n"),
        expr("sum(value) AS total"),
        expr("sum(value * value) AS squares"),
    )
    return baskets.selectExpr(
        "sum(n * (n - 1) / 2) AS pairs",
        "max(n) AS longest",
        "sum((total * total - squares) / 2) AS pair_total",
        "sum(total) AS value_total",
    ).fillna(0)
