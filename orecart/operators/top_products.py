"""Exact maximum inner product search for each user's top-k unseen items.

Items are sharded by descending vector norm, and users are hashed into groups. Each task scores one group against
one shard and emits only the top k per user, avoiding a cross join or broadcast. After the first shard, a user is
scored only against shards whose maximum norm could still improve on the current top k.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sqrt,
    when,
)

from orecart.functions.arrays import dot
from orecart.operators.joins import join_lookup
from orecart.operators.ranking import top_per_group, with_row_index
from orecart.runtime import (
    get_parallelism,
    materialize,
    choose_num_partitions,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

VECTORS_PER_TASK = 50_000
SCORES_IN_MEMORY = 250_000

# Tolerance for floating-point error in the Cauchy-Schwarz bound |u.v| <= |u||v|.
_BOUND_SLACK = 1 + 1e-9


def top_products(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return each user's top k as ``user``, ``item``, ``score`` and 1-based ``rank``, breaking ties by lowest item ID.

    ``users`` has ``user`` and ``vector``, ``items`` has ``item`` and ``vector``, and ``seen`` has the distinct
    ``user`` and ``item`` pairs to exclude. IDs are bigint and vectors are arrays of double.
    """
    spark = users.sparkSession
    items = _shard_items(items, vectors_per_task)
    max_norms = [
        norm
        for _, norm in sorted(items.groupBy("shard").agg(F.max("length")).collect())
    ]
    num_groups = max(
        get_parallelism(spark), math.ceil(users.count() / vectors_per_task)
    )
    seen = join_lookup(seen, items.select("item", "shard"), "item")
    seen_by_shard = seen.groupBy("user", "shard").agg(
        collect_list("item").alias("seen")
    )

    def score_shards(user_shards: DataFrame, shards: range) -> DataFrame:
        def group_by_task(df: DataFrame, group_expr: str) -> GroupedData:
            keyed_df = df.selectExpr("*", f"{group_expr} AS group").selectExpr(
                "*", f"shard * {num_groups} + group AS task"
            )
            return keyed_df.repartitionById(
                choose_num_partitions(spark, num_groups * len(shards)), "task"
            ).groupBy("task")

        grouped_users = group_by_task(
            user_shards.join(seen_by_shard, ["user", "shard"], "left"),
            f"pmod(hash(`user`), {num_groups})",
        )
        shard_items = items.filter(col("shard").between(shards[0], shards[-1]))
        cogrouped = grouped_users.cogroup(
            group_by_task(shard_items, f"explode(sequence(0, {num_groups - 1}))")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _top_k_items(left, right, k),
            "user bigint, item bigint, score double",
        )

    candidates = score_shards(users.withColumn("shard", lit(0)), range(1))
    if len(max_norms) > 1:
        candidates = materialize(candidates)
        user_shards = _find_remaining_shards(users, candidates, max_norms, k)
        if last_shard := user_shards.agg(F.max("shard")).first()[0]:
            candidates = candidates.unionByName(
                score_shards(user_shards, range(1, last_shard + 1))
            )
    return top_per_group(candidates, "rank", [desc("score"), "item"], ["user"], k)


def _with_norm(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("length", sqrt(dot("vector", "vector")))


def _shard_items(items: DataFrame, shard_size: int) -> DataFrame:
    indexed_items = with_row_index(_with_norm(items), "place", [desc("length"), "item"])
    return materialize(
        indexed_items.selectExpr(
            "item", "vector", "length", f"int(place DIV {shard_size}) AS shard"
        )
    )


def _find_remaining_shards(
    users: DataFrame, candidates: DataFrame, max_norms: list[float], k: int
) -> DataFrame:
    """Pair each user with every later shard whose maximum norm could improve on the user's current top k."""
    thresholds = candidates.groupBy("user").agg(
        when(count("*") == k, F.min("score")).alias("to_beat")
    )
    return (
        _with_norm(users.join(thresholds, "user", "left"))
        .select("*", posexplode(lit(max_norms)).alias("shard", "longest"))
        .filter(
            f"shard > 0 AND (to_beat IS NULL OR length * longest * {_BOUND_SLACK}D >= to_beat)"
        )
        .select("user", "vector", "shard")
    )


def _top_k_items(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    items = items.sort_by("item")
    user_ids = users["user"].to_numpy()
    item_ids = items["item"].to_numpy()
    top_indices = np.zeros((len(users), min(k, len(items))), dtype=np.int64)
    top_scores = np.zeros(top_indices.shape)
    if top_indices.size:
        user_vectors = _to_matrix(users["vector"])
        item_vectors = _to_matrix(items["vector"]).T.copy()
        seen_user_indices = pc.list_parent_indices(users["seen"]).to_numpy()
        seen_item_indices = np.searchsorted(
            item_ids, pc.list_flatten(users["seen"]).to_numpy()
        )
        batch_size = max(1, SCORES_IN_MEMORY // len(items))
        for start in range(0, len(users), batch_size):
            scores = user_vectors[start : start + batch_size] @ item_vectors
            seen_slice = slice(
                *np.searchsorted(seen_user_indices, [start, start + batch_size])
            )
            scores[
                seen_user_indices[seen_slice] - start, seen_item_indices[seen_slice]
            ] = -np.inf
            rows = np.arange(len(scores))
            for rank in range(top_indices.shape[1]):
                max_indices = scores.argmax(axis=1)
                top_indices[start + rows, rank], top_scores[start + rows, rank] = (
                    max_indices,
                    scores[rows, max_indices],
                )
                scores[rows, max_indices] = -np.inf
    valid = np.nonzero(np.isfinite(top_scores))
    return pa.table(
        {
            "user": user_ids[valid[0]],
            "item": item_ids[top_indices[valid]],
            "score": top_scores[valid],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
