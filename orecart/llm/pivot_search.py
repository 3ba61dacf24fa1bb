"""Exact top-k inner product search with pivot-table pruning (Micó, Oncina and Vidal, 1994).

Distances from every vector to a few pivots are precomputed. By the triangle inequality, the largest difference between
two vectors' distances to a pivot is a lower bound on the distance between them, which gives an upper bound on their
inner product. Candidates are scored in descending order of that bound until none of the rest can enter the top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from orecart.llm import arrays
from orecart.llm.staging import stage_to_parquet
from orecart.operators.ranking import top_per_group
from orecart.runtime import get_parallelism, choose_num_partitions

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 1024
COMPONENTS_PER_SHARD = 1 << 19
QUERIES_PER_BLOCK = 4096

_BOUNDS_PER_BATCH = 1 << 16
_INITIAL_SCAN_SIZE = 32


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null for a null vector or a null or non-finite component."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, num_pivots: int = NUM_PIVOTS
) -> DataFrame:
    """Find the top ``k`` candidates for each query by inner product, or all candidates if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the exact inner product. Ties go to the smaller id, and a query never matches its own id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored, and the output
    is empty if either input is. Raises ``ValueError`` if inner products could overflow 64 bits.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        _get_count_and_dimension(queries),
        _get_count_and_dimension(candidates),
    )
    spark = queries.sparkSession
    dim = max(query_dim, candidate_dim)
    sample = candidates.orderBy(xxhash64("vec_id")).limit(PIVOT_SAMPLE_SIZE).toArrow()
    pivots = _select_farthest_pivots(_to_matrix(sample["vector"], dim), num_pivots)
    num_blocks = max(math.ceil(query_count / QUERIES_PER_BLOCK), 1)
    num_shards = max(
        math.ceil(candidate_count * (dim + num_pivots) / COMPONENTS_PER_SHARD),
        math.ceil(2 * get_parallelism(spark) / num_blocks),
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = stage_to_parquet(_with_pivot_distances(df, pivots)).withColumn(
            bucket_col, pmod(F.hash("vec_id"), lit(num_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(
            choose_num_partitions(spark, num_blocks * num_shards), "block", "shard"
        ).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, dim, len(pivots), k)

    query_groups = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    candidate_groups = partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    )
    shard_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_group(
        shard_results, "rank", [desc("score"), "vec_id"], ["query_id"], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = df.filter(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))
    return stage_to_parquet(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _get_count_and_dimension(df: DataFrame) -> tuple[int, int]:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    count, dim, max_squared_norm = df.select(
        F.count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    if count and max_squared_norm >= 2.0**63:
        raise ValueError("Inner products of these vectors may not fit in 64 bits.")
    return count, dim or 1


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting at the origin so that the first distance is the vector norm."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < count and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = compute_pivot_distances(
                _to_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            yield batch.append_column(
                "distances",
                arrays.to_list_array(
                    distances.ravel(), np.arange(len(distances) + 1) * len(pivots)
                ),
            )

    return df.mapInArrow(
        append_distances, "vec_id bigint, vector array<bigint>, distances array<double>"
    )


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def compute_score_upper_bounds(
    query_distances: np.ndarray, candidate_distances: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the inner product of each query and candidate, allowing for rounding error.

    The inputs have shapes (queries, pivots) and (pivots, candidates). The first pivot must be the origin.
    """
    lower_bounds = np.zeros((len(query_distances), candidate_distances.shape[1]))
    for query_to_pivot, candidate_to_pivot in zip(
        query_distances.T, candidate_distances
    ):
        np.maximum(
            lower_bounds,
            np.abs(query_to_pivot[:, None] - candidate_to_pivot),
            out=lower_bounds,
        )
    tolerance = 1e-9 * (query_distances.max() + candidate_distances.max()) ** 2
    return (
        query_distances[:, :1] ** 2 + candidate_distances[0] ** 2 - lower_bounds**2
    ) / 2 + tolerance


def scan_in_bound_order(
    query: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates in descending order of upper bound and return the scanned indices and their scores.

    Every pruned candidate scores below the k-th best of those returned.
    """
    order = np.argsort(-bounds)[: np.count_nonzero(bounds > -np.inf)]
    scores = np.empty(0, np.int64)
    scan_limit = len(order)
    while len(scores) < scan_limit:
        batch_indices = order[
            len(scores) : min(4 * len(scores) + _INITIAL_SCAN_SIZE, scan_limit)
        ]
        scores = np.concatenate((scores, vectors[batch_indices] @ query))
        if len(scores) >= k:
            scan_limit = np.count_nonzero(bounds >= np.partition(scores, -k)[-k])
    return order[: len(scores)], scores


def _search_shard(
    block: pa.Table, shard: pa.Table, dim: int, num_pivots: int, k: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        query_ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["vector"], dim)
        candidate_ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["vector"], dim)
        query_distances = _to_matrix(block["distances"], num_pivots)
        candidate_distances = _to_matrix(shard["distances"], num_pivots).T.copy()
        for batch in arrays.slice_by_cost(
            np.full(len(block), len(shard)), _BOUNDS_PER_BATCH
        ):
            for query_id, query, bounds in zip(
                query_ids[batch],
                queries[batch],
                compute_score_upper_bounds(query_distances[batch], candidate_distances),
            ):
                scanned, scores = scan_in_bound_order(
                    query,
                    vectors,
                    np.where(candidate_ids == query_id, -np.inf, bounds),
                    k,
                )
                top_k_with_ties = np.flatnonzero(
                    scores >= np.sort(scores)[-k:].min(initial=np.iinfo(np.int64).max)
                )
                top_k = top_k_with_ties[
                    np.lexsort(
                        (
                            candidate_ids[scanned[top_k_with_ties]],
                            -scores[top_k_with_ties],
                        )
                    )[:k]
                ]
                results.append(
                    np.stack(
                        (
                            np.full(len(top_k), query_id),
                            candidate_ids[scanned[top_k]],
                            scores[top_k],
                        )
                    )
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
