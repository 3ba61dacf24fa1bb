import numpy as np
import pytest
from pyspark.sql.functions import col

from orecart.llm import jobs, pivot_search, sql
from orecart.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force(rows, k):
    for query_id, query in rows:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, small_dir), sql.NEAREST_EMBEDDINGS, small_dir
    )


def test_handles_ties_duplicates_and_mixed_dimensions_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "QUERIES_PER_BLOCK", 100)
    random_vectors = np.random.default_rng(1).integers(-6, 7, (600, 3)).tolist()
    rows = list(
        enumerate(
            [*random_vectors, *[[6, 6, 5]] * 300, [0, 0, 0], [], [2], [1, 1, 1, 1000]]
        )
    )
    df = make_vectors_df(spark, rows)
    assert_same_rows(pivot_search.top_inner_products(df, df, 5), brute_force(rows, 5))


def test_handles_invalid_rows_duplicate_ids_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]]
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.25, 1.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_local_df(
        spark,
        [*rows, *enumerate(invalid_vectors, 3)],
        "vec_id bigint, embedding array<float>",
    )
    df = df.withColumn("vector", pivot_search.quantize(col("embedding")))
    assert_same_rows(
        pivot_search.top_inner_products(df, df),
        brute_force([(1, [128, -1]), (2, [64, 256])], 5),
    )


def test_upper_bounds_prune_most_candidates_in_low_dimensions():
    points = np.random.default_rng(2).integers(-1000, 1000, (5000, 4))
    distances = pivot_search.compute_pivot_distances(
        points, np.vstack(([0] * 4, points[-31:]))
    )
    for query, bounds in zip(
        points[:20],
        pivot_search.compute_score_upper_bounds(distances[:20], distances.T),
    ):
        scanned, scores = pivot_search.scan_in_bound_order(query, points, bounds, 5)
        assert (bounds >= points @ query).all() and len(scanned) < 250
        assert sorted(scores)[-5:] == sorted(points @ query)[-5:]


def test_empty_inputs_return_no_rows_and_overflowing_vectors_raise(spark):
    empty_df = make_vectors_df(spark, [])
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    assert pivot_search.top_inner_products(empty_df, non_empty_df).count() == 0
    assert pivot_search.top_inner_products(non_empty_df, empty_df).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        pivot_search.top_inner_products(
            non_empty_df, make_vectors_df(spark, [(2, [2**40])])
        )
