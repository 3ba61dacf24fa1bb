import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc
from pyspark.sql.types import NumericType, StringType

from orecart.operators import columns, joins, lookup, metrics, ranking
from orecart.operators.lookup import Lookup
from orecart.operators.top_products import top_products
from orecart.session import temporary_settings
from orecart.sources.tables import create_local_df
from tests.support import assert_same_rows, get_executed_plan, pairwise_auc


@pytest.fixture(params=["in one sort", "in ranges"])
def either_ranking(request, spark, monkeypatch):
    if request.param == "in ranges":
        monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_SORT", 0)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_df(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


def test_small_lookup_uses_broadcast_join(spark):
    df = make_skewed_df(spark)
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.join_lookup(df, df.groupBy("key").count(), "key")
    )


def test_large_lookup_uses_shuffle_join_and_splits_skewed_partition(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = make_skewed_df(spark)
    with temporary_settings(spark, low_skew_thresholds):
        plan = get_executed_plan(
            joins.join_lookup(df, df.groupBy("key").count(), "key")
        )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_size_estimate_includes_variable_width_values(spark):
    schema = "id int, text string, numbers array<double>, words array<string>"
    df = create_local_df(
        spark,
        [(1, "x" * 1000, [0.0] * 125, ["y" * 1000]), (None, None, None, None)],
        schema,
    )
    assert 3000 < joins.estimate_size_in_bytes(df) < 3200


@pytest.mark.parametrize("inline", [True, False])
def test_inline_and_join_lookups_return_same_rows(spark, monkeypatch, inline):
    if not inline:
        monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 2)
    weight_lookup = Lookup(
        create_local_df(
            spark,
            [("a", 0.1), ('"é\\', -1e-300), ("", 3.0)],
            "word string, weight double",
        )
    )
    rows = [("a", ["a", "x", '"é\\', "a", ""])] * 2 + [
        ("x", []),
        (None, None),
        ("", ["y", None, "y"]),
    ]
    df = create_local_df(spark, rows, "one string, many array<string>")
    df = weight_lookup.value(
        weight_lookup.unlisted(
            weight_lookup.values(df, "many", "found"), "many", "many"
        ),
        "one",
        "one",
    )
    expected = [(0.1, ["x"], [0.1, -1e-300, 0.1, 3.0])] * 2 + [
        (None, [], []),
        (None, None, None),
        (3.0, ["y", "y"], []),
    ]
    assert_same_rows(df, expected)
    assert ("Join" not in get_executed_plan(df)) == inline


def test_prefix_sum_with_skewed_groups(spark, either_ranking):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{index % 9}"]), index, rng.randrange(5))
        for index in range(600)
    ]
    expected = [
        (
            *row,
            sum(other[2] for other in rows if other[0] == row[0] and other[1] > row[1]),
        )
        for row in rows
    ]
    df = create_local_df(spark, rows, "group string, place int, amount int")
    assert_same_rows(
        ranking.with_prefix_sum(
            df, "before", col("amount"), [desc("place")], ["group"]
        ),
        expected,
    )


def test_row_index_is_contiguous(spark, either_ranking):
    indexed_df = ranking.with_row_index(spark.range(500), "position", [desc("id")])
    assert_same_rows(indexed_df, [(i, 499 - i) for i in range(500)])


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = ranking.top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS side"),
        "rank",
        [desc("id")],
        ["side"],
        2,
    )
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_missing_value_counts_depend_on_column_type(spark):
    df = create_local_df(
        spark,
        [("NaN", float("nan"), 1), (None, 1.0, None), ("nan", None, 0)],
        "`a.b` string, x double, n int",
    )
    assert [row.n_missing for row in columns.missing_profile(df).collect()] == [1, 1, 1]
    assert [
        row.n_missing
        for row in columns.missing_profile(df, nan_is_missing=True).collect()
    ] == [2, 2, 1]


def test_column_at_threshold_is_not_sparse(spark):
    df = spark.range(100).selectExpr(
        "id", "nullif(id, 0) AS one", "if(id > 1, id, NULL) AS two"
    )
    assert columns.find_sparse_columns(df, 0.01) == ["two"]


def test_selecting_and_casting_columns(spark):
    df = create_local_df(
        spark, [("1-5", "2.5", "n/a", 3)], "row_id string, b string, a string, Z int"
    )
    assert columns.columns_of_type(df, StringType) == ["row_id", "b", "a"]
    assert columns.columns_of_type(df, NumericType) == ["Z"]
    assert columns.feature_columns(df, ["row_id"]) == ["Z", "a", "b"]
    assert_same_rows(
        columns.cast_columns(df, ["a", "b"], "float"), [("1-5", 2.5, None, 3)]
    )


def test_scaling_constant_and_null_columns(spark):
    df = create_local_df(
        spark,
        [(2, 7, None), (4, None, None), (10, 7, None)],
        "x int, constant int, nothing int",
    )
    assert_same_rows(
        columns.min_max_scale(df, df.columns),
        [(0.0, 0.5, None), (0.25, None, None), (1.0, 0.5, None)],
    )


def test_regression_metrics_match_hand_computed_values(spark):
    rows = [
        ("a", 1.0, 1.1),
        ("a", 2.0, 1.8),
        ("a", 9.0, None),
        ("b", 0.0, 1.0),
        ("b", 0.0, 1.0),
    ]
    result_df = (
        create_local_df(spark, rows, "g string, y double, p double")
        .groupBy("g")
        .agg(*metrics.regression_metrics("y", "p"))
    )
    assert_same_rows(
        result_df,
        [("a", 0.025, 0.025**0.5, 0.15, 0.9, 0.1), ("b", 1.0, 1.0, 1.0, None, None)],
    )


def test_binary_metrics_match_hand_computed_values(spark):
    df = create_local_df(
        spark,
        Counter({(0, 0): 8, (0, 1): 2, (1, 0): 1, (1, 1): 9}).elements(),
        "y int, p int",
    )
    weighted_precision = (8 / 9 + 9 / 11) / 2
    expected = (
        8,
        2,
        1,
        9,
        0.85,
        8 / 9,
        0.8,
        16 / 19,
        weighted_precision,
        0.85,
        2 * weighted_precision * 0.85 / (weighted_precision + 0.85),
    )
    assert_same_rows(metrics.binary_metrics(df, "y", "p"), [expected])
    assert_same_rows(metrics.binary_metrics(df.limit(0), "y", "p"), [(0,) * 11])


def test_area_under_roc_matches_pairwise_auc(spark, either_ranking):
    rng = random.Random(2)
    labelled_scores = [
        (label, rng.randrange(30) + 5.0 * label) for label in rng.choices([0, 1], k=400)
    ]
    df = create_local_df(
        spark,
        [("mixed", *row) for row in labelled_scores] + [("pure", 1, 0.5)],
        "g string, y int, score double",
    )
    n_positives = sum(label for label, _ in labelled_scores)
    expected = [
        ("mixed", n_positives, 400 - n_positives, pairwise_auc(labelled_scores)),
        ("pure", 1, 0, None),
    ]
    assert_same_rows(metrics.area_under_roc(df, "y", "score", ["g"]), expected)


@pytest.mark.parametrize("vectors_per_task", [1000, 7])
def test_top_products_match_brute_force(spark, vectors_per_task):
    rng = np.random.default_rng(3)
    users = {2**40 + n: rng.integers(-3, 4, 3).astype(float) for n in range(25)}
    items = {n - 4: rng.integers(-3, 4, 3) * rng.choice([0.25, 1.0]) for n in range(40)}
    seen_fractions = dict(zip(users, [1.0, 0.95, 0.0] + [0.3] * 22))
    seen = {
        (user, item)
        for user in users
        for item in items
        if rng.random() < seen_fractions[user]
    }
    expected = []
    for user, user_vector in users.items():
        top_items = sorted(
            (-float(user_vector @ item_vector), item)
            for item, item_vector in items.items()
            if (user, item) not in seen
        )[:4]
        expected += [
            (user, item, -score, rank)
            for rank, (score, item) in enumerate(top_items, start=1)
        ]

    def make_vector_df(id_column, vectors):
        return create_local_df(
            spark,
            [(key, list(v)) for key, v in vectors.items()],
            f"{id_column} bigint, vector array<double>",
        )

    seen_df = create_local_df(spark, seen, "user bigint, item bigint")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert_same_rows(
            top_products(
                make_vector_df("user", users),
                make_vector_df("item", items),
                seen_df,
                4,
                vectors_per_task,
            ),
            expected,
        )
