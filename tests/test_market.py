import math
import random
from collections import Counter
from statistics import fmean, median

import pandas as pd
import pytest
from orecart.plans.market import jobs, liquidity, sql, storage
from orecart.session import temporary_settings
from orecart.sources.csv import write_csv
from orecart.sources.tables import load, create_local_df
from tests.odd_tables import TABLES, LARGE_ID
from tests.support import (
    assert_binomial,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
    get_executed_plan,
    report,
    fetch_sql_rows,
    write_table,
)

EXACT_JOB_SQL = {
    jobs.book_quote_measures: sql.QUOTE_MEASURES,
    jobs.book_log_returns: sql.BOOK_LOG_RETURNS,
    jobs.book_features: sql.BOOK_FEATURES,
    jobs.trade_features: sql.TRADE_FEATURES,
    jobs.trade_shape: sql.TRADE_SHAPE,
    jobs.trade_size_tau: sql.SIZE_TAU,
    jobs.trade_feature_scaling: sql.SCALED_TRADE_FEATURES,
    jobs.market_features: sql.MARKET_FEATURES,
    jobs.market_partitioned_store: sql.STOCK_COVERAGE,
    jobs.naive_volatility_metrics: sql.PERSISTENCE_METRICS,
}
FEATURE_TABLE_SCHEMA = (
    "stock_id bigint, time_id bigint, split string, target double, "
    "signal double, twin double, noise double, fixed double"
)


@pytest.mark.parametrize("job", EXACT_JOB_SQL)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXACT_JOB_SQL[job], data_dir)


def test_liquidity_matches_sql(spark, data_dir):
    ticks_df = liquidity.union_quotes_and_trades(
        load(spark, data_dir, "order_book"), load(spark, data_dir, "trades")
    )
    assert_matches_sql(liquidity.summary(ticks_df), sql.LIQUIDITY, data_dir)


def test_features_match_hand_computed_values(spark, tmp_path):
    quotes = [(1, 1, 0, 10.0, 12.0, None, None, 1, 3, None, None)]
    trades = [(1, 1, 450, 1.0, 16, 1), (1, 1, 0, 1.0, 1, 2), (1, 1, 150, math.e, 4, 1)]
    row = jobs.market_features(
        spark, write_tables(tmp_path, order_book=quotes, trades=trades)
    ).first()
    assert (row.row_id, row.wap1_sum, row.wap3_sum, row.wap2_sum, row.wap1_std) == (
        "1-1",
        10.5,
        11.5,
        0,
        None,
    )
    assert (
        row.log_return1_realized_volatility,
        row.log_return1_realized_volatility_100,
    ) == (0, None)
    assert row.price_spread_max == pytest.approx(2 / 11)
    assert row.trade_log_return_realized_volatility == pytest.approx(math.sqrt(2))
    assert row.trade_log_return_realized_volatility_400 == pytest.approx(1)
    assert [row[f"trade_size_sum_{start}"] for start in (100, 200, 400, 500)] == [
        20,
        16,
        16,
        None,
    ]
    assert row.trade_tendency == pytest.approx(
        (math.e - 1) / math.e * 400 + (1 - math.e) * 1600
    )
    assert (row.trade_abs_diff_v, row.trade_energy_v, row.trade_inter_quartile_v) == (
        6,
        91,
        7.5,
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(jobs.book_features, 1), (jobs.trade_shape, 1), (jobs.market_features, 2)],
)
def test_features_use_one_shuffle_per_table_and_no_python_udfs(
    spark, tiny_dir, job, shuffles
):
    plan = get_executed_plan(job(spark, tiny_dir))
    assert plan.count("- Exchange hashpartitioning") == shuffles
    assert "Python" not in plan


def test_persistence_forecast_reads_only_top_of_book(spark, tiny_dir):
    assert "bid_price2" not in get_executed_plan(
        jobs.naive_volatility_metrics(spark, tiny_dir)
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    trades = fetch_sql_rows(
        "SELECT DISTINCT stock_id, price, size, time_id, seconds_in_bucket FROM trades",
        data_dir,
    )
    rows = jobs.approx_trade_quartiles(spark, data_dir).collect()
    assert len(rows) == 2 * len({trade[0] for trade in trades})
    for row in rows:
        values = sorted(
            trade[1 if row.measure == "price" else 2]
            for trade in trades
            if trade[0] == row.stock_id
        )
        assert (row.n_trades, row.inter_quartile) == (len(values), row.q3 - row.q1)
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            rank_errors = [
                abs(rank - quantile * len(values))
                for rank, x in enumerate(values, start=1)
                if x == estimate
            ]
            assert min(rank_errors) <= 0.001 * len(values) + 1


def test_partitioned_store_recovers_from_partial_write_and_prunes_partitions(
    spark, odd_dir, tmp_path
):
    jobs.market_partitioned_store(spark, odd_dir, output=tmp_path)
    write_table(
        tmp_path / "trades" / "stock_id=1" / "half-written.parquet",
        "trades",
        TABLES["trades"][:1],
    )
    jobs.market_partitioned_store(spark, odd_dir, output=tmp_path)
    for table in ("order_book", "trades"):
        source_df = load(spark, odd_dir, table)
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)).select(source_df.columns),
            set(TABLES[table]),
        )
    assert "PartitionFilters: [isnotnull(stock_id" in get_executed_plan(
        spark.read.parquet(str(tmp_path / "trades")).where("stock_id = 3")
    )


def test_incremental_upserts_match_full_recompute(spark, small_dir, tmp_path):
    trades = fetch_sql_rows(
        "SELECT * FROM trades ORDER BY seconds_in_bucket DESC", small_dir
    )
    for name, rows in {
        "late": trades[:6000],
        "early": trades[5000:-20],
        "few": trades[-20:],
        "none": [],
    }.items():
        write_table(tmp_path / name, "trades", rows)
    for name in ("late", "early", "late", "none", "few"):
        features_df = jobs.upsert_trade_features(
            spark, str(tmp_path / name), tmp_path / "store"
        )
    assert_matches_sql(features_df, sql.WHOLE_BUCKET_TRADE_FEATURES, small_dir)
    latest_batch_dir = max((tmp_path / "store" / "features").iterdir())
    assert spark.read.parquet(str(latest_batch_dir)).count() == len(
        {trade[:2] for trade in trades[-20:]}
    )


def test_single_bucket_batch_skips_most_stored_ticks(spark, small_dir, tmp_path):
    trades_df = load(spark, small_dir, "trades")
    store = storage.open_trade_feature_store(spark, tmp_path)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        store.upsert(trades_df)
        candidates_df = store.ticks_near(
            trades_df.orderBy("size", "stock_id", "time_id").limit(1)
        )
        assert len(candidates_df.collect()) == 1
        scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value() < store.read("ticks").count() / 4
    )


def test_saved_model_forecasts_unlabelled_buckets(spark, small_dir, tmp_path):
    targets_path = str(tmp_path / "targets")
    write_csv(
        load(spark, small_dir, "volatility_targets").select(
            "target", "time_id", "stock_id"
        ),
        targets_path,
    )
    unlabelled = jobs.volatility_unlabelled_forecast(
        spark, small_dir, targets_csv=targets_path, output=tmp_path
    ).collect()
    assert_same_rows(
        [row[:4] for row in unlabelled],
        fetch_sql_rows(sql.UNLABELLED_BUCKETS, small_dir),
    )
    assert all(0 < row.forecast < 0.1 for row in unlabelled)
    forecasts_df = jobs.forecast_volatility(spark, small_dir, str(tmp_path))
    assert_same_rows(
        forecasts_df.where(
            forecasts_df.row_id.isin([row.row_id for row in unlabelled])
        ),
        unlabelled,
    )


def test_targets_are_split_two_to_one_within_each_stock(spark, data_dir):
    rows = jobs.target_stock_split(spark, data_dir).collect()
    assert_same_rows(
        [(row.stock_id, row.time_id, row.target) for row in rows],
        fetch_sql_rows(sql.TARGETS, data_dir),
    )
    assert all(row.row_id == f"{row.stock_id}-{row.time_id}" for row in rows)
    counts_by_stock = Counter(row.stock_id for row in rows)
    assert Counter(row.stock_id for row in rows if row.split == "train") == {
        stock_id: round(2 * n / 3) for stock_id, n in counts_by_stock.items()
    }


def test_model_matrix_casts_strings_and_skips_incomplete_rows(spark, tmp_path):
    lines = [
        "time_id,stock_id,row_id,target,b,Z",
        f"{LARGE_ID},2,x, 0.5 ,1e-1,3",
        "2,2,x,0,1,1",
        "3,2,x,n/a,1,1",
        "4,2,x,1,NaN,1",
        "5,2,x,1,1,",
    ]
    (tmp_path / "features.csv").write_text("\n".join(lines))
    matrix_df = jobs.build_model_matrix(
        spark, str(tmp_path / "features.csv"), output=tmp_path
    )
    assert_same_rows(
        matrix_df,
        [(2, LARGE_ID, 0.5, 4.0, [3.0, 0.1, 2.0]), (2, 2, 0.0, None, [1.0, 1.0, 2.0])],
        1e-7,
    )
    assert report(tmp_path, "model_matrix") == {
        "features": ["Z", "b", "stock_id"],
        "n_skipped": 3,
    }


@pytest.fixture(scope="module")
def learnable(spark):
    """Return a feature table whose target is a noisy linear function of ``signal``, which ``twin`` duplicates.

    The first three rows are edge cases: a null feature, a null target and a zero target.
    """
    rng = random.Random(5)
    rows = [
        (1, -1, "train", 0.002, 0.5, 0.5, None, 1.0),
        (1, -2, "test", None, 0.5, 0.5, 0.0, 1.0),
        (1, -3, "test", 0.0, 0.0, 0.0, 0.0, 1.0),
    ]
    for i in range(600):
        signal = rng.random()
        target = 0.001 + 0.004 * signal * rng.uniform(0.95, 1.05)
        rows.append(
            (
                i % 7,
                LARGE_ID + i,
                "train" if i % 3 else "test",
                target,
                signal,
                signal,
                rng.random(),
                1.0,
            )
        )
    return create_local_df(spark, rows, FEATURE_TABLE_SCHEMA)


@pytest.fixture(scope="module")
def features_csv(learnable, tmp_path_factory):
    csv_dir = str(tmp_path_factory.mktemp("stored") / "features")
    write_csv(learnable, csv_dir)
    return csv_dir


def test_tuned_regressor_predicts_held_out_rows_from_csv(spark, features_csv, tmp_path):
    rows = jobs.volatility_linear(
        spark, "", features_csv=features_csv, output=tmp_path
    ).collect()
    role_counts = Counter(row.role for row in rows)
    assert (
        role_counts["skipped"],
        role_counts["test"],
        role_counts["fit"] + role_counts["validation"],
    ) == (2, 201, 400)
    assert_binomial(role_counts["fit"], 400, 0.7)
    assert all((row.prediction is None) == (row.role == "skipped") for row in rows)
    assert (
        median(abs(row.target - row.prediction) for row in rows if row.role == "test")
        < 0.0001
    )
    errors = [
        abs(row.target - row.prediction) for row in rows if row.role == "validation"
    ]
    assert report(tmp_path, "linear_validation")["mae"] == pytest.approx(fmean(errors))
    assert [
        trial["maxIter"] for trial in report(tmp_path, "linear_cross_validation")
    ] == [10, 15, 20]


def test_all_regressors_outperform_mean_baseline(spark, features_csv, tmp_path):
    rows = jobs.volatility_regressor_comparison(
        spark, "", features_csv=features_csv, output=tmp_path
    ).collect()
    tuned_params = {
        row.regressor: (row.max_iter is not None, row.max_depth is not None)
        for row in rows
    }
    assert tuned_params == {
        "linear": (True, False),
        "tree": (False, True),
        "forest": (False, True),
        "boosted": (True, True),
    }
    assert all(
        row.mae <= row.rmse < 0.4 * row.baseline_rmse
        and row.n_fit + row.n_validation == 400
        for row in rows
    )
    trials = report(tmp_path, "boosted_cross_validation")
    best_trial = min(trials, key=lambda trial: trial["rmse"])
    assert (len(trials), rows[-1].max_iter, rows[-1].max_depth) == (
        9,
        best_trial["maxIter"],
        best_trial["maxDepth"],
    )
