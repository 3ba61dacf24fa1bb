import math
import random
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean, pstdev

import numpy as np
import pytest

from orecart.learning.indexer import FrequencyIndexerModel
from orecart.operators.cooccurrence import Cooccurrence
from orecart.plans.ratings import genres, history, jobs, similarity, sql
from orecart.sources.csv import write_csv
from orecart.sources.tables import SCHEMAS, load, create_local_df
from tests.odd_tables import TABLES, LARGE_ID
from tests.support import (
    assert_binomial,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
    report,
    fetch_sql_rows,
    write_table,
)

EXACT_JOB_SQL = {
    jobs.catalog_ratings: sql.CATALOGUE_RATINGS,
    jobs.genre_vocabulary: sql.GENRE_VOCABULARY,
    jobs.rating_genre_vectors: sql.GENRE_VECTORS,
    jobs.movie_pair_similarity: sql.PAIR_SIMILARITY,
    jobs.similar_movies: sql.SIMILAR_MOVIES,
    jobs.item_cf_predictions: sql.NEIGHBOUR_PREDICTIONS,
}


def rmse(errors) -> float:
    return math.sqrt(fmean(error * error for error in errors))


@pytest.mark.parametrize("job", EXACT_JOB_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXACT_JOB_SQL[job], data_dir)


def test_csv_split_preserves_rows_and_assigns_duplicates_independently(spark, tmp_path):
    ratings = TABLES["ratings"] + [(5, 5, 5.0, 5)] * 2000
    input_dir = write_tables(tmp_path, ratings=ratings)
    first, second = (
        jobs.rating_csv_split(spark, input_dir, output=tmp_path / "out").collect()
        for _ in range(2)
    )
    assert_same_rows([row[:4] for row in first], ratings)
    assert_same_rows(first, second)
    assert_binomial(sum(row.split == "train" for row in first), len(ratings), 0.8)


def test_strong_pairs_are_exact_regardless_of_long_history_threshold(spark, small_dir):
    expected = fetch_sql_rows(
        f"SELECT * FROM ({sql.PAIR_SIMILARITY}) WHERE strength >= 20", small_dir
    )
    ratings_df = history.current(load(spark, small_dir, "ratings"))
    assert_same_rows(similarity.compute_strong_pairs(ratings_df, 20), expected)
    assert_same_rows(
        similarity.compute_strong_pairs(ratings_df, 20, long_history=30), expected
    )


def assert_estimates_are_close(estimates_df, data_dir):
    exact = {
        tuple(row[:2]): row[2:] for row in fetch_sql_rows(sql.PAIR_SIMILARITY, data_dir)
    }
    estimates = {tuple(row[:2]): row[2:] for row in estimates_df.collect()}
    strong_pairs = [pair for pair, (_, strength) in exact.items() if strength >= 20]
    is_close = [
        abs(estimates[pair][0] - exact[pair][0]) <= 0.03
        and abs(estimates[pair][1] / exact[pair][1] - 1) <= 0.3
        for pair in estimates.keys() & strong_pairs
    ]
    assert (
        estimates.keys() <= exact.keys()
        and len(is_close) >= 0.95 * len(strong_pairs)
        and fmean(is_close) >= 0.95
    )


def test_approx_similarity_is_within_tolerance(spark, small_dir):
    assert_estimates_are_close(
        jobs.approx_movie_similarity(spark, small_dir), small_dir
    )


def test_sampling_reduces_pair_count_for_heavy_raters(spark, tmp_path):
    rng = random.Random(3)
    popularity = [0.85] * 120 + [0.3] * 20 + [0.03] * 60
    ratings = [
        (user, movie, min(5.0, 2 + movie % 3 + rng.randrange(4) / 2), 0)
        for user in range(1500)
        for movie, probability in enumerate(popularity)
        if rng.random() < probability * (1 if user < 800 else 0.05)
    ]
    input_dir = write_tables(tmp_path, ratings=ratings)
    assert_estimates_are_close(
        jobs.approx_movie_similarity(spark, input_dir), input_dir
    )
    sample_flags = (
        similarity.sample_entries(load(spark, input_dir, "ratings"), 20)
        .toPandas()
        .groupby("basket")
        .drawn
    )
    n_skipped_pairs = sum(
        math.comb(n_unsampled, 2)
        for n_unsampled in sample_flags.size() - sample_flags.sum()
    )
    assert n_skipped_pairs > 0.75 * sum(
        math.comb(size, 2) for size in sample_flags.size()
    )


def test_strong_pairs_across_nearly_disjoint_user_groups_are_exact(spark, tmp_path):
    # Synthetic ratings: two user groups with ten movies each, plus 40 users who rate movies from both.
    rng = random.Random(5)
    ratings = [
        (user, movie, rng.randrange(1, 11) / 2, 0)
        for user, movie in product(range(4040), range(20))
        if (user >= 4000 or user % 2 == movie % 2) and rng.random() < 0.7
    ]
    input_dir = write_tables(tmp_path, ratings=ratings)
    expected = fetch_sql_rows(
        f"SELECT * FROM ({sql.PAIR_SIMILARITY}) WHERE strength >= 20", input_dir
    )
    actual = jobs.approx_movie_similarity(spark, input_dir).collect()
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])
    cross_group_pairs = [row for row in expected if (row[0] + row[1]) % 2]
    assert 20 < len(cross_group_pairs) < 100
    assert_same_rows(
        [row for row in actual if (row[0] + row[1]) % 2], cross_group_pairs
    )


def test_exact_recount_is_limited_to_movies_in_unsampled_pairs(spark):
    # Synthetic ratings: every user rates movies 0 to 3 and either 4 or 5. Twenty unsampled users rate both.
    ratings = [
        (user, movie, 4.0, 0)
        for user in range(3000)
        for movie in (0, 1, 2, 3, 4 + user % 2)
    ]
    entries_df = similarity.sample_entries(
        create_local_df(spark, ratings, SCHEMAS["ratings"]), 20
    )
    ratings += [
        (row.basket, 9 - row.item, 4.0, 0)
        for row in entries_df.where("item >= 4 AND NOT drawn").take(20)
    ]
    ratings_df = create_local_df(spark, ratings, SCHEMAS["ratings"])
    sampled_pairs_df = Cooccurrence(
        similarity.sample_entries(ratings_df, 20)
    ).pair_sums()
    estimates = {
        (row.left, row.right): math.floor(row.baskets + 0.5)
        for row in sampled_pairs_df.collect()
    }
    assert (4, 5) not in estimates and estimates[0, 1] != 3000
    actual_df = similarity.estimate_pairs(ratings_df, 20).select(
        "movie_a", "movie_b", "strength"
    )
    assert_same_rows(
        actual_df,
        [(4, 5, 20), *((*pair, strength) for pair, strength in estimates.items())],
    )


def test_similar_movies_for_single_movie_match_full_run(spark, tiny_dir, tmp_path):
    thresholds = {"min_score": 0.9, "min_strength": 2}
    expected = (
        jobs.similar_movies(spark, tiny_dir, **thresholds)
        .where("movie_id = 7")
        .collect()
    )
    assert len(expected) == 10
    assert_same_rows(
        jobs.similar_movies(spark, tiny_dir, movie_id=7, **thresholds), expected
    )
    jobs.movie_pair_similarity(spark, tiny_dir, output=tmp_path)
    pairs_path = str(tmp_path / "movie_pairs")
    assert_same_rows(
        jobs.similar_movies(
            spark, tiny_dir, movie_id=7, stored_pairs=pairs_path, **thresholds
        ),
        expected,
    )


def test_saved_genre_indexer_matches_fitted_indexer(spark, odd_dir, tmp_path):
    index = {
        row.genre: row.genre_index
        for row in jobs.genre_vocabulary(spark, odd_dir, output=tmp_path).collect()
    }
    encoded_df = FrequencyIndexerModel.load(str(tmp_path / "genre_index")).transform(
        genres.parse_movie_genres(load(spark, odd_dir, "movies"))
    )
    assert all(
        row.genre_indexes == [index[genre] for genre in row.genre_list]
        for row in encoded_df.collect()
    )


@pytest.mark.parametrize("data_dir", ["small", "tiny", "odd"], indirect=True)
def test_genre_regression_reaches_least_squares_optimum(spark, data_dir, tmp_path):
    rows = jobs.genre_rating_regression(spark, data_dir, output=tmp_path).collect()
    vectors = {
        (user, movie): vector
        for user, movie, _, _, vector in fetch_sql_rows(sql.GENRE_VECTORS, data_dir)
    }
    assert sorted(row[:2] for row in rows) == sorted(vectors)
    train = [row for row in rows if row.split == "train"]
    assert_binomial(len(train), len(rows), 0.75)
    x = np.array([[1, *vectors[row[:2]]] for row in train])
    y = np.array([row.rating for row in train])
    assert rmse(row.rating - row.prediction for row in train) <= 1.001 * rmse(
        y - x @ np.linalg.lstsq(x, y)[0]
    )
    assert spark.read.csv(str(tmp_path / "genre_predictions")).count() == len(
        rows
    ) - len(train)


def test_als_from_csv_beats_mean_baseline_on_held_out_ratings(
    spark, small_dir, tmp_path
):
    write_csv(load(spark, small_dir, "ratings"), str(tmp_path / "in"))
    rows = jobs.als_rating_predictions(
        spark, "", ratings_csv=str(tmp_path / "in"), output=tmp_path
    ).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [row[:3] for row in fetch_sql_rows(sql.CURRENT_RATINGS, small_dir)],
    )
    train = [row for row in rows if row.split == "train"]
    assert_binomial(len(train), len(rows), 0.8)
    users = {row.user_id for row in train}
    movies = {row.movie_id for row in train}
    mean_rating = fmean(row.rating for row in train)
    scored = [
        row
        for row in rows
        if row.split == "test" and row.user_id in users and row.movie_id in movies
    ]
    assert scored == [row for row in rows if row.prediction is not None]
    test_rmse = rmse(row.rating - row.prediction for row in scored)
    assert test_rmse < 0.85 * rmse(row.rating - mean_rating for row in scored)
    assert report(tmp_path, "als_test_errors")[0]["rmse"] == pytest.approx(test_rmse)
    assert len(report(tmp_path, "als_cross_validation")["fold_rmse"]) == 3
    output_counts = [
        spark.read.csv(str(tmp_path / name)).count()
        for name in ("train", "test", "als_predictions")
    ]
    assert output_counts == [len(train), len(rows) - len(train), len(rows) - len(train)]


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_saved_factors_are_optimal_and_reproduce_recommendations(
    spark, data_dir, tmp_path
):
    recommendations = jobs.als_top_movies(spark, data_dir, output=tmp_path).collect()
    factors_df = spark.read.parquet(str(tmp_path / "factors"))
    user_factors, movie_factors = (
        {
            row.entity_id: np.array(row.factors)
            for row in factors_df.collect()
            if row.side == side
        }
        for side in ("user", "movie")
    )
    user_ratings = defaultdict(dict)
    titles = dict(fetch_sql_rows("SELECT movie_id, title FROM movies", data_dir))
    for user, movie, rating, _ in fetch_sql_rows(sql.CURRENT_RATINGS, data_dir):
        user_ratings[user][movie] = rating
    counts_df = factors_df.where("side = 'user'").select("entity_id", "n_ratings")
    assert_same_rows(
        counts_df, [(user, len(ratings)) for user, ratings in user_ratings.items()]
    )
    expected = []
    for user, ratings in user_ratings.items():
        v = np.array([movie_factors[movie] for movie in ratings])
        optimum = np.linalg.solve(
            v.T @ v + 0.05 * len(ratings) * np.eye(20), v.T @ list(ratings.values())
        )
        assert np.linalg.norm(user_factors[user] - optimum) <= 0.01 * np.linalg.norm(
            optimum
        )
        scores = sorted(
            (
                float(user_factors[user] @ movie_factors[m])
                for m in movie_factors
                if m in titles and m not in ratings
            ),
            reverse=True,
        )
        expected += [
            (user, rank, score) for rank, score in enumerate(scores[:10], start=1)
        ]
    assert_same_rows(
        [(row.user_id, row.pick_rank, row.prediction) for row in recommendations],
        expected,
    )
    assert all(
        row.title == titles[row.movie_id]
        and row.movie_id not in user_ratings[row.user_id]
        for row in recommendations
    )
    saved_df = spark.read.parquet(str(tmp_path / "recommendations")).select(
        "user_id", "movie_id", "prediction"
    )
    saved_df.drop("prediction").write.parquet(str(tmp_path / "pairs"))
    assert_same_rows(
        jobs.predict_ratings(spark, str(tmp_path / "pairs"), str(tmp_path / "factors")),
        saved_df,
    )


def assert_user_factors_optimal(factors, ratings) -> list[float]:
    """Assert that each user in ``ratings`` has optimal ALS factors and return the prediction errors."""
    vectors = {row[:2]: np.array(row.factors) for row in factors}
    user_ratings = defaultdict(dict)
    errors = []
    for user, movie, rating, *_ in ratings:
        if ("movie", movie) in vectors:
            user_ratings[user][movie] = rating
    for user, observed in user_ratings.items():
        v = np.array([vectors["movie", movie] for movie in observed])
        y = np.array(list(observed.values()))
        optimum = np.linalg.solve(v.T @ v + 0.05 * len(observed) * np.eye(20), v.T @ y)
        assert np.linalg.norm(vectors["user", user] - optimum) <= 0.01 * np.linalg.norm(
            optimum
        )
        errors.extend(v @ optimum - y)
    return errors


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_backtest_scores_recommendations_against_latest_ratings_per_user(
    spark, data_dir, tmp_path
):
    histories = defaultdict(list)
    catalogue = {
        movie for (movie,) in fetch_sql_rows("SELECT movie_id FROM movies", data_dir)
    }
    for user, movie, rating, _ in fetch_sql_rows(
        f"FROM ({sql.CURRENT_RATINGS}) ORDER BY rated_at, movie_id", data_dir
    ):
        histories[user].append((movie, rating))
    train = {
        user: dict(ratings[: len(ratings) - len(ratings) // 5])
        for user, ratings in histories.items()
    }
    relevant = {
        user: {m for m, rating in ratings if rating >= 4} - train[user].keys()
        for user, ratings in histories.items()
    }
    counts = Counter(
        movie for movies in train.values() for movie in movies if movie in catalogue
    )
    popular_movies = sorted(counts, key=lambda movie: (-counts[movie], movie))
    rows = jobs.recommender_ranking_backtest(spark, data_dir, output=tmp_path).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(("als", "popular"), filter(relevant.get, relevant))
    )
    for model, user, n_relevant, top_k, n_hits, ndcg in rows:
        candidates = [movie for movie in popular_movies if movie not in train[user]]
        assert top_k == candidates[:10] or (
            model == "als" and len(set(top_k) & set(candidates)) == len(candidates[:10])
        )
        gains = [
            1 / math.log2(rank + 2)
            for rank, movie in enumerate(top_k)
            if movie in relevant[user]
        ]
        ideal_dcg = sum(1 / math.log2(rank + 2) for rank in range(min(10, n_relevant)))
        assert (n_relevant, n_hits, ndcg) == (
            len(relevant[user]),
            len(gains),
            pytest.approx(sum(gains) / ideal_dcg),
        )
    assert len(report(tmp_path, "ranking_backtest")) == (2 if rows else 0)


def test_grid_search_selects_lowest_rmse(spark, small_dir):
    rows = jobs.als_grid_search(spark, small_dir).collect()
    ratings = [row[2] for row in fetch_sql_rows(sql.CURRENT_RATINGS, small_dir)]
    (best,) = [row for row in rows if row.chosen]
    assert len({(row.factor_rank, row.reg_param) for row in rows}) == 8
    assert (
        best.mean_rmse
        == min(fmean(row.fold_rmse) for row in rows)
        < 0.85 * pstdev(ratings)
    )
    assert 0.95 * len(ratings) < best.n_scored < len(ratings)


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_hybrid_model_is_fitted_on_train_split_only(spark, data_dir, tmp_path):
    rows = jobs.hybrid_rating_predictions(spark, data_dir).collect()
    train = [row for row in rows if row.split == "train"]
    assert {row[4:] for row in train} == {(None,) * 5}
    pairs = fetch_sql_rows(
        sql.PAIR_SIMILARITY,
        write_tables(tmp_path, ratings=[(*row[:3], 0) for row in train]),
    )
    scores = {frozenset(pair[:2]): pair[2] for pair in pairs}
    histories = defaultdict(list)
    catalogue = {
        movie for (movie,) in fetch_sql_rows("SELECT movie_id FROM movies", data_dir)
    }
    for row in train:
        histories[row.user_id].append(row)
    for row in (row for row in rows if row.split == "test"):
        weights = [
            scores.get(frozenset((row.movie_id, other.movie_id)), 0)
            for other in histories[row.user_id]
        ]
        item_cf = (
            fmean([other.rating for other in histories[row.user_id]], weights)
            if any(weights)
            else None
        )
        blend = (
            item_cf
            if None in (item_cf, row.als_prediction)
            else 0.6 * item_cf + 0.4 * row.als_prediction
        )
        hybrid = (
            0.6 * blend + 0.4 * row.genre_prediction
            if blend is not None and row.movie_id in catalogue
            else None
        )
        assert_same_rows(
            [(row.item_cf_prediction, row.blend, row.hybrid)],
            [(item_cf, blend, hybrid)],
        )


def test_every_recommender_beats_mean_baseline(spark, small_dir):
    rows = sorted(
        jobs.recommender_comparison(spark, small_dir).collect(),
        key=lambda row: row.rmse,
    )
    assert Counter(row.n_scored for row in rows).most_common(1)[0][1] == 6
    assert rows[-1].recommender == "mean"
    assert all(row.mae <= row.rmse == pytest.approx(math.sqrt(row.mse)) for row in rows)


def test_blend_joins_prediction_files_by_key_and_falls_back_to_item_cf(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, ratings=[(LARGE_ID, movie, 3.0, 0) for movie in (1, 2, 3)]
    )
    lines_by_model = {
        "als": ["1,NaN", "2,2", "3,1"],
        "item_cf": ["2,4", "1,3", "9,9"],
        "genre": ["3,1", "2,2"],
    }
    for model, lines in lines_by_model.items():
        (tmp_path / f"{model}_predictions").write_text(
            "".join(f"{LARGE_ID},{line}\n" for line in lines)
        )
    blended_df = jobs.blend_prediction_files(
        spark, input_dir, input_dir, output=tmp_path
    ).select("movie_id", "als_prediction", "blend", "hybrid")
    assert_same_rows(
        blended_df, [(1, None, 3.0, None), (2, 2.0, 3.2, 2.72), (3, 1.0, None, None)]
    )
    assert [
        metrics["mae"] for metrics in report(tmp_path, "blend_errors")
    ] == pytest.approx([0.1, 0.28])


@pytest.mark.parametrize(
    "job",
    [
        jobs.als_rating_predictions,
        jobs.als_factors,
        jobs.als_top_movies,
        jobs.als_new_user_fold_in,
        jobs.approx_movie_similarity,
        jobs.hybrid_rating_predictions,
        jobs.recommender_ranking_backtest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def make_dense_ratings(spark):
    return spark.range(600).selectExpr(
        "id % 20 AS user_id", "id DIV 20 AS movie_id", "double(id % 7 % 5) AS rating"
    )
