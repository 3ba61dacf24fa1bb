"""End-to-end tests that jobs return the same results on the code paths reserved for large inputs."""

import pytest
from pyspark.ml.clustering import LocalLDAModel

from orecart.learning import dirichlet
from orecart.operators import cooccurrence, joins, lookup, ranking, tiles
from orecart.plans.postings import jobs as postings
from orecart.plans.postings import sql as posting_sql
from orecart.plans.ratings import jobs as ratings
from orecart.plans.ratings import sql as rating_sql
from orecart.plans.speeches import jobs as speeches
from orecart.plans.speeches import sql as speech_sql
from orecart.plans.tweets import jobs as tweets
from orecart.plans.tweets import sql as tweet_sql
from orecart.plans.tweets import topics
from orecart.session import temporary_settings
from tests.support import assert_matches_sql, get_executed_plan

JOBS = {
    speeches.word_pair_standard_lift: speech_sql.STANDARD_LIFT,
    postings.posting_category_codes: posting_sql.CATEGORY_CODES,
    tweets.tweet_english_corpus: tweet_sql.ENGLISH_CORPUS,
    tweets.tweet_vocabulary: tweet_sql.VOCABULARY,
    ratings.rating_genre_vectors: rating_sql.GENRE_VECTORS,
    ratings.similar_movies: rating_sql.SIMILAR_MOVIES,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_without_broadcast_inlining_or_single_partition_sort(
    spark, tiny_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 0)
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_SORT", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, tiny_dir)
        assert_matches_sql(result_df, JOBS[job], tiny_dir)
        assert "Broadcast" not in get_executed_plan(result_df)


PAIR_JOBS = {
    speeches.frequent_word_pairs: speech_sql.FREQUENT_PAIRS,
    speeches.word_pair_lift: speech_sql.LEFT_LIFT,
    ratings.item_cf_predictions: rating_sql.NEIGHBOUR_PREDICTIONS,
    ratings.movie_pair_similarity: rating_sql.PAIR_SIMILARITY,
}


@pytest.mark.parametrize("job", PAIR_JOBS)
def test_pair_job_matches_sql_with_multiple_payloads_per_block(
    spark, tiny_dir, monkeypatch, job
):
    monkeypatch.setattr(cooccurrence, "_ENTRIES_PER_PARCEL", 50)
    assert_matches_sql(job(spark, tiny_dir), PAIR_JOBS[job], tiny_dir)


def test_movie_pairs_match_sql_with_chunked_tile_sort(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(tiles, "_SORTED_AT_ONCE", 50)
    assert_matches_sql(
        ratings.movie_pair_similarity(spark, tiny_dir),
        rating_sql.PAIR_SIMILARITY,
        tiny_dir,
    )


@pytest.fixture
def in_batches(monkeypatch):
    """Force batched LDA fitting for any input size and return a list that records each batched fit's topic count."""
    topic_counts = []
    original_fit = dirichlet.fit_in_batches

    def fit_spy(learner, documents, tasks):
        topic_counts.append(learner.getK())
        return original_fit(learner, documents, tasks)

    monkeypatch.setattr(topics, "MIN_WORDS_FOR_BATCHES", 1)
    monkeypatch.setattr(dirichlet, "fit_in_batches", fit_spy)
    return topic_counts


def test_batched_lda_saves_most_coherent_model(spark, tiny_dir, in_batches, tmp_path):
    rows = tweets.tweet_topic_coherence(spark, tiny_dir, output=tmp_path).collect()
    assert sorted(in_batches) == [5, 10, 20] and len(rows) == 35
    terms = dict(
        spark.read.parquet(str(tmp_path / "topic_vocabulary"))
        .select("term_index", "term")
        .collect()
    )
    saved_topics = (
        LocalLDAModel.load(str(tmp_path / "topic_model")).describeTopics().collect()
    )
    expected = {row.topic: row.top_terms for row in rows if row.chosen}
    assert {
        row.topic: [terms[index] for index in row.termIndices] for row in saved_topics
    } == expected


def test_topic_classifier_scores_every_document_with_batched_lda(
    spark, tiny_dir, in_batches
):
    rows = tweets.tweet_topic_classifier(spark, tiny_dir).collect()
    corpus = (
        tweets.tweet_english_corpus(spark, tiny_dir)
        .select("tweet_id", "sentiment")
        .collect()
    )
    assert in_batches == [10] and sorted(row[:2] for row in rows) == sorted(corpus)
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and len({row.score for row in rows}) > len(rows) / 2
    )
