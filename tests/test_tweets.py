import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.ml.clustering import LocalLDAModel

from orecart.plans.tweets import jobs, language, sql
from orecart.plans.tweets.terms import TermVectors
from orecart.plans.tweets.topics import TopicModel
from orecart.sources.csv import write_csv
from orecart.sources.tables import load
from orecart.sources.word_lists import language_profiles
from tests.odd_tables import TABLES, make_tweet_row
from tests.support import (
    assert_binomial,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
    get_executed_plan,
    pairwise_auc,
    report,
    fetch_sql_rows,
)

EXACT_JOB_SQL = {
    jobs.tweet_missing_profile: sql.MISSING_PROFILE,
    jobs.tweet_words: sql.WORDS,
    jobs.tweet_sentiment: sql.SENTIMENT,
    jobs.tweet_model_sentiment: sql.SENTIMENT_IN_CONTEXT,
    jobs.tweet_language: sql.LANGUAGE,
    jobs.tweet_english_corpus: sql.ENGLISH_CORPUS,
    jobs.tweet_vocabulary: sql.VOCABULARY,
    jobs.tweet_tfidf: sql.TERM_WEIGHTS,
    jobs.document_language_confusion: sql.LANGUAGE_CONFUSION,
}
WORD_TABLES = {name: TABLES[name] for name in ("stop_words", "sentiment_lexicon")}
TOPIC_WORDS = (
    "good sun beach sand wave surf".split(),
    "bad rain mud cold wind fog".split(),
)


@pytest.fixture(scope="module")
def themed_dir(spark, tmp_path_factory):
    """Write synthetic tweets on one positive and one negative topic. A third are duplicates of a single tweet."""
    rng = random.Random(8)
    tweets = [
        make_tweet_row(
            str(n),
            " ".join(
                ["the", TOPIC_WORDS[n % 2][0], *rng.choices(TOPIC_WORDS[n % 2], k=6)]
            ),
        )
        for n in range(400)
    ]
    return write_tables(
        tmp_path_factory.mktemp("themed"),
        tweets=tweets + tweets[:1] * 200,
        **WORD_TABLES,
    )


@pytest.mark.parametrize("job", EXACT_JOB_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXACT_JOB_SQL[job], data_dir)


def test_corpus_cleans_tweets_once_without_joins_or_python_udfs(spark, tiny_dir):
    plan = get_executed_plan(jobs.tweet_english_corpus(spark, tiny_dir))
    assert plan.count("https?://") == 1
    assert "Join" not in plan and "Python" not in plan


def test_csv_load_quarantines_incomplete_rows(spark, odd_dir, tmp_path):
    write_csv(load(spark, odd_dir, "tweets"), str(tmp_path / "in"))
    assert_matches_sql(
        jobs.load_tweet_csv(spark, str(tmp_path / "in"), output=tmp_path),
        sql.COMPLETE_TWEETS,
        odd_dir,
    )
    incomplete_df = spark.read.parquet(str(tmp_path / "tweets" / "complete=false"))
    assert_same_rows(incomplete_df, [row for row in TABLES["tweets"] if None in row])
    assert_matches_sql(
        jobs.tweet_tfidf(spark, odd_dir, tweets_csv=str(tmp_path / "in")),
        sql.TERM_WEIGHTS,
        odd_dir,
    )


def test_export_ingestion_runs_standalone_and_reports_files_missing_tweet_column(
    spark, tmp_path
):
    rows = [
        make_tweet_row("1", 'Ore, "ore"\nand OUR cart', lon=""),
        make_tweet_row("2", "the"),
        make_tweet_row("3", "gone", lat=None),
    ]
    tweets_df = load(spark, write_tables(tmp_path, tweets=rows), "tweets")
    export_dir = str(tmp_path / "exports")
    for export_df in (
        tweets_df,
        tweets_df.selectExpr("1 AS note", *tweets_df.columns[::-1]),
        tweets_df.drop("tweet"),
    ):
        write_csv(export_df, export_dir, mode="append")
    ingested_df = jobs.ingest_tweet_exports(spark, export_dir, output=tmp_path)
    assert_same_rows(
        ingested_df, [(*rows[0], ["ore", "ore", "cart"]), (*rows[1], [])] * 2
    )
    assert [file["missing"] for file in report(tmp_path, "rejected_files")] == [
        ["tweet"]
    ]
    assert_same_rows(
        jobs.tweet_words(spark, str(tmp_path)).select("words"),
        [(["ore", "ore", "cart"],), ([],)],
    )


def test_negations_and_intensifiers_change_polarity(spark, tmp_path):
    cases = {
        "good": 0.6,
        "very good": 0.78,
        "very great": 1.0,
        "it isn't good": -0.3,
        "not very bad": 0.35 / 1.3,
        "never really a good": -0.3,
        "not, not a so very good": -0.3 / 1.3,
        "not good, a good": 0.15,
        "not what I meant, good good": 0.6,
        "not very": 0.0,
        "": 0.0,
    }
    input_dir = write_tables(
        tmp_path, tweets=[make_tweet_row(text, text) for text in cases], **WORD_TABLES
    )
    assert_same_rows(
        jobs.tweet_model_sentiment(spark, input_dir).select("tweet_id", "polarity"),
        cases.items(),
    )


def test_char_ngrams_classify_tweets_without_stop_words_and_reject_unseen_languages(
    spark, tmp_path
):
    # All of these tweets are synthetic.
    train_cases = {
        "the thinking and the walking is nothing": "en",
        "el gato de la casa de el mercado": "es",
    }
    unseen_texts = [
        "jag tycker om att springa i skogen",
        "hyvaa huomenta kaikille",
        "habari za asubuhi rafiki",
        "bore da",
    ]
    cases = (
        train_cases
        | {"things walking": "en", "mercados": "es", "the": "no"}
        | dict.fromkeys(unseen_texts, "und")
    )
    input_dir = write_tables(
        tmp_path, tweets=[make_tweet_row(text, text) for text in cases], **WORD_TABLES
    )
    assert_same_rows(
        jobs.tweet_spelling_language(spark, input_dir).select("tweet_id", "lang"),
        cases.items(),
    )


def test_saved_detector_labels_held_out_documents_and_rejects_unseen_languages(
    spark, small_dir, tmp_path
):
    rows = jobs.document_language_model(spark, small_dir, output=tmp_path).collect()
    assert_binomial(sum(row.split == "train" for row in rows), 1000, 0.7)
    assert all((row.blind_lang is None) == (row.split != "test") for row in rows)
    metrics = report(tmp_path, "language_detector")
    assert len(metrics) == 4 and all(
        entry["accuracy"] > 0.85 and entry["blind_und"] > 0.8 for entry in metrics
    )
    labelled_df = jobs.label_languages(
        spark, f"{small_dir}/documents.parquet", str(tmp_path / "language_profiles")
    )
    assert_same_rows(
        labelled_df.select("doc_id", "detected_lang"),
        [(row.doc_id, row.detected_lang) for row in rows],
    )


def test_detector_handles_documents_without_letters_or_labels(spark, odd_dir):
    rows = {
        row.doc_id: row
        for row in jobs.document_language_model(spark, odd_dir).collect()
    }
    assert (len(rows), rows[2].detected_lang, rows[3][2:]) == (
        5,
        "no",
        ("unlabelled", "no", None),
    )


def test_char_ngrams_detect_known_languages_from_content_words_only(spark, small_dir):
    profiles = language_profiles(spark, small_dir)
    documents_df = load(spark, small_dir, "documents").selectExpr(
        "doc_id", "lang AS tweet_id", r"split(lower(text), r'\W+') AS tokens"
    )
    train_df = documents_df.where("doc_id % 2 = 0").selectExpr(
        "'taught' AS tweet_id", "tokens"
    )
    test_df = profiles.unlisted(
        documents_df.where("doc_id % 2 = 1"), "tokens", "tokens"
    ).drop("doc_id")
    detected_df = language.detect_by_char_ngrams(
        train_df.unionByName(test_df).selectExpr("*", "tokens AS words"), profiles
    )
    assert (
        detected_df.where("tweet_id <> 'taught'")
        .selectExpr("avg(int(lang = tweet_id))")
        .first()[0]
        > 0.9
    )


def test_topic_model_recovers_synthetic_topics(spark, themed_dir, tmp_path):
    topics = defaultdict(list)
    for row in sorted(jobs.tweet_topics(spark, themed_dir, output=tmp_path).collect()):
        topics[row.topic].append(row)
    assert (
        list(topics) == list(range(10))
        and len(report(tmp_path, "missing_profile")) == 12
    )
    for rows in topics.values():
        weights = [row.weight for row in rows]
        assert [row.term_rank for row in rows] == list(range(1, 11))
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1
        )
    for topic_words in TOPIC_WORDS:
        assert (
            max(
                sum(row.weight for row in rows if row.term in topic_words)
                for rows in topics.values()
            )
            > 0.9
        )


def test_topic_sentiment_accounts_for_every_document(spark, themed_dir):
    rows = jobs.tweet_topic_sentiment(spark, themed_dir).collect()
    assert (
        len(rows),
        sum(row.n_tweets for row in rows),
        sum(row.n_positive for row in rows),
    ) == (10, 600, 400)
    for row in rows:
        assert row.positive_share == (
            pytest.approx(float(row.top_terms[0] in TOPIC_WORDS[0]), abs=0.1)
            if row.n_tweets
            else None
        )


def test_topic_mixtures_are_usable_unless_all_term_weights_are_zero(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        tweets=[
            make_tweet_row("1", "the ore"),
            make_tweet_row("2", "the ore cart cart"),
        ],
        **WORD_TABLES,
    )
    zero_weight, usable = sorted(
        jobs.tweet_topic_mixtures(spark, input_dir, output=tmp_path).collect()
    )
    assert tuple(zero_weight) == ("1", 1, [0.0] * 10, False, None)
    assert (usable.doc_length, usable.usable, usable.top_topic) == (
        3,
        True,
        usable.mixture.index(max(usable.mixture)),
    )
    assert spark.read.parquet(str(tmp_path / "topic_documents")).collect() == [usable]


def test_term_report_handles_single_document_corpus(spark, tmp_path):
    report_df = jobs.tweet_topic_term_report(
        spark,
        write_tables(
            tmp_path, tweets=[make_tweet_row("1", "the ore ore")], **WORD_TABLES
        ),
    )
    assert_same_rows(report_df, [(topic, "ore", 2, 1.0) for topic in range(10)])


def test_term_report_covers_large_vocabulary(spark, small_dir):
    report_pdf = jobs.tweet_topic_term_report(spark, small_dir).toPandas()
    term_counts = dict(
        fetch_sql_rows(f"SELECT term, term_count FROM ({sql.VOCABULARY})", small_dir)
    )
    assert (
        len(report_pdf) == 10 * len(term_counts) > 10_000
        and report_pdf.weight.min() >= 0
    )
    for _, group in report_pdf.groupby("topic"):
        assert dict(
            zip(group.term, group.term_count)
        ) == term_counts and group.weight.sum() == pytest.approx(1)


def test_model_features_match_tfidf_table(spark, small_dir):
    vectors = TermVectors(jobs.tweet_english_corpus(spark, small_dir))
    terms = {row.term_index: row.term for row in vectors.terms.collect()}
    features = [
        (row.tweet_id, terms[index], float(weight))
        for row in vectors.documents.collect()
        for index, weight in zip(row.features.indices, row.features.values)
    ]
    assert_same_rows(
        features,
        fetch_sql_rows(
            f"SELECT tweet_id, term, tfidf FROM ({sql.TERM_WEIGHTS})", small_dir
        ),
    )


def test_top_terms_have_highest_weights_per_topic(spark, themed_dir):
    model = TopicModel(TermVectors(jobs.tweet_english_corpus(spark, themed_dir)))
    expected_pdf = (
        model.term_weights().toPandas().sort_values("weight").groupby("topic").tail(10)
    )
    assert_same_rows(
        model.top_terms().drop("term_rank"),
        zip(expected_pdf.topic, expected_pdf.term, expected_pdf.weight),
    )


def test_topic_count_with_highest_coherence_is_selected_and_saved(
    spark, tiny_dir, tmp_path
):
    documents = [
        set(words) for _, words, _ in fetch_sql_rows(sql.ENGLISH_CORPUS, tiny_dir)
    ]

    def compute_npmi(pair):
        p_a, p_b, p_ab = (
            fmean(set(terms) <= words for words in documents)
            for terms in (pair[:1], pair[1:], pair)
        )
        return math.log(p_ab / (p_a * p_b)) / -math.log(p_ab) if p_ab else -1

    rows = jobs.tweet_topic_coherence(spark, tiny_dir, output=tmp_path).collect()
    assert Counter(row.n_topics for row in rows) == {5: 5, 10: 10, 20: 20}
    for row in rows:
        assert row.coherence == pytest.approx(
            fmean(map(compute_npmi, combinations(row.top_terms, 2)))
        )
        assert row.mean_coherence == pytest.approx(
            fmean(x.coherence for x in rows if x.n_topics == row.n_topics)
        )
        assert row.chosen == (row.mean_coherence == max(x.mean_coherence for x in rows))
    assert LocalLDAModel.load(str(tmp_path / "topic_model")).getK() == sum(
        row.chosen for row in rows
    )


@pytest.mark.parametrize(
    "job", [jobs.tweet_sentiment_classifier, jobs.tweet_topic_classifier]
)
def test_classifier_predicts_sentiment_of_held_out_tweets(
    spark, themed_dir, tmp_path, job
):
    rows = job(spark, themed_dir, output=tmp_path).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        fetch_sql_rows(
            f"SELECT tweet_id, sentiment FROM ({sql.ENGLISH_CORPUS})", themed_dir
        ),
    )
    assert_binomial(
        sum(row.split == "train" for row in rows if row.tweet_id == "0"), 201, 0.7
    )
    assert all(row.prediction == (1 if row.score > 0.5 else 2) for row in rows)
    auc = pairwise_auc(
        (row.sentiment == 1, row.score) for row in rows if row.split == "test"
    )
    assert auc > 0.95
    assert report(tmp_path, "sentiment_classifier")["test_auc"] == pytest.approx(auc)


@pytest.mark.parametrize(
    "job",
    [
        jobs.tweet_topic_sentiment,
        jobs.tweet_topic_classifier,
        jobs.tweet_sentiment_classifier,
        jobs.tweet_topic_coherence,
        jobs.tweet_spelling_language,
        jobs.document_language_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
