"""Tweet jobs over a directory of tables. Pass ``tweets_csv`` to read CSV with headers instead of the ``tweets`` table.

Rows containing nulls are dropped, except during ingestion and missing-value profiling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orecart.learning import languages
from orecart.operators.columns import missing_profile
from orecart.plans.tweets import classification, corpus, language, sentiment, terms
from orecart.plans.tweets.terms import TermVectors
from orecart.plans.tweets.topics import TopicModel, select_model_by_coherence
from orecart.runtime import materialize, repartition_small_scan
from orecart.sources.headers import HeaderedCsvSource, read_by_name
from orecart.sources.output import Output
from orecart.sources.tables import SCHEMAS, load
from orecart.sources.word_lists import (
    load_default_stop_list,
    language_profiles,
    load_polarities,
    load_stop_list,
)

_SENTIMENT_COLUMNS = (
    "tweet_id",
    "n_matched",
    "polarity",
    "sentiment",
    "binary_sentiment",
)


def load_tweet_csv(
    spark: SparkSession, tweets_csv: str, *, output: str | None = None
) -> DataFrame:
    """Load CSV with headers and multi-line records, write the complete rows and quarantine the rest."""
    return corpus.quarantine_incomplete(
        _read_tweets_csv(spark, tweets_csv), Output(spark, output)
    )


def ingest_tweet_exports(
    spark: SparkSession, tweets_csv: str, *, output: str | None = None
) -> DataFrame:
    """Ingest raw tweet exports with varying headers and add their content words. Requires no other table.

    Files with missing columns are reported and skipped, and incomplete rows are quarantined.
    """
    source = HeaderedCsvSource(spark, tweets_csv, SCHEMAS["tweets"])
    sink = Output(spark, output)
    sink.report("rejected_files", source.unfit())
    tokenized_df = corpus.tokenize_tweets(
        source.rows(multi_line=True, keep_empty=True), load_default_stop_list(spark)
    )
    return corpus.quarantine_incomplete(tokenized_df.drop("clean_text", "tokens"), sink)


def tweet_missing_profile(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Compute the fraction of values in each column that are null or the string "NaN"."""
    return missing_profile(
        _load_raw_tweets(spark, data_dir, tweets_csv), nan_is_missing=True
    )


def tweet_words(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Strip links, tags, mentions and numbers from tweets and tokenize them."""
    tweets = repartition_small_scan(
        _load_raw_tweets(spark, data_dir, tweets_csv)
        .dropna()
        .select("tweet_id", "tweet")
    )
    return corpus.tokenize_tweets(tweets, load_stop_list(spark, data_dir)).drop("tweet")


def tweet_sentiment(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Label tweets positive, neutral or negative by the mean polarity of their words."""
    tokenized_df = tweet_words(spark, data_dir, tweets_csv=tweets_csv)
    return sentiment.with_sentiment(
        tokenized_df, load_polarities(spark, data_dir)
    ).select(*_SENTIMENT_COLUMNS)


def tweet_model_sentiment(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Label tweets by polarity, taking English negations and intensifiers into account."""
    tokenized_df = tweet_words(spark, data_dir, tweets_csv=tweets_csv)
    return sentiment.with_sentiment_in_context(
        tokenized_df, load(spark, data_dir, "sentiment_lexicon")
    ).select(*_SENTIMENT_COLUMNS)


def tweet_language(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Detect each tweet's language from its stop words."""
    tokenized_df = tweet_words(spark, data_dir, tweets_csv=tweets_csv)
    return language.with_language(
        tokenized_df, language_profiles(spark, data_dir)
    ).select("tweet_id", "lang", "n_hits")


def tweet_spelling_language(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Detect each tweet's language from character n-grams. Languages with no stop word list are labelled 'und'."""
    return language.detect_by_char_ngrams(
        tweet_words(spark, data_dir, tweets_csv=tweets_csv),
        language_profiles(spark, data_dir),
    )


def document_language_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a language detector, then evaluate it on held-out documents and unseen languages."""
    return language.train_and_evaluate_detector(
        repartition_small_scan(load(spark, data_dir, "documents")),
        Output(spark, output),
    )


def label_languages(
    spark: SparkSession, table: str, model: str, *, column: str = "text"
) -> DataFrame:
    """Detect the language of a Parquet table's text column using the profiles saved by ``document_language_model``."""
    profiles = spark.read.schema(languages.PROFILE_SCHEMA).parquet(model)
    detected_df = languages.with_candidate_languages(
        repartition_small_scan(spark.read.parquet(table)), column, profiles
    )
    return detected_df.withColumn(
        "detected_lang", expr(languages.top_language_expr())
    ).drop("languages")


def document_language_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stop word language detector's confusion matrix on labelled documents."""
    return language.compute_confusion_matrix(
        repartition_small_scan(load(spark, data_dir, "documents")),
        language_profiles(spark, data_dir),
    )


def tweet_english_corpus(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Prepare the corpus for modelling: English tweets with their words and a binary sentiment label."""
    labelled_df = sentiment.with_sentiment(
        _load_english_documents(spark, data_dir, tweets_csv),
        load_polarities(spark, data_dir),
    )
    return labelled_df.selectExpr("tweet_id", "words", "binary_sentiment AS sentiment")


def tweet_vocabulary(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Build an indexed vocabulary with term frequencies from the English tweets."""
    return terms.vocabulary(
        materialize(
            _load_english_documents(spark, data_dir, tweets_csv).select("words")
        )
    )


def tweet_tfidf(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for the terms in each English tweet."""
    return terms.weights(
        materialize(_load_english_documents(spark, data_dir, tweets_csv))
    )


def tweet_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    tweets_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Fit a ten-topic model to the English tweets and return each topic's top terms."""
    Output(spark, output).report(
        "missing_profile", tweet_missing_profile(spark, data_dir, tweets_csv=tweets_csv)
    )
    return TopicModel(
        TermVectors(_load_english_documents(spark, data_dir, tweets_csv))
    ).top_terms()


def tweet_topic_term_report(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Export the full topic-term matrix with term frequencies for use in a topic browser."""
    return TopicModel(
        TermVectors(_load_english_documents(spark, data_dir, tweets_csv))
    ).term_weights()


def tweet_topic_coherence(
    spark: SparkSession,
    data_dir: str,
    *,
    tweets_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Compare models with 5, 10 and 20 topics by coherence (top-term co-occurrence) and save the best one."""
    return select_model_by_coherence(
        TermVectors(_load_english_documents(spark, data_dir, tweets_csv)),
        Output(spark, output),
    )


def tweet_topic_mixtures(
    spark: SparkSession,
    data_dir: str,
    *,
    tweets_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Compute each English tweet's topic distribution and length, and write the usable rows for a topic browser."""
    mixtures = TopicModel(
        TermVectors(_load_english_documents(spark, data_dir, tweets_csv))
    ).mixtures()
    columns = [
        "tweet_id",
        "size(words) AS doc_length",
        "mixture",
        "usable",
        "top_topic",
    ]
    mixtures = materialize(mixtures.selectExpr(*columns))
    Output(spark, output).table("topic_documents", mixtures.filter("usable"))
    return mixtures


def tweet_topic_sentiment(
    spark: SparkSession, data_dir: str, *, tweets_csv: str | None = None
) -> DataFrame:
    """Compute the tweet count and the share of positive tweets for each topic."""
    return TopicModel(
        TermVectors(tweet_english_corpus(spark, data_dir, tweets_csv=tweets_csv))
    ).sentiment_by_topic()


def tweet_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    tweets_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on TF-IDF features and score every English tweet, including the test set."""
    documents = tweet_english_corpus(spark, data_dir, tweets_csv=tweets_csv)
    return classification.classify_by_terms(documents, Output(spark, output))


def tweet_topic_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    tweets_csv: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on topic distributions only, for comparison with the TF-IDF classifier."""
    documents = tweet_english_corpus(spark, data_dir, tweets_csv=tweets_csv)
    return classification.classify_by_topics(documents, Output(spark, output))


def _read_tweets_csv(spark: SparkSession, tweets_csv: str) -> DataFrame:
    return read_by_name(
        spark, tweets_csv, SCHEMAS["tweets"], multi_line=True, keep_empty=True
    )


def _load_raw_tweets(
    spark: SparkSession, data_dir: str, tweets_csv: str | None
) -> DataFrame:
    return (
        _read_tweets_csv(spark, tweets_csv)
        if tweets_csv
        else load(spark, data_dir, "tweets")
    )


def _load_english_documents(
    spark: SparkSession, data_dir: str, tweets_csv: str | None
) -> DataFrame:
    return corpus.filter_english(
        tweet_words(spark, data_dir, tweets_csv=tweets_csv),
        language_profiles(spark, data_dir),
    )
