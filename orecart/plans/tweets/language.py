"""Language detection. The label is 'no' for text with no words and 'und' when the language is undetermined."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, flatten, isnull, when

from orecart.functions.draws import assign_train_test_split
from orecart.functions.text import PLAIN_WORDS, tokenize
from orecart.learning.languages import (
    top_language_expr,
    fit_language_profiles,
    with_candidate_languages,
)
from orecart.operators.lookup import Lookup
from orecart.runtime import materialize
from orecart.sources.output import Output

MIN_TRAINING_HITS = 3
TRAIN_FRACTION = 0.7
SEED = 0


def with_language(tokenized_df: DataFrame, profiles: Lookup) -> DataFrame:
    """Add ``lang``, the language with the most stop word matches in ``tokens``, and the match count ``n_hits``.

    Ties are broken by language code in ascending order.
    """
    sort_key = "struct(size(array_remove(_hits, lang)) AS misses, lang)"
    best_match_expr = f"array_min(transform(array_distinct(_hits), lang -> {sort_key}))"
    return (
        profiles.values(tokenized_df, "tokens", "_hits")
        .withColumn("_hits", flatten("_hits"))
        .withColumn("_leader", expr(best_match_expr))
        .selectExpr(
            "* EXCEPT (_hits, _leader)",
            "if(size(words) = 0, 'no', coalesce(_leader.lang, 'und')) AS lang",
            "coalesce(size(_hits) - _leader.misses, 0) AS n_hits",
        )
    )


def compute_confusion_matrix(documents: DataFrame, profiles: Lookup) -> DataFrame:
    """Compute the confusion matrix of the true ``lang`` against the language detected from ``text``."""
    tokenized_df = documents.select(
        col("lang").alias("true_lang"), tokenize("text", PLAIN_WORDS).alias("tokens")
    )
    detected_df = with_language(
        tokenized_df.withColumn("words", col("tokens")), profiles
    )
    counts = (
        detected_df.groupBy("true_lang", "lang")
        .count()
        .toDF("true_lang", "detected_lang", "n_docs")
    )
    return counts.withColumn(
        "share", col("n_docs") / F.sum("n_docs").over(Window.partitionBy("true_lang"))
    )


def detect_by_char_ngrams(tokenized_df: DataFrame, profiles: Lookup) -> DataFrame:
    """Detect languages from character n-grams and return ``tweet_id``, ``words`` and ``lang``.

    The detector is trained on tweets confidently labelled by their stop words, so it supports the same languages as
    ``profiles``. Unlike stop word matching, it also classifies tweets that contain no stop words.
    """
    text = array_join("tokens", " ").alias("text")
    labelled_df = materialize(
        with_language(tokenized_df, profiles).select(
            "tweet_id", "words", "lang", "n_hits", text
        )
    )
    ngram_profiles = fit_language_profiles(
        labelled_df.filter(f"n_hits >= {MIN_TRAINING_HITS} AND size(words) > 0")
    )
    detected_df = with_candidate_languages(labelled_df, "text", ngram_profiles)
    return detected_df.selectExpr(
        "tweet_id", "words", f"if(size(words) > 0, {top_language_expr()}, 'no') AS lang"
    )


def train_and_evaluate_detector(documents: DataFrame, output: Output) -> DataFrame:
    """Train a detector on 70% of the documents with a known ``lang``, then label all documents with the saved model.

    ``blind_lang`` is the prediction for a test document when its true language is excluded from training. Language
    profiles are fitted independently, so this is the best match among the remaining languages.
    """
    split = when(isnull("lang"), "unlabelled").otherwise(
        assign_train_test_split(["doc_id", "text"], TRAIN_FRACTION, SEED)
    )
    documents = documents.withColumn("split", split)
    profiles = output.table(
        "language_profiles", fit_language_profiles(documents.filter("split = 'train'"))
    )
    blind_lang_expr = f"if(split = 'test', {top_language_expr('array_remove(languages, lang)')}, NULL) AS blind_lang"
    detected_df = with_candidate_languages(documents, "text", profiles)
    predictions = detected_df.selectExpr(
        "doc_id",
        "lang AS true_lang",
        "split",
        f"{top_language_expr()} AS detected_lang",
        blind_lang_expr,
    )
    predictions = materialize(predictions)
    metric_exprs = (
        "avg(int(detected_lang = true_lang)) AS accuracy",
        "avg(int(blind_lang = 'und')) AS blind_und",
    )
    output.report(
        "language_detector",
        predictions.filter("split = 'test'")
        .groupBy("true_lang")
        .agg(*map(expr, metric_exprs)),
    )
    return predictions
