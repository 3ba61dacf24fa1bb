"""Lexicon-based sentiment analysis. Labels are 1 (positive), 0 (neutral) and 2 (negative)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from orecart.functions.arrays import total
from orecart.operators.lookup import Lookup

# Treat means this close to zero as neutral: polarities that cancel out can leave floating-point error.
NEUTRAL_MARGIN = 1e-9

# English modifiers: intensifiers amplify the next word's polarity, negations reverse it ('t' is the token left from
# "n't" after cleaning), and articles do not end a negation's scope.
INTENSIFIERS = ("very", "really", "extremely", "so", "too")
NEGATIONS = ("no", "not", "never", "nor", "cannot", "t")
ARTICLES = ("a", "an")
INTENSIFIER_FACTOR = 1.3
NEGATION_FACTOR = -0.5


def with_sentiment(tokenized_df: DataFrame, polarities: Lookup) -> DataFrame:
    """Look up ``words`` in the lexicon and add ``n_matched``, their mean ``polarity`` and the sentiment labels.

    ``binary_sentiment`` counts neutral as negative.
    """
    return _with_sentiment_labels(polarities.values(tokenized_df, "words", "_matched"))


def with_sentiment_in_context(tokenized_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the same columns as ``with_sentiment``, adjusting for intensifiers and negations in ``tokens``.

    An intensifier amplifies the next word's polarity. A negation reverses and halves it, skipping intensifiers and
    articles. A negated intensifier weakens the result instead: "not very good" is milder than "not good".
    """

    def score_token(token: Column, position: Column) -> Column:
        is_intensified = (
            get("tokens", position - 1).isin(*INTENSIFIERS).eqNullSafe(True)
        )
        is_negated = substring("_reach", position + 1, 1) == lit(b"-")
        factor = when(
            is_negated,
            NEGATION_FACTOR / when(is_intensified, INTENSIFIER_FACTOR).otherwise(1.0),
        )
        score = col("_polarity")[token] * factor.when(
            is_intensified, INTENSIFIER_FACTOR
        ).otherwise(1.0)
        return when(score.isNotNull(), greatest(least(score, lit(1.0)), lit(-1.0)))

    def classify_token(token: Column) -> Column:
        return (
            when(token.isin(*NEGATIONS), "n")
            .when(token.isin(*INTENSIFIERS, *ARTICLES), "a")
            .otherwise("w")
        )

    # Encode each token's type as one character, shifted right by one, then mark negated positions with "-".
    token_types = concat(lit("w"), array_join(transform("tokens", classify_token), ""))
    negation_mask = regexp_replace(token_types, r"n|\Ga", "-").cast("binary")
    matched_df = Lookup(lexicon.select("word", struct("word", "polarity"))).values(
        tokenized_df, "words", "_entries"
    )
    context = struct(
        map_from_entries(array_distinct("_entries")).alias("_polarity"),
        negation_mask.alias("_reach"),
    )
    token_scores = array_compact(transform("tokens", score_token)).alias("_matched")
    return _with_sentiment_labels(
        matched_df.select(*tokenized_df.columns, inline(array(context))).select(
            *tokenized_df.columns, token_scores
        )
    )


def count_by_hour(labelled_df: DataFrame) -> DataFrame:
    """Count tweets per ``created_hour``, in total and by sentiment. Rows with invalid timestamps are skipped."""
    has_valid_format = col("created_at").rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
    )
    return (
        labelled_df.filter(
            has_valid_format & col("created_at").try_cast("timestamp_ntz").isNotNull()
        )
        .selectExpr("left(created_at, 13) AS created_hour", "sentiment")
        .groupBy("created_hour")
        .agg(
            expr("count(*) AS n_tweets"),
            expr("count_if(sentiment = 1) AS n_positive"),
            expr("count_if(sentiment = 0) AS n_neutral"),
            expr("count_if(sentiment = 2) AS n_negative"),
        )
    )


def _with_sentiment_labels(matched_df: DataFrame) -> DataFrame:
    mean_polarity = try_divide(total("_matched"), size("_matched"))
    return (
        matched_df.withColumns({"n_matched": size("_matched"), "_mean": mean_polarity})
        .selectExpr("*", f"if(abs(_mean) > {NEUTRAL_MARGIN}, _mean, 0) AS polarity")
        .selectExpr(
            "*",
            "CASE WHEN polarity > 0 THEN 1 WHEN polarity < 0 THEN 2 ELSE 0 END AS sentiment",
            "if(polarity > 0, 1, 2) AS binary_sentiment",
        )
        .drop("_matched", "_mean")
    )
