"""Train classifiers that predict lexicon-derived binary sentiment labels from document features."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orecart.functions.draws import assign_train_test_split, uniform
from orecart.learning import classifiers
from orecart.operators.metrics import area_under_roc
from orecart.operators.sampling import number_copies
from orecart.plans.tweets.terms import TermVectors
from orecart.plans.tweets.topics import NUM_TOPICS, TopicModel
from orecart.runtime import materialize
from orecart.sources.output import Output

TRAIN_FRACTION = 0.7
SEED = 0


def classify_by_terms(corpus: DataFrame, output: Output) -> DataFrame:
    """Classify sentiment using TF-IDF features. Expects ``tweet_id``, ``words`` and ``sentiment`` columns."""
    vectors = TermVectors(_with_split(corpus))
    return _train_and_predict(
        vectors.documents,
        vectors.width,
        vectors.occurrences // max(1, vectors.size),
        output,
    )


def classify_by_topics(corpus: DataFrame, output: Output) -> DataFrame:
    """Classify sentiment using only topic distributions. The topic model is fitted without the labels."""
    mixtures = TopicModel(TermVectors(_with_split(corpus))).mixtures()
    features = array_to_vector(col("mixture")).alias("features")
    features_df = mixtures.select("tweet_id", "sentiment", "split", "draw", features)
    return _train_and_predict(materialize(features_df), NUM_TOPICS, NUM_TOPICS, output)


def _with_split(corpus: DataFrame) -> DataFrame:
    numbered_df = number_copies(corpus)
    key_columns = numbered_df.columns
    split_columns = {
        "split": assign_train_test_split(key_columns, TRAIN_FRACTION, SEED),
        "draw": uniform(key_columns, SEED, "fold"),
    }
    return numbered_df.withColumns(split_columns)


def _train_and_predict(
    df: DataFrame, num_features: int, values_per_row: int, output: Output
) -> DataFrame:
    df = df.selectExpr("*", "int(sentiment = 1) AS label")
    with classifiers.prepare_training_set(
        df.filter("split = 'train'"), num_features, values_per_row
    ) as training_set:
        classifier = classifiers.fit("logistic", training_set)
    scored_df = classifiers.with_scores(classifier.model, df)
    test_auc = (
        area_under_roc(scored_df.filter("split = 'test'"), "label", "score").first().auc
    )
    output.report(
        "sentiment_classifier", classifier.describe() | {"test_auc": test_auc}
    )
    return scored_df.selectExpr(
        "tweet_id",
        "sentiment",
        "split",
        "score",
        "if(prediction = 1, 1, 2) AS prediction",
    )
