"""Fraud classification of job postings from their text and flags."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from orecart.functions.draws import uniform
from orecart.learning import classifiers
from orecart.learning.classifiers import Classifier
from orecart.learning.embeddings import DIMENSIONS, Embedding
from orecart.learning.explain import rank_features
from orecart.learning.tuning import TrainingSet, select_best_trial
from orecart.operators.joins import union_all
from orecart.operators.lookup import Lookup
from orecart.operators.metrics import area_under_roc, binary_metrics
from orecart.plans.postings import cleaning
from orecart.plans.postings.cleaning import FLAG_COLUMNS, TEXT_COLUMNS
from orecart.runtime import map_concurrently, materialize
from orecart.sources.output import Output
from orecart.sources.tables import create_local_df

FEATURE_NAMES = (
    *(f"{column}_{i}" for column in TEXT_COLUMNS for i in range(DIMENSIONS)),
    *FLAG_COLUMNS,
)
TUNED_MODELS = ("logistic", "svm", "forest")


def compute_classification_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 from ``label`` and ``prediction`` (fraud = 1)."""
    renames = {
        f"{metric}_negative": f"{metric}_genuine"
        for metric in ("precision", "recall", "f1")
    }
    return binary_metrics(predictions, "label", "prediction", by).withColumnsRenamed(
        renames
    )


def compute_roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and the exact ROC AUC from ``label`` and ``score``."""
    return area_under_roc(scores, "label", "score", by).toDF(
        *by, "n_fraud", "n_genuine", "auc"
    )


class Featurizer:
    """Builds feature vectors (``FEATURE_NAMES``) from tokenized postings, with separate title and description embeddings."""

    def __init__(self, embeddings: Sequence[Embedding]):
        self._embeddings = dict(zip(TEXT_COLUMNS, embeddings, strict=True))

    @classmethod
    def fit(cls, postings: DataFrame) -> "Featurizer":
        return cls(
            map_concurrently(
                postings.sparkSession,
                lambda column: Embedding.fit(postings, f"{column}_words"),
                TEXT_COLUMNS,
            )
        )

    def with_vectors(self, postings: DataFrame) -> DataFrame:
        for column, embedding in self._embeddings.items():
            postings = embedding.with_vector(
                postings, f"{column}_words", f"{column}_vector"
            )
        return postings

    def with_known_counts(self, postings: DataFrame) -> DataFrame:
        for column, embedding in self._embeddings.items():
            postings = embedding.with_known_count(
                postings, f"{column}_words", f"{column}_known"
            )
        return postings

    def with_features(self, postings: DataFrame) -> DataFrame:
        flags_sql = ", ".join(f"double({flag} = '1')" for flag in FLAG_COLUMNS)
        feature_array = expr(
            f"concat(title_vector, description_vector, array({flags_sql}))"
        )
        return self.with_vectors(postings).select(
            *postings.columns, array_to_vector(feature_array).alias("features")
        )

    def save(self, path: str) -> None:
        for column, embedding in self._embeddings.items():
            embedding.save(f"{path}/{column}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Featurizer":
        return cls(
            map_concurrently(
                spark,
                lambda column: Embedding.load(spark, f"{path}/{column}"),
                TEXT_COLUMNS,
            )
        )


class FraudScorer:
    """Scores new postings with fitted embeddings and a logistic regression model."""

    def __init__(self, featurizer: Featurizer, model: LogisticRegressionModel):
        self._featurizer = featurizer
        self._model = model

    def score(self, postings: DataFrame, stop_words: Lookup) -> DataFrame:
        """Return ``job_id``, ``score`` and ``prediction`` per posting. Flags must be valid; the label is not used."""
        features_df = self._featurizer.with_features(
            cleaning.tokenize_postings(postings, stop_words)
        )
        return classifiers.with_scores(self._model, features_df).select(
            "job_id", "score", "prediction"
        )

    def save(self, path: str) -> None:
        """Save the embeddings and classifier to ``path``, which must not already exist."""
        self._featurizer.save(f"{path}/embeddings")
        self._model.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudScorer":
        return cls(
            Featurizer.load(spark, f"{path}/embeddings"),
            LogisticRegressionModel.load(f"{path}/classifier"),
        )


class FraudExperiment:
    """Trains and evaluates classifiers on a shared set of valid postings, sampled, split and embedded once.

    The embeddings are unsupervised and fitted on all postings; classifiers are fitted on the training split only.
    """

    def __init__(self, postings: DataFrame, stop_words: Lookup, output: Output):
        self._spark = postings.sparkSession
        self._output = output
        tokenized_df = cleaning.tokenize_postings(
            cleaning.with_sample_split(postings), stop_words
        )
        required_columns = [
            "job_id",
            "label",
            "split",
            *FLAG_COLUMNS,
            "title_words",
            "description_words",
        ]
        self._postings = materialize(tokenized_df.select(required_columns))
        self._featurizer = Featurizer.fit(self._postings)

    def text_vectors(self) -> DataFrame:
        output_columns = [
            f"{column}_{suffix}"
            for suffix in ("known", "vector")
            for column in TEXT_COLUMNS
        ]
        postings_with_counts = self._featurizer.with_known_counts(self._postings)
        return self._featurizer.with_vectors(postings_with_counts).select(
            "job_id", *output_columns
        )

    def scores(self, model_type: str) -> DataFrame:
        """Fit a classifier of the given type, report its test metrics and score every posting."""
        (classifier,) = self._fitted([model_type])
        self._output.report(
            f"{model_type}_test_metrics", self._test_metrics([classifier])
        )
        scored_df = classifiers.with_scores(
            classifier.model, self._featurizer.with_features(self._postings)
        )
        return scored_df.select("job_id", "label", "split", "score", "prediction")

    def scorer(self) -> FraudScorer:
        return FraudScorer(self._featurizer, self._fitted(["logistic"])[0].model)

    def comparison(self) -> DataFrame:
        """Return each classifier's selected ``maxDepth`` or ``maxIter`` and its test metrics."""
        fitted_classifiers = self._fitted(list(classifiers.PARAM_GRIDS))
        self._output.report(
            "feature_weights",
            self._weights(
                [clf for clf in fitted_classifiers if clf.kind in TUNED_MODELS]
            ),
        )
        n_train = self._sample.filter("split = 'train'").count()
        best_params = [
            (clf.kind, clf.setting.get("maxDepth") or clf.setting["maxIter"], n_train)
            for clf in fitted_classifiers
        ]
        metrics = ["tn", "fp", "fn", "tp", "accuracy", "f1_genuine", "f1_weighted"]
        params_df = create_local_df(
            self._spark,
            best_params,
            "classifier string, best_param int, n_train bigint",
        )
        return params_df.join(
            self._test_metrics(fitted_classifiers).select("classifier", *metrics),
            "classifier",
        )

    def grid_search(self) -> DataFrame:
        """Return the per-fold ROC AUC for every hyperparameter combination of the tuned models."""
        with self._training_set() as train:
            search_results = map_concurrently(
                self._spark,
                lambda model_type: classifiers.search(model_type, train),
                TUNED_MODELS,
            )
        rows = [
            (
                model_type,
                trial_number,
                *map(trial.setting.get, ("maxIter", "regParam", "maxDepth")),
            )
            + (
                trial.fold_scores,
                trial.mean,
                trial is select_best_trial(trials, greatest=True),
            )
            for model_type, trials in zip(TUNED_MODELS, search_results)
            for trial_number, trial in enumerate(trials, start=1)
        ]
        schema = (
            "classifier string, setting int, max_iter int, reg_param double, max_depth int, "
            "fold_auc array<double>, mean_auc double, chosen boolean"
        )
        return create_local_df(self._spark, rows, schema)

    def feature_weights(self) -> DataFrame:
        """Return each tuned model's ranked coefficients or importances, by feature name."""
        return self._weights(self._fitted(TUNED_MODELS))

    @cached_property
    def _sample(self) -> DataFrame:
        features_df = self._featurizer.with_features(
            self._postings.filter("split <> 'dropped'")
        )
        fold_draw = uniform(["job_id"], cleaning.SEED, "fold").alias("draw")
        sample = materialize(
            features_df.select("label", "split", "features", fold_draw)
        )
        self._output.report("class_counts", cleaning.class_counts(sample))
        return sample

    def _training_set(self) -> AbstractContextManager[TrainingSet]:
        return classifiers.prepare_training_set(
            self._sample.filter("split = 'train'"), len(FEATURE_NAMES)
        )

    def _fitted(self, model_types: Sequence[str]) -> list[Classifier]:
        with self._training_set() as train:
            fitted_classifiers = map_concurrently(
                self._spark,
                lambda model_type: classifiers.fit(model_type, train),
                model_types,
            )
        self._output.report(
            "classifiers", [clf.describe() for clf in fitted_classifiers]
        )
        return fitted_classifiers

    def _test_metrics(self, fitted_classifiers: Sequence[Classifier]) -> DataFrame:
        test_df = self._sample.filter("split = 'test'")
        scored_df = union_all(
            classifiers.with_scores(clf.model, test_df).withColumn(
                "classifier", lit(clf.kind)
            )
            for clf in fitted_classifiers
        )
        # Placeholder rows give each classifier a row of zeros when the test set is empty.
        placeholder_df = create_local_df(
            self._spark,
            [(clf.kind,) for clf in fitted_classifiers],
            "classifier string",
        )
        return compute_classification_metrics(
            scored_df.unionByName(placeholder_df, allowMissingColumns=True),
            by=["classifier"],
        )

    def _weights(self, fitted_classifiers: Sequence[Classifier]) -> DataFrame:
        rows = [
            (clf.kind, *entry)
            for clf in fitted_classifiers
            for entry in rank_features(FEATURE_NAMES, clf.weights())
        ]
        return create_local_df(
            self._spark,
            rows,
            "classifier string, feature string, weight double, weight_rank int",
        )
