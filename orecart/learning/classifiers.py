"""Binary classifiers, tuned by cross-validated ROC AUC."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit

from orecart.learning.forests import score_by_depth
from orecart.learning.tuning import (
    TrainingSet,
    Trial,
    select_best_trial,
    cross_validate,
    build_param_grid,
    choose_task_count,
    training_set,
)
from orecart.runtime import get_parallelism

FOLDS = 10
SEED = 1234
PERCEPTRON_BLOCK_SIZE = 128

PARAM_GRIDS = {
    "logistic": build_param_grid(maxIter=[10, 15, 20]),
    "svm": build_param_grid(maxIter=[10, 15], regParam=[0.1, 0.01]),
    "forest": build_param_grid(maxDepth=[2, 5, 10]),
    "perceptron": build_param_grid(maxIter=[100]),
}


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier and its selected hyperparameters."""

    kind: str
    model: Model
    setting: dict

    def weights(self) -> list[float]:
        """Return a linear model's coefficients or a random forest's impurity-based feature importances."""
        weights = (
            self.model.featureImportances
            if self.kind == "forest"
            else self.model.coefficients
        )
        return weights.toArray().tolist()

    def describe(self) -> dict:
        summary = {"classifier": self.kind, **self.setting}
        if self.kind == "perceptron":
            return summary | {"n_weights": self.model.stages[-1].weights.size}
        return (
            summary
            if self.kind == "forest"
            else summary | {"intercept": self.model.intercept}
        )


def prepare_training_set(
    df: DataFrame, num_features: int, values_per_row: int | None = None
) -> AbstractContextManager[TrainingSet]:
    """Build a training set from a DataFrame with ``features``, a 0/1 ``label`` and a uniform random ``draw``."""
    return training_set(
        df, num_features, FOLDS, two_classes=True, values_per_row=values_per_row
    )


def search(model_type: str, train: TrainingSet) -> list[Trial]:
    """Run a grid search and return the exact ROC AUC of each parameter combination on each fold.

    All forest depths share one fit. A logistic model is reused for any lower ``maxIter`` within which it converged.
    """

    def evaluate_fold(
        param_maps: Sequence[dict], train_df: DataFrame, validation_df: DataFrame
    ) -> list[float]:
        compute_auc = BinaryClassificationEvaluator(numBins=0).evaluate
        if model_type == "forest":
            depths = [params["maxDepth"] for params in param_maps]
            forest = _build_estimator(
                model_type, train.width, param_maps[0] | {"maxDepth": max(depths)}
            ).fit(train_df)
            return [*map(compute_auc, score_by_depth(forest, validation_df, depths))]
        auc_by_max_iter, iterations = {}, math.inf
        for max_iter in sorted(
            (params["maxIter"] for params in param_maps), reverse=True
        ):
            if max_iter < iterations:
                model = _build_estimator(
                    model_type, train.width, param_maps[0] | {"maxIter": max_iter}
                ).fit(train_df)
                iterations = (
                    model.summary.totalIterations
                    if model_type == "logistic"
                    else max_iter
                )
                auc = compute_auc(model.transform(validation_df))
            auc_by_max_iter[max_iter] = auc
        return [auc_by_max_iter[params["maxIter"]] for params in param_maps]

    groups_by_reg_param = {}
    for params in PARAM_GRIDS[model_type]:
        groups_by_reg_param.setdefault(params.get("regParam"), []).append(params)
    trials = cross_validate(
        train.compact_rows,
        train.usable,
        list(groups_by_reg_param.values()),
        evaluate_fold,
    )
    return sorted(
        trials, key=lambda trial: PARAM_GRIDS[model_type].index(trial.setting)
    )


def fit(model_type: str, train: TrainingSet) -> Classifier:
    """Select the best hyperparameters, if the grid has several candidates, and fit on the full training set."""
    params = (
        select_best_trial(search(model_type, train), greatest=True).setting
        if len(PARAM_GRIDS[model_type]) > 1
        else PARAM_GRIDS[model_type][0]
    )
    train_df = _add_dummy_class_examples(train) if train.lacks_class else train.rows
    if model_type == "perceptron":
        # A neural network costs hundreds of times more per row than a linear model, so more tasks pay off.
        num_tasks = choose_task_count(
            get_parallelism(train_df.sparkSession),
            train.size,
            least=PERCEPTRON_BLOCK_SIZE,
        )
        train_df = (
            train_df.repartition(num_tasks)
            if num_tasks > train_df.rdd.getNumPartitions()
            else train_df
        )
    return Classifier(
        model_type,
        _build_estimator(model_type, train.width, params).fit(train_df),
        params,
    )


def with_scores(model: Model, df: DataFrame) -> DataFrame:
    """Add ``score`` (the probability of class 1, or the margin for an SVM) and a 0/1 ``prediction``."""
    score_col, threshold = (
        ("rawPrediction", 0.0)
        if isinstance(model, LinearSVCModel)
        else ("probability", 0.5)
    )
    scored_df = model.transform(df).select(
        *df.columns, vector_to_array(col(score_col))[1].alias("score")
    )
    return scored_df.withColumn("prediction", (col("score") > threshold).cast("int"))


def _build_estimator(model_type: str, num_features: int, params: dict) -> Estimator:
    if model_type == "forest":
        return RandomForestClassifier(numTrees=20, seed=SEED, **params)
    if model_type == "perceptron":
        # The linear estimators standardise internally. A neural network barely learns from small unscaled features.
        scaler = StandardScaler(
            inputCol="features", outputCol="standardised", withMean=True
        )
        mlp = MultilayerPerceptronClassifier(
            featuresCol="standardised", blockSize=PERCEPTRON_BLOCK_SIZE, seed=SEED
        )
        return Pipeline(
            stages=[
                scaler,
                mlp.setParams(
                    layers=[num_features, num_features + 1, num_features, 2], **params
                ),
            ]
        )
    return {"logistic": LogisticRegression, "svm": LinearSVC}[model_type](**params)


def _add_dummy_class_examples(train: TrainingSet) -> DataFrame:
    """Append one zero-vector example per class. On single-class data, the estimators fail or invert the class."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), train.width))
    dummy_df = train.rows.sparkSession.range(0, 2, numPartitions=1).select(
        zero_vector, "id"
    )
    return train.rows.select("features", "label").union(dummy_df)
