"""Online variational latent Dirichlet allocation (Hoffman, Blei and Bach, 2010) for many short documents.

Spark's LDA spends nearly all its time inferring topic proportions one document at a time. Here each task vectorizes
inference over a batch of documents, and Spark sums the expected counts by term. The updates, convergence criterion and
random topic initialization match Spark's, but every iteration processes each document exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema

from orecart.runtime import materialize, new_scratch_path, pickle_module_by_value

pickle_module_by_value(__name__)

# A model is saved as a single row, which must fit within Spark's maximum message size.
MAX_MODEL_BYTES = 100 << 20

_TOLERANCE = 1e-3
_ROUNDING_TOLERANCE = 1e-5
_MIN_LOG_RATIO = -40
_EPSILON = 1e-100
_VALUES_PER_BATCH = 1 << 20
_PADDING_TERM_ID = -1


def fit_in_batches(learner: LDA, documents: DataFrame, tasks: int) -> LocalLDAModel:
    """Fit an LDA model on the sparse ``features`` of all documents, using the parameters of ``learner``."""
    initial_model = learner.fit(documents, {learner.maxIter: 0})
    vectors = documents.select(unwrap_udt("features").alias("vector")).select(
        "vector.indices", "vector.values"
    )
    vectors = materialize(vectors.where(array_max("values") > 0).repartition(tasks))
    num_docs = vectors.count()
    if not num_docs:
        return initial_model
    topics = initial_model.topicsMatrix().toArray()
    alpha = initial_model.estimatedDocConcentration().toArray()
    eta = (
        learner.getTopicConcentration()
        if learner.isSet("topicConcentration")
        else 1 / learner.getK()
    )
    for iteration in range(1, learner.getMaxIter() + 1):
        step = (learner.getLearningOffset() + iteration) ** -learner.getLearningDecay()
        counts, log_theta_sums = _compute_sufficient_stats(vectors, topics, alpha)
        topics = (1 - step) * topics + step * (counts + eta)
        if learner.getOptimizeDocConcentration():
            alpha = _update_alpha(alpha, log_theta_sums / num_docs, step)
    return _copy_model_with_parameters(
        documents.sparkSession, initial_model, topics, alpha
    )


def _compute_sufficient_stats(
    vectors: DataFrame, topics: np.ndarray, alpha: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic counts and expected log topic proportions, both summed over all documents."""
    num_topics = len(alpha)
    beta_broadcast = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(np.exp(_dirichlet_expectation(topics)).T)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # An unpickled array has its own dtype instance, which sends ``np.add.at`` down a much slower code path.
        exp_elog_beta = beta_broadcast.value.view(np.float64)
        counts, log_theta_sums = np.zeros(exp_elog_beta.shape), np.zeros(num_topics)
        for terms, weights in (
            group for batch in batches for group in _batch_by_length(batch, num_topics)
        ):
            beta = exp_elog_beta.take(terms, axis=1)
            log_theta = _dirichlet_expectation(_infer_gamma(beta, weights, alpha))
            log_theta_sums += log_theta.sum(axis=1)
            beta *= np.exp(log_theta)[:, None]
            for topic_counts, increments in zip(
                counts, beta * (weights / (beta.sum(axis=0) + _EPSILON))
            ):
                np.add.at(topic_counts, terms.ravel(), increments.ravel())
        seen_terms = np.flatnonzero(counts.any(axis=0))
        sums = [
            np.append(topic_counts[seen_terms], log_sum)
            for topic_counts, log_sum in zip(counts, log_theta_sums)
        ]
        yield pa.record_batch(
            [np.append(seen_terms, _PADDING_TERM_ID), *sums],
            names=["term", *topic_cols],
        )

    topic_cols = [f"topic_{i}" for i in range(num_topics)]
    partial_sums = vectors.mapInArrow(
        aggregate_partition,
        ", ".join(["term bigint", *(f"{name} double" for name in topic_cols)]),
    )
    term_ids, *topic_sums = (
        partial_sums.groupBy("term").sum(*topic_cols).toArrow().columns
    )
    beta_broadcast.destroy()
    totals = np.zeros((len(topics) + 1, num_topics))
    totals[term_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in topic_sums]
    )
    return totals[:_PADDING_TERM_ID], totals[_PADDING_TERM_ID]


def _batch_by_length(
    batch: pa.RecordBatch, num_topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket documents by length and yield term and weight matrices, one document per column, with zero-weight padding."""
    lengths = batch["indices"].value_lengths().to_numpy()
    terms, weights = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    offsets = np.cumsum(lengths) - lengths
    buckets = np.ceil(np.log2(lengths))
    for doc_indices in (
        np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
    ):
        positions = np.arange(lengths[doc_indices].max())[:, None]
        chunk_size = max(1, _VALUES_PER_BATCH // (len(positions) * num_topics))
        for chunk in np.split(
            doc_indices, range(chunk_size, len(doc_indices), chunk_size)
        ):
            flat_indices = offsets[chunk] + np.minimum(positions, lengths[chunk] - 1)
            yield terms[flat_indices], weights[flat_indices] * (
                positions < lengths[chunk]
            )


def _infer_gamma(
    beta: np.ndarray, weights: np.ndarray, alpha: np.ndarray
) -> np.ndarray:
    """Infer the Dirichlet parameters of each document's topic proportions. ``beta`` is (topics, positions, documents).

    Only the ratios between topics matter, so both factors are rescaled to fit the float32 range.
    """
    beta = np.maximum(beta / (beta.max(axis=0) + _EPSILON), np.exp(_MIN_LOG_RATIO))
    beta, weights, alpha = (
        values.astype(np.float32) for values in (beta, weights, alpha)
    )
    final_gamma = np.ones((len(alpha), weights.shape[1]))
    gamma, doc_indices, active = (
        final_gamma.astype(np.float32),
        np.arange(weights.shape[1]),
        np.ones(weights.shape[1], bool),
    )
    tolerance = np.maximum(
        _TOLERANCE * len(alpha), _ROUNDING_TOLERANCE * weights.sum(axis=0)
    )
    while len(doc_indices):
        log_theta, prev_gamma = _digamma(gamma), gamma
        theta = np.exp(np.maximum(log_theta - log_theta.max(axis=0), _MIN_LOG_RATIO))
        gamma = alpha[:, None] + theta * np.einsum(
            "tpd,pd->td", beta, weights / np.einsum("tpd,td->pd", beta, theta)
        )
        converged = active & ~(
            np.abs(gamma - prev_gamma).sum(axis=0) > tolerance[doc_indices]
        )
        final_gamma[:, doc_indices[converged]] = gamma[:, converged]
        active ^= converged
        if 3 * np.count_nonzero(active) <= 2 * len(active):
            state = beta, weights, gamma, doc_indices, active
            beta, weights, gamma, doc_indices, active = [
                values.compress(active, axis=-1) for values in state
            ]
    return final_gamma


def _update_alpha(
    alpha: np.ndarray, mean_log_theta: np.ndarray, step: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior, skipping it unless all values stay positive."""
    gradient = mean_log_theta - _dirichlet_expectation(alpha)
    curvature = _trigamma(alpha)
    shift = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(alpha.sum())
    )
    new_alpha = alpha + step * (gradient - shift) / curvature
    return new_alpha if (new_alpha > 0).all() else alpha


def _copy_model_with_parameters(
    spark: SparkSession, model: LocalLDAModel, topics: np.ndarray, alpha: np.ndarray
) -> LocalLDAModel:
    """Copy the model with new parameters by rewriting its saved files, as it has no public constructor."""
    source_path, staging_path, target_path = (new_scratch_path(spark) for _ in range(3))
    model.save(source_path)
    spark.read.text(f"{source_path}/metadata").write.text(f"{target_path}/metadata")
    model_df = spark.read.parquet(f"{source_path}/data")
    num_rows, num_cols = topics.shape
    matrix = {
        "type": 1,
        "numRows": num_rows,
        "numCols": num_cols,
        "values": topics.ravel("F"),
        "isTransposed": False,
    }
    updates = {"topicsMatrix": matrix, "docConcentration": {"type": 1, "values": alpha}}
    table = pa.Table.from_pylist(
        [model_df.drop(*updates).first().asDict() | updates],
        to_arrow_schema(model_df.schema),
    )
    # Arrow represents matrices and vectors as plain structs. Reading them with the saved schema restores the UDTs.
    spark.createDataFrame(table).write.parquet(staging_path)
    spark.read.schema(model_df.schema).parquet(staging_path).write.parquet(
        f"{target_path}/data"
    )
    return LocalLDAModel.load(target_path)


def _dirichlet_expectation(concentration: np.ndarray) -> np.ndarray:
    """Return E[log X] under the Dirichlet distribution defined by each column."""
    return _digamma(concentration) - _digamma(concentration.sum(axis=0))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma as the asymptotic series at ``x + 6`` minus six recurrence terms, combined in pairs."""
    product, inv = x * (x + 5), 1 / (x + 6)
    inv_sq = inv * inv
    series = (
        -np.log(inv)
        - 0.5 * inv
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252)))
    )
    return series - (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    inv = 1 / (x + 6)
    return (
        sum((x + i) ** -2.0 for i in range(6))
        + inv
        + inv**2 / 2
        + inv**3 / 6
        - inv**5 / 30
        + inv**7 / 42
    )
