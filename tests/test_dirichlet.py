import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from orecart.learning import dirichlet

THEMES, TERMS_PER_THEME = 2, 12


@pytest.fixture(scope="module")
def documents(spark):
    """Return single-topic documents of varying length, plus two with all-zero term weights."""
    rng = random.Random(2)
    vocab_size = THEMES * TERMS_PER_THEME
    terms_by_doc = [
        rng.sample(range(n % THEMES, vocab_size, THEMES), rng.randint(1, 9))
        for n in range(3000)
    ]
    weights_by_doc = [
        {term: rng.uniform(1, 3) for term in terms} for terms in terms_by_doc
    ] + [{}, {4: 0.0}]
    return (
        spark.createDataFrame(
            [(Vectors.sparse(vocab_size, weights),) for weights in weights_by_doc],
            ["features"],
        )
        .coalesce(2)
        .cache()
    )


def test_batched_fit_matches_spark_lda(documents):
    lda = LDA(k=THEMES, maxIter=10, subsamplingRate=1.0, learningOffset=1.0, seed=0)
    models = dirichlet.fit_in_batches(lda, documents, 2), lda.fit(documents)
    batched, expected = (model.topicsMatrix().toArray() for model in models)
    np.testing.assert_allclose(
        batched / batched.sum(axis=0), expected / expected.sum(axis=0), atol=0.01
    )
    np.testing.assert_allclose(batched.sum(axis=0), expected.sum(axis=0), rtol=0.1)
    np.testing.assert_allclose(
        *(model.estimatedDocConcentration().toArray() for model in models), rtol=0.1
    )
    assert models[0].logPerplexity(documents) < 1.005 * models[1].logPerplexity(
        documents
    )


def test_iteration_counts_each_term_weight_exactly_once(documents):
    lda = LDA(k=THEMES, maxIter=1, learningOffset=1e-12, seed=0)
    topics = dirichlet.fit_in_batches(lda, documents, 3).topicsMatrix().toArray()
    np.testing.assert_allclose(
        topics.sum(axis=1),
        1 + sum(row.features.toArray() for row in documents.collect()),
    )
