"""Topic modelling with latent Dirichlet allocation (LDA) over TF-IDF vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from orecart.functions.arrays import argmax, total
from orecart.learning import dirichlet
from orecart.learning.tuning import choose_task_count
from orecart.operators.joins import union_all
from orecart.plans.tweets.coherence import with_coherence
from orecart.plans.tweets.terms import TermVectors
from orecart.runtime import (
    get_parallelism,
    map_concurrently,
    materialize,
    require_model_fits,
)
from orecart.sources.output import Output
from orecart.sources.tables import create_local_df

NUM_TOPICS = 10
NUM_TOPICS_GRID = (5, 10, 20)
MAX_ITERATIONS = 10
NUM_TOP_TERMS = 10
SEED = 0
SUM_TOLERANCE = 1e-6

MIN_WORDS_PER_TASK = 20_000

# Below this word count, the overhead of the extra Spark jobs offsets the speedup from batched fitting.
MIN_WORDS_FOR_BATCHES = 250_000


class TopicModel:
    """An LDA model fitted to term vectors. An empty corpus produces no topics."""

    def __init__(self, vectors: TermVectors, num_topics: int = NUM_TOPICS):
        self._vectors = vectors
        self._topics = num_topics
        self._spark = vectors.terms.sparkSession
        self._model = None
        if vectors.size:
            model_bytes = 8 * num_topics * vectors.width
            require_model_fits(
                self._spark, f"A topic model of {vectors.width} terms", model_bytes
            )
            # Spark's defaults suit hundreds of iterations. With only ten, use the full corpus and a high learning rate.
            lda = LDA(
                k=num_topics,
                maxIter=MAX_ITERATIONS,
                subsamplingRate=1.0,
                learningOffset=1.0,
                seed=SEED,
            )
            num_tasks = choose_task_count(
                get_parallelism(self._spark),
                vectors.occurrences,
                least=MIN_WORDS_PER_TASK,
            )
            if (
                vectors.occurrences >= MIN_WORDS_FOR_BATCHES
                and model_bytes <= dirichlet.MAX_MODEL_BYTES
            ):
                self._model = dirichlet.fit_in_batches(
                    lda, vectors.documents, num_tasks
                )
            else:
                self._model = lda.fit(vectors.documents.coalesce(num_tasks))

    def term_weights(self) -> DataFrame:
        """Return one row per ``topic`` and ``term``, with ``term_count`` and P(term | topic) as ``weight``."""
        if self._model is None:
            return create_local_df(
                self._spark,
                [],
                "topic int, term string, term_count bigint, weight double",
            )
        matrix = self._model.topicsMatrix().toArray()
        row_offsets = np.arange(len(matrix) + 1, dtype=np.int32)
        weights = pa.ListArray.from_arrays(
            row_offsets * self._topics, (matrix / matrix.sum(axis=0)).ravel()
        )
        weights_df = self._spark.createDataFrame(
            pa.table({"term_index": row_offsets[:-1], "weights": weights})
        )
        exploded_weights = posexplode("weights").alias("topic", "weight")
        joined_df = self._vectors.terms.join(weights_df, "term_index").select(
            "*", exploded_weights
        )
        return joined_df.select("topic", "term", "term_count", "weight")

    def top_terms(self) -> DataFrame:
        if self._model is None:
            return create_local_df(
                self._spark, [], "topic int, term_rank int, term string, weight double"
            )
        exploded_indices = posexplode("termIndices").alias("place", "term_index")
        top_terms_df = self._model.describeTopics(NUM_TOP_TERMS).select(
            "*", exploded_indices
        )
        joined_df = self._vectors.terms.join(broadcast(top_terms_df), "term_index")
        return joined_df.selectExpr(
            "topic", "place + 1 AS term_rank", "term", "termWeights[place] AS weight"
        )

    def top_term_lists(self) -> DataFrame:
        sorted_terms = expr(
            "sort_array(collect_list(struct(term_rank, term))).term AS top_terms"
        )
        return self.top_terms().groupBy("topic").agg(sorted_terms)

    def save(self, output: Output) -> None:
        """Save the model, if one was fitted, and the vocabulary that maps feature indices to terms."""
        if self._model is not None:
            output.model("topic_model", self._model)
        output.table("topic_vocabulary", self._vectors.terms)

    def mixtures(self) -> DataFrame:
        """Return the documents with their topic distribution (``mixture``) and, if ``usable``, their ``top_topic``.

        A distribution is usable if it sums to 1, which excludes documents whose term weights are all zero.
        """
        documents = self._vectors.documents
        if self._model is None:
            mixtures_df = documents.withColumn(
                "mixture", array_repeat(lit(0.0), self._topics)
            )
        else:
            mixtures_df = self._model.transform(documents).withColumn(
                "mixture", vector_to_array(col("topicDistribution"))
            )
        is_usable = F.abs(total("mixture") - 1) <= SUM_TOLERANCE
        flagged_df = mixtures_df.withColumns(
            {"usable": is_usable, "top_topic": when(is_usable, argmax("mixture"))}
        )
        return flagged_df.drop("features", "topicDistribution")

    def sentiment_by_topic(self) -> DataFrame:
        """Return each topic's top terms, document count, and count and share of positive (``sentiment`` 1) documents."""
        counts = (
            self.mixtures()
            .groupBy(zeroifnull("top_topic").alias("topic"))
            .agg(
                expr("count(*) AS n_tweets"),
                expr("count_if(sentiment = 1) AS n_positive"),
            )
        )
        topics = self.top_term_lists().join(counts, "topic", "left").fillna(0)
        return topics.selectExpr(
            "*", "try_divide(n_positive, n_tweets) AS positive_share"
        )


def select_model_by_coherence(
    vectors: TermVectors, output: Output, choices: Sequence[int] = NUM_TOPICS_GRID
) -> DataFrame:
    """Fit a model per topic count and return each topic's coherence. The best model is flagged ``chosen`` and saved."""
    models = dict(
        zip(
            choices,
            map_concurrently(
                output.spark,
                lambda num_topics: TopicModel(vectors, num_topics),
                choices,
            ),
        )
    )
    topics = union_all(
        model.top_term_lists().select(lit(n).alias("n_topics"), "*")
        for n, model in models.items()
    )
    mean_coherence = avg("coherence").over(Window.partitionBy("n_topics"))
    scored_df = materialize(
        with_coherence(topics, vectors.documents).withColumn(
            "mean_coherence", mean_coherence
        )
    )
    best_row = scored_df.orderBy(
        F.round("mean_coherence", 12).desc_nulls_last(), "n_topics"
    ).first()
    best_num_topics = best_row.n_topics if best_row else min(choices)
    models[best_num_topics].save(output)
    return scored_df.withColumn("chosen", col("n_topics") == best_num_topics)
