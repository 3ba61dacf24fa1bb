"""Skip-gram word embeddings and the document vectors derived from them."""

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from orecart.learning.tuning import choose_task_count
from orecart.operators.lookup import Lookup
from orecart.runtime import get_parallelism, require_model_fits
from orecart.sources import files

DIMENSIONS = 100
MIN_COUNT = 5
SEED = 0

MIN_WORDS_PER_TASK = 50_000

# Training keeps two single-precision vectors per word.
_BYTES_PER_WORD = 2 * 4 * DIMENSIONS


class Embedding:
    """One vector per vocabulary word. If the vocabulary is empty, there is no model and all vectors are zero."""

    def __init__(self, model: Word2VecModel | None):
        self._model = model

    @classmethod
    def fit(cls, df: DataFrame, words_col: str) -> "Embedding":
        """Fit on a materialized column of word arrays, keeping words that occur at least ``MIN_COUNT`` times."""
        counts = df.select(explode(words_col).alias("word")).groupBy("word").count()
        vocab_size, num_tokens = (
            counts.filter(col("count") >= MIN_COUNT)
            .agg(count("*"), F.sum("count"))
            .first()
        )
        if not vocab_size:
            return cls(None)
        require_model_fits(
            df.sparkSession,
            f"An embedding of {vocab_size} words",
            vocab_size * _BYTES_PER_WORD,
        )
        word2vec = Word2Vec(
            inputCol="_words",
            outputCol="_mean",
            vectorSize=DIMENSIONS,
            minCount=MIN_COUNT,
            numPartitions=choose_task_count(
                get_parallelism(df.sparkSession), num_tokens, least=MIN_WORDS_PER_TASK
            ),
            seed=SEED,
        )
        return cls(word2vec.fit(df.select(col(words_col).alias("_words"))))

    def with_vector(self, df: DataFrame, words_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``: the sum of the in-vocabulary word embeddings divided by the total word count."""
        if self._model is None:
            return df.withColumn(output_col, array_repeat(lit(0.0), DIMENSIONS))
        # Sort to fix the summation order, so texts with the same words get identical vectors.
        averaged_df = self._model.transform(
            df.withColumn("_words", sort_array(words_col))
        )
        return averaged_df.withColumn(output_col, vector_to_array(col("_mean"))).drop(
            "_words", "_mean"
        )

    def with_known_count(
        self, df: DataFrame, words_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the number of in-vocabulary words, including duplicates."""
        if self._model is None:
            return df.withColumn(output_col, lit(0))
        vocabulary = Lookup.of_keys(self._model.getVectors().select("word"))
        return vocabulary.values(df, words_col, output_col).withColumn(
            output_col, size(output_col)
        )

    def save(self, path: str) -> None:
        if self._model is not None:
            self._model.save(f"{path}/vectors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Embedding":
        return cls(
            Word2VecModel.load(f"{path}/vectors")
            if files.exists(spark, f"{path}/vectors")
            else None
        )
