"""Term statistics and TF-IDF weights. Each document is a row with a ``words`` array."""

from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, expr, inline, lit, unwrap_udt

from orecart.functions.arrays import element_counts
from orecart.operators.joins import join_lookup
from orecart.operators.ranking import with_row_index
from orecart.runtime import materialize, require_model_fits

# Approximate size of one term's string, index and IDF value in a model.
_BYTES_PER_TERM = 64


def compute_term_frequencies(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``, with its term frequency ``tf``. Requires no shuffle."""
    return documents.select(
        *documents.drop("words").columns,
        inline(element_counts("words")).alias("term", "tf"),
    )


def compute_term_statistics(documents: DataFrame) -> DataFrame:
    """Compute each term's total count, document frequency and IDF. Scans ``documents`` twice."""
    aggregations = F.sum("tf").alias("term_count"), count("*").alias("doc_count")
    term_counts = compute_term_frequencies(documents).groupBy("term").agg(*aggregations)
    return term_counts.selectExpr(
        "*", f"ln({documents.count() + 1} / (doc_count + 1)) AS idf"
    )


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return term statistics with a zero-based ``term_index`` assigned in descending order of frequency."""
    ranked_df = with_row_index(
        compute_term_statistics(documents), "term_index", [desc("term_count"), "term"]
    )
    return ranked_df.selectExpr(
        "term", "int(term_index)", "term_count", "doc_count", "idf"
    )


def weights(documents: DataFrame) -> DataFrame:
    """Return per-document term frequencies with their TF-IDF weights in ``tfidf``."""
    term_frequencies = compute_term_frequencies(documents)
    joined_df = join_lookup(
        term_frequencies,
        compute_term_statistics(documents).select("term", "idf"),
        "term",
    )
    return joined_df.selectExpr(*term_frequencies.columns, "tf * idf AS tfidf")


class TermVectors:
    """Holds ``documents`` with sparse TF-IDF ``features``, and ``terms``, which maps each term to a unique index."""

    def __init__(self, documents: DataFrame):
        documents = materialize(documents)
        occurrences = documents.selectExpr("explode(words) AS term")
        term_counts = materialize(
            occurrences.groupBy("term").agg(expr("count(*) AS term_count"))
        )
        num_terms, self.occurrences = term_counts.selectExpr(
            "count(*)", "coalesce(sum(term_count), 0)"
        ).first()
        self.size = documents.count()
        self.width = max(1, num_terms)
        if not num_terms:
            self.terms = term_counts.withColumn("term_index", lit(0))
            self.documents = documents.withColumn(
                "features", array_to_vector(lit([0.0]))
            )
            return
        require_model_fits(
            documents.sparkSession,
            f"A vocabulary of {num_terms} terms",
            num_terms * _BYTES_PER_TERM,
        )
        vectorizer = CountVectorizer(
            inputCol="words", outputCol="tf", vocabSize=num_terms
        ).fit(documents)
        one_hot_df = vectorizer.transform(
            term_counts.withColumn("words", array("term"))
        )
        self.terms = one_hot_df.select(
            "term", "term_count", unwrap_udt("tf")["indices"][0].alias("term_index")
        )
        vectorized_df = vectorizer.transform(documents)
        self.documents = (
            IDF(inputCol="tf", outputCol="features")
            .fit(vectorized_df)
            .transform(vectorized_df)
            .drop("tf")
        )
