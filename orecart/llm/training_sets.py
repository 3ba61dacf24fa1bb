"""Training data selection for the toxicity and quality classifiers, based on a labels table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from orecart.operators.joins import join_lookup

# Minimum sample size per language. Without it, a single low-quality label could filter out an entire language.
MIN_LABELS = 20


def held_out() -> Column:
    """Flag the 20% of documents held out from toxicity training. A null id has no label, so it is never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False)).alias(
        "held_out"
    )


def toxicity_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for labelled documents outside the holdout set. Conflicting labels resolve to 1."""
    train_labels = (
        labels.filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return join_lookup(
        documents.select("doc_id", "text"), train_labels, "doc_id"
    ).select("text", "toxic")


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have a high-quality label and no low-quality label."""
    return join_lookup(
        documents,
        _min_quality_per_document(labels).filter("quality = 1").select("doc_id"),
        "doc_id",
        "left_semi",
    )


def trusted_fraction_by_language(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``keep_share``, the trusted fraction of labelled documents, per ``lang`` with at least ``MIN_LABELS``."""
    labelled_df = join_lookup(
        documents.select("doc_id", "lang"), _min_quality_per_document(labels), "doc_id"
    )
    counts = labelled_df.groupBy("lang").agg(
        expr("count_if(quality = 1) AS good"), expr("count(quality) AS labelled")
    )
    return counts.filter(col("labelled") >= MIN_LABELS).selectExpr(
        "lang", "good / labelled AS keep_share"
    )


def _min_quality_per_document(labels: DataFrame) -> DataFrame:
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
