"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output and the input table directory. All stages but the
last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from orecart.llm import (
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    toxicity,
    training_sets,
)
from orecart.llm.staging import stage_to_parquet
from orecart.llm.tables import load


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled input documents and drop the documents it flags."""
    examples = training_sets.toxicity_examples(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(examples))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match source weights 1, 2, 3, 1, 2, 3, ... Repeated rows keep their id."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including repeated rows, into padded sequences with segment metadata."""
    return packing.pack_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory.

    See each stage's operator for how it handles nulls, empty and long texts, duplicate rows and extra columns.
    Empty input produces no sequences.
    """
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
