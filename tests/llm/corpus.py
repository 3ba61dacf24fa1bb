"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orecart.sources.tables import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row block shard node mark size count copies copy repeat kept score evidence start length offset origin "
    "rank target first ids segment a.b"
).split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_text(num_words: int, seed: int) -> str:
    return " ".join(
        word + "." * (i % 9 == 8) for i, word in enumerate(words(num_words, seed))
    )


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, make_text(60, 5)),
    (5, make_text(60, 5)),
    (6, make_text(60, 6)),
    (6, make_text(70, 7)),
    (None, make_text(60, 5)),
    (None, make_text(50, 8)),
    (-9, "日本語のテキスト🙂 \x00 " * 30),
    (2**62, make_text(30_000, 9)),
    (10, "x" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string" + extra_schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])
