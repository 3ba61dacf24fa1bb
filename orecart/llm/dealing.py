"""Partition documents into blocks for a sharded join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orecart.llm import blocks
from orecart.operators.joins import broadcast_if_small
from orecart.runtime import get_parallelism, choose_num_partitions

_ROW_BYTES = 100


class BlockedCorpus:
    """Rows with a ``key`` and a ``text``, hash-partitioned by key into blocks. The shard count equals the block count.

    Block assignment is deterministic across evaluations of ``rows``. Duplicates of a row that together exceed the
    block size are salted across several blocks.
    """

    def __init__(self, df: DataFrame):
        tagged_df = df.select(struct(*df.drop("text").columns).alias("tag"), "text")
        group_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("load")
        stats_df = tagged_df.groupBy("tag").agg(
            count("*").alias("repeats"), group_bytes
        )
        is_skewed = (col("repeats") > 1) & (col("load") > blocks.BLOCK_BYTES)
        self.row_count, total_bytes, num_skewed = stats_df.select(
            F.sum("repeats"), F.sum("load"), count_if(is_skewed)
        ).first()
        self.count = max(
            math.ceil((total_bytes or 0) / blocks.BLOCK_BYTES),
            2 * get_parallelism(df.sparkSession),
        )
        salted_df = tagged_df.withColumn("part", lit(0))
        if num_skewed:
            skewed_df = broadcast_if_small(stats_df.filter(is_skewed))
            salted_df = salted_df.join(skewed_df, "tag", "left_anti").unionByName(
                _split_skewed_duplicates(tagged_df, skewed_df, self.count)
            )
        base_block = pmod(xxhash64("tag.key"), lit(self.count))
        self.rows = salted_df.select(
            "tag.*", "text", ((base_block + col("part")) % self.count).alias("block")
        )


def _split_skewed_duplicates(
    tagged_df: DataFrame, skewed_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Salt the duplicate groups in ``skewed_df`` with a ``part`` number, so that each part is about one block.

    Identical rows have no column to derive a salt from, so they are deduplicated and then replicated within each part.
    """
    deduped_df = (
        tagged_df.join(skewed_df, "tag", "left_semi")
        .dropDuplicates(["tag"])
        .join(skewed_df, "tag")
    )
    parts_df = deduped_df.withColumn(
        "parts", least("repeats", ceil(col("load") / blocks.BLOCK_BYTES))
    )
    parts_df = parts_df.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    parts_df = parts_df.repartition(
        choose_num_partitions(tagged_df.sparkSession, num_blocks), "tag", "part"
    )
    replicated_df = parts_df.withColumn(
        "repeat", explode(sequence("part", col("repeats") - 1, "parts"))
    )
    return replicated_df.select("tag", "text", "part")
