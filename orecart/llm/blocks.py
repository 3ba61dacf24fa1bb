"""Sharded joins for keys too numerous to store one per row, such as every shingle or n-gram of a corpus.

Documents are partitioned into blocks of a few megabytes. A block looks up each distinct key once, so even a hot key
that occurs in every document costs one entry per block. Keys are distributed evenly across shards, and a block's
entries for one shard are shuffled as a single row of packed arrays. Replies preserve request order and omit the keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orecart.llm import arrays

BLOCK_BYTES = 6 << 20


def message_schema(*columns: str) -> str:
    return ", ".join(
        [
            "block bigint, shard bigint, entries bigint",
            *(f"{name} binary" for name in columns),
        ]
    )


def build_shard_messages(
    block: int, keys: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.Table:
    """Build one message per shard. ``keys`` must be hashed and sorted, and each column must have one value per key."""
    shard_ids, counts = np.unique(
        (keys >> 32) * np.uint64(num_shards) >> 32, return_counts=True
    )
    header = pa.table(
        {
            "block": np.full(len(shard_ids), block),
            "shard": shard_ids.astype(np.int64),
            "entries": counts,
        }
    )
    return build_replies(header, **columns)


def build_replies(messages: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Build replies with the same headers as ``messages``. Each column must have one value per message entry."""
    header = {name: messages[name] for name in ("block", "shard", "entries")}
    offsets = arrays.lengths_to_offsets(messages["entries"].to_numpy())
    return pa.table(
        header
        | {
            name: arrays.to_binary_array(values, offsets)
            for name, values in columns.items()
        }
    )


def unpack_column(messages: pa.Table, column: str, kind: type) -> np.ndarray:
    return arrays.to_bytes_and_offsets(messages[column])[0].view(kind)


def map_blocks_with_replies(
    blocks_df: DataFrame, replies_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(block, replies)`` to each block. The unpacked replies align with the block's sorted request keys."""
    cogrouped = blocks_df.groupBy("block").cogroup(replies_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, messages: func(block, messages.sort_by("shard")), schema
    )
