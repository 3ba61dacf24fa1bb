"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Documents are split only if they exceed the sequence capacity. Packing is planned on a histogram of chunk lengths, whose
size is bounded by the capacity. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orecart.llm import arrays
from orecart.llm import documents as docs
from orecart.llm.staging import stage_to_parquet
from orecart.llm.tokenizing import encoder_factory
from orecart.operators.joins import broadcast_if_small
from orecart.runtime import repartition_small_scan
from orecart.sources.tables import create_local_df

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

# Chunks of equal length are ranked in hash buckets to avoid task skew when one length is very common.
MIN_BUCKETS = 64
CHUNKS_PER_BUCKET = 100_000

_TEXT_BYTES_AT_ONCE = 4 << 20


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).

    The full text is tokenized and ``eos_id`` is appended, so a null or empty text yields only that token. Duplicate
    rows each get their own chunks, and null ids are preserved. Other columns are ignored, and empty input produces
    empty output.

    The tokenizer defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``. It is read on the driver and sent with the tasks.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    create_encoder = encoder_factory(tokenizer_json)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.split_batches_by_size(batches, "text", _TEXT_BYTES_AT_ONCE):
            encoder = encoder or create_encoder()
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = arrays.concat_ranges(0, chunk_counts) * capacity
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            token_bytes = arrays.to_binary_array(
                np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                arrays.lengths_to_offsets(lengths),
            )
            columns = [
                batch["doc_id"].take(row_indices),
                starts,
                lengths,
                token_counts[row_indices],
                token_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts = repartition_small_scan(documents.select(docs.doc_id(), docs.text()))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to chunks with ``doc_id``, ``start`` and ``length``.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. The result is
    deterministic, except that chunks with the same ``doc_id``, ``start`` and ``length`` may swap slots.
    """
    payload = struct(
        *[chunks[f"`{name}`"] for name in chunks.drop("sequence_id", "offset").columns]
    )
    staged = stage_to_parquet(
        chunks.select("doc_id", "start", "length", payload.alias("piece"))
    )
    # Group all invalid lengths under null to bound the number of rows collected to the driver.
    histogram = dict(
        staged.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    num_buckets = max(
        MIN_BUCKETS, max(histogram.values(), default=0) // CHUNKS_PER_BUCKET
    )
    staged = staged.withColumn(
        "lot", pmod(xxhash64("doc_id", "start"), lit(num_buckets))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        staged.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lot").orderBy("doc_id", "start")
        )
        - 1
    )
    ranked = staged.join(bucket_offsets, ["length", "lot"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )

    schema = "size bigint, first_rank bigint, stop_rank bigint, each bigint, first_sequence bigint, first_offset bigint"
    slots = broadcast_if_small(
        create_local_df(
            chunks.sparkSession, _allocate_slots(histogram, capacity), schema
        )
    )
    return ranked.join(
        slots, expr("length = size AND rank >= first_rank AND rank < stop_rank")
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * size AS offset",
    )


def build_packing_manifest(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the chunk assignments of ``pack_sequences``, with an ``ids_crc32`` checksum instead of the token ids."""
    chunks = tokenize_and_chunk(documents, tokenizer_file, capacity)
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(checksummed, capacity)


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence with ``sequence_id``, ``pieces`` (its chunks in order), the unpadded ``length`` and
    ``ids``. ``ids`` is padded to ``capacity`` unless the length is a power of two. See ``tokenize_and_chunk`` for how
    null, empty and duplicate inputs are handled.
    """
    assigned = assign_chunks_to_sequences(
        tokenize_and_chunk(documents, tokenizer_file, capacity, eos_id), capacity
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = (
        assigned.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
            aggregate(
                "parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
            ).alias("ids"),
        )
    )

    @arrow_udf("array<int>")
    def pad_tokens(token_bytes: pa.Array) -> pa.Array:
        data, offsets = arrays.to_bytes_and_offsets(token_bytes)
        lengths = np.diff(offsets) // 4
        padded_offsets = arrays.lengths_to_offsets(
            np.where(lengths & (lengths - 1), capacity, lengths)
        )
        ids = np.full(padded_offsets[-1], pad_id, np.int32)
        for start, tokens in zip(
            padded_offsets, np.split(data.view("<u4"), offsets[1:-1] // 4)
        ):
            ids[start : start + len(tokens)] = tokens
        return arrays.to_list_array(ids, padded_offsets)

    return sequences.select(
        "sequence_id",
        "pieces",
        expr("length(ids) DIV 4 AS length"),
        pad_tokens("ids").alias("ids"),
    )


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, sequence count) pairs that together cover every chunk in ``histogram``.

    A pattern is a multiset of lengths: the longest remaining chunk plus the chunks that minimize the slack.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of ``available`` lengths with the largest sum up to ``capacity``, preferring earlier lengths.

    Bit ``s`` of the ``reachable`` bitset is set if sum ``s`` is achievable. Each length is added in bundles of
    1, 2, 4, ... chunks (binary splitting), which can form any count. Backtracking recovers the selected bundles.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        bundle_size = 1
        while count:
            bundle_size = min(bundle_size, count)
            steps.append((length, bundle_size, reachable))
            reachable |= (reachable << length * bundle_size) & capacity_mask
            count = count - bundle_size
            bundle_size = 2 * bundle_size
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, bundle_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += bundle_size
            total -= length * bundle_size
    return selected


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield each pattern's chunk lengths with their rank range, count per sequence, first sequence id and offset."""
    allocated, sequence_id = Counter(), 0
    for pattern, repeats in generate_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, allocated[length], allocated[
                length
            ] + count * repeats, count, sequence_id, offset
            allocated[length] += count * repeats
            offset += count * length
        sequence_id += repeats
