"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. Its *anchor* (minimizer) is the short substring
with the smallest hash, so identical windows have identical anchors. Each repeated anchor is assigned a *shard key*
(the ``home`` column), which partitions the text segments around it. Identical windows therefore land in the same
shard, where a suffix array and its longest common prefix (LCP) array identify the first occurrence. Hashes are used
only for partitioning; matches are always determined by comparing bytes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from orecart.llm import arrays, blocks
from orecart.llm import documents as docs
from orecart.llm.dealing import BlockedCorpus
from orecart.llm.staging import stage_to_parquet
from orecart.llm.suffix_array import compute_permuted_lcp, suffix_array
from orecart.operators.joins import broadcast_if_small
from orecart.runtime import get_parallelism, choose_num_partitions

MIN_BYTES = 100
SHARD_BYTES = 1 << 20
REGION_BYTES = 4096

# An anchor with at most this many occurrences is sharded by a document region that contains it, which keeps a
# duplicated passage in one segment. More frequent anchors are sharded by their own hash.
MAX_COPIES_AT_A_REGION = 64

_NO_SHARD = 0
_HASHES_PER_BATCH = 1 << 15
_RUN_SCHEMA = f"key {docs.KEY_TYPE}, start bigint, stop bigint"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, home bigint, content binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``remaining`` bytes for each input row.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts earlier in the input, either
    in a document with a smaller id or in the same text. Texts are processed in full as UTF-8 bytes, so a span may
    split a multi-byte character. Nothing is removed from null, empty or short texts. Duplicate rows count as one
    document and get the same result. Different texts with the same id are ordered by hash, and null ids sort last.
    Other columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    texts_df = documents.select(docs.key(), docs.text())
    segments_df = stage_to_parquet(
        _find_candidate_segments(BlockedCorpus(texts_df), min_bytes)
    )
    # Subtract the first-occurrence intervals by swapping their endpoints: a duplicate interval starts where they stop.
    bounds_df = segments_df.select("key", "start", "stop").distinct()
    bounds_df = bounds_df.union(
        _find_first_occurrences(segments_df, min_bytes).select("key", "stop", "start")
    )
    sorted_bounds = [
        sort_array(collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "stop")
    ]
    duplicates_df = bounds_df.groupBy("key").agg(*sorted_bounds)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(batch, min_bytes)
            for batch in arrays.split_batches_by_size(
                batches, "text", blocks.BLOCK_BYTES
            )
        )

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, remaining binary"
    return texts_df.join(stage_to_parquet(duplicates_df), "key", "left").mapInArrow(
        deduplicate_batches, schema
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor occurrence. Positions are relative to the block start."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray
    regions: np.ndarray


def _find_anchor_runs(block: pa.Table, min_bytes: int) -> _AnchorRuns:
    data, offsets = arrays.to_bytes_and_offsets(block["text"])
    anchor_bytes = max(8, 1 << (min_bytes // 3).bit_length() - 1)
    words = arrays.sliding_uint64(data)
    positions = _find_anchor_positions(words, anchor_bytes, min_bytes)
    positions[~arrays.window_start_mask(np.diff(offsets), min_bytes)] = -1
    bounds = np.append(np.flatnonzero(arrays.changes(positions)), len(positions))
    is_valid = positions[bounds[:-1]] >= 0
    starts = bounds[:-1][is_valid]
    stops = bounds[1:][is_valid]
    anchors = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        anchors = arrays.mix64(anchors + words[positions[starts] + offset])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    text_hashes = pc.struct_field(block["key"], "text_hash").to_numpy()
    regions = arrays.mix64(text_hashes[rows] + (starts - offsets[rows]) // REGION_BYTES)
    return _AnchorRuns(starts, stops, anchors, rows, regions)


def _find_anchor_positions(
    words: np.ndarray, anchor_bytes: int, min_bytes: int
) -> np.ndarray:
    """Return the anchor position for the window starting at each byte, breaking hash ties by leftmost position."""
    size = len(words) - 1
    num_candidates = min_bytes - anchor_bytes + 1
    positions = np.zeros(size, np.int32)
    for start in range(0, size - min_bytes + 1, _HASHES_PER_BATCH):
        hashes = (
            words[start : min(start + _HASHES_PER_BATCH + min_bytes - 1, size) - 7]
            * arrays.GOLDEN_GAMMA
        )
        width = 8
        while width < anchor_bytes:
            hashes = (
                (hashes ^ hashes >> 29)[:-width] + hashes[width:]
            ) * arrays.GOLDEN_GAMMA
            width *= 2
        minima = hashes >> 32 << 32 | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions[start : start + len(minima)] = minima.astype(np.uint32)
    return positions


def _find_candidate_segments(corpus: BlockedCorpus, min_bytes: int) -> DataFrame:
    """Return candidate duplicate windows as segments: the windows from ``start`` to ``stop`` and their bytes."""
    num_shards = corpus.count
    max_copies = MAX_COPIES_AT_A_REGION

    def count_anchors(block: pa.Table) -> pa.Table:
        runs = _find_anchor_runs(block, min_bytes)
        keys, inverse, counts = np.unique(
            runs.anchors, return_inverse=True, return_counts=True
        )
        regions = _scatter_max(runs.regions, inverse, len(keys))
        columns = {
            "anchors": keys,
            "counts": counts.astype(np.int32),
            "regions": regions,
        }
        return blocks.build_shard_messages(
            block["block"][0].as_py(), keys, num_shards, **columns
        )

    def assign_shard_keys(messages: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            blocks.unpack_column(messages, "anchors", np.uint64), return_inverse=True
        )
        counts = np.bincount(
            inverse, blocks.unpack_column(messages, "counts", np.int32)
        )
        regions = _scatter_max(
            blocks.unpack_column(messages, "regions", np.uint64), inverse, len(keys)
        )
        shard_keys = np.where(
            counts > 1, np.where(counts > max_copies, keys, regions) | 1, _NO_SHARD
        )
        return blocks.build_replies(messages, homes=shard_keys[inverse])

    def extract_segments(block: pa.Table, replies: pa.Table) -> pa.Table:
        runs, (data, offsets) = _find_anchor_runs(
            block, min_bytes
        ), arrays.to_bytes_and_offsets(block["text"])
        shard_keys = blocks.unpack_column(replies, "homes", np.int64)[
            np.unique(runs.anchors, return_inverse=True)[1]
        ]
        bounds = np.append(
            np.flatnonzero(arrays.changes(shard_keys, runs.rows, runs.regions)),
            len(shard_keys),
        )
        is_repeated = shard_keys[bounds[:-1]] != _NO_SHARD
        first_runs = bounds[:-1][is_repeated]
        last_runs = bounds[1:][is_repeated] - 1
        starts = runs.starts[first_runs]
        stops = runs.stops[last_runs]
        rows = runs.rows[first_runs]
        content = [
            data[start : stop + min_bytes - 1].tobytes()
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        keys = block["key"].cast(docs.ARROW_KEY_TYPE).take(rows)
        location_columns = {
            "key": keys,
            "start": starts - offsets[rows],
            "stop": stops - offsets[rows],
        }
        return pa.table(
            location_columns
            | {
                "home": shard_keys[first_runs],
                "content": pa.array(content, pa.binary()),
            }
        )

    request_schema = blocks.message_schema("anchors", "counts", "regions")
    anchor_counts_df = corpus.rows.groupBy("block").applyInArrow(
        count_anchors, request_schema
    )
    shard_keys_df = anchor_counts_df.groupBy("shard").applyInArrow(
        assign_shard_keys, blocks.message_schema("homes")
    )
    return blocks.map_blocks_with_replies(
        corpus.rows, shard_keys_df, extract_segments, _SEGMENT_SCHEMA
    )


def _scatter_max(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    maxima = np.zeros(size, values.dtype)
    np.maximum.at(maxima, indices, values)
    return maxima


def _find_first_occurrences(segments_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs of windows in ``segments_df`` that do not occur earlier in the corpus.

    Identical segments are deduplicated first, since only the earliest can contain a first occurrence. Segments of a
    hot shard key that would still exceed ``SHARD_BYTES`` are exploded into individual windows and deduplicated the
    same way, without a suffix array.
    """
    first_location = F.min(struct("key", "start")).alias("place")
    distinct_df = stage_to_parquet(
        segments_df.groupBy("home", "content")
        .agg(first_location)
        .select("home", "content", "place.*")
    )
    key_sizes_df = stage_to_parquet(
        distinct_df.groupBy("home").agg(F.sum(length("content")).alias("load"))
    )
    hot_keys_df = broadcast_if_small(key_sizes_df.filter(col("load") > SHARD_BYTES))

    spark = segments_df.sparkSession
    total_bytes = (
        key_sizes_df.filter(col("load") <= SHARD_BYTES).select(F.sum("load")).first()[0]
    )
    num_shards = max(
        math.ceil((total_bytes or 0) / SHARD_BYTES), 2 * get_parallelism(spark)
    )
    sharded_df = distinct_df.join(hot_keys_df, "home", "left_anti").withColumn(
        "shard", pmod(xxhash64("home"), lit(num_shards))
    )
    shard_groups = sharded_df.repartition(
        choose_num_partitions(spark, num_shards), "shard"
    ).groupBy("shard")
    first_runs_df = shard_groups.applyInArrow(
        lambda shard: _search_shard(shard, min_bytes), _RUN_SCHEMA
    )

    window_offset = explode(sequence(lit(0), length("content") - min_bytes))
    windows_df = distinct_df.join(hot_keys_df, "home", "left_semi").withColumn(
        "shift", window_offset
    )
    substring_expr = f"substring(content, shift + 1, {min_bytes}) AS window"
    windows_df = windows_df.selectExpr(substring_expr, "key", "start + shift AS start")
    return first_runs_df.union(
        windows_df.groupBy("window")
        .agg(first_location)
        .selectExpr("place.*", "place.start + 1")
    )


def _search_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the runs of first-occurrence windows in one shard.

    Identical windows are adjacent in the suffix array. Segments are sorted in corpus order, so the smallest position
    in each group is the first occurrence.
    """
    corpus_order = [
        (name, "ascending")
        for name in ("key.unnumbered", "key.doc_id", "key.text_hash", "start")
    ]
    shard = shard.take(pc.sort_indices(shard.flatten(), corpus_order))
    data, offsets = arrays.to_bytes_and_offsets(shard["content"])
    sa = suffix_array(data)
    group_ids = np.cumsum(compute_permuted_lcp(data, sa)[sa] < min_bytes)
    is_window = arrays.window_start_mask(np.diff(offsets), min_bytes)[sa]
    is_first = np.zeros(len(data), bool)
    is_first[
        np.minimum.reduceat(
            sa[is_window], np.flatnonzero(arrays.changes(group_ids[is_window]))
        )
    ] = True
    starts, stops = arrays.find_true_runs(is_first)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    shift = shard["start"].to_numpy()[rows] - offsets[rows]
    return pa.table(
        {"key": shard["key"].take(rows), "start": starts + shift, "stop": stops + shift}
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Merge the duplicate windows from ``starts`` to ``stops`` into byte spans and remove them from each text."""
    (data, offsets), rows = (
        arrays.to_bytes_and_offsets(batch["text"]),
        pc.list_parent_indices(batch["starts"]).to_numpy(),
    )
    starts, stops = (
        batch[column].flatten().to_numpy() for column in ("starts", "stops")
    )
    rows, starts, stops = (
        values[starts < stops] for values in (rows, starts, stops + min_bytes - 1)
    )
    is_span_start = arrays.changes(rows) | (starts > np.roll(stops, 1))
    rows, starts, stops = (
        rows[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )
    bounds = np.concatenate(
        (
            [0],
            (np.column_stack((starts, stops)) + offsets[rows, None]).ravel(),
            [len(data)],
        )
    )
    remaining = data[np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return pa.record_batch(
        {
            "doc_id": batch["key"].field("doc_id"),
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_list_array(
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
                span_offsets,
            ),
            "remaining": arrays.to_binary_array(
                remaining,
                offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )
