"""Near-duplicate clustering with weighted MinHash.

Each document is represented as a TF-IDF vector of word shingles and hashed to a signature with improved consistent
weighted sampling (ICWS). Documents that agree on a signature band share an LSH bucket and become candidate pairs. Pairs
whose exact weighted Jaccard similarity meets the threshold form edges, and each connected component is a cluster.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    log,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from orecart.llm import arrays, blocks, components, shingles
from orecart.llm import documents as docs
from orecart.llm.dealing import BlockedCorpus
from orecart.llm.staging import hide_partitioning, stage_to_parquet

_ROUNDING_TOLERANCE = 1e-9
_SIZE_STEP = 1.01
_HUB_GROUP_ID = -1
_PROFILE_SCHEMA = (
    f"key {docs.KEY_TYPE}, digest binary, total double, shared double, typical double, "
    "shingles binary, weights binary, buckets array<bigint>, prefix array<struct<shingle: bigint, shared: double>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. By default, a pair at the threshold shares a bucket with probability above 99.99%."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` and ``kept``.

    The full text is lowercased and split into words on ASCII whitespace. A shingle's weight is its term frequency
    times its IDF, ``1 + ln((1 + rows) / (1 + rows with the shingle))``, with IDF capped at the document's median.
    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one cluster.

    Exactly one row per cluster is kept, even among duplicate rows, and null ids sort last. Other columns are
    ignored, and empty input produces empty output.
    """
    return _cluster_documents(documents, config).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    return docs.select_one_per_key(
        documents, _cluster_documents(documents, config).filter("kept")
    )


def _cluster_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    profiles = stage_to_parquet(
        _build_shingle_profiles(documents, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    # Collapse rows with identical vectors into one node so that exact duplicates are compared only once.
    node_attributes = struct("key", "row", "total", "shared", "typical", "buckets")
    aggregations = F.min(node_attributes).alias("first"), count("*").alias("rows")
    nodes = (
        profiles.groupBy("digest")
        .agg(*aggregations)
        .select("digest", "rows", "first.*")
    )
    nodes = stage_to_parquet(nodes.withColumnRenamed("row", "node"))
    roots = components.find_component_roots(
        _find_similarity_edges(
            nodes, profiles.filter(size("buckets") > 0), config.threshold
        )
    )
    nodes = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    representative = F.min(struct("key", "node")).alias("first")
    clusters = nodes.groupBy("root").agg(
        representative, F.sum("rows").alias("class_size")
    )
    assignments = nodes.select("digest", "root").join(
        hide_partitioning(clusters, "root"), "root"
    )
    clustered = profiles.select("key", "row", "digest").join(assignments, "digest")
    return clustered.selectExpr(
        "key", "first.key.doc_id AS class_id", "class_size", "row = first.node AS kept"
    )


def _build_shingle_profiles(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each document's weighted shingles and LSH buckets, using corpus-wide document frequencies."""
    corpus = BlockedCorpus(documents.select(docs.key(), docs.text()))
    row_count = corpus.row_count
    num_shards = corpus.count

    def count_block_frequencies(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            shingles.count_shingles(block["text"], config.shingle_words)[0],
            return_counts=True,
        )
        # A shard holds about a million keys regardless of corpus size, so 48 bits are enough to distinguish them.
        key_parts = {
            "low": keys.astype(np.uint32),
            "high": (keys >> 32).astype(np.uint16),
        }
        return blocks.build_shard_messages(
            block["block"][0].as_py(),
            keys,
            num_shards,
            **key_parts,
            counts=counts.astype(np.int32),
        )

    def sum_frequencies(messages: pa.Table) -> pa.Table:
        high_bits = (
            blocks.unpack_column(messages, "high", np.uint16).astype(np.int64) << 32
        )
        _, key_indices = np.unique(
            high_bits | blocks.unpack_column(messages, "low", np.uint32),
            return_inverse=True,
        )
        totals = np.bincount(
            key_indices, blocks.unpack_column(messages, "counts", np.int32)
        )
        return blocks.build_replies(
            messages, frequency=totals.astype(np.float32)[key_indices]
        )

    def build_block_profiles(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _weight_and_bucket_block(
            block,
            blocks.unpack_column(replies, "frequency", np.float32),
            row_count,
            config,
        )

    partial_counts = corpus.rows.groupBy("block").applyInArrow(
        count_block_frequencies, blocks.message_schema("low", "high", "counts")
    )
    frequencies = stage_to_parquet(
        partial_counts.groupBy("shard").applyInArrow(
            sum_frequencies, blocks.message_schema("frequency")
        )
    )
    return blocks.map_blocks_with_replies(
        corpus.rows, frequencies, build_block_profiles, _PROFILE_SCHEMA
    )


def _weight_and_bucket_block(
    block: pa.Table, frequencies: np.ndarray, row_count: int, config: SimilarityConfig
) -> pa.Table:
    """Compute TF-IDF weights and LSH buckets for a block of documents.

    A document with too much weight in shingles unique to it cannot match any other, so it gets no buckets.
    """
    keys, counts, offsets = shingles.count_shingles(block["text"], config.shingle_words)
    doc_frequency = frequencies[np.unique(keys, return_inverse=True)[1]].astype(
        np.float64
    )
    idf = shingles.clip_rarity_to_median(
        1 + np.log((1 + row_count) / (1 + doc_frequency)), offsets
    )
    weights = (counts * idf).astype(np.float32)
    total_weight, shared_weight = (
        np.add.reduceat(x, offsets[:-1], dtype=np.float64)
        for x in (weights, weights * (doc_frequency > 1))
    )
    min_shared_weight = (config.threshold - _ROUNDING_TOLERANCE) * total_weight
    may_match = shared_weight >= min_shared_weight
    sampler = shingles.WeightedSampler(config.bands * config.band_samples, config.seed)
    digests, buckets = [], []
    for doc_slice, is_candidate in zip(
        map(slice, offsets[:-1], offsets[1:]), may_match
    ):
        digests.append(
            hashlib.blake2b(
                keys[doc_slice].tobytes() + weights[doc_slice].tobytes(), digest_size=16
            ).digest()
        )
        buckets.append(
            sampler.buckets(keys[doc_slice], weights[doc_slice], config.bands)
            if is_candidate
            else []
        )
    mask = np.repeat(may_match, np.diff(offsets))
    masked_offsets = arrays.lengths_to_offsets(np.diff(offsets) * may_match)
    return pa.table(
        {
            "key": block["key"].cast(docs.ARROW_KEY_TYPE),
            "digest": pa.array(digests, pa.binary()),
            "total": total_weight,
            "shared": shared_weight,
            "typical": 1
            - np.add.reduceat(weights / doc_frequency, offsets[:-1]) / total_weight,
            "shingles": arrays.to_binary_array(keys[mask], masked_offsets),
            "weights": arrays.to_binary_array(weights[mask], masked_offsets),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
            "prefix": shingles.build_filter_prefixes(
                keys[mask],
                weights[mask],
                doc_frequency[mask],
                masked_offsets,
                min_shared_weight,
            ),
        }
    )


def _find_similarity_edges(
    nodes: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Find edges that yield the same components as an all-pairs comparison per bucket, without generating every pair.

    Each member is first compared with its bucket's hub (the member with the highest ``typical`` score) and assigned to
    the group (``camp``) of the highest-scoring hub it matches. This resolves a bucket of near-duplicates in linear
    time. Only members outside the hub's group are then checked against the bucket's other groups.
    """
    rank = struct("typical", "node").alias("rank")
    members = nodes.select(
        explode("buckets").alias("bucket"), rank, "node", "total", "shared"
    )
    hub = F.max(struct("rank", "node", "total", "shared")).alias("other")
    hubs = members.groupBy("bucket").agg(hub, count("*").alias("n"))
    members = stage_to_parquet(
        members.join(
            hide_partitioning(hubs.filter("n > 1").drop("n"), "bucket"), "bucket"
        )
    )
    hub_edges = stage_to_parquet(_verified(members, profiles, threshold))

    matched = hub_edges.join(nodes.select(col("node").alias("b"), rank), "b")
    groups = stage_to_parquet(
        matched.groupBy("a").agg(F.max("rank")["node"].alias("camp"))
    )
    members = members.groupBy("node", "rank", "total", col("other.node").alias("hub"))
    members = members.agg(collect_list("bucket").alias("buckets")).filter("node != hub")
    for join_key, group_col in (("node", "camp"), ("hub", "hub_camp")):
        members = members.join(
            groups.toDF(join_key, group_col), join_key, "left"
        ).withColumn(group_col, coalesce(group_col, join_key))
    members = members.join(
        hub_edges.selectExpr("a AS node", "b AS hub", "true AS matched"),
        ["node", "hub"],
        "left",
    )
    members = stage_to_parquet(
        members.withColumn("camp", expr("if(matched, hub_camp, camp)")).drop("matched")
    )
    return hub_edges.union(
        _verified(_across_camps(members, profiles, threshold), profiles, threshold)
    )


def _across_camps(
    members: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Pair each bucket member with candidates (``other``) outside both its own group and the hub's group.

    Prefix filtering joins only documents whose prefixes share a shingle. A document's remaining weight from that
    shingle onward gives an upper bound (``reach``) on the total weight of any match. Entries for a shingle are binned
    into cells of similar total weight, and ``other`` probes a cell only if it contains a lower group id and both
    weight bounds hold. The hub's group has the lowest id. This avoids pairing copies of one text that have
    unrelated edits.
    """
    outside_hub_group = col("camp") != col("hub_camp")
    unresolved_hubs = hide_partitioning(
        members.filter(outside_hub_group).select("hub").distinct(), "hub"
    )
    members = members.join(unresolved_hubs, "hub").join(
        profiles.selectExpr("row AS node", "prefix"), "node"
    )
    group_id = (
        when(outside_hub_group, col("camp")).otherwise(_HUB_GROUP_ID).alias("camp")
    )
    size_bin = floor(log(_SIZE_STEP, "total")).alias("size")
    entries = stage_to_parquet(
        members.select(
            "hub",
            "node",
            "rank",
            "total",
            "buckets",
            group_id,
            size_bin,
            inline("prefix"),
        )
    )
    entries = entries.withColumn(
        "reach",
        col("shared") * (1 + 1 / (threshold - _ROUNDING_TOLERANCE)) - col("total"),
    )
    pairs = entries.join(
        hide_partitioning(_find_candidate_cells(entries), "shingle"),
        ["hub", "shingle", "size"],
    )
    return pairs.filter(
        arrays_overlap("buckets", "other.buckets") & (col("camp") < col("other.camp"))
    )


def _find_candidate_cells(entries: DataFrame) -> DataFrame:
    """Find the cells that may contain a match for each ``other`` entry. Entries with no such cell are dropped."""
    bounds = (
        F.min("total").alias("lightest"),
        F.max("reach").alias("farthest"),
        F.min("camp").alias("earliest"),
    )
    cells = entries.groupBy("hub", "shingle", "size").agg(*bounds)
    probes = (
        entries.filter(col("camp") != _HUB_GROUP_ID)
        .drop("size")
        .join(cells, ["hub", "shingle"])
    )
    candidates = probes.filter(
        "earliest < camp AND lightest <= reach AND total <= farthest"
    )
    other = struct("node", "rank", "total", "shared", "camp", "buckets").alias("other")
    return candidates.select("hub", "shingle", "size", other)


def _can_meet_threshold(threshold: float) -> Column:
    """Check whether a pair can meet the threshold, given that its overlap is at most the smaller ``shared`` weight."""
    max_overlap = least("shared", "other.shared")
    return max_overlap >= (threshold - _ROUNDING_TOLERANCE) * (
        col("total") + col("other.total") - max_overlap
    )


def _verified(
    candidates: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct candidate pairs (``a``, ``b``) that meet the threshold, with ``a`` the less typical node."""
    rank_cols = "rank", "other.rank"
    eligible = candidates.filter(
        (col("node") != col("other.node")) & _can_meet_threshold(threshold)
    )
    pairs = eligible.select(
        least(*rank_cols)["node"].alias("a"), greatest(*rank_cols)["node"].alias("b")
    ).distinct()
    for side in ("a", "b"):
        vectors = profiles.select("row", "shingles", "weights").toDF(
            side, f"keys_{side}", f"weights_{side}"
        )
        pairs = pairs.join(vectors, side)

    def iter_vectors(
        batch: pa.RecordBatch, side: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for keys, weights in zip(batch[f"keys_{side}"], batch[f"weights_{side}"]):
            yield np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(
                weights.as_py(), np.float32
            )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.fromiter(
                map(
                    shingles.weighted_jaccard,
                    iter_vectors(batch, "a"),
                    iter_vectors(batch, "b"),
                ),
                float,
            )
            yield batch.select(["a", "b"]).filter(
                scores >= threshold - _ROUNDING_TOLERANCE
            )

    return pairs.mapInArrow(filter_similar_pairs, "a bigint, b bigint")
