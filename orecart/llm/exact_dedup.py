"""Exact deduplication by a tree merge of sorted digest runs, using only native Spark expressions.

Each input partition starts with sorted runs of digests. In each round, ``fan_in`` adjacent nodes of a binomial tree
merge their runs: each splits its runs into ``fan_in`` digest ranges, the slices are shuffled, and each range is merged
into one run with a single entry per text. Run lengths therefore stay bounded up to the root, and a text has at most
``fan_in`` entries in any merge, however many duplicates it has.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    conv,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orecart.llm import documents as docs
from orecart.llm.staging import stage_to_parquet
from orecart.operators.joins import join_lookup

RUN_ENTRIES = 20_000
FAN_IN = 8


def find_exact_duplicates(
    documents: DataFrame, fan_in: int = FAN_IN, compare_texts: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts of any length are duplicates if they match in full after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. Each group keeps exactly one row, the one with the smallest id (nulls last).
    Identical rows count as ordinary duplicates. Other columns are ignored, and empty input produces empty output.

    Each merge verifies matching digests against the text length and an independent checksum. With ``compare_texts``,
    duplicates are also compared byte for byte at the end, which requires a second scan of the documents.
    """
    flagged_df = _flag_duplicates(documents, fan_in, compare_texts)
    return flagged_df.select(
        "key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        col("mark.digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, fan_in: int = FAN_IN, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as kept, with all their original columns."""
    return docs.select_one_per_key(
        documents, _flag_duplicates(documents, fan_in, compare_texts).filter("kept")
    )


def _normalised_text() -> Column:
    # Skip single spaces: they are by far the most common case and need no replacement.
    return regexp_replace(docs.text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ").alias(
        "text"
    )


def _mark(text: Column) -> Column:
    return struct(
        sha2(text, 256).alias("digest"),
        octet_length(text).alias("n"),
        xxhash64(text).alias("check"),
    )


def _flag_duplicates(
    documents: DataFrame, fan_in: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    location_cols = spark_partition_id().alias(
        "node"
    ), monotonically_increasing_id().alias("row")
    texts = documents.select(docs.key(), _normalised_text())
    fingerprints = stage_to_parquet(
        texts.select("key", _mark(col("text")).alias("mark"), *location_cols)
    )
    flagged_df = fingerprints.join(
        stage_to_parquet(_tree_merge_fingerprints(fingerprints, fan_in)), "mark"
    ).select(
        "key",
        "mark",
        col("first.key.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("row") == col("first.row")).alias("kept"),
    )
    if compare_texts:
        _check_hash_collisions(
            documents, flagged_df.filter("group_size > 1").select("key")
        )
    return flagged_df


def _tree_merge_fingerprints(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Return the fingerprint (``mark``), ``first`` row and number of ``copies`` for each distinct text."""
    max_node_id, max_rows = (
        fingerprints.groupBy("node")
        .count()
        .select(F.max("node"), F.max("count"))
        .first()
    )
    num_ranges = math.ceil((max_rows or 1) / RUN_ENTRIES)
    first_row = F.min(struct("key", "row")).alias("first")
    leaves = fingerprints.groupBy("node", "mark").agg(
        first_row, count("*").alias("copies")
    )
    sorted_run = sort_array(collect_list(struct("mark", "first", "copies")))
    runs = leaves.groupBy(
        "node", _hash_partition_id(col("mark"), num_ranges).alias("range")
    ).agg(sorted_run.alias("run"))
    while max_node_id:
        max_node_id = max_node_id // fan_in
        num_ranges = num_ranges * fan_in
        runs = _merge_sorted_slices(_partition_runs(runs, fan_in, num_ranges), fan_in)
    return runs.select(inline("run"))


def _hash_partition_id(fingerprint: Column, num_ranges: int) -> Column:
    return (
        conv(substring(fingerprint["digest"], 1, 15), 16, 10).cast("bigint")
        % num_ranges
    )


def _partition_runs(runs: DataFrame, fan_in: int, num_ranges: int) -> DataFrame:
    """Split each run into one sorted slice per subrange, keyed by the parent node."""
    subrange_ids = sequence("range", lit(num_ranges - 1), lit(num_ranges // fan_in))

    def build_slice(range_id: Column) -> Column:
        entries = F.filter(
            "run",
            lambda entry: _hash_partition_id(entry["mark"], num_ranges) == range_id,
        )
        return struct(range_id.alias("range"), entries.alias("run"))

    return runs.select(
        expr(f"node DIV {fan_in}").alias("node"),
        inline(transform(subrange_ids, build_slice)),
    )


def _merge_sorted_slices(slices: DataFrame, fan_in: int) -> DataFrame:
    """Merge and deduplicate slices by node and range. Sorting makes duplicates adjacent, with the smallest id first."""
    merged_df = slices.groupBy("node", "range").agg(
        sort_array(flatten(collect_list("run"))).alias("entries")
    )

    def deduplicate_entry(entry: Column, index: Column) -> Column:
        duplicates = F.filter(
            F.slice("entries", index + 1, fan_in),
            lambda other: other["mark"] == entry["mark"],
        )
        copies = aggregate(
            duplicates, lit(0).cast("bigint"), lambda acc, x: acc + x["copies"]
        )
        return when(
            ~entry["mark"].eqNullSafe(get("entries", index - 1)["mark"]),
            entry.withField("copies", copies),
        )

    return merged_df.select(
        "node",
        "range",
        array_compact(transform("entries", deduplicate_entry)).alias("run"),
    )


def _check_hash_collisions(documents: DataFrame, duplicate_keys: DataFrame) -> None:
    texts = join_lookup(
        documents.select(docs.key(), docs.text()), duplicate_keys, "key", "left_semi"
    ).select(_normalised_text())
    groups = texts.groupBy(_mark(col("text")).alias("mark"))
    collision = (
        groups.agg((F.min("text") != F.max("text")).alias("differ"))
        .filter("differ")
        .first()
    )
    if collision:
        raise ValueError(
            f"Different texts share their length, their checksum and the digest {collision.mark.digest}."
        )
