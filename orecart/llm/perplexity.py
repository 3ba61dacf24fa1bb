"""Quality filtering by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it needs no tokenizer or vocabulary, supports any script and has no
out-of-vocabulary words. Each n-gram is encoded losslessly as an integer: a 1 followed by its bytes. The model is a
regular DataFrame that is neither pruned nor broadcast; documents are scored against it through a sharded join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    log,
    shiftright,
    struct,
)

from orecart.llm import arrays, blocks
from orecart.llm import documents as docs
from orecart.llm.dealing import BlockedCorpus
from orecart.llm.staging import stage_to_parquet
from orecart.operators.joins import join_lookup, union_all

ORDER = 5
KEEP_FRACTION = 0.9
PASSES = 4

# Thresholds are quantized to this many steps per unit of log perplexity.
THRESHOLD_STEPS = 10_000

# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The start and end markers are bytes that never occur in UTF-8. The model can predict every byte except BEGIN.
BEGIN, END = b"\xff", b"\xfe"
VOCAB_SIZE = 255


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level n-gram model.

    ``grams`` holds each ``gram``'s discounted conditional probability (``share``) and its ``backoff`` weight when used
    as a context.
    """

    grams: DataFrame
    order: int


def fit_language_model(training_docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Fit a model on every ``text`` in ``training_docs``, including duplicates. Empty input gives a uniform model."""
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7.")
    counts = stage_to_parquet(_adjusted_counts(training_docs, order))
    counts_of_counts = counts.groupBy("n").agg(
        *[count_if(col("count") == frequency) for frequency in (1, 2, 3, 4)]
    )
    discounts_by_order = {
        n: estimate_discounts(*histogram)
        for n, *histogram in counts_of_counts.collect()
    }
    discount_table = array(
        *[
            lit(list(discounts_by_order.get(n, FALLBACK_DISCOUNTS)))
            for n in range(1, order + 1)
        ]
    )
    discount = discount_table[col("n") - 1][least("count", lit(3)) - 1]
    counts = counts.select(
        "gram",
        shiftright("gram", 8).alias("context"),
        "count",
        discount.alias("discount"),
    )
    contexts = counts.groupBy("context").agg(
        F.sum("count").alias("total"), F.sum("discount").alias("freed")
    )
    discounted_probs = counts.join(contexts, "context").selectExpr(
        "gram", "(count - discount) / total AS share"
    )
    backoffs = contexts.selectExpr("context AS gram", "freed / total AS backoff")
    return LanguageModel(
        stage_to_parquet(
            discounted_probs.join(backoffs, "gram", "full").fillna(
                {"share": 0.0, "backoff": 1.0}
            )
        ),
        order,
    )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen exactly 1, 2, 3 and 4 times."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _adjusted_counts(training_docs: DataFrame, order: int) -> DataFrame:
    """Compute raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "text", blocks.BLOCK_BYTES):
            yield pa.record_batch(
                pc.value_counts(_extract_ngrams(batch["text"], order)).flatten(),
                ["gram", "count"],
            )

    partial_counts = training_docs.select(docs.text()).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    levels = [
        stage_to_parquet(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    ]
    for n in range(order - 1, 0, -1):
        levels.append(
            levels[-1].groupBy(_ngram_suffix(col("gram"), n).alias("gram")).count()
        )
    return union_all(
        level.withColumn("n", lit(order - i)) for i, level in enumerate(levels)
    )


def _ngram_suffix[T: (Column, np.ndarray)](ngrams: T, n: int) -> T:
    return ngrams % 256**n + 256**n


def _extract_ngrams(texts: pa.Array | pa.ChunkedArray, order: int) -> np.ndarray:
    """Return the encoded n-gram ending at each byte and end marker of the texts."""
    padded = pc.binary_join_element_wise(
        BEGIN * (order - 1), texts.cast(pa.binary()), END, b""
    )
    data, offsets = arrays.to_bytes_and_offsets(padded)
    ngrams = arrays.sliding_uint64(data)[:-1][
        arrays.window_start_mask(np.diff(offsets), order)
    ].byteswap(inplace=True)
    ngrams >>= 8 * (8 - order)
    ngrams += 256**order
    return ngrams.view(np.int64)


def compute_perplexities(
    documents: DataFrame, model: LanguageModel, passes: int = PASSES
) -> DataFrame:
    """Compute each document's per-byte perplexity, including the end marker.

    Returns one row per input row with ``doc_id``, ``lang``, ``n_bytes`` and ``perplexity``.

    Corpus blocks are split across ``passes`` sequential passes so that only one pass's shuffle data is on disk at a
    time. The number of passes does not affect the result.
    """
    corpus = BlockedCorpus(
        documents.select(docs.key(), col("lang").cast("string"), docs.text())
    )
    order, num_shards = model.order, -(-corpus.count // passes)
    num_shards = max(num_shards, model.grams.count() * 16 // blocks.BLOCK_BYTES)

    def shard_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sort_indices = np.unique(
                arrays.mix64(batch["gram"].to_numpy()), return_index=True
            )
            values = {
                name: batch[name].to_numpy().astype(np.float32)[sort_indices]
                for name in ("share", "backoff")
            }
            yield from blocks.build_shard_messages(
                0, keys, num_shards, grams=keys, **values
            ).to_batches()

    def build_lookup_requests(block: pa.Table) -> pa.Table:
        _, keys = _build_ngram_levels(
            pc.unique(_extract_ngrams(block["text"], order)).to_numpy(), order
        )
        return blocks.build_shard_messages(
            block["block"][0].as_py(), keys, num_shards, grams=keys
        )

    model_shards = stage_to_parquet(
        model.grams.mapInArrow(
            shard_model, blocks.message_schema("grams", "share", "backoff")
        )
    )

    def score_pass(pass_index: int) -> DataFrame:
        rows = corpus.rows.filter(col("block") % passes == pass_index)
        requests = rows.groupBy("block").applyInArrow(
            build_lookup_requests, blocks.message_schema("grams")
        )
        cogrouped = requests.groupBy("shard").cogroup(model_shards.groupBy("shard"))
        replies = cogrouped.applyInArrow(
            _look_up_ngrams, blocks.message_schema("share", "backoff")
        )
        schema = "doc_id bigint, lang string, n_bytes bigint, perplexity double"
        return stage_to_parquet(
            blocks.map_blocks_with_replies(
                rows,
                replies,
                lambda block, block_replies: _score_block(block, block_replies, order),
                schema,
            )
        )

    return union_all(map(score_pass, range(passes)))


def _build_ngram_levels(
    highest_order_ngrams: np.ndarray, order: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return one level per n-gram order, starting at unigrams, and the sorted keys to look up in the model.

    Each level holds its distinct n-grams and the indices of their suffixes in the level below.
    """
    levels, ngrams = [], highest_order_ngrams
    for n in range(order - 1, -1, -1):
        suffixes, suffix_indices = np.unique(
            _ngram_suffix(ngrams, n), return_inverse=True
        )
        levels.insert(0, (ngrams, suffix_indices))
        ngrams = suffixes
    required_ngrams = pc.unique(
        np.concatenate([part for ngrams, _ in levels for part in (ngrams, ngrams >> 8)])
    )
    return levels, np.sort(arrays.mix64(required_ngrams.to_numpy()))


def _look_up_ngrams(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up n-grams in a model shard. Unseen n-grams get a ``share`` of 0 and unseen contexts a ``backoff`` of 1."""
    requested_keys, model_keys = (
        pa.array(blocks.unpack_column(side, "grams", np.uint64))
        for side in (questions, shard)
    )
    indices = (
        pc.index_in(requested_keys, model_keys).fill_null(len(model_keys)).to_numpy()
    )
    defaults = {"share": np.float32(0), "backoff": np.float32(1)}
    values = {
        name: np.append(blocks.unpack_column(shard, name, np.float32), defaults[name])[
            indices
        ]
        for name in defaults
    }
    return blocks.build_replies(questions, **values)


def _score_block(block: pa.Table, replies: pa.Table, order: int) -> pa.Table:
    encoded = pc.dictionary_encode(_extract_ngrams(block["text"], order))
    levels, keys = _build_ngram_levels(encoded.dictionary.to_numpy(), order)
    discounted_probs, backoffs = (
        blocks.unpack_column(replies, name, np.float32) for name in ("share", "backoff")
    )
    probs = np.array([1 / VOCAB_SIZE])
    for ngrams, suffix_indices in levels:
        ngram_indices, context_indices = (
            np.searchsorted(keys, arrays.mix64(part)) for part in (ngrams, ngrams >> 8)
        )
        probs = (
            discounted_probs[ngram_indices]
            + backoffs[context_indices] * probs[suffix_indices]
        )
    byte_counts = pc.binary_length(block["text"]).to_numpy().astype(np.int64)
    neg_log_likelihood = -np.add.reduceat(
        np.log(probs)[encoded.indices.to_numpy()],
        arrays.lengths_to_offsets(byte_counts + 1)[:-1],
    )
    doc_columns = {
        "doc_id": pc.struct_field(block["key"], "doc_id"),
        "lang": block["lang"],
    }
    return pa.table(
        doc_columns
        | {
            "n_bytes": byte_counts,
            "perplexity": np.exp(neg_log_likelihood / (byte_counts + 1)),
        }
    )


def flag_by_perplexity(
    documents: DataFrame,
    model: LanguageModel,
    keep_share: float = KEEP_FRACTION,
    passes: int = PASSES,
    language_shares: DataFrame | None = None,
) -> DataFrame:
    """Return the output of ``compute_perplexities`` with a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the ``keep_share`` quantile over all documents in the language, rounded up by at most 0.01%.
    Documents at or below it are kept, so ties and duplicate rows get the same flag. A null language forms its own
    group, and null ids are preserved. Texts are scored in full; a null or empty text is scored by the probability of
    an immediate end marker. Other columns are ignored, and empty input produces empty output.

    ``language_shares`` optionally provides per-language overrides as rows of ``lang`` and ``keep_share``.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1.")
    step = ceil(log("perplexity") * THRESHOLD_STEPS)
    scored = compute_perplexities(documents, model, passes).withColumns(
        {"language": struct("lang"), "step": step}
    )
    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)
    histogram = (
        scored.groupBy("language", "step").count().withColumn("share", cumulative_share)
    )
    target_share = lit(keep_share)
    if language_shares is not None:
        overrides = language_shares.select(
            struct(col("lang").cast("string").alias("lang")), "keep_share"
        )
        histogram = join_lookup(
            histogram, overrides.toDF("language", "keep_share"), "language", "left"
        )
        target_share = coalesce("keep_share", target_share)
    eligible_steps = histogram.filter(col("share") >= target_share)
    with_cutoffs = join_lookup(
        scored,
        eligible_steps.groupBy("language").agg(F.min("step").alias("last_step")),
        "language",
    )
    threshold = exp(col("last_step") / THRESHOLD_STEPS).alias("threshold")
    return with_cutoffs.select(
        "doc_id",
        "lang",
        "n_bytes",
        "perplexity",
        threshold,
        expr("step <= last_step AS kept"),
    )
