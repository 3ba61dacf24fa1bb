"""Jobs that run the corpus operators on a directory of tables. Each is a subcommand of ``python -m orecart.llm``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, sha2, size

from orecart.llm import (
    chat,
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    packing,
    perplexity,
    pivot_search,
    substring_dedup,
    toxicity,
    training_sets,
)
from orecart.llm.tables import load


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_texts_per_class: int = toxicity.MAX_TEXTS_PER_CLASS
) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out of training."""
    documents = load(spark, data_dir, "documents")
    examples = training_sets.toxicity_examples(
        documents, load(spark, data_dir, "labels")
    )
    scored_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(examples, max_texts_per_class)
    )
    return scored_df.select("doc_id", training_sets.held_out(), "score", "predicted")


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag one document per cluster to keep."""
    config = near_dedup.SimilarityConfig(threshold, shingle_words)
    return near_dedup.find_near_duplicates(load(spark, data_dir, "documents"), config)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(load(spark, data_dir, "documents"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run a top-k inner product search over quantised embeddings for each id divisible by ``query_every``."""
    vector = pivot_search.quantize(col("embedding")).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return pivot_search.top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def packing_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Pack all documents into sequences and list each chunk's position with a checksum of its token ids."""
    return packing.build_packing_manifest(
        load(spark, data_dir, "documents"), tokenizer_file, capacity
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Pack all documents into padded sequences of token ids."""
    return packing.pack_sequences(
        load(spark, data_dir, "documents"), tokenizer_file, capacity
    )


def perplexity_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_share: float | None = None,
    order: int = perplexity.ORDER
) -> DataFrame:
    """Flag documents by perplexity under a language model trained on all documents labelled as good.

    Unless ``keep_share`` is given, each language's keep fraction is the fraction of its labelled documents that are
    good. Languages with too few labels fall back to ``perplexity.KEEP_FRACTION``.
    """
    documents = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    model = perplexity.fit_language_model(
        training_sets.select_trusted_documents(documents, labels), order
    )
    if keep_share is not None:
        return perplexity.flag_by_perplexity(documents, model, keep_share)
    return perplexity.flag_by_perplexity(
        documents,
        model,
        language_shares=training_sets.trusted_fraction_by_language(documents, labels),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    scale: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0
) -> DataFrame:
    """Compute how many words to sample from each document for a mix with source weights 1, 2, 3, 1, 2, 3, ..."""
    config = mixing.MixConfig(scale=scale, max_repeats=max_repeats, seed=seed)
    return mixing.plan_mix(load(spark, data_dir, "documents"), config)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_main_text(load(spark, data_dir, "pages"))


def texts_without_repeats(
    spark: SparkSession, data_dir: str, *, min_bytes: int = substring_dedup.MIN_BYTES
) -> DataFrame:
    """Remove substrings that occur earlier in the corpus from each document."""
    return substring_dedup.remove_duplicate_substrings(
        load(spark, data_dir, "documents"), min_bytes
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, *, min_bytes: int = substring_dedup.MIN_BYTES
) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return texts_without_repeats(spark, data_dir, min_bytes=min_bytes).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training and compute its loss mask spans."""
    return chat.format_conversations(load(spark, data_dir, "conversations"))
