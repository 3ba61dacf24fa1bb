"""Sentence-level word co-occurrence.

A pair's count is the product of its two words' occurrence counts in a sentence, summed over all sentences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    monotonically_increasing_id,
    posexplode,
    split,
)

from orecart.functions.arrays import element_counts
from orecart.functions.text import SPEECH_SENTENCES, normalize, pieces
from orecart.operators.cooccurrence import Cooccurrence
from orecart.operators.joins import join_lookup, broadcast_if_small
from orecart.operators.lookup import Lookup
from orecart.runtime import materialize, repartition_small_scan
from orecart.sources.store import Store, Table, sum_by_key

MIN_COUNT = 5
MIN_LIFT = 3.0


def split_sentences(speeches: DataFrame, stop_list: Lookup) -> DataFrame:
    """Return each non-empty, cleaned sentence with its position in the speech and its ``words``, excluding stop words."""
    segments = split(normalize("content", SPEECH_SENTENCES), r"\.")
    sentences = (
        speeches.select("path", posexplode(segments).alias("sentence_no", "piece"))
        .selectExpr("path", "sentence_no", "trim(piece) AS sentence")
        .filter("sentence <> ''")
    )
    return stop_list.unlisted(
        sentences.withColumn("words", pieces("sentence")), "words", "words"
    )


def count_sentence_words(speeches: DataFrame, stop_list: Lookup) -> DataFrame:
    """Build co-occurrence entries with sentences as baskets, words as items and occurrence counts as values.

    Sentence IDs are non-deterministic, so materialize the entries before reading them more than once.
    """
    return (
        split_sentences(speeches, stop_list)
        .select(monotonically_increasing_id().alias("basket"), "words")
        .select("basket", inline(element_counts("words")))
        .selectExpr("basket", "element AS item", "double(occurrences) AS value")
    )


def count_word_pairs(
    cooccurrence: Cooccurrence, min_count: float = 1, slack: float = 0
) -> DataFrame:
    sums = cooccurrence.pair_sums(("product",), min_count, slack)
    return sums.selectExpr(
        "left AS left_word", "right AS right_word", "bigint(product) AS pair_count"
    )


def compute_pair_statistics(
    speeches: DataFrame,
    stop_list: Lookup,
    min_count: int = MIN_COUNT,
    both_sides: bool = False,
) -> DataFrame:
    """Return pairs with a count above ``min_count``, with their ``support`` and the left word's count and share.

    ``support`` is the pair's fraction of the total pair count, including rare pairs. A word's share is its fraction of
    all word occurrences. ``pba`` is ``support / left_share`` and may exceed 1 because the totals differ.
    ``both_sides`` adds the right word's count and share.
    """
    cooccurrence = Cooccurrence(count_sentence_words(speeches, stop_list))
    word_counts = broadcast_if_small(
        cooccurrence.entries.groupBy("item").agg(expr("bigint(sum(value))"))
    )
    pairs = count_word_pairs(cooccurrence, min_count + 1).selectExpr(
        "*", f"try_divide(pair_count, {cooccurrence.pair_total}D) AS support"
    )
    for side in ("left", "right") if both_sides else ("left",):
        pairs = pairs.join(
            word_counts.toDF(f"{side}_word", f"{side}_count"), f"{side}_word"
        ).selectExpr(
            *pairs.columns,
            f"{side}_count",
            f"try_divide({side}_count, {cooccurrence.value_total}D) AS {side}_share",
        )
    return pairs.selectExpr("*", "support / left_share AS pba")


def find_high_lift_pairs(
    speeches: DataFrame,
    stop_list: Lookup,
    min_count: int = MIN_COUNT,
    min_lift: float = MIN_LIFT,
    *,
    symmetric: bool,
) -> DataFrame:
    """Return the frequent pairs whose ``lift`` exceeds ``min_lift``.

    Lift is support divided by the product of both words' shares if ``symmetric`` is true, and by the square of the
    left word's share otherwise.
    """
    share_column = "right_share" if symmetric else "left_share"
    pairs = compute_pair_statistics(
        speeches, stop_list, min_count, both_sides=symmetric
    )
    return pairs.selectExpr(
        "*", f"support / (left_share * {share_column}) AS lift"
    ).filter(col("lift") > min_lift)


def find_heavy_hitter_pairs(
    speeches: DataFrame, stop_list: Lookup, error: float = 0.0001
) -> DataFrame:
    """Return every pair with support of at least ``2 * error``, and none with support below ``error``.

    In each sentence, the count of any pair containing a word is bounded by that word's count times the highest count
    of any other word. Pruning on this bound leaves at most ``1 / error`` candidate words, regardless of vocabulary
    size. Their pairs use lossy counting: an estimate never exceeds the true count and undercounts by at most
    ``error`` times the total pair count.
    """
    sentence_word_counts = split_sentences(speeches, stop_list).select(
        element_counts("words").alias("words")
    )
    sentence_word_counts = materialize(
        sentence_word_counts.selectExpr(
            "monotonically_increasing_id() AS basket", "words"
        )
    )
    entries = sentence_word_counts.selectExpr(
        "*",
        "aggregate(words.occurrences, 0L, (n, k) -> n + k) AS length",
        "array_max(words.occurrences) AS most",
    ).selectExpr("basket", "length", "most", "inline(words) AS (item, value)")
    bounds = materialize(
        entries.groupBy("item").agg(
            expr("sum(value * least(most, length - value)) AS bound"),
            expr("sum(value * (length - value)) AS with_any"),
        )
    )
    tolerance = error * bounds.selectExpr("coalesce(sum(with_any), 0) / 2").first()[0]
    candidates = bounds.filter(col("bound") >= 2 * tolerance).select("item")
    cooccurrence = Cooccurrence(
        join_lookup(entries, candidates, "item", "left_semi").selectExpr(
            "basket", "item", "double(value)"
        )
    )
    return count_word_pairs(
        cooccurrence, 1.5 * tolerance, slack=tolerance / 2
    ).withColumnRenamed("pair_count", "approx_count")


class PairCountStore:
    """Cumulative counts of all word pairs, including rare ones, across all ingested speeches."""

    def __init__(self, spark: SparkSession, store_dir: str, stop_list: Lookup):
        pairs_table = Table(
            "left_word string, right_word string, pair_count bigint",
            sum_by_key("left_word", "right_word"),
        )
        self._store = Store(
            spark, store_dir, pairs=pairs_table, speeches=Table("path string")
        )
        self._stop_list = stop_list

    def counts(self) -> DataFrame:
        return self._store.read("pairs")

    def frequent(self, min_count: int = MIN_COUNT) -> DataFrame:
        return self.counts().filter(col("pair_count") > min_count)

    def add(self, batch: DataFrame) -> None:
        """Add pair counts for new speeches, deduplicating by path. Counts and paths are committed together."""
        new_speeches = batch.dropDuplicates(["path"]).join(
            self._store.read("speeches"), "path", "left_anti"
        )
        new_speeches = materialize(new_speeches.select("path", "content"))
        cooccurrence = Cooccurrence(
            count_sentence_words(repartition_small_scan(new_speeches), self._stop_list)
        )
        self._store.apply(
            {
                "pairs": count_word_pairs(cooccurrence),
                "speeches": new_speeches.select("path"),
            }
        )
