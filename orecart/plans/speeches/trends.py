"""Yearly word frequency trends."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_agg, hll_sketch_estimate, inline

from orecart.functions.arrays import element_counts
from orecart.functions.text import SPEECH_WORDS, extract_year_from_path, tokenize
from orecart.operators.lookup import Lookup
from orecart.sources.store import Store, Table, sum_by_key

FIRST_YEAR = 2009

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class Periods:
    """Consecutive multi-year periods. By default, 2009 through 2012 is labelled '2009-2013' and compared with 2014."""

    first_year: int = FIRST_YEAR
    length: int = 4
    count: int = 4
    gap: int = 1


def tokenize_with_year(
    speeches: DataFrame, stop_list: Lookup, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return each speech's ``year`` and ``words``, excluding stop words.

    Only speeches whose file name contains a year of ``first_year`` or later are included.
    """
    tokenized = speeches.select(
        extract_year_from_path("path").alias("year"),
        tokenize("content", SPEECH_WORDS).alias("words"),
    )
    return stop_list.unlisted(
        tokenized.filter(col("year") >= first_year), "words", "words"
    )


def count_words_by_year(tokenized: DataFrame) -> DataFrame:
    """Count word occurrences per year in the output of ``tokenize_with_year``."""
    return (
        _occurrences(tokenized)
        .groupBy("year", "word")
        .agg(F.count("*").alias("word_count"))
    )


def compute_yearly_frequencies(tokenized: DataFrame) -> DataFrame:
    """Return the same counts as ``count_words_by_year``, plus the number of speeches containing each word."""
    speech_word_counts = tokenized.select(
        "year", inline(element_counts("words")).alias("word", "occurrences")
    )
    agg_exprs = F.sum("occurrences").alias("word_count"), F.count("*").alias(
        "n_speeches"
    )
    return speech_word_counts.groupBy("year", "word").agg(*agg_exprs)


def open_count_store(spark: SparkSession, store_dir: str) -> Store:
    """Open the store whose ``words`` table accumulates ``compute_yearly_frequencies`` results as speeches arrive."""
    words_table = Table(
        "year int, word string, word_count bigint, n_speeches bigint",
        sum_by_key("year", "word"),
    )
    return Store(spark, store_dir, words=words_table)


def estimate_yearly_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return each year's total and approximate distinct word counts. Only fixed-size sketches are shuffled."""
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("word", SKETCH_PRECISION))
    return (
        _occurrences(tokenized)
        .groupBy("year")
        .agg(F.count("*").alias("n_words"), approx_distinct.alias("approx_distinct"))
    )


def compute_period_statistics(
    counts: DataFrame, periods: Periods = Periods()
) -> DataFrame:
    """Return the yearly counts per word and period, with their mean and standard deviation.

    Years in which the word does not occur are excluded.
    """
    return _summarise_counts(_assign_periods(counts, periods)).select(
        "word", "period", "year_counts", "avg_count", "stddev_count"
    )


def detect_bursts(
    counts: DataFrame, periods: Periods = Periods(), deviations: float = 2.0
) -> DataFrame:
    """Find words whose follow-up year count is more than ``deviations`` standard deviations above the period mean.

    A follow-up year's count is assigned to both its own period and the period it follows. This allows a single
    aggregation instead of joining the counts back to their summary.
    """
    follow_up_distance = periods.length + periods.gap
    return (
        _summarise_counts(
            _assign_periods(counts, periods, follow_up_distance=follow_up_distance)
        )
        .filter(f"next_count > avg_count + {float(deviations)}D * stddev_count")
        .selectExpr(
            "word",
            "period",
            f"start + {follow_up_distance} AS next_year",
            "avg_count",
            "stddev_count",
            "next_count",
        )
    )


def _occurrences(tokenized: DataFrame) -> DataFrame:
    # A plain explode would make Spark tokenize twice, once just to filter out empty speeches.
    return tokenized.selectExpr("year", "explode_outer(words) AS word").filter(
        "word IS NOT NULL"
    )


def _assign_periods(
    counts: DataFrame, periods: Periods, follow_up_distance: int | None = None
) -> DataFrame:
    first_year = periods.first_year
    length = periods.length
    period_structs = [
        f"struct(year - pmod(year - {first_year}, {length}) AS start, false AS follows)"
    ]
    if follow_up_distance is not None:
        period_structs.append(
            f"struct(year - {follow_up_distance} AS start, true AS follows)"
        )
    return (
        counts.selectExpr("*", f"inline(array({', '.join(period_structs)}))")
        .filter(
            col("start").isin(
                *range(first_year, first_year + length * periods.count, length)
            )
        )
        .selectExpr("*", f"concat(start, '-', start + {length}) AS period")
    )


def _summarise_counts(counts: DataFrame) -> DataFrame:
    """Aggregate yearly counts by word and period.

    If a word occurs in only one year, that count is used as its standard deviation to raise the burst threshold.
    """
    period_filter = "FILTER (WHERE NOT follows)"
    stddev_expr = f"round(stddev_pop(word_count) {period_filter}, 2)"
    return counts.groupBy("word", "start", "period").agg(
        expr(
            f"sort_array(collect_list(struct(year, word_count)) {period_filter}).word_count AS year_counts"
        ),
        expr(f"avg(word_count) {period_filter} AS avg_count"),
        expr(
            f"if(count(*) {period_filter} > 1, {stddev_expr}, max(word_count) {period_filter}) AS stddev_count"
        ),
        expr("max(word_count) FILTER (WHERE follows) AS next_count"),
    )
