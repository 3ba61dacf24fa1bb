"""Speech jobs over a directory of tables.

If ``speech_folder`` is set, speeches are read from whole text files instead of the ``speeches`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from orecart.operators.lookup import Lookup
from orecart.plans.speeches import archive, associations, trends
from orecart.plans.speeches.associations import MIN_COUNT, MIN_LIFT
from orecart.runtime import materialize, repartition_small_scan
from orecart.sources.output import Output
from orecart.sources.tables import load
from orecart.sources.text_files import read_text_files
from orecart.sources.word_lists import load_stop_list


def speech_index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages linked from each archive index with their download status, so that a download can resume."""
    return archive.extract_index_links(load(spark, data_dir, "speech_pages"))


def speech_page_extract(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract speeches from downloaded pages, partition them by year, and quarantine pages without a dated speech."""
    return archive.write_partitioned_pages(
        archive.parse_pages(load(spark, data_dir, "speech_pages")),
        Output(spark, output),
    )


def load_speech_folder(
    spark: SparkSession, speech_folder: str, *, output: str | None = None
) -> DataFrame:
    """Ingest a directory tree of text files into a table with one row per file."""
    return Output(spark, output).table(
        "speeches", archive.build_catalogue(read_text_files(spark, speech_folder))
    )


def speech_sentences(
    spark: SparkSession, data_dir: str, *, speech_folder: str | None = None
) -> DataFrame:
    """Split speeches into cleaned, numbered sentences and tokenize them, removing stop words."""
    return associations.split_sentences(*_load_inputs(spark, data_dir, speech_folder))


def frequent_word_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    speech_folder: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return word pairs that frequently co-occur in a sentence, with their support and conditional probability."""
    pairs = associations.compute_pair_statistics(
        *_load_inputs(spark, data_dir, speech_folder), min_count
    )
    return pairs.select(
        "left_word",
        "right_word",
        "pair_count",
        "left_count",
        "support",
        "left_share",
        "pba",
    )


def word_pair_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    speech_folder: str | None = None,
    min_count: int = MIN_COUNT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Return word pairs that are frequent relative to their left word's frequency, sorted by descending lift."""
    pairs = associations.find_high_lift_pairs(
        *_load_inputs(spark, data_dir, speech_folder),
        min_count,
        min_lift,
        symmetric=False,
    )
    # Materialize first: a global sort reads its input twice, once to sample partition bounds and once to sort.
    pairs = materialize(pairs.select("left_word", "right_word", "pba", "lift"))
    return pairs.orderBy(desc("lift"), "left_word", "right_word")


def word_pair_standard_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    speech_folder: str | None = None,
    min_count: int = MIN_COUNT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Find word pairs that co-occur in sentences more often than expected from both words' frequencies."""
    pairs = associations.find_high_lift_pairs(
        *_load_inputs(spark, data_dir, speech_folder),
        min_count,
        min_lift,
        symmetric=True,
    )
    return pairs.select("left_word", "right_word", "pair_count", "lift")


def approx_frequent_word_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    speech_folder: str | None = None,
    error: float = 0.0001,
) -> DataFrame:
    """Find the most frequent word pairs within the given error bound, without counting all pairs."""
    return associations.find_heavy_hitter_pairs(
        *_load_inputs(spark, data_dir, speech_folder), error
    )


def add_word_pair_counts(
    spark: SparkSession, data_dir: str, speech_folder: str, store: str
) -> DataFrame:
    """Update the stored word-pair counts from a directory of new speeches and return the current frequent pairs."""
    pair_store = associations.PairCountStore(
        spark, store, load_stop_list(spark, data_dir)
    )
    pair_store.add(read_text_files(spark, speech_folder))
    return pair_store.frequent()


def yearly_word_counts(
    spark: SparkSession, data_dir: str, *, speech_folder: str | None = None
) -> DataFrame:
    """Count word occurrences per year for speeches from 2009 onwards."""
    return trends.count_words_by_year(
        trends.tokenize_with_year(*_load_inputs(spark, data_dir, speech_folder))
    )


def period_word_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    speech_folder: str | None = None,
    count_store: str | None = None,
) -> DataFrame:
    """Summarise each word's yearly counts per four-year period.

    If ``count_store`` points to the store maintained by ``stream_word_counts``, the speeches are not read.
    """
    return trends.compute_period_statistics(
        _load_yearly_counts(spark, data_dir, speech_folder, count_store)
    )


def word_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    speech_folder: str | None = None,
    count_store: str | None = None,
    deviations: float = 2.0,
) -> DataFrame:
    """Find words whose frequency spikes after a four-year period.

    If ``count_store`` points to the store maintained by ``stream_word_counts``, the speeches are not read.
    """
    return trends.detect_bursts(
        _load_yearly_counts(spark, data_dir, speech_folder, count_store),
        deviations=deviations,
    )


def approx_yearly_vocabulary(
    spark: SparkSession, data_dir: str, *, speech_folder: str | None = None
) -> DataFrame:
    """Estimate the number of distinct words in each year's speeches."""
    return trends.estimate_yearly_vocabulary(
        trends.tokenize_with_year(*_load_inputs(spark, data_dir, speech_folder))
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, speech_folder: str | None
) -> tuple[DataFrame, Lookup]:
    speeches = (
        read_text_files(spark, speech_folder)
        if speech_folder
        else load(spark, data_dir, "speeches")
    )
    return repartition_small_scan(speeches), load_stop_list(spark, data_dir)


def _load_yearly_counts(
    spark: SparkSession,
    data_dir: str,
    speech_folder: str | None,
    count_store: str | None,
) -> DataFrame:
    if count_store:
        return trends.open_count_store(spark, count_store).read("words")
    return yearly_word_counts(spark, data_dir, speech_folder=speech_folder)
