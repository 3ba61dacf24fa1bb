"""A character n-gram language detector that is trained on labelled texts and reports when no language matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
)

from orecart.operators.joins import join_lookup
from orecart.runtime import materialize

NGRAM_LENGTH = 4

# A language profile holds the most frequent n-grams, enough to cover this fraction of the language's text.
PROFILE_COVERAGE = 0.95

# A language matches a text if its profile contains at least this fraction of the text's n-grams.
MIN_MATCH_SCORE = 0.55

PROFILE_SCHEMA = "gram string, lang string, weight bigint"

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"


def fit_language_profiles(labelled_df: DataFrame) -> DataFrame:
    """Build profiles (``PROFILE_SCHEMA``) from ``text`` and ``lang`` columns. Each language is fitted independently.

    ``weight`` is a log frequency scaled by 1000 and stored as an integer, so sums do not depend on row order.
    """
    counts = materialize(
        _extract_ngrams(labelled_df.filter("lang IS NOT NULL"), "text", "lang")
        .groupBy("lang", "gram")
        .count()
    )
    lang_window = Window.partitionBy("lang")
    total = F.sum("mass").over(lang_window)
    preceding_mass = F.sum("mass").over(lang_window.orderBy(desc("count"))) - col(
        "mass"
    )
    histogram = counts.groupBy("lang", "count").agg(F.sum("count").alias("mass"))
    histogram = histogram.withColumns(
        {"total": total, "before": preceding_mass}
    ).filter(f"before < {PROFILE_COVERAGE} * total")
    thresholds = histogram.groupBy("lang", "total").agg(F.min("count").alias("least"))
    frequent_ngrams = join_lookup(counts, thresholds, "lang").filter("count >= least")
    return frequent_ngrams.selectExpr(
        "gram", "lang", "bigint(1000 * ln(1 + 1e6 * count / total)) AS weight"
    )


def with_candidate_languages(
    df: DataFrame, text_col: str, profiles: DataFrame
) -> DataFrame:
    """Add ``languages``: all matching languages, most likely first, or null if the text has no letters."""
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    ngram_lookup = profiles.groupBy("gram").agg(
        collect_list(struct("lang", "weight")).alias("uses")
    )
    matches = join_lookup(
        _extract_ngrams(indexed_df, text_col, "_row"), ngram_lookup, "gram", "left"
    ).select("_row", posexplode_outer("uses"))
    agg_exprs = (
        "count(*) AS hits",
        "-sum(col.weight) AS doubt",
        "count_if(coalesce(pos, 0) = 0) AS grams",
    )
    scores = (
        matches.groupBy("_row", "col.lang").agg(*map(expr, agg_exprs)).groupBy("_row")
    )
    sorted_candidates = sort_array(collect_list(struct("doubt", "lang", "hits")))
    ranked_df = scores.agg(
        sorted_candidates.alias("found"), F.sum("grams").alias("grams")
    )
    languages_expr = f"filter(found, x -> x.lang IS NOT NULL AND x.hits >= {MIN_MATCH_SCORE} * grams).lang AS languages"
    return (
        indexed_df.drop("languages")
        .join(ranked_df.selectExpr("_row", languages_expr), "_row", "left")
        .drop("_row")
    )


def top_language_expr(languages_col: str = "languages") -> str:
    """Return SQL that selects the top language, or 'und' if none matches, or 'no' if the text has no letters."""
    return f"nvl2({languages_col}, coalesce(get({languages_col}, 0), 'und'), 'no')"


def _extract_ngrams(df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Extract the character n-grams of each space-padded word. A word too short for a full n-gram is emitted whole."""
    words_df = df.select(
        key_col,
        explode(regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0)).alias(
            "word"
        ),
    )
    starts_expr = (
        f"explode(sequence(1, greatest(length(word) + 3 - {NGRAM_LENGTH}, 1))) AS start"
    )
    padded_df = words_df.selectExpr(
        key_col, "concat(' ', word, ' ') AS marked", starts_expr
    )
    return padded_df.selectExpr(
        key_col, f"substring(marked, start, {NGRAM_LENGTH}) AS gram"
    )
