"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only native Spark expressions.

Each source is first repeated in full as many times as its target allows. The remainder is sampled without replacement,
with inclusion probability proportional to document priority. Documents whose probability reaches 1 are always included.
The others are ranked by their random odds divided by their inclusion odds, and selected in that order until the sample
reaches its fixed size, measured in words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from orecart.functions.draws import uniform
from orecart.llm import documents as docs
from orecart.llm.staging import stage_to_parquet, with_prefix_sums
from orecart.operators.joins import join_lookup


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight (0 if unlisted) or a sequence assigned round-robin to the
    sources in code point order, nulls last.

    A budget of ``scale`` times the total word count is split among the sources by weight. Each source is capped at
    ``max_repeats`` times its own word count, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    priority: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
    ``copies``. Sizes are counts of words separated by ASCII whitespace.

    ``priority`` is an expression over ``documents`` and defaults to the size. Documents with a null or non-positive
    priority are sampled last. Documents are never split, so a source misses its target by at most half a document.

    Null and empty texts have no words and are only included in full copies of their source. A null source forms its
    own group, and null ids are preserved. Duplicate rows are sampled together, and the result is deterministic.
    Other columns are ignored, and empty input produces empty output.
    """
    plan = _compute_copy_counts(documents, config, priority).withColumn(
        "repeat", explode(sequence(lit(1), "rows"))
    )
    selected_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        selected_words,
        "origin.source",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    priority: Column | None = None,
) -> DataFrame:
    """Replicate each row, with all its columns, according to its copy count in ``plan_mix``."""
    copy_counts = stage_to_parquet(
        _compute_copy_counts(documents, config, priority)
        .filter("copies > 0")
        .select("origin", "key", "copies")
    )
    selected = documents.select(
        _source_key(), docs.key(), struct("*").alias("row")
    ).join(copy_counts, ["origin", "key"])
    return selected.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _source_key() -> Column:
    return struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("source")
    ).alias("origin")


def _compute_copy_counts(
    documents: DataFrame, config: MixConfig, priority: Column | None
) -> DataFrame:
    word_count = regexp_count(docs.text(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    clamped_priority = (
        lit(None)
        if priority is None
        else greatest(nanvl(priority.cast("double"), lit(0.0)), lit(0.0))
    )
    doc_sizes = documents.select(
        _source_key(),
        docs.key(),
        word_count.alias("size"),
        clamped_priority.cast("double").alias("priority"),
    )
    sampling_units = doc_sizes.groupBy("origin", "key", "size").agg(
        count("*").alias("rows"),
        F.sum("size").alias("words"),
        F.max(coalesce("priority", "size")).alias("priority"),
    )
    sampling_units = stage_to_parquet(sampling_units)

    sources = _with_source_targets(
        stage_to_parquet(
            sampling_units.groupBy("origin").agg(F.sum("words").alias("source_size"))
        ),
        config,
    )
    sources = sources.withColumn(
        "whole", zeroifnull(floor(try_divide("target", "source_size")))
    )
    sources = stage_to_parquet(
        sources.withColumn("rest", col("target") - col("whole") * col("source_size"))
    )

    priority_groups = sampling_units.groupBy("origin", "priority").agg(
        F.sum("words").alias("limit")
    )
    priority_groups = priority_groups.selectExpr(
        "origin AS pool", "limit", "limit * priority AS slope"
    )
    levels = _solve_water_filling(
        priority_groups, sources.selectExpr("origin AS pool", "rest AS amount")
    ).toDF("origin", "level")
    sampling_units = join_lookup(
        sampling_units, sources.join(levels, "origin", "left"), "origin"
    )

    inclusion_prob = least(zeroifnull("level") * col("priority"), lit(1.0))
    draw = uniform(["key"], config.seed, "mix")
    rank = when(
        inclusion_prob > 0, draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
    ).otherwise(float("inf"))
    ranked = sampling_units.withColumns({"rank": rank, "draw": draw})
    ranked = with_prefix_sums(
        ranked, "origin", ["rank", "draw", "key"], before=col("words")
    )
    is_sampled = (col("words") > 0) & (col("before") + col("words") / 2 < col("rest"))
    return ranked.withColumn(
        "copies", (col("whole") + is_sampled.cast("int")).cast("int")
    )


def _with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count. Scales to any number of sources."""
    sources = sources.withColumn("pool", lit(0))
    if isinstance(config.weights, Mapping):
        weight_cases = [
            when(col("origin.source").eqNullSafe(name), float(x))
            for name, x in config.weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        sources = with_prefix_sums(sources, "pool", ["origin"], position=lit(1))
        weight = lit([float(x) for x in config.weights])[
            col("position") % len(config.weights)
        ]
    sources = stage_to_parquet(
        sources.withColumns(
            {"slope": weight, "limit": col("source_size") * config.max_repeats}
        )
    )
    solution = _solve_water_filling(
        sources,
        sources.groupBy("pool").agg(
            (F.sum("source_size") * config.scale).alias("amount")
        ),
    ).first()
    target = least(
        col("limit").cast("double"),
        col("slope") * (solution.level if solution else 0.0),
    )
    return sources.select("origin", "source_size", target.alias("target"))


def _solve_water_filling(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``pool``, find the ``level`` at which ``min(limit, level * slope)`` sums to ``amount`` over its items.

    Items saturate in order of ``limit / slope``. Assuming that exactly the items before a given one are saturated
    yields a lower bound on the level. The bound is tight for one item, so the maximum is the solution.
    """
    items = items.filter("slope > 0").select("pool", "limit", "slope")
    saturation_desc = [(col("limit") / col("slope")).desc()]
    items = with_prefix_sums(
        items,
        "pool",
        saturation_desc,
        later_limits=col("limit"),
        later_slopes=col("slope"),
    )
    pool_totals = (
        items.groupBy("pool").agg(F.sum("limit").alias("limits")).join(budgets, "pool")
    )
    level = expr("(amount - (limits - later_limits - limit)) / (later_slopes + slope)")
    return (
        join_lookup(items, pool_totals, "pool")
        .groupBy("pool")
        .agg(F.max(level).alias("level"))
    )
