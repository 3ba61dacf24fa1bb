import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from orecart.llm import jobs, mixing
from orecart.llm.tables import load
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, get_executed_plan


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while weights:
        unit_size = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if unit_size * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {
            name: unit_size * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_on_target(plan_df, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (_, text, source), count in Counter(map(tuple, rows)).items():
        sizes[source] += count * count_words(text)
        max_doc_sizes[source] = max(max_doc_sizes[source], count * count_words(text))
    targets = expected_targets(sizes)
    plan_rows = plan_df.collect()
    expected = [
        (doc_id, count_words(text), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in plan_rows], expected)
    for row in plan_rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_source_mix_meets_targets_without_python_udfs(spark, small_dir):
    plan_df = jobs.source_mix(spark, small_dir)
    assert_on_target(
        plan_df,
        load(spark, small_dir, "documents")
        .select("doc_id", "text", "source")
        .collect(),
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(plan_df))


def test_edge_case_mix_matches_plan_after_repartition(spark):
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["B", "a", "", "é", "\uffff", "🙂", None]
    rows = [
        (n, "w " * rng.randrange(400), rng.choice(sources)) for n in range(100, 400)
    ] + [(7, None, "wordless")]
    rows += [(doc_id, text, "hot") for doc_id, text in EDGE_CASE_TEXTS] + [
        (8, "two words", "tiny")
    ]
    df = documents(spark, rows, ", source string")
    plan_df = mixing.plan_mix(df)
    mixed_df = mixing.mix_sources(df.repartition(5))
    assert_on_target(plan_df, rows)
    assert mixed_df.columns == df.columns and set(mixed_df.collect()) <= set(
        df.collect()
    )
    assert_same_rows(
        mixed_df.select("doc_id"),
        [row[:1] for row in plan_df.collect() for _ in range(row.copies)],
    )


def test_sampling_is_weighted_by_priority_and_always_includes_highest(spark):
    priorities = [None, 1.0, 3.0, 100.0]
    rows = [(n, "one", "only", priorities[n % 4]) for n in range(8000)] + [
        (-1, "left out", "other", 1.0)
    ]
    config = mixing.MixConfig({"only": 1}, scale=0.45)
    plan_df = mixing.plan_mix(
        documents(spark, rows, ", source string, merit double"), config, col("merit")
    )
    counts = Counter(
        row.doc_id % 4 if row.source == "only" else None
        for row in plan_df.where("copies = 1").collect()
    )
    assert (counts[None], counts[0], counts[3], counts.total()) == (0, 0, 2000, 3601)
    assert counts[1] == pytest.approx(400, abs=60)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_plan_mix_handles_input_without_words(spark, rows):
    assert_on_target(mixing.plan_mix(documents(spark, rows, ", source string")), rows)
