import math
import random
from collections import Counter
from itertools import combinations
from statistics import median_low

import numpy as np
import pytest

from orecart.llm import components, jobs, near_dedup, shingles
from orecart.llm.tables import load
from orecart.session import temporary_settings
from orecart.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_same_rows


def brute_force(rows, threshold=0.8):
    texts = [(text or "").lower().encode().split() for _, text in rows]
    bags = [
        Counter(
            tuple(text[start : start + 5]) for start in range(max(len(text) - 4, 1))
        )
        for text in texts
    ]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    idf = {
        shingle: 1 + math.log((1 + len(rows)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    medians = [median_low(idf[shingle] for shingle in bag) for bag in bags]
    vectors = [
        {shingle: count * min(idf[shingle], median) for shingle, count in bag.items()}
        for bag, median in zip(bags, medians)
    ]
    totals = [sum(vector.values()) for vector in vectors]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        common = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b].keys()
        )
        if common >= threshold * (totals[a] + totals[b] - common):
            for index in (merged := clusters[a] | clusters[b]):
                clusters[index] = merged
    for index, members in enumerate(clusters):
        canonical = min(
            members,
            key=lambda member: (rows[member][0] is None, rows[member][0] or 0, member),
        )
        yield rows[index][0], rows[canonical][0], len(members), index == canonical


def apply_random_edits(original, num_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"new{rng.randrange(10**6)}"
    return edited


def max_generated_rows(df):
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return max(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if node.nodeName() == "Generate"
    )


def test_job_matches_brute_force(spark, tiny_dir):
    rows = load(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(jobs.near_duplicate_classes(spark, tiny_dir), brute_force(rows))


def test_large_cluster_chain_and_edge_cases_match_brute_force(spark):
    cluster = [apply_random_edits(words(400, 1), n % 9, n) for n in range(150)]
    variants = [
        apply_random_edits(text, 2, 1000 + n) for n, text in enumerate(cluster[::4])
    ]
    chain = [words(300, 2)]
    for n in range(25):
        chain.append(apply_random_edits(chain[-1], 4, 2000 + n))
    texts = [" ".join(text) for text in cluster + variants + chain] + [
        " ".join(chain[0]).upper()
    ]
    rows = [
        *zip(random.Random(3).sample(range(100, 1000), len(texts)), texts),
        *EDGE_CASE_TEXTS,
    ]
    expected = list(brute_force(rows))
    assert {size for *_, size, _ in expected} == {
        1,
        3,
        len(chain) + 1,
        len(cluster) + len(variants),
    }
    assert_same_rows(near_dedup.find_near_duplicates(documents(spark, rows)), expected)


def test_borderline_members_of_large_cluster_match_brute_force(spark):
    cluster = [apply_random_edits(words(400, 1), n % 15, n) for n in range(150)]
    variants = [
        apply_random_edits(text, 2, 1000 + n) for n, text in enumerate(cluster[::4])
    ]
    rows = list(enumerate(map(" ".join, cluster + variants)))
    expected = list(brute_force(rows))
    assert {1, 2} < {size for *_, size, _ in expected} and max(
        size for *_, size, _ in expected
    ) > 50
    assert_same_rows(near_dedup.find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize("copies", [2, 300])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    original = words(400, 1)
    cluster = [original, *(apply_random_edits(original, 6, n) for n in range(copies))]
    non_duplicates = [words(300, 1000 + n) + original[:100] for n in range(50)]
    rows = list(enumerate(map(" ".join, cluster + non_duplicates)))
    clusters_df = near_dedup.find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(
        clusters_df,
        [(doc_id, 0 if doc_id < len(cluster) else doc_id) for doc_id, _ in rows],
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_verified = near_dedup._verified

    def spy_verified(candidates_df, profiles, threshold):
        pair_counts.append(
            candidates_df.select("node", "other.node").distinct().count()
        )
        return original_verified(candidates_df, profiles, threshold)

    monkeypatch.setattr(near_dedup, "_verified", spy_verified)
    copies = [apply_random_edits(words(150, 1), n % 7, n) for n in range(150)]
    rows = list(enumerate(map(" ".join, copies + [text[:-1] for text in copies])))
    assert_same_rows(
        near_dedup.find_near_duplicates(documents(spark, rows)), brute_force(rows)
    )
    assert sum(pair_counts) < 20 * len(rows)


def test_near_duplicates_of_different_lengths_match_brute_force(spark):
    rng, original = random.Random(6), words(200, 1)
    truncated = [
        original[rng.randrange(40) : 200 - rng.randrange(40)] for _ in range(200)
    ]
    rows = list(
        enumerate(
            " ".join(apply_random_edits(text, 1 + n % 3, n))
            for n, text in enumerate(truncated)
        )
    )
    assert_same_rows(
        near_dedup.find_near_duplicates(documents(spark, rows)), brute_force(rows)
    )


def test_shingles_are_not_exploded_for_lengths_without_candidates(spark, monkeypatch):
    generated_counts = []
    original_across_camps = near_dedup._across_camps

    def spy_across_camps(*args):
        candidates_df = original_across_camps(*args)
        generated_counts.append(max_generated_rows(candidates_df.select("node")))
        return candidates_df

    monkeypatch.setattr(near_dedup, "_across_camps", spy_across_camps)
    copies = [
        apply_random_edits(words(150, 1), 4, n) + words(n % 30, 100 + n)
        for n in range(100)
    ]
    rows = list(
        enumerate(
            map(" ".join, [words(150, 1), *copies, *(text[1:] for text in copies)])
        )
    )
    assert_same_rows(
        near_dedup.find_near_duplicates(documents(spark, rows)), brute_force(rows)
    )
    assert generated_counts[0] < 5 * len(rows)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    df = documents(spark, EDGE_CASE_TEXTS)
    deduped_df = near_dedup.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and set(deduped_df.collect()) <= set(
        df.collect()
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force(EDGE_CASE_TEXTS) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_signature_collision_rate_approximates_weighted_jaccard(spread):
    rng, num_samples = np.random.default_rng(4), 4000
    keys = np.arange(300, dtype=np.uint64)
    weights = rng.lognormal(1, 1, 300).astype(np.float32)
    first = (keys, weights)
    second = (
        keys[20:],
        (weights * rng.lognormal(0, spread, 300).astype(np.float32))[20:],
    )
    sampler = shingles.WeightedSampler(num_samples, 0)
    similarity = shingles.weighted_jaccard(first, second)
    collision_rate = np.mean(sampler.signature(*first) == sampler.signature(*second))
    assert collision_rate == pytest.approx(
        similarity, abs=4 * math.sqrt(0.25 / num_samples)
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert_same_rows(
        components.find_component_roots(
            create_local_df(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )
