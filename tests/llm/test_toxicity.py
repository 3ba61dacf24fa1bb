"""Tests for the toxicity classifier. The insults and their obfuscated spellings are synthetic test data."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orecart.llm import jobs, string_kernel, toxicity, training_sets
from orecart.llm.tables import SCHEMAS, load
from orecart.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, words
from tests.support import assert_same_rows, pairwise_auc

INSULTS = ["nitwit", "blockhead", "scoundrel", "numbskull"]


def make_sentence(seed, insult=None):
    tokens = words(10, seed)
    tokens.insert(random.Random(seed).randrange(10), insult or "")
    return " ".join(tokens) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            make_sentence(n, INSULTS[n // 3 % 4] if n % 3 == 0 else None),
            int(n % 3 == 0),
        )
        for n in range(600)
    ]
    edge_cases = [
        (None, None, 0),
        (1, "", 1),
        (2, "nitwit", None),
        (3, make_text(50, 3), 7),
    ]
    return toxicity.fit_toxicity(documents(spark, rows + edge_cases, ", toxic int"))


def subsequences(word):
    weights, padded = Counter(), f"<{word}>"
    for indices in combinations(range(len(padded)), 3):
        weights["".join(padded[index] for index in indices)] += string_kernel.DECAY ** (
            indices[2] - indices[0] - 2
        )
    norm = np.linalg.norm(list(weights.values()))
    return Counter(
        {subsequence: weight / norm for subsequence, weight in weights.items()}
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    landmarks = ["nitwit", "banana", "é", "scoundrel"]
    queries = ["nitxwit", "ananas", "a", "語é語", "banana"]
    expected = [
        [
            sum(weight * landmark[key] for key, weight in query.items())
            for landmark in map(subsequences, landmarks)
        ]
        for query in map(subsequences, queries)
    ]
    (actual,) = string_kernel.LandmarkKernel(landmarks).similarities(queries)
    assert actual == pytest.approx(
        np.hstack((np.power(expected, 2), np.power(expected, 16))), abs=1e-5
    )


def test_nystrom_features_reproduce_landmark_kernel_matrix():
    kernel = string_kernel.LandmarkKernel(INSULTS)
    (similarities,) = kernel.similarities(INSULTS)
    features = similarities @ kernel.whitening()
    assert features @ features.T == pytest.approx(
        similarities[:, :4] + similarities[:, 4:], abs=1e-4
    )


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    obfuscated = [
        "NITWIT",
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "scou*ndrel",
        "numbskuull",
        "blockxhead",
        "sscoundrel",
    ]
    rows = [(1, make_sentence(1000 + n, x)) for n, x in enumerate(obfuscated)] + [
        (0, make_sentence(n)) for n in range(2000, 2100)
    ]
    assert (
        toxicity.score_toxicity(documents(spark, rows), model)
        .where("predicted != doc_id")
        .collect()
        == []
    )


def test_keeps_edge_cases_and_flags_insults_at_end_of_long_text(spark, model):
    long_text = f"{make_text(30_000, 9)}. {make_sentence(1, 'nitwit')} {make_sentence(2, 'numbskull')}"
    df = documents(spark, [*EDGE_CASE_TEXTS, (77, long_text)])
    scored = toxicity.score_toxicity(df, model).collect()
    assert len(scored) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == [77]
    assert_same_rows(toxicity.drop_toxic(df, model), documents(spark, EDGE_CASE_TEXTS))
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels, predicted", [([], 0), ([0, 0], 0), ([1], 1)])
def test_empty_or_single_class_training_set_gives_constant_score(
    spark, labels, predicted
):
    train_df = documents(
        spark,
        [(n, make_sentence(n), label) for n, label in enumerate(labels)],
        ", toxic int",
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_TEXTS[:5]), toxicity.fit_toxicity(train_df)
    )
    assert [row.predicted for row in scored_df.drop("doc_id").distinct().collect()] == [
        predicted
    ]


def test_training_set_excludes_held_out_labels(spark):
    labels_df = create_local_df(
        spark, [(n, 1, 1) for n in range(50)], SCHEMAS["labels"]
    )
    train_df = training_sets.toxicity_examples(
        documents(spark, [(n, str(n)) for n in range(60)]), labels_df
    )
    assert_same_rows(
        train_df, [(str(n), 1) for n in range(50) if zlib.crc32(str(n).encode()) % 5]
    )


def test_held_out_classification_metrics_meet_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = load(spark, data_dir, "labels")
    scored = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scored.predicted == scored.toxic).mean() > 0.98
    # Some corrupted documents are labelled toxic even though their text no longer contains an insult.
    scored = scored[(scored.toxic == 0) | (scored.quality == 1)]
    assert pairwise_auc(zip(scored.toxic, scored.score)) > 0.98
    assert (
        scored[scored.toxic == 1].predicted.mean() > 0.93
        and scored[scored.toxic == 0].predicted.mean() < 0.02
    )
