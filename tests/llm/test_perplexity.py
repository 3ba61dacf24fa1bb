import math
from collections import Counter, defaultdict

import pytest

from orecart.llm import jobs, perplexity, training_sets
from orecart.llm.tables import load
from orecart.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text
from tests.support import assert_same_rows


def extract_ngrams(text, order):
    data = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [data[start : start + order] for start in range(len(data) - order + 1)]


def build_reference_model(texts, order):
    """Return a pure-Python n-gram probability function using interpolated modified Kneser-Ney smoothing."""
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    discounted = {}
    totals = Counter()
    backoff = defaultdict(float)
    for _ in range(order):
        counts_of_counts = Counter(counts.values())
        discounts = perplexity.estimate_discounts(
            *(counts_of_counts[frequency] for frequency in (1, 2, 3, 4))
        )
        for ngram, count in counts.items():
            discounted[ngram] = count - discounts[min(count, 3) - 1]
            totals[ngram[:-1]] += count
            backoff[ngram[:-1]] += count - discounted[ngram]
        counts = Counter(ngram[1:] for ngram in counts)

    def prob(ngram):
        if not ngram:
            return 1 / 255
        p_lower, context = prob(ngram[1:]), ngram[:-1]
        return (
            (discounted.get(ngram, 0) + backoff[context] * p_lower) / totals[context]
            if totals[context]
            else p_lower
        )

    return prob


def test_estimates_discounts_from_counts_of_counts():
    assert perplexity.estimate_discounts(100, 50, 30, 15) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert (
        perplexity.estimate_discounts(5, 0, 0, 0)
        == perplexity.estimate_discounts(9, 1, 50, 1)
        == perplexity.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("context", [b"\xff\xff", b"ba", b"a ", b"??"])
def test_reference_model_probabilities_sum_to_one(context):
    prob = build_reference_model([make_text(200, 1)], 3)
    assert sum(prob(context + bytes([byte])) for byte in range(255)) == pytest.approx(1)


@pytest.mark.parametrize("order, passes", [(1, 1), (5, 2), (7, 1)])
def test_edge_case_perplexities_match_reference_model(spark, order, passes):
    train_rows = [(n, make_text(80, 100 + n)) for n in range(20)] + EDGE_CASE_TEXTS[:6]
    prob = build_reference_model([text for _, text in train_rows], order)
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_TEXTS]
    expected = []
    for doc_id, text, _ in rows:
        ngrams = extract_ngrams(text, order)
        expected.append(
            (
                doc_id,
                None,
                len(ngrams) - 1,
                math.exp(-sum(math.log(prob(x)) for x in ngrams) / len(ngrams)),
            )
        )
    model = perplexity.fit_language_model(documents(spark, train_rows), order)
    assert_same_rows(
        perplexity.compute_perplexities(
            documents(spark, rows, ", lang string"), model, passes
        ),
        expected,
        1e-5,
    )


def test_per_language_quantile_filter_drops_mostly_low_quality_documents(
    spark, small_dir
):
    labels_df = load(spark, small_dir, "labels")
    scored = (
        jobs.perplexity_quality(spark, small_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert len(scored) == 1000
    for _, group in scored.groupby("lang"):
        quantile = sorted(group.perplexity)[
            math.ceil(group.quality.mean() * len(group)) - 1
        ]
        assert (
            quantile
            <= group.threshold.min()
            == group.threshold.max()
            <= quantile * 1.0002
        )
        assert (group.kept == (group.perplexity <= group.threshold)).all()
    assert (
        scored[scored.quality == 0].kept.mean() < 0.15
        and scored[scored.quality == 1].kept.mean() > 0.97
    )


def test_keep_fraction_is_per_language_unless_too_few_labels(spark):
    languages = ["en", None, "de", "fr"]
    df = documents(
        spark,
        [(n, make_text(8, n), languages[n // 40]) for n in range(160)],
        ", lang string",
    )
    labels = [(n, int(n < 10)) for n in range(20)] + [(n, 1) for n in range(40, 60)]
    labels += [(40, 0), (41, 1), (60, None), (80, 0)]
    fractions = training_sets.trusted_fraction_by_language(
        df, create_local_df(spark, labels, "doc_id bigint, quality int")
    )
    model = perplexity.fit_language_model(df, order=2)
    filtered_df = perplexity.flag_by_perplexity(
        df, model, passes=1, language_shares=fractions
    ).where("kept")
    assert_same_rows(
        filtered_df.groupBy("lang").count(),
        [("en", 20), (None, 38), ("de", 36), ("fr", 36)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None), (1, "a", None), (None, None, "en")]]
)
def test_empty_training_set_keeps_all_documents_with_equal_perplexity(spark, rows):
    model = perplexity.fit_language_model(documents(spark, []))
    scored_df = perplexity.flag_by_perplexity(
        documents(spark, rows, ", lang string"), model, 0.5, passes=1
    )
    assert_same_rows(
        scored_df.select("doc_id", "perplexity", "kept"),
        [(row[0], 255.0, True) for row in rows],
    )
