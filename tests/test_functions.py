import re
from collections import Counter

from pyspark.sql.functions import col, length, transform

from orecart.functions import arrays, draws, numbers, text
from orecart.sources.tables import create_local_df
from tests.support import assert_binomial


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_local_df(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {"1.5": 1.5, " -2e-3\n": -0.002, "+.5": 0.5, "7.": 7.0}
    cases |= dict.fromkeys(
        ["NaN", "inf", "1e999", "1d", "0x1p3", "1,5", "", ".", "n/a", None]
    )
    assert evaluate(spark, numbers.parse_number("x"), cases) == list(cases.values())


def test_extracts_year_from_end_of_file_name(spark):
    cases = {"texts/2009.txt": 2009, "0007.csv": 7, "x12345.txt": 2345}
    cases |= dict.fromkeys(
        ["009.txt", "2017.text", "2009-draft.txt", "+123.txt", "٢٠٠٩.txt", ""]
    )
    assert evaluate(spark, text.extract_year_from_path("x"), cases) == list(
        cases.values()
    )


def test_tweet_normalization_matches_reference_regexes(spark):
    patterns = (
        r"\[.*?\]",
        r"https?://\S+|www\.\S+",
        r"<.*?>+",
        r"\w*\d\w*",
        r"@[A-Za-z0-9]+",
        r"\W",
    )
    tweets = [
        "a1b _2 x_y é3z 4",
        "@ab1 @ab_c #Tag <i>>x",
        "[a][b\n] www.x.example/y z",
        "\N{FIRE}\tA\N{FIRE}\N{FIRE}b",
    ]
    expected = tweets
    for pattern in patterns:
        expected = [re.sub(pattern, " ", tweet, flags=re.ASCII) for tweet in expected]
    assert evaluate(spark, text.normalize("x", text.TWEET), tweets) == [
        tweet.strip().lower() for tweet in expected
    ]


def test_normalize_preserves_very_long_word(spark):
    assert evaluate(
        spark, length(text.normalize("x", text.TWEET)), ["a" * 500_000]
    ) == [500_000]


def test_split_treats_separator_as_literal(spark):
    assert evaluate(spark, text.pieces("x", "|"), ["a| b||a|", "", None]) == [
        ["a", " b", "a"],
        [],
        [],
    ]


def test_extracts_text_before_and_after_first_delimiter(spark):
    texts = ["a--b--c", "--", "abc"]
    assert evaluate(spark, text.before(col("x"), "--"), texts) == ["a", "", None]
    assert evaluate(spark, text.after(col("x"), "--"), texts) == ["b--c", "", None]


def test_element_counts(spark):
    inputs = [list("abracadabra"), ["z"], [], ["b", None, "b"]]
    results = evaluate(spark, arrays.element_counts("x"), inputs, "array<string>")
    assert [list(map(tuple, counts)) for counts in results] == [
        sorted(Counter(filter(None, values)).items()) for values in inputs
    ]


def test_vectors_from_indexes(spark):
    assert evaluate(spark, arrays.multi_hot("x", 4), [[0, 2, 2], []], "array<int>") == [
        [1, 0, 1, 0],
        [0, 0, 0, 0],
    ]
    vector = arrays.sparse_vector(3, col("x"), transform("x", lambda index: index / 3))
    nonzero_vector, zero_vector = evaluate(spark, vector, [[1, 2], []], "array<int>")
    assert (list(nonzero_vector.toArray()), list(zero_vector.toArray())) == (
        [0, 1 / 3, 2 / 3],
        [0, 0, 0],
    )


def test_argmax_returns_first_index_on_ties(spark):
    assert evaluate(spark, arrays.argmax("x"), [[0.1, 0.4, 0.4]], "array<double>") == [
        1
    ]


def test_weighted_choice_and_stratified_sample_are_independent(spark):
    split = draws.choice(["id"], {"a": 1, "b": 2, "c": 7}, seed=0)
    is_sampled = draws.in_stratified_sample(["id"], col("id") % 2, {0: 0.25}, seed=0)
    counts = Counter(
        map(
            tuple,
            spark.range(40_000).select(split, is_sampled, col("id") % 2).collect(),
        )
    )
    for name, probability in {"a": 0.1, "b": 0.2, "c": 0.7}.items():
        assert_binomial(counts[name, True, 0], 20_000, probability * 0.25)
        assert counts[name, True, 1] == 0
