import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orecart.llm import jobs, substring_dedup
from orecart.llm.suffix_array import compute_permuted_lcp, suffix_array
from orecart.llm.tables import load
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text
from tests.support import assert_same_rows


def brute_force(rows, width=100):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(map(tuple, rows)), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            deduped,
        )
    return [results[tuple(row)] for row in rows]


def assert_suffix_and_lcp_arrays(text: bytes):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert (
        compute_permuted_lcp(data, suffix_order)[suffix_order].tolist() == expected_lcp
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"abab", b"ba\xffba"]),
        max_size=60,
    ).map(b"".join)
)
def test_induced_sorting_matches_naive_suffix_sort(text):
    assert_suffix_and_lcp_arrays(text)


def test_induced_sorting_handles_deep_recursion_on_fibonacci_word():
    previous, word = b"b", b"a"
    while len(word) < 2000:
        previous, word = word, word + previous
    assert_suffix_and_lcp_arrays(word)
    assert_suffix_and_lcp_arrays((make_text(300, 1) * 2).encode())


def test_report_matches_brute_force(spark, small_dir):
    rows = load(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(rows)
    ]
    assert_same_rows(jobs.repeated_passage_report(spark, small_dir), expected)


def test_handles_edge_cases_and_match_boundaries(spark):
    passage = "".join(random.Random(2).choices("abcdefghij", k=300))
    texts = [
        passage,
        "<" + passage[:99] + ">",
        "<" + passage[5:105] + ">",
        passage[200:250],
        passage[250:],
        "ab" * 51,
    ]
    rows = [*EDGE_CASE_TEXTS, *enumerate(texts, 20)]
    assert_same_rows(
        substring_dedup.remove_duplicate_substrings(documents(spark, rows)),
        brute_force(rows),
    )


@pytest.mark.parametrize("width", [8, 30, 100])
def test_deduplicates_frequent_substring_across_shards(spark, monkeypatch, width):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "MAX_COPIES_AT_A_REGION", 4)
    rows = [
        (
            n,
            f"{make_text(20, n % 170)} {make_text(30, -1) if n % 3 == 0 else ''} {make_text(20, n % 110)}",
        )
        for n in range(300)
    ]
    assert_same_rows(
        substring_dedup.remove_duplicate_substrings(documents(spark, rows), width),
        brute_force(rows, width),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert_same_rows(
        substring_dedup.remove_duplicate_substrings(documents(spark, rows)),
        brute_force(rows),
    )
