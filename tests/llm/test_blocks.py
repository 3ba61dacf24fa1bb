from collections import Counter

import pytest

from orecart.llm import blocks, near_dedup, perplexity, substring_dedup
from orecart.llm import documents as docs
from orecart.llm.dealing import BlockedCorpus
from tests.llm.corpus import documents, make_text
from tests.support import assert_same_rows

BLOCK_BYTES = 8000
DUPLICATE_TEXT = make_text(40, 0)
ROWS = (
    [(i, make_text(40, i), "en") for i in range(200)]
    + [(None, DUPLICATE_TEXT, None)] * 150
    + [(None, DUPLICATE_TEXT, "en")] * 3
)


@pytest.fixture
def table(spark):
    return documents(spark, ROWS, ", lang string")


def test_duplicate_rows_are_split_across_blocks(table, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", BLOCK_BYTES)
    corpus = BlockedCorpus(table.select(docs.key(), "lang", docs.text()))
    assigned_rows = corpus.rows.collect()
    assert corpus.row_count == len(ROWS) and Counter(assigned_rows) == Counter(
        corpus.rows.collect()
    )
    assert Counter(
        (row.key.doc_id, row.text, row.lang) for row in assigned_rows
    ) == Counter(ROWS)
    duplicates_per_block = Counter(
        row.block for row in assigned_rows if row.lang is None
    )
    assert (
        max(duplicates_per_block.values()) * len(DUPLICATE_TEXT.encode()) <= BLOCK_BYTES
    )


def near_duplicates(table):
    return near_dedup.find_near_duplicates(table)


def remaining_lengths(table):
    return substring_dedup.remove_duplicate_substrings(table).selectExpr(
        "doc_id", "n_bytes", "length(remaining)"
    )


def perplexities(table):
    return perplexity.compute_perplexities(
        table, perplexity.fit_language_model(table, order=2), passes=1
    )


@pytest.mark.parametrize("operator", [near_duplicates, remaining_lengths, perplexities])
def test_splitting_duplicates_across_blocks_preserves_results(
    table, monkeypatch, operator
):
    expected = operator(table).collect()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", BLOCK_BYTES)
    assert len(expected) == len(ROWS)
    assert_same_rows(operator(table), expected)
