import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orecart.llm import jobs, packing, tokenizing
from orecart.llm.tables import load
from orecart.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text
from tests.support import assert_same_rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])
SHORT_TEXT_STRATEGY = st.text(st.characters(max_codepoint=0x5FF), max_size=4)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "\x1c",
    "a",
    "é",
    "'s",
    "'",
    "1",
    ".",
    "語",
    "🙂",
    "<|endoftext|>",
]


def token_ids(texts):
    encoded = Tokenizer.from_file(str(FOLDER / packing.TOKENIZER_FILE)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encoded]


def expected_chunks(rows, capacity):
    for (doc_id, _), ids in zip(rows, token_ids(text for _, text in rows)):
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity], len(ids)


@pytest.fixture(scope="module", params=[packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (FOLDER / request.param).read_text()
    encoder = tokenizing.encoder_factory(tokenizer_json)()
    assert isinstance(encoder, tokenizing.ByteLevelEncoder) == (
        request.param == packing.TOKENIZER_FILE
    )
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | SHORT_TEXT_STRATEGY, max_size=12).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    choices = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    selected = packing.solve_subset_sum(length_counts, capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_packing_patterns_outperform_first_fit_decreasing():
    patterns = list(packing.generate_packing_patterns({5: 1, 4: 1, 3: 3, 2: 1}, 10))
    assert patterns == [(Counter([5, 3, 2]), 1), (Counter([4, 3, 3]), 1)]


def test_manifest_assigns_every_token_once_with_little_padding(spark, small_dir):
    rows = load(spark, small_dir, "documents").select("doc_id", "text").collect()
    manifest = jobs.packing_manifest(spark, small_dir).collect()
    sequence_lengths = defaultdict(int)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), total)
        for doc_id, start, ids, total in expected_chunks(rows, 2048)
    ]
    assert_same_rows([chunk[:5] for chunk in manifest], expected)
    for chunk in sorted(manifest, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 2048
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_packing_round_trips_edge_cases_and_skewed_lengths(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 100)
    monkeypatch.setattr(packing, "_TEXT_BYTES_AT_ONCE", 100)
    rows = EDGE_CASE_TEXTS + [(n, make_text(9, 1)) for n in range(100, 400)]
    actual = []
    for sequence in packing.pack_sequences(
        documents(spark, rows), capacity=100, pad_id=-1
    ).collect():
        assert len(sequence.ids) == (
            sequence.length if sequence.length.bit_count() == 1 else 100
        )
        assert set(sequence.ids[sequence.length :]) <= {-1}
        actual += [
            (x.doc_id, x.start, sequence.ids[x.offset : x.offset + x.length])
            for x in sequence.pieces
        ]
    assert_same_rows(actual, [chunk[:3] for chunk in expected_chunks(rows, 100)])


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_chunks_to_sequences(
            create_local_df(
                spark, [(1, 0, 9)], "doc_id bigint, start bigint, length bigint"
            ),
            8,
        )


def test_empty_input_returns_no_rows(spark):
    assert packing.build_packing_manifest(documents(spark, [])).count() == 0
