import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orecart.llm import exact_dedup, jobs, sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_job_matches_reference_sql_without_python_udfs(spark, small_dir):
    result_df = jobs.exact_duplicate_groups(spark, small_dir)
    assert_matches_sql(result_df, sql.EXACT_DUPLICATE_GROUPS, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


@pytest.mark.parametrize("fan_in", [2, 3])
def test_finds_duplicates_across_merge_tree_levels(spark, monkeypatch, fan_in):
    monkeypatch.setattr(exact_dedup, "RUN_ENTRIES", 20)
    rng = random.Random(1)
    whitespace = [" ", "  ", "\t", "\r\n", " \x0b\x0c", "\xa0"]
    rows = [
        (100 + i, f"a{rng.choice(whitespace)}{rng.randrange(150) if i % 3 else 'hot'}")
        for i in range(600)
    ] + EDGE_CASE_TEXTS
    assert_same_rows(
        exact_dedup.find_exact_duplicates(
            documents(spark, rows).repartition(11), fan_in
        ),
        brute_force(rows),
    )


def test_deduplication_keeps_one_unmodified_row_per_text(spark):
    df = documents(spark, EDGE_CASE_TEXTS)
    deduped_df = exact_dedup.drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns and set(deduped_df.collect()) <= set(
        df.collect()
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force(EDGE_CASE_TEXTS) if row[3]],
    )


def test_hash_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: lit("0" * 64))
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "cd"), (3, "ab")]).repartition(3)
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_final_comparison_raises_when_all_checksums_collide(spark, monkeypatch):
    original_fingerprint = exact_dedup._mark
    monkeypatch.setattr(
        exact_dedup, "_mark", lambda text: original_fingerprint(lit(""))
    )
    with pytest.raises(ValueError, match="Different texts"):
        exact_dedup.find_exact_duplicates(documents(spark, [(1, "ab"), (2, "cd")]))


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).count() == 0
