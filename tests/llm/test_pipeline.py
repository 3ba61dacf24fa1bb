import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from orecart import cli
from orecart.llm import arrays, blocks, jobs, shingles
from orecart.llm.staging import stage_to_parquet
from orecart.llm.tables import SCHEMAS, load
from orecart.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_exact_dedup import brute_force as exact_groups
from tests.llm.test_near_dedup import brute_force as near_classes
from tests.llm.test_packing import expected_chunks
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir):
    edge_case_df = create_local_df(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_TEXTS],
        SCHEMAS["documents"],
    )
    edge_case_df = edge_case_df.withColumn("doc_id", edge_case_df.doc_id + 1000)
    stage_dfs = [
        with_conflicting_columns(load(spark, tiny_dir, "documents").union(edge_case_df))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_to_parquet(stage(spark, stage_dfs[-1], tiny_dir)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    raw, clean, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in df.collect()] for df in stage_dfs[:-1]
    )

    labels = load(spark, tiny_dir, "labels").collect()
    dropped_ids = {doc_id for doc_id, _ in set(raw) - set(clean)}
    confusion_matrix = Counter(
        (label.toxic, label.doc_id in dropped_ids) for label in labels
    )
    assert (
        confusion_matrix[1, True] >= 3 * confusion_matrix[1, False]
        and confusion_matrix[0, True] <= 2
    )
    assert Counter(row[0] for row in exact_deduped) == Counter(
        row[0] for row in exact_groups(clean) if row[3]
    )
    assert Counter(row[0] for row in near_deduped) == Counter(
        row[0] for row in near_classes(exact_deduped) if row[3]
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 3
    packed = Counter(
        (
            chunk.doc_id,
            chunk.start,
            *sequence.ids[chunk.offset : chunk.offset + chunk.length],
        )
        for sequence in stage_dfs[-1].collect()
        for chunk in sequence.pieces
    )
    assert packed == Counter(
        (doc_id, start, *ids) for doc_id, start, ids, _ in expected_chunks(mixed, 2048)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for table in ("documents", "labels"):
        create_local_df(spark, [], SCHEMAS[table]).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "job",
    [jobs.exact_duplicate_groups, jobs.near_duplicate_classes, jobs.packing_manifest],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_executor_modules_unpickle_without_orecart_installed(tmp_path):
    script = "import pickle, sys; sys.modules['orecart'] = None; pickle.load(sys.stdin.buffer)"
    pickled_modules = cloudpickle.dumps([arrays, blocks, shingles])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_modules, cwd=tmp_path, check=True
    )


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    command = [
        "nearest_embeddings",
        tiny_dir,
        "--k",
        "2",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(command, cli.discover_jobs(jobs), "orecart.llm")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20
