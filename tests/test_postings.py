import csv
import io
import random
from collections import Counter
from statistics import fmean

import pytest

from orecart.learning.indexer import FrequencyIndexerModel
from orecart.plans.postings import fraud, jobs, sql
from orecart.sources.csv import write_csv
from orecart.sources.tables import POSTING_COLUMNS, SCHEMAS, load, create_local_df
from tests.odd_tables import make_posting_row
from tests.support import (
    assert_binomial,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
    pairwise_auc,
    report,
    fetch_sql_rows,
)

EXACT_JOB_SQL = {
    jobs.posting_null_profile: sql.NULL_PROFILE,
    jobs.posting_dense_columns: sql.DENSE_VALUES,
    jobs.posting_words: sql.WORDS,
    jobs.posting_category_codes: sql.CATEGORY_CODES,
}


def parse_exports_in_python(exports) -> list[tuple]:
    rows = []
    for path, content in exports:
        for record in list(filter(None, csv.reader(io.StringIO(content, newline=""))))[
            1:
        ]:
            values = [value.replace("\r\n", "\n") or None for value in record]
            if len(values) != 18:
                rows.append((path, "bad_width", values[0], *[None] * 17))
            else:
                rows.append(
                    (
                        path,
                        (
                            "ok"
                            if {*values[9:12], values[17]} <= {"0", "1"}
                            else "bad_flag"
                        ),
                        *values,
                    )
                )
    return rows


@pytest.mark.parametrize("job", EXACT_JOB_SQL)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXACT_JOB_SQL[job], data_dir)


def test_csv_load_is_idempotent(spark, small_dir, tmp_path):
    expected = parse_exports_in_python(
        fetch_sql_rows("SELECT * FROM posting_exports", small_dir)
    )
    for _ in range(2):
        assert_same_rows(
            jobs.posting_csv_load(spark, small_dir, output=tmp_path), expected
        )
    valid_df = spark.read.parquet(str(tmp_path / "postings" / "status=ok"))
    assert_same_rows(
        valid_df,
        [(path, *fields) for path, status, *fields in expected if status == "ok"],
    )


def test_schema_is_inferred_from_all_rows_and_saved_with_category_codes(
    spark, tmp_path
):
    records = ['007,b," 1e1 ",,1,1', '8,"a\nb",,,2,0', "9,b,-.5,,NaN,0", '0,"",3,,,1']
    (tmp_path / "first.csv").write_text(
        "\n".join(["id,kind,size.cm,empty,almost,label", *records])
    )
    (tmp_path / "second.csv").write_text(
        "id,almost,empty,size.cm,kind,label\n11,2,x,4,new,1\n"
    )
    matrix_df = jobs.build_typed_matrix(
        spark, str(tmp_path / "first.csv"), output=tmp_path
    )
    expected = [
        ("007", 1, [10, 0, 0, 0]),
        ("8", 0, [None, 2, 0, 1]),
        ("9", 0, [-0.5, 0, 0, 2]),
        ("0", 1, [3, 1, 0, 3]),
    ]
    assert_same_rows(matrix_df.drop("n_numeric"), expected)
    assert list(report(tmp_path, "features").items())[:2] == [
        ("size.cm", "numeric"),
        ("kind", "text"),
    ]
    encoded_df = jobs.encode_typed_matrix(spark, str(tmp_path / "second.csv"), tmp_path)
    assert_same_rows(encoded_df, [("11", 1, 1, [4, 3, 0, 1])])


def test_csv_load_returns_no_rows_for_empty_input(spark, empty_dir):
    assert jobs.posting_csv_load(spark, empty_dir).collect() == []


def test_csv_load_matches_python_parser_on_edge_cases(spark, tmp_path):
    # Synthetic files that deliberately contain edge cases and corrupt records.
    rng = random.Random(6)
    fragments = ["a", ",", '"', '""', "\\", "\n", "\r\n", "\r", " ", "#", "é\N{FIRE}"]
    exports = [
        ("empty", ""),
        ("header", "a,b\r\n\r\n"),
        ("short", 'a\n \n""\n,\n\n#x\n"\n"'),
        ("long", 'a\n"' + 'x""\n' * 30_000 + '"'),
    ]
    exports.append(("wide", "a\n7" + "," * 30_000))
    for i in range(150):
        buffer = io.StringIO("\N{BYTE ORDER MARK}" * (i % 2), newline="")
        buffer.seek(0, io.SEEK_END)
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(POSTING_COLUMNS)
        for _ in range(10):
            values = [
                (
                    "1"
                    if rng.random() < 0.6
                    else "".join(rng.choices(fragments, k=rng.randrange(5)))
                )
                for _ in range(19)
            ]
            writer.writerow(values[: rng.choice([17, 18, 18, 18, 19])])
        exports.append(
            (str(i), buffer.getvalue().rstrip("\r\n") if i % 3 else buffer.getvalue())
        )
    input_dir = write_tables(
        tmp_path, posting_exports=[*exports, ("broken", 'a\n1,"never closed\n2,x"y"z')]
    )
    assert_same_rows(
        jobs.posting_csv_load(spark, input_dir).filter("path <> 'broken'"),
        parse_exports_in_python(exports),
    )


def test_dropped_columns_are_reported_and_not_stored(spark, odd_dir, tmp_path):
    jobs.posting_dense_columns(spark, odd_dir, output=tmp_path)
    retained_columns = [
        "job_id",
        "location",
        "telecommuting",
        "has_company_logo",
        "has_questions",
        "industry",
        "fraudulent",
    ]
    assert spark.read.parquet(str(tmp_path / "postings")).columns == retained_columns
    assert report(tmp_path, "dropped_columns") == [
        name for name in POSTING_COLUMNS if name not in retained_columns
    ]


def test_saved_indexer_encodes_new_postings(spark, odd_dir, tmp_path):
    jobs.posting_category_codes(spark, odd_dir, output=tmp_path)
    new_postings_df = create_local_df(
        spark,
        [make_posting_row("8", industry="post"), make_posting_row("9", industry="new")],
        SCHEMAS["job_postings"],
    )
    encoded_df = FrequencyIndexerModel.load(str(tmp_path / "category_codes")).transform(
        new_postings_df
    )
    assert_same_rows(
        encoded_df.select("industry_code", "has_company_logo_code"), [(2, 0), (None, 0)]
    )


def test_undersampling_keeps_all_fraud_and_is_deterministic(spark, tmp_path):
    postings = [
        make_posting_row(str(i), fraudulent=str(int(i < 500))) for i in range(10_500)
    ]
    rows = jobs.posting_undersample(
        spark, write_tables(tmp_path, job_postings=postings), output=tmp_path
    ).collect()
    counts = Counter((row.label, row.split) for row in rows)
    n_genuine = 10_000 - counts[0, "dropped"]
    assert report(tmp_path, "class_counts") == [
        {"label": 0, "count": n_genuine},
        {"label": 1, "count": 500},
    ]
    assert_binomial(n_genuine, 10_000, 0.06)
    assert_binomial(counts[0, "train"], n_genuine, 0.7)
    assert_binomial(counts[1, "train"], 500, 0.7)
    assert_same_rows(
        jobs.posting_undersample(
            spark, write_tables(tmp_path / "reversed", job_postings=postings[::-1])
        ),
        rows,
    )


def test_text_vectors_are_zero_iff_all_words_are_out_of_vocabulary(spark, data_dir):
    tokenized_rows = fetch_sql_rows(
        f"SELECT job_id, title_words, description_words FROM ({sql.WORDS})", data_dir
    )
    word_counts = [
        Counter(word for row in tokenized_rows for word in row[column])
        for column in (1, 2)
    ]
    expected = [
        (
            row[0],
            *(
                sum(counts[word] >= 5 for word in words)
                for counts, words in zip(word_counts, row[1:])
            ),
        )
        for row in tokenized_rows
    ]
    rows = jobs.posting_text_vectors(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        len(vector) == 100 and any(vector) == (n_in_vocab > 0)
        for row in rows
        for n_in_vocab, vector in zip(row[1:3], row[3:])
    )


def test_classifier_scores_every_posting_and_saved_scores_can_be_evaluated(
    spark, fraud_dir, tmp_path
):
    jobs.posting_fraud_perceptron(spark, fraud_dir, output=tmp_path).write.partitionBy(
        "split"
    ).parquet(str(tmp_path / "scores"))
    rows = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert_same_rows(
        [(row.job_id, row.label, row.split) for row in rows],
        jobs.posting_undersample(spark, fraud_dir),
    )
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in rows
    )
    assert report(tmp_path, "classifiers")[0]["n_weights"] == 83_639
    test_split_path = str(tmp_path / "scores" / "split=test")
    auc = pairwise_auc((row.label, row.score) for row in rows if row.split == "test")
    assert auc > 0.85
    assert jobs.evaluate_fraud_scores(
        spark, test_split_path
    ).first().auc == pytest.approx(auc)
    metrics = jobs.evaluate_fraud_predictions(spark, test_split_path).first().asDict()
    assert report(tmp_path, "perceptron_test_metrics") == [
        {"classifier": "perceptron"} | metrics
    ]


def test_classifier_comparison_uses_same_split_of_csv_input(spark, fraud_dir, tmp_path):
    write_csv(load(spark, fraud_dir, "job_postings"), str(tmp_path / "in"))
    rows = jobs.posting_fraud_comparison(
        spark, fraud_dir, postings_csv=str(tmp_path / "in"), output=tmp_path
    ).collect()
    sample_counts = Counter(
        (row.split, row.label)
        for row in jobs.posting_undersample(spark, fraud_dir).collect()
    )
    assert sorted(row.classifier for row in rows) == [
        "forest",
        "logistic",
        "perceptron",
        "svm",
    ]
    for row in rows:
        assert row.n_train == sample_counts["train", 0] + sample_counts["train", 1]
        assert (row.tn + row.fp, row.fn + row.tp) == (
            sample_counts["test", 0],
            sample_counts["test", 1],
        )
        assert row.f1_genuine == pytest.approx(
            2 * row.tn / (2 * row.tn + row.fp + row.fn)
        )
        assert row.accuracy > 0.8
    assert len(report(tmp_path, "null_profile")) == 18
    forest_importances = [
        entry
        for entry in report(tmp_path, "feature_weights")
        if entry["classifier"] == "forest"
    ]
    assert sorted(entry["feature"] for entry in forest_importances) == sorted(
        fraud.FEATURE_NAMES
    )
    assert sum(entry["weight"] for entry in forest_importances) == pytest.approx(1)
    assert forest_importances[0]["feature"].startswith("description_")


def test_grid_search_selects_best_params_per_classifier(spark, tiny_dir):
    rows = jobs.posting_grid_search(spark, tiny_dir).collect()
    assert [
        (row.max_iter, row.reg_param) for row in rows if row.classifier == "svm"
    ] == [(10, 0.1), (10, 0.01), (15, 0.1), (15, 0.01)]
    assert all(
        row.mean_auc == fmean(auc for auc in row.fold_auc if auc is not None)
        for row in rows
    )
    for classifier in fraud.TUNED_MODELS:
        trials = [row for row in rows if row.classifier == classifier]
        assert [row for row in trials if row.chosen] == [
            min(trials, key=lambda row: (-row.mean_auc, row.setting))
        ]
