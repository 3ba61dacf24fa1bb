import random
import re
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orecart import runtime
from orecart.sources import files, store
from orecart.sources.csv import read_csv, write_csv
from orecart.sources.headers import read_by_name
from orecart.sources.output import Output
from orecart.sources.store import Store, Table, upsert_by_key, sum_by_key
from orecart.sources.tables import SCHEMAS, create_local_df
from orecart.sources.text_files import read_text_files
from tests.support import assert_same_rows, write_text_files, report

# Synthetic string fragments that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    "a",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    " ",
    "\t",
    "#",
    "é\N{FIRE}",
    "NaN",
    "\N{BYTE ORDER MARK}",
]
KEY_VALUE_SCHEMA = "key string, value bigint"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(4)
    rows = [(None, None, None), ("", "", ""), ("a", "b", "c"), ('""', '"', "\n\n")] + [
        tuple(
            (
                None
                if rng.random() < 0.1
                else "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(5)))
            )
            for _ in range(3)
        )
        for _ in range(3000)
    ]
    schema = "a string, b string, c string"
    write_csv(create_local_df(spark, rows, schema), str(tmp_path / "out"))
    expected = [
        tuple(value and re.sub("\r\n?", "\n", value) for value in row) for row in rows
    ]
    assert_same_rows(
        read_csv(
            spark, str(tmp_path / "out"), schema, multi_line=True, keep_empty=True
        ),
        expected,
    )


def test_csv_columns_are_strings_unless_schema_is_declared_or_inferred(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("userId,rating\n5000000000,4.5\n")
    assert read_csv(spark, str(path)).first().asDict() == {
        "userId": "5000000000",
        "rating": "4.5",
    }
    assert read_csv(spark, str(path), infer_types=True).first().asDict() == {
        "userId": 5000000000,
        "rating": 4.5,
    }
    assert read_csv(spark, str(path), "id bigint, stars float").first().asDict() == {
        "id": 5000000000,
        "stars": 4.5,
    }


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    contents = {
        "plain.csv": "user_id,movie_id,rating,rated_at\n1,100,4.5,7\n",
        "re ordered 100%.csv": '\N{BYTE ORDER MARK}movie_id,"a,note",user_id,rated_at,rating\r\n200,x,2,8,n/a\r\n',
        "other names.csv": "userId,movieId,rating,timestamp\n3,300,1,9",
    }
    df = read_by_name(
        spark, write_text_files(tmp_path, contents.items()), SCHEMAS["ratings"]
    )
    assert_same_rows(df, [(1, 100, 4.5, 7), (2, 200, None, 8), (3, 300, 1.0, 9)])


def test_missing_column_raises(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path, [("whole.csv", "key,value\na,1"), ("short.csv", "key,other\nb,2")]
    )
    with pytest.raises(ValueError, match="short.csv has no column value"):
        read_by_name(spark, input_dir, KEY_VALUE_SCHEMA)


def test_arrays_and_vectors_are_written_as_json(spark, tmp_path):
    df = create_local_df(spark, [([1.0, 2.5],)], "numbers array<double>")
    write_csv(
        df.withColumn("vector", array_to_vector(col("numbers"))), str(tmp_path / "out")
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out")), [("[1.0,2.5]", "[1.0,2.5]")]
    )


def test_text_files_are_read_whole_and_unchanged(spark, tmp_path):
    contents = {
        "2009.txt": "one\r\ntwo\n",
        "year=7/deep er/100%20 é+[x].txt": "one\r\ntwo\n",
        "plain.gz": "\N{BYTE ORDER MARK}not compressed",
    }
    contents |= {
        path: path
        for path in (
            "_old/2011.txt",
            "t/_2012.txt",
            "t/.2013.txt",
            "t/part:2011.txt",
            ".lone.crc",
        )
    }
    input_dir = write_text_files(tmp_path / "100% ours", contents.items())
    files.write_text(spark, f"{input_dir}/_SUCCESS", "")
    assert_same_rows(read_text_files(spark, input_dir), contents.items())


def test_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for n_rows in (5, 2):
        output = Output(spark, tmp_path)
        assert output.table("numbers", spark.range(n_rows)).count() == n_rows
        assert output.csv("text", spark.range(n_rows)).count() == n_rows
        output.report("figures", spark.range(n_rows).agg(F.max("id").alias("greatest")))
    assert report(tmp_path, "figures") == [{"greatest": 1}]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_output_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "tweets").mkdir()
    (tmp_path / "tweets" / "input.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        Output(spark, tmp_path).table("tweets", spark.range(1))
    assert (tmp_path / "tweets" / "input.csv").read_text() == "mine"


def make_store(spark, store_dir):
    return Store(
        spark,
        store_dir,
        log=Table(KEY_VALUE_SCHEMA),
        latest=Table(KEY_VALUE_SCHEMA, upsert_by_key("key")),
        total=Table(KEY_VALUE_SCHEMA, sum_by_key("key")),
    )


def test_compaction_preserves_merge_semantics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLD_AT", 2)
    batches = [[("a", 9), ("b", 1)], [("a", 2)], [], [(None, 4), ("b", 0)], [("a", 1)]]
    assert make_store(spark, tmp_path).read("total").collect() == []
    for batch in batches:
        table_store = make_store(spark, tmp_path)
        table_store.apply(
            dict.fromkeys(
                table_store.tables, create_local_df(spark, batch, KEY_VALUE_SCHEMA)
            )
        )
    assert_same_rows(table_store.read("log"), sum(batches, []))
    assert_same_rows(table_store.read("latest"), [("a", 1), ("b", 0), (None, 4)])
    assert_same_rows(table_store.read("total"), [("a", 12), ("b", 1), (None, 4)])
    assert (
        len({path.rsplit("/", 1)[0] for path in table_store.read("total").inputFiles()})
        == 2
    )


def test_partially_failed_batch_is_not_committed(spark, tmp_path):
    table_store = make_store(spark, tmp_path)
    updates = dict.fromkeys(
        table_store.tables, create_local_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    table_store.apply(updates, batch=0)
    with pytest.raises(Exception, match="stopped"):
        table_store.apply(
            updates
            | {
                "latest": spark.range(1).selectExpr(
                    "string(raise_error('stopped')) AS key", "id AS value"
                )
            },
            batch=1,
        )
    assert table_store.last_batch() == 0
    assert_same_rows(table_store.read("total"), [("a", 1)])
    table_store.apply(updates, batch=1)
    assert_same_rows(table_store.read("total"), [("a", 2)])


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, f"{tmp_path}/entry", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{tmp_path}/entry", "second")
    assert files.read_text(spark, f"{tmp_path}/entry") == "first"


def make_stub_session(master: str, checkpoint_dir: str | None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_stub_session("yarn", "hdfs:///shared")
    assert runtime.new_scratch_path(session).startswith("hdfs:///shared/")
    assert recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_stub_session(master, None)[0])
