import pytest

from orecart import cli
from orecart.plans.market import sql
from orecart.sources.csv import read_csv
from tests.support import assert_matches_sql


@pytest.mark.parametrize("command", [[], *([name] for name in cli.JOBS)], ids=" ".join)
def test_help_prints_usage_for_every_command(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0
    assert capsys.readouterr().out.startswith("usage: orecart")


def test_save_writes_result_and_fails_if_path_exists(spark, odd_dir, tmp_path):
    command = ["trade_features", odd_dir, "--save", str(tmp_path / "result")]
    cli.main(command)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), sql.TRADE_FEATURES, odd_dir
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


def test_passes_typed_options_to_job(spark, odd_dir, tmp_path):
    options = (
        "--movie-id 10 --min-score 0.5 --min-strength 1 --format csv --save".split()
    )
    cli.main(["similar_movies", odd_dir, *options, str(tmp_path / "result")])
    assert {
        row.similar_id for row in read_csv(spark, str(tmp_path / "result")).collect()
    } == {"31", "99"}
