"""Command-line interface: ``python -m orecart <job> ...``.

Every public function in a ``jobs`` module becomes a subcommand. Required parameters become positional arguments,
parameters with defaults become options, and the docstring becomes the help text.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from orecart.plans.market import jobs as market
from orecart.plans.postings import jobs as postings
from orecart.plans.ratings import jobs as ratings
from orecart.plans.speeches import jobs as speeches
from orecart.plans.tweets import jobs as tweets
from orecart.session import get_session
from orecart.sources.csv import write_csv
from orecart.streaming import jobs as streaming


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(speeches, postings, tweets, ratings, market, streaming)

PARAMETER_HELP = {
    "data_dir": "the folder of input tables, each named <table>.parquet",
    "output": "the folder for the job's tables, models and reports",
    "store": "the folder in which results are kept between runs",
    "model": "the folder of the saved model",
    "speech_folder": "a folder tree with one text file per speech",
    "postings_csv": "read the postings from this headered CSV",
    "tweets_csv": "read the tweets from this headered CSV",
    "ratings_csv": "read the ratings from this headered CSV",
    "targets_csv": "read the volatility targets from this headered CSV",
    "table_csv": "a headered CSV with an id first and a label last",
    "features_csv": "read the feature table from this headered CSV",
    "files_per_batch": "take in at most this many files at a time",
    "poll_seconds": "keep running, and look for new files this often",
}


def build_parser(jobs: Mapping[str, Callable], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a data-mining job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="the format for --save",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = "--" + parameter.name.replace("_", "-")
    help_text = PARAMETER_HELP.get(parameter.name)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type, help=help_text)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    else:
        option_help = (
            help_text if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=option_help
        )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "orecart",
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save")
    file_format = options.pop("format")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("orecart").setLevel(logging.INFO)
    result = jobs[job_name](get_session(f"{program} {job_name}"), **options)
    if result is None:
        return
    if not output_dir:
        result.show()
    elif file_format == "csv":
        write_csv(result, output_dir)
    else:
        result.write.parquet(output_dir)
