"""Write a job's tables, models and reports to its output directory."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orecart.runtime import new_scratch_path
from orecart.sources import files
from orecart.sources.csv import read_csv, write_csv

logger = logging.getLogger("orecart")

MAX_REPORT_ROWS = 10_000


class Output:
    """Writer for named outputs under one directory, which defaults to a new scratch directory.

    A rerun overwrites only the outputs it writes again. Unrelated files are preserved, and a name collision with one
    raises an error. Tables and models are read back from storage and returned, to avoid recomputing them.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table partitioned by the ``partition_by`` columns and read it back."""
        df.write.parquet(
            self.path(name), mode=self._save_mode(name), partitionBy=list(partition_by)
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def csv(self, name: str, df: DataFrame, header: bool = False) -> DataFrame:
        """Write a CSV directory and read it back by column position. Multiline values are not supported."""
        write_csv(df, self.path(name), header=header, mode=self._save_mode(name))
        return read_csv(self.spark, self.path(name), df.schema, header=header)

    def model(self, name: str, model):
        """Save a fitted ``pyspark.ml`` model and reload it."""
        writer = (
            model.write().overwrite()
            if self._save_mode(name) == "overwrite"
            else model.write()
        )
        writer.save(self.path(name))
        return type(model).load(self.path(name))

    def report(self, name: str, metrics: DataFrame | dict | list) -> None:
        """Log a small set of summary metrics and write them to ``reports/<name>.json``."""
        if isinstance(metrics, DataFrame):
            metrics = [
                row.asDict(recursive=True) for row in metrics.take(MAX_REPORT_ROWS + 1)
            ]
            if len(metrics) > MAX_REPORT_ROWS:
                raise ValueError(
                    f"{name} is too long for a report; store it as a table."
                )
        report_json = json.dumps(metrics, default=str)
        logger.info("%s: %s", name, report_json)
        files.write_text(
            self.spark, self.path(f"reports/{name}.json"), report_json + "\n"
        )

    def _save_mode(self, name: str) -> str:
        """Return the save mode. New outputs get a marker file first, so a rerun can overwrite partial writes."""
        marker_path = self.path(f"_results/{name}")
        if files.exists(self.spark, marker_path):
            return "overwrite"
        if files.exists(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} is not the result of an earlier run; choose another folder."
            )
        files.write_text(self.spark, marker_path, "")
        return "errorifexists"
