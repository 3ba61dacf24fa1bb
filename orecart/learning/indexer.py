"""A pipeline stage that indexes the values of string and string-array columns by descending frequency."""

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasWeightCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, lit, struct
from pyspark.sql.types import ArrayType

from orecart.operators.lookup import Lookup
from orecart.operators.ranking import with_row_index
from orecart.runtime import map_concurrently, materialize


class FrequencyIndexer(
    Estimator,
    HasInputCols,
    HasOutputCols,
    HasWeightCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Indexes each column's non-null values from 0 by descending frequency, breaking ties in code point order.

    Unlike ``StringIndexer``, it supports arrays and integer row weights. The codes stay in a distributed
    table, so there is no limit on column cardinality.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, weightCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FrequencyIndexerModel":
        def to_values_struct(col_name: str) -> Column:
            values = col(col_name) if _is_array(dataset, col_name) else array(col_name)
            return struct(lit(col_name).alias("column_name"), values.alias("values"))

        weight = col(self.getWeightCol()) if self.isSet(self.weightCol) else lit(1)
        frequencies = (
            dataset.select(
                weight.alias("weight"),
                inline(array(*map(to_values_struct, self.getInputCols()))),
            )
            .selectExpr("column_name", "explode(values) AS value", "weight")
            .filter("value IS NOT NULL")
            .groupBy("column_name", "value")
            .agg(F.sum("weight").alias("frequency"))
        )
        codes = with_row_index(
            frequencies, "code", [desc("frequency"), "value"], by=["column_name"]
        )
        return self._copyValues(
            FrequencyIndexerModel(
                materialize(codes.withColumn("code", expr("int(code)")))
            )
        )


class FrequencyIndexerModel(Model, HasInputCols, HasOutputCols, MLReadable, MLWritable):
    """Encodes values using the ``codes`` lookup table: ``column_name``, ``value``, ``frequency`` and ``code``.

    Null or unseen values are encoded as null in scalar columns and dropped from arrays.
    """

    def __init__(self, codes: DataFrame | None = None):
        super().__init__()
        self.codes = codes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_lookup(col_name: str) -> Lookup:
            return Lookup(
                self.codes.filter(col("column_name") == col_name).select(
                    "value", "code"
                )
            )

        lookups = map_concurrently(
            dataset.sparkSession, build_lookup, self.getInputCols()
        )
        for lookup, input_col, output_col in zip(
            lookups, self.getInputCols(), self.getOutputCols(), strict=True
        ):
            encode = lookup.values if _is_array(dataset, input_col) else lookup.value
            dataset = encode(dataset, input_col, output_col)
        return dataset

    def write(self) -> DefaultParamsWriter:
        return _FrequencyIndexerModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FrequencyIndexerModelReader(cls)


class _FrequencyIndexerModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(f"{path}/codes")


class _FrequencyIndexerModelReader(DefaultParamsReader):
    def load(self, path: str) -> FrequencyIndexerModel:
        model = super().load(path)
        model.codes = self.sparkSession.read.parquet(f"{path}/codes")
        return model


def _is_array(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, ArrayType)
