"""Build labelled feature vectors from a table of strings with no declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, every, lit, when
from pyspark.sql.types import NumericType, StringType

from orecart.functions.numbers import parse_number
from orecart.learning.indexer import FrequencyIndexer, FrequencyIndexerModel
from orecart.operators.columns import columns_of_type
from orecart.sources.output import Output
from orecart.sources.tables import create_local_df

_COLUMN_METADATA_SCHEMA = "position int, name string, type string"


class TypedEncoder:
    """Encode feature columns as numbers or category codes. The first column must be the id and the last the label."""

    def __init__(
        self,
        numeric_cols: list[str],
        text_cols: list[str],
        indexer_model: FrequencyIndexerModel | None,
    ):
        self._numeric = numeric_cols
        self._text = text_cols
        self._codes = indexer_model

    @classmethod
    def fit(cls, df: DataFrame) -> "TypedEncoder":
        """Infer types and index text columns. A column is numeric if it has values and all are finite decimals."""
        typed_df = with_inferred_types(
            df.select(*[f"`{name}`" for name in df.columns[1:-1]])
        )
        numeric_cols = columns_of_type(typed_df, NumericType)
        text_cols = columns_of_type(typed_df, StringType)
        input_cols, output_cols = (
            [f"{prefix}_{i}" for i in range(len(text_cols))]
            for prefix in ("text", "code")
        )
        indexer = FrequencyIndexer(inputCols=input_cols, outputCols=output_cols)
        return cls(
            numeric_cols,
            text_cols,
            (
                indexer.fit(typed_df.drop(*numeric_cols).toDF(*input_cols))
                if text_cols
                else None
            ),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Return the id, ``label``, ``n_numeric`` and ``features``. Null and unseen text get the next unused code."""
        id_col, *_, label_col = (f"`{name}`" for name in df.columns)
        parsed_df = df.select(
            col(id_col).alias("key"),
            parse_number(label_col).try_cast("int").alias("label"),
            array(*[parse_number(f"`{name}`") for name in self._numeric])
            .cast("array<double>")
            .alias("numbers"),
            *[col(f"`{name}`").alias(f"text_{i}") for i, name in enumerate(self._text)],
        )
        cardinalities = (
            dict(self._codes.codes.groupBy("column_name").count().collect())
            if self._codes
            else {}
        )
        codes = [
            coalesce(f"code_{i}", lit(cardinalities.get(f"text_{i}", 0)))
            for i in range(len(self._text))
        ]
        return (self._codes.transform(parsed_df) if self._codes else parsed_df).select(
            col("key").alias(df.columns[0]),
            "label",
            lit(len(self._numeric)).alias("n_numeric"),
            concat("numbers", array(*codes).cast("array<double>")).alias("features"),
        )

    def save(self, output: Output) -> None:
        """Save the column types and category codes, and report the features in order with their types."""
        features = [(name, "numeric") for name in self._numeric] + [
            (name, "text") for name in self._text
        ]
        output.report("features", dict(features))
        output.table(
            "columns",
            create_local_df(
                output.spark,
                [(i, *x) for i, x in enumerate(features)],
                _COLUMN_METADATA_SCHEMA,
            ),
        )
        if self._codes:
            output.model("codes", self._codes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TypedEncoder":
        metadata = sorted(
            spark.read.schema(_COLUMN_METADATA_SCHEMA)
            .parquet(f"{path}/columns")
            .collect()
        )
        numeric_cols, text_cols = (
            [row.name for row in metadata if row.type == kind]
            for kind in ("numeric", "text")
        )
        return cls(
            numeric_cols,
            text_cols,
            FrequencyIndexerModel.load(f"{path}/codes") if text_cols else None,
        )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns that contain only numbers to double, inferring types from all rows in a single scan."""
    columns = {name: col(f"`{name}`") for name in df.columns}
    checks = [
        every(when(column.isNotNull(), parse_number(column).isNotNull()))
        for column in columns.values()
    ]
    (flags,) = df.agg(array(*checks)).first()
    return df.withColumns(
        {
            name: parse_number(x)
            for (name, x), is_numeric in zip(columns.items(), flags)
            if is_numeric
        }
    )
