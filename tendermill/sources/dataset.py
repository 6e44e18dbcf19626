"""Batch and streaming readers for a folder of source tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tendermill.sources.folders import Location
from tendermill.sources.schemas import SOURCE_TABLES

# Tables that don't exist before the first scoring run.
OPTIONAL_TABLES = ("prior_scores", "run_status")

FILES_PER_TRIGGER = 1_000


def single_row_df(spark: SparkSession, schema: StructType, **values) -> DataFrame:
    """Create a single-row DataFrame, with null for unspecified columns."""
    return spark.createDataFrame(
        pa.Table.from_pylist([values], to_arrow_schema(schema)), schema
    )


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def file_stream(
    spark: SparkSession, schema: StructType | str, files_per_trigger: int
) -> DataStreamReader:
    """Create a stream reader with bounded micro-batches. Overrides ``maxFileAge``, which skips files over a week old."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )


class Dataset:
    """Source tables stored as ``<folder>/<table>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def _location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def read(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read a table with its declared schema. Returns an empty DataFrame if an optional table is missing."""
        location = self._location(name)
        if (missing_ok or name in OPTIONAL_TABLES) and not location.exists():
            return empty_df(self.spark, SOURCE_TABLES[name])
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(location.path)

    def stream(
        self, name: str, files_per_trigger: int = FILES_PER_TRIGGER
    ) -> DataFrame:
        """Read a table as a stream that picks up new files."""
        # Use a glob pattern so Spark accepts the path whether it is a single file or a folder.
        pattern = self.folder / f"{{{name}.parquet}}"
        return file_stream(self.spark, SOURCE_TABLES[name], files_per_trigger).parquet(
            pattern.path
        )

    def has_column(self, name: str, column: str) -> bool:
        """Return whether any of the table's files contains the column. :meth:`read` fills missing columns with nulls."""
        path = self._location(name).path
        # One file's schema is usually enough; fall back to mergeSchema, which reads every footer.
        return any(
            column in self.spark.read.parquet(path, mergeSchema=merge_schema).columns
            for merge_schema in (False, True)
        )
