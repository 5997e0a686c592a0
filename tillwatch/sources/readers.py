"""Batch and streaming readers that apply the registered schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.files import Folder


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark skips new files with a timestamp over a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
