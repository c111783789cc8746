"""Readers for the source tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martforge.sources.schemas import SOURCE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a source table: one Parquet dataset per table inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a source table with its declared schema.

    Columns that later steps do not use are pruned by Catalyst at the scan, and filters on them
    reach the Parquet reader as pushed filters, so the declared schema costs nothing.
    """
    schema = schema or SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files of a source table as a stream, with its declared schema.

    Files are found in sub-folders too (one sub-folder per delivery is common), without
    treating folder names as partition columns.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
