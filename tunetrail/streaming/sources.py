"""Streaming readers for raw records and export archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.schema import RAW_SCHEMA

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def single_file_glob(path: str) -> str:
    """A glob matching exactly the file `path`.

    The file stream source watches folders or globs; a glob lets a single
    existing Parquet file be streamed like a landing folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def raw_records_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw playback records landing as Parquet files under `path`.

    Files are picked up in arrival order; each file is read exactly once
    across restarts of a query using the same checkpoint.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def archive_rows_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of export archives (`archive_path`, `account_id`, `exported_at`,
    `content`) landing as Parquet files under `path`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def archive_files_stream(
    spark: SparkSession, path: str, glob: str = "*.zip", max_files_per_trigger: int | None = None
) -> DataFrame:
    """ZIP archives landing as files under `path` (the binaryFile source).

    Columns: `archive_path`, `exported_at` (the file's modification time)
    and `content`.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(
        F.col("path").alias("archive_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        F.col("content"),
    )
