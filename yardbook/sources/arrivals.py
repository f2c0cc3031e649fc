"""File sources for Structured Streaming."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from yardbook.session import create_scratch_path
from yardbook.sources.feeds import to_ddl

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream the files that arrive in a directory, using the declared schema.

    By default Spark skips files over a week older than the newest. Here late files are always read.
    """
    reader = spark.readStream.format(file_format).schema(to_ddl(columns))
    return reader.load(
        path, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d", **options
    )


def replay_as_stream(
    spark: SparkSession, path: str, columns: Mapping[str, str], batches: int
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``batches`` micro-batches, for backfills.

    The table is read in place. If it has too few files, it is first copied into smaller ones.
    """
    reader = spark.read.schema(to_ddl(columns))
    df = reader.parquet(path)
    if len(df.inputFiles()) < batches:
        path = create_scratch_path(spark, "arrivals")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = reader.parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / batches)
    return read_file_stream(spark, path, columns, files_per_batch=files_per_batch)
