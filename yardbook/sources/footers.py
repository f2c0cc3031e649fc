"""Read per-file schemas from the footers of a Parquet table.

Spark infers a table's schema from one file and reads columns missing from other files as nulls.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from yardbook.folders import Folder
from yardbook.session import distribute_package

_FOOTER_SCHEMA = pa.schema([("file", pa.string()), ("columns", pa.list_(pa.string()))])


def find_distinct_file_schemas(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Return one sample file per distinct column set under ``path``, mapped to its columns.

    Footers are read on the executors. Each file's columns include the partition columns.
    """
    distribute_package(spark)
    folder = Folder(spark, path)
    relative_path = F.substr("path", F.lit(len(folder.qualified) + 2)).alias("file")
    files = spark.read.format("binaryFile").load(path).select(relative_path)
    footers = files.mapInArrow(
        partial(_read_footers, *folder.for_tasks()),
        "file string, columns array<string>",
    )
    samples = footers.groupBy("columns").agg(F.min("file")).collect()
    return dict(sorted((f"{path}/{file}", columns) for columns, file in samples))


def _read_footers(
    store: fs.FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_columns(file: str) -> list[str]:
        partition_cols = [segment.partition("=")[0] for segment in file.split("/")[:-1]]
        return sorted(
            {*partition_cols, *pq.read_schema(f"{root}/{file}", filesystem=store).names}
        )

    for batch in batches:
        files = batch["file"].to_pylist()
        yield pa.record_batch([files, list(map(read_columns, files))], _FOOTER_SCHEMA)
