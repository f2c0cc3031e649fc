"""Build small DataFrames and export directories from Python rows. Omitted columns are null."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardbook.sources.exports import ARCHIVE_COLUMNS, MAPPING_COLUMNS
from yardbook.sources.feeds import ALL_FEEDS, to_ddl
from yardbook.sources.landing import Landing
from yardbook.sources.polls import POLL_COLUMNS

EXPORT_SCHEMAS = {
    **{feed.source: to_ddl(feed.raw_columns) for feed in ALL_FEEDS},
    "event_service_mapping": to_ddl(MAPPING_COLUMNS),
    "call_payloads": to_ddl(POLL_COLUMNS),
    "export_files": to_ddl(ARCHIVE_COLUMNS),
}


def make_arrow_table(schema_ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, schema)


def frame(spark, schema_ddl, rows):
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows), schema_ddl)


def make_export_df(spark, feed, rows, **defaults):
    """Build a DataFrame of raw feed rows, using ``defaults`` for columns that a row omits."""
    return frame(
        spark, EXPORT_SCHEMAS[feed.source], [{**defaults, **row} for row in rows]
    )


def make_mapping_df(spark, *entries):
    return frame(spark, EXPORT_SCHEMAS["event_service_mapping"], entries)


def make_polls_df(spark, rows):
    return frame(spark, EXPORT_SCHEMAS["call_payloads"], rows)


def write_landing_files(spark, landing_dir, files):
    """Write ``files`` (relative path to bytes) under ``landing_dir`` and return its Landing."""
    for path, content in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
    return Landing(spark, str(landing_dir))


def write_exports(output_dir, tables):
    """Write every export table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema_ddl in EXPORT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
