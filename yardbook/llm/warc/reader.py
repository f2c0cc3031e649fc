"""Read WARC archives into reassembled, validated records.

A record's segments may span multiple files, so grouping them requires a shuffle. Most records
are unsegmented and bypass the shuffle.
"""

from __future__ import annotations

import gzip
import io
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.folders import Folder
from yardbook.llm.batches import (
    SLICE_BYTES,
    BatchIterator,
    BatchColumns,
    map_batches,
    rebatch_by_bytes,
)
from yardbook.llm.steps import store
from yardbook.llm.warc.records import (
    FramingError,
    digest_matches,
    extract_http_payload,
    parse_records,
    parse_non_negative_int,
)
from yardbook.operators.joins import with_group_totals
from yardbook.sources.landing import Landing

ARCHIVE_BYTES_PER_TASK = 128 * 2**20

# Maps each output column to the WARC header field it is read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = f"payload binary, error string, file string, page_id bigint, {' string, '.join(_HEADER_FIELDS)} string"
_SEGMENT_SCHEMA = (
    "block binary, origin string, number bigint, total bigint, "
    "head struct<file: string, fields: map<string, string>>"
)
_CORRUPT_CONTENT_ERRORS = (FramingError, gzip.BadGzipFile, EOFError, zlib.error)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into one row per logical record.

    Rows have ``record_id``, ``record_type``, ``url``, ``date``, ``page_id``, ``refers_to_record``,
    ``file`` and ``payload``, which is null for a revisit. A record with missing or conflicting
    segments, malformed chunks, or a length or digest mismatch has an ``error`` instead of a
    payload. A corrupt file yields the records before the corruption, followed by one error row.
    """
    files = Landing(spark, folder).list_files()
    files = files.filter(F.col("file_path").rlike(r"(^|/)[^./][^/]*\.warc(\.gz)?$"))
    file_count, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / ARCHIVE_BYTES_PER_TASK),
    )
    paths = files.select("file_path").repartition(max(min(num_tasks, file_count), 1))
    location = Folder(spark, folder).for_tasks()
    unsegmented = map_batches(
        paths, _RECORD_SCHEMA, partial(_read_unsegmented, *location)
    )
    segments = map_batches(paths, _SEGMENT_SCHEMA, partial(_read_segments, *location))
    return unsegmented.unionByName(
        map_batches(reassemble_segments(segments), _RECORD_SCHEMA, _read_reassembled)
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate blocks per ``origin`` in ``number`` order and validate the ``total`` length.

    Segments are deduplicated, but each copy of a first segment still produces a record.
    """
    parts = F.col("parts")
    segment_numbers = F.col("parts.number")
    total_lengths = F.col("totals")
    # Casting binary to string and back is lossless, and array_join copies each byte only once.
    block = F.array_join(parts["block"].cast("array<string>"), "").cast("binary")
    sorted_parts = F.array_sort(
        F.array_distinct(F.collect_list(F.struct("number", "block")))
    )
    is_consecutive = segment_numbers.eqNullSafe(F.sequence(F.lit(1), F.size(parts)))
    error = (
        F.when(~is_consecutive, "segments are missing or clash")
        .when(F.size(total_lengths) != 1, "the last segment is missing or not unique")
        .when(
            total_lengths[0] != F.length("block"),
            "the segments do not add up to the total length",
        )
    )
    return (
        segments.groupBy("origin")
        .agg(
            sorted_parts.alias("parts"),
            F.collect_set("total").alias("totals"),
            F.collect_list("head").alias("heads"),
        )
        .withColumn("block", block)
        .select("origin", "block", error.alias("error"), F.inline_outer("heads"))
    )


def summarize_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``, and hex SHA-256 ``payload_digest``.

    A revisit inherits both from the referenced record, whose page ID is added as ``refers_to``.
    All three are null if that record is missing or corrupt.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    source_id = F.when(is_revisit, F.col("refers_to_record")).otherwise(
        F.col("record_id")
    )
    summaries = store(
        records.withColumns({**payload_stats, "source": source_id}).drop("payload")
    )
    stats_struct = F.struct(*payload_stats, F.col("page_id").alias("refers_to"))
    original_agg = {
        "original": F.min(F.when(~is_revisit & F.col("error").isNull(), stats_struct))
    }
    with_originals = with_group_totals(
        summaries, ["source"], original_agg, ["record_id"]
    ).unionByName(summaries.filter(F.col("source").isNull()), allowMissingColumns=True)
    resolved_columns = {
        name: F.when(is_revisit, F.col("original")[name])
        for name in (*payload_stats, "refers_to")
    }
    resolved_columns |= {
        name: resolved_columns[name].otherwise(F.col(name)) for name in payload_stats
    }
    return with_originals.withColumns(resolved_columns).drop("source", "original")


def _scan_archives(
    file_store: fs.FileSystem, root: str, batches: BatchIterator
) -> Iterator[tuple[str, dict[str, str], bytes, str | None]]:
    """Stream each file's records. Storage errors fail the task; corruption yields an error row."""
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with file_store.open_input_stream(f"{root}/{path}", compression=None) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if path.endswith(".gz")
                else io.BufferedReader(raw)
            )
            try:
                yield from (
                    (path, fields, block, None)
                    for fields, block in parse_records(stream)
                )
            except _CORRUPT_CONTENT_ERRORS as error:
                yield path, {}, b"", f"the rest of the file is unreadable: {error}"


def _read_unsegmented(
    file_store: fs.FileSystem, root: str, batches: BatchIterator
) -> Iterator[BatchColumns]:
    records = _scan_archives(file_store, root, batches)
    return _to_column_batches(
        _build_record_row(*record)
        for record in records
        if "warc-segment-number" not in record[1]
    )


def _read_segments(
    file_store: fs.FileSystem, root: str, batches: BatchIterator
) -> Iterator[BatchColumns]:
    return _to_column_batches(
        (
            block,
            fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
            parse_non_negative_int(fields["warc-segment-number"]),
            parse_non_negative_int(fields.get("warc-segment-total-length")),
            (
                None
                if "warc-segment-origin-id" in fields
                else (path, list(fields.items()))
            ),
        )
        for path, fields, block, _ in _scan_archives(file_store, root, batches)
        if "warc-segment-number" in fields
    )


def _read_reassembled(batches: BatchIterator) -> Iterator[BatchColumns]:
    def build_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            fields = dict(row["fields"] or {"warc-record-id": row["origin"]})
            yield _build_record_row(row["file"], fields, row["block"], row["error"])

    return _to_column_batches(
        row for batch in rebatch_by_bytes(batches, "block") for row in build_rows(batch)
    )


def _build_record_row(
    path: str | None, fields: dict[str, str], block: bytes, error: str | None
) -> tuple:
    payload = None
    if not error and fields.get("warc-type") != "revisit":
        try:
            payload = _extract_payload(fields, block)
        except FramingError as exc:
            error = str(exc)
    page_id = fields.get("warc-page-id", "")
    page_id = int(page_id) if page_id.removeprefix("-").isdecimal() else None
    return payload, error, path, page_id, *map(fields.get, _HEADER_FIELDS.values())


def _extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = extract_http_payload(block) if is_http else block
    if not digest_matches(fields.get("warc-payload-digest"), payload):
        raise FramingError("the payload does not have its declared digest")
    return payload


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[BatchColumns]:
    """Group rows into columnar batches, sized by the byte length of each row's first value."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[0] or b"") + 256
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*buffered_rows))
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield list(zip(*buffered_rows))
