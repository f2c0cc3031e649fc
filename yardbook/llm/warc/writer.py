"""Write pages to WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.errors import YardbookError
from yardbook.folders import Folder
from yardbook.llm.batches import (
    BatchIterator,
    BatchColumns,
    map_batches,
    rebatch_by_bytes,
    text_to_bytes,
)
from yardbook.llm.steps import store
from yardbook.llm.warc.records import format_response, format_segments, record_id
from yardbook.operators.joins import with_group_totals

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Byte thresholds for deduplication, HTTP chunking, record segmentation and file rollover."""

    min_revisit_bytes: int = 100
    chunk_bytes: int = 4 * 2**10
    segment_bytes: int = 16 * 2**10
    file_bytes: int = 128 * 2**20
    gzip_level: int = 1

    def __post_init__(self) -> None:
        if min(self.chunk_bytes, self.segment_bytes, self.file_bytes) < 1:
            raise ValueError("sizes must be positive")


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Payloads of at least ``layout.min_revisit_bytes`` are deduplicated: rows with the lowest ID
    (nulls last) become responses and the rest become revisits. Null HTML is written as an empty
    payload, and a null ID or URL omits that header field. Other columns are ignored, and empty
    input produces no files.

    Files are committed only after every write task succeeds, so a lost executor leaves only
    hidden staging files behind. Returns the ``file`` name and ``size_bytes`` of each archive.
    """
    target = Folder(pages.sparkSession, folder)
    if any(not name.startswith(".") for name in target.names()):
        raise YardbookError(f"{folder} already holds files")
    file_store, root = target.for_tasks()
    file_store.create_dir(root)

    page_id = F.col("page_id").cast("bigint")
    payload = text_to_bytes("html")
    hashed_pages = pages.select(
        page_id, "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    records = with_group_totals(
        hashed_pages, ["digest"], {"first_id": F.min(page_id)}, ["page_id", "url"]
    )
    meets_min_size = F.length("payload") >= layout.min_revisit_bytes
    records = records.withColumn(
        "revisits", meets_min_size & ~page_id.eqNullSafe(F.col("first_id"))
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = "file string, size_bytes bigint"
    staged_files = store(
        map_batches(records, schema, partial(_write, layout, date, file_store, root))
    )
    return store(
        map_batches(staged_files, schema, partial(_commit_files, file_store, root))
    )


def _write(
    layout: ArchiveLayout,
    date: str,
    file_store: fs.FileSystem,
    root: str,
    batches: BatchIterator,
) -> Iterator[BatchColumns]:
    """Write staging files with one gzip member per record. A record's segments may span files."""
    pages = (
        page
        for batch in rebatch_by_bytes(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (
        record for page in pages for record in _format_page_records(page, layout, date)
    )
    members = (zlib.compress(record, layout.gzip_level, wbits=31) for record in records)
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        with file_store.open_output_stream(
            f"{root}/.{name}", None, buffer_size=2**20
        ) as stream:
            for member in itertools.chain([first_member], members):
                bytes_written += stream.write(member)
                if bytes_written >= layout.file_bytes:
                    break
        yield [name], [bytes_written]


def _format_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    fields = {
        "WARC-Type": "revisit" if page["revisits"] else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["revisits"]:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = record_id(page["first_id"], page["digest"])
    block = format_response(
        None if page["revisits"] else page["payload"], layout.chunk_bytes
    )
    return format_segments(fields, block, layout.segment_bytes)


def _commit_files(
    file_store: fs.FileSystem, root: str, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for batch in batches:
        for name in batch["file"].to_pylist():
            if not file_store.get_file_info(f"{root}/{name}").is_file:
                file_store.move(f"{root}/.{name}", f"{root}/{name}")
        yield batch.columns
