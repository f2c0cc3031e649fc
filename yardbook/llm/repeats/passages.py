"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

A suffix only needs to be sorted against suffixes that could share a full window with it. A window's
*anchor* is its minimizer, the minimum hash of its shorter substrings, so identical windows have the
same anchor. Texts are split into *pieces*, runs of windows with the same anchor, and all pieces of
an anchor go into one collection for :mod:`~yardbook.llm.repeats.columnwise`. Pieces are short, and
:mod:`~yardbook.llm.repeats.abbreviation` compresses them further, so the sort takes few steps.

Pieces are deduplicated before sorting, and anchors that are already resolved are skipped. A skewed
anchor, one with too many distinct pieces, is split again using a longer anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.folders import Folder
from yardbook.functions.columns import union_all
from yardbook.llm.arrays import (
    concat_ranges,
    rolling_extrema,
    rolling_hashes,
    run_start_mask,
)
from yardbook.llm.batches import (
    SLICE_BYTES,
    BatchIterator,
    BatchColumns,
    flatten_binary,
    map_batches,
    rebatch_by_bytes,
    text_to_bytes,
    rebatch_by_key,
)
from yardbook.llm.repeats.abbreviation import abbreviate
from yardbook.llm.repeats.columnwise import StepFileStore, sort_suffixes
from yardbook.llm.repeats.cutting import (
    remove_byte_spans,
    merge_spans,
    remove_text_spans,
)
from yardbook.llm.spans import SPANS_SCHEMA
from yardbook.llm.steps import DOCUMENT_KEY, join_document_results, document_key, store
from yardbook.operators.joins import salted_join, with_group_totals
from yardbook.session import create_scratch_path, scratch_scope, with_settings

_SPLIT_BYTES = 2**15
_SORTED_BYTES_PER_TASK = 4 * 2**20
_RESPLIT_FACTOR = 12
_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_CONTENT_KEY = ["anchor", "digest", "length"]

# Arrow buffers are off-heap, and both the executor and its workers retain their largest buffer.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


@dataclass(frozen=True)
class RepeatConfig:
    """The minimum repeat length in bytes, and two tuning settings that do not affect results.

    A task sorts ``collection_size`` pieces at a time, plus any remaining pieces of the last anchor.
    An anchor with more than ``crowded_size`` distinct pieces is split again instead.
    """

    min_length: int = 200
    collection_size: int = 2048
    crowded_size: int = 8192

    def __post_init__(self) -> None:
        if min(self.min_length, self.collection_size, self.crowded_size) < 1:
            raise ValueError("the length and the sizes must be positive")


def with_repeated_passages(
    documents: DataFrame,
    settings: RepeatConfig = RepeatConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate documents with the spans covered by repeated substrings of ``min_length`` bytes.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    Every occurrence counts, including the first, so duplicate rows match each other. Null and short
    texts have no repeats, and ids may be null. Adds ``n_bytes``, ``n_removed``, ``spans`` (the
    merged repeated ranges) and ``kept_bytes``, which may contain partial characters.
    """
    covered_spans = _find_covered_spans(documents, settings, id_column, text_column)
    joined, result_column = join_document_results(
        documents, covered_spans, id_column, text_column
    )
    text = text_to_bytes(text_column)
    spans = F.coalesce(F.col(result_column)["spans"], F.array().cast(SPANS_SCHEMA))
    zero = F.lit(0).cast("bigint")
    new_columns = {
        "n_bytes": F.length(text).cast("bigint"),
        "n_removed": F.aggregate(
            spans, zero, lambda acc, span: acc + span["stop"] - span["start"]
        ),
        "spans": spans,
        "kept_bytes": remove_byte_spans(text, spans),
    }
    return joined.withColumns(new_columns).drop(result_column)


def remove_repeated_passages(
    documents: DataFrame,
    settings: RepeatConfig = RepeatConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated passages from each text and drop rows that become empty.

    A character is removed if any of its bytes is in a repeat. Rows without repeats are unchanged,
    including those with null or empty text.
    """
    covered_spans = _find_covered_spans(documents, settings, id_column, text_column)
    joined, result_column = join_document_results(
        documents, covered_spans, id_column, text_column
    )
    spans = F.col(result_column)["spans"]
    remaining_text = remove_text_spans(text_to_bytes(text_column), spans)
    return (
        joined.withColumn(
            text_column,
            F.when(spans.isNull(), F.col(text_column)).otherwise(remaining_text),
        )
        .filter(spans.isNull() | (F.col(text_column) != ""))
        .drop(result_column)
    )


def _find_covered_spans(
    documents: DataFrame, settings: RepeatConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return the merged, sorted ``spans`` of each document that contains repeats."""
    spark = documents.sparkSession
    strings = documents.select(
        *document_key(id_column, text_column),
        F.lit(0).alias("start"),
        text_to_bytes(text_column).alias("bytes"),
    )
    output_path = create_scratch_path(spark, "repeats")
    with scratch_scope(spark), with_settings(spark, _SMALL_BATCH_CONF):
        spans = union_all(
            _find_repeated_spans(strings, settings, math.ceil(settings.min_length / 2))
        )
        return store(merge_spans(spans, DOCUMENT_KEY), output_path)


def _find_repeated_spans(
    strings: DataFrame, settings: RepeatConfig, anchor_length: int
) -> Iterator[DataFrame]:
    """Yield the positions and lengths of runs of repeated windows in ``strings``."""
    position_schema = strings.select(*_POSITION_KEY).schema.toNullable().toDDL()
    split_fn = partial(_cut, settings.min_length, anchor_length)
    pieces = store(
        map_batches(
            strings,
            f"{position_schema}, length int, anchor bigint, digest bigint",
            split_fn,
        )
    )

    group_size = F.col("size")
    n_copies = F.col("copies")
    aggs = {"size": F.count("*"), "alike": F.min("digest") == F.max("digest")}
    candidates = store(
        with_group_totals(pieces, ["anchor"], aggs, _POSITION_KEY, group_size > 1).drop(
            "size"
        )
    )
    yield candidates.filter("alike").select(*_POSITION_KEY, "length")

    candidates = candidates.filter("NOT alike")
    distinct_pieces = store(
        candidates.groupBy(*_CONTENT_KEY)
        .agg(
            F.count("*").alias("copies"), F.min(F.struct(*_POSITION_KEY)).alias("first")
        )
        .select(*_CONTENT_KEY, "copies", "first.*")
    )
    duplicate_keys = distinct_pieces.filter(n_copies > 1).select(*_CONTENT_KEY)
    yield salted_join(candidates, duplicate_keys, _CONTENT_KEY, _POSITION_KEY).select(
        *_POSITION_KEY, "length"
    )

    aggs = {"size": F.count("*"), "undecided": F.min(n_copies) == 1}
    is_unresolved = (group_size > 1) & F.col("undecided")
    unresolved = with_group_totals(
        distinct_pieces, ["anchor"], aggs, _POSITION_KEY, is_unresolved
    )
    collections = store(_with_piece_bytes(unresolved, strings, position_schema))
    is_skewed = (group_size > settings.crowded_size) & F.lit(
        anchor_length < settings.min_length
    )
    yield store(
        _sort_collections(
            collections.filter(~is_skewed), settings, anchor_length, position_schema
        )
    )
    if not collections.filter(is_skewed).isEmpty():
        next_anchor_length = (
            settings.min_length
            - (settings.min_length - anchor_length) // _RESPLIT_FACTOR
        )
        skewed_pieces = (
            collections.filter(is_skewed).select(*_POSITION_KEY, "bytes").distinct()
        )
        yield from _find_repeated_spans(skewed_pieces, settings, next_anchor_length)


def _cut(
    window: int, anchor_length: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for batch in rebatch_by_bytes(batches, "bytes"):
        data, offsets = flatten_binary(batch["bytes"])
        if len(data) < window:
            continue
        chunk_starts = range(0, len(data) - window + 1, _SPLIT_BYTES)
        runs = (
            _find_anchor_runs(data, offsets, start, window, anchor_length)
            for start in chunk_starts
        )
        starts, window_counts, string_ids, anchors = map(np.concatenate, zip(*runs))
        lengths = window_counts + window - 1
        slices = map(slice, starts.tolist(), (starts + lengths).tolist())
        digests = map(xxhash.xxh3_64_digest, map(data.tobytes().__getitem__, slices))
        yield (
            *batch.select(DOCUMENT_KEY).take(string_ids).columns,
            batch["start"].to_numpy()[string_ids] + starts - offsets[string_ids],
            lengths,
            anchors.view(np.int64),
            np.frombuffer(b"".join(digests), np.int64),
        )


def _find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    window: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return the start offset, window count, string index and anchor of each piece in a chunk.

    In periodic text an anchor repeats within its run, which can then be arbitrarily long and hold
    identical windows. Such a run is split into at least two pieces so it is not treated as unique.
    """
    max_windows = window - anchor_length + 1
    offsets = offsets - chunk_start
    hashes = rolling_hashes(
        data[chunk_start : chunk_start + _SPLIT_BYTES + window - 1], anchor_length
    )
    anchors = rolling_extrema(np.minimum, hashes, max_windows)
    minimizers = hashes[
        hashes
        == rolling_extrema(np.maximum, np.pad(anchors, max_windows - 1), max_windows)
    ]
    repeated_anchors = minimizers[~run_start_mask(minimizers)]

    is_run_start = run_start_mask(anchors)
    is_run_start[offsets[(offsets >= 0) & (offsets < len(anchors))]] = True
    starts = np.flatnonzero(is_run_start)
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[string_ids + 1] - window + 1
    )

    half_lengths = np.clip((stops - starts + 1) // 2, 1, max_windows)
    strides = np.where(
        np.isin(anchors[starts], repeated_anchors), half_lengths, max_windows
    )
    piece_counts = np.maximum(stops - starts + strides - 1, 0) // strides
    starts, stops, strides, string_ids = np.repeat(
        [starts, stops, strides, string_ids], piece_counts, axis=1
    )
    starts += concat_ranges(0, piece_counts) * strides
    return (
        chunk_start + starts,
        np.minimum(stops - starts, strides),
        string_ids,
        anchors[starts],
    )


def _with_piece_bytes(pieces: DataFrame, strings: DataFrame, place: str) -> DataFrame:
    """Attach each piece's bytes, grouping pieces so that each source string is read once."""
    piece_list = F.collect_list(F.struct("start", "length", "anchor", "size")).alias(
        "pieces"
    )
    joined = strings.join(
        pieces.groupBy(*DOCUMENT_KEY)
        .agg(piece_list)
        .toDF("own_id", "own_hash", "pieces"),
        F.col("id").eqNullSafe(F.col("own_id"))
        & (F.col("text_hash") == F.col("own_hash")),
    )
    return map_batches(
        joined,
        f"{place}, anchor bigint, size bigint, bytes binary",
        _extract_piece_bytes,
    )


def _extract_piece_bytes(batches: BatchIterator) -> Iterator[BatchColumns]:
    for batch in rebatch_by_bytes(batches, "bytes"):
        data, offsets = flatten_binary(batch["bytes"])
        string_ids = np.repeat(
            np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
        )
        doc_starts, lengths, anchors, group_sizes = (
            c.to_numpy() for c in batch["pieces"].flatten().flatten()
        )
        starts = (
            offsets[string_ids] + doc_starts - batch["start"].to_numpy()[string_ids]
        )
        in_bounds = (starts >= offsets[string_ids]) & (
            starts + lengths <= offsets[string_ids + 1]
        )
        slices = map(
            slice, starts[in_bounds].tolist(), (starts + lengths)[in_bounds].tolist()
        )
        yield (
            *batch.select(DOCUMENT_KEY).take(string_ids[in_bounds]).columns,
            doc_starts[in_bounds],
            anchors[in_bounds],
            group_sizes[in_bounds],
            list(map(data.tobytes().__getitem__, slices)),
        )


def _sort_collections(
    pieces: DataFrame, settings: RepeatConfig, anchor_length: int, place: str
) -> DataFrame:
    spark = pieces.sparkSession
    total_bytes = pieces.agg(F.sum(F.length("bytes"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _SORTED_BYTES_PER_TASK
    )
    file_store, folder = Folder(
        spark, create_scratch_path(spark, "suffixes")
    ).for_tasks()
    file_store.create_dir(folder)
    partitioned = pieces.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    find_repeats_fn = partial(
        _find_repeats, settings, anchor_length, file_store, folder
    )
    return map_batches(partitioned, f"{place}, length int", find_repeats_fn)


def _find_repeats(
    settings: RepeatConfig,
    anchor_length: int,
    file_store: fs.FileSystem,
    folder: str,
    batches: BatchIterator,
) -> Iterator[BatchColumns]:
    window = settings.min_length
    for pieces in rebatch_by_key(batches, "anchor", settings.collection_size):
        data, offsets = flatten_binary(pieces["bytes"])
        parts = abbreviate(
            data, offsets, pieces["anchor"].to_numpy(), window, anchor_length
        )
        if not len(parts.starts):
            continue
        step_files = StepFileStore(file_store, folder)
        suffixes = sort_suffixes(parts.data, parts.offsets, parts.window, step_files)
        repeat_mask = suffixes.repeated_starts(parts.window, parts.columns.max() + 1)
        starts = parts.starts[repeat_mask[parts.strings, parts.columns]]
        piece_ids = np.searchsorted(offsets, starts, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(piece_ids, starts - np.arange(len(starts)))
        )
        span_starts = starts[run_starts]
        counts = np.diff(run_starts, append=len(starts))
        piece_ids = piece_ids[run_starts]
        yield (
            *pieces.select(DOCUMENT_KEY).take(piece_ids).columns,
            pieces["start"].to_numpy()[piece_ids] + span_starts - offsets[piece_ids],
            counts + window - 1,
        )
