"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed into a broadcast index, so the corpus is scanned without a
shuffle. Each hash match is verified against the item's words to rule out collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.columns import union_all
from yardbook.llm.arrays import HashIndex, merge_spans
from yardbook.llm.batches import (
    BatchColumns,
    text_to_bytes,
    temp_column_name,
    with_batch_columns,
)
from yardbook.llm.spans import SPANS_SCHEMA, remove_spans
from yardbook.llm.steps import DOCUMENT_KEY, join_document_results, document_key, store
from yardbook.llm.words import ALPHANUMERIC_LOWER_TABLE, TokenizedTexts
from yardbook.operators.ordering import with_running_totals

# Size limit for the benchmark text in one broadcast. The index is about ten times as large.
MAX_INDEXED_BYTES = 16 * 2**20

_RESULT_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "word_spans": SPANS_SCHEMA,
    "clean_text": "binary",
}
_PRIOR_HITS_TYPE = f"struct<item_ids: array<string>, word_spans: {SPANS_SCHEMA}>"


class NgramIndex:
    """The word n-grams of a set of benchmark items, indexed by width and hash."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].to_pylist(), ALPHANUMERIC_LOWER_TABLE)
        self._item_ids = items["item_id"].to_pylist()
        self._joined = words.joined
        self._offsets = words.offsets
        self._firsts = words.firsts
        self._by_width = {}
        widths = np.minimum(words.counts, window_words)
        for width in np.unique(widths[widths > 0]).tolist():
            starts, hashes = words.window_hashes(width)
            width_mask = widths[words.owners[starts]] == width
            self._by_width[width] = starts[width_mask], HashIndex(hashes[width_mask])

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield ``(start, stop, item_ids)`` for each word span that matches an indexed n-gram."""
        for width, (_, index) in self._by_width.items():
            starts, hashes = words.window_hashes(width)
            hits = index.holds(hashes)
            ngrams = words.phrases(starts[hits], starts[hits] + width)
            item_ids_by_ngram = {}
            for start, ngram_hash, ngram in zip(
                starts[hits].tolist(), hashes[hits], ngrams
            ):
                if ngram not in item_ids_by_ngram:
                    item_ids_by_ngram[ngram] = self._items_with(
                        ngram, width, ngram_hash
                    )
                if item_ids_by_ngram[ngram]:
                    yield start, start + width, item_ids_by_ngram[ngram]

    def _items_with(
        self, ngram: bytes, width: int, ngram_hash: np.uint64
    ) -> set[str | None]:
        starts, index = self._by_width[width]
        starts = starts[index.entries_of(ngram_hash)]
        item_indices = np.searchsorted(self._firsts, starts, "right") - 1
        return {
            self._item_ids[item_index]
            for item_index, offset in zip(
                item_indices.tolist(), self._offsets[starts].tolist()
            )
            if self._joined.startswith(ngram + b" ", offset)
        }


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
    prefix: str = "",
) -> DataFrame:
    """Add each document's n-gram overlap with ``benchmark``, which has ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window_words`` is a single n-gram, and one with null text or no words has none.
    The following columns are added, each prefixed with ``prefix``:

    - ``n_words`` and ``n_hit``: the total word count and the count covered by matching n-grams;
    - ``item_ids``: the distinct ids of the matched items, sorted as strings; an item with a null
      id still matches but is not listed;
    - ``word_spans``: the merged spans of matched words, as zero-based word positions;
    - ``clean_text``: the text with those spans removed; null text stays null.

    A benchmark larger than ``max_indexed_bytes`` is split into shards that exceed that size by at
    most one item, and the corpus is scanned once per shard. Sharding does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    *leading_shards, last_shard = _split_benchmark(benchmark, max_indexed_bytes)
    scan = partial(_scan_documents, window_words)
    if not leading_shards:
        return scan(documents, text_column, last_shard, prefix)

    texts_df = documents.select(
        *document_key(id_column, text_column), F.col(text_column).alias("text")
    )
    hit_columns = ("item_ids", "word_spans")
    hits_df = union_all(
        store(
            scan(texts_df, "text", shard)
            .filter("n_hit > 0")
            .select(*DOCUMENT_KEY, *hit_columns)
        )
        for shard in leading_shards
    )
    merged_df = hits_df.groupBy(*DOCUMENT_KEY).agg(
        *(F.flatten(F.collect_set(c)).alias(c) for c in hit_columns)
    )
    joined_df, prior_hits_column = join_document_results(
        documents, merged_df, id_column, text_column
    )
    return scan(
        joined_df, text_column, last_shard, prefix, F.col(prior_hits_column)
    ).drop(prior_hits_column)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop contaminated ``"documents"``, or remove only the matched ``"spans"`` from their text.

    The input columns are preserved, and uncontaminated rows are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}; choose 'documents' or 'spans'")
    prefix = temp_column_name()
    scanned_df = with_contamination(
        documents, benchmark, window_words, id_column, text_column, prefix=prefix
    )
    if remove == "documents":
        scanned_df = scanned_df.filter(F.col(f"{prefix}n_hit") == 0)
    else:
        scanned_df = scanned_df.withColumn(text_column, F.col(f"{prefix}clean_text"))
    return scanned_df.drop(*(prefix + name for name in _RESULT_COLUMN_TYPES))


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_to_bytes("text").alias("text")
    )
    items = items.distinct()
    item_bytes = F.length("text") + F.zeroifnull(F.octet_length("item_id"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    cumulative_df = store(
        with_running_totals(items, ["item_id", "text"], {"through": item_bytes})
    )
    shard_id = F.floor((F.col("through") - item_bytes) / max_bytes)
    return [
        cumulative_df.filter(shard_id == i).drop("through")
        for i in range(-(-total_bytes // max_bytes))
    ]


def _scan_documents(
    window_words: int,
    documents: DataFrame,
    text_column: str,
    items: DataFrame,
    prefix: str = "",
    earlier: Column | None = None,
) -> DataFrame:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        NgramIndex(items.toArrow(), window_words)
    )
    earlier = F.lit(None).cast(_PRIOR_HITS_TYPE) if earlier is None else earlier
    schema = ", ".join(
        f"{prefix}{name} {dtype}" for name, dtype in _RESULT_COLUMN_TYPES.items()
    )
    compute = partial(_compute_contamination, broadcast_index)
    scanned_df = with_batch_columns(
        documents, schema, compute, text_to_bytes(text_column), earlier
    )
    clean_column = f"{prefix}clean_text"
    return scanned_df.withColumn(
        clean_column, F.coalesce(F.col(clean_column).cast("string"), text_column)
    )


def _compute_contamination(
    windows: Broadcast[NgramIndex], texts: pa.Array, earlier: pa.Array
) -> BatchColumns:
    """Compute a batch's result columns. Cleaned text is returned only for texts with matches."""
    texts = texts.to_pylist()
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWER_TABLE)
    matched_ids = [set() for _ in texts]
    hit_spans = [[] for _ in texts]
    for row, prior_hits in enumerate(earlier.to_pylist()):
        if prior_hits:
            matched_ids[row].update(prior_hits["item_ids"])
            hit_spans[row] += [
                (span["start"], span["stop"]) for span in prior_hits["word_spans"]
            ]
    for start, stop, item_ids in windows.value.occurrences(words):
        row = words.owners[start]
        matched_ids[row] |= item_ids
        hit_spans[row].append((start - words.firsts[row], stop - words.firsts[row]))

    n_hit = np.zeros(len(texts), np.int64)
    clean_texts = [None] * len(texts)
    for row in (row for row, spans in enumerate(hit_spans) if spans):
        starts, stops = merge_spans(*np.array(hit_spans[row]).T)
        hit_spans[row], n_hit[row] = (
            list(zip(starts.tolist(), stops.tolist())),
            (stops - starts).sum(),
        )
        byte_spans = words.byte_spans(
            starts + words.firsts[row], stops + words.firsts[row]
        )
        clean_texts[row] = remove_spans(texts[row], list(zip(*byte_spans)))
    return (
        words.counts,
        n_hit,
        [sorted(ids - {None}) for ids in matched_ids],
        hit_spans,
        clean_texts,
    )
