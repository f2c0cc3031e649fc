"""Near-duplicate detection with SimHash, using the pigeonring principle to filter candidates.

Split a 64-bit fingerprint into a ring of d + 1 segments. If two fingerprints are within Hamming
distance d, some segment starts a chain whose first n segments differ in at most n * d / (d + 1)
bits, for every n (Qin and Xiao, 2018). The first two segments of a chain form the shuffle key, and
the remaining ones prune candidate pairs before the full distance is computed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.arrays import lengths_to_offsets, concat_ranges
from yardbook.llm.batches import (
    BatchIterator,
    BatchColumns,
    map_batches,
    text_to_bytes,
    temp_column_name,
    rebatch_by_key,
    with_batch_columns,
)
from yardbook.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from yardbook.llm.steps import store
from yardbook.llm.words import WHITESPACE_LOWER_TABLE, TokenizedTexts
from yardbook.operators.joins import salted_join, with_group_totals
from yardbook.session import create_scratch_path, scratch_scope

SHINGLE_SEED = 42

_SECOND_LEVEL_BLOCKS = 4
_ROWS_PER_PASS = 2**16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size, maximum Hamming distance, and block size for tiling large buckets."""

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_size) < 1
            or not 0 <= self.max_distance < 16
        ):
            raise ValueError(
                "sizes must be positive, and the distance between 0 and 15"
            )

    def chain(self, start: int) -> list[tuple[int, int]]:
        """Return the bitmask and distance threshold of each chain prefix from segment ``start``."""
        segments = self._segments(start)
        masks = itertools.accumulate(map(_build_bitmask, segments))
        return [
            (mask, n * self.max_distance // len(segments))
            for n, mask in enumerate(masks, 1)
        ]

    def key_masks(self, start: int) -> list[int]:
        """Return bucket key masks; a pair passing a chain's first two checks matches on some mask.

        The first segment must match exactly. The second may differ by one bit, which falls in one
        of its blocks, so each mask excludes one block.
        """
        first, second, *_ = *self._segments(start), np.arange(0)
        blocks = np.array_split(second, _SECOND_LEVEL_BLOCKS)
        return sorted(
            {
                _build_bitmask(first) + _build_bitmask(second) - _build_bitmask(block)
                for block in blocks
            }
        )

    def _segments(self, start: int) -> list[np.ndarray]:
        ring = np.array_split(np.arange(64), self.max_distance + 1)
        return ring[start:] + ring[:start]


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add a bigint ``fingerprint``: the bitwise strict majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle is treated
    as a single shingle. Text that is null or has no words gets a fingerprint of zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    return with_batch_columns(
        documents, "fingerprint bigint", fingerprint_fn, text_to_bytes(text_column)
    )


def find_near_duplicates(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its cluster).

    Other columns are dropped. Duplicate rows are preserved, and texts without words are clustered
    like any other. A row with a null id connects its neighbors but never supplies the component id.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    fingerprints = with_fingerprints(texts, settings.shingle_words).drop("text")
    clustered = cluster_fingerprints(fingerprints, settings)
    return clustered.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated.
    """
    doc_id = F.col(id_column)
    sort_key = F.struct(doc_id.isNull(), doc_id, F.xxhash64(text_column))
    texts = documents.select(sort_key.alias("doc_id"), F.col(text_column).alias("text"))
    join_key = temp_column_name()
    rank_column = temp_column_name()
    canonical_keys = find_near_duplicates(texts, settings).select(
        F.col("component_id").alias(join_key)
    )
    return (
        documents.withColumn(join_key, sort_key)
        .join(canonical_keys.distinct(), join_key, "left_semi")
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(join_key).orderBy(join_key)),
        )
        .filter(F.col(rank_column) == 1)
        .drop(join_key, rank_column)
    )


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``id`` and ``fingerprint`` columns.

    Fingerprints are deduplicated before the search, so any number of exact copies costs one row.
    """
    spark = fingerprints.sparkSession
    output_path = create_scratch_path(spark, "near-duplicates")
    with scratch_scope(spark):
        fingerprints = store(fingerprints)
        deduplicated = store(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
        )
        tiles = (
            _assign_tiles(deduplicated, settings)
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        edges = map_batches(tiles, EDGE_SCHEMA, partial(_link_fingerprints, settings))
        clusters = find_connected_components(edges).toDF("fingerprint", "cluster")
        clustered = deduplicated.join(clusters, "fingerprint", "left").withColumn(
            "cluster", F.coalesce("cluster", "fingerprint")
        )
        aggs = {"component_id": F.min("least_id")}
        labeled = with_group_totals(
            store(clustered), ["cluster"], aggs, ["fingerprint"]
        )
        components = labeled.select("fingerprint", "component_id")
        return store(
            salted_join(fingerprints, components, ["fingerprint"], ["id"]), output_path
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> BatchColumns:
    words = TokenizedTexts(texts.to_pylist(), WHITESPACE_LOWER_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.firsts[:-1], counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, counts))
    seeds = itertools.repeat(SHINGLE_SEED)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, seeds), "<u8", len(starts)
    )
    majority_bits = np.zeros((len(counts), 64), bool)
    for text_index, text_hashes in enumerate(
        np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ):
        byte_values = text_hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        byte_counts = np.bincount(byte_values.ravel(), minlength=8 * 256).reshape(
            8, 256
        )
        majority_bits[text_index] = 2 * (byte_counts @ _BYTE_TO_BITS).ravel() > len(
            text_hashes
        )
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


def _assign_tiles(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Assign distinct fingerprints to bounded-size tiles so every candidate pair shares a tile.

    A bucket corresponds to one key of one chain. An oversized bucket is split into blocks, and each
    pair of blocks forms a tile.
    """
    fingerprint = F.col("fingerprint")
    bucket_keys = [
        F.struct(
            F.lit(start).alias("chain_start"),
            F.xxhash64(
                F.lit(_to_signed_int64(mask)),
                fingerprint.bitwiseAND(_to_signed_int64(mask)),
            ).alias("bucket"),
        )
        for start in range(settings.max_distance + 1)
        for mask in settings.key_masks(start)
    ]
    bucketed = fingerprints.select("fingerprint", F.inline(F.array(*bucket_keys)))
    bucket_size = F.col("size")
    other_block = F.col("other_side")
    candidates = with_group_totals(
        bucketed, ["bucket"], {"size": F.count("*")}, [fingerprint], bucket_size > 1
    )
    n_blocks = F.ceil(bucket_size / settings.tile_size)
    block = F.pmod(F.hash(fingerprint), n_blocks)
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        candidates.withColumn(
            "other_side", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        .filter((block != other_block) | (n_blocks == 1))
        .select(tile.alias("tile"), "chain_start", "fingerprint")
    )


def _link_fingerprints(
    settings: SimHashConfig, batches: BatchIterator
) -> Iterator[BatchColumns]:
    """Yield edges from matched fingerprints to their union-find root, not one edge per match."""
    for table in rebatch_by_key(batches, "tile", _ROWS_PER_PASS):
        tiles, chain_starts, fingerprints = (
            column.to_numpy() for column in table.columns
        )
        union_find = UnionFind(fingerprints)
        for start in np.unique(chain_starts).tolist():
            rows = np.flatnonzero(chain_starts == start)
            pairs = _find_close_pairs(
                tiles[rows], fingerprints[rows].view(np.uint64), settings.chain(start)
            )
            for left, right in pairs:
                union_find.unite(rows[left], rows[right])
        yield union_find.edges()


def _find_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, chain: list[tuple[int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-tile row pairs that pass every chain check, ending with the full distance."""
    left = np.arange(len(tiles))
    rows_after = np.searchsorted(tiles, tiles, "right") - left - 1
    for offset in range(1, rows_after.max() + 1):
        left = left[rows_after[left] >= offset]
        candidates = left
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for mask, threshold in chain:
            within_threshold = (
                np.bitwise_count(diff_bits & np.uint64(mask)) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        yield candidates, candidates + offset


def _build_bitmask(bits: np.ndarray) -> int:
    return sum(1 << bit for bit in bits.tolist())


def _to_signed_int64(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask
