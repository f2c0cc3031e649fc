"""Count n-grams by shard and build a trie for each shard.

N-grams are range-partitioned into shards with roughly equal occurrence counts. A frequent word or
bigram can span several shards, so only contexts at shard boundaries need to be aggregated across
shards.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.folders import Folder
from yardbook.llm.arrays import distinct_rows
from yardbook.llm.batches import BatchIterator, BatchColumns, map_batches, map_groups
from yardbook.llm.language_model.packing import (
    downcast_ints,
    pack,
    pack_ngrams,
    unpack,
    unpack_ngrams,
)
from yardbook.llm.language_model.tokens import TokenBlock, iter_single_row_batches
from yardbook.llm.language_model.trie import iter_boundary_contexts, write_trie
from yardbook.llm.steps import store
from yardbook.operators.ordering import with_running_totals

# Caps the broadcast size, which is a few n-grams per shard. Past this limit, shards grow instead.
MAX_SHARDS = 2**20

_SAMPLES_PER_SHARD = 256
_BOUNDARY_CONTEXTS_TYPE = (
    "array<struct<context: array<bigint>, total: bigint, kinds: bigint>>"
)


def word_columns(order: int) -> list[str]:
    return [f"word{k}" for k in range(order)]


def packet_schema(order: int) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in word_columns(order))])


def compute_shard_bounds(
    blocks: DataFrame, order: int, train_tokens: int, shard_tokens: int
) -> DataFrame:
    """Return the lower-bound ``gram`` of every shard except the first.

    The bounds affect load balancing only, never scores.
    """
    shard_tokens = max(shard_tokens, math.ceil(train_tokens / MAX_SHARDS))
    stride = math.ceil(shard_tokens / _SAMPLES_PER_SHARD)
    sample = map_batches(
        blocks, "gram array<bigint>", partial(_sample_ngrams, order, stride)
    )
    sample_counts = store(sample.groupBy("gram").agg(F.count("*").alias("weight")))
    cumulative_counts = with_running_totals(
        sample_counts, ["gram"], {"through": F.col("weight")}
    )
    previous_total = F.col("through") - F.col("weight")
    running_total = F.col("through")
    start_shard, end_shard = (
        F.floor(total * stride / shard_tokens)
        for total in (previous_total, running_total)
    )
    return cumulative_counts.filter(
        (start_shard != end_shard) & (previous_total > 0)
    ).select("gram")


def route_to_shards(
    ngrams: Sequence[np.ndarray], bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted n-grams, returning the non-empty shards' ids and segment offsets."""
    offsets = np.searchsorted(
        _to_sort_keys(np.column_stack(ngrams)), _to_sort_keys(bounds)
    )
    offsets = np.concatenate(([0], offsets, [len(ngrams[0])]))
    shard_ids = np.flatnonzero(np.diff(offsets))
    return shard_ids, np.append(offsets[shard_ids], offsets[-1])


def build_tries(
    blocks: DataFrame,
    bounds: Broadcast[np.ndarray],
    order: int,
    diversity: float,
    folder: str,
) -> DataFrame:
    """Write each shard's trie to ``folder`` and return a manifest of ``shard`` and ``file`` rows.

    Each task attempt uses a unique file name, so the manifest lists only successful attempts.
    """
    schema = f"{packet_schema(order)}, counts binary"
    partial_counts = map_batches(blocks, schema, partial(_count_ngrams, order, bounds))
    shard_counts = store(
        map_groups(
            "shard",
            f"{schema}, edges {_BOUNDARY_CONTEXTS_TYPE}",
            partial(_merge_shard_counts, bounds),
            partial_counts,
        )
    )
    context_window = Window.partitionBy("context")
    boundary_totals = (
        shard_counts.select("shard", F.inline("edges"))
        .withColumns(
            {name: F.sum(name).over(context_window) for name in ("total", "kinds")}
        )
        .groupBy("shard")
        .agg(F.collect_list(F.struct("context", "total", "kinds")).alias("edges"))
    )
    file_store, path = Folder(blocks.sparkSession, folder).for_tasks()
    file_store.create_dir(path)
    write_tries = partial(_write_shard_tries, order, diversity, file_store, path)
    trie_inputs = shard_counts.drop("edges").join(F.broadcast(boundary_totals), "shard")
    return map_batches(trie_inputs, "shard int, file string", write_tries)


def _sample_ngrams(
    order: int, stride: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for block in map(TokenBlock, iter_single_row_batches(batches)):
        ngrams, inverse = block.grams(
            order, block.training_tokens[stride - 1 :: stride]
        )
        yield [np.column_stack(ngrams)[inverse].tolist()]


def _count_ngrams(
    order: int, bounds: Broadcast[np.ndarray], batches: BatchIterator
) -> Iterator[BatchColumns]:
    for block in map(TokenBlock, iter_single_row_batches(batches)):
        if block.training.any():
            ngrams, inverse = block.grams(order, block.training_tokens)
            shard_ids, offsets = route_to_shards(ngrams, bounds.value)
            yield shard_ids, *pack_ngrams(ngrams, offsets), pack(
                np.bincount(inverse), offsets
            )


def _merge_shard_counts(
    bounds: Broadcast[np.ndarray], packets: pa.Table
) -> BatchColumns:
    """Merge the partial n-gram counts for one shard.

    The next shard's first n-gram is included with a count of zero, because a query that falls
    between the two shards may share its context.
    """
    shard_id = packets["shard"][0].as_py()
    ngrams, _ = unpack_ngrams(
        [packets[name] for name in word_columns(bounds.value.shape[1])]
    )
    upper_bound = downcast_ints(bounds.value[shard_id : shard_id + 1])
    ngrams, inverse = distinct_rows(
        [np.append(*parts) for parts in zip(ngrams, upper_bound.T)]
    )
    partial_counts, _ = unpack(packets["counts"])
    counts = np.bincount(
        inverse[: len(partial_counts)], partial_counts, len(ngrams[0])
    ).astype(np.int64)
    return (
        [shard_id],
        *pack_ngrams(ngrams),
        pack(counts),
        [list(iter_boundary_contexts(ngrams, counts))],
    )


def _write_shard_tries(
    order: int,
    diversity: float,
    file_store: fs.FileSystem,
    folder: str,
    batches: BatchIterator,
) -> Iterator[BatchColumns]:
    for row in iter_single_row_batches(batches):
        ngrams, _ = unpack_ngrams([row[name] for name in word_columns(order)])
        boundary_contexts = row["edges"][0].as_py()
        boundary_totals = {
            tuple(entry["context"]): (entry["total"], entry["kinds"])
            for entry in boundary_contexts
        }
        name = f"{row['shard'][0].as_py():07d}-{uuid.uuid4().hex}.arrow"
        with file_store.open_output_stream(f"{folder}/{name}") as stream:
            write_trie(
                stream, ngrams, unpack(row["counts"])[0], boundary_totals, diversity
            )
        yield row["shard"], [name]


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode integer rows as byte strings that preserve lexicographic order."""
    return ngrams.astype(">u8").view(f"S{8 * ngrams.shape[1]}").ravel()
