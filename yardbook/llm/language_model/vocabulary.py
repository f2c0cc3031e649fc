"""A distributed corpus vocabulary, which never has to fit on one machine.

Words are hash-partitioned. Each block sends each partition one packet (a packed row) of its
distinct words. This avoids skew: a word that makes up a third of the corpus shuffles no more data
than one that occurs once per block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.arrays import lengths_to_offsets
from yardbook.llm.batches import BatchIterator, BatchColumns, map_batches, map_groups
from yardbook.llm.language_model.packing import pack, pack_words, unpack, unpack_words
from yardbook.llm.language_model.tokens import NO_WORD_ID, iter_single_row_batches
from yardbook.llm.steps import store
from yardbook.operators.ordering import with_running_totals

_WORDS_PER_PARTITION = 2**19
_PASSTHROUGH_COLUMNS = ["block", "ids", "training", "lengths"]


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``word_id`` (1-based frequency rank)."""
    packets, _ = _partition_words(blocks)
    counts = store(
        map_groups("part", "word binary, count bigint", _sum_word_counts, packets)
    )
    return with_running_totals(counts, [F.desc("count"), "word"], {"word_id": F.lit(1)})


def assign_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each block's words with their ids and counts, as expected by ``TokenBlock``."""
    packets, n_partitions = _partition_words(blocks)
    keyed_vocabulary = vocabulary.withColumn("part", F.crc32("word") % n_partitions)
    lookup_schema = (
        "block bigint, positions binary, word_ids binary, word_counts binary"
    )
    lookups = store(
        map_groups(
            "part",
            lookup_schema,
            _lookup_word_ids,
            packets.drop("counts"),
            keyed_vocabulary,
        )
    )
    passthrough_schema = (
        blocks.select(*_PASSTHROUGH_COLUMNS).schema.toNullable().toDDL()
    )
    schema = f"{passthrough_schema}, tokens binary, word_ids binary, word_counts binary"
    return map_groups(
        "block",
        schema,
        _remap_word_ids,
        blocks.select(*_PASSTHROUGH_COLUMNS, "tokens"),
        lookups,
    )


def _partition_words(blocks: DataFrame) -> tuple[DataFrame, int]:
    n_partitions = (
        blocks.agg(F.sum("n_words")).first()[0] or 0
    ) // _WORDS_PER_PARTITION + 1
    schema = "part bigint, block bigint, words binary, positions binary, counts binary"
    words = blocks.select("block", "words", "train_counts")
    return (
        map_batches(words, schema, partial(_hash_partition_batches, n_partitions)),
        n_partitions,
    )


def _hash_partition_batches(
    parts: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for row in iter_single_row_batches(batches):
        words, _ = unpack_words(row["words"])
        word_partitions = (
            np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64) % parts
        )
        order, (partition_ids, sizes) = np.argsort(word_partitions), np.unique(
            word_partitions, return_counts=True
        )
        offsets = lengths_to_offsets(sizes)
        counts = unpack(row["train_counts"])[0]
        yield (
            partition_ids,
            np.full(len(partition_ids), row["block"][0].as_py()),
            pack_words(words.take(order), offsets),
            pack(order, offsets),
            pack(counts.take(order), offsets),
        )


def _sum_word_counts(packets: pa.Table) -> BatchColumns:
    words = unpack_words(packets["words"])[0].dictionary_encode()
    counts = np.bincount(words.indices, unpack(packets["counts"])[0]).astype(np.int64)
    return words.dictionary.filter(counts > 0), counts[counts > 0]


def _lookup_word_ids(packets: pa.Table, known: pa.Table) -> BatchColumns:
    words, offsets = unpack_words(packets["words"])
    entries = known.select(["word_id", "count"]).take(pc.index_in(words, known["word"]))
    packed_columns = (
        pack(column.fill_null(NO_WORD_ID).to_numpy(), offsets)
        for column in entries.columns
    )
    return packets["block"], packets["positions"], *packed_columns


def _remap_word_ids(block: pa.Table, answers: pa.Table) -> BatchColumns:
    positions, ids, counts = (
        unpack(column)[0] for column in answers.drop_columns("block").columns
    )
    word_ids, inverse = np.unique(np.append(ids, NO_WORD_ID), return_inverse=True)
    index_map = np.empty(len(ids), np.int32)
    word_counts = np.zeros(len(word_ids), np.int64)
    index_map[positions], word_counts[inverse[:-1]] = inverse[:-1], counts
    tokens = index_map.take(unpack(block["tokens"])[0])
    packed_columns = map(pack, (tokens, np.diff(word_ids, prepend=0), word_counts))
    return *block.select(_PASSTHROUGH_COLUMNS).columns, *packed_columns
