"""Tokenize documents into blocks of word ids, so Spark shuffles one row per block, not per token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.arrays import distinct_rows, lengths_to_offsets
from yardbook.llm.batches import (
    BatchIterator,
    BatchColumns,
    map_batches,
    rebatch_by_bytes,
    text_to_bytes,
)
from yardbook.llm.language_model.packing import downcast_ints, pack, pack_words, unpack
from yardbook.llm.steps import store
from yardbook.llm.words import WHITESPACE_LOWER_TABLE, TokenizedTexts

# Words are never empty, so the empty string can mark both the start and the end of a text.
BOUNDARY_TOKEN = b""
# The id for out-of-vocabulary words, also used to pad n-grams past the end of a text.
NO_WORD_ID = 0


def tokenize(
    documents: DataFrame,
    is_training: Column,
    id_column: str,
    text_column: str,
    block_bytes: int,
) -> DataFrame:
    """Group whole documents into blocks whose ``tokens`` index the block's distinct ``words``."""
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        text_to_bytes(text_column).alias("text"),
    )
    schema = (
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, training array<boolean>, "
        "lengths array<bigint>, tokens binary, n_words bigint, words binary, train_counts binary"
    )
    blocks = map_batches(texts, schema, partial(_tokenize_batches, block_bytes))
    return store(blocks.withColumn("block", F.monotonically_increasing_id()))


class TokenBlock:
    """An encoded block whose tokens index ``word_ids``, sorted ascending from ``NO_WORD_ID``."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.ids = row["ids"].flatten()
        self.training = row["training"].flatten().to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"].flatten().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.tokens = unpack(row["tokens"])[0]
        self.word_ids = downcast_ints(np.cumsum(unpack(row["word_ids"])[0]))
        self.word_counts = unpack(row["word_counts"])[0]

    @property
    def training_tokens(self) -> np.ndarray:
        return np.flatnonzero(np.repeat(self.training, self.lengths))

    def grams(
        self, order: int, token_indices: np.ndarray | slice = slice(None)
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct n-grams at ``token_indices`` and their inverse indices.

        Each token's n-gram starts with the preceding word. It is padded with ``NO_WORD_ID`` after
        the end of the text and after an out-of-vocabulary word.
        """
        is_end = np.zeros(len(self.tokens), bool)
        is_end[self.offsets[1:] - 1] = True
        columns = [np.roll(self.tokens, 1)]
        for lookahead in range(order - 1):
            can_extend = columns[-1] != NO_WORD_ID
            if lookahead:
                can_extend &= ~np.roll(is_end, 1 - lookahead)
            columns.append(np.roll(self.tokens, -lookahead) * can_extend)
        distinct_ngrams, inverse = distinct_rows(
            [column[token_indices] for column in columns]
        )
        return [self.word_ids.take(column) for column in distinct_ngrams], inverse


def iter_single_row_batches(batches: BatchIterator) -> BatchIterator:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _tokenize_batches(
    block_bytes: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for batch in rebatch_by_bytes(batches, "text", block_bytes):
        tokenized = TokenizedTexts(batch["text"].to_pylist(), WHITESPACE_LOWER_TABLE)
        distinct_words = pa.concat_arrays(
            [pa.array([BOUNDARY_TOKEN], pa.large_binary()), tokenized.distinct]
        )
        tokens = np.insert(tokenized.ids + 1, tokenized.firsts[1:], 0)
        lengths = tokenized.counts + 1
        train_mask = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), lengths
        )
        train_counts = np.bincount(tokens[train_mask], minlength=len(distinct_words))
        yield (
            *map(_to_single_list_array, (batch["id"], batch["training"], lengths)),
            pack(tokens),
            [len(distinct_words)],
            pack_words(distinct_words, [0, len(distinct_words)]),
            pack(train_counts),
        )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
