"""Train a sharded n-gram model and score documents by routing their n-grams to the shards.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended, so a
null or empty text has one token. The model is not pruned: it contains every training n-gram.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.folders import Folder
from yardbook.llm.arrays import distinct_rows, concat_ranges, run_start_mask
from yardbook.llm.batches import (
    BatchIterator,
    BatchColumns,
    to_binary_array,
    flatten_binary,
    map_batches,
    rebatch_by_bytes,
)
from yardbook.llm.language_model import shards
from yardbook.llm.language_model.packing import pack_ngrams, unpack_ngrams
from yardbook.llm.language_model.tokens import (
    TokenBlock,
    iter_single_row_batches,
    tokenize,
)
from yardbook.llm.language_model.trie import PROBABILITY_CODEBOOK, Trie
from yardbook.llm.language_model.vocabulary import build_vocabulary, assign_word_ids
from yardbook.llm.steps import store
from yardbook.session import create_scratch_path, scratch_scope

# Additive smoothing for every word count, including one extra entry for out-of-vocabulary words.
PSEUDO_COUNT = 0.1

_SUMMARY_FILE = "model.json"


@dataclass(frozen=True)
class TrainingConfig:
    """The n-gram ``order`` and the smoothing weight per distinct successor (``diversity``).

    ``block_bytes`` and ``shard_tokens`` limit per-task memory use and do not affect scores.
    """

    order: int = 3
    diversity: float = 4.0
    block_bytes: int = 8 * 2**20
    shard_tokens: int = 2**20

    def __post_init__(self) -> None:
        if (
            self.order < 2
            or min(self.diversity, self.block_bytes, self.shard_tokens) <= 0
        ):
            raise ValueError(
                "the order must be at least 2, and the other settings positive"
            )


@dataclass(frozen=True)
class ModelSummary:
    order: int
    train_tokens: int
    distinct_words: int

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        total_pseudo_count = PSEUDO_COUNT * (self.distinct_words + 1)
        return (counts + PSEUDO_COUNT) / (self.train_tokens + total_pseudo_count)


class LanguageModel:
    """A model saved to a folder by :func:`train_model` or :func:`train_and_score`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def summary(self) -> ModelSummary:
        return ModelSummary(
            **json.loads(Folder(self.spark, self.folder).read_text(_SUMMARY_FILE))
        )

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score documents, returning one row per input row even if ids are null or duplicated.

        The output has the id, ``n_tokens``, ``n_known`` (in-vocabulary tokens), the model's
        ``train_tokens``, and the text's log10 probability under the unigram (``base_score``) and
        n-gram (``score``) models. Other input columns are dropped.
        """
        output_path = create_scratch_path(self.spark, "scores")
        with scratch_scope(self.spark):
            blocks = tokenize(
                documents,
                F.lit(False),
                id_column,
                text_column,
                TrainingConfig.block_bytes,
            )
            encoded_blocks = store(assign_word_ids(blocks, self._table("vocabulary")))
            return store(
                self.score_blocks(encoded_blocks, id_column).drop("trained_on"),
                output_path,
            )

    def score_blocks(self, blocks: DataFrame, id_column: str) -> DataFrame:
        """Score blocks encoded with word ids from this model's vocabulary."""
        order = self.summary.order
        build_requests = partial(
            _build_lookup_requests,
            order,
            _broadcast_bounds(self._table("bounds"), order),
        )
        requests = (
            map_batches(
                blocks, f"block bigint, {shards.packet_schema(order)}", build_requests
            )
            .hint("rebalance", "shard")
            .join(F.broadcast(self._table("shards")), "shard")
            .sortWithinPartitions("shard")
        )
        serve_requests = partial(
            _serve_lookup_requests,
            order,
            *Folder(self.spark, f"{self.folder}/tries").for_tasks(),
        )
        responses = store(
            map_batches(
                requests, "block bigint, shard int, codes binary", serve_requests
            )
        )
        codes_by_shard = F.array_sort(F.collect_list(F.struct("shard", "codes")))[
            "codes"
        ]
        blocks_with_codes = blocks.join(
            responses.groupBy("block").agg(codes_by_shard.alias("codes")),
            "block",
            "left",
        )
        schema = (
            f"id {blocks.schema['ids'].dataType.elementType.simpleString()}, trained_on boolean, "
            "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        )
        scores = map_batches(
            blocks_with_codes, schema, partial(_score_blocks, self.summary)
        )
        return scores.withColumnRenamed("id", id_column)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def train_model(
    documents: DataFrame,
    folder: str,
    settings: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> LanguageModel:
    """Train on all rows and save to a new folder. With no rows, every text has probability 1."""
    texts = documents.select(F.lit(0).alias("id"), F.col(text_column).alias("text"))
    with scratch_scope(documents.sparkSession):
        _train(texts, F.lit(True), folder, settings, "id", "text")
    return LanguageModel(documents.sparkSession, folder)


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    folder: str | None = None,
    settings: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows, reading the texts once.

    Returns the columns of :meth:`LanguageModel.score`, plus ``trained_on``. The model is saved only
    if a ``folder`` is given.
    """
    spark = documents.sparkSession
    output_path = create_scratch_path(spark, "scores")
    with scratch_scope(spark):
        folder = folder or create_scratch_path(spark, "model")
        blocks = _train(
            documents, is_training, folder, settings, id_column, text_column
        )
        return store(
            LanguageModel(spark, folder).score_blocks(blocks, id_column), output_path
        )


def _train(
    documents: DataFrame,
    is_training: Column,
    folder: str,
    settings: TrainingConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Train and save the model, writing the summary last. Return all documents' encoded blocks."""
    spark = documents.sparkSession
    order = settings.order
    blocks_path = create_scratch_path(spark, "blocks")
    with scratch_scope(spark):
        blocks = tokenize(
            documents, is_training, id_column, text_column, settings.block_bytes
        )
        vocabulary = store(build_vocabulary(blocks), f"{folder}/vocabulary")
        blocks = store(assign_word_ids(blocks, vocabulary), blocks_path)
    summary = ModelSummary(
        order, *vocabulary.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    )
    with scratch_scope(spark):
        bounds_df = shards.compute_shard_bounds(
            blocks, order, summary.train_tokens, settings.shard_tokens
        )
        bounds = _broadcast_bounds(store(bounds_df, f"{folder}/bounds"), order)
        shard_files = shards.build_tries(
            blocks, bounds, order, settings.diversity, f"{folder}/tries"
        )
        store(shard_files, f"{folder}/shards")
    Folder(spark, folder).publish_text(_SUMMARY_FILE, json.dumps(asdict(summary)))
    return blocks


def _broadcast_bounds(bounds: DataFrame, order: int) -> Broadcast[np.ndarray]:
    ngrams = (
        bounds.toArrow()["gram"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, order)
    )
    return bounds.sparkSession.sparkContext.broadcast(
        ngrams[np.lexsort(ngrams.T[::-1])]
    )


def _build_lookup_requests(
    order: int, bounds: Broadcast[np.ndarray], batches: BatchIterator
) -> Iterator[BatchColumns]:
    for block in map(TokenBlock, iter_single_row_batches(batches)):
        ngrams, _ = block.grams(order)
        shard_ids, offsets = shards.route_to_shards(ngrams, bounds.value)
        yield np.full(len(shard_ids), block.number), shard_ids, *pack_ngrams(
            ngrams, offsets
        )


def _serve_lookup_requests(
    order: int, file_store: fs.FileSystem, folder: str, batches: BatchIterator
) -> Iterator[BatchColumns]:
    columns = shards.word_columns(order)
    load_trie = lru_cache(maxsize=1)(lambda name: Trie(file_store, f"{folder}/{name}"))
    for requests in rebatch_by_bytes(_split_by_shard(batches), columns[-1]):
        requested_ngrams, offsets = unpack_ngrams([requests[name] for name in columns])
        distinct_ngrams, inverse = distinct_rows(requested_ngrams)
        codes = (
            load_trie(requests["file"][0].as_py())
            .look_up(distinct_ngrams)
            .take(inverse, axis=0)
        )
        yield requests["block"], requests["shard"], to_binary_array(
            codes, offsets * codes[0].size
        )


def _split_by_shard(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy())).tolist()
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )


def _score_blocks(
    summary: ModelSummary, batches: BatchIterator
) -> Iterator[BatchColumns]:
    """Score documents by interpolating from unigrams up to each token's longest context."""
    for row in iter_single_row_batches(batches):
        block = TokenBlock(row)
        counts = block.word_counts.take(block.tokens)
        ngram_probs = unigram_probs = summary.word_probabilities(counts)
        if summary.train_tokens:
            _, inverse = block.grams(summary.order)
            codes = flatten_binary(row["codes"].flatten())[0].reshape(
                -1, summary.order - 1, 2
            )
            codes, token_positions = codes.take(inverse, axis=0), concat_ranges(
                0, block.lengths
            )
            for level in range(summary.order - 1):
                backoff, discounted_probs = (
                    PROBABILITY_CODEBOOK.take(np.roll(level_codes, level))
                    for level_codes in codes[:, level].T
                )
                interpolated = np.minimum(discounted_probs + backoff * ngram_probs, 1)
                ngram_probs = np.where(
                    token_positions >= level, interpolated, ngram_probs
                )
        n_known, base_score, score = (
            np.add.reduceat(values, block.offsets[:-1])
            for values in (
                np.sign(counts),
                np.log10(unigram_probs),
                np.log10(ngram_probs),
            )
        )
        train_tokens = np.full(len(n_known), summary.train_tokens)
        yield block.ids, block.training, block.lengths, n_known, train_tokens, base_score, score
