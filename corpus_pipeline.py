"""Pipeline that converts raw documents to token IDs for training.

Quality filtering runs first so that a low-quality document is never kept in place of a good near
duplicate. Near-duplicate removal runs before passage deduplication, which would otherwise remove
every copy of a text. Each stage's output is written as Parquet to the shared directory and read
back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.bpe.codec import with_token_ids
from yardbook.llm.corpus import load_default_merges, read_table
from yardbook.llm.decontamination import decontaminate
from yardbook.llm.quality.ranking import fit_ranker, filter_high_quality
from yardbook.llm.repeats.passages import remove_repeated_passages
from yardbook.llm.simhash import drop_near_duplicates
from yardbook.llm.steps import store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on the labels table in ``sf_dir``."""
    return filter_high_quality(
        docs, fit_ranker(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 200 bytes or more, and drop documents left empty as a result."""
    n_chars = F.coalesce(F.length("text").cast("bigint"), "n_chars")
    return remove_repeated_passages(docs).withColumn("n_chars", n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing the ``text`` column with ``n_tokens`` and ``token_ids``."""
    return with_token_ids(docs, load_default_merges()).drop("text")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
