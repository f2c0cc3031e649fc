"""Queries that apply each operator to a full corpus table and summarize the result.

The corpus directory holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``NAME.parquet``. Queries with a DuckDB SQL equivalent have a same-named file next to this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.bpe.codec import with_round_trip
from yardbook.llm.corpus import load_default_merges, read_table
from yardbook.llm.decontamination import with_contamination
from yardbook.llm.extraction.main_text import with_main_text
from yardbook.llm.language_model.model import train_and_score
from yardbook.llm.licenses.scan import with_licenses
from yardbook.llm.quality.ranking import PASS_SCORE, fit_ranker, score_quality
from yardbook.llm.quality.rules import fit_rules, with_quality_verdicts
from yardbook.llm.repeats.passages import with_repeated_passages
from yardbook.llm.simhash import find_near_duplicates
from yardbook.llm.warc.reader import summarize_payloads, read_archives
from yardbook.llm.warc.writer import write_archives
from yardbook.session import create_scratch_path


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices detected in each document and their locations."""
    scanned = with_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("best_containment"),
        "matches",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    clustered = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the corpus."""
    scores = train_and_score(
        read_table(spark, data_dir, "documents"), _assign_fold(10) != 0
    )
    scores = scores.withColumn("trained_on", ~F.col("trained_on"))
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores.withColumnRenamed("trained_on", "held_out").withColumn(
        "perplexity", perplexity
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per document, the result of removing every repeated 200-byte substring."""
    return with_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark, by matched words and items."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return with_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality ranker trained on the labels of 75% of the corpus."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(4) == 2
    scored = score_quality(documents, fit_ranker(documents, labels.filter(~held_out)))
    predicted = (F.col("score") >= PASS_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its heuristic and boosted-tree filter results."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = fit_rules(documents, labels)
    return with_quality_verdicts(documents.select("doc_id", "text"), rules).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the record read back for each page."""
    archive_dir = create_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = summarize_payloads(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return with_round_trip(
        read_table(spark, data_dir, "documents"), load_default_merges()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
