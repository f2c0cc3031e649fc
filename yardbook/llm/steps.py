"""Helpers for operators that make multiple passes over a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.batches import temp_column_name
from yardbook.session import materialize, with_settings

DOCUMENT_KEY = ["id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files immediately.

    Peak disk usage is then set by the largest step rather than the sum of all steps.
    """
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, path)


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns. The text hash disambiguates duplicate or null ids."""
    return [F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")]


def join_document_results(
    documents: DataFrame, results: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, str]:
    """Left join ``results``, which must be unique on ``DOCUMENT_KEY``, as a struct column.

    Returns the joined DataFrame and the struct column's name, generated to avoid collisions.
    """
    result_column = temp_column_name()
    result_struct = F.col(result_column)
    same_id = F.col(id_column).eqNullSafe(result_struct["id"])
    same_text = F.xxhash64(text_column) == result_struct["text_hash"]
    nested_results = results.select(F.struct("*").alias(result_column))
    return documents.join(nested_results, same_id & same_text, "left"), result_column
