"""An exact edit-distance join that avoids comparing all pairs.

Candidate pairs are found by joining on signatures that any two strings within k edits must share:

* Short strings use deletion signatures: deleting up to k characters from each makes them equal.
  These retain most of the string, so a common surname does not pair up unrelated people.
* Long strings have too many deletion variants, so they are split into k + 1 segments. After k edits
  one segment is still intact and shifted by at most k positions (Li et al., "Pass-Join", 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SHORT_TEXT_LENGTH = 32


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return all pairs of strings at most ``max_distance`` edits apart, with their ``distance``.

    Each side must have a single column of distinct strings, and the column names must differ.
    """
    (left_name,), (right_name,) = left.columns, right.columns
    left = _repartition_texts(left)
    right = _repartition_texts(right)
    length = F.length("text")
    margin = F.lit(max_distance)
    left_keys = _deletion_signatures(
        left.filter(length <= MAX_SHORT_TEXT_LENGTH + margin), max_distance
    ).union(
        _segment_signatures(
            left.filter(length > MAX_SHORT_TEXT_LENGTH - margin), max_distance, margin
        )
    )
    right_keys = _deletion_signatures(
        right.filter(length <= MAX_SHORT_TEXT_LENGTH), max_distance
    ).union(
        _segment_signatures(
            right.filter(length > MAX_SHORT_TEXT_LENGTH), max_distance, F.lit(0)
        )
    )
    return (
        left_keys.toDF(left_name, "signature")
        .join(right_keys.toDF(right_name, "signature").hint("merge"), "signature")
        .withColumn("distance", F.levenshtein(left_name, right_name, max_distance))
        .filter(F.col("distance") >= 0)
        .select(left_name, right_name, "distance")
        .distinct()
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition across all cores, since signatures expand a small input roughly 1000x."""
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return texts.toDF("text").repartition(num_partitions, "text")


def _deletion_signatures(texts: DataFrame, max_distance: int) -> DataFrame:
    """Hash every variant of each string with up to ``max_distance`` characters deleted.

    Deleting from right to left generates each combination once; position 0 means no more deletions.
    """
    pos = F.col("place")
    variants = texts.select(
        "text", F.col("text").alias("rest"), (F.length("text") + 1).alias("place")
    )
    shortened = F.when(pos == 0, F.col("rest")).otherwise(
        F.overlay("rest", F.lit(""), pos, 1)
    )
    next_pos = F.explode(F.sequence(F.lit(0), F.greatest(pos - 1, F.lit(0))))
    for _ in range(max_distance):
        variants = variants.withColumn("place", next_pos).withColumn("rest", shortened)
    return variants.select("text", F.xxhash64("rest"))


def _segment_signatures(
    texts: DataFrame, max_distance: int, margin: Column
) -> DataFrame:
    """Hash the segments of possible matches whose length and offsets differ by up to ``margin``."""
    num_segments = max_distance + 1
    match_length = F.length("text") + F.col("growth")
    segment = F.col("part")
    start, end = (
        F.floor(match_length * i / num_segments).cast("int")
        for i in (segment, segment + 1)
    )
    return (
        texts.withColumn("part", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("growth", F.explode(F.sequence(-margin, margin)))
        .withColumn("shift", F.explode(F.sequence(-margin, margin)))
        .filter(F.abs("shift") + F.abs(F.col("growth") + F.col("shift")) <= margin)
        .filter(start + F.col("shift") >= 0)
        .select(
            "text",
            F.xxhash64(
                match_length,
                segment,
                F.substr("text", start + F.col("shift") + 1, end - start),
            ),
        )
    )
