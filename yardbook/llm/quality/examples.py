"""Bounded sampling of labelled documents for training quality models."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.batches import (
    BatchColumns,
    flatten_binary,
    text_to_bytes,
    with_batch_columns,
)

FeatureExtractor = Callable[[list[bytes]], np.ndarray]


def collect_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    describe: FeatureExtractor,
    max_examples: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for at most ``max_examples`` documents, sampled by id hash.

    Texts are reduced to features on the executors and never collected. Null labels, null ids and
    labels without a matching document are ignored. Multiple labels for an id are averaged, and
    examples are deduplicated by id.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), text_to_bytes(text_column).alias("text")
    )
    sampled_labels = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double"))
        .dropna()
        .groupBy("id")
        .agg(F.avg(label_column).alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    sample = texts.join(F.broadcast(sampled_labels), "id")
    examples = (
        with_batch_columns(
            sample,
            "features binary",
            partial(_extract_packed_features, describe),
            F.col("text"),
        )
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("features", "ascending"), ("label", "ascending")])
    )
    n_features = describe([b""]).shape[1]
    features = (
        flatten_binary(examples["features"])[0].view("<f4").reshape(-1, n_features)
    )
    return features, examples["label"].to_numpy()


def _extract_packed_features(
    describe: FeatureExtractor, texts: pa.Array
) -> BatchColumns:
    return [[row.tobytes() for row in describe(texts.to_pylist()).astype("<f4")]]
