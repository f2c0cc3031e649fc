"""Input loaders for the built-in corpus queries and the pipeline."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yardbook.errors import NotFoundError
from yardbook.llm.bpe.merges import Merges

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_load_merges_cached = cache(Merges.from_rank_file)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_merges(tokenizer_dir: str | None = None) -> Merges:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise NotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}"
        )
    return _load_merges_cached(Path(directory) / DEFAULT_RANK_FILE)
