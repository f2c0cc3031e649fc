import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import WittenBellReference
from tests.llm.corpora import collect_by_id, make_documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_records, rows
from tests.support.faults import fail_first_attempts
from yardbook.llm.language_model import elias_fano
from yardbook.llm.language_model.model import (
    LanguageModel,
    TrainingConfig,
    train_and_score,
    train_model,
)
from yardbook.llm.language_model.packing import pack_ngrams, unpack_ngrams

NUMBERS = st.integers(0, 40) | st.integers(0, 2**50)


def chatter(seed):
    """Generate skewed text from a small vocabulary, with one bigram in about a third of draws."""
    rng = random.Random(seed)
    words = ["of the"] * 5 + list("abcdefghijkl") + [f"rare{seed}"]
    return " ".join(rng.choices(words, k=rng.randint(0, 40)))


@given(st.lists(NUMBERS), st.lists(NUMBERS))
def test_elias_fano_supports_random_access_and_successor_queries(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    targets = np.concatenate((values, values + 1, np.array(extra_targets, np.int64)))
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    positions, is_exact_match = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    assert len(elias_fano.encode(np.arange(1, 8001) * 64)) <= 8000 * (6 + 2) // 8 + 40


@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), min_size=2))
def test_packed_ngrams_round_trip(ngrams):
    columns = np.array(sorted(ngrams)).T
    offsets = np.array([0, len(ngrams) // 2, len(ngrams)])
    unpacked, unpacked_offsets = unpack_ngrams(pack_ngrams(columns, offsets))
    assert np.array_equal(unpacked, columns) and np.array_equal(
        unpacked_offsets, offsets
    )


@pytest.mark.parametrize("order", [2, 4])
def test_scores_are_independent_of_hot_context_sharding(spark, order):
    texts = [None, *map(chatter, range(150))]
    corpus_df = make_documents(spark, texts)
    is_training = F.col("doc_id") < 100
    baseline_df = train_and_score(
        corpus_df, is_training, settings=TrainingConfig(order)
    )
    sharded_config = TrainingConfig(order, block_bytes=500, shard_tokens=40)
    assert_same_rows(
        train_and_score(
            fail_first_attempts(corpus_df), is_training, settings=sharded_config
        ),
        baseline_df,
    )
    reference = WittenBellReference(texts[:100], order)
    for doc_id, row in collect_by_id(baseline_df).items():
        reference.check(row, texts[doc_id])


def test_saved_model_scores_new_rows(spark, tmp_path):
    train_texts = list(map(chatter, range(30)))
    train_model(
        make_documents(spark, train_texts),
        str(tmp_path),
        TrainingConfig(shard_tokens=100),
    )
    texts = [(1, "of the a"), (1, "of the a"), (None, "never seen"), (2, None)]
    scored_df = LanguageModel(spark, str(tmp_path)).score(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert rows(scored_df, "doc_id", "n_known") == [(None, 1), (1, 4), (1, 4), (2, 1)]
    for row in to_records(scored_df):
        WittenBellReference(train_texts).check(row, dict(texts)[row["doc_id"]])


def test_empty_training_set_gives_zero_log_probability(spark):
    scored_df = train_and_score(
        make_documents(spark, ["a b"]), F.lit(None).cast("boolean")
    )
    assert rows(scored_df) == [(0, False, 3, 0, 0, 0.0, 0.0)]
