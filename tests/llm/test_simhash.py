import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import make_documents, random_text, with_conflicting_columns
from tests.support.compare import rows
from tests.support.faults import fail_first_attempts
from tests.support.frames import frame
from yardbook.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)


@given(st.integers(0, 15), st.permutations(range(64)))
def test_pairs_within_max_distance_pass_a_chain_filter_and_share_a_key(distance, bits):
    config = SimHashConfig(max_distance=distance)
    diff_bits = sum(1 << b for b in bits[:distance])
    assert any(
        all(
            (diff_bits & mask).bit_count() <= max_bits
            for mask, max_bits in config.chain(start)
        )
        and any(diff_bits & mask == 0 for mask in config.key_masks(start))
        for start in range(distance + 1)
    )


@pytest.mark.parametrize(
    "settings", [SimHashConfig(tile_size=16), SimHashConfig(max_distance=2)]
)
def test_clusters_match_brute_force_with_skewed_buckets_and_transitive_matches(
    spark, settings
):
    rng = random.Random(1)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [flip_random_bits(2**64 - 1, rng.randint(0, 6)) for _ in range(400)]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([0, 1, 2, 3, 4, 4, 4, 5, 30]))
        )
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    clusters_df = cluster_fingerprints(
        frame(spark, "id int, fingerprint bigint", signed_rows), settings
    )
    expected = brute_force.connected_components(fingerprints, settings.max_distance)
    assert rows(clusters_df, "id", "component_id") == list(enumerate(expected))


def test_clusters_duplicate_rows_and_null_ids_with_task_retries(spark):
    texts = [
        (5, random_text(1)),
        (5, random_text(1)),
        (None, random_text(1)),
        (None, random_text(2)),
        (8, None),
        (7, " "),
    ]
    input_df = fail_first_attempts(make_documents(spark, texts))
    result_df = find_near_duplicates(
        with_conflicting_columns(input_df, "fingerprint", "component_id")
    )
    expected = [(None, None), (None, 5), (5, 5), (5, 5), (7, 7), (8, 7)]
    assert rows(result_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    long_text = random_text(1, 3000)
    texts = [
        (4, long_text + " ka"),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (3, random_text(2)),
        (None, random_text(3)),
    ]
    input_df = with_conflicting_columns(make_documents(spark, texts), "fingerprint")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert set(rows(deduplicated_df, "doc_id", "text")) == {
        (3, long_text),
        (3, random_text(2)),
        (None, random_text(3)),
    }
    assert deduplicated_df.count() == 3
