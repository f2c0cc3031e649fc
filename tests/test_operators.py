"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tests.support.frames import frame
from yardbook.errors import ConvergenceError
from yardbook.operators.components import cluster_by_shared_links
from yardbook.operators.edit_distance import MAX_SHORT_TEXT_LENGTH, edit_distance_join
from yardbook.operators.latest import greatest_per_key
from yardbook.operators.ordering import exact_medians, with_running_totals
from yardbook.operators.ridge import fit_two_way_effects
from yardbook.operators.runs import sessionize
from yardbook.session import with_settings


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so groups span multiple partitions, as they do at scale."""
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_greatest_per_key_keeps_whole_row_and_ranks_nulls_lowest(spark):
    records = [
        ("a", 2, None, 9),
        ("a", 1, "x", 3),
        ("a", None, "z", 5),
        (None, 0, "y", 1),
    ]
    df = frame(spark, "key string, rank int, note string, first int", records)
    result_df = greatest_per_key(df, ["key"], ["rank"], least=["first"])
    assert rows(result_df) == [(None, 0, "y", 1), ("a", 2, None, 3)]


def brute_force_clusters(memberships):
    labels = {member: member for member, _ in memberships}
    edges = [
        (a, b)
        for (a, link_a), (b, link_b) in itertools.permutations(memberships, 2)
        if link_a is not None and link_a == link_b
    ]
    while changes := [(a, b) for a, b in edges if labels[b] < labels[a]]:
        for a, b in changes:
            labels[a] = min(labels[a], labels[b])
    return sorted(labels.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_match_transitive_closure(spark, seed):
    rng = random.Random(seed)
    memberships = [
        (rng.randrange(150), rng.choice([None, *range(150)])) for _ in range(220)
    ]
    result_df = cluster_by_shared_links(
        frame(spark, "member int, link int", memberships)
    )
    assert rows(result_df) == brute_force_clusters(memberships)


def test_long_shuffled_chain_forms_single_cluster(spark):
    members = random.Random(3).sample(range(400), 400)
    memberships = [
        (member, i + offset) for i, member in enumerate(members) for offset in (0, 1)
    ]
    result_df = cluster_by_shared_links(
        frame(spark, "member int, link int", memberships)
    )
    assert rows(result_df) == [(member, 0) for member in range(400)]


def test_clustering_ignores_links_with_too_many_members(spark):
    memberships = [
        (1, "all"),
        (2, "all"),
        (3, "all"),
        (2, "pair"),
        (3, "pair"),
        (3, "pair"),
    ]
    result_df = cluster_by_shared_links(
        frame(spark, "member int, link string", memberships), 2
    )
    assert rows(result_df) == [(1, 1), (2, 2), (3, 2)]


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("limit", [1, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng, alphabet = random.Random(limit), "ab é🌳"
    lengths = [
        0,
        1,
        3,
        5,
        12,
        *range(MAX_SHORT_TEXT_LENGTH - 3, MAX_SHORT_TEXT_LENGTH + 5),
        70,
    ]
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    left, right = (
        {add_typos(base_text) for base_text in base_texts * 6} for _ in range(2)
    )
    candidates = [(a, b) for a in left for b in right if abs(len(a) - len(b)) <= limit]
    expected = [
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= limit
    ]
    input_dfs = frame(spark, "a string", zip(left)), frame(
        spark, "b string", zip(right)
    )
    assert rows(edit_distance_join(*input_dfs, limit)) == sorted(expected)


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    rng = random.Random(4)
    records = [
        (rng.choice("aaab"), position, rng.randint(-5, 9)) for position in range(300)
    ]
    totals, expected = defaultdict(int), []
    for key, position, amount in reversed(records):
        totals[key] += amount
        expected.append((key, position, amount, totals[key]))
    df = frame(spark, "key string, place int, amount int", records)
    result_df = with_running_totals(
        df, [F.desc("place")], {"so_far": F.col("amount")}, ["key"]
    )
    assert rows(result_df) == sorted(expected)


def test_medians_are_exact_across_partition_boundaries(spark, many_slices):
    rng = random.Random(5)
    groups = {
        size: [rng.choice([1.0, rng.random() * 2]) for _ in range(size)]
        for size in (1, 2, 3, 4, 7, 50, 301, 400)
    }
    records = [
        (key, value) for key, group in groups.items() for value in (*group, None)
    ]
    result_df = exact_medians(
        frame(spark, "key int, value double", records), ["key"], "value"
    )
    assert dict(rows(result_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_sessions_span_midnight_and_multiple_days(spark):
    rng = random.Random(6)
    max_gap = timedelta(hours=5)
    readings, expected = [], []
    for key in ("a", "b"):
        timestamp = datetime(2024, 1, 1)
        state = None
        session = None
        for _ in range(200):
            gap = timedelta(hours=rng.choice([1, 2, 4, 5] * 6 + [6, 40]))
            prev_state = state
            state = rng.choice([state] * 12 + ["x", "y", None])
            timestamp = timestamp + gap
            level = rng.randrange(100)
            readings.append((key, timestamp, state, level))
            if session is None or gap > max_gap or state != prev_state:
                expected.append(session := [key, timestamp, timestamp, state, 0, level])
            session[2], session[4], session[5] = (
                timestamp,
                session[4] + 1,
                max(session[5], level),
            )
    df = frame(spark, "key string, at timestamp_ntz, state string, level int", readings)
    result_df = sessionize(
        df, ["key"], "at", max_gap, states=["state"], peaks=["level"]
    )
    assert rows(result_df) == sorted(map(tuple, expected))


def make_observations(count=600):
    """Generate two-factor observations.

    Level 0 of the first factor co-occurs with every level of the second, as a pool crew does.
    """
    rng = random.Random(7)
    pairs = [
        (rng.choice([0, b // 2, b // 2]), b) for b in rng.choices(range(20), k=count)
    ]
    return [(a, b, 0.1 * a - 0.03 * b + rng.gauss(0, 0.2)) for a, b in pairs]


def test_ridge_effects_match_closed_form_solution(spark):
    a, b, value = map(np.array, zip(*make_observations()))
    design = np.hstack([np.eye(10)[a], np.eye(20)[b]])
    expected = np.linalg.solve(design.T @ design + 5 * np.eye(30), design.T @ value)
    effect_dfs = fit_two_way_effects(
        frame(spark, "a int, b int, value double", make_observations()), penalty=5
    )
    _, counts, effects = zip(*rows(effect_dfs[0]), *rows(effect_dfs[1]))
    assert list(counts) == design.sum(0).tolist()
    assert effects == pytest.approx(expected, abs=1e-4)


def test_ridge_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        fit_two_way_effects(
            frame(spark, "a int, b int, value double", make_observations()),
            5,
            max_steps=1,
        )
