import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.faults import fail_first_attempts
from yardbook.llm.arrays import lengths_to_offsets
from yardbook.llm.batches import SLICE_BYTES
from yardbook.llm.repeats import passages
from yardbook.llm.repeats.columnwise import StepFileStore, sort_suffixes
from yardbook.llm.repeats.cutting import (
    remove_byte_spans,
    merge_spans,
    remove_text_spans,
)
from yardbook.llm.repeats.passages import (
    RepeatConfig,
    remove_repeated_passages,
    with_repeated_passages,
)
from yardbook.llm.spans import SPANS_SCHEMA

BYTE_STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=12).map(
    bytes
)


@settings(deadline=None)
@given(
    strings=st.lists(BYTE_STRINGS, min_size=1, max_size=8),
    limit=st.sampled_from([1, 3, 255, 300]),
)
def test_columnwise_sort_matches_naive_suffix_sort(tmp_path_factory, strings, limit):
    step_dir = tmp_path_factory.mktemp("steps")
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets(list(map(len, strings)))
    result = sort_suffixes(
        data, offsets, limit, StepFileStore(fs.LocalFileSystem(), str(step_dir))
    )

    suffixes = sorted(
        (string[pos:], -len(string), n, pos)
        for n, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert result.common.tolist() == [
        0,
        *(min(length, limit) for length in lcp_lengths),
        0,
    ]
    for row, (_, _, n, pos) in enumerate(suffixes):
        assert (
            result.symbols[row] == strings[n][pos - 1]
            if pos
            else result.whole_rows[n] == row
        )
    assert not list(step_dir.iterdir())


def build_collection(texts, window_size, anchor_length):
    """Split byte strings into segments and return them, with their bytes, sorted by anchor."""
    ids, zeros = range(len(texts)), [0] * len(texts)
    batch = pa.record_batch(
        {"id": ids, "text_hash": zeros, "start": zeros, "bytes": texts}
    )
    segments = [
        {
            "id": n,
            "text_hash": 0,
            "start": start,
            "anchor": anchor,
            "bytes": texts[n][start : start + size],
        }
        for doc_ids, _, starts, sizes, anchors, _ in passages._cut(
            window_size, anchor_length, [batch]
        )
        for n, start, size, anchor in zip(doc_ids.to_pylist(), starts, sizes, anchors)
    ]
    return pa.Table.from_pylist(segments).sort_by("anchor")


def assert_finds_repeated_windows(texts, config, anchor_length, work_dir):
    window_size = config.min_length
    batches = build_collection(texts, window_size, anchor_length).to_batches()
    runs = passages._find_repeats(
        config, anchor_length, fs.LocalFileSystem(), work_dir, batches
    )
    actual = [
        (n, pos)
        for ids, _, starts, lengths in runs
        for n, start, length in zip(ids.to_pylist(), starts, lengths)
        for pos in range(start, start + length - window_size + 1)
    ]
    windows = {
        (n, pos): text[pos : pos + window_size]
        for n, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    }
    window_counts = Counter(windows.values())
    assert sorted(actual) == [
        location for location, window in windows.items() if window_counts[window] > 1
    ]


# Synthetic texts. The last alphabet is not valid UTF-8 and can produce bytes that look like a code.
@pytest.mark.parametrize("alphabet", [b"ab", b"\0 0123456789", b"\xff01"])
@pytest.mark.parametrize(
    "window, anchor_length", [(1, 1), (9, 5), (14, 7), (200, 100), (200, 192)]
)
def test_shortened_segments_preserve_repeats(tmp_path, alphabet, window, anchor_length):
    rng = random.Random(window)
    phrases = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 2 * window))) for _ in range(9)
    ]
    phrases += [phrases[0][:1] * window, phrases[1][: window // 3] * 4]
    texts = [
        b"",
        *(b"".join(rng.choices(phrases, k=rng.randint(1, 4))) for _ in range(15)),
    ]
    assert_finds_repeated_windows(
        texts, RepeatConfig(window, 256), anchor_length, str(tmp_path)
    )


def test_suffix_sort_skips_bytes_shared_by_all_windows(tmp_path, monkeypatch):
    lengths = []

    def spy_sort_suffixes(data, offsets, *args):
        lengths.extend(np.diff(offsets))
        return sort_suffixes(data, offsets, *args)

    monkeypatch.setattr(passages, "sort_suffixes", spy_sort_suffixes)
    rng = random.Random(4)
    text = b"".join(
        rng.randbytes(200).hex().encode() + b" " * n for n in range(90, 400, 30)
    )
    edited = b"-".join(text[pos : pos + 299] for pos in range(0, len(text), 300))
    assert_finds_repeated_windows([text, edited], RepeatConfig(), 100, str(tmp_path))
    assert max(lengths) < 110
    assert_finds_repeated_windows([text[:400]], RepeatConfig(), 100, str(tmp_path))


def assert_matches_brute_force(result_df, texts, min_length):
    rows_by_id = collect_by_id(result_df)
    for n, (spans, kept_bytes) in enumerate(
        brute_force.repeated_spans(texts, min_length)
    ):
        assert [tuple(span.values()) for span in rows_by_id[n]["spans"]] == spans
        assert rows_by_id[n]["kept_bytes"] == kept_bytes


def test_repeat_requires_min_length_within_one_document(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=1000))
    at_min = letters[:200]
    below_min = letters[200:399]
    split = letters[400:700]
    repeated = letters[700:]
    texts = [f"1{at_min}2", f"3{at_min}4", f"1{below_min}2", f"3{below_min}4"]
    texts += [
        split,
        split[:150],
        split[150:],
        f"{repeated}-{repeated}",
        "z" * 200,
        "y" * 201,
    ]
    result_df = with_repeated_passages(
        fail_first_attempts(make_documents(spark, texts))
    )
    removed_counts = [n for _, n in rows(result_df, "doc_id", "n_removed")]
    assert removed_counts == [200, 200, 0, 0, 0, 0, 0, 600, 0, 201]


@pytest.mark.parametrize(
    "repeats", [RepeatConfig(14, 8), RepeatConfig(14, crowded_size=8), RepeatConfig(1)]
)
def test_dense_repeats_match_brute_force_with_skewed_anchors(spark, repeats):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    assert_matches_brute_force(
        with_repeated_passages(make_documents(spark, texts), repeats),
        texts,
        repeats.min_length,
    )


def test_finds_repeats_in_near_duplicates_with_null_empty_and_duplicate_rows(spark):
    shared = random.Random(5).randbytes(130).hex()
    duplicated = random.Random(6).randbytes(130).hex()
    texts = [(1, f"A{shared}B"), (1, f"C{shared}D"), (None, f"E{shared[:199]}F")]
    texts += [
        (None, f"G{shared[60:]}H"),
        (2, duplicated),
        (2, duplicated),
        (3, None),
        (4, ""),
    ]
    result_df = with_repeated_passages(make_documents(spark, texts))
    expected = [
        (None, 0),
        (None, 200),
        *[(1, 260)] * 2,
        *[(2, 260)] * 2,
        (3, 0),
        (4, 0),
    ]
    assert rows(result_df, "doc_id", "n_removed") == expected


def test_removal_preserves_character_boundaries_and_schema(spark):
    shared = random_text(1, 60)
    duplicated = random_text(2)
    texts = [(1, f"Aé{shared}éB"), (None, f"Cĩ{shared}èD"), (None, random_text(3))]
    texts += [(2, duplicated), (2, duplicated), (3, None), (4, "")]
    input_df = with_conflicting_columns(make_documents(spark, texts), "spans")
    result_df = remove_repeated_passages(input_df)
    assert result_df.dtypes == input_df.dtypes
    expected = [(None, "CD"), (None, random_text(3)), (1, "AB"), (3, None), (4, "")]
    assert rows(result_df, "doc_id", "text") == expected


@pytest.mark.parametrize("operator", [with_repeated_passages, remove_repeated_passages])
def test_arrow_batches_are_bounded_and_removal_uses_no_python_udf(
    spark, monkeypatch, operator
):
    original_cut = passages._cut
    oversized_batches = spark.sparkContext.accumulator(0)

    def spy_cut(window_size, anchor_length, batches):
        for batch in batches:
            oversized_batches.add(int(batch.nbytes > 2 * SLICE_BYTES))
            yield from original_cut(window_size, anchor_length, [batch])

    monkeypatch.setattr(passages, "_cut", spy_cut)
    rng = random.Random(3)
    texts = [rng.randbytes(SLICE_BYTES // 16).hex() for _ in range(24)]
    result_df = operator(make_documents(spark, texts).coalesce(1))
    assert oversized_batches.value == 0
    assert "EvalPython" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_merges_overlapping_adjacent_and_duplicate_spans(spark):
    spans = [(1, 0, 9), (1, 0, 2), (1, 3, 1), (1, 9, 1), (1, 11, 5), (1, 12, 1)]
    spans += [(None, 4, 2), (None, 4, 2)]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "id int, start int, length int"), ["id"]
    )
    assert dict(merged_df.collect()) == {1: [(0, 10), (11, 16)], None: [(4, 6)]}


def test_span_boundaries_may_fall_inside_multibyte_characters(spark):
    text = "🌳aé€🌳".encode()
    boundary_sets = [
        bounds for n in (0, 2, 4) for bounds in combinations(range(len(text) + 1), n)
    ]
    cases = [(text, list(zip(bounds[::2], bounds[1::2]))) for bounds in boundary_sets]
    input_cols = F.col("text"), F.col("spans")
    result_df = spark.createDataFrame(
        cases, f"text binary, spans {SPANS_SCHEMA}"
    ).select("spans", remove_byte_spans(*input_cols), remove_text_spans(*input_cols))
    for spans, kept_bytes, kept_text in result_df.collect():
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        gaps = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
        assert kept_bytes == b"".join(gaps)
        assert kept_text == "".join(gap.decode(errors="ignore") for gap in gaps)
