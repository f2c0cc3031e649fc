"""Tests for the predefined queries on the sample corpus, edge-case rows and empty tables."""

import functools
import hashlib
import html
import re
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    junk,
    random_text,
    read_rows,
    write_corpus,
)
from yardbook.llm import queries

QUERIES = [
    query
    for name, query in vars(queries).items()
    if getattr(query, "__module__", None) == queries.__name__ and name[0] != "_"
]
parametrize_corpora = pytest.mark.parametrize(
    "folder", ["sample_dir", "odd_corpus"], indirect=True
)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(4)),
        f"{random_text(1)} {random_text(900)[:700]} {random_text(2)}",
    ]
    pages = [
        None,
        "",
        "<p>x",
        "<p>x",
        *(f"<article><p>{random_text(1, n)}" for n in (50, 50, 9000, 9000)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(n - 3, text) for n, text in enumerate(texts)],
        pages=[
            (9 - 2 * n, None if n % 2 else f"http://a.test/{n}", p)
            for n, p in enumerate(pages)
        ],
        benchmark=[
            (10, random_text(900)[:200]),
            (9, "two, words"),
            (9, "LA la"),
            (2, "two"),
            (3, None),
        ],
        labels=[(n, n % 2 if n % 5 else None) for n in range(-5, 20)],
    )


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run(spark):
    """Yield a function that returns a query's result as an Arrow table.

    One small query leaves most cores idle, so all queries for a corpus are submitted together.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:

        @functools.cache
        def submit_queries(corpus_dir):
            return {
                q: pool.submit(lambda q=q: q(spark, corpus_dir).toArrow())
                for q in QUERIES
            }

        yield lambda query, corpus_dir: submit_queries(corpus_dir)[query].result()


def pair_texts_with_results(run_query, query, corpus_dir):
    """Return one ``(text, result row)`` pair per document, sorted by ``doc_id``."""
    result = run_query(query, corpus_dir)
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    assert sorted(result["doc_id"].to_pylist()) == sorted(texts)
    return [
        (texts[doc_id], row) for doc_id, row in sorted(collect_by_id(result).items())
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assign_fold(row, n_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


@parametrize_corpora
def test_near_duplicates_match_brute_force(run, folder):
    texts, results = zip(*pair_texts_with_results(run, queries.near_duplicates, folder))
    fingerprints = list(map(brute_force.fingerprint, texts))
    assert [row["fingerprint"] for row in results] == [
        f"{fp:016x}" for fp in fingerprints
    ]
    expected = [
        results[root]["doc_id"]
        for root in brute_force.connected_components(fingerprints)
    ]
    assert [row["component_id"] for row in results] == expected


@parametrize_corpora
def test_language_model_scores_match_brute_force(run, folder):
    pairs = pair_texts_with_results(run, queries.language_model_scores, folder)
    reference = brute_force.WittenBellReference(
        [text for text, row in pairs if assign_fold(row, 10)]
    )
    for text, row in pairs:
        assert row["held_out"] == (assign_fold(row, 10) == 0)
        reference.check(row, text)


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(run, sample_dir):
    scores = (
        run(queries.language_model_scores, sample_dir).to_pandas().query("held_out")
    )
    assert (scores.score > scores.base_score).mean() > 0.9


@parametrize_corpora
def test_page_texts_match_article_blocks(run, folder):
    rows_by_id = collect_by_id(run(queries.page_texts, folder), "page_id")
    for page in read_rows(folder, "pages"):
        article = re.sub(r"(?s)^.*<article>|</article>.*$|<b>", "", page["html"] or "")
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        row = rows_by_id[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


@parametrize_corpora
def test_repeated_passages_match_brute_force(run, folder):
    texts, results = zip(
        *pair_texts_with_results(run, queries.repeated_passages, folder)
    )
    for text, row, (spans, remaining) in zip(
        texts, results, brute_force.repeated_spans(texts, 200)
    ):
        n_bytes = len((text or "").encode())
        assert list(row.values())[1:] == [
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining),
        ]


@parametrize_corpora
def test_quality_predictions_use_pass_score_threshold(run, folder):
    for _, row in pair_texts_with_results(run, queries.quality_scores, folder):
        assert row["held_out"] == (assign_fold(row, 4) == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)


def test_quality_predictions_are_accurate_on_held_out_labels(run, sample_dir):
    rows_by_id = collect_by_id(run(queries.quality_scores, sample_dir))
    labels = [
        row for row in read_rows(sample_dir, "labels") if assign_fold(row, 4) == 2
    ]
    for quality in (0, 1):
        predicted = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in labels
            if row["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0


@parametrize_corpora
def test_quality_verdicts_match_brute_force(run, folder):
    for text, row in pair_texts_with_results(run, queries.quality_verdicts, folder):
        assert brute_force.text_counts(text).items() <= row.items()
        assert row["kept"] == (
            not row["base_failed"] and row["keep_probability"] >= 0.5
        )


@parametrize_corpora
def test_tokens_match_tiktoken_and_round_trip(run, folder, library_encoding):
    for text, row in pair_texts_with_results(run, queries.token_round_trip, folder):
        ids = library_encoding.encode_ordinary(text or "")
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            (text or "").encode()
        )
        assert list(row.values())[1:] == [len(ids), *digests]


@parametrize_corpora
def test_license_scan_finds_notices_without_false_positives(run, folder):
    notices = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "licensed under the gnu general public license version",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    for text, row in pair_texts_with_results(run, queries.license_scan, folder):
        normalized = " ".join(re.findall(r"\w+", (text or "").lower()))
        expected = [
            name
            for name, notice in notices.items()
            if f" {notice} " in f" {normalized} "
        ]
        assert row["licenses"] == ",".join(expected)


def test_empty_tables_return_no_rows(run, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    assert [run(query, corpus_dir).num_rows for query in QUERIES] == [0] * 10
