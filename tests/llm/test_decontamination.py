import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import CORPUS_SCHEMAS, make_documents, with_conflicting_columns
from tests.support.compare import rows
from tests.support.frames import frame
from yardbook.llm import words
from yardbook.llm.decontamination import NgramIndex, decontaminate, with_contamination

BENCHMARK_ITEMS = [
    (10, "One two three four"),
    (9, "three four five"),
    (9, "Él"),
    (None, "x y"),
    (7, "?!"),
]
TEXTS = [
    (1, "So: ONE, two\nthree... four_five, six."),
    (1, "one two"),
    (2, "three four"),
    (None, "Él, él x-y"),
    (3, None),
    (3, None),
]


@pytest.fixture
def benchmark(spark):
    return frame(spark, CORPUS_SCHEMAS["benchmark"], BENCHMARK_ITEMS * 2)


@pytest.mark.parametrize("max_indexed_bytes", [10**6, 12])
def test_matches_are_independent_of_index_size_limit(
    spark, benchmark, max_indexed_bytes
):
    input_df = with_conflicting_columns(make_documents(spark, TEXTS), "n_hit")
    result_df = with_contamination(
        input_df, benchmark, 3, max_indexed_bytes=max_indexed_bytes
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids", "clean_text") == [
        (None, 4, 3, ["9"], ", él "),
        (1, 2, 0, [], "one two"),
        (1, 7, 5, ["10", "9"], "So: , six."),
        (2, 2, 0, [], "three four"),
        (3, 0, 0, [], None),
        (3, 0, 0, [], None),
    ]


def test_removes_documents_or_spans_depending_on_mode(spark, benchmark):
    input_df = with_conflicting_columns(make_documents(spark, TEXTS[:3]), "n_hit")
    filtered_df, redacted_df = (
        decontaminate(input_df, benchmark, mode, 3) for mode in ("documents", "spans")
    )
    assert filtered_df.dtypes == redacted_df.dtypes == input_df.dtypes
    assert rows(filtered_df, "doc_id", "text") == TEXTS[1:3]
    assert rows(redacted_df, "doc_id", "text") == [(1, "So: , six."), *TEXTS[1:3]]


def test_empty_benchmark_removes_nothing(spark, benchmark):
    assert decontaminate(
        make_documents(spark, TEXTS), benchmark.limit(0)
    ).count() == len(TEXTS)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        words, "rolling_hashes", lambda values, _: np.zeros(len(values), np.uint64)
    )
    index = NgramIndex(pa.table({"item_id": ["1", "2"], "text": [b"a bc", b"b a"]}), 2)
    tokenized = words.TokenizedTexts([b"a b a bc"], words.ALPHANUMERIC_LOWER_TABLE)
    assert list(index.occurrences(tokenized)) == [(1, 3, {"2"}), (2, 4, {"1"})]
