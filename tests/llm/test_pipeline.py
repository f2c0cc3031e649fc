import corpus_pipeline
from tests.llm.corpora import collect_by_id, junk, random_text, write_corpus
from yardbook.llm.corpus import read_table
from yardbook.llm.steps import store


def test_each_stage_removes_only_targeted_content(spark, tmp_path, library_encoding):
    original = random_text(500, 3000)
    passage = random_text(501, 60)
    question = random_text(502, 14)
    texts = {n: random_text(n, 60 + 5 * n) if n % 5 else junk(n) for n in range(100)}
    texts |= {100: original, 101: original, 102: original + " ka"}
    texts |= {
        103: f"{random_text(503)}A{passage}",
        104: f"{passage}B{random_text(504)}",
    }
    texts |= {105: f"{random_text(505)} {question} {random_text(506)}"}
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, "made-up", len(text)) for n, text in texts.items()],
        labels=[(n, int(n % 5 > 0)) for n in range(70)],
        benchmark=[(1, question)],
    )
    expected_changes = [
        dict.fromkeys(range(0, 100, 5)),
        dict.fromkeys([101, 102]),
        {103: f"{random_text(503)}A", 104: f"B{random_text(504)}"},
        {105: None},
    ]
    docs = raw_docs = read_table(spark, corpus_dir, "documents")
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = store(stage(spark, docs, corpus_dir))
        texts = {n: text for n, text in (texts | stage_changes).items() if text}
        assert docs.dtypes == raw_docs.dtypes
        actual = {
            n: (row["text"], row["n_chars"]) for n, row in collect_by_id(docs).items()
        }
        assert actual == {n: (text, len(text)) for n, text in texts.items()}
    encoded = collect_by_id(corpus_pipeline.encode(spark, docs, corpus_dir))
    assert {
        n: library_encoding.decode(row["token_ids"]) for n, row in encoded.items()
    } == texts


def test_pipeline_handles_null_and_empty_texts(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, None), (1, None), (2, ""), (None, "a")]
    )
    rows_by_id = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert {n: row["n_tokens"] for n, row in rows_by_id.items()} == {1: 0, None: 1}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
