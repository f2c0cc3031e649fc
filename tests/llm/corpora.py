"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.compare import to_records
from tests.support.frames import make_arrow_table, frame

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id text_hash start length bytes anchor size label block _salt payload covers".split()

_SYLLABLES = "ka lo mi ne ru sa ti vo é ün 水 pe da zu".split()


def random_text(seed, n_words=120):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def junk(seed):
    words = random_text(seed).split()
    variants = (
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word + "$$$" for word in words),
        " ".join(word for word in words[:40] for _ in range(3)),
    )
    return variants[seed % len(variants)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É é ß x y \x00 \x1c z 😀 İ",
    "a b c d\na b c d\n\n \na b c d\r\na b c d",
    "la " * 400,
    "x" * 5000,
    random_text(900),
    random_text(900),
    random_text(901, 60_000),
]


def make_documents(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or texts numbered by position."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return frame(spark, "doc_id bigint, text string", pairs)


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "a.b", *extra_columns)}
    )


def collect_by_id(result, key="doc_id"):
    return {row[key]: row for row in to_records(result)}


def read_rows(corpus_dir, table):
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def write_corpus(corpus_dir, **tables):
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
