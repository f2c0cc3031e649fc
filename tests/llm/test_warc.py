"""WARC round-trip tests. The hand-built archives are synthetic, and some are deliberately corrupt."""

import gzip

import pytest

from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    collect_by_id,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.faults import fail_first_attempts
from tests.support.frames import frame
from yardbook.errors import YardbookError
from yardbook.llm.warc.reader import summarize_payloads, read_archives
from yardbook.llm.warc.records import (
    FramingError,
    decode_chunked,
    digest_matches,
    format_response,
    format_segments,
)
from yardbook.llm.warc.writer import ArchiveLayout, write_archives

PAYLOAD = bytes(range(256))


def make_segments(name, block=None, **headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": "http://a.test/",
        "Content-Type": "application/http",
        **headers,
    }
    return list(format_segments(headers, block or format_response(PAYLOAD, 50), 100))


def test_chunk_extensions_and_trailers_are_ignored():
    body = b"3;a=b\r\n0\r\n\r\nA \r\n0123456789\r\n0\r\nX: y\r\n\r\n"
    assert decode_chunked(body) == b"0\r\n0123456789"


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n", b"f" * 40 + b"\r\nab"]
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        decode_chunked(body)


def test_verifies_base32_digests():
    empty_digest = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert digest_matches(empty_digest, b"") and not digest_matches(empty_digest, b"x")


def test_pages_round_trip_when_segments_span_files(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 9
    pages = [(n, f"http://a.test/é{n}", random_text(n, 30 * n)) for n in range(8)] + [
        (-1, None, warc_like_html)
    ]
    pages_df = with_conflicting_columns(
        fail_first_attempts(frame(spark, CORPUS_SCHEMAS["pages"], pages))
    )
    layout = ArchiveLayout(chunk_bytes=33, segment_bytes=150, file_bytes=900)
    assert write_archives(pages_df, str(tmp_path), layout).count() > len(pages)
    actual = rows(
        read_archives(spark, str(tmp_path)), "page_id", "url", "payload", "error"
    )
    assert actual == sorted((n, url, html.encode(), None) for n, url, html in pages)
    with pytest.raises(YardbookError, match="already holds files"):
        write_archives(pages_df, str(tmp_path))


def test_revisit_threshold_is_100_bytes_and_duplicate_rows_are_preserved(
    spark, tmp_path
):
    below_threshold = "x" * 99
    at_threshold = "é" * 50
    pages = [
        (1, below_threshold),
        (2, below_threshold),
        (4, at_threshold),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
        (5, None),
    ]
    pages_df = frame(
        spark, CORPUS_SCHEMAS["pages"], [(n, "a\r\nb", html) for n, html in pages]
    )
    write_archives(pages_df, str(tmp_path), ArchiveLayout(segment_bytes=40))
    summary_df = summarize_payloads(read_archives(spark, str(tmp_path)))
    assert set(rows(summary_df, "url", "error")) == {("a%0D%0Ab", None)}
    assert rows(summary_df, "page_id", "record_type", "payload_bytes", "refers_to") == [
        (None, "revisit", 100, 3),
        (1, "response", 99, None),
        (2, "response", 99, None),
        (3, "response", 100, None),
        (3, "response", 100, None),
        (4, "revisit", 100, 3),
        (5, "response", 0, None),
    ]


def test_reports_corrupt_records_and_keeps_valid_ones(spark, tmp_path):
    overstated_segments = make_segments("overstated")
    overstated_segments[-1] = overstated_segments[-1].replace(
        b"Total-Length: ", b"Total-Length: 1"
    )
    records = [
        *reversed(make_segments("shuffled")),
        make_segments("shuffled")[1],
        *make_segments("gap")[:1],
        *make_segments("gap")[2:],
        *make_segments("headless")[1:],
        *make_segments("unfinished")[:-1],
        *overstated_segments,
        *make_segments("misframed", format_response(PAYLOAD, 50)[:-9]),
        *make_segments("altered", **{"WARC-Payload-Digest": "sha256:00"}),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    truncated_gzip = gzip.compress(make_segments("lost")[0])[:-20]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + truncated_gzip
    )
    (tmp_path / ".draft.warc").write_bytes(records[0])

    rows_by_id = collect_by_id(read_archives(spark, str(tmp_path)), "record_id")
    assert rows_by_id.pop("shuffled")["payload"] == PAYLOAD
    expected_errors = {
        "gap": "missing",
        "headless": "missing",
        "unfinished": "last segment",
        "overstated": "total length",
        "misframed": "chunked",
        "altered": "digest",
        None: "unreadable",
    }
    assert rows_by_id.keys() == expected_errors.keys()
    assert all(
        expected_errors[key] in row["error"] and row["payload"] is None
        for key, row in rows_by_id.items()
    )
