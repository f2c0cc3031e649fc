import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support.compare import rows
from tests.support.frames import frame
from yardbook.llm.bpe.codec import Decoder, Encoder, with_decoded_text, with_token_ids
from yardbook.llm.bpe.merges import Merges
from yardbook.llm.bpe.transducer import Transducer
from yardbook.llm.bpe.utf8 import IncrementalUtf8Decoder

CHAR_RUNS = st.lists(st.tuples(st.sampled_from("aeht .-=0\né"), st.integers(1, 20)))
TEXTS = st.text(st.characters(max_codepoint=0x7FF)) | CHAR_RUNS.map(
    lambda runs: "".join(char * count for char, count in runs)
)
UTF8_BOUNDARY_BYTES = st.lists(
    st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xe1\xed\xf0\xf4\xff")
).map(bytes)


def unpack_token_ids(packed):
    return [value for (value,) in struct.iter_unpack("<I", packed)]


@pytest.fixture(scope="module", params=[10**6, 20], ids=["remembering", "forgetting"])
def transducer(merges, request):
    return Transducer(merges, max_transitions=request.param)


@pytest.fixture(scope="module")
def encoder(merges, transducer):
    return Encoder(merges, transducer)


@settings(deadline=None, max_examples=500)
@given(text=TEXTS)
def test_transducer_matches_tiktoken(encoder, library_encoding, text):
    assert encoder.encode_all([text])[0].tolist() == library_encoding.encode_ordinary(
        text
    )


@pytest.mark.parametrize("unit", ["a", "-", "the", "0123"])
def test_transducer_emits_tokens_with_bounded_lookahead(
    transducer, library_encoding, unit
):
    text = unit * 3000
    emitted_ids = unpack_token_ids(transducer.run(text.encode())[0])
    assert emitted_ids == library_encoding.encode_ordinary(text)[: len(emitted_ids)]
    assert len(text) - len(library_encoding.decode(emitted_ids)) <= 256


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([n]): n for n in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"cd": 258,
        b"abcd": 259,
    }
    reference = tiktoken.Encoding(
        "few", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    for text in ("abcd", "abcdd", "abdcd"):
        assert Encoder(Merges(ranks)).encode_all([text])[
            0
        ].tolist() == reference.encode(text)


@settings(max_examples=500)
@given(st.lists(UTF8_BOUNDARY_BYTES))
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_emits_multibyte_character_on_its_final_token(merges):
    chunks = [[merges.ranks[bytes([byte])]] for byte in "a😀".encode()]
    assert list(Decoder(merges).stream(chunks)) == ["a", "", "", "", "😀", ""]


def test_token_ids_round_trip_for_every_row(spark, merges, library_encoding):
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, t) for t in EDGE_CASE_TEXTS]), "token_ids"
    )
    decoded_df = with_decoded_text(with_token_ids(input_df, merges), merges)
    texts = sorted(text or "" for text in EDGE_CASE_TEXTS)
    assert rows(decoded_df, "decoded", "token_ids") == [
        (t, library_encoding.encode(t)) for t in texts
    ]


def test_decoding_handles_null_and_unknown_ids(spark, merges):
    ids = [
        (None,),
        ([],),
        ([merges.ranks[b"a"], None, -1, 10**6, merges.ranks[b"\xc3"]],),
    ]
    decoded_df = with_decoded_text(frame(spark, "token_ids array<int>", ids), merges)
    assert rows(decoded_df, "decoded") == [("",), ("",), ("a" + "�" * 4,)]
