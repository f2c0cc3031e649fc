"""Encode a text column to token ids and decode it back, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from yardbook.llm.arrays import lengths_to_offsets
from yardbook.llm.batches import (
    BatchColumns,
    to_binary_array,
    flatten_binary,
    text_to_bytes,
    with_batch_columns,
)
from yardbook.llm.bpe.merges import Merges
from yardbook.llm.bpe.transducer import ID_BYTES, Transducer
from yardbook.llm.bpe.utf8 import IncrementalUtf8Decoder

_IDS_PER_CHUNK = 1024


def with_token_ids(
    documents: DataFrame,
    merges: Merges,
    packed: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, without special tokens. Null or empty text has no tokens.

    The ids are an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
    """
    encode = partial(
        _encode_batch, documents.sparkSession.sparkContext.broadcast(merges), packed
    )
    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return with_batch_columns(documents, schema, encode, text_to_bytes(text_column))


def with_decoded_text(
    df: DataFrame, merges: Merges, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from an array or packed binary of token ids.

    A null or empty sequence decodes to an empty string. Unknown ids, null ids and invalid UTF-8
    are replaced with U+FFFD.
    """
    packed = isinstance(df.schema[ids_column].dataType, BinaryType)
    ids = F.coalesce(ids_column, F.lit(b"") if packed else F.array())
    decode = partial(_decode_batch, df.sparkSession.sparkContext.broadcast(merges))
    return with_batch_columns(df, "decoded string", decode, ids)


def with_round_trip(
    documents: DataFrame, merges: Merges, text_column: str = "text"
) -> DataFrame:
    """Add the packed :func:`with_token_ids` columns and the ``decoded`` text in a single pass."""
    round_trip = partial(
        _round_trip_batch, documents.sparkSession.sparkContext.broadcast(merges)
    )
    schema = "n_tokens bigint, token_ids binary, decoded string"
    return with_batch_columns(documents, schema, round_trip, text_to_bytes(text_column))


class Encoder:
    """Pre-tokenizes texts into pieces and runs the transducer once per distinct piece."""

    def __init__(self, merges: Merges, transducer: Transducer | None = None):
        self._transducer = transducer or Transducer(merges)
        self._split = partial(regex.compile(merges.pattern).findall, concurrent=False)
        unreachable = {
            token: rank
            for token, rank in merges.ranks.items()
            if not merges.is_reachable(token)
        }
        self._whole_pieces = pa.array(list(unreachable), pa.large_binary())
        self._whole_ids = pa.array(
            [rank.to_bytes(ID_BYTES, "little") for rank in unreachable.values()],
            pa.large_binary(),
        )

    def encode_all(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        pieces_per_text = list(map(self._split, texts))
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.large_binary()
        ).dictionary_encode()
        exact_match_ids = self._whole_ids.take(
            pc.index_in(pieces.dictionary, self._whole_pieces)
        )
        encoded = pc.coalesce(
            exact_match_ids, self._transducer.encode(pieces.dictionary)
        )
        ids, byte_offsets = flatten_binary(encoded.take(pieces.indices))
        return (
            ids.view("<i4"),
            byte_offsets[lengths_to_offsets(list(map(len, pieces_per_text)))]
            // ID_BYTES,
        )


class Decoder:
    def __init__(self, merges: Merges):
        tokens_by_id = {rank: token for token, rank in merges.ranks.items()}
        self._unknown = max(tokens_by_id) + 1
        vocab = [
            tokens_by_id.get(rank, "�".encode()) for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(vocab, pa.large_binary())

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush the UTF-8 decoder."""
        utf8_decoder = IncrementalUtf8Decoder()
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.int64).view(np.uint64), self._unknown)
            yield utf8_decoder.feed(flatten_binary(self._tokens.take(ids))[0].tobytes())
        yield utf8_decoder.finish()

    def decode_all(self, rows: pa.Array) -> list[str]:
        if pa.types.is_nested(rows.type):
            ids = rows.flatten().fill_null(-1).to_numpy()
            ids_per_row = np.split(
                ids, lengths_to_offsets(rows.value_lengths().to_numpy())[1:-1]
            )
        else:
            ids_per_row = (
                np.frombuffer(row, "<u4", len(row) // ID_BYTES)
                for row in rows.to_pylist()
            )
        return ["".join(self.stream(_iter_chunks(ids))) for ids in ids_per_row]


# Cache the latest encoder and decoder per worker so that tasks reuse the lazily built transducer.
_encoder_for = lru_cache(1)(Encoder)
_decoder_for = lru_cache(1)(Decoder)


def _encode_batch(
    merges: Broadcast[Merges], packed: bool, texts: pa.Array
) -> BatchColumns:
    strings = (text.decode(errors="replace") for text in texts.to_pylist())
    ids, offsets = _encoder_for(merges.value).encode_all(strings)
    if packed:
        return np.diff(offsets), to_binary_array(ids, offsets * ID_BYTES)
    return np.diff(offsets), pa.ListArray.from_arrays(offsets, ids)


def _decode_batch(merges: Broadcast[Merges], ids: pa.Array) -> BatchColumns:
    return [_decoder_for(merges.value).decode_all(ids)]


def _round_trip_batch(merges: Broadcast[Merges], texts: pa.Array) -> BatchColumns:
    token_counts, ids = _encode_batch(merges, True, texts)
    return token_counts, ids, *_decode_batch(merges, ids)


def _iter_chunks(ids: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ids[start : start + _IDS_PER_CHUNK]
        for start in range(0, len(ids), _IDS_PER_CHUNK)
    )
