"""Incremental UTF-8 decoding of chunks, such as tokens, that may end mid-character."""

from __future__ import annotations

# Well-formed byte sequences from Table 3-7 of the Unicode standard: the lead byte range, followed
# by the ranges of its continuation bytes.
_CONTINUATION_RANGE = (0x80, 0xBF)
_VALID_SEQUENCES = (
    ((0xC2, 0xDF), (_CONTINUATION_RANGE,)),
    ((0xE0, 0xE0), ((0xA0, 0xBF), _CONTINUATION_RANGE)),
    ((0xE1, 0xEC), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xED, 0xED), ((0x80, 0x9F), _CONTINUATION_RANGE)),
    ((0xEE, 0xEF), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF0, 0xF0), ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF1, 0xF3), (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF4, 0xF4), ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: expected
    for (low, high), expected in _VALID_SEQUENCES
    for byte in range(low, high + 1)
}
_MAX_INCOMPLETE_BYTES = 3


class IncrementalUtf8Decoder:
    """Emits each character as soon as it is complete, replacing ill-formed bytes with U+FFFD.

    The state tracks the ranges of the continuation bytes still expected. UTF-8 is
    self-synchronising, so the state after a chunk depends only on the last three bytes.
    """

    def __init__(self) -> None:
        self._unfinished = b""
        self._expected: tuple[tuple[int, int], ...] = ()

    def feed(self, chunk: bytes) -> str:
        data = self._unfinished + chunk
        if len(chunk) > _MAX_INCOMPLETE_BYTES:
            self._expected = ()
        for byte in chunk[-_MAX_INCOMPLETE_BYTES:]:
            self._step(byte)
        return data[: len(data) - len(self._unfinished)].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete trailing character becomes U+FFFD."""
        remainder = "�" if self._unfinished else ""
        self._unfinished, self._expected = b"", ()
        return remainder

    def _step(self, byte: int) -> None:
        if self._expected and self._expected[0][0] <= byte <= self._expected[0][1]:
            buffered, self._expected = self._unfinished, self._expected[1:]
        else:
            buffered, self._expected = b"", _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
        self._unfinished = buffered + bytes([byte]) if self._expected else b""
