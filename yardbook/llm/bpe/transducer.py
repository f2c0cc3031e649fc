"""BPE as a lazily determinised finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair encodes to
itself (Berglund and van der Merwe, 2023). A nondeterministic transducer can therefore guess where
the current token starts. Each deterministic state represents all remaining candidates and emits
their common token prefix. The buffered bytes are its lookahead, which is bounded by the vocabulary.
"""

from __future__ import annotations

from array import array
from functools import cache

import numpy as np
import pyarrow as pa

from yardbook.llm.batches import to_binary_array, flatten_binary, split_by_size
from yardbook.llm.bpe.merges import Merges

ID_BYTES = 4
MAX_TRANSITIONS = 300_000

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END, _SYMBOLS = 256, 257
_START_STATE = 0
_BYTES_PER_BATCH = 2**19
_MIN_VECTORIZED_PIECES = 32


class Transducer:
    """Encodes pieces to token ids, packed as little-endian unsigned 32-bit integers.

    Each state is identified by its pending bytes. A transition is computed on first use and
    assigned an id that indexes flat arrays of target states and outputs. Once ``max_transitions``
    is reached, all transitions are evicted before the next batch of pieces. This bounds memory
    without affecting results.
    """

    def __init__(self, merges: Merges, max_transitions: int = MAX_TRANSITIONS):
        self._merges = merges
        self._max_transitions = max_transitions
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little")
            for token, rank in merges.ranks.items()
        }
        self._tokens = {packed_id: token for token, packed_id in self._ids.items()}
        self._token_starts = {
            token[:n] for token in merges.ranks for n in range(1, len(token) + 1)
        }
        self._forget()

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the packed BPE token ids of each piece."""
        slices = split_by_size(np.diff(flatten_binary(pieces)[1]), _BYTES_PER_BATCH)
        encoded = [self._run_in_step(pieces[row_slice]) for row_slice in slices]
        return pa.chunked_array(encoded, pa.large_binary()).combine_chunks()

    def run(self, data: bytes) -> tuple[bytes, int]:
        """Consume a prefix of a piece and return the ids emitted so far and the resulting state."""
        if data in self._states:
            return b"", self._states[data]
        output, state = bytearray(), _START_STATE
        for byte in data:
            transition_id = self._transition(state * _SYMBOLS + byte)
            output += self._outputs[
                self._output_offsets[transition_id] : self._output_offsets[
                    transition_id + 1
                ]
            ]
            state = self._targets[transition_id]
        return bytes(output), state

    def _run_in_step(self, pieces: pa.Array) -> pa.Array:
        """Advance all pieces one symbol per vectorized step; finish the last few in a scalar loop."""
        if len(self._targets) >= self._max_transitions:
            self._forget()
        data, offsets = flatten_binary(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        transition_ids = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.full(len(pieces), _START_STATE)
        while len(positions) >= _MIN_VECTORIZED_PIECES:
            step_symbols = symbols.take(positions)
            transition_ids[positions] = step_transitions = self._transitions(
                states * _SYMBOLS + step_symbols
            )
            active = np.flatnonzero(step_symbols != _END)
            positions = positions.take(active) + 1
            states = np.frombuffer(self._targets, np.int64).take(
                step_transitions.take(active)
            )
        for start, state in zip(positions.tolist(), states.tolist()):
            remaining = symbols[
                start : offsets[np.searchsorted(offsets, start, "right")]
            ]
            for position, symbol in enumerate(remaining.tolist(), start):
                transition_ids[position] = transition_id = self._transition(
                    state * _SYMBOLS + symbol
                )
                state = self._targets[transition_id]
        outputs = to_binary_array(bytes(self._outputs), np.array(self._output_offsets))
        ids, byte_offsets = flatten_binary(outputs.take(transition_ids))
        return to_binary_array(ids, byte_offsets[offsets])

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up transition ids, using a direct-mapped cache to avoid most per-key Python calls."""
        cached = self._cache.take(keys % len(self._cache), axis=0)
        transition_ids = cached[:, 1]
        misses = np.flatnonzero(cached[:, 0] != keys)
        missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
        resolved_ids = np.fromiter(
            map(self._transition, missing_keys.tolist()), np.int64, len(missing_keys)
        )
        self._cache[missing_keys % len(self._cache)] = np.column_stack(
            (missing_keys, resolved_ids)
        )
        transition_ids[misses] = resolved_ids[inverse]
        return transition_ids

    def _transition(self, key: int) -> int:
        if (transition_id := self._moves.get(key)) is None:
            output, target = self._determinise(*divmod(key, _SYMBOLS))
            self._moves[key] = transition_id = len(self._targets)
            self._targets.append(target)
            self._outputs += output
            self._output_offsets.append(len(self._outputs))
        return transition_id

    def _determinise(self, state: int, symbol: int) -> tuple[bytes, int]:
        """Consume ``symbol`` and return the id prefix common to all candidates and the next state."""
        pending = self._pending[state]
        if symbol == _END:
            return self._encodings[pending], _START_STATE
        text = pending + bytes([symbol])
        splits = [
            split for split in range(len(text)) if text[split:] in self._token_starts
        ]
        candidates = [self._encodings[text[:split]] for split in splits]
        smallest = min(candidates)
        largest = max(candidates)
        prefix_len = 0
        consumed_bytes = 0
        while prefix_len < len(smallest) and largest.startswith(
            smallest[: prefix_len + ID_BYTES]
        ):
            consumed_bytes += len(
                self._tokens[smallest[prefix_len : prefix_len + ID_BYTES]]
            )
            prefix_len += ID_BYTES
        if prefix_len:
            suffix_ids, target = self.run(text[consumed_bytes:])
            return smallest[:prefix_len] + suffix_ids, target
        self._encodings[text] = next(
            candidate + self._ids[text[split:]]
            for split, candidate in zip(splits, candidates)
            if self._may_follow(candidate[-ID_BYTES:], text[split:])
        )
        self._states[text] = len(self._pending)
        self._pending.append(text)
        return b"", self._states[text]

    def _is_next_token(self, previous_id: bytes, token: bytes) -> bool:
        """Return whether ``token`` can follow ``previous_id``.

        At the end of a piece, this is true for exactly one of the remaining candidates.
        """
        if not self._merges.is_reachable(token):
            return False
        return not previous_id or self._merges.stay_apart(
            self._tokens[previous_id], token
        )

    def _forget(self) -> None:
        self._states, self._pending, self._encodings = (
            {b"": _START_STATE},
            [b""],
            {b"": b""},
        )
        self._moves: dict[int, int] = {}
        self._targets = array("q")
        self._outputs, self._output_offsets = bytearray(), array("q", [0])
        self._cache = np.full((2 * self._max_transitions + 1, 2), -1)
        self._may_follow = cache(self._is_next_token)
