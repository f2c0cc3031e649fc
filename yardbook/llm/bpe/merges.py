"""Derive BPE merge rules from a ranked vocabulary."""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from pathlib import Path

# The pre-tokenization regex that public byte-level vocabularies use to split text into pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Merges:
    """A BPE vocabulary: ``ranks`` maps each token to its id, and ``halves`` to its merge pair.

    A token that is unreachable by merging has no entry in ``halves``. It is only emitted for a
    piece that matches it exactly.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks, self.pattern = dict(ranks), pattern
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        for token in ranks:
            parts = self._parts_before_last_merge(token)
            if len(parts) == 2:
                if any(len(part) > 1 and ranks[part] > ranks[token] for part in parts):
                    raise ValueError(
                        f"{token!r} is ranked before a token that it is made of"
                    )
                self.halves[token] = tuple(parts)

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Merges:
        """Load a file with one base64 token and rank per line. Executors do not need the file."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def is_reachable(self, token: bytes) -> bool:
        return len(token) == 1 or token in self.halves

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two tokens.

        Undoes the merges along the token boundary in reverse order. The pair is valid unless
        two parts would have merged across the boundary before either merged within its own token.
        """
        ranks = self.ranks
        halves = self.halves
        rank_limit = math.inf
        while ranks.get(left + right, math.inf) >= rank_limit:
            left_rank = ranks[left] if len(left) > 1 else -1
            right_rank = ranks[right] if len(right) > 1 else -1
            if left_rank > right_rank:
                rank_limit, left = left_rank, halves[left][1]
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins ties here.
                rank_limit = right_rank + 1
                right = halves[right][0]
            else:
                return True
        return False

    def _parts_before_last_merge(self, token: bytes) -> list[bytes]:
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
            ]
            if min(pair_ranks) == math.inf:
                break
            i = pair_ranks.index(min(pair_ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts
