"""One shard of the model: an Elias-Fano n-gram trie, based on Pibiri and Venturini (2017).

Level k has a node for each distinct prefix of k + 1 words. A node's word id is offset by the last
value stored for the preceding contexts, so each level's word sequence is monotonically increasing,
as are its pointers to the next level.

Smoothing is interpolated Witten-Bell. A context seen ``total`` times with ``distinct`` different
successors gives each a discounted probability of count / (total + diversity * distinct). The
remaining mass is the backoff weight for the next shorter context. Each is quantised to one byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from yardbook.llm.arrays import lengths_to_offsets, run_start_mask
from yardbook.llm.language_model import elias_fano
from yardbook.llm.language_model.elias_fano import EliasFano

# Codes are evenly spaced in sqrt(-log10(p)), so resolution is fine near 1 and coarse for tiny p.
_LOG10_RANGE = 16
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITY_CODEBOOK = np.append(
    10 ** (-_LOG10_RANGE * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0
)

_LEVEL_SCHEMA = pa.schema(
    [(name, pa.large_binary()) for name in ("words", "shares", "pointers", "backoffs")]
)

Context = tuple[int, ...]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _LOG10_RANGE, 0, 1)) * (
        IMPOSSIBLE - 1
    )
    return np.rint(scaled).astype(np.uint8)


def iter_boundary_contexts(
    ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> Iterator[tuple[Context, int, int]]:
    """Yield each context that may span shards, with its local total and distinct successor count.

    Every shard but the last ends with the next shard's first n-gram, with a count of zero. That
    n-gram's words count as distinct successors in the next shard only.
    """
    has_next_shard = counts[-1] == 0
    for row in (0, -1):
        start, stop = 0, len(counts)
        for length in range(1, len(ngrams)):
            words = ngrams[length - 1]
            start, stop = start + np.searchsorted(
                words[start:stop], words[row] + np.arange(2)
            )
            if row == 0 or start > 0:
                n_successors = run_start_mask(ngrams[length][start:stop]).sum()
                n_successors -= has_next_shard and stop == len(counts)
                context = tuple(int(column[row]) for column in ngrams[:length])
                yield context, int(counts[start:stop].sum()), int(n_successors)


def write_trie(
    stream: pa.NativeFile,
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    boundary_stats: Mapping[Context, tuple[int, int]],
    diversity: float,
) -> None:
    """Write sorted, distinct n-grams to ``stream`` as a trie.

    ``boundary_stats`` maps each boundary context to its global total and distinct successor count.
    """
    nodes = [
        np.flatnonzero(run_start_mask(*ngrams[: k + 1])) for k in range(len(ngrams))
    ]
    levels = [{"words": elias_fano.encode(ngrams[0][nodes[0]] + 1)}]
    for k in range(1, len(ngrams)):
        pointers = np.append(np.searchsorted(nodes[k], nodes[k - 1]), len(nodes[k]))
        n_children = np.diff(pointers)
        node_counts = np.add.reduceat(counts, nodes[k])
        totals = np.add.reduceat(node_counts, pointers[:-1])
        n_successors = n_children.copy()
        for boundary in (0, -1):
            prefix = tuple(int(words[boundary]) for words in ngrams[: k + 1])
            totals[boundary], n_successors[boundary] = boundary_stats[prefix[:-1]]
            node_counts[boundary] = (
                boundary_stats[prefix][0]
                if prefix in boundary_stats
                else node_counts[boundary]
            )
        denominators = totals + diversity * n_successors
        levels[-1]["pointers"] = elias_fano.encode(pointers)
        levels[-1]["backoffs"] = quantise(
            diversity * n_successors / denominators
        ).tobytes()

        words = ngrams[k].take(nodes[k]).astype(np.int64) + 1
        words += np.repeat(lengths_to_offsets(words[pointers[1:] - 1])[:-1], n_children)
        probabilities = np.maximum(node_counts, 1) / np.repeat(denominators, n_children)
        levels.append(
            {
                "words": elias_fano.encode(words),
                "shares": quantise(probabilities).tobytes(),
            }
        )
    with pa.ipc.new_file(stream, _LEVEL_SCHEMA) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(levels, _LEVEL_SCHEMA))


@dataclass(frozen=True)
class _TrieLevel:
    words: EliasFano
    shares: np.ndarray | None
    pointers: EliasFano | None
    backoffs: np.ndarray | None


class Trie:
    """A stored shard, memory-mapped if the file system allows it and read into memory otherwise."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        readers = (EliasFano, _read_codes, EliasFano, _read_codes)
        self._levels = [
            _TrieLevel(
                *(
                    read(field.as_buffer()) if field.is_valid else None
                    for read, field in zip(readers, row)
                )
            )
            for row in zip(*batch.columns)
        ]

    def look_up(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the backoff and next-word probability codes for each n-gram and context length.

        An unseen context backs off entirely to the shorter one. If the n-grams are sorted, each
        common prefix is traversed only once.
        """
        codes = np.empty((len(ngrams[0]), len(ngrams) - 1, 2), np.uint8)
        is_new_prefix = np.zeros(len(codes), bool)
        prefix_ids = np.zeros(len(codes), np.int64)
        nodes = np.zeros(1, np.int64)
        found = np.ones(1, bool)
        for k, level in enumerate(self._levels):
            is_new_prefix |= run_start_mask(ngrams[k])
            parents = np.compress(is_new_prefix, prefix_ids)
            nodes, is_match = self._children(
                k, nodes.take(parents), np.compress(is_new_prefix, ngrams[k])
            )
            found = found.take(parents) & is_match
            nodes = nodes * found
            prefix_ids = np.cumsum(is_new_prefix) - 1
            if level.shares is not None:
                codes[:, k - 1, 1] = np.where(
                    found, level.shares[nodes], IMPOSSIBLE
                ).take(prefix_ids)
            if level.backoffs is not None:
                codes[:, k, 0] = np.where(found, level.backoffs[nodes], CERTAIN).take(
                    prefix_ids
                )
        return codes

    def _children(
        self, k: int, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search level k for each word, offset by the value preceding its parent's children."""
        sequence = self._levels[k].words
        if k == 0:
            return sequence.successor(words + 1)
        pointers = self._levels[k - 1].pointers
        is_new_parent = run_start_mask(parents)
        parents = np.compress(is_new_parent, parents)
        start = pointers[parents]
        stop = pointers[parents + 1]
        base = sequence[np.maximum(start - 1, 0)] * (start > 0)
        parent_indices = np.cumsum(is_new_parent) - 1
        positions, is_match = sequence.successor(base[parent_indices] + words + 1)
        return positions, is_match & (positions < stop[parent_indices])


def _read_codes(buffer: pa.Buffer) -> np.ndarray:
    return np.frombuffer(buffer, np.uint8)
