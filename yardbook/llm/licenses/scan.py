"""Licence detection using MinHash LSH over sliding windows, verified by shingle containment.

Templates are grouped by length, and each group splits texts into windows twice as long as its
longest template. A window that meets the containment threshold then has a known lower bound on its
Jaccard similarity to the template. That bound and the accepted false negative rate determine the
number of bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from yardbook.llm.arrays import HASH_BASE, HashIndex, lengths_to_offsets, concat_ranges
from yardbook.llm.batches import (
    BatchColumns,
    split_by_size,
    text_to_bytes,
    with_batch_columns,
)
from yardbook.llm.licenses.templates import COMMON_TEMPLATES, LicenseTemplate
from yardbook.llm.words import ALPHANUMERIC_LOWER_TABLE, TokenizedTexts

# Templates are broadcast. The combined text of all SPDX licences is well under this limit.
MAX_TEMPLATE_BYTES = 8 * 2**20

_SHINGLES_PER_CHUNK = 4096
_RESULT_SCHEMA = (
    "licenses array<string>, "
    "matches array<struct<license: string, containment: double, start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Shingling and LSH settings.

    A window matches if it has at least a ``containment`` fraction of a template's distinct
    shingles.
    """

    shingle_words: int = 5
    containment: float = 0.8
    rows_per_band: int = 2
    miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        fractions_valid = 0 < self.containment <= 1 and 0 < self.miss_probability < 1
        if not fractions_valid or min(self.shingle_words, self.rows_per_band) < 1:
            raise ValueError("shares must lie between 0 and 1, and sizes be positive")

    def bands(self, template_shingles: int, window_shingles: int) -> int:
        """Return the band count that bounds the false negative rate by ``miss_probability``."""
        min_intersection = self.containment * template_shingles
        min_jaccard = min_intersection / (
            window_shingles + template_shingles - min_intersection
        )
        log_band_miss_probability = math.log1p(-(min_jaccard**self.rows_per_band))
        return math.ceil(math.log(self.miss_probability) / log_band_miss_probability)


class _Match(NamedTuple):
    containment: float
    shared_shingles: int
    license: str
    first_word: int
    stop_word: int


class _ShingledText(NamedTuple):
    license: str
    shingles: frozenset[bytes]
    hashes: np.ndarray


class _TemplateGroup:
    """Templates with the same shingle width and lengths that differ by less than a factor of 2."""

    def __init__(
        self, width: int, templates: list[_ShingledText], settings: MatchConfig
    ):
        self.width = width
        self._templates = templates
        self._settings = settings
        max_length = max(len(template.hashes) for template in templates)
        min_shingles = min(len(template.shingles) for template in templates)
        # Any span of up to 1.5 times the longest template is fully contained in some window.
        self._window = 2 * max_length
        self._stride = math.ceil(max_length / 2)
        self._needed = math.floor(settings.containment * min_shingles) or 1
        n_hash_functions = (
            settings.bands(min_shingles, self._window) * settings.rows_per_band
        )
        self._multipliers = (
            np.random.default_rng(0).integers(2**64, size=n_hash_functions, dtype="u8")
            | 1
        )

        hashes = np.concatenate([template.hashes for template in templates])
        keys = [
            self._band_keys(template.hashes, np.zeros(1, int)) for template in templates
        ]
        self._shingles = HashIndex(hashes)
        self._bands = HashIndex(np.vstack(keys).ravel())

    def matches(
        self, words: TokenizedTexts, starts: np.ndarray, hashes: np.ndarray
    ) -> Iterator[_Match]:
        """Yield verified LSH candidates, given each text shingle's starting word index and hash."""
        window_starts, lengths = self._windows(
            np.searchsorted(starts, words.firsts), hashes
        )
        for chunk in split_by_size(lengths, _SHINGLES_PER_CHUNK):
            indices = concat_ranges(window_starts[chunk], lengths[chunk])
            offsets = lengths_to_offsets(lengths[chunk])
            keys = self._band_keys(hashes[indices], offsets[:-1])
            collisions = (
                np.column_stack(self._bands.matches(keys.ravel())) // keys.shape[1]
            )
            for window, template in set(map(tuple, collisions.tolist())):
                shingle_starts = starts[indices[offsets[window] : offsets[window + 1]]]
                if match := self._verify(
                    words, shingle_starts, self._templates[template]
                ):
                    yield match

    def _windows(
        self, offsets: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting shingle index and length of each candidate window.

        Windows with too few of this group's shingles to pass verification are pruned, which avoids
        computing their signatures.
        """
        hits = self._shingles.holds(hashes)
        text_ids = np.unique(np.searchsorted(offsets, hits, "right") - 1)
        counts = -(-np.diff(offsets)[text_ids] // self._stride)
        starts = (
            np.repeat(offsets[text_ids], counts)
            + concat_ranges(0, counts) * self._stride
        )
        stops = np.minimum(
            starts + self._window, np.repeat(offsets[text_ids + 1], counts)
        )
        is_candidate = (
            np.searchsorted(hits, stops) - np.searchsorted(hits, starts) >= self._needed
        )
        return starts[is_candidate], (stops - starts)[is_candidate]

    def _band_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one LSH key per band for each set of shingle hashes."""
        mixed_hashes = hashes ^ hashes >> np.uint64(32)
        signatures = np.minimum.reduceat(
            mixed_hashes[:, None] * self._multipliers, starts
        )
        bands = signatures.reshape(len(starts), -1, self._settings.rows_per_band)
        return np.bitwise_xor.reduce(bands, axis=2) * np.uint64(HASH_BASE)

    def _verify(
        self, words: TokenizedTexts, starts: np.ndarray, template: _ShingledText
    ) -> _Match | None:
        shingles = zip(words.phrases(starts, starts + self.width), starts.tolist())
        shared = {
            shingle: start
            for shingle, start in shingles
            if shingle in template.shingles
        }
        containment = len(shared) / len(template.shingles)
        if containment < self._settings.containment:
            return None
        first_word = min(shared.values())
        stop_word = max(shared.values()) + self.width
        return _Match(containment, len(shared), template.license, first_word, stop_word)


def with_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    settings: MatchConfig = MatchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add each text's sorted ``licenses`` and its ``matches``, in text order with byte offsets.

    Matching ignores ASCII case, ASCII punctuation and line breaks. A template shorter than a
    shingle must match in full, and a template with no words never matches. Overlapping matches are
    resolved by highest containment, then most shared shingles, then licence name. Null and empty
    texts get empty lists.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "too much template text for one scan; pass the templates in parts"
        )
    groups = documents.sparkSession.sparkContext.broadcast(
        _group_templates(templates, settings)
    )
    return with_batch_columns(
        documents,
        _RESULT_SCHEMA,
        partial(_scan_texts, groups),
        text_to_bytes(text_column),
    )


def _group_templates(
    templates: Sequence[LicenseTemplate], settings: MatchConfig
) -> list[_TemplateGroup]:
    groups = defaultdict(list)
    for template in templates:
        words = TokenizedTexts([template.text.encode()], ALPHANUMERIC_LOWER_TABLE)
        if width := min(settings.shingle_words, int(words.counts[0])):
            starts, hashes = words.window_hashes(width)
            shingles = frozenset(words.phrases(starts, starts + width))
            group_key = width, len(hashes).bit_length()
            groups[group_key].append(_ShingledText(template.license, shingles, hashes))
    return [
        _TemplateGroup(width, members, settings)
        for (width, _), members in groups.items()
    ]


def _scan_texts(
    families: Broadcast[list[_TemplateGroup]], texts: pa.Array
) -> BatchColumns:
    words = TokenizedTexts(texts.to_pylist(), ALPHANUMERIC_LOWER_TABLE)
    shingles = {
        width: words.window_hashes(width) for width in {g.width for g in families.value}
    }
    matches_by_text = defaultdict(set)
    for group in families.value:
        for match in group.matches(words, *shingles[group.width]):
            matches_by_text[words.owners[match.first_word]].add(match)
    matches = [[] for _ in range(len(texts))]
    for text_id, text_matches in matches_by_text.items():
        for match in _remove_overlaps(text_matches):
            start, stop = words.byte_spans(match.first_word, match.stop_word)
            matches[text_id].append(
                (match.license, match.containment, int(start), int(stop))
            )
    return [
        sorted({match[0] for match in text_matches}) for text_matches in matches
    ], matches


def _remove_overlaps(matches: set[_Match]) -> list[_Match]:
    covered_positions, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.containment, -m.shared_shingles, *m[2:])
    ):
        span = range(match.first_word, match.stop_word)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
