"""Language-independent text statistics: counts and ratios."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np

from yardbook.llm.arrays import distinct_rows, offsets_to_segment_ids
from yardbook.llm.words import WHITESPACE_TABLE, TokenizedTexts

SYMBOLS = "#*$%&|<>"

# Character classes for counting the bytes in words. Later classes override earlier ones.
_BYTE_CLASSES = {
    "other": bytes(range(256)),
    "uncounted": b" " + bytes(range(0x80, 0xC0)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "marks": string.punctuation.encode(),
    "stops": b".,",
    "symbols": SYMBOLS.encode(),
}
_CLASS_OF_BYTE = bytes(
    max(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)

FEATURES = (
    "length",
    "line_length",
    "word_length",
    "capitals",
    "digits",
    "marks",
    "stops",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stutters",
    "repeat_words",
    "duplicate_lines",
)


class TextStatistics:
    """Statistics for a batch, with one array entry per text. Words split on ASCII whitespace."""

    def __init__(self, texts: list[bytes]):
        self.words = TokenizedTexts(texts, WHITESPACE_TABLE)
        self.n_words = self.words.counts
        lines_by_text = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        self.n_lines = np.array([len(lines) for lines in lines_by_text])
        self.n_dup_lines = self.n_lines - [len(set(lines)) for lines in lines_by_text]

    @cached_property
    def characters(self) -> dict[str, np.ndarray]:
        """The number of code points in each text's words, by character class."""
        words, n_classes = self.words, len(_BYTE_CLASSES)
        flat_indices = offsets_to_segment_ids(words.offsets[words.firsts]) * n_classes
        flat_indices += np.frombuffer(words.joined.translate(_CLASS_OF_BYTE), np.uint8)
        counts = np.bincount(
            flat_indices, minlength=len(self.n_words) * n_classes
        ).reshape(-1, n_classes)
        return {
            name: column
            for name, column in zip(_BYTE_CLASSES, counts.T)
            if name != "uncounted"
        }

    @property
    def word_chars(self) -> np.ndarray:
        return sum(self.characters.values())

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words in each text's repeated trigrams, including first occurrences."""
        _, term_ids = self._kinds
        starts = self.words.window_starts(3)
        _, trigram_ids = distinct_rows(
            [term_ids[starts + offset] for offset in range(3)]
        )
        repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        is_repeated = np.zeros(len(term_ids), bool)
        is_repeated[repeated_starts[:, None] + np.arange(3)] = True
        return self._per_text(self.words.owners[is_repeated])

    def features(self) -> np.ndarray:
        """Return a column in [0, 1] for each of ``FEATURES``. Texts with no words get all zeros."""
        words, (term_text_ids, term_ids) = self.words, self._kinds
        max_term_counts = np.zeros(len(self.n_words), np.int64)
        np.maximum.at(max_term_counts, term_text_ids, np.bincount(term_ids))
        word_totals = {
            "word_length": self.word_chars / 16,
            "short_words": self._per_text(words.owners[words.sizes <= 3]),
            "distinct_words": self._per_text(term_text_ids),
            "commonest_word": np.maximum(max_term_counts - 1, 0),
            "stutters": self._per_text(words.owners[1:][term_ids[1:] == term_ids[:-1]]),
            "repeat_words": self.n_repeat_words,
        }
        values = {
            "length": np.log1p(self.n_words) / 12,
            "line_length": np.log1p(self.n_words / np.maximum(self.n_lines, 1)) / 12,
            "duplicate_lines": self.n_dup_lines / np.maximum(self.n_lines, 1),
            **{
                name: totals / np.maximum(self.n_words, 1)
                for name, totals in word_totals.items()
            },
            **{
                name: counts / np.maximum(self.word_chars, 1)
                for name, counts in self.characters.items()
            },
        }
        return np.minimum(np.column_stack([values[name] for name in FEATURES]), 1)

    @cached_property
    def _kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """The text id of each term (a distinct text-word pair), and the term id of each word."""
        (text_ids, _), term_ids = distinct_rows([self.words.owners, self.words.ids])
        return text_ids, term_ids

    def _per_text(self, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(self.n_words))
