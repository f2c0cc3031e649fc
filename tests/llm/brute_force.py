"""Brute-force reference implementations of the operators, in plain Python."""

import itertools
import math
import re
from collections import Counter

import xxhash


def lowercase_words(text):
    return (text or "").encode().lower().split()


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def fingerprint(text):
    words = lowercase_words(text)
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(fingerprints, max_distance=4):
    """Return the smallest index in each fingerprint's connected component."""
    labels = list(range(len(fingerprints)))
    for a, b in itertools.combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def repeated_spans(texts, length):
    docs = [(text or "").encode() for text in texts]
    window_counts = Counter(
        doc[i : i + length] for doc in docs for i in range(len(doc) - length + 1)
    )
    for doc in docs:
        repeat_mask = bytearray(len(doc))
        for i in range(len(doc) - length + 1):
            if window_counts[doc[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(doc, repeat_mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)], remaining


def text_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


class WittenBellReference:
    def __init__(self, texts, order=3, diversity=4.0):
        self.order, self.diversity = order, diversity
        sequences = [[b"", *lowercase_words(text), b""] for text in texts]
        self.words = Counter(word for tokens in sequences for word in tokens[1:])
        self.grams = Counter(
            ngram
            for tokens in sequences
            for n in range(2, order + 1)
            for ngram in sliding_windows(tokens, n)
        )
        self.kinds = Counter(ngram[:-1] for ngram in self.grams)
        self.totals = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.train_tokens = self.words.total()

    def scores(self, text):
        tokens = [b"", *lowercase_words(text), b""]
        base_score = 0.0
        score = 0.0
        for i, word in enumerate(tokens[1:], 1):
            prob = (self.words[word] + 0.1) / (
                self.train_tokens + 0.1 * (len(self.words) + 1)
            )
            base_score += math.log10(prob)
            for length in range(1, min(self.order - 1, i) + 1):
                context = tuple(tokens[i - length : i])
                if backoff_mass := self.diversity * self.kinds[context]:
                    count = self.grams[*context, word]
                    prob = (count + backoff_mass * prob) / (
                        self.totals[context] + backoff_mass
                    )
            score += math.log10(prob)
        return {
            "n_tokens": len(tokens) - 1,
            "n_known": sum(word in self.words for word in tokens[1:]),
            "train_tokens": self.train_tokens,
            "base_score": base_score,
            "score": score,
        }

    def check(self, row, text):
        """Assert that counts match exactly and the score is within 8-bit quantization error."""
        expected = self.scores(text)
        for name in ("n_tokens", "n_known", "train_tokens"):
            assert row[name] == expected[name]
        assert math.isclose(row["base_score"], expected["base_score"], abs_tol=1e-9)
        assert abs(row["score"] - expected["score"]) <= 0.03 + 0.015 * row["n_tokens"]
