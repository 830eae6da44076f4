"""Keeping documents that consist of content rather than boilerplate.

Every line of a text is labelled as content or boilerplate by a linear-chain
conditional random field, whose best labelling the Viterbi algorithm finds.
A document stays if content lines hold at least half of its words.  Plain
rules come first: texts with too few words, or mostly made of repeated
passages, are dropped in any case.

The field is trained on a bounded number of documents that ``labels`` marks as
good or bad: their lines take the document's mark.  If the labels lack one of
the two kinds, every line counts as content.  Null texts count as empty and
fail the rules; rows that repeat are judged each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, read_documents, rows_in
from tallyline.llm.hashing import repeat_number, window_hashes, word_bounds, word_hashes

TRAINING_DOCUMENTS = 2000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
WINDOW_WORDS = 8
SEGMENT_LINES = 64

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_UPPER, _LOWER, _DIGIT, _MARK = (np.zeros(256, np.uint8) for _ in range(4))
_UPPER[65:91] = _LOWER[97:123] = _DIGIT[48:58] = 1
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
N_FEATURES = 8


def text_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lines: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines and words in repeated passages of one text."""
    bytes_seen = np.bincount(data, minlength=256)
    word_chars = int(bytes_seen[_STARTS_CHAR & ~_SPACE].sum())
    with_words = [line for line in lines if line.strip()]
    windows = window_hashes(word_hashes(data, starts, ends), WINDOW_WORDS)
    found, count = repeat_number(windows)
    repeated = found[count > 1]
    in_passages = 0
    if len(repeated):
        hit = repeated[np.minimum(np.searchsorted(repeated, windows), len(repeated) - 1)] == windows
        opened = np.concatenate([np.zeros(WINDOW_WORDS, int), np.cumsum(hit), np.full(WINDOW_WORDS - 1, hit.sum())])
        in_passages = int(np.count_nonzero(opened[WINDOW_WORDS:] > opened[:-WINDOW_WORDS]))
    return word_chars, int(bytes_seen[_SYMBOLS].sum()), len(with_words) - len(set(with_words)), in_passages


def line_features(data: np.ndarray, word_starts: np.ndarray, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and its number of words."""
    sizes = np.array([len(line) + 1 for line in lines])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    words = np.diff(np.searchsorted(word_starts, np.append(first, len(data) + 1)))
    padded = np.append(data, 10)
    upper, lower, digit, mark = (np.add.reduceat(table[padded], first, dtype=np.int64) for table in (_UPPER, _LOWER, _DIGIT, _MARK))
    seen: set[bytes] = set()
    repeated = np.array([line in seen or seen.add(line) is not None for line in lines])
    size, letters = sizes.astype(float), np.maximum(upper + lower, 1)
    table = np.stack([
        np.ones(len(lines)), upper / letters, np.minimum(4 * mark / size, 2), np.minimum(4 * digit / size, 2),
        np.log1p(words) / 4, size / np.maximum(words, 1) / 20, repeated, np.array([line.rstrip()[-1:] == b"." for line in lines]),
    ], 1)
    return table[words > 0], words[words > 0]


@dataclass
class LineField:
    """A chain over lines with two labels: 0 boilerplate, 1 content.

    ``weights`` score content against boilerplate for a line's features;
    ``steps[a, b]`` scores label ``b`` after label ``a``.
    """

    weights: np.ndarray
    steps: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The best labelling of a text's lines (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        scores = (features @ self.weights).tolist()
        boiler, content = 0.0, scores[0] if scores else 0.0
        back = []
        for score in scores[1:]:
            to_boiler, to_content = content + s10 > boiler + s00, content + s11 > boiler + s01
            back.append((to_boiler, to_content))
            boiler, content = (
                content + s10 if to_boiler else boiler + s00,
                score + (content + s11 if to_content else boiler + s01),
            )
        labels = [content > boiler]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1][:len(scores)], bool)


def fit_field(texts: list[tuple[np.ndarray, int]], rounds: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> LineField | None:
    """Train on (line features, label of all lines) by gradient ascent on the labels' likelihood.

    Both kinds of text weigh the same.  Long texts count as segments of
    ``SEGMENT_LINES`` lines.  Returns None if a kind is missing.
    """
    parts = [(x[i:i + SEGMENT_LINES], y) for x, y in texts for i in range(0, len(x), SEGMENT_LINES)]
    kinds = np.array([y for _, y in parts])
    if len(set(kinds.tolist())) < 2:
        return None
    longest = max(len(x) for x, _ in parts)
    lines = np.zeros((longest, len(parts), N_FEATURES))
    real = np.zeros((longest, len(parts)), bool)
    for k, (x, _) in enumerate(parts):
        lines[:len(x), k], real[:len(x), k] = x, True
    weight = np.where(kinds == 1, 0.5 / (kinds == 1).sum(), 0.5 / (kinds == 0).sum()) / real.sum(0)
    theta, moment, square = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for t in range(1, rounds + 1):
        steps = theta[N_FEATURES:].reshape(2, 2)
        score = np.stack([np.zeros(real.shape), lines @ theta[:N_FEATURES]], 2)
        gradient = _gradient(score, real, steps, kinds, weight, lines) - ridge * theta
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return LineField(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def _gradient(score, real, steps, kinds, weight, lines) -> np.ndarray:
    """Observed minus expected features, by the forward-backward recursion over all texts at once."""
    longest, n = real.shape
    ahead = np.zeros((longest, n, 2))
    behind = np.zeros((longest, n, 2))
    ahead[0] = score[0]
    for t in range(1, longest):
        ahead[t] = np.where(real[t][:, None], score[t] + np.logaddexp.reduce(ahead[t - 1][:, :, None] + steps, 1), ahead[t - 1])
    total = np.logaddexp.reduce(ahead[-1], 1)
    for t in range(longest - 2, -1, -1):
        behind[t] = np.where(real[t + 1][:, None], np.logaddexp.reduce(steps + (score[t + 1] + behind[t + 1])[:, None, :], 2), 0)
    content = np.where(real, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total), 0)
    of_lines = np.einsum("tn,tnf->f", (real * kinds - content) * weight, lines)
    pair = np.exp(ahead[:-1, :, :, None] + steps + (score[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
    expected = np.einsum("tnab,tn->ab", pair, real[1:] * weight)
    observed = np.zeros((2, 2))
    for kind in (0, 1):
        observed[kind, kind] = ((real[1:] * weight) * (kinds == kind)).sum()
    return np.concatenate([of_lines, (observed - expected).ravel()])


def _parsed(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8)
    return data, *word_bounds(data), raw.split(b"\n")


_FEATURES = pa.schema([("quality", pa.int32()), ("features", pa.binary())])


def train_on(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField | None:
    """Train the line field on at most ``most`` labelled documents, picked by a hash of their id."""
    picked = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(most)

    def rows(batches):
        for text, quality in rows_in(batches):
            data, starts, _, lines = _parsed(text)
            features, _ = line_features(data, starts, lines)
            if len(features):
                yield quality, features.astype("<f4").tobytes()

    found = docs.join(F.broadcast(picked), "doc_id").select("text", F.col("quality").cast("int")).mapInArrow(
        lambda b: batches_of(rows(b), _FEATURES), "quality int, features binary"
    )
    return fit_field([(np.frombuffer(f, "<f4").reshape(-1, N_FEATURES).astype(float), q) for q, f in sorted(found.toLocalIterator())])


_RESULT = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("content_share", pa.float64())]
)


def _judged(rows: Iterable[tuple], field: LineField | None) -> Iterator[tuple]:
    for doc_id, text in rows:
        data, starts, ends, lines = _parsed(text)
        n = len(starts)
        counts = text_counts(data, starts, ends, lines)
        failed = n < MIN_WORDS or 100 * counts[3] > MAX_REPEAT_PERCENT * n
        share = 1.0
        if field is not None and n:
            features, words = line_features(data, starts, lines)
            share = float(words[field.label(features)].sum() / n)
        yield doc_id, n, *counts, failed, not failed and share >= MIN_CONTENT_SHARE, share


def judge_documents(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Word and line counts of each text, its share of words in content lines, and whether it stays."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: batches_of(_judged(rows_in(b), field), _RESULT),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double",
    )


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document with a field trained on the ``labels`` table."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return judge_documents(docs, train_on(docs, labels))
