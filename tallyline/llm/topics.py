"""Topics that bring documents with like words together before the corpus is cut into shards.

Topics are centres of a bounded sample of documents: at most ``2 * SAMPLE``,
picked by a hash of id and text.  Every document then gets the topic it
resembles most.  Token ids are hashed into ``SLOTS`` slots and weighted as in
BM25, with frequencies from the sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, rows_in
from tallyline.llm.tokens import encoder

K1, B = 1.2, 0.75
SLOTS, TOPICS, SAMPLE = 4096, 64, 2048
ROUNDS = 8
_COUNTED = pa.schema([("slots", pa.binary()), ("counts", pa.binary())])


def slot_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots that a document's ids fall into, and how many fall into each."""
    counts = np.bincount((ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    return slots, counts[slots]


class Topics:
    """``weights`` has a row for each slot and a column for each topic; like topics are neighbours."""

    def __init__(self, weights: np.ndarray, mean_length: float):
        self.weights, self.mean_length = weights, mean_length

    def nearest(self, ids: np.ndarray) -> int:
        slots, counts = slot_counts(ids)
        return int((damped(counts, self.mean_length) @ self.weights[slots]).argmax())


def damped(counts: np.ndarray, mean_length: float) -> np.ndarray:
    """BM25's weight of a term for its number of occurrences, rarity aside."""
    return (counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum() / mean_length))).astype(np.float32)


def centres(docs: list[tuple[np.ndarray, np.ndarray]], topics: int = TOPICS) -> Topics:
    """Group documents, given as ``slot_counts``, by spherical k-means."""
    if not docs:
        return Topics(np.zeros((SLOTS, 1), np.float32), 1.0)
    mean_length = float(np.mean([counts.sum() for _, counts in docs]))
    found = np.bincount(np.concatenate([slots for slots, _ in docs]), minlength=SLOTS)
    idf = np.log1p((len(docs) - found + 0.5) / (found + 0.5)).astype(np.float32)
    points = np.zeros((len(docs), SLOTS), np.float32)
    for point, (slots, counts) in zip(points, docs):
        point[slots] = damped(counts, mean_length) * idf[slots]
        point /= np.linalg.norm(point)
    centre = points[:topics].copy()
    for _ in range(ROUNDS):
        nearest = (points @ centre.T).argmax(1)
        for k in np.unique(nearest):
            total = points[nearest == k].sum(0)
            centre[k] = total / np.linalg.norm(total)
    along = np.linalg.svd(centre - centre.mean(0), full_matrices=False)[0][:, 0]
    return Topics(np.ascontiguousarray((centre[np.argsort(along)] * idf).T), mean_length)


def fit_topics(docs: DataFrame, tokenizer: str) -> Topics:
    """Topics of a sample of ``docs`` (``doc_id``, ``text``)."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (text,) in rows_in(batches):
            ids = np.frombuffer(encoder(tokenizer).encode(text), "<u4")
            if len(ids):
                slots, counts = slot_counts(ids)
                yield slots.astype("<u2").tobytes(), counts.astype("<u4").tobytes()

    step = docs.count() // SAMPLE + 1
    picked = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(step)) == 0).select("text")
    rows = picked.mapInArrow(lambda b: batches_of(counted(b), _COUNTED), "slots binary, counts binary").limit(2 * SAMPLE).collect()
    return centres([(np.frombuffer(r.slots, "<u2"), np.frombuffer(r.counts, "<u4").astype(np.int64)) for r in rows])
