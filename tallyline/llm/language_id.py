"""Language identification from character n-grams.

A text's features are its 1-, 2- and 3-grams of lower-case characters, hashed
into ``FEATURES`` slots and weighted by their share of the text times their
inverse document frequency (counted over all labelled texts).  A multinomial
logistic regression is trained on them with follow-the-regularised-leader
updates under an elastic-net penalty, on at most ``SAMPLE_PER_LANGUAGE`` texts
of each language.  A fifth of those texts is kept out to set the temperature
that turns scores into probabilities.  The same texts show how rare n-grams
may be in a learned language: texts with far rarer ones are in none.

Texts that are null or have no letter get the language ``und`` and score 0, as
does every text if nothing is labelled.  Rows that repeat are predicted each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, free_memory, read_documents, rows_in

UNDETERMINED = "und"
FEATURES = 1 << 16
SAMPLE_PER_LANGUAGE = 600
CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all 1-, 2- and 3-grams of a text, in parts of bounded size."""
    for at in range(0, len(text), CHUNK):
        # Two characters more, so that n-grams across the cut count once.
        chars = np.frombuffer(text[at:at + CHUNK + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        own = min(len(chars), CHUNK)
        gram = np.zeros(len(chars), np.uint32)
        for n, factor in enumerate(_FACTORS):
            gram = gram[:len(chars) - n] * np.uint32(31) + (chars[n:] + np.uint32(n + 1)) * factor
            mixed = (gram[:own] ^ (gram[:own] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield mixed >> np.uint32(16)


@dataclass
class LanguageModel:
    """``weights`` holds a row for each slot (inverse document frequency included) and a column for each language.

    Its last column is that frequency alone.  Texts whose n-grams are rarer on
    average than ``rarest`` are in no learned language.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    rarest: float = np.inf

    def predict(self, text: str | None, only_known: bool = False) -> tuple[str, float]:
        """Language and score of a text; ``only_known`` leaves texts in no learned language undetermined."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages) + 1), 0
        for slots in ngram_slots(text):
            total += np.take(self.weights, slots, axis=0).sum(0, dtype=float)
            n += len(slots)
        if only_known and total[-1] / n > self.rarest:
            return UNDETERMINED, 0.0
        p = _softmax((total[:-1] / n + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_ftrl(samples: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int, epochs: int = 3, rate: float = 2.0,
               smooth: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Follow-the-regularised-leader updates, one text at a time.

    ``samples`` hold slots, values and the language's number.  Returns the
    weights, with the bias as an additional last row.
    """
    z, n = np.zeros((FEATURES + 1, n_languages)), np.zeros((FEATURES + 1, n_languages))

    def weights(at):
        leader = (smooth + np.sqrt(n[at])) / rate + l2
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / leader, 0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(samples)):
            slots, values, language = samples[k]
            at, x = np.append(slots, FEATURES), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[language] -= 1
            g = x[:, None] * error
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(np.arange(FEATURES + 1))


def best_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which the known languages are most likely."""
    if not len(scores):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(scores)), languages] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


_COUNTS = pa.schema([("slot", pa.int64()), ("n_docs", pa.int64())])
_SAMPLE = pa.schema([("lang", pa.string()), ("doc_id", pa.int64()), ("slots", pa.binary()), ("shares", pa.binary())])


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(FEATURES, np.int64)
    for (text,) in rows_in(batches):
        present = np.zeros(FEATURES, bool)
        for slots in ngram_slots(text):
            present[slots] = True
        held += present
    found = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], schema=_COUNTS)


def _sample_features(rows: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, lang, text in rows:
        counts = sum((np.bincount(slots, minlength=FEATURES) for slots in ngram_slots(text)), np.zeros(FEATURES, np.int64))
        found = np.flatnonzero(counts)
        yield lang, doc_id, found.astype("<i4").tobytes(), (counts[found] / max(counts.sum(), 1)).astype("<f4").tobytes()


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the texts of ``labelled`` (``doc_id``, ``text``, ``lang``); rows without text or language don't count.

    Document frequencies cover every labelled text.  The regression itself is
    fitted on at most ``per_language`` texts of each language, picked by a
    hash of their id.
    """
    known = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null and text != ''")
    counted = known.select("text").mapInArrow(_document_counts, "slot long, n_docs long").groupBy("slot").agg(F.sum("n_docs").alias("n_docs")).toPandas()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= per_language).select("doc_id", "lang").distinct()
    sample = known.join(F.broadcast(picked), ["doc_id", "lang"]).select("doc_id", "lang", "text").mapInArrow(
        lambda b: batches_of(_sample_features(rows_in(b)), _SAMPLE, size=256), "lang string, doc_id long, slots binary, shares binary"
    )
    rows = sorted(sample.toLocalIterator())
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 1), np.float32), np.zeros(0), 1.0)
    docs_with = np.zeros(FEATURES)
    docs_with[counted["slot"]] = counted["n_docs"]
    idf = np.log((docs_with.max() + 1) / (docs_with + 1)) + 1
    samples = []
    for r in rows:
        slots = np.frombuffer(r.slots, "<i4")
        samples.append((slots, np.frombuffer(r.shares, "<f4") * idf[slots], languages.index(r.lang)))
    held_out = samples[::5] if len(samples) >= 50 else []
    trained = train_ftrl([s for k, s in enumerate(samples) if k % 5 or not held_out], len(languages))
    scores = np.array([x @ trained[at] + trained[-1] for at, x, _ in held_out])
    temperature = best_temperature(scores, np.array([y for *_, y in held_out]))
    # Halfway between the strangest text in a learned language and one that has nothing in common with any.
    rarity = max(float(x.sum()) for _, x, _ in held_out or samples)
    weights = np.column_stack([trained[:-1] * idf[:, None], idf]).astype(np.float32)
    return LanguageModel(languages, weights, trained[-1], temperature, (rarity + float(idf.max())) / 2)


def identify_languages(docs: DataFrame, model: LanguageModel, only_known: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` added (replaced if already there)."""
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    text = others.index("text")
    given = docs.select(*[f"`{c}`" for c in others])
    schema = given.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def predicted(batches):
        for batch in batches:
            found = [model.predict(t.as_py(), only_known) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=[*others, "lang_pred", "score"],
            )
        free_memory()

    return given.mapInArrow(predicted, schema)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents in no learned language; where ``lang`` is null, fill in the prediction.

    If nothing is labelled, there is nothing to learn from: all texts with a
    letter stay, and ``lang`` stays null.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify_languages(docs, model, only_known=True).where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*[f"`{c}`" for c in docs.columns])


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language by a model that has seen four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
