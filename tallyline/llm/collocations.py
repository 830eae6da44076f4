"""Words that stand together more often than chance explains.

Texts are lower-cased (A to Z only) and split into pieces at punctuation and
line breaks, and those into words.  Every word starts one window: itself and
up to four words that follow it in its piece, padded with nulls.  Only these
windows are counted.  A roll-up over their five columns then sums shorter and
shorter beginnings, which gives the frequency of every phrase of one to five
words, since a phrase begins as many windows as it has occurrences.

A window needs no words behind a pair of neighbours that is rarer than the
least frequency asked for, because no phrase with that pair can be frequent.
Pairs are therefore counted by hash first.  The frequent ones are marked in a
table of fixed size, which may let rare pairs through but never stops a
frequent one: results don't depend on it.

A phrase's score compares it with the parts it can be cut into: how often it
occurs against how often both parts would meet by chance.  The weakest cut
counts.  All arithmetic is exact.

Null texts hold no words, a null language is one of its own (``und``), and
rows that repeat count each time.  An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import read_documents, rows_in
from tallyline.llm.hashing import mix, repeat_number
from tallyline.llm.words import LOWER, blocks, hashes_of, numbered, runs
from tallyline.session import new_state_dir

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
TABLE_BITS = 24
SPREAD = 64
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[list(b" \t")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

_PAIRS = pa.schema([("pair", pa.int64()), ("n", pa.int64())])
_WINDOWS = pa.schema([("lang", pa.string())] + [(c, pa.string()) for c in COLUMNS] + [("n", pa.int64())])


class Words:
    """The words of a block of texts: their numbers in order, and which neighbours lie in one piece."""

    def __init__(self, lang: str, data: np.ndarray):
        data = LOWER[data]
        starts, ends = runs(~_OUTSIDE[data])
        self.numbers, self.distinct = numbered(data, starts, ends)
        piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
        self.joined = piece[1:] == piece[:-1]
        self._salt = mix(np.array([hash_of_language(lang)], np.uint64))

    def pairs(self) -> np.ndarray:
        """A hash for each two neighbours, wherever they lie."""
        own = hashes_of(self.distinct)[self.numbers]
        return mix(own[:-1] * _STEP + own[1:] + self._salt)


def hash_of_language(lang: str) -> int:
    return int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little")


def _texts(rows) -> Iterator[tuple[str, np.ndarray]]:
    return blocks(((lang, text) for lang, text in rows if text), _BREAK)


def _pair_counts(batches) -> Iterator[pa.RecordBatch]:
    for lang, data in _texts(rows_in(batches)):
        words = Words(lang, data)
        pairs, n = repeat_number(words.pairs()[words.joined]) if len(words.numbers) > 1 else (np.zeros(0, np.uint64), np.zeros(0, int))
        for at in range(0, len(pairs), 1 << 17):
            part = slice(at, at + (1 << 17))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[part].view(np.int64)), pa.array(n[part])], schema=_PAIRS)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A table of bits, one for each hash slot that holds a pair of neighbours with ``least`` occurrences."""
    counts = texts.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = F.shiftrightunsigned("pair", 64 - TABLE_BITS) + 1
    marked = counts.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    # At most 512 parts of 4 kB each, however large the corpus is.
    for part, bits in marked.collect():
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _windows(words: Words, table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct windows (a row of word numbers, as long as the window) and how often each occurs."""
    numbers = words.numbers.astype(np.int64)
    linked = np.zeros(len(numbers) + LONGEST, bool)
    if len(numbers) > 1:
        slot = words.pairs() >> np.uint64(64 - TABLE_BITS)
        linked[:len(numbers) - 1] = words.joined & (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).view(bool)
    length, open_ = np.ones(len(numbers), np.int8), np.ones(len(numbers), bool)
    for k in range(LONGEST - 1):
        open_ &= linked[k:k + len(numbers)]
        length += open_
    size = len(words.distinct)
    for n in range(1, LONGEST + 1):
        at = np.flatnonzero(length == n)
        if not len(at):
            continue
        key = numbers[at]
        for k in range(1, n):
            if k == 3:
                # Numbers of the first three words, so that the key stays within 64 bits.
                key = np.unique(key, return_inverse=True)[1]
            key = key * size + numbers[at + k]
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        yield numbers[at[first][:, None] + np.arange(n)], count


def _window_counts(table: np.ndarray):
    def counted(batches) -> Iterator[pa.RecordBatch]:
        for lang, data in _texts(rows_in(batches)):
            words = Words(lang, data)
            for window, count in _windows(words, table):
                for at in range(0, len(window), 1 << 16):
                    part = window[at:at + (1 << 16)]
                    columns = [words.distinct.take(pa.array(part[:, k])) for k in range(part.shape[1])]
                    columns += [pa.nulls(len(part), pa.string())] * (LONGEST - len(columns))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), *columns, pa.array(count[at:at + (1 << 16)])], schema=_WINDOWS)

    return counted


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``n`` of all phrases of up to five words with ``least`` occurrences.

    The empty phrase stands for all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    windows = texts.mapInArrow(_window_counts(frequent_pairs(texts, least)), "lang string, " + ", ".join(f"{c} string" for c in COLUMNS) + ", n long")
    summed = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    words = F.array_compact(F.array(*COLUMNS))
    # Windows shorter than the beginning that a row stands for are padding, not phrases.
    whole = (F.size(words) == LONGEST - F.bit_count("summed")) & F.col("lang").isNotNull()
    return summed.where((F.col("n") >= least) & whole).select("lang", F.concat_ws(" ", words).alias("phrase"), F.size(words).alias("n_words"), "n")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score the phrases of two words or more by their weakest cut; leave out those that a longer one explains.

    Returns ``lang``, ``phrase``, ``a`` (its frequency), ``l`` and ``r`` (those
    of the two parts), ``n`` (all words of the language) and ``score``.
    """
    found = phrases.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda side: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("concat_ws(' ', slice(words, 1, k))").alias("left"), F.expr("concat_ws(' ', slice(words, k + 1, size(words)))").alias("right")
    ).join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    # A language may hold most phrases, so its total is copied to several tasks.
    spread = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).cast("int")
    totals = phrases.where("phrase = ''").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.withColumn("spread", spread).join(totals, ["lang", "spread"]).withColumn("x", exact("a") * 1000).withColumn("y", exact("l") * exact("r")).withColumn(
        "score", F.expr("cast(x as decimal(19,0)) * cast(n as decimal(19,0)) div y")
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    # A longer phrase that is as frequent has, one word at a time, ever shorter ones inside it that are as frequent, too.
    longer = found.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        F.expr("concat_ws(' ', slice(words, 1, size(words) - 1))"), F.expr("concat_ws(' ', slice(words, 2, size(words)))")
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return weakest.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < cut.a").select("lang", "phrase", "cut.*").drop("k")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``."""
    spark = docs.sparkSession
    path = new_state_dir(spark, "collocations")
    phrase_counts(docs, least).write.parquet(path)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return score_phrases(spark.read.parquet(path)).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the ``documents`` table."""
    return mine_collocations(read_documents(spark, tables_dir))
