"""Groups of spellings that differ by one letter.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A to Z in
lower case.  Two words are near if one inserted, deleted or replaced letter
turns one into the other: their common beginning and common end together then
reach the longer word's length minus one.

One of the two, beginning or end, spans at least half of the longer word.  So
only words that share such a half are compared.  They are written as rows of
two matrices of code points, padded to the same width: one read forwards, one
backwards.  Blocks of rows are compared with each other, a whole block at a
time.  Halves that very many words share are dealt out as pairs of blocks, so
no task ever holds such a group as a whole.

A word's form is its most frequent near word (the first in code-point order if
several are), if that is at least ``RATIO`` times as frequent as the word.
Following forms from word to word ends at the root.

Null and empty texts hold no words; rows that repeat count each time.  An empty
table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.common import rows_in
from tallyline.llm.words import LOWER, blocks, letter_bytes, numbered, runs
from tallyline.session import new_state_dir

LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5
BLOCK = 4096
BLOCK_BYTES = 2 << 20
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
_NO_LETTER = ~letter_bytes(np.arange(256, dtype=np.uint8)) & (np.arange(256) < 128)


def _word_counts(batches) -> Iterator[pa.RecordBatch]:
    for _, data in blocks((("", text) for (text,) in rows_in(batches) if text), _NO_LETTER, BLOCK_BYTES):
        data = LOWER[data]
        starts, ends = runs(letter_bytes(data))
        before = np.concatenate([np.zeros(1, np.int32), np.cumsum(data == 0xC3, dtype=np.int32)])
        enough = ends - starts - (before[ends] - before[starts]) >= LEAST_LETTERS
        numbers, distinct = numbered(data, starts[enough], ends[enough])
        n = np.bincount(numbers, minlength=len(distinct))
        for at in range(0, len(distinct), 1 << 16):
            yield pa.RecordBatch.from_arrays([distinct[at:at + (1 << 16)], pa.array(n[at:at + (1 << 16)])], schema=_COUNTS)


def count_words(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words of six letters or more that occur ``least`` times or more."""
    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_word_counts, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _groups(rows: Iterable[tuple], most: int = 1 << 15) -> Iterator[list[tuple]]:
    """Rows in portions of about ``most`` that never part a group or mix longer lengths (the first fields)."""
    held: list[tuple] = []
    for row in rows:
        if held and (row[0] != held[-1][0] or len(held) >= most and row[:4] != held[-1][:4]):
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def _letters(words: list[str], width: int) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def near_words(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Near words within each group of ``rows`` (longer length, half, two blocks, own block, word, count)."""
    longer = rows[0][0]
    _, halves, ones, twos, own, words, counts = zip(*rows)
    group = np.cumsum([0] + [a != b for a, b in zip(zip(halves, ones, twos), list(zip(halves, ones, twos))[1:])])
    stop = np.searchsorted(group, group, "right")
    forward, backward = _letters(words, longer + 1), _letters([w[::-1] for w in words], longer + 1)
    length = np.array(list(map(len, words)))
    at_start = np.array([h[0] == "<" for h in halves])
    own, apart = np.array(own), np.array(ones) != np.array(twos)
    n, words = pa.array(counts, pa.int64()), pa.array(words)
    active, shift = np.arange(len(rows)), 1
    while True:
        active = active[active + shift < stop[active]]
        if not len(active):
            return
        for at in range(0, len(active), BLOCK):
            a = active[at:at + BLOCK]
            b = a + shift
            # Two different blocks are compared across, one block with itself.
            fits = (np.maximum(length[a], length[b]) == longer) & ((own[a] != own[b]) == apart[a])
            a, b = a[fits], b[fits]
            start = (forward[a] != forward[b]).argmax(1)
            end = (backward[a] != backward[b]).argmax(1)
            # Words that share both halves meet twice and count where they share the beginning.
            near = (start + end >= longer - 1) & (at_start[a] | (start < longer // 2))
            if near.any():
                a, b = pa.array(np.concatenate([a[near], b[near]])), pa.array(np.concatenate([b[near], a[near]]))
                yield pa.RecordBatch.from_arrays([words.take(a), words.take(b), n.take(b)], schema=_NEAR)
        shift += 1


def find_near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two near words of ``words`` (``word``, ``n``), both ways round."""
    spark = words.sparkSession
    half = F.floor(F.col("longer") / 2).cast("int")
    halved = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1))).withColumn(
        "half", F.explode(F.array(F.concat(F.lit("<"), F.left("word", half)), F.concat(F.lit(">"), F.right("word", half))))
    )
    sizes = halved.groupBy("longer", "half").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    dealt = halved.join(sizes, ["longer", "half"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = ["longer", "half", "one", "two"]
    # Few bytes, but much to compare: as many tasks as a shuffle has, whatever their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = dealt.select("longer", "half", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "word", "n").repartition(
        tasks, *unit
    ).sortWithinPartitions(*unit)

    def compared(batches):
        for group in _groups(rows_in(batches)):
            yield from near_words(group)

    return spread.mapInArrow(compared, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for all words with a form; each round doubles the steps taken."""
    spark = forms.sparkSession
    path = new_state_dir(spark, "spelling_roots")
    steps = forms.select("word", F.col("form").alias("root"))
    turn = 0
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{path}/{turn}")
        steps = spark.read.parquet(f"{path}/{turn}")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps, turn = steps.drop("moved"), turn + 1


def group_spellings(docs: DataFrame, least: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row for each frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``."""
    spark = docs.sparkSession
    path = new_state_dir(spark, "spellings")
    count_words(docs, least).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))
    near = find_near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = F.col("best.near_n") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, F.col("best.near_n")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
