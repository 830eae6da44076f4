"""Groups of near-duplicate documents.

Texts are compared as bags of five-word runs.  DartMinHash sketches each bag:
random darts fall on the area that the runs cover, a run's area being as large
as its number of occurrences, and each of the sketch's coordinates keeps its
earliest dart.  Two texts agree on a coordinate with a chance equal to their
weighted Jaccard similarity.

Coordinates are joined in bands.  Texts that share a band are candidates: all
are compared with one of them first, then those that are still unconnected
with each other.  Sketches only rule out pairs that are clearly less alike
than 0.8; the others are linked if the exact similarity of their bags is 0.8
or more.  Linked texts form a class, also through others.  Exact copies count
as one text throughout, so their number never matters.

With 40 bands of 6 coordinates a pair of similarity 0.8 goes unnoticed about
five times in a million.  The similarity is read off 240 coordinates, with a
standard error of 0.026; pairs are ruled out from five errors below 0.8, which
loses about one in a million at 0.8.

Null texts count as empty, and empty texts are copies of each other.  Texts
of fewer than five words have one run, the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, read_documents, rows_in, small_batches
from tallyline.llm.hashing import mix, window_hashes, word_bounds, word_hashes
from tallyline.operators.graph import connected_components
from tallyline.session import new_state_dir

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 6
BLOCK = 2048
BLOCK_RUNS = 2 << 20
SIMILARITY = 0.8
STANDARD_ERROR = (SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS)) ** 0.5
_STEP = np.uint64(0xD1342543DE82EF95)
_LOW = np.uint64(0xFFFFFFFF)


def run_cells(runs: np.ndarray) -> np.ndarray:
    """A distinct hash for each occurrence of each run, so that bags compare like sets."""
    ordered = np.sort(runs)
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.arange(len(ordered))
    occurrence = place - place[new][np.cumsum(new) - 1]
    return mix(ordered + occurrence.astype(np.uint64) * _STEP)


def alike(a: bytes, b: bytes) -> bool:
    """Whether the weighted Jaccard similarity of two texts, given as packed cells, is ``SIMILARITY`` or more."""
    x, y = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = np.count_nonzero(both[1:] == both[:-1])
    return common >= SIMILARITY * (len(both) - common)


def dart_sketch(runs: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each coordinate for a bag of hashed runs (repeats count).

    The n-th occurrence of a run covers a cell of its own.  Darts reach each
    cell at random times that depend on the cell alone, so equal cells of two
    texts receive the same darts.  Only darts up to a time limit are thrown;
    it grows until every coordinate has one.
    """
    cells = run_cells(runs)
    limit = size * (np.log(size) + 3) / len(cells)
    while True:
        first = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        for dart, time in _darts(cells, limit):
            # Positive floats sort like their bits: time in the high half, the dart's name in the low half.
            key = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mix(dart) & _LOW)
            np.minimum.at(first, (dart & np.uint64(0xFFFFFF)).astype(np.int64) % size, key)
        if first.max() < np.iinfo(np.uint64).max:
            return first
        limit *= 2


def _darts(cells: np.ndarray, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Darts that reach the cells up to ``limit``, and their times."""
    at_once = max(1, min(int(limit), 4096))
    since, thrown = np.zeros(len(cells)), 0
    while len(cells):
        turns = np.arange(thrown + 1, thrown + at_once + 1).astype(np.uint64) * _STEP
        darts = mix(cells[:, None] + turns)
        wait = -np.log(((darts >> np.uint64(24)).astype(float) + 0.5) * 2.0**-40)
        times = since[:, None] + np.cumsum(wait, 1)
        inside = times <= limit
        yield darts[inside], times[inside]
        more = inside[:, -1]
        cells, since, thrown = cells[more], times[more, -1], thrown + at_once


def text_runs(raw: bytes) -> np.ndarray:
    """Hashes of all runs of five words of a text."""
    data = np.frombuffer(raw, np.uint8)
    words = word_hashes(data, *word_bounds(data))
    return window_hashes(words, min(SHINGLE_WORDS, len(words))) if len(words) else words


_SKETCH = pa.schema([("doc_id", pa.int64()), ("text_key", pa.binary()), ("n_runs", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
_CELLS = pa.schema([("text_key", pa.binary()), ("cells", pa.binary())])


def _text_key() -> Column:
    """What stands for a text: equal for exact copies only, and for null and empty texts."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _sketched(rows: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, text_key, text in rows:
        runs = text_runs((text or "").encode())
        bands, packed = [], b""
        if len(runs):
            sketch = dart_sketch(runs)
            keys = window_hashes(sketch, ROWS)[::ROWS] + np.arange(BANDS).astype(np.uint64)
            bands, packed = mix(keys).view(np.int64).tolist(), mix(sketch).astype("<u2").tobytes()
        yield doc_id, text_key, len(runs), bands, packed


def _celled(rows: Iterable[tuple]) -> Iterator[tuple]:
    for text_key, text in rows:
        yield text_key, np.sort(run_cells(text_runs(text.encode()))).astype("<u8").tobytes()


_AGREEING = pa.schema([("src", pa.binary()), ("dst", pa.binary())])


LEAST_EQUAL = (SIMILARITY - 5 * STANDARD_ERROR) * BANDS * ROWS


def _agreeing(rows: Iterable[tuple]) -> Iterator[tuple]:
    for a, b, sketch_a, sketch_b in rows:
        if np.count_nonzero(np.frombuffer(sketch_a, "<u2") == np.frombuffer(sketch_b, "<u2")) >= LEAST_EQUAL:
            yield a, b


def _linked(rows: Iterable[tuple]) -> Iterator[tuple]:
    for a, b, cells_a, cells_b in rows:
        if alike(cells_a, cells_b):
            yield a, b


def _joining(table: pa.Table) -> pa.Table:
    """Pairs of parts that texts of one block link, none that others already connect."""
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<u2").reshape(table.num_rows, -1)
    cells = table.column("cells")
    own = table.column("part").to_pylist()
    part = np.unique(np.array([p.hex() for p in own]), return_inverse=True)[1]
    found = []
    for k in range(len(own) - 1):
        others = np.flatnonzero(part[k + 1:] != part[k]) + k + 1
        near = others[np.count_nonzero(sketches[others] == sketches[k], axis=1) >= LEAST_EQUAL]
        for other in near:
            if part[other] != part[k] and alike(cells[k].as_py(), cells[other].as_py()):
                found.append((own[k], own[other]))
                part[part == part[other]] = part[k]
    return pa.Table.from_arrays([pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], schema=_AGREEING)


def _links_across(members: DataFrame, texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Pairs of parts that are linked by texts (``band``, ``text_key``, ``n_runs``, ``part``) of one band.

    The texts of a band are compared in pairs of blocks, so that a task holds
    at most about ``2 * BLOCK`` of them, with ``2 * BLOCK_RUNS`` runs; only
    links leave it, not pairs.
    """
    size = members.groupBy("band").agg(F.min("part").alias("a"), F.max("part").alias("b"), F.greatest(F.count("*") / BLOCK, F.sum("n_runs") / BLOCK_RUNS).alias("n")).where("a != b")
    blocks = F.ceil("n").cast("int")
    own = F.pmod(F.xxhash64("text_key"), blocks).cast("int").alias("own")
    dealt = members.join(size.select("band", "n"), "band").select("band", "text_key", "part", own, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return dealt.join(texts.select("text_key", "sketch"), "text_key").join(cells, "text_key").select(
        "band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "part", "sketch", "cells"
    ).groupBy("band", "one", "two").applyInArrow(_joining, "src binary, dst binary")


def _links(pairs: DataFrame, texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Those of the candidate pairs that are alike; sketches sort out most of the others first."""

    def chosen(pairs, table, column, choose):
        end = lambda name: table.select(F.col("text_key").alias(name), F.col(column).alias(f"{name}_{column}"))
        both = pairs.join(end("src"), "src").join(end("dst"), "dst").select("src", "dst", f"src_{column}", f"dst_{column}")
        return both.mapInArrow(lambda b: batches_of(choose(rows_in(b)), _AGREEING), "src binary, dst binary")

    return chosen(chosen(pairs.distinct(), texts, "sketch", _agreeing), cells, "cells", _linked)


def _placed(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``text_key`` and ``part``, which names its class."""
    spark = docs.sparkSession
    root = new_state_dir(spark, "near_duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        # Candidate pairs carry the runs of two whole texts.
        with small_batches(spark):
            df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    sketches = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), "text").mapInArrow(
        lambda b: batches_of(_sketched(rows_in(b)), _SKETCH), "doc_id long, text_key binary, n_runs long, bands array<long>, sketch binary"
    ), "sketches")
    texts = sketches.select("text_key", "n_runs", "bands", "sketch").dropDuplicates(["text_key"])
    banded = texts.select("text_key", "n_runs", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    crowded = kept(banded.join(shared, "band").select("band", "leader", "text_key", "n_runs"), "crowded")
    compared = docs.select(_text_key().alias("text_key"), "text").join(crowded.select("text_key").distinct(), "text_key", "left_semi")
    cells = kept(compared.dropDuplicates(["text_key"]).mapInArrow(
        lambda b: batches_of(_celled(rows_in(b)), _CELLS, weight=lambda r: len(r[1])), "text_key binary, cells binary"
    ), "cells")

    to_leader = crowded.where("text_key != leader").select(F.col("text_key").alias("src"), F.col("leader").alias("dst"))
    links = kept(_links(to_leader, texts, cells), "links")
    parts = connected_components(spark, links)
    # Texts that share a band but aren't connected yet are compared with each other, too.
    member = crowded.where("text_key != leader").join(parts, F.col("text_key") == F.col("node"), "left").select(
        "band", "text_key", "n_runs", F.coalesce("component", "text_key").alias("part")
    )
    joined = kept(_links_across(member, texts, cells), "joined_parts")
    placed = sketches.select("doc_id", "text_key").join(parts, F.col("text_key") == F.col("node"), "left").select(
        "doc_id", "text_key", F.coalesce("component", "text_key").alias("part")
    )
    if joined.isEmpty():
        return placed
    # Only the parts are connected anew, not the texts in them.
    whole = connected_components(spark, joined).select(F.col("node").alias("part"), "component")
    return placed.join(whole, "part", "left").select("doc_id", "text_key", F.coalesce("component", "part").alias("part"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, its ``class_id`` (the smallest id in its class) and ``is_first``.

    ``is_first`` marks the documents with that id.
    """
    placed = _placed(docs)
    named = placed.groupBy("part").agg(F.min("doc_id").alias("class_id"))
    return placed.join(named, "part").select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("is_first"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class, the one with the smallest id (null ids come last).

    Documents are told apart by id and text, so those of different classes
    stay even if they share an id or have none.
    """
    ranked = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = _placed(docs).groupBy("part").agg(F.min(ranked).alias("first")).select(F.struct("first.doc_id", "first.text_key").alias("_document"))
    # Structs with a null id are equal to each other, unlike null ids.
    named = docs.withColumn("_document", F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key")))
    return named.join(first, "_document", "left_semi").dropDuplicates(["_document"]).select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicate_classes(read_documents(spark, tables_dir))
