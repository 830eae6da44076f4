"""Removing passages that already occur earlier in the corpus.

A byte goes if a string of 100 bytes that covers it also starts at an earlier
place: in a document with a smaller id, or earlier in the same document.

1. Every text is sampled at anchors: of all 32-byte strings inside each
   100-byte window, the one with the smallest hash.  Equal windows have equal
   anchors at equal places, so repeats are only sought around equal anchors.
2. An anchor's context is everything a window around it can reach.  Of equal
   contexts, all but the earliest are repeats as a whole.
3. Contexts that differ but share an anchor are sorted by what follows the
   anchor's start, like the rows of a Burrows-Wheeler transform.  Intervals of
   rows with a common prefix are then extended backwards by the byte before
   each row, all intervals at once, so that common prefixes grow by one byte a
   step.  Intervals that can't reach 100 bytes any more are dropped.  Rows of
   an interval with 100 common bytes are repeats of its earliest row.

Null texts count as empty.  Rows with equal id and text count as one place, so
neither removes the other; texts under 100 bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, free_memory, read_documents, rows_in, small_batches
from tallyline.llm.hashing import BYTE_HASHES, mix, word_hashes
from tallyline.session import new_state_dir

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR
BATCH_ANCHORS = 1 << 19
BUCKET_BYTES = 8 << 20
_LOW = np.uint64(0xFFFFFFFF)
_NO_ID = -(1 << 63)


def find_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text of at least ``LENGTH`` bytes."""
    hashes, width, factor = BYTE_HASHES[data], 1, 0x9E3779B97F4A7C15
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    ranked = (hashes * np.uint64(0xBF58476D1CE4E5B9) & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        ranked, width = np.minimum(ranked[:-width], ranked[width:]), 2 * width
    rest = REACH + 1 - width
    lowest = np.minimum(ranked[:len(ranked) - rest], ranked[rest:]) & _LOW
    places = lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])].astype(np.int64)
    return places, mix(hashes[places])


_PACKED = pa.schema([("bucket", pa.int32()), ("anchors", pa.binary()), ("repeats", pa.binary())])
#: One anchor: its hash, its context's hash, the document's id and text hash, and its place.
_ANCHOR = np.dtype([("hash", "<u8"), ("context", "<u8"), ("doc", "<i8"), ("text", "<i8"), ("at", "<u4")])
_SPAN = np.dtype([("doc", "<i8"), ("text", "<i8"), ("start", "<u4"), ("stop", "<u4")])


def _split_repeats(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest anchor of each context, and the others."""
    order = np.lexsort((found["at"], found["text"], found["doc"], found["context"]))
    found = found[order]
    new = np.concatenate([[True], found["context"][1:] != found["context"][:-1]])
    firsts = found[new][np.cumsum(new) - 1]
    same_place = np.logical_and.reduce([found[n] == firsts[n] for n in ("doc", "text", "at")])
    return found[new], found[~new & ~same_place]


def _anchor_batches(rows: Iterable[tuple], buckets: int) -> Iterator[tuple]:
    held, total = [], 0
    for doc, text_hash, text in rows:
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) < LENGTH:
            continue
        at, hashes = find_anchors(data)
        found = np.empty(len(at), _ANCHOR)
        left, right = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data))
        found["hash"], found["doc"], found["text"], found["at"] = hashes, doc, text_hash, at
        found["context"] = mix(word_hashes(data, left, right) + hashes + (at - left).astype(np.uint64))
        held.append(found)
        total += len(found)
        if total >= BATCH_ANCHORS:
            yield from _dealt(np.concatenate(held), buckets)
            held, total = [], 0
    if held:
        yield from _dealt(np.concatenate(held), buckets)


def _dealt(found: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Anchors by bucket of their hash; repeats within the batch are settled here and travel along."""
    first, again = _split_repeats(found)
    parts = []
    for rows in (first, again):
        bucket = (rows["hash"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        parts.append((rows[order], bucket[order]))
    (first, a), (again, b) = parts
    present = np.union1d(a, b)
    sides = [np.searchsorted(x, present, side) for x in (a, b) for side in ("left", "right")]
    for k, a, a_end, b, b_end in zip(present.tolist(), *sides):
        places = again[b:b_end][["doc", "text", "at"]]
        yield k, _columns(first[a:a_end], _ANCHOR), _columns(places, _ANCHOR, ("doc", "text", "at"))


def _columns(rows: np.ndarray, kind: np.dtype, names: tuple[str, ...] = _ANCHOR.names) -> bytes:
    """Rows as one column after the other, which compresses better than whole rows."""
    return b"".join(np.ascontiguousarray(rows[n]).astype(kind[n]).tobytes() for n in names)


def _rows(data: bytes, names: tuple[str, ...] = _ANCHOR.names) -> np.ndarray:
    kind = np.dtype([(n, _ANCHOR[n]) for n in names])
    n = len(data) // kind.itemsize
    out, at = np.empty(n, kind), 0
    for name in names:
        out[name] = np.frombuffer(data, kind[name], n, at)
        at += n * kind[name].itemsize
    return out


_SETTLED = pa.schema([("doc", pa.int64()), ("text_hash", pa.int64()), ("at", pa.int64()), ("anchor", pa.int64())])
SETTLED = "doc long, text_hash long, at long, anchor long"


def _settle(table: pa.Table) -> pa.Table:
    """For one bucket: anchors whose whole context repeats (``anchor`` null), and anchors with several contexts."""
    found = np.concatenate([_rows(x) for x in table.column("anchors").to_pylist()])
    first, again = _split_repeats(found)
    first = first[np.argsort(first["hash"], kind="stable")]
    new = np.concatenate([[True], first["hash"][1:] != first["hash"][:-1]]) if len(first) else np.zeros(0, bool)
    several = first[np.bincount(np.cumsum(new) - 1, minlength=1)[np.cumsum(new) - 1] > 1] if len(first) else first
    settled = [again, *(_rows(x, ("doc", "text", "at")) for x in table.column("repeats").to_pylist())]
    column = lambda name: np.concatenate([*(x[name] for x in settled), several[name]]).astype(np.int64)
    repeats = sum(map(len, settled))
    anchor = pa.array(np.concatenate([np.zeros(repeats, np.int64), several["hash"].view(np.int64)]), mask=np.arange(repeats + len(several)) < repeats)
    return pa.Table.from_arrays([pa.array(column("doc")), pa.array(column("text")), pa.array(column("at")), anchor], schema=_SETTLED)


def extend_backwards(context: np.ndarray, left: np.ndarray, right: np.ndarray, group: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows around each anchor repeat an earlier one.

    ``context`` has a row of ``REACH + LENGTH`` bytes for each anchor, which
    starts at column ``REACH``; ``left`` and ``right`` count the real bytes
    before and from the anchor's start.  Anchors are compared within their
    ``group``; ``place`` orders them in the corpus.  Returns for each row the
    fewest and most bytes before the anchor at which a repeated window starts
    (most is -1 if there is none).
    """
    n = len(context)
    fewest, most = np.full(n, LENGTH), np.full(n, -1)
    keys = np.empty((n, 8 + LENGTH), np.uint8)
    keys[:, :8] = group.astype(">u8").view(np.uint8).reshape(n, 8)
    keys[:, 8:] = context[:, REACH:]
    rows = np.argsort(keys.view(f"S{8 + LENGTH}").ravel(), kind="stable")
    keys = keys[rows]
    differ = keys[1:] != keys[:-1]
    common = np.concatenate([[-1], np.where(differ.any(1), differ.argmax(1), 8 + LENGTH) - 8])
    for back in range(REACH + 1):
        # ``common[i]`` counts the bytes that rows i - 1 and i share from ``back`` bytes before the anchor.
        joined = common >= ANCHOR + back
        alive = joined | np.append(joined[1:], False)
        rows, common, joined = rows[alive], common[alive], joined[alive]
        if not len(rows):
            break
        _mark(rows, common, back, left, right, place, fewest, most)
        if back == REACH:
            break
        interval = np.cumsum(~joined)
        before = context[rows, REACH - 1 - back].astype(np.int64)
        order = np.argsort(interval * 256 + before, kind="stable")
        order = order[left[rows[order]] > back]
        if not len(order):
            break
        same = (interval[order][1:] == interval[order][:-1]) & (before[order][1:] == before[order][:-1])
        bounds = np.stack([order[:-1][same] + 1, order[1:][same] + 1], 1).ravel()
        grown = np.full(len(order), -1)
        if len(bounds):
            grown[1:][same] = np.minimum.reduceat(np.append(common, -1), bounds)[::2] + 1
        rows, common = rows[order], grown
    return fewest, most


def _mark(rows, common, back, left, right, place, fewest, most) -> None:
    """Note the rows whose window, ``back`` bytes before the anchor, has an earlier equal."""
    interval = np.cumsum(common < LENGTH)
    whole = (left[rows] >= back) & (right[rows] >= LENGTH - back)
    rows, interval = rows[whole], interval[whole]
    if len(rows) < 2:
        return
    new = np.concatenate([[True], interval[1:] != interval[:-1]])
    earliest = np.minimum.reduceat(place[rows], np.flatnonzero(new))[np.cumsum(new) - 1]
    later = rows[place[rows] > earliest]
    fewest[later] = np.minimum(fewest[later], back)
    most[later] = back


_SPANS = pa.schema([("doc", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
SPANS = "doc long, text_hash long, start long, stop long"


def _compare(table: pa.Table) -> pa.Table:
    """Repeated spans among the contexts of one bucket."""
    doc, text, at, group = (table.column(c).to_numpy() for c in ("doc", "text_hash", "at", "anchor"))
    pieces = table.column("context").to_pylist()
    left = np.minimum(at, REACH)
    right = np.array([len(p) for p in pieces]) - left
    packed = b"".join(bytes(REACH - a) + p + bytes(LENGTH - b) for p, a, b in zip(pieces, left.tolist(), right.tolist()))
    order = np.lexsort((at, text, doc))
    step = np.concatenate([[False], (doc[order][1:] != doc[order][:-1]) | (text[order][1:] != text[order][:-1]) | (at[order][1:] != at[order][:-1])])
    place = np.empty(len(at), np.int64)
    place[order] = np.cumsum(step)
    fewest, most = extend_backwards(np.frombuffer(packed, np.uint8).reshape(-1, REACH + LENGTH), left, right, group.view(np.uint64), place)
    hit = most >= 0
    return pa.Table.from_arrays([pa.array(x) for x in (doc[hit], text[hit], (at - most)[hit], (at - fewest + LENGTH)[hit])], schema=_SPANS)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (``doc``, ``text_hash``, ``start``, ``stop``) covered by repeats; they may overlap."""
    spark = texts.sparkSession
    root = new_state_dir(spark, "passages")
    # A bucket is held in memory as a whole, so their number grows with the texts.
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(32, size // BUCKET_BYTES)
    anchors = texts.mapInArrow(lambda b: batches_of(_anchor_batches(rows_in(b), buckets), _PACKED, size=16), "bucket int, anchors binary, repeats binary")
    with small_batches(spark):
        anchors.groupBy("bucket").applyInArrow(_settle, SETTLED).write.parquet(f"{root}/settled")
    settled = spark.read.parquet(f"{root}/settled")
    raw = F.col("text").cast("binary")
    start = F.greatest(F.col("at") - REACH, F.lit(0))
    whole = settled.where("anchor is null").select(
        "doc", "text_hash", start.alias("start"), (F.col("at") + LENGTH).alias("stop")
    )
    context = F.substring(raw, (start + 1).cast("int"), (F.col("at") + LENGTH - start).cast("int"))
    # Repeated rows have equal contexts at equal places; one of them is enough.
    contexts = texts.dropDuplicates(["doc", "text_hash"]).join(settled.where("anchor is not null"), ["doc", "text_hash"]).select(
        "doc", "text_hash", "at", "anchor", context.alias("context"), F.pmod("anchor", F.lit(buckets)).alias("bucket")
    )
    return whole.unionByName(contexts.groupBy("bucket").applyInArrow(_compare, SPANS))


def cut_spans(raw: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside all spans, how many went and in how many runs."""
    kept, done, removed, runs = [], 0, 0, 0
    reached = -1
    for start, stop in sorted(spans):
        stop = min(stop, len(raw))
        if start > reached:
            kept.append(raw[done:start])
            runs += 1
            removed += stop - start
            reached = stop
        elif stop > reached:
            removed += stop - reached
            reached = stop
        done = reached
    kept.append(raw[done:])
    return b"".join(kept), removed, runs


_CUT_COLUMNS = ("kept", "n_bytes", "n_removed", "n_spans")


def _without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Each document's other columns as ``row`` and what is left of its text: bytes and counts, or only the ``text``."""
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(others, "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64(text).alias("text_hash"))
    spans = repeated_spans(keyed.select("doc", "text_hash", F.coalesce("text", F.lit("")).alias("text")))
    # A document's spans are at most as many as its anchors, so this list is bounded by its text.
    by_doc = spans.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = keyed.join(by_doc, ["doc", "text_hash"], "left").select("row", "text", "spans")
    schema = joined.select("row", *(["text"] if as_text else [F.lit(b"").alias("kept"), *[F.lit(0).cast("long").alias(c) for c in _CUT_COLUMNS[1:]]])).schema

    def cut(batches):
        for batch in batches:
            row, texts, found = batch.columns
            cuts = []
            for t, spans in zip(texts, found):
                raw = (t.as_py() or "").encode()
                kept, removed, runs = cut_spans(raw, [(s["start"], s["stop"]) for s in spans.as_py() or []])
                cuts.append((kept, len(raw), removed, runs))
            if as_text:
                columns = [pa.array([kept.decode("utf-8", "ignore") if t.is_valid else None for t, (kept, *_) in zip(texts, cuts)], pa.string())]
            else:
                columns = [pa.array([c[k] for c in cuts], kind) for k, kind in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([row, *columns], names=schema.names)
        free_memory()

    return joined.mapInArrow(cut, schema)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining bytes as ``kept`` (binary), and ``n_bytes``, ``n_removed``, ``n_spans``.

    A cut may fall inside a character, so the remaining bytes need not be
    valid text.
    """
    return _without_repeats(docs).select("row.doc_id", *_CUT_COLUMNS)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from the texts; characters that a cut splits go, too.  Null texts stay null."""
    cut = _without_repeats(docs, as_text=True)
    return cut.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document's bytes once repeated passages are gone."""
    cut = remove_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
