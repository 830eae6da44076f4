"""Packing documents into training windows beside their lexical neighbours.

Documents are encoded once and dealt out by topic, so that like documents meet
in one shard wherever they stood in the corpus.  Each task then holds an
inverted BM25 index over a shard (two million ids).  A document seeds a window; the
index returns the unused documents most like it, which fill the window in
order of score.  The one that reaches past the end is cut there, and its rest
seeds the next window, so windows are full.  What is left at the end of a
task goes into windows whose lengths are powers of two, without padding.

Term weights use document frequencies and the mean length over all documents.
Null and empty texts hold the end id alone; rows that repeat are packed each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, default_tokenizer, read_documents, rows_in, small_batches
from tallyline.llm.hashing import repeat_number
from tallyline.llm.tokens import encoded_documents
from tallyline.llm.topics import B, K1, Topics, fit_topics
from tallyline.session import new_state_dir

WINDOW = 4096
SHARD_IDS = 2 << 20
COMMON = 16

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECES = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])
_TOKENS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("topic", pa.int32())])
_COUNTS = pa.schema([("id", pa.int64()), ("n_docs", pa.int64())])


class Shard:
    """An inverted index over some documents: for each id, the documents that hold it and its weight there.

    Ids that more than one document in ``COMMON`` holds have a full row of
    weights instead of a list, since adding up rows is faster.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.docs = docs
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), lengths)
        keys, count = repeat_number((np.concatenate(docs).astype(np.int64) << 32) | owner)
        term, holder = keys >> 32, keys & 0xFFFFFFFF
        length_factor = K1 * (1 - B + B * lengths / mean_length)
        weight = idf[term] * count * (K1 + 1) / (count + length_factor[holder])
        common = np.bincount(term, minlength=len(idf)) * COMMON > len(docs)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), len(docs)), np.float32)
        listed = ~common[term]
        self.rows[self.row[term[~listed]], holder[~listed]] = weight[~listed]
        self.holder, self.weight = holder[listed], weight[listed]
        self.first = np.searchsorted(term[listed], np.arange(len(idf) + 1))

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with ``doc``, the best score first."""
        terms = repeat_number(self.docs[doc])[0]
        asked = np.zeros(len(self.rows), np.float32)
        asked[self.row[terms[self.row[terms] >= 0]]] = 1
        first, n = self.first[terms], self.first[terms + 1] - self.first[terms]
        # The places of all listed documents of all terms, one term after the other.
        at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        score = (np.bincount(self.holder[at], self.weight[at], len(self.docs)) + asked @ self.rows) * unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def reading_order(docs: list[np.ndarray], idf: np.ndarray, mean_length: float, carried: int, window: int) -> Iterator[int]:
    """Order the documents of a shard so that each window holds neighbours of its seed.

    ``carried`` ids already lie in the open window.
    """
    shard = Shard(docs, idf, mean_length)
    unused = np.ones(len(docs), bool)
    filled = carried
    for first in range(len(docs)):
        queue = np.array([first]) if unused[first] else []
        while len(queue):
            for doc in map(int, queue):
                unused[doc] = False
                yield doc
                filled += len(docs[doc])
                if filled >= window:
                    filled %= window
                    break
            queue = shard.neighbours(doc, unused)


def _shards(rows: Iterable[tuple], shard_ids: int) -> Iterator[list[tuple]]:
    held, total = [], 0
    for row in rows:
        held.append((row[0], unpacked(row[1], row[2])))
        total += row[1]
        if total >= shard_ids:
            yield held
            held, total = [], 0
    if held:
        yield held


def pack_shards(shards: Iterable[list[tuple]], idf: np.ndarray, mean_length: float, window: int, first_sequence: int) -> Iterator[tuple]:
    """Pieces of all documents: each id lies in exactly one piece, windows are full but for the last ones."""
    sequence, filled = first_sequence, 0
    open_pieces: list[tuple] = []
    for shard in shards:
        docs = [ids for _, ids in shard]
        for k in reading_order(docs, idf, mean_length, filled, window):
            doc_id, ids = shard[k]
            start = 0
            while start < len(ids):
                n = min(window - filled, len(ids) - start)
                open_pieces.append((doc_id, start, ids[start:start + n], len(ids)))
                start, filled = start + n, filled + n
                if filled == window:
                    yield from _placed(open_pieces, sequence)
                    open_pieces, sequence, filled = [], sequence + 1, 0
    while filled:
        size = 1 << (filled.bit_length() - 1)
        taken, room = [], size
        while room:
            doc_id, start, ids, total = open_pieces.pop(0)
            taken.append((doc_id, start, ids[:room], total))
            if len(ids) > room:
                open_pieces.insert(0, (doc_id, start + room, ids[room:], total))
            room -= len(taken[-1][2])
        yield from _placed(taken, sequence)
        sequence, filled = sequence + 1, filled - size


def _placed(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, total in pieces:
        yield doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()
        offset += len(ids)


def packed(ids: np.ndarray) -> bytes:
    """Ids in two bytes each if all fit, else in four."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def unpacked(n: int, ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, f"<u{len(ids) // n}")


def encode_documents(docs: DataFrame, tokenizer: str, topics: Topics) -> DataFrame:
    """Each document's ids, closed by the end id, and its topic."""

    def rows(batches):
        for doc_id, ids in encoded_documents(batches, tokenizer):
            yield doc_id, len(ids), packed(ids), topics.nearest(ids)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: batches_of(rows(b), _TOKENS, weight=lambda r: len(r[2])), "doc_id long, n_tokens long, ids binary, topic int"
    )


def id_weights(tokens: DataFrame) -> tuple[np.ndarray, float]:
    """Inverse document frequency of each id and the mean document length, over all documents.

    The result has one number for each id of the vocabulary, whatever the number of documents.
    """

    def counts(batches):
        held = np.zeros(1 << 16, np.int64)
        for n, ids in rows_in(batches):
            distinct = np.unique(unpacked(n, ids))
            if distinct[-1] >= len(held):
                held = np.concatenate([held, np.zeros(int(distinct[-1]) + 1, np.int64)])
            held[distinct] += 1
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], schema=_COUNTS)

    n, mean = tokens.agg(F.count("*"), F.avg("n_tokens")).first()
    found = tokens.select("n_tokens", "ids").mapInArrow(counts, "id long, n_docs long").groupBy("id").agg(F.sum("n_docs").alias("n_docs")).toPandas()
    docs_with = np.zeros(int(found["id"].max()) + 1 if n else 1)
    docs_with[found["id"]] = found["n_docs"]
    return np.log1p((n - docs_with + 0.5) / (docs_with + 0.5)), mean or 1.0


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Pack all documents into windows of ``window`` ids, neighbours together.

    Returns one row for each piece of a document: where it starts in the
    document, its window (``sequence_id``), its place there and its ids.
    """
    spark = docs.sparkSession
    path = new_state_dir(spark, "packing_tokens")
    with small_batches(spark):
        encode_documents(docs, tokenizer, fit_topics(docs, tokenizer)).write.parquet(path)
    tokens = spark.read.parquet(path)
    idf, mean_length = id_weights(tokens)

    def pack(batches):
        first = TaskContext.get().partitionId() << 40
        pieces = pack_shards(_shards(rows_in(batches), shard_ids), idf, mean_length, window, first)
        return batches_of(pieces, _PIECES, weight=lambda r: len(r[6]))

    # The row's number splits topics that hold much of the corpus, and fixes the order if a task runs again.
    place = ["topic", "row"]
    dealt = tokens.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*place).sortWithinPartitions(*place)
    return dealt.select("doc_id", "n_tokens", "ids").mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the ``documents`` table and describe each piece, with a checksum instead of its ids."""
    pieces = pack_documents(read_documents(spark, tables_dir), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
