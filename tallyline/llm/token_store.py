"""Token ids in compressed blocks that can be read from any position.

Documents are encoded in ascending ``doc_id`` order and written as a Parquet
table of blocks.  Each block is compressed with its own Re-Pair grammar:
frequent pairs of neighbouring ids are replaced by new symbols, again and
again, until a round saves less than a hundredth.  A block keeps the rules, the remaining
symbols and each rule's expansion length, so any range of ids can be decoded
without expanding the block from its start.

Null texts count as empty; an empty document holds the end id alone.  Rows
with the same ``doc_id`` are all stored, in the order of their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, default_tokenizer, read_documents, rows_in
from tallyline.llm.hashing import repeat_number
from tallyline.llm.tokens import encoded_documents
from tallyline.session import new_state_dir

BLOCK_IDS = 1 << 20
MIN_PAIRS = 24
ROUNDS = 10
RULES_PER_ROUND = 4096
LEAST_SAVING = 0.01


@dataclass
class Grammar:
    """``symbols`` below ``first`` are ids; symbol ``first + i`` stands for the pair ``rules[i]``.

    ``lengths[i]`` is the number of ids that rule ``i`` expands to.
    """

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, min_pairs: int = MIN_PAIRS, rounds: int = ROUNDS,
             per_round: int = RULES_PER_ROUND) -> Grammar:
    """Replace frequent pairs by new symbols, the most frequent first.

    Each round counts all neighbouring pairs, gives the most frequent ones
    (at least ``min_pairs`` occurrences) a symbol each and replaces them from
    left to right.
    """
    seq = ids.astype(np.int64)
    first = symbol = int(seq.max()) + 1 if len(seq) else 0
    rules = []
    lengths = np.ones(first, np.int64)
    for _ in range(rounds):
        if len(seq) < 2:
            break
        pairs = (seq[:-1] << 32) | seq[1:]
        found, count = repeat_number(pairs)
        frequent = np.flatnonzero(count >= min_pairs)
        if len(frequent) > per_round:
            frequent = np.sort(frequent[np.argsort(-count[frequent], kind="stable")[:per_round]])
        if not len(frequent):
            break
        chosen = found[frequent]
        left, right = chosen >> 32, chosen & 0xFFFFFFFF
        # Symbols that open or close a chosen pair number the rows and columns of a table of rules; row and column 0 are empty.
        opens, closes = np.zeros(symbol, np.int64), np.zeros(symbol, np.int64)
        opens[left], closes[right] = 1, 1
        opens, closes = opens * np.cumsum(opens), closes * np.cumsum(closes)
        width = int(closes.max()) + 1
        opens *= width
        rule_at = np.zeros(int(opens.max()) + width, np.int32)
        rule_at[opens[left] + closes[right]] = np.arange(1, len(chosen) + 1)
        rule = rule_at[opens[seq[:-1]] + closes[seq[1:]]]
        at = np.flatnonzero(rule)
        rule = rule[at] - 1
        # Of hits that overlap their neighbour, every second one counts, from the left.
        new_run = np.concatenate([[True], np.diff(at) != 1])
        run_start = at[new_run][np.cumsum(new_run) - 1]
        keep = (at - run_start) % 2 == 0
        at, rule = at[keep], rule[keep]
        seq[at] = rule + symbol
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq = seq[stays]
        rules.append(np.stack([left, right], 1))
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
        symbol += len(chosen)
        if len(at) < LEAST_SAVING * len(stays):
            break
    table = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    return Grammar(first, table.astype("<u4"), lengths[first:].astype("<u4"), seq.astype("<u4"))


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a compressed block (all by default)."""
    sizes = np.ones(grammar.first + len(grammar.rules), np.int64)
    sizes[grammar.first:] = grammar.lengths
    ends = np.cumsum(sizes[grammar.symbols])
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, "<u4")
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop - 1, "right") + 1
    before = int(ends[a - 1]) if a else 0
    seq = grammar.symbols[a:b].astype(np.int64)
    while True:
        ruled = seq >= grammar.first
        if not ruled.any():
            break
        # A symbol at place p moves right by the number of pairs opened before it.
        place = np.arange(len(seq)) + np.cumsum(ruled) - ruled
        out = np.empty(len(seq) + int(ruled.sum()), np.int64)
        out[place] = seq
        pairs = grammar.rules[seq[ruled] - grammar.first]
        out[place[ruled]], out[place[ruled] + 1] = pairs[:, 0], pairs[:, 1]
        seq = out
    return seq[start - before:stop - before].astype("<u4")


_BLOCK = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("first_symbol", pa.int64()), ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary()),
])
_DOCUMENT = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _narrow(values: np.ndarray) -> bytes:
    """Two bytes for each value where they suffice, with the width in the first byte."""
    width = 2 if not len(values) or int(values.max()) < 1 << 16 else 4
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def _block(part: int, start: int, docs: list, ids: list[np.ndarray]) -> tuple:
    g = compress(np.concatenate(ids))
    return part, start, docs, [len(i) for i in ids], g.first, _narrow(g.rules.ravel()), _narrow(g.lengths), _narrow(g.symbols)


def _blocks(encoded: Iterable[tuple], part: int, block_ids: int) -> Iterator[tuple]:
    start = held = 0
    docs, ids = [], []
    for doc_id, its_ids in encoded:
        docs.append(doc_id)
        ids.append(its_ids)
        held += len(its_ids)
        if held >= block_ids:
            yield _block(part, start, docs, ids)
            start, held, docs, ids = start + held, 0, [], []
    if docs:
        yield _block(part, start, docs, ids)


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, block_ids: int = BLOCK_IDS) -> None:
    """Encode documents in ascending ``doc_id`` order and write compressed blocks to ``path``.

    ``part`` numbers the sorted ranges of documents and ``start`` counts the
    ids before a block within its range.  A block closes at the first
    document end after ``block_ids`` ids, which bounds a task's memory.
    """

    def encode_part(batches):
        part = TaskContext.get().partitionId()
        return batches_of(_blocks(encoded_documents(batches, tokenizer), part, block_ids), _BLOCK, size=4)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode_part, _spark(_BLOCK)).write.parquet(path)


def _spark(schema: pa.Schema):
    from pyspark.sql.pandas.types import from_arrow_schema

    return from_arrow_schema(schema)


def read_grammar(block) -> Grammar:
    """The grammar of one row of a block table."""
    return Grammar(block["first_symbol"], _widen(block["rules"]).reshape(-1, 2), _widen(block["rule_lengths"]), _widen(block["symbols"]))


def _documents(rows: Iterable[tuple]) -> Iterator[tuple]:
    for row in rows:
        block = dict(zip(_BLOCK.names, row))
        data, at = expand(read_grammar(block)).tobytes(), 0
        for doc_id, n in zip(block["doc_ids"], block["doc_lengths"]):
            yield doc_id, block["part"], block["start"] + at, n, zlib.crc32(memoryview(data)[4 * at:4 * (at + n)])
            at += n


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode every block of ``path``: each document's place among all ids, length and checksum."""
    blocks = spark.read.parquet(path)
    decoded = blocks.mapInArrow(lambda b: batches_of(_documents(rows_in(b)), _DOCUMENT), _spark(_DOCUMENT))
    # One row for each sorted range that was written, so this side stays small.
    sizes = blocks.select("part", F.expr("aggregate(doc_lengths, 0L, (a, n) -> a + n)").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return decoded.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token blocks, read them back and describe each document."""
    path = new_state_dir(spark, "token_blocks")
    write_token_blocks(read_documents(spark, tables_dir), path, default_tokenizer())
    return read_token_documents(spark, path)
