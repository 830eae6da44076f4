"""Dealing documents into shards of equal size, with like documents together.

The corpus is split as a k-d tree: the documents of a node are cut in two at
the weighted median of the metadata dimension along which they spread widest,
until each leaf holds the target number of bytes.  The dimensions are the
source, the language (both by their place in hash order) and the length.
Medians come from sums over ranges of values, refined until the range at the
cut is small, so no node is ever sorted or gathered.  Equal values are told
apart by the text's checksum, then by the id: copies stay side by side, and a
group larger than a shard is still cut evenly.

All steps are Spark SQL functions over one slim row for each document.  Null
texts have no bytes; null sources and languages count as empty.  Rows that
repeat are placed each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import read_documents
from tallyline.session import new_state_dir

SHARDS = 24
ROW_BYTES = 8
#: A key has 63 bits: 16 for the dimension, 32 for the text's checksum and 15 for the id.
KEY_BITS = 63
DIGIT_BITS = 16
TOLERANCE = 0.0005
SLOT_GROUPS = 64


def _key(place: Column, crc: Column, doc_id: Column) -> Column:
    return place.bitwiseAND(0xFFFF) * F.lit(1 << 47) + crc * F.lit(1 << 15) + F.xxhash64(doc_id).bitwiseAND(0x7FFF)


def shard_keys(docs: DataFrame) -> DataFrame:
    """One slim row for each document: size in bytes, checksum and a sort key for each dimension."""
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *[F.shiftright(F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))), 16).alias(c) for c in ("source", "lang")],
    )
    length = F.floor(F.log2("size") * 1024)
    keys = [_key(place, F.col("text_crc32"), F.col("doc_id")) for place in (F.col("source"), F.col("lang"), length)]
    return slim.select("doc_id", "size", "text_crc32", F.array(*keys).alias("keys"))


def _longs(values: list[int]) -> str:
    return f"array({', '.join(f'{v}L' for v in values)})"


class _Tree:
    """Cuts so far.  A node is named by its first shard; ``leaves`` tells how many shards it will hold."""

    def __init__(self, slim: DataFrame, shards: int):
        self.slim, self.shards = slim, shards
        self.leaves = {0: shards}
        self.place = "0"

    def grow(self) -> bool:
        """Cut every node that still holds several shards; False if there is none."""
        open_nodes = {node: n for node, n in self.leaves.items() if n > 1}
        if not open_nodes:
            return False
        placed = self.slim.withColumn("node", F.expr(self.place))
        widest, wanted = self._widest(placed, open_nodes)
        cuts = self._cuts(placed, widest, wanted)
        step = {node: n // 2 for node, n in open_nodes.items()}
        dims, limits, steps = ([d.get(k, 0) for k in range(self.shards)] for d in (widest, cuts, step))
        self.place = (
            f"transform(array({self.place}), n -> n + "
            f"if(keys[cast({_longs(dims)}[n] as int)] >= {_longs(limits)}[n], cast({_longs(steps)}[n] as int), 0))[0]"
        )
        for node, n in open_nodes.items():
            self.leaves[node], self.leaves[node + n // 2] = n // 2, n - n // 2
        return True

    def _widest(self, placed: DataFrame, nodes: dict[int, int]) -> tuple[dict[int, int], dict[int, float]]:
        """The dimension with the widest spread in each node, and the bytes that belong left of its cut."""
        spread = [F.max(F.col("keys")[d]) - F.min(F.col("keys")[d]) for d in range(3)]
        widest, wanted = {}, {}
        for node, total, *spreads in placed.groupBy("node").agg(F.sum("size"), *spread).collect():
            if node in nodes:
                widest[node] = max(range(3), key=lambda d: (spreads[d] >> 47, -d))
                wanted[node] = total * (nodes[node] // 2) / nodes[node]
        return widest, wanted

    def _cuts(self, placed: DataFrame, widest: dict[int, int], wanted: dict[int, float]) -> dict[int, int]:
        """The weighted median of each node: keys below it hold about the wanted bytes."""
        cuts: dict[int, int] = {}
        below = dict(wanted)
        prefix = {node: 0 for node in widest}
        shift = KEY_BITS
        array_of = lambda d: _longs([int(d.get(k, -1)) for k in range(self.shards)])
        while prefix:
            known, shift = shift, max(0, shift - DIGIT_BITS)
            keyed = placed.withColumn("key", F.expr(f"if({array_of(prefix)}[node] < 0, null, keys[cast({_longs([widest.get(k, 0) for k in range(self.shards)])}[node] as int)])"))
            inside = keyed.where(F.expr(f"shiftright(key, {known}) = {array_of(prefix)}[node]" if known < KEY_BITS else "key is not null"))
            sums = inside.groupBy("node", F.shiftright("key", shift).alias("range")).agg(F.sum("size").alias("size"))
            reached = F.sum("size").over(Window.partitionBy("node").orderBy("range"))
            need = F.expr(f"{_longs([math.ceil(below.get(k, 0)) for k in range(self.shards)])}[node]")
            at_cut = sums.withColumn("reached", reached).where((F.col("reached") >= need) & (F.col("reached") - F.col("size") < need))
            found = {r["node"]: r for r in at_cut.collect()}
            for node in list(prefix):
                r = found.get(node)
                if r is None:  # nothing lies here: the cut is where the range begins
                    cuts[node] = prefix.pop(node) << known
                elif shift == 0 or r["size"] <= TOLERANCE * wanted[node]:
                    over, under = r["reached"] - below[node], below[node] - (r["reached"] - r["size"])
                    cuts[node] = (r["range"] + (over <= under)) << shift
                    del prefix[node]
                else:
                    below[node] -= r["reached"] - r["size"]
                    prefix[node] = r["range"]
        return {node: min(cut, (1 << 63) - 1) for node, cut in cuts.items()}


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Place every document: ``shard`` from 0 and ``slot``, gapless from 0 within the shard.

    Name the number of ``shards`` or the ``target_bytes`` of one.
    """
    spark = docs.sparkSession
    path = new_state_dir(spark, "shard_keys")
    shard_keys(docs).write.parquet(path)
    slim = spark.read.parquet(path)
    if shards is None:
        total = slim.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    tree = _Tree(slim, shards)
    while tree.grow():
        pass
    placed = slim.select("doc_id", "size", "text_crc32", F.expr(tree.place).cast("int").alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_GROUPS)).alias("part"))
    # SLOT_GROUPS rows for each shard: the slots that earlier parts of the shard take.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    turn = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("turn", turn).join(F.broadcast(before), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("turn") - 1).alias("slot")
    )


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the ``documents`` table into 24 shards of nearly equal bytes."""
    placed = shard_documents(read_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
