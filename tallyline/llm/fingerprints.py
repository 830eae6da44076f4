"""Short text fingerprints whose likeness estimates how much two texts share.

One-permutation MinHash: every run of five words is hashed once, the hash
names a bin, and each bin keeps its smallest hash.  An empty bin borrows from
the filled bin that comes first in a random order of its own, so like texts
borrow alike.  The fingerprint packs the low eight bits of each bin as hex
digits; the likeness of two fingerprints corrects for bits that agree by
chance.

All steps are Spark SQL functions.  Null texts count as empty.  Texts of
fewer than five words have one run, the whole text.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import read_documents

BINS = 128
BITS = 8
SHINGLE_WORDS = 5
TRIES = 8
_FIRST_KEY = -(1 << 63)


def _bound(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def fingerprint(text: str, bins: int = BINS, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, ``2 * bins`` hex digits long."""
    following = "".join(f", get(h, i + {k})" for k in range(1, words))
    runs = _bound(
        "transform(w, x -> xxhash64(x))", "h",
        f"slice(transform(if(size(h) = 0, array(0L), h), (x, i) -> xxhash64(x{following})), 1, greatest(size(h) - {words - 1}, 1))",
    )
    # A run's bin is in the top bits of its key, so sorting puts each bin's smallest hash first.
    key = f"shiftleft(pmod(r, {bins}), 48) | shiftrightunsigned(r, 16)"
    smallest = _bound(
        f"sort_array(transform({runs}, r -> {key}))", "s",
        "filter(s, (x, i) -> i = 0 or shiftright(x, 48) != shiftright(s[greatest(i - 1, 0)], 48))",
    )
    # An empty bin tries others in random order; where few are filled, the lowest draw among those is found directly.
    tries = "".join(f", try_element_at(m, pmod(xxhash64(b, {t}), {bins}L))" for t in range(TRIES))
    lowest = "array_min(transform(f, x -> struct(xxhash64(b, shiftright(x, 48)) as turn, x as x))).x"
    by_bin = _bound(
        "map_from_arrays(transform(f, x -> shiftright(x, 48)), f)", "m",
        f"transform(sequence(0L, {bins - 1}L), b -> coalesce(try_element_at(m, b){tries}, {lowest}))",
    )
    digits = "array(" + ", ".join(f"'{v:0{BITS // 4}x}'" for v in range(1 << BITS)) + ")"
    packed = _bound(smallest, "f", f"array_join(transform(if(size(f) = {bins}, f, {by_bin}), x -> {digits}[cast(x & {(1 << BITS) - 1} as int)]), '')")
    hashed_words = f"filter(split(coalesce({text}, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w != '')"
    return F.expr(_bound(hashed_words, "w", packed))


def likeness(a: str, b: str, bins: int = BINS) -> Column:
    """Estimated share of common runs of words, from 0 to 1, of two fingerprint columns."""
    digits, chance = BITS // 4, 2.0**-BITS
    piece = f"substring({{}}, {digits} * i + 1, {digits})"
    equal = f"size(filter(sequence(0, {bins - 1}), i -> {piece.format(a)} = {piece.format(b)}))"
    return F.expr(f"greatest(({equal} / {bins}D - {chance}D) / {1 - chance}D, 0D)")


def _bucket(key: str, starts: list[int]) -> str:
    """SQL for the number of ``starts`` that are at most ``key``, in steps of about their square root."""
    if not starts:
        return "0"
    width = max(1, round(len(starts) ** 0.5))
    groups = [starts[i:i + width] for i in range(0, len(starts), width)]
    array = lambda values: f"array({', '.join(f'{v}L' for v in values)})"
    heads = f"size(filter({array([g[0] for g in groups])}, s -> s <= {key}))"
    inner = f"size(filter(array({', '.join(map(array, groups))})[g - 1], s -> s <= {key}))"
    return _bound(heads, "g", f"if(g = 0, 0, {width} * (g - 1) + {inner})")


def with_next(docs: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the value in the next row by ``doc_id``; the first row follows the last.

    Rows are dealt to ranges of ids.  Each range also gets the first rows of
    the following one, so no range has to see another and none is large.
    Rows with equal ids follow each other in the order of ``columns``.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_KEY)))
    cuts = [k / buckets for k in range(1, buckets)]
    ends = keyed.agg(F.min("_key").alias("first"), F.percentile_approx("_key", cuts or [0.5], 10000).alias("starts")).first()
    starts = sorted({s for s in (ends["starts"] or [])[:len(cuts)] if s > ends["first"]})
    low = ends["first"] if ends["first"] is not None else _FIRST_KEY
    # Of a range's first rows, copies go to the range before; the very first rows go to the last range.
    bucket = F.expr(_bucket("_key", starts))
    heads = F.array(*[F.lit(s) for s in [*starts, low]])
    before = F.when(F.col("_key") == low, F.lit(len(starts))).otherwise(F.col("_bucket") - 1)
    placed = keyed.withColumn("_bucket", bucket).withColumn(
        "_place",
        F.explode(
            F.when(F.array_contains(heads, F.col("_key")), F.array(F.struct(F.col("_bucket").alias("b"), F.lit(False).alias("copy")), F.struct(before.alias("b"), F.lit(True).alias("copy"))))
            .otherwise(F.array(F.struct(F.col("_bucket").alias("b"), F.lit(False).alias("copy"))))
        ),
    ).withColumns({"_bucket": F.col("_place.b"), "_copy": F.col("_place.copy")}).drop("_place")
    order = Window.partitionBy("_bucket").orderBy("_copy", "_key", *columns)
    following = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(~F.col("_copy")).drop("_key", "_bucket", "_copy")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``fingerprint`` of each text."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy whose last quarter comes from the next document.

    ``near_edited`` and ``near_next`` tell how like the text's fingerprint is
    to the edited copy's and to the next document's.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(fingerprint_documents(texts), ["text", "fingerprint"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    found = pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "fingerprint",
        "next_fingerprint", edited.alias("edited"),
    ).withColumn("edited_fingerprint", fingerprint("edited"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table beside those of edited copies."""
    return fingerprint_edits(read_documents(spark, tables_dir))
