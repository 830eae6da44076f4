"""An archive of web pages that stores equal contents once.

Every page becomes one WARC record.  The archive is a folder of two tables:

* ``records`` has the exact header of each record, the WARC fields and the HTTP
  header, with the digest of its content;
* ``contents`` has each distinct content once, under its SHA-256 digest.

Of the records with the same content of at least ``LEAST_SHARED`` bytes, the one
with the largest page id is the response and the others revisit it.  Shorter
contents are not worth a reference, so all their records are responses.

Reading joins both tables, checks every content against its digest and fails
if one doesn't match.  A content that very many records share is copied to
several tasks, each of which serves a bounded number of them.

A null page is an empty one.  Rows that repeat get a record each; if they hold
the largest id, all of them are responses.  Null ids count as the smallest.
An empty table gives an empty archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import batches_of, rows_in
from tallyline.session import new_state_dir

LEAST_SHARED = 1000
HOT_SHARE = 10_000
SERVED = 1000
LINE = "\r\n"


def _header() -> Column:
    """The WARC and HTTP header of a record, each closed by an empty line."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2)
    )
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisits = F.col("record_type") == "revisit"
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        # Line breaks and blanks would end the field.
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "WARC-Refers-To": F.when(revisits, name("refers_to")),
        "WARC-Profile": F.when(revisits, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("size"))).cast("string"),
    }
    lines = [F.concat(F.lit(f"{field}: "), value, F.lit(LINE)) for field, value in fields.items()]
    # Fields without a value are left out.
    return F.concat(F.lit(f"WARC/1.1{LINE}"), F.concat_ws("", *lines), F.lit(LINE), http)


def _with_groups(index: DataFrame) -> DataFrame:
    """Add ``n_records`` and ``newest``, the largest page id, of each record's digest."""
    groups = index.groupBy("digest").agg(F.count("*").alias("n_records"), F.max("page_id").alias("newest"))
    # Fewer than HOT_SHARE digests can hold more than that share of the records each.
    hot = F.broadcast(groups.where(F.col("n_records") * HOT_SHARE > index.count()))
    return index.join(hot, "digest").unionByName(index.join(hot, "digest", "left_anti").join(groups, "digest"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01 00:00:00") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new folder."""
    spark = pages.sparkSession
    content = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), content.alias("content"))
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    path = new_state_dir(spark, "web_archive_index")
    given.select("page_id", "url", digest, F.sha1("content").alias("sha1"), F.octet_length("content").cast("long").alias("size")).write.parquet(path)
    shared = (F.col("size") >= LEAST_SHARED) & ~F.col("page_id").eqNullSafe(F.col("newest"))
    _with_groups(spark.read.parquet(path)).withColumns({
        "record_type": F.when(shared, "revisit").otherwise("response"),
        "refers_to": F.when(shared, F.col("newest")),
        "captured_at": F.lit(captured_at).cast("timestamp_ntz"),
    }).select("page_id", "digest", "n_records", _header().alias("header")).write.parquet(f"{folder}/records")
    # Copies are dropped within each task before the contents are shuffled.
    given.select(digest, "content").groupBy("digest").agg(F.first("content").alias("content"), F.count("*").alias("n_records")).write.parquet(f"{folder}/contents")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``header`` and ``content`` (both binary) of every record."""
    tasks = F.ceil(F.col("n_records") / SERVED).cast("int")
    records = spark.read.parquet(f"{folder}/records").withColumn("part", F.pmod(F.monotonically_increasing_id(), tasks).cast("int"))
    damaged = F.raise_error(F.concat(F.lit("content does not match its digest "), F.hex("digest")))
    checked = F.when(F.sha2("content", 256) == F.lower(F.hex("digest")), F.col("content")).otherwise(damaged)
    contents = spark.read.parquet(f"{folder}/contents").select("digest", checked.alias("content"), F.explode(F.sequence(F.lit(0), tasks - 1)).alias("part"))
    return records.join(contents, ["digest", "part"]).select("page_id", F.col("header").cast("binary").alias("header"), "content")


def export_warc(spark: SparkSession, folder: str, out: str) -> None:
    """Write an archive as standard WARC files, where revisits carry no content."""
    body = F.when(F.col("header").cast("string").startswith(f"WARC/1.1{LINE}WARC-Type: revisit"), F.lit(b"")).otherwise(F.col("content"))
    # Two line ends close a record.
    read_archive(spark, folder).select(F.concat("header", body).cast("string").alias("value")).write.option("lineSep", LINE * 2).text(out)


def header_fields(header: bytes) -> dict[str, str]:
    """The WARC fields of a record's header."""
    lines = header.split(b"\r\n\r\n", 1)[0].decode().split(LINE)[1:]
    return dict(line.split(": ", 1) for line in lines)


_DESCRIBED = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])


def _described(rows: Iterable[tuple]) -> Iterator[tuple]:
    for page_id, header, content in rows:
        fields = header_fields(header)
        digest = hashlib.sha1(content).hexdigest()
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"the header of page {page_id} names another content")
        refers_to = fields.get("WARC-Refers-To")
        yield page_id, len(content), digest, fields["WARC-Type"], int(refers_to[len("<urn:page:"):-1]) if refers_to else None


def describe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What each record of an archive says: its content's size and SHA-1 digest, its type and the page it refers to."""
    return read_archive(spark, folder).mapInArrow(
        lambda b: batches_of(_described(rows_in(b)), _DESCRIBED),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read the archive back and describe its records."""
    folder = new_state_dir(spark, "web_archive")
    write_archive(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), folder)
    return describe_archive(spark, folder)
