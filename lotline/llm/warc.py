"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Only record headers (page, payload digest and length) are shuffled. Among records
with equal payloads one becomes a ``response``; the others become ``revisit``
records that refer to it and carry no payload.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.shared import shared_path

#: Records per archive file at most.
FILE_RECORDS = 2000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"
_READ = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes bigint, payload binary"


def base32_sha1(content: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as archives write digests."""
    hexadecimal = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``, the page whose response holds a record's payload, or NULL for a response.

    Takes ``page_id``, ``payload_digest`` and ``payload_bytes``. Of records with equal
    payloads of at least ``least_bytes`` the one with the largest page id is the response.
    A record without a page id is one only where no equal payload has an id.
    """
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("original")) & (F.col("payload_bytes") >= least_bytes)
    joined = headers.join(originals, "payload_digest")
    return joined.select(*headers.columns, F.when(revisit, F.col("original")).alias("refers_to"))


def _record(date: str) -> Column:
    """One archive record without the two line ends that close it."""

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]+", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_ID}"), "page", F.lit(">"))),
        line("WARC-Date", date),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD_ID}"), "refers_to", F.lit(">"))), line("WARC-Profile", _PROFILE))).otherwise(""),
        line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.when(revisit, 0).otherwise(F.octet_length("payload"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Writes one record per row (``page_id``, ``url``, ``html``) to compressed archives below ``path``.

    A NULL page is an empty payload, a NULL address an empty one, and white space in an
    address becomes ``%20``. Rows that repeat a page id and its payload get a record each,
    all of one type; a NULL page id leaves the end of the record's id empty. Other columns
    are not read. An empty table gives archives without records.
    """
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")
    pages = pages.select("page_id", page, "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("payload_digest", base32_sha1(F.col("payload").cast("binary")))
    headers = pages.select("page_id", "page", "payload_digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    resolved = resolve_revisits(headers, least_bytes).groupBy("page", "payload_digest").agg(F.max("refers_to").alias("refers_to"))
    records = pages.join(resolved, ["page", "payload_digest"]).select(_record(date).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import gzip

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                while line := archive.readline():
                    if not line.strip():
                        continue
                    fields = {}
                    while line := archive.readline().rstrip(b"\r\n"):
                        name, _, value = line.decode().partition(": ")
                        fields[name.lower()] = value
                    payload = archive.read(int(fields["content-length"]))
                    rows.append(
                        {
                            "record_id": fields["warc-record-id"].strip("<>"),
                            "record_type": fields["warc-type"],
                            "target_uri": fields["warc-target-uri"],
                            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                            "payload_bytes": len(payload),
                            "payload": payload,
                        }
                    )
                    size += len(payload)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``; a revisit has no payload."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _READ)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all ``pages``, reads the archives back and lists the record of each page.

    A revisit's length is that of the response with its payload.
    """
    path = shared_path(spark, "archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    page = lambda name: F.regexp_replace(name, f"^{_RECORD_ID}", "").try_cast("bigint")
    records = read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
    originals = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("original_bytes"))
    return records.join(originals, "payload_digest").select(
        "page_id", F.col("original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
