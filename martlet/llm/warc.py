"""Web archives (WARC) in which a payload that many pages share is stored once.

Headers of all pages, without their payloads, are shuffled by payload digest. Of the pages whose payloads are equal
and long enough, that with the smallest key keeps its payload as a ``response`` record; each other one becomes a
``revisit`` record with fresh headers that name the response it repeats. Reading an archive joins revisits to their
responses again, so every page gets its full payload's size and digest back.

Archives are gzip files that any WARC reader can read; Spark writes and reads them through its own text source, on
any store it can reach. A record's length is in its header, so payloads may hold any bytes, record headers included.

A null payload is empty. A null key or address has no header field and is null when read back; a null key comes last
when a response is chosen. Rows that agree in key, address and payload are copies: all are written, and from the
second on they are revisits of the first. White space and control characters in addresses become %20.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martlet.llm.common import staged

LEAST_SHARED = 100  # bytes; a shorter payload takes no more room than the headers that would replace it
VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {
    b"WARC-Type": "record_type", b"WARC-Record-ID": "record_id", b"WARC-Target-URI": "url", b"WARC-Payload-Digest": "digest",
    b"WARC-Refers-To": "refers_to_record", b"Page-ID": "page_id",
}
RECORDS = "record_type string, record_id string, url string, digest string, refers_to_record string, page_id long, payload binary"


def _uuid(text: Column) -> Column:
    """A record id of the form that archives use, fixed by ``text``."""
    return F.regexp_replace(F.md5(text), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines of a record; a null value has none."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields))


def with_originals(headers: DataFrame, least_shared: int) -> DataFrame:
    """(record, refers_to_record, refers_to_url) of each record whose payload another one keeps.

    ``headers`` has record, page_id, url, digest and size.
    """
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record", "url")).alias("first")
    originals = headers.where(F.col("size") >= least_shared).groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1")
    found = headers.join(originals.select("digest", "first"), "digest").where(F.col("record") != F.col("first.record"))
    return found.select("record", F.col("first.record").alias("refers_to_record"), F.col("first.url").alias("refers_to_url")).distinct()


def write_archives(
    pages: DataFrame, path: str, captured: datetime | None = None, least_shared: int = LEAST_SHARED,
    key: str = "page_id", url: str = "url", payload: str = "html",
) -> None:
    """Write one record per page into archives in the new folder ``path``, captured now unless said otherwise."""
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    address = F.regexp_replace(F.col(url), r"[\x00-\x20\x7F]", "%20")
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("page_id"), address.alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": F.sha2(F.col("body").cast("binary"), 256), "size": F.octet_length("body")})
    rows = rows.withColumn("record", F.md5(F.concat_ws("\n", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), F.coalesce("url", F.lit("-")), "digest")))
    revisits = with_originals(rows.drop("body"), least_shared)
    rows = rows.join(revisits, "record", "left")

    copy = F.row_number().over(Window.partitionBy("record").orderBy("record"))
    rows = rows.withColumn("copy", copy).withColumn("again", (F.col("copy") > 1) & (F.col("size") >= least_shared))
    revisit = F.col("refers_to_record").isNotNull() | F.col("again")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    head = _fields(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(F.col("copy") == 1, _uuid(F.col("record"))).otherwise(_uuid(F.concat("record", F.col("copy").cast("string"))))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        ("WARC-Refers-To", F.when(revisit, _uuid(F.coalesce("refers_to_record", "record")))),
        ("WARC-Refers-To-Target-URI", F.when(F.col("refers_to_record").isNotNull(), F.col("refers_to_url")).when(F.col("again"), F.col("url"))),
        ("Page-ID", F.col("page_id")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    record = F.concat(F.lit(f"{VERSION.decode()}\r\n"), head, F.lit("\r\n"), "block")
    # Two line ends close each record: exactly what the text writer puts after each row.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parsed(lines: Iterator[bytes]) -> Iterator[dict]:
    """The records of archives given as their lines, without the line feed that ends each."""
    for line in lines:
        if line.rstrip(b"\r") not in (VERSION, b"WARC/1.0"):
            continue  # the empty lines between records
        record, length = dict.fromkeys(FIELDS.values()), 0
        for line in lines:
            name, colon, value = line.rstrip(b"\r").partition(b":")
            if not colon:
                break
            if name in FIELDS:
                record[FIELDS[name]] = value.strip().decode()
            elif name == b"Content-Length":
                length = int(value)
        block, missing = [], length
        while missing > 0:
            line = next(lines, None)
            if line is None:
                raise ValueError("an archive ends within a record")
            line += b"\n"
            block.append(line)
            missing -= len(line)
        whole = b"".join(block)[:length]
        record["payload"] = whole.partition(b"\r\n\r\n")[2]
        record["digest"] = (record["digest"] or "").removeprefix("sha256:") or None
        record["page_id"] = int(record["page_id"]) if record["page_id"] else None
        yield record


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, revisits without payload."""
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for record in parsed(line for batch in batches for line in batch[0].to_pylist()):
            held.append(record)
            size += len(record["payload"])
            if size > 1 << 22 or len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    # A gzip file is read whole and in order by one task, so records never lie across tasks.
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(read, RECORDS)


def resolved(records: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to (the response's page_id) and url.

    Sizes and digests are those of the payloads found, a revisit's those of the response it refers to.
    """
    found = (F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    sized = staged(records.select("page_id", "url", "record_type", "record_id", "refers_to_record", *found), "archive-headers")
    kept = sized.where("record_type = 'response'")
    of = kept.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = sized.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(of, "refers_to_record", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return kept.withColumn("refers_to", F.lit(None).cast("long")).select(columns).union(again.select(columns))
