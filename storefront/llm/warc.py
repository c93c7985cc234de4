"""Write web captures as WARC archives and assemble them again after reading.

A capture is a transaction of three records: a request, a response (or a revisit,
when the same payload is stored elsewhere) and metadata. Request and metadata name
the response they belong to in WARC-Concurrent-To; joining on it gives one nested
row per capture. Archives are gzip files written and read by Spark's own text
source, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.session import materialize, new_stage_folder

MARK = "WARC/"
VERSION = f"{MARK}1.1\r\n"
END = "\r\n\r\n"
RECORD_SCHEMA = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, headers map<string,string>, payload binary"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base32, the usual form of a WARC digest; 5 hex digits make 4 characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """A whole record but for its end mark; fields that are null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END))
    return F.concat(F.lit(VERSION), *lines, length, block)


def _one_line(text: Column) -> Column:
    return F.regexp_replace(text, r"[\r\n]+", " ")


def write_captures(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write each row of page_id, url, html as one transaction of three records.

    Of captures with equal payloads of at least `min_revisit_bytes`, the one with
    the largest page_id keeps the payload and the others are revisits of it. A null
    html is an empty payload, a null url leaves its field out, repeated rows are
    captures of their own, and other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", _one_line(F.col("url")).alias("url"), html.alias("html"), base32_sha1(html).alias("digest"))
    shared = materialize(
        captures.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "shared-payloads",
    )
    marked = captures.join(shared, "digest", "left").withColumn(
        "kept_id", F.when(F.col("kept_id") != F.col("page_id"), F.col("kept_id"))
    )
    name = lambda kind, key="page_id": F.concat(F.lit("<urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(f":{kind}>"))
    revisit = F.col("kept_id").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(END), F.when(revisit, "").otherwise(F.col("html")),
    )
    date = F.lit("2000-01-01T00:00:00Z")
    response = _record(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", name("response")),
            ("WARC-Date", date),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", F.when(revisit, name("response", "kept_id"))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        http,
    )
    side = lambda kind, content_type, block: _record(
        [
            ("WARC-Type", F.lit(kind)),
            ("WARC-Record-ID", name(kind)),
            ("WARC-Date", date),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Concurrent-To", name("response")),
            ("Content-Type", F.lit(content_type)),
        ],
        block,
    )
    request = side("request", "application/http; msgtype=request", F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1"), F.lit(END)))
    metadata = side("metadata", "application/warc-fields", F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    records = marked.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", END).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace") for name, _, value in pairs if name}


def _parsed(raw: bytearray) -> dict | None:
    """One record, or None while its block is not complete."""
    head, _, rest = bytes(raw).partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields.get("content-length", "0"))
    if len(rest) < length:
        return None
    block, headers = rest[:length], fields
    if "application/http" in fields.get("content-type", ""):
        http, _, block = block.partition(b"\r\n\r\n")
        headers = fields | {f"http-{name}": value for name, value in _fields(http).items()}
    return {
        "record_id": fields.get("warc-record-id"),
        "type": fields.get("warc-type"),
        "concurrent_to": fields.get("warc-concurrent-to"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"),
        "headers": list(headers.items()),
        "payload": block,
    }


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from an archive, of any version, cut where version lines begin.

    A payload may hold such a beginning itself; its pieces are put together again
    until the length that the record declares is reached.
    """
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "payload_digest")]
        + [("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    )
    raw, ready, size = None, [], 0
    for batch in batches:
        for piece in batch.column(0):
            data = piece.as_py()
            if raw is None:
                if not data.strip():
                    continue
                raw = bytearray(data)
            else:
                raw += MARK.encode() + data
            record = _parsed(raw)
            if record is None:
                continue
            raw = None
            ready.append(record)
            size += len(record["payload"])
            if size > 8 << 20 or len(ready) >= 5000:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready, size = [], 0
    if ready:
        yield pa.RecordBatch.from_pylist(ready, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives under a path, one archive per task at a time.

    HTTP header fields stand in `headers` beside the record's own, under http- names.
    """
    pieces = spark.read.option("lineSep", MARK).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(_parse_pieces, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: record_id, response, request, metadata.

    Each is a struct of the record's columns; request and metadata are null where no
    record names the response. Of several, one is taken.
    """
    fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    captures = records.where(F.col("type").isin("response", "revisit")).select("record_id", fields.alias("response"))
    for kind in ("request", "metadata"):
        side = (
            records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
            .select(F.col("concurrent_to").alias("record_id"), fields.alias(kind))
            .dropDuplicates(["record_id"])
        )
        captures = captures.join(side, "record_id", "left")
    return captures


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and list what each capture holds."""
    spark = pages.sparkSession
    path = new_stage_folder(spark, "archives")
    write_captures(pages, path)
    records = read_records(spark, path)
    measured = records.select(
        "record_id", "type", "concurrent_to", "refers_to", "payload_digest", F.octet_length("payload").alias("stored_bytes"),
        F.element_at("headers", "http-content-length").cast("long").alias("declared_bytes"),
        F.when(F.col("type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"page-id: (-?\d+)", 1)).alias("page_id"),
    )
    captures = assemble_captures(materialize(measured, "records"))
    response = F.col("response")
    revisit = response["type"] == "revisit"
    return captures.select(
        F.expr("try_cast(metadata.page_id as long)").alias("page_id"),
        F.when(revisit, response["declared_bytes"]).otherwise(response["stored_bytes"]).cast("long").alias("payload_bytes"),
        F.regexp_replace(response["payload_digest"], "^sha1:", "").alias("payload_digest"),
        response["type"].alias("record_type"),
        F.expr("try_cast(regexp_extract(response.refers_to, 'urn:page:(-?[0-9]+):', 1) as long)").alias("refers_to"),
    )
