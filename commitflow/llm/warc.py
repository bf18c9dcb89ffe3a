"""WARC archives: writing pages as records, and reading them back with segments put together."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitflow.session import checkpoint_frame

END = "\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, segment int, origin_id string, total long, block binary"


def record_uri(key) -> F.Column:
    """Record ids are URIs that hold the key of the page."""
    return F.concat(F.lit("urn:page:"), key.cast("string"))


def repeated_uri(key, digest, number) -> F.Column:
    """The id of a record whose page key is null or has several rows: the key comes after the payload's digest and a number."""
    return F.concat(F.lit("urn:page:"), F.substring(digest, 1, 32), F.lit(":"), number.cast("string"), F.lit(":"), F.coalesce(key.cast("string"), F.lit("")))


def page_key(uri) -> F.Column:
    """The key of the page that a record id holds, or null."""
    return F.nullif(F.regexp_extract(uri, r"(-?\d*)$", 1), F.lit("")).cast("long")


def chunked(payload: bytes, size: int = 1 << 14) -> bytes:
    """HTTP chunked framing of a payload."""
    parts = [payload[k : k + size] for k in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP message, freed from chunked framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < line + 2 + size:
            raise ValueError("the last chunk is cut off")
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def write_archives(
    pages: DataFrame, folder: str, segment_bytes: int = 1 << 16, least_revisit: int = 100, records_per_file: int = 4000, compression: str = "gzip"
) -> None:
    """Write ``(page_id, url, html)`` as WARC records to a new ``folder``; null html is an empty page.

    Among pages of equal payload of ``least_revisit`` bytes or more, the one of smallest id
    is a response and the others are revisits of it.  Messages over ``segment_bytes`` are cut
    into a response and continuation records.  Line breaks in a URL are percent-encoded, and
    a page without URL has no target field.  Every row has a record of its own, also if its
    ``page_id`` is null or occurs in several rows.
    """
    digest, one = F.sha2("payload", 256), F.lit(1)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    slim = checkpoint_frame(rows.select("page_id", digest.alias("digest"), F.octet_length("payload").alias("size")))
    several = slim.groupBy("page_id").count().where("count > 1 or page_id is null").select(F.col("page_id").alias("again"), F.lit(True).alias("repeated"))
    plain = record_uri(F.col("page_id"))
    if several.isEmpty():
        rows, slim = rows.withColumn("uri", plain).withColumn("slot", plain), slim.withColumn("slot", plain)
    else:
        several = checkpoint_frame(several, small=True)
        same = F.col("page_id").eqNullSafe(F.col("again"))
        slot = F.when(F.col("repeated"), repeated_uri(F.col("page_id"), F.col("digest"), one)).otherwise(plain)
        slim = slim.join(several, same, "left").withColumn("slot", slot)
        # Only rows of repeated keys are numbered, so only they are shuffled for it.
        number = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
        again = rows.join(several, same, "left_semi").withColumn("digest", digest).withColumn("number", number)
        again = again.withColumn("uri", repeated_uri(F.col("page_id"), F.col("digest"), F.col("number")))
        again = again.withColumn("slot", repeated_uri(F.col("page_id"), F.col("digest"), one)).drop("digest", "number")
        rows = rows.join(several, same, "left_anti").withColumn("uri", plain).withColumn("slot", plain).unionByName(again)
    order = F.struct(F.col("page_id").isNull(), "page_id", "slot")
    first = slim.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.min(order)["slot"].alias("first"), F.count("*").alias("n"))
    copies = slim.join(first.where("n > 1"), "digest").select("slot", "first").distinct()
    refers_to = F.when(F.col("first") != F.col("uri"), F.col("first"))
    marked = rows.join(copies, "slot", "left").select("uri", "url", digest, refers_to, "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 128) for b in batches for k in range(0, b.num_rows, 128)):
            records: list[bytes] = []
            for uri, url, digest, first, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                url = url and url.replace("\r", "%0D").replace("\n", "%0A")
                named = {"WARC-Record-ID": f"<{uri}>", "WARC-Target-URI": url, "WARC-Date": "1970-01-01T00:00:00Z"}
                if first:
                    more = {"WARC-Refers-To": f"<{first}>", "WARC-Payload-Digest": f"sha256:{digest}"}
                    records.append(_record({"WARC-Type": "revisit"} | named | more, HTTP))
                else:
                    message = HTTP + chunked(payload)
                    parts = [message[k : k + segment_bytes] for k in range(0, len(message), segment_bytes)]
                    kind = {"WARC-Type": "response"} | named | {"Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
                    records.append(_record(kind | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0]))
                    for n, part in enumerate(parts[1:], 2):
                        own = {"WARC-Type": "continuation"} | named | {"WARC-Record-ID": f"<{uri}:{n}>"}
                        own |= {"WARC-Segment-Origin-ID": f"<{uri}>", "WARC-Segment-Number": n}
                        records.append(_record(own | ({"WARC-Segment-Total-Length": len(message)} if n == len(parts) else {}), part))
            yield pa.record_batch([pa.array(records, pa.binary())], ["value"])

    # The writer puts the line separator after each value, as WARC asks after each record.
    writer = marked.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write
    writer.option("lineSep", END).option("compression", compression).option("maxRecordsPerFile", records_per_file).text(folder)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a plain or gzipped archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder`` -> ``(record_id, record_type, target_uri, refers_to, payload)``.

    Continuation records, in whatever file they lie, are grouped by the record they continue,
    put in order of their segment numbers and checked against the total length; a missing
    segment ends the run with an error.  Only segmented records are shuffled.  The payload
    is free of chunked framing; a revisit has none.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    kinds = ("response", "revisit", "continuation")

    def bare(uri: str | None) -> str | None:
        return uri and uri.strip("<>")

    def fields_of(content: bytes) -> Iterator[dict[str, object]]:
        for f, block in parse_records(content):
            if f.get("warc-type") not in kinds:
                continue
            number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
            payload = None if f["warc-type"] == "revisit" else http_payload(block) if number is None else block
            yield {
                "record_id": bare(f["warc-record-id"]), "record_type": f["warc-type"], "target_uri": f.get("warc-target-uri"),
                "refers_to": bare(f.get("warc-refers-to")), "segment": number and int(number),
                "origin_id": bare(f.get("warc-segment-origin-id")), "total": total and int(total), "block": payload,
            }

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for rows in batched(fields_of(content.as_py()), 128):
                    yield pa.RecordBatch.from_pylist(list(rows), schema)

    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
        ("segment", pa.int32()), ("origin_id", pa.string()), ("total", pa.int64()), ("block", pa.binary()),
    ])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record_id, uri, total, parts in zip(*batch.columns, strict=True):
                parts = parts.as_py()
                message = b"".join(p["block"] for p in parts)
                if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or len(message) != total.as_py():
                    raise ValueError(f"segments of {record_id} are missing")
                row = [pa.array([x], t) for x, t in ((record_id.as_py(), pa.string()), (uri.as_py(), pa.string()), (http_payload(message), pa.binary()))]
                yield pa.record_batch(row, ["record_id", "target_uri", "payload"])

    records = files.mapInArrow(parse, RECORD)
    whole = records.where("segment is null").select("record_id", "record_type", "target_uri", "refers_to", F.col("block").alias("payload"))
    parts = records.where("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        F.max(F.when(F.col("segment") == 1, F.col("target_uri"))).alias("target_uri"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    joined = parts.mapInArrow(reassemble, "record_id string, target_uri string, payload binary")
    return whole.unionByName(joined.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("string")}))
