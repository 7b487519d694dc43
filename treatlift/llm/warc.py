"""Web archives (WARC): writing pages as records and reading them back.

A payload that several pages share is stored once; the others are revisit
records that refer to it. Long payloads are split over continuation records,
which may lie in different files: each names its origin record and its number,
and the last one the total length. Payloads travel as HTTP responses with
chunked transfer framing, as crawlers store them.

Archives are WARC files compressed with gzip; plain ones are read too. A record
ends with two line breaks, so Spark's text writer can write one record per row.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_path, scratch_table, slices, utf8

#: Bytes of one record's block at most, of one HTTP chunk, and of a payload
#: from which on it is worth a reference.
SEGMENT, CHUNK, LEAST_SHARED = 1 << 16, 1 << 14, 100
#: Records in one file at most, which keeps files under 64 MB uncompressed.
FILE_RECORDS = 1000

#: What every gzip file begins with.
GZIP = b"\x1f\x8b"

_BREAK = b"\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")
_PARSED = "origin string, segment int, total long, page_id string, url string, kind string, refers_to string, digest string, block binary"


def _chunked(payload: bytes) -> bytes:
    parts = (payload[at : at + CHUNK] for at in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    """The payload of chunked framing; a broken frame is an error."""
    parts, at = [], 0
    while True:
        end = body.index(_BREAK, at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if not size:
            return b"".join(parts)
        if body[at : at + 2] != _BREAK:
            raise ValueError("a chunk is shorter than its header says")
        parts.append(body[end + 2 : at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the two line breaks that end it."""
    lines = [f"{name}: {value}".encode() for name, value in fields.items() if value is not None]
    return _BREAK.join([b"WARC/1.1", *lines, b"Content-Length: %d" % len(block), b"", block])


def _write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices([batch], "payload", 8 << 20):
            out = []
            for row in part.to_pylist():
                name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, row['record'])}>"
                url = re.sub(r"\s", "", row["url"] or "")
                own = {"WARC-Target-URI": url or None, "WARC-Date": "1970-01-01T00:00:00Z", "X-Page-ID": row["page_id"]}
                own["WARC-Payload-Digest"] = "sha256:" + row["digest"]
                if row["refers_to"] is not None:
                    fields = {"WARC-Type": "revisit", "WARC-Record-ID": name, "X-Refers-To-Page-ID": row["refers_to"]}
                    out.append(_record(fields | own, b""))
                    continue
                block = _HTTP + _chunked(row["payload"])
                pieces = [block[at : at + SEGMENT] for at in range(0, len(block), SEGMENT)]
                for k, piece in enumerate(pieces, 1):
                    fields = {"WARC-Type": "response", "WARC-Record-ID": name} | own
                    if k > 1:
                        other = uuid.uuid5(uuid.NAMESPACE_OID, f"{row['record']}/{k}")
                        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{other}>"}
                        fields["WARC-Segment-Origin-ID"] = name
                    if len(pieces) > 1:
                        fields["WARC-Segment-Number"] = k
                    if 1 < k == len(pieces):
                        fields["WARC-Segment-Total-Length"] = len(block)
                    out.append(_record(fields, piece))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write every row of ``pages`` (``page_id long``, ``url``, ``html``;
    other columns are ignored) as a record of the archives in ``path``.

    Of the pages with equal payloads of 100 bytes or more, the one with the
    smallest page_id is a response and the others are revisits of it; pages
    without page_id are always responses, and so are smaller payloads. A null
    html is an empty payload. Of rows that repeat a page_id with one payload,
    each is a response if that page_id is the smallest."""
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          utf8("html").alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    large = source.where((F.length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull())
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = F.when((F.length("payload") >= LEAST_SHARED) & (F.col("page_id") > F.col("first")), F.col("first"))
    rows = source.join(shared, "digest", "left").select(
        "page_id", "url", "digest", first.alias("refers_to"),
        F.when(first.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        F.concat_ws("/", "page_id", "digest", F.spark_partition_id(), F.monotonically_increasing_id()).alias("record"),
    )
    records = rows.mapInArrow(_write_records, "record binary").select(F.col("record").cast("string"))
    writer = records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS)
    writer = writer.option("compression", "gzip")
    writer.text(path)


def _parse(content: bytes) -> Iterator[tuple]:
    """The records of one file; bytes that don't start a record are an error."""
    at = 0
    while at < len(content):
        if not content.startswith(b"WARC/", at):
            raise ValueError(f"no record starts at byte {at}")
        end = content.index(b"\r\n\r\n", at)
        fields = {k.strip().lower(): v.strip().decode() for k, v in _FIELD.findall(content, content.index(_BREAK, at) + 2, end)}
        size = int(fields[b"content-length"])
        block = content[end + 4 : end + 4 + size]
        if len(block) != size:
            raise ValueError("the file ends within a record")
        number = fields.get(b"warc-segment-number")
        total = fields.get(b"warc-segment-total-length")
        yield (
            fields.get(b"warc-segment-origin-id", fields[b"warc-record-id"]), int(number or 1), total and int(total),
            fields.get(b"x-page-id"), fields.get(b"warc-target-uri"), fields[b"warc-type"],
            fields.get(b"x-refers-to-page-id"), fields.get(b"warc-payload-digest"), block,
        )
        at = end + 4 + size + 4


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 5, pa.binary()]
    names = [x.split()[0] for x in _PARSED.split(", ")]
    for batch in batches:
        for value in batch.column("content"):
            content, rows = value.as_py(), []
            for row in _parse(gzip.decompress(content) if content.startswith(GZIP) else content):
                rows.append(row)
                if len(rows) == 256:
                    yield _columns(rows, kinds, names)
                    rows = []
            if rows:
                yield _columns(rows, kinds, names)


def _columns(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the segments of each record, check their length and decode."""
    for batch in batches:
        for part in range(0, batch.num_rows, 256):
            rows, out = batch.slice(part, 256), []
            for segments, kind in zip(rows.column("segments").to_pylist(), rows.column("kind").to_pylist(), strict=True):
                segments.sort(key=lambda x: x["segment"])
                block = b"".join(x["block"] for x in segments)
                total = segments[-1]["total"]
                if [x["segment"] for x in segments] != list(range(1, len(segments) + 1)) or (total or len(block)) != len(block):
                    raise ValueError("a record's segments are incomplete")
                if kind == "revisit":
                    out.append(None)
                    continue
                head, _, body = block.partition(b"\r\n\r\n")
                out.append(_unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
            columns = [rows.column(i) for i, name in enumerate(rows.schema.names) if name != "segments"]
            names = [name for name in rows.schema.names if name != "segments"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out, pa.binary())], [*names, "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, digest, payload`` of every
    record in the archives of ``path``, its segments put together. A revisit
    has no payload of its own (null). Missing segments, a wrong total length
    and broken framing are errors."""
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInArrow(_read_files, _PARSED)
    heads = [F.max(name).alias(name) for name in ("page_id", "url", "refers_to", "digest")]
    kind = F.max(F.when(F.col("kind") != "continuation", F.col("kind"))).alias("kind")
    records = segments.groupBy("origin").agg(*heads, kind, F.collect_list(F.struct("segment", "total", "block")).alias("segments"))
    kinds = "origin string, page_id string, url string, refers_to string, digest string, kind string, payload binary"
    return records.mapInArrow(_payloads, kinds).select(
        F.col("page_id").cast("long"), "url", F.col("kind").alias("record_type"), F.col("refers_to").cast("long"),
        F.regexp_replace("digest", "^sha256:", "").alias("digest"), "payload",
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back; ``page_id,
    payload_bytes, payload_digest, record_type, refers_to``. Size and digest
    are those of the payload read, for a revisit from the record it refers to."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", "digest",
        F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    records = scratch_table(records, "archive-records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("record_type = 'response'").select(columns)
    stored = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(stored, "refers_to")
    return responses.unionByName(revisits.where("digest = payload_digest").select(columns))
