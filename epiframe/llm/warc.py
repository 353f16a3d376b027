"""Write pages as WARC archives and read archives back, segmented records included.

A record longer than a segment is continued in further records that name its
identifier as their origin, carry a segment number, and end with the total
length.  HTTP payloads are framed in chunks.  Spark writes and reads the files,
so they can lie in any store it reaches.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import id_key

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "origin string, segment int, total long, block binary")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: five hexadecimal digits make four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if end + 2 + size > len(body):
            raise ValueError("a chunk is longer than the record")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def _header(**fields: object) -> bytes:
    lines = [f"{k.replace('_', '-')}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` to compressed archives in the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id becomes a response and the others revisit it; smaller
    payloads are all responses.  The payload is the text in UTF-8, null being
    empty.  Record identifiers are ``<urn:page:ID:DIGEST>``, ID being ``none``
    for a null id, so rows that share an id but not the payload stay apart,
    and ``<urn:page:ID:DIGEST:copy-N>`` for the N-th row that shares both.  An
    empty table gives archives without records; other columns are not read.
    """
    rows = pages.select(
        id_key(id_col).alias("page"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("none")).alias("name"),
        F.col(f"`{url_col}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).alias("html"))
    narrow = rows.select("page", "name", base32_sha1(F.col("html")).alias("digest"),
                         F.octet_length("html").alias("size")).distinct()
    first = narrow.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min(F.struct("page", "name")).alias("first"))
    # Roles are found on narrow rows; the pages themselves are joined by id, so many copies make no large partition.
    roles = (narrow.join(first, "digest", "left")
             .select("page", "digest", F.when(F.col("first.page") < F.col("page"), F.col("first.name")).alias("refers_to")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, url, html, digest, refers_to, nth in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = f"urn:page:{name}:{digest}" + (f":copy-{nth}" if nth > 1 else "")
                record_id = f"<{own}>"
                common = {"WARC_Record_ID": record_id, "WARC_Date": date, "WARC_Target_URI": url,
                          "WARC_Payload_Digest": f"sha1:{digest}"}
                if refers_to is not None:
                    out.append(_header(WARC_Type="revisit", **common, WARC_Profile=REVISIT_PROFILE,
                                       WARC_Refers_To=f"<urn:page:{refers_to}:{digest}>", Content_Length=0))
                    continue
                block = HTTP_HEAD + chunked(html.encode())
                split = len(block) > segment_bytes
                part = block[:segment_bytes]
                out.append(_header(WARC_Type="response", **common, WARC_Segment_Number=1 if split else None,
                                   Content_Type="application/http; msgtype=response", Content_Length=len(part)) + part)
                for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
                    part = block[at:at + segment_bytes]
                    out.append(_header(
                        WARC_Type="continuation", WARC_Record_ID=f"<{own}:{number}>", WARC_Date=date,
                        WARC_Segment_Origin_ID=record_id, WARC_Segment_Number=number,
                        WARC_Segment_Total_Length=len(block) if at + segment_bytes >= len(block) else None,
                        Content_Length=len(part)) + part)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    (rows.withColumn("digest", base32_sha1(F.col("html"))).join(roles.hint("shuffle_hash"), ["page", "digest"])
     .withColumn("nth", F.row_number().over(Window.partitionBy("page", "digest").orderBy("url")))
     .select("name", "url", "html", "digest", "refers_to", "nth")
     .mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _records(file: io.BufferedIOBase) -> Iterator[tuple]:
    """Fields of ``RECORD_SCHEMA`` for each record of an open archive."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"{fields.get('warc-record-id')} is cut off")
        segment, total = (int(fields[k]) if k in fields else None for k in ("warc-segment-number", "warc-segment-total-length"))
        yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
               fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
               fields.get("warc-segment-origin-id", fields.get("warc-record-id")), segment, total, block)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for content in batch.column(0):
            data = io.BytesIO(content.as_py())
            file = gzip.open(data) if data.getbuffer()[:2] == b"\x1f\x8b" else data
            held, size = [], 0
            for record in _records(file):
                held.append(record)
                size += len(record[-1])
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _payload(blocks: list[bytes], total: int | None, record_id: str) -> bytes:
    block = b"".join(blocks)
    if total is not None and total != len(block):
        raise ValueError(f"{record_id} has {len(block)} bytes in its segments, not {total}")
    if not block.startswith(b"HTTP/"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head.replace(b"\r", b"")) else body


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for record_id, parts, total in zip(*(batch.column(i).to_pylist() for i in (0, 5, 6)), strict=True):
            if parts[0]["segment"] is not None and [p["segment"] for p in parts] != list(range(1, len(parts) + 1)):
                raise ValueError(f"segments of {record_id} are missing")
            payloads.append(_payload([p["block"] for p in parts], total, record_id))
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(payloads, pa.binary())],
                                         names=[*batch.schema.names[:5], "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records of all archives under ``path``, plain or compressed.

    Returns ``record_id, record_type, target_uri, refers_to, payload_digest,
    payload``.  Segments are grouped by the identifier of the record they
    continue, put in order and checked against the total length, wherever they
    lie; a record with missing segments fails the job.  Each archive must fit
    into a task's memory while compressed; one record must in full.
    """
    records = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
               .mapInArrow(_parse, RECORD_SCHEMA))
    about = ("record_type", "target_uri", "refers_to", "payload_digest")
    whole = records.where("segment is null").select(
        "record_id", *about, F.array(F.struct("segment", "block")).alias("parts"), "total")
    segmented = (records.where("segment is not null").groupBy(F.col("origin").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about],
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total")))
    return whole.unionByName(segmented).mapInArrow(
        _decode, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary")
