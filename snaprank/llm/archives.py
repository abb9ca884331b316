"""Keep web pages in WARC archives, each distinct payload once, and read the archives back.

A page is stored as an HTTP response with chunked framing. Blocks over a given size are cut into
segments: the first record and its continuations, which may lie in different files. Reading groups
segments by the record they originate from, puts them in order, checks them against the stated total
length, and takes the framing off.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.storage import materialize, work_dir

#: Equal payloads from this size on are stored once; the other pages refer to it.
SHARED_BYTES = 1000
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
#: Records per file. With the size of segments, it bounds the size of an archive.
FILE_RECORDS = 8192

_END = "\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, digest string, "
    "origin string, segment int, total_length bigint, block binary"
)
CAPTURE_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, digest string, payload binary"


# ---- writing -------------------------------------------------------------------------------


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    fields = {**fields, "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def _chunked(payload: bytes) -> bytes:
    parts = (payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def _page_records(
    name: str, uri: str | None, payload: bytes, digest: str, first: str | None, date: str, segment_bytes: int
) -> Iterator[bytes]:
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if first:
        yield _record({**fields, "WARC-Refers-To": f"<{first}>", "WARC-Profile": _PROFILE}, b"")
        return
    block = _HTTP_HEAD + _chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, at in enumerate(starts, 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{name}>",
                "WARC-Segment-Total-Length": len(block) if number == len(starts) else None,
            }
        yield _record({**fields, "WARC-Segment-Number": number}, block[at : at + segment_bytes])


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    uri: str = "url",
    html: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
    date: dt.datetime | None = None,
) -> None:
    """Write one capture per row of `pages` to gzipped WARC files in the new folder `path`.

    Of pages with equal payloads of at least SHARED_BYTES, the one with the largest id holds the
    payload; the others are `revisit` records that refer to it. A record is named after its page
    and payload, `urn:page:<id>:<sha1>`. A null text is an empty payload. Rows without an id cannot
    be named and are left out. `date` is the time of capture, by default now.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.filter(F.col(page_id).isNotNull()).select(
        F.col(page_id).alias("page"), F.col(uri).cast("string").alias("uri"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    shared = rows.filter(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest").agg(
        F.max("page").alias("first"), F.min("page").alias("last")
    )
    # Written, so that its size is known: a small table is broadcast, a large one joined by shuffle.
    shared = materialize(shared.filter("first <> last").drop("last"), "shared_payloads")
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.col("page") < F.col("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page", "uri", "digest", "first", "payload"))):
                page, target, digest, first, content = (value.as_py() for value in row)
                name = f"urn:page:{page}:{digest}"
                first = first and f"urn:page:{first}:{digest}"
                records = list(_page_records(name, target, content, digest, first, stamp, segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    # What a revisit repeats need not leave the JVM.
    rows = rows.select(
        "page", "uri", "digest", F.when(F.col("revisit"), F.col("first").cast("string")).alias("first"),
        F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    # The text format writes the bytes as they are; what closes a record separates its lines.
    records = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS
    ).text(path)


# ---- reading -------------------------------------------------------------------------------


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of one archive."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = data.find(b"WARC/")
    while at >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at : body - 4])
        end = body + int(fields["content-length"])
        yield fields, data[body:end]
        at = data.find(b"WARC/", end)


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if "chunked" not in _fields(head).get("transfer-encoding", "").lower():
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _bare(uri: str | None) -> str | None:
    return uri and uri.strip("<>")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for data in batch.column(0):
            rows = []
            for fields, block in parse_archive(data.as_py()):
                number, total = (
                    int(fields[f]) if f in fields else None
                    for f in ("warc-segment-number", "warc-segment-total-length")
                )
                name = _bare(fields.get("warc-record-id"))
                rows.append((
                    name, fields.get("warc-type"), fields.get("warc-target-uri"),
                    _bare(fields.get("warc-refers-to")), fields.get("warc-payload-digest"),
                    _bare(fields.get("warc-segment-origin-id")) or name, number, total, block,
                ))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in the folder `path`, as they are stored. An archive is read by
    one task, so it must fit into a task's memory."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(_parse, RECORD_SCHEMA)


def join_segments(records: DataFrame) -> DataFrame:
    """Put segmented records together again; others pass unchanged.

    The result has a row for each first segment. Its block is null where segments are missing or
    do not add up to the stated total length. A segment stored twice counts once."""
    part = F.struct("segment", "block", "total_length", "record_type", "target_uri", "digest")
    parts = F.col("parts")
    grouped = records.filter("segment is not null").groupBy("origin").agg(
        F.array_sort(F.collect_set(part)).alias("parts")
    )
    # Joined as strings, which keeps the bytes as they are.
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    whole = (F.size(parts) == F.array_max("parts.segment")) & (
        F.octet_length(block) == F.array_max("parts.total_length")
    )
    first = parts[0]
    joined = grouped.filter(first["segment"] == 1).select(
        F.col("origin").alias("record_id"), first["record_type"].alias("record_type"),
        first["target_uri"].alias("target_uri"), F.lit(None).cast("string").alias("refers_to"),
        first["digest"].alias("digest"), F.when(whole, block).alias("block"),
    )
    return records.filter("segment is null").select(*joined.columns).union(joined)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The `response` and `revisit` records of all archives in the folder `path`, with the payload
    of responses. The payload is null where a segmented record is incomplete, and in revisits."""
    records = join_segments(read_records(spark, path)).filter("record_type in ('response', 'revisit')")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [
                http_payload(block.as_py()) if block.is_valid and kind.as_py() == "response" else None
                for kind, block in zip(batch.column("record_type"), batch.column("block"))
            ]
            columns = [*batch.columns[:-1], pa.array(payloads, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "payload"])

    return records.mapInArrow(run, CAPTURE_SCHEMA)


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """What the archives written by `write_archives` hold: page_id, payload_bytes, payload_digest
    (SHA-1), record_type and, for revisits, refers_to, the page that holds the payload.

    One row per page and payload; a row that was archived repeatedly comes out once."""
    page = lambda name: F.split_part(name, F.lit(":"), F.lit(3)).cast("bigint")
    captures = read_captures(spark, path).select(
        page("record_id").alias("page_id"), "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    captures = materialize(captures.dropDuplicates(["record_id"]), "archive_index")
    responses = captures.filter("record_type = 'response'")
    revisits = captures.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    # Few payloads are referred to, some of them by very many pages.
    named = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    named = materialize(
        responses.join(named, "record_id", "left_semi")
        .select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest"),
        "archive_references",
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")]
    return responses.select(*columns).union(revisits.join(named, "refers_to", "left").select(*columns))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the pages table, and index the archives."""
    path = work_dir(spark, "page_archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    return archive_index(spark, path)
