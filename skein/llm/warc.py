r"""Web archives: writing captures as WARC records and assembling them again.

Every page becomes three records: the response, the request and a metadata record
with the page's key.  Request and metadata name the response in
``WARC-Concurrent-To``.  Of pages with equal payloads only the first, by key, is a
full response; the others are revisit records that refer to it and keep the HTTP
headers alone.

A WARC record ends with two line breaks, so Spark's text writer writes archives
when its line separator is just that.  Archives are gzip files that readers take
from front to back.  Reading streams record by record, so archives and pages may
be large, and checks every payload against its digest; the records of a capture are then joined through the
concurrent-to identifiers into one nested row.

A null page has an empty payload.  A null URL leaves its header out.  Repeated
rows are captures of their own: all but one revisit the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BREAK = "\r\n"
_MARK = b"WARC/"
_HEX_32, _BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_TYPE = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, digest_ok boolean, fields string, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary ``data`` in upper-case base32."""
    digest = F.sha1(data)
    fives = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fives), _HEX_32, _BASE_32)


def _headers(*lines: tuple[str, Column]) -> Column:
    """Header lines; one whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_BREAK)), F.lit("")) for name, value in lines])


def _record(kind: Column, record_id: Column, block: Column, mime: str, *lines: tuple[str, Column]) -> Column:
    head = _headers(("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *lines,
                    ("Content-Type", F.lit(mime)), ("Content-Length", F.octet_length(block)))
    return F.concat(F.lit(f"WARC/1.1{_BREAK}"), head, F.lit(_BREAK), block)


def _urn(*parts: Column) -> Column:
    """A record id that depends on ``parts`` only."""
    digest = F.md5(F.to_json(F.struct(*parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_captures(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0, records_per_file: int = 10_000) -> None:
    """Write the captures of ``pages`` as archives below ``path``; payloads under ``min_revisit_bytes`` are always full responses."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    digest = base32_sha1(F.col("payload").cast("binary"))
    known = rows.select("key", "url", digest.alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    captures = known.groupBy("key", "url", "digest", "size").agg(F.count("*").cast("int").alias("copies"))
    first = captures.groupBy("digest").agg(F.min(F.struct("key", "url")).alias("first"))
    each = (
        captures.join(first, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("leads", F.struct("key", "url").eqNullSafe(F.col("first")) & (F.col("copy") == 1))
        .withColumn("full", F.col("leads") | (F.col("size") < min_revisit_bytes))
    )
    # One payload per digest, reduced before the shuffle, however many pages share it.
    payloads = rows.select(digest.alias("digest"), "payload").groupBy("digest").agg(F.first("payload").alias("payload"))
    complete = each.filter("full").join(payloads, "digest").unionByName(each.filter("not full").withColumn("payload", F.lit("")))

    response_id = _urn(F.col("digest"), F.col("key"), F.col("url"), F.col("copy"))
    first_id = _urn(F.col("digest"), F.col("first.key").alias("key"), F.col("first.url").alias("url"), F.lit(1).alias("copy"))
    uri = ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), F.col("size").cast("string"), F.lit(_BREAK * 2))
    together = ("WARC-Concurrent-To", F.col("response_id"))
    records = complete.withColumn("response_id", response_id).select(F.explode(F.array(
        _record(F.when(F.col("full"), "response").otherwise("revisit"), F.col("response_id"), F.concat(http, "payload"), "application/http; msgtype=response", uri,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                ("WARC-Profile", F.when(~F.col("full"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                ("WARC-Refers-To", F.when(~F.col("full"), first_id))),
        _record(F.lit("request"), _urn(F.lit("request").alias("of"), F.col("response_id")), F.lit(f"GET / HTTP/1.1{_BREAK * 2}"), "application/http; msgtype=request", uri, together),
        _record(F.lit("metadata"), _urn(F.lit("metadata").alias("of"), F.col("response_id")), _headers(("key", F.col("key"))), "application/warc-fields", uri, together),
    )).alias("value"))
    records.write.option("lineSep", _BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def missing_bytes(record: bytes) -> int:
    """How much of a record's block is yet to come, by the length that its header states; at least 1 while the header is open."""
    top, end, rest = record.partition(b"\r\n\r\n")
    if not end:
        return 1
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", top)
    return max(0, int(length[1]) - len(rest)) if length else 0


def parse_record(record: bytes, with_payload: bool = True) -> tuple:
    """One whole record, whatever follows its block, as a tuple of ``RECORD_TYPE``."""
    top, _, rest = record.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in top.decode("utf-8", "replace").split(_BREAK)[1:]]
    head = {name.lower(): value.strip() for name, _, value in lines}
    block = rest[:int(head.get("content-length", 0))]
    kind, digest, size, payload, fields, matches = head.get("warc-type"), None, None, None, None, None
    if kind in ("response", "revisit"):
        http, _, body = block.partition(b"\r\n\r\n")
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            actual = base64.b32encode(hashlib.sha1(body).digest()).decode()
            digest, matches, size, payload = digest or actual, digest in (None, actual), len(body), body if with_payload else None
        else:
            lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            size = int(lengths[0]) if lengths else None
    elif kind == "metadata":
        fields = block.decode("utf-8", "replace")
    return (head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"), head.get("warc-target-uri"), digest, size, matches, fields, payload)


def join_pieces(pieces: Iterable[tuple[int, bytes]]) -> Iterator[bytes]:
    """The records of archives cut at every ``_MARK``, given as ``(archive, piece)`` in order.

    A page can hold the mark itself, so a record goes on until its block is whole.  What comes before an
    archive's first mark is no record, nor is one that its archive breaks off.
    """
    current, held, missing = None, [], 0
    for archive, piece in pieces:
        if archive != current:
            current, held, missing = archive, [], 0
            continue
        held += [_MARK, piece]
        missing -= len(_MARK) + len(piece)
        if missing <= 0:
            record = b"".join(held)
            missing = missing_bytes(record)
            if not missing:
                yield record
                held = []


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives below ``path``, checked against their digests; payloads only if asked for.

    Archives are read as texts cut at the mark that starts a record, so a task holds some records, never a whole archive.
    """
    types = (pa.string(),) * 6 + (pa.int64(), pa.bool_(), pa.string(), pa.binary())
    names = [part.split()[0] for part in RECORD_TYPE.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((archive.as_py(), piece.as_py()) for batch in batches for archive, piece in zip(*batch.columns, strict=True))
        rows, held = [], 0
        for record in join_pieces(pieces):
            rows.append(parse_record(record, with_payload))
            held += len(record) if with_payload else 0
            if len(rows) >= 5000 or held >= 1 << 24:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)

    pieces = spark.read.option("lineSep", _MARK.decode()).text(path)
    return pieces.select(F.xxhash64("_metadata.file_path").alias("archive"), F.col("value").cast("binary")).mapInArrow(parse, RECORD_TYPE)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response (or revisit), request and metadata records.

    Records are joined on the response's id; one that arrives without its partners leaves them null.
    """
    capture = F.when(F.col("record_type").isin("response", "revisit"), F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    whole = F.struct(*[F.col(name) for name in records.columns])
    part = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    return records.groupBy(capture.alias("capture_id")).agg(*[F.first(F.when(F.col("record_type").isin(*kinds), whole), ignorenulls=True).alias(name) for name, kinds in part.items()])
