"""WARC archives: writing pages as records, and reassembling segmented records.

A payload is framed as a chunked HTTP response. A block longer than a segment continues in
further records that name the first one as their origin. Reading groups such records by
origin, puts the segments in order, verifies the total length and decodes the chunks.
Pages with equal payloads store it once; the others are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import one_per_key

REVISIT_BYTES = 1000     # shorter payloads are always stored
SEGMENT_BYTES = 1 << 15  # longest block of one record
CHUNK_BYTES = 1 << 14    # longest chunk of the HTTP framing
RECORDS_PER_FILE = 4096
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PARSED = ("record_id string, origin_id string, segment int, total_length long, kind string, "
          "page_id long, refers_to_record string, digest string, block binary")


def record_id(page_id: int | None, sha1: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{sha1}')}>"


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        part = payload[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ``ValueError`` if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(parts)
        parts.append(body[at:at + size])
        if len(parts[-1]) != size or body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("chunk is shorter than its size")
        at += size + 2


def records(page_id: int | None, url: str | None, payload: bytes, sha1: str, captured_at: str,
            response_id: int | None = None, revisit: bool = False) -> Iterator[bytes]:
    """The records of one page, without the two line ends that close each."""
    own = record_id(page_id, sha1)
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    common = [f"WARC-Date: {captured_at}", f"WARC-Target-URI: {url or 'about:blank'}".replace("\r", "")
              .replace("\n", ""), f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response"]
    if page_id is not None:
        common.append(f"Page-ID: {page_id}")
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    if revisit:
        common += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(response_id, sha1)}"]
    else:
        block += chunked(payload)
    pieces = range(0, len(block), SEGMENT_BYTES)
    for n, at in enumerate(pieces, 1):
        part = block[at:at + SEGMENT_BYTES]
        kind = "revisit" if revisit else "response" if n == 1 else "continuation"
        head = ["WARC/1.1", f"WARC-Type: {kind}", *common, f"Content-Length: {len(part)}",
                f"WARC-Record-ID: {own if n == 1 else f'<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, own + str(n))}>'}"]
        if len(pieces) > 1:
            head.append(f"WARC-Segment-Number: {n}")
        if n > 1:
            head.append(f"WARC-Segment-Origin-ID: {own}")
        if n > 1 and n == len(pieces):
            head.append(f"WARC-Segment-Total-Length: {len(block)}")
        yield "\r\n".join(head).encode() + b"\r\n\r\n" + part


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as gzipped WARC files under ``path``.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes the page with the largest id holds
    the payload. A null html is an empty payload, a null url ``about:blank``. A row that
    repeats both page and payload is written once.
    """
    payload = F.coalesce("html", F.lit(""))
    bodies = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary"))
                          .alias("sha1"), F.octet_length(payload).alias("n_bytes"))
    keys = bodies.groupBy("page_id", "sha1", "n_bytes").agg(F.count(F.lit(1)).alias("copies"))
    holders = keys.groupBy("sha1", "n_bytes").agg(F.max("page_id").alias("holder"))
    plan = keys.join(holders, ["sha1", "n_bytes"]).select(
        F.col("page_id").alias("_page"), F.col("sha1").alias("_sha1"), "copies", "holder",
        ((F.col("n_bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("holder")))
        .alias("revisit"))
    planned = bodies.join(plan, F.col("page_id").eqNullSafe(F.col("_page"))
                          & (F.col("sha1") == F.col("_sha1")))
    once = one_per_key(planned, "copies", ["_page", "_sha1"]).select(
        "page_id", "url", F.when(~F.col("revisit"), F.col("payload")).alias("payload"), "sha1",
        "holder", "revisit")

    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                made = list(records(row["page_id"], row["url"], (row["payload"] or "").encode(),
                                    row["sha1"], captured_at, row["holder"], row["revisit"]))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    # Each record is one "line": the writer adds the two line ends that close a record.
    (once.mapInArrow(written, "record binary").select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path, compression="gzip", lineSep=END))


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, found by their declared lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        length = int(head["content-length"])
        block = data[end + 4:end + 4 + length]
        if len(block) != length:
            raise ValueError(f"record at byte {at} is cut off")
        at = end + 4 + length + 4
        yield {"record_id": head["warc-record-id"],
               "origin_id": head.get("warc-segment-origin-id", head["warc-record-id"]),
               "segment": int(head.get("warc-segment-number", 0)),
               "total_length": int(head.get("warc-segment-total-length", 0)) or None,
               "kind": head["warc-type"], "page_id": int(head["page-id"]) if "page-id" in head else None,
               "refers_to_record": head.get("warc-refers-to"),
               "digest": base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex(),
               "block": block}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Whole records under ``path``: segments are joined in order and their length verified.

    A record with a missing segment or a wrong total length raises an error.
    """
    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("origin_id", pa.string()),
                            ("segment", pa.int32()), ("total_length", pa.int64()),
                            ("kind", pa.string()), ("page_id", pa.int64()),
                            ("refers_to_record", pa.string()), ("digest", pa.string()),
                            ("block", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in parse_archive(gzip.decompress(content.as_py())):
                    held.append(record)
                    size += len(record["block"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, PARSED)
    single = found.filter("segment = 0").drop("origin_id", "segment", "total_length")
    parts = found.filter("segment > 0").groupBy("origin_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
          for c in ("kind", "page_id", "refers_to_record", "digest")])
    block = F.expr("aggregate(parts, CAST('' AS binary), (b, p) -> b || p.block)")
    whole = (parts.withColumn("block", block)
             .withColumn("block", F.when((F.octet_length("block") == F.col("total_length"))
                                         & (F.expr("parts[size(parts) - 1].segment") == F.size("parts")),
                                         F.col("block"))
                         .otherwise(F.raise_error(F.concat(F.lit("incomplete record "), "origin_id"))))
             .select(F.col("origin_id").alias("record_id"), "kind", "page_id", "refers_to_record",
                     "digest", "block"))
    return single.unionByName(whole)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``page_id, record_type, refers_to, payload_digest,
    payload_bytes, payload``. A revisit's length and digest are those of the response it refers
    to; its own payload is null. A payload that does not match its digest raises an error."""
    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, block, digest in zip(batch["kind"].to_pylist(), batch["block"],
                                           batch["digest"].to_pylist()):
                head, _, body = block.as_py().partition(b"\r\n\r\n")
                payload = None if kind == "revisit" else dechunked(body) \
                    if b"transfer-encoding: chunked" in head.lower() else body
                if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload does not match its digest {digest}")
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("record_id", "kind", "page_id", "refers_to_record", "digest")],
                 pa.array(payloads, pa.binary())],
                ["record_id", "kind", "page_id", "refers_to_record", "digest", "payload"])

    return read_records(spark, path).mapInArrow(
        decoded, "record_id string, kind string, page_id long, refers_to_record string, "
                 "digest string, payload binary")


def page_report(pages: DataFrame) -> DataFrame:
    """What ``read_pages`` gives, without payloads and with revisits resolved."""
    narrow = pages.select("record_id", "kind", "page_id", "refers_to_record", "digest",
                          F.octet_length("payload").cast("long").alias("n_bytes"))
    held = narrow.filter("kind = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("n_bytes").alias("held_bytes"))
    return narrow.join(held, "refers_to_record", "left").select(
        "page_id", F.coalesce("n_bytes", "held_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to")
