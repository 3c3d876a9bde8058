"""WARC archives written from a table and read back as a table of record chunks.

A payload longer than one segment is written as a record and its continuation
records, as the format provides, one table row each: no step holds a whole
oversized payload. The reader walks through an archive piece by piece and
returns (record, chunk number) rows; the digest of the payload grows from chunk
to chunk and is complete on the last one.

Archives go through Spark's text files, whose line separator is the blank line
that ends every WARC record, so they work on any storage Spark can reach. They
are compressed and therefore read from start to end by one task each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n\r\n"
SEGMENT_CHARS = 1 << 20
# Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, chunk_no int, record_type string, refers_to string, payload binary, "
    "payload_bytes long, payload_digest string, is_last boolean"
)


def mark_revisits(payloads: DataFrame) -> DataFrame:
    """Add payload_bytes, payload_digest and refers_to to rows of (page_id, url, payload).

    Of equal payloads of at least 100 bytes, all but the one with the smallest
    page_id refer to that one. Rows with the same page_id and payload are all
    stored in full.
    """
    payload = F.col("payload").cast("binary")
    told = payloads.withColumn("payload_bytes", F.octet_length(payload).cast("long")).withColumn(
        "payload_digest", F.sha2(payload, 256)
    )
    ids = told.where(F.col("payload_bytes") >= REVISIT_BYTES).select("page_id", "payload_digest")
    repeated = ids.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = ids.join(repeated.drop("n"), "payload_digest").where("page_id > refers_to").distinct()
    return told.join(later, ["page_id", "payload_digest"], "left")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """WARC or HTTP header lines; a field whose value is null is left out."""
    texts = [F.concat(F.lit(f"\r\n{name}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in fields]
    return F.concat_ws("", *texts)


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(marked: DataFrame, folder: str, segment_chars: int = SEGMENT_CHARS) -> None:
    """Write the rows of :func:`mark_revisits` to a new folder of gzip-compressed archives.

    Control characters and spaces in a URL are dropped, since they would end its header line.
    """
    others = "page_id", "url", "payload_bytes", "payload_digest", "refers_to"
    body = F.when(F.col("refers_to").isNull(), F.coalesce("payload", F.lit(""))).otherwise("")
    # The payload is cut in one pass, and only its pieces go on from here.
    cut = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{segment_chars}}}"), F.lit(0))
    pieces = marked.select(*others, F.when(F.length(body) > segment_chars, cut).otherwise(F.array(body)).alias("_pieces"))
    rows = pieces.select(*others, F.size("_pieces").alias("_segments"), F.posexplode("_pieces").alias("_at", "_piece"))
    rows = rows.withColumn("_number", F.col("_at") + 1)
    first, final, whole = F.col("_number") == 1, F.col("_number") == F.col("_segments"), F.col("_segments") == 1
    http = F.concat(
        F.lit("HTTP/1.1 200 OK"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("payload_bytes"))),
        F.lit(BREAK),
    )
    rows = rows.withColumn("_block", F.when(first, F.concat(http, "_piece")).otherwise(F.col("_piece")))
    revisit = F.col("refers_to").isNotNull()
    header = F.concat(
        F.lit("WARC/1.1"),
        _lines(
            ("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", F.when(first, _name(F.col("page_id"))).otherwise(_name(F.concat_ws(":", "page_id", "_number")))),
            ("WARC-Date", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
            ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "")),
            ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "payload_digest"))),
            ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(revisit, _name(F.col("refers_to")))),
            ("WARC-Segment-Number", F.when(~whole, F.col("_number"))),
            ("WARC-Segment-Origin-ID", F.when(~first, _name(F.col("page_id")))),
            ("WARC-Segment-Total-Length", F.when(final & ~whole, F.octet_length(http) + F.col("payload_bytes"))),
            ("Content-Type", F.when(first, "application/http; msgtype=response")),
            ("Content-Length", F.octet_length("_block")),
        ),
        F.lit(BREAK),
    )
    rows.select(F.concat(header, "_block")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


@dataclass
class _Record:
    """The record being read: what its first header said and what its payload came to so far."""

    fields: dict[str, str]
    digest: object = field(default_factory=hashlib.sha256)
    size: int = 0
    chunks: int = 0
    http: dict[str, str] | None = None

    def add(self, block: bytes, segment: dict[str, str], payloads: bool) -> dict:
        if self.http is None:
            head, _, block = block.partition(BREAK.encode())
            self.http = _fields(head)
        self.digest.update(block)
        self.size += len(block)
        self.chunks += 1
        kind = self.fields["warc-type"]
        last = "warc-segment-number" not in segment or "warc-segment-total-length" in segment
        declared = self.fields.get("warc-payload-digest", "").removeprefix("sha256:")
        digest, size = self.digest.hexdigest(), self.size
        if kind == "revisit":
            digest, size = declared, int(self.http["content-length"])
        elif last and declared not in ("", digest):
            raise ValueError(f"the payload of {self.fields['warc-record-id']} does not have its stated digest")
        return {
            "record_id": self.fields["warc-record-id"],
            "chunk_no": self.chunks - 1,
            "record_type": kind,
            "refers_to": self.fields.get("warc-refers-to"),
            "payload": block if payloads else None,
            "payload_bytes": size,
            "payload_digest": digest,
            "is_last": last,
        }


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_records(pieces: Iterator[bytes], payloads: bool = True) -> Iterator[dict]:
    """Chunk rows from an archive that was split at blank lines.

    A block may hold blank lines itself: its stated length tells how many
    pieces belong to it. Memory is bounded by one segment.
    """
    gap = BREAK.encode()
    record, segment, block, missing = None, None, [], 0
    for piece in pieces:
        if segment is None:
            head = piece.lstrip(b"\r\n")
            if not head:
                continue
            segment, block = _fields(head), []
            missing = int(segment["content-length"])
            if segment["warc-type"] != "continuation":
                record = _Record(segment)
            elif record is None or segment["warc-segment-origin-id"] != record.fields["warc-record-id"]:
                raise ValueError(f"{segment['warc-record-id']} continues a record that does not stand before it")
        else:
            block.append(piece)
            missing -= len(piece)
            if missing > 0:
                block.append(gap[:missing])
                missing -= len(block[-1])
        if missing == 0:
            yield record.add(b"".join(block), segment, payloads)
            segment = None
    if segment is not None:
        raise ValueError(f"the archive ends within {segment['warc-record-id']}")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record and chunk; payload_bytes and payload_digest cover the payload up to that chunk.

    A revisit has one row without payload, with the size and digest of the
    payload it refers to. ``payloads=False`` leaves the chunks themselves out.
    """
    names = [part.split()[0] for part in CHUNKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                *[(n, pa.string()) for n in names[:1]],
                ("chunk_no", pa.int32()),
                ("record_type", pa.string()),
                ("refers_to", pa.string()),
                ("payload", pa.binary()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("is_last", pa.bool_()),
            ]
        )
        rows, held = [], 0
        for row in parse_records((piece.as_py() for batch in batches for piece in batch.column(0)), payloads):
            rows.append(row)
            held += len(row["payload"] or b"")
            if len(rows) == 5000 or held > 4 * SEGMENT_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", BREAK).text(folder)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS)


def page_number(name: Column) -> Column:
    """The page_id in a record's name."""
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
