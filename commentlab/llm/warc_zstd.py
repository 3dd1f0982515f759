"""Web archives as WARC records in Zstandard files with a shared dictionary.

A file starts with a skippable frame that holds the dictionary, followed by one
frame per record, so any record can be decoded by itself.  Files are written by
Spark's text writer, whose commit protocol works on every store; it ends each
row with a separator, which here is an empty skippable frame, so the files are
ordinary Zstandard files.  The reader takes archives from any writer.
"""

from __future__ import annotations

import hashlib
import math
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.session import fresh_dir
from commentlab.sources.tables import table

#: Payload bytes per archive file, about: a file is read as a whole by one task.
ARCHIVE_BYTES = 32 << 20
#: Pages that the dictionary is trained on, at most, and its size.
DICTIONARY_PAGES = 512
DICTIONARY_BYTES = 64 << 10
#: Payloads below this size are stored again rather than referred to.
SHORTEST_REVISIT = 100

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: An empty skippable frame; all its bytes are ASCII.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)


def mark_revisits(pages: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` for rows ``page_id, url, html``.

    Of pages with equal payloads of at least ``shortest`` bytes all but that with
    the smallest id refer to it.  A null html is an empty payload; a page without
    an id neither refers nor is referred to.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    known = full.filter(F.octet_length("payload") >= shortest).select("page_id", "digest")
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    later = (
        known.join(firsts.filter("n > 1"), "digest")
        .filter("page_id != refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    size = full.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    files = max(1, math.ceil(size / ARCHIVE_BYTES))
    return full.repartition(files, "page_id", "digest").join(later, ["page_id", "digest"], "left")


def _record(page_id, url, payload, digest, refers_to, date) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((url or "about:blank").split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _REVISIT_PROFILE)]
        payload = b""
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + http + payload + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of ordinary pages; empty if they are too few to learn from."""
    sample = pages.filter(F.octet_length("html").between(1, 100_000)).select("html").limit(DICTIONARY_PAGES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.html.encode() for r in sample.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(marked: DataFrame, path: str, dictionary: bytes = b"", date: str = "2020-01-01T00:00:00Z") -> None:
    """Write the rows of ``mark_revisits`` below ``path``, one archive per partition."""

    def run(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True).compress
        if dictionary:
            first = struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary
            yield pa.record_batch({"frame": pa.array([first], pa.binary())})
        for batch in batches:
            frames = [compress(_record(*row.values(), date)) for row in batch.to_pylist()]
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    rows = marked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "frame binary")
    rows.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(path)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame at ``at`` ends, found by its block headers."""
    start = data[at : at + 18]
    checksum = zstandard.get_frame_parameters(start).has_checksum
    at += zstandard.frame_header_size(start)
    last = False
    while not last:
        head = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size) + (4 if last and checksum else 0)
        if at > len(data):
            raise ValueError("a frame is cut short")
    return at


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record; a ``ValueError`` tells what is wrong with it."""
    head, gap, body = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _headers(lines)
    missing = [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if f not in fields]
    if missing:
        raise ValueError(f"missing {', '.join(missing)}")
    if not fields["content-length"].isdigit() or len(body) != int(fields["content-length"]) + 4:
        raise ValueError("the length differs from Content-Length")
    if not body.endswith(b"\r\n\r\n"):
        raise ValueError("the record does not end in two line ends")
    payload, size = body[:-4], None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _headers(http.partition(b"\r\n")[2]).get("content-length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    revisit = fields["warc-type"] == "revisit"
    if not revisit:
        actual = hashlib.sha256(payload).hexdigest()
        if "sha256:" in fields.get("warc-payload-digest", "") and digest != actual:
            raise ValueError("the payload differs from its digest")
        digest, size = actual, len(payload)
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": int(size) if size is not None else None,
        "payload_digest": digest,
        "payload": None if revisit else payload,
        "error": None,
    }


def _records(data: memoryview):
    """Every record of an archive; one that can't be read gives a row with its error,
    and reading goes on at the next frame."""
    unpack = zstandard.ZstdDecompressor()
    at = 0
    while at < len(data):
        try:
            magic = int.from_bytes(data[at : at + 4], "little")
            if magic in _SKIPPABLE:
                end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
                if magic == _DICTIONARY_MAGIC and at == 0:
                    content = bytes(data[8:end])
                    if content.startswith(_FRAME_MAGIC):
                        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
                at = end
                continue
            end = _frame_end(data, at)
            yield parse_record(unpack.decompressobj().decompress(data[at:end]))
            at = end
        except (ValueError, zstandard.ZstdError) as problem:
            yield {"error": f"at byte {at}: {problem}"}
            following = bytes(data[at + 1 :]).find(_FRAME_MAGIC)
            at = len(data) if following < 0 else at + 1 + following


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``.

    ``payload`` is null for revisits, whose size and digest are those of the
    payload they refer to.  A record that is broken, too short, or differs from
    its digest has only ``error`` set.
    """
    schema = spark.createDataFrame([], _RECORDS).schema
    kinds = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string())) for f in schema])

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for row in _records(memoryview(content.as_buffer())):
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    pages = table(spark, root, "pages")
    path = fresh_dir(spark, "page_archives")
    write_archives(mark_revisits(pages), path, train_dictionary(pages))
    number = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "error",
    )
