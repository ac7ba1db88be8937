"""Web pages as WARC 1.1 archives, compressed with zstandard, and back.

An archive starts with a skippable frame that holds its dictionary, trained on its
own first records. Every record follows as a frame of its own, so one record can
be decoded without the others. Spark's text writer puts the archives on whatever
file system the folder is on: it ends a file with a line separator, which is an
empty skippable frame here.
"""

from __future__ import annotations

import hashlib
import re
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Bytes of page text after which an archive is closed. One archive is one row and must fit a task.
ARCHIVE_BYTES = 32 << 20

#: Page text that the dictionary of an archive is trained on, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 32 << 10

#: Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000

_DICTIONARY_FRAME, _EMPTY_FRAME = 0x184D2A5D, b"P*M\x18\0\0\0\0"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STEP = 1 << 14

RECORDS = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, problem string")


def marked_revisits(pages: DataFrame, *, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html") -> DataFrame:
    """``page``, ``uri``, ``payload``, ``payload_digest`` (SHA-1 in hex) and ``response``: the page whose record holds the payload.

    Of pages with equal payloads of ``LEAST_REVISIT_BYTES`` or more that is the one with the largest id; repeated rows of
    it hold the payload too. Shorter payloads, and those of which no page has an id, stay with each page. A NULL payload
    counts as empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = (pages.select(F.col(id_col).cast("long").alias("page"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"))
            .withColumns({"payload_digest": F.sha1("payload"), "same": F.sha2("payload", 256)}))
    shared = (rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("same")
              .agg(F.max("page").alias("response"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    return rows.join(shared, "same", "left").select("page", "uri", "payload", "payload_digest", F.coalesce("response", "page").alias("response"))


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _escaped(uri: str) -> str:
    """Without control characters, spaces and bare percent signs; read back by :func:`_unescaped`."""
    return re.sub("[%\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)


def _unescaped(uri: str) -> str:
    return re.sub(rb"%([0-9A-F]{2})", lambda m: bytes([int(m[1], 16)]), uri.encode()).decode()


def _warc(page: int | None, uri: str | None, payload: bytes, digest: str, response: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    revisit = response != page
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page)), ("WARC-Date", date),
              ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{b32encode(bytes.fromhex(digest)).decode()}")]
    if uri is not None:
        fields.append(("WARC-Target-URI", _escaped(uri)))
    if revisit:
        fields += [("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", _record_id(response))]
    else:
        block += payload
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _archive(records: list[bytes]) -> bytes:
    """The dictionary's frame and one frame for each record. Too few or too short records go without a dictionary."""
    sample, size = [], 0
    for record in records:
        if size >= SAMPLE_BYTES:
            break
        sample.append(record[:SAMPLE_BYTES - size])
        size += len(sample[-1])
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample)
    except (zstandard.ZstdError, ValueError):
        trained = None
    parts = []
    if trained is not None:
        packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
        parts = [struct.pack("<II", _DICTIONARY_FRAME, len(packed)), packed]
    writer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    return b"".join([*parts, *map(writer.compress, records)])


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write rows of :func:`marked_revisits` as archives into a new folder, one record for each row.

    An archive holds about ``archive_bytes`` of page text; one longer page is an archive by itself. An empty table gives
    an empty folder.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        closed = lambda: pa.RecordBatch.from_arrays([pa.array([_archive(held)], pa.binary())], ["archive"])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    held.append(_warc(row["page"], row["uri"], row["payload"], row["payload_digest"], row["response"], date))
                    size += len(held[-1])
                    if size >= archive_bytes:
                        yield closed()
                        held, size = [], 0
        if held:
            yield closed()

    (pages.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", _EMPTY_FRAME.decode()).text(folder))


def _frames(data: bytes) -> Iterator[bytes | ValueError]:
    """What each frame of an archive holds. A frame that can't be decoded ends the archive with an error."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        try:
            if magic >> 4 == 0x184D2A5:
                if at + 8 + size > len(data):
                    raise zstandard.ZstdError("a skippable frame is cut off")
                if magic == _DICTIONARY_FRAME and at == 0:
                    held = data[8:8 + size]
                    if held[:4] == zstandard.FRAME_HEADER:
                        held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
                at += 8 + size
                continue
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                if at >= len(data):
                    raise zstandard.ZstdError("the last frame is cut off")
                parts.append(frame.decompress(view[at:at + _STEP]))
                at += min(_STEP, len(data) - at)
            at -= len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield ValueError(str(error))
            return
        yield b"".join(parts)


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    named = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip(" \t").lower(): value.strip(" \t") for name, colon, value in named if colon}


def _record(data: bytes) -> tuple:
    """A row of ``RECORDS``; ``problem`` names the first thing wrong with the record."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    block = rest[:int(length)] if length.isascii() and length.isdigit() else rest
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    declared = _fields(http).get("content-length", "")
    size = int(declared) if kind == "revisit" and declared.isascii() and declared.isdigit() else len(payload)
    try:
        stated = b32decode(digest.removeprefix("sha1:")).hex() if digest.startswith("sha1:") else None
    except ValueError:
        stated = None
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(name)]
    problem = None
    if not re.match(rb"WARC/1\.[01]\r\n", head + b"\r\n") or not blank:
        problem = "no WARC header"
    elif missing:
        problem = f"no field {missing[0]}"
    elif len(rest) != len(block) + 4 or rest[-4:] != b"\r\n\r\n" or str(len(block)) != length:
        problem = "Content-Length differs from the block's length"
    elif kind == "response" and declared and declared != str(len(payload)):
        problem = "the page's length differs from its HTTP header"
    elif kind == "response" and stated and hashlib.sha1(payload).hexdigest() != stated:
        problem = "the payload differs from its digest"
    elif kind == "revisit" and not fields.get("warc-refers-to"):
        problem = "a revisit without the record it refers to"
    uri = fields.get("warc-target-uri")
    return (fields.get("warc-record-id"), kind, None if uri is None else _unescaped(uri), fields.get("warc-refers-to"), stated, size,
            None if kind == "revisit" else payload, problem)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in a folder.

    ``record_id``, ``record_type``, ``uri``, ``refers_to`` (a record's id), ``payload_digest`` (SHA-1 in hex), ``payload_bytes``
    (for a revisit, of the page it stands for), ``payload`` (NULL for a revisit) and ``problem``: what is wrong with the
    record, NULL if nothing is. A frame that can't be decoded gives a row with only a problem and ends its archive. An
    archive is read as a whole and may be up to 2 GB long.
    """
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (field.split() for field in RECORDS.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for data in _frames(archive.as_py()):
                    held.append((*[None] * 7, str(data)) if isinstance(data, ValueError) else _record(data))
                    size += len(data) if isinstance(data, bytes) else 0
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, RECORDS)
