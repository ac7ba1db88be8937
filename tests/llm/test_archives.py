"""Pages written as archives and read back."""

from __future__ import annotations

import glob
import hashlib
import random

import zstandard

from recordflow.llm.archives import marked_revisits, read_archives, write_archives
from recordflow.session import new_work_folder

SCHEMA = "page_id long, url string, html string, payload string, response string, same string"


def _pages() -> list[tuple]:
    rng = random.Random(4)
    long_texts = ["".join(rng.choice(["<p>", "é", "word ", "\r\n\r\n", "漢字"]) for _ in range(900)) for _ in range(4)]
    rows = [(i, rng.choice(["http://a.example/x y", "http://b.example/%0A\n ü", None, ""]), rng.choice([*long_texts, f"page {i}", "", None, "short"]))
            for i in range(200)]
    return rows + [(300, "u", "x" * 999), (301, "u", "x" * 999), (302, "u", "y" * 1000), (303, "u", "y" * 1000), (304, None, "long " * 200000),
                   (305, "u", "z" * 2000), (305, "u", "z" * 2000), (None, "u", "y" * 1000), (None, "u", None), (-7, "u", "WARC/1.1\r\n\r\n")]


def _round_trip(spark, rows):
    folder = new_work_folder(spark, "archives-test")
    write_archives(marked_revisits(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)), folder, 10_000)
    return folder, read_archives(spark, folder)


def test_pages_come_back_from_their_archives(spark):
    rows = _pages()
    largest = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(page, largest.get(html, page))
    want = []
    for page, url, html in rows:
        payload = (html or "").encode()
        response = largest.get(html, page)
        want.append((f"<urn:page:{'' if page is None else page}>", "response" if response == page else "revisit", url,
                     None if response == page else f"<urn:page:{response}>", hashlib.sha1(payload).hexdigest(), len(payload),
                     payload if response == page else None, None))
    folder, got = _round_trip(spark, rows)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    files = [open(f, "rb").read() for f in glob.glob(f"{folder.removeprefix('file:')}/part-*")]
    assert len(files) > 3 and any(f.startswith(b"]*M\x18") for f in files)


def test_empty_table(spark):
    assert _round_trip(spark, [])[1].count() == 0


def _read(spark, data: bytes):
    folder = new_work_folder(spark, "archives-test")
    # the text writer adds an empty frame at the end
    spark.createDataFrame([(bytearray(data),)], "value binary").selectExpr("cast(value as string) value").coalesce(1).write.option(
        "lineSep", "P*M\x18\0\0\0\0").text(folder)
    return [(r["record_id"], r["problem"]) for r in read_archives(spark, folder).collect()]


def test_damaged_records_are_named(spark):
    # made up: records with deliberate faults
    def record(length=2, block=b"ab", version=b"WARC/1.1", kind=b"WARC-Type: metadata\r\n", end=b"\r\n\r\n"):
        return version + b"\r\n" + kind + b"WARC-Record-ID: <urn:a>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nContent-Length: %d\r\n\r\n" % length + block + end
    pack = zstandard.ZstdCompressor().compress
    good, length = pack(record()), "Content-Length differs from the block's length"
    cases = [(record(), None), (record(3), length), (record(1), length), (record(end=b""), length), (record(version=b"WARC/3"), "no WARC header"),
             (record(kind=b""), "no field warc-type"), (record(kind=b"WARC-Type: revisit\r\n"), "a revisit without the record it refers to"),
             (record(kind=b"WARC-Type: response\r\nWARC-Payload-Digest: sha1:AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA\r\n"), "the payload differs from its digest")]
    assert _read(spark, b"".join(pack(data) for data, _ in cases)) == [("<urn:a>", problem) for _, problem in cases]
    assert [r[0] for r in _read(spark, good + b"not a frame" + good)] == ["<urn:a>", None]
    assert [r[0] for r in _read(spark, good + pack(record(60000, bytes(random.Random(1).randbytes(60000))))[:-20])] == ["<urn:a>", None]
