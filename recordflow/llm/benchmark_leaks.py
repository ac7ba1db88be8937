"""Benchmark passages inside documents, by greedy string tiling.

Documents and benchmark items meet where they share a run of a few words. For
such a pair the longest common runs are marked as tiles again and again, each
word in one tile at most, until no run of the least length is left. Running
Karp-Rabin digests find the runs of each length. The share of the item that is
tiled tells a leak, whatever the order of its parts in the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from recordflow.llm.frames import id_and_text, small_batches
from recordflow.llm.words import PLAIN, read_words, sequence_digests, word_digests

#: Words of the shortest tile, and the share of an item's words in tiles that makes a leak.
TILE_WORDS, COVERAGE = 5, 0.6

#: Bytes of benchmark text that tasks hold at a time; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20


def string_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, length), the longest first.

    Both are word digests; a digest of 0 matches nothing.
    """
    free_item, free_text, tiles = item != 0, text != 0, []
    size = min(len(item), len(text))
    while size >= least:
        places = {}
        for words, free, into in ((item, free_item, True), (text, free_text, False)):
            digests, at = sequence_digests(words, np.array([0, len(words)]), size)
            taken = np.concatenate([[0], np.cumsum(~free)])
            open_ = taken[at + size] == taken[at]
            for digest, start in zip(digests[open_].tolist(), at[open_].tolist()):
                if into:
                    places.setdefault(digest, []).append(start)
                    continue
                for i in places.get(digest, ()):
                    if free_item[i:i + size].all() and free_text[start:start + size].all() \
                            and (item[i:i + size] == text[start:start + size]).all():
                        free_item[i:i + size] = free_text[start:start + size] = False
                        tiles.append((i, start, size))
                        break
        size = min(size - 1, int(free_item.sum()), int(free_text.sum()))
    return tiles


class _Block:
    """A part of the benchmark: its words, and its seeds in order."""

    def __init__(self, items: pa.Table):
        words = read_words(items["text"], PLAIN)
        self.ids, self.first, self.words = items["item"].to_pylist(), words.first, word_digests(words)
        seeds, at = sequence_digests(self.words, words.first, TILE_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at, self.row = seeds[order], at[order], words.document[at[order]]
        self.hint = np.zeros(1 << 20, bool)
        self.hint[seeds >> np.uint64(44)] = True

    def leaks(self, texts) -> Iterator[tuple[int, int, float, int, int]]:
        """Row of the text, index of the item, coverage, number of tiles and words of the longest."""
        words = read_words(texts, PLAIN)
        digests = word_digests(words)
        seeds, at = sequence_digests(digests, words.first, TILE_WORDS)
        maybe = np.flatnonzero(self.hint[seeds >> np.uint64(44)])
        low = np.searchsorted(self.seeds, seeds[maybe])
        many = np.searchsorted(self.seeds, seeds[maybe], side="right") - low
        seed = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        place = np.repeat(at[maybe], many)
        if not len(seed):
            return
        row = words.document[place]
        order = np.lexsort((place, self.row[seed], row))
        seed, place, row = seed[order], place[order], row[order]
        item = self.row[seed]
        cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(seed)]):
            start, end = self.first[item[a]], self.first[item[a] + 1]
            length = end - start
            reach = np.zeros(length, bool)
            for i in range(TILE_WORDS):
                reach[self.at[seed[a:b]] - start + i] = True
            if reach.sum() < COVERAGE * length:  # tiles lie within what seeds reach
                continue
            # the text's words that seeds reach, with a gap where they part
            near = np.unique(place[a:b][:, None] + np.arange(TILE_WORDS))
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            tiles = string_tiles(self.words[start:end], np.insert(digests[near], gaps, 0), TILE_WORDS)
            coverage = sum(size for _, _, size in tiles) / length
            if coverage >= COVERAGE:
                yield int(row[a]), int(item[a]), coverage, len(tiles), tiles[0][2]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[_Block]:
    """The benchmark in parts of about BLOCK_BYTES, one at a time."""
    items = benchmark.select(F.col(id_col).cast("long").alias("item"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    for part in range(parts):
        yield _Block(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains to 60 percent or more.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words in
    tiles), ``tiles`` and ``longest_tile``. Case and ASCII punctuation are
    ignored. Items under five words, and NULL or empty texts on either side,
    match nothing. Repeated rows give repeated pairs.
    """
    texts, out = id_and_text(docs, id_col, text_col), None
    for block in _blocks(benchmark, item_col, item_text_col):
        def found(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                ids = batch.column("doc").to_pylist()
                rows = [(ids[r], block.ids[i], *rest) for r, i, *rest in block.leaks(batch.column("text"))]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    ["doc_id", "item_id", "coverage", "tiles", "longest_tile"])

        part = texts.mapInArrow(found, "doc_id long, item_id long, coverage double, tiles long, longest_tile long")
        out = part if out is None else out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that contain no benchmark item."""
    for block in _blocks(benchmark, item_col, item_text_col):
        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text_col):
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in block.leaks(batch.column(text_col).fill_null(""))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
