"""Phrases whose words occur together more often than their parts suggest.

Texts are parsed prefix-free: a chunk begins where the digest of the next words
hits a trigger, so equal passages give equal chunks wherever they stand. A chunk
runs on into the next one by one word less than the longest phrase, and only
phrases that begin in its own words count, so each occurrence is counted once.
Each block of texts has a dictionary of its distinct chunks with their frequencies;
phrases are read once per distinct chunk, weighted, and added up by Spark.

Phrases of three words or more are counted only if the two phrases inside them that
are one word shorter may be frequent. That is looked up in a bitmap of fixed size,
which may let rare phrases pass but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from recordflow.llm.frames import checkpointed, small_batches
from recordflow.llm.words import LOWER, read_words, word_digests

#: One of so many word sequences begins a new chunk.
TRIGGER = 8

#: Bytes of text that share a dictionary.
BLOCK_BYTES = 1 << 20

#: The bitmap of frequent phrases has two to this power bits, or 8 MB.
FILTER_BITS = 26

_BREAK = 10  # a line feed stands for every byte that ends a piece
PIECES = LOWER.copy()
PIECES[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _BREAK


def _slices(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """``text[start:end]`` for each pair, as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    out = np.empty(offsets[-1], np.uint8)
    for a in range(0, len(start), 1 << 16):
        part = slice(a, a + (1 << 16))
        shift = np.repeat(start[part] - offsets[:-1][part], (end - start)[part])
        low = offsets[a]
        out[low:low + len(shift)] = text[shift + np.arange(low, low + len(shift))]
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])


def _sequences(digests: np.ndarray, size: int) -> np.ndarray:
    """A digest of the ``size`` words from each word on. The last ones lack words."""
    out = np.zeros(len(digests), np.uint64)
    for i in range(size):
        out[:len(digests) - i] = out[:len(digests) - i] * np.uint64(0x9E3779B97F4A7C15) + digests[i:]
    return out ^ out >> np.uint64(29)


def _bits(sequences: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for each digest."""
    return (sequences * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _chunks(batch: pa.RecordBatch, overlap: int) -> pa.Table:
    """The distinct chunks of a batch of texts: language, words of their own, the text with single spaces, frequency."""
    words = read_words(batch.column("text"), PIECES)
    count = len(words.start)
    # every word followed by one space
    size = words.end - words.start + 1
    after = np.concatenate([[0], np.cumsum(size)])
    spaced = np.append(words.text, np.uint8(32))[np.repeat(words.start - after[:-1], size) + np.arange(after[-1])]
    spaced[after[1:] - 1] = 32

    breaks = np.concatenate([[0], np.cumsum(words.text == _BREAK)])[words.start]
    begins = np.diff(breaks, prepend=-1) != 0
    begins[words.first[:-1][words.counts > 0]] = True
    piece_end = np.append(np.flatnonzero(begins)[1:], count)[np.cumsum(begins) - 1] if count else np.zeros(0, np.int64)

    hit = (_sequences(word_digests(words), overlap) >> np.uint64(40)) % np.uint64(TRIGGER) == 0
    first = np.flatnonzero(begins | hit & (np.arange(count) + overlap < piece_end))
    following = np.append(first[1:], count)[:len(first)]
    last = np.minimum(following + overlap, piece_end[first])
    found = pa.table({"lang": batch.column("lang").take(pa.array(words.document[first])), "own": following - first,
                      "chunk": _slices(spaced, after[first], after[last] - 1)})
    return found.group_by(["lang", "own", "chunk"], use_threads=False).aggregate([([], "count_all")])


def _phrases(chunks: pa.Table, sizes: list[int], frequent: np.ndarray | None) -> pa.Table:
    """Weighted counts of the phrases that begin in the chunks' own words; an empty phrase counts the words."""
    words = read_words(chunks["chunk"])
    chunk, end = words.document, words.first[1:][words.document]
    own = np.asarray(chunks["own"])
    begins = np.flatnonzero(np.arange(len(chunk)) - words.first[:-1][chunk] < own[chunk])
    tables = []
    for size in sizes:
        at = begins[begins + size <= end[begins]]
        if frequent is not None:
            bit = _bits(_sequences(word_digests(words), size - 1))
            known = frequent[bit >> 3] >> (bit & 7) & 1
            at = at[(known[at] & known[at + 1]) == 1]
        tables.append(pa.table({"lang": chunks["lang"].take(pa.array(chunk[at])), "times": np.asarray(chunks["count_all"])[chunk[at]],
                                "phrase": _slices(words.text, words.start[at], words.end[at + size - 1])}))
    if 1 in sizes:
        tables.append(pa.table({"lang": chunks["lang"], "times": np.asarray(chunks["count_all"]) * own,
                                "phrase": pa.array([""] * len(own), pa.string())}))
    found = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("times", "sum")])
    return found.select(["lang", "phrase", "times_sum"]).sort_by("phrase")


def _counts(texts: DataFrame, sizes: list[int], frequent: np.ndarray | None = None) -> DataFrame:
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=BLOCK_BYTES):
            yield from _phrases(_chunks(batch, max(1, sizes[-1] - 1)), sizes, frequent).to_batches(1 << 16)

    return texts.mapInArrow(phrases, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def _filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap with the bits of all given phrases of ``size`` words. Spark builds it; the driver joins its parts."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = read_words(batch.column("phrase"))
            yield pa.RecordBatch.from_arrays([pa.array(_bits(_sequences(word_digests(words), size))[words.first[:-1]])], ["bit"])

    parts = (phrases.select("phrase").where(F.size(F.split("phrase", " ")) == size).mapInArrow(bits, "bit long")
             .groupBy(F.shiftright("bit", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")))
    found = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part, held in parts.collect():
        found[part << 12:(part + 1) << 12] = np.frombuffer(held, np.uint8)
    return found


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, *, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``times`` of all sequences of up to ``longest`` words that occur ``least`` times or more.

    A to Z count as lower case. Words are separated by spaces and tabs; no phrase crosses one of ``.,;:!?`` or a
    line break. The phrase ``''`` stands for the number of words. NULL texts count as empty, a NULL language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    often = (F.col("phrase") == "") | (F.col("times") >= least)
    found = checkpointed(_counts(texts, [1, 2][:longest]).where(often))
    for size in range(3, longest + 1):
        found = found.unionByName(checkpointed(_counts(texts, [size], _filter(found, size - 1)).where(often)))
    return found


def _parts(phrase, size):
    """All sequences of two words or more inside a phrase of ``size`` words, but for itself."""
    words = F.split(phrase, " ")
    of_size = lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), of_size))


def collocations(docs: DataFrame, *, longest: int = 3, least: int = 10, top: int = 2000, inside_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two at each word; with ``l`` and ``r``
    occurrences of the two parts the cut scores ``floor(1000000 * a * a / (l * r))``, and the lowest score counts (of
    equal ones, that of the earliest cut). Phrases found inside a longer one that occurs at least ``inside_percent``
    percent as often are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of words of the language. Ties are
    ranked by ``a``, then by the phrase's bytes. Texts without such phrases, and empty tables, add no rows. Counts are
    exact up to 10^15.
    """
    known = frequent_phrases(docs, longest, least, text_col=text_col, lang_col=lang_col)
    size = F.size(F.split("phrase", " "))
    candidates = known.select("lang", "phrase", F.col("times").alias("a"), size.alias("size")).where("size > 1")

    part = lambda name, times: known.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    exact = lambda name, digits: F.col(name).cast(f"decimal({digits},0)")
    cuts = (candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"),
                          "rest": F.expr("substring_index(phrase, ' ', cut - size)")})
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("above", exact("a", 15) * exact("a", 15) * F.lit(1000000).cast("decimal(7,0)"))
            .withColumn("below", exact("l", 19) * exact("r", 18)))
    scored = (cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))

    longer = (candidates.where("size > 2").select("lang", "a", F.explode(_parts(F.col("phrase"), F.col("size"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    alone = (scored.join(longer, ["lang", "phrase"], "left")
             .where(F.coalesce(F.col("around") * 100 < F.col("a") * inside_percent, F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(known.where("phrase = ''").select("lang", F.col("times").alias("n")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
