"""Repeated passages, found by a relative Lempel-Ziv parse of every document.

The reference of the parse is the corpus itself: an index of all phrases of
``phrase_words`` words, in blocks by digest. Documents travel in groups. Each
group sends its distinct phrases to the blocks, each block answers which of
them an earlier document has, and the group then parses its texts: a factor
starts at a known phrase and grows while the next phrase is known too. Where a
factor ends, the phrases across its end are looked up as well, so a passage that
continues in another source is not missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from recordflow.llm.frames import SLICE_BYTES, id_and_text, text_groups
from recordflow.llm.packed import pack, pack_sorted, range_cuts, unpack, unpack_sorted
from recordflow.llm.words import SPACE, Words, read_words, sequence_digests, word_digests

_NO_ID = (1 << 63) - 1


def _phrases(texts: pa.Table, length: int):
    """The words of one group, its phrases, and the distinct ones with the smallest id that has each.

    The table must be in order of ``doc``.
    """
    words = read_words(texts["text"])
    digests, at = sequence_digests(word_digests(words), words.first, length)
    doc = texts["doc"].fill_null(_NO_ID).to_numpy()[words.document[at]]
    distinct, seen, which = np.unique(digests, return_index=True, return_inverse=True)
    return words, at, doc, distinct, doc[seen], which


def _sent(length: int, blocks: int):
    def send(texts: pa.Table) -> pa.Table:
        group = texts["group"][0].as_py()
        *_, distinct, doc, _ = _phrases(texts.sort_by("doc"), length)
        cuts = range_cuts(distinct, blocks)
        parts = [(b, x, y) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
        return pa.table({
            "block": pa.array([b for b, _, _ in parts], pa.int32()),
            "sender": pa.array([group] * len(parts), pa.int32()),
            "phrases": pa.array([pack_sorted(distinct[x:y]) for _, x, y in parts], pa.binary()),
            "docs": pa.array([pack(doc[x:y].view(np.uint64)) for _, x, y in parts], pa.binary())})
    return send


def _answered(sent: pa.Table) -> pa.Table:
    """For one block of the index: which phrases of each sender have an earlier document elsewhere."""
    phrases = [unpack_sorted(x.as_py()) for x in sent["phrases"]]
    docs = np.concatenate([unpack(x.as_py()) for x in sent["docs"]]).view(np.int64)
    every = np.concatenate(phrases)
    order = np.argsort(every, kind="stable")
    ordered = every[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.repeat(np.minimum.reduceat(docs[order], start), np.diff(start, append=len(every)))
    earlier = np.empty(len(every), bool)
    earlier[order] = least < docs[order]
    parts = np.split(earlier, np.cumsum([len(p) for p in phrases])[:-1])
    return pa.table({"group": sent["sender"], "block": sent["block"],
                     "known": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def factor_spans(known: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that factors cover, from the ascending starts of known phrases.

    A factor runs from its first phrase to the end of the last phrase in a row;
    factors that overlap, since a phrase across a boundary is known, join.
    """
    if not len(known):
        return known, known
    new = np.flatnonzero(np.diff(known) >= length) + 1
    return known[np.concatenate([[0], new])], known[np.concatenate([new - 1, [-1]])] + length


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words with ``keep``, joined by one space."""
    text = np.concatenate([words.text, np.zeros(1, np.uint8)])
    text[SPACE[text]] = 32
    mark = np.zeros(len(words.text) + 2, np.int8)
    kept = np.flatnonzero(keep)
    doc = words.document[kept]
    last = np.ones(len(kept), bool)
    last[:-1] = doc[1:] != doc[:-1]
    mark[words.start[kept]] += 1
    mark[words.end[kept] + ~last] -= 1
    inside = np.cumsum(mark[:-1], dtype=np.int8) > 0
    size = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    return pa.LargeStringArray.from_buffers(
        len(words.offsets) - 1, pa.py_buffer(size[words.offsets]), pa.py_buffer(text[inside].tobytes()))


def _parsed(length: int, blocks: int):
    def parse(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.sort_by("doc")
        words, at, doc, distinct, first_doc, which = _phrases(texts, length)
        elsewhere = np.zeros(len(distinct), bool)
        cuts = range_cuts(distinct, blocks)
        for block, known in zip(answers["block"].to_pylist(), answers["known"].to_pylist()):
            a, b = cuts[block], cuts[block + 1]
            elsewhere[a:b] = np.unpackbits(np.frombuffer(known, np.uint8), count=b - a)
        known = at[elsewhere[which] | (first_doc[which] < doc)]
        # starts in different texts are parted even when the texts touch
        row = words.document[known]
        start, end = factor_spans(known + row * length, length)
        of = row[np.searchsorted(known + row * length, start)]
        start, end = start - of * length, end - of * length
        keep = np.cumsum(np.bincount(start, minlength=len(words.start) + 1)
                         - np.bincount(end, minlength=len(words.start) + 1))[:-1] == 0
        spans = pa.StructArray.from_arrays(
            [pa.array(start - words.first[of], pa.int64()), pa.array(end - start, pa.int64())], ["start", "length"])
        return pa.table({
            "doc_id": texts["doc"], "n_words": pa.array(words.counts, pa.int64()),
            "spans": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), spans),
            "kept_text": kept_texts(words, keep).cast(pa.string())})
    return parse


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      phrase_words: int = 13, group_bytes: int = SLICE_BYTES) -> DataFrame:
    """Passages of at least ``phrase_words`` words that a document with a smaller id has too.

    Returns a row per input row: ``doc_id``, ``n_words``, ``spans`` (start and
    length in words) and ``kept_text``, the words outside the spans joined by
    one space. Each phrase is judged on the input, not on what is left.

    NULL and empty texts have no words and an empty ``kept_text``; texts shorter
    than a phrase are kept whole. A NULL id counts as larger than any other.
    Rows repeated under one id are not earlier than each other, so both stay.
    """
    texts = id_and_text(docs, id_col, text_col)
    groups = text_groups(texts, group_bytes)
    texts = texts.withColumn("group", F.pmod(F.xxhash64("doc", "text"), F.lit(groups)).cast("int"))
    sent = texts.groupBy("group").applyInArrow(
        _sent(phrase_words, groups), "block int, sender int, phrases binary, docs binary")
    answers = sent.groupBy("block").applyInArrow(_answered, "group int, block int, known binary")
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _parsed(phrase_words, groups),
        "doc_id long, n_words long, spans array<struct<start: long, length: long>>, kept_text string")
