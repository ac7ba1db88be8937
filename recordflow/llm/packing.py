"""Packing tokenized documents into fixed windows with a steady mixture of sources.

Deficit round-robin: every window credits each source its share of the window's
tokens. The source with the largest credit goes next and takes no more than that
credit, so a long document continues in the next windows while other sources
keep their place. What a source got too little or too much of is carried to the
next window. Documents travel in lanes that are packed side by side; each lane
starts with credit that the lanes before it leave over.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from recordflow.llm.frames import SLICE_BYTES, id_and_text, text_groups
from recordflow.llm.words import SPACE, Words, text_bytes, word_digests

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space beyond ASCII, as UTF-8, and the ASCII controls that count as white space there.
_OTHER_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80|\xe2\x81\x9f|\xe3\x80\x80")


#: A source's turn places at least so many tokens, so that small sources are not cut to crumbs.
LEAST_PIECE = 128


def read_tokenizer(path: str) -> CorpusTokenizer:
    """The tokenizer of a byte-level BPE file, special strings included."""
    file = Tokenizer.from_file(path)
    vocabulary = file.get_vocab(with_added_tokens=False)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if all(c in byte for c in token)}
    return CorpusTokenizer(ranks, {token.content: i for i, token in file.get_added_tokens_decoder().items()})


class CorpusTokenizer:
    """Encodes many texts at once, each distinct piece between single spaces only once.

    ``special`` has strings that are one token wherever a text holds them. They
    may not contain white space.
    """

    def __init__(self, ranks: dict[bytes, int], special: Mapping[str, int]):
        if any(len(token.split()) != 1 or token != token.strip() for token in special):
            raise ValueError("special strings with white space are not supported")
        self.ranks, self.special = ranks, dict(special)
        every = ranks | {token.encode(): i for token, i in special.items()}
        self.size = np.zeros(max(every.values()) + 1, np.int64)
        self.size[list(every.values())] = [len(token) for token in every]

    def __reduce__(self):
        sizes, ids = np.array([len(t) for t in self.ranks], np.uint16), np.array(list(self.ranks.values()), np.uint32)
        return _worker_tokenizer, (b"".join(self.ranks), sizes.tobytes(), ids.tobytes(), tuple(self.special.items()))

    @functools.cached_property
    def encoding(self) -> tiktoken.Encoding:
        """Built where it is first used, once for all tasks of a Python worker."""
        return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)

    def _encoded(self, text: bytes) -> list[int]:
        return self.encoding.encode(text.decode(), allowed_special="all")

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and where each text's begin.

        A single space between two other characters always starts a token, so
        the text may be cut before it.
        """
        text, offsets = text_bytes(texts)
        if not len(text):
            return np.zeros(0, np.uint16), np.zeros(len(offsets), np.int64)
        data, solid = text.tobytes(), ~SPACE[text]
        if _OTHER_SPACE.search(data):
            solid &= (text > 31) & (text < 128)
        cut = np.zeros(len(text) + 1, bool)
        cut[1:-2] = solid[:-2] & (text[1:-1] == 32) & solid[2:]
        cut[offsets] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(text))
        pieces = Words(text, offsets, start, end, np.searchsorted(start, offsets))
        _, first, which = np.unique(word_digests(pieces), return_index=True, return_inverse=True)
        start, end = start[first], end[first]
        # these can be encoded in a row: each starts with a single space and ends in something else
        plain = (text[start] == 32) & solid[np.minimum(start + 1, len(text) - 1)] & solid[end - 1] & (end - start > 1)
        row, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
        tokens = self._encoded(b"".join([data[a:b] for a, b in zip(start[row].tolist(), end[row].tolist())]))
        tokens = np.array(tokens, np.uint32)
        ends = np.searchsorted(np.cumsum(self.size[tokens]), np.cumsum(end[row] - start[row])) + 1
        others = [self._encoded(data[start[i]:end[i]]) for i in rest.tolist()]
        count, at = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        count[row], at[row] = np.diff(ends, prepend=0), np.append(0, ends[:-1])[:len(row)]
        count[rest] = [len(o) for o in others]
        at[rest] = len(tokens) + np.cumsum(count[rest]) - count[rest]
        tokens = np.concatenate([tokens, np.array([t for o in others for t in o], np.uint32)])
        count, at = count[which], at[which]
        total = np.concatenate([[0], np.cumsum(count)])
        return tokens[np.repeat(at - total[:-1], count) + np.arange(total[-1])], total[pieces.first]


@functools.lru_cache(maxsize=1)
def _worker_tokenizer(tokens: bytes, sizes: bytes, ids: bytes, special: tuple) -> CorpusTokenizer:
    """The tokenizer sent to a worker, which keeps it for later tasks instead of building it again."""
    end = np.cumsum(np.frombuffer(sizes, np.uint16), dtype=np.int64).tolist()
    return CorpusTokenizer({tokens[a:b]: i for a, b, i in zip([0, *end], end, np.frombuffer(ids, np.uint32).tolist())},
                           dict(special))


def fill_windows(sizes: Mapping[str, list[int]], share: Mapping[str, float], credit: Mapping[str, float],
                 window: int) -> list[tuple[str, int, int, int, int, int]]:
    """Pieces (source, document of that source, start, length, window, offset) that hold every token once.

    ``sizes`` has the lengths of each source's documents in order. While all
    sources last, each gets its share of every window to within
    ``LEAST_PIECE`` tokens per source. Sources that run out leave their part of
    the windows to the others. Of the ``credit`` to start with, at most a quarter of
    a window is paid back.
    """
    at = {s: [0, 0] for s in sizes if sizes[s]}  # next document and its tokens already placed
    carried = sum(abs(credit.get(s, 0.0)) for s in at)
    part = min(1.0, window / 4 / carried) if carried else 0.0
    credit = {s: credit.get(s, 0.0) * part for s in at}

    def spread(tokens: float) -> None:
        """Credit the sources that still have documents, by their shares."""
        whole = sum(share.get(s, 0.0) for s in at)
        for s in at:
            credit[s] += tokens * (share.get(s, 0.0) / whole if whole else 1 / len(at))

    spread(-sum(credit.values()))  # so that all credit always adds up to the room in the window
    pieces, number = [], 0
    while at:
        spread(window)
        filled = 0
        while at and filled < window:
            source = max(at, key=credit.__getitem__)
            place = at[source]
            document, start = place
            owed = max(math.ceil(credit[source]), LEAST_PIECE)
            length = min(sizes[source][document] - start, window - filled, owed)
            pieces.append((source, document, start, length, number, filled))
            filled += length
            credit[source] -= length
            place[1] += length
            if place[1] == sizes[source][document]:
                place[:] = document + 1, 0
                if place[0] == len(sizes[source]):
                    del at[source]
                    spread(credit.pop(source))
        number += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer: CorpusTokenizer, window: int = 1024, end_id: int = 0,
                   mixture: Mapping[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", lane_bytes: int = SLICE_BYTES) -> DataFrame:
    """Every token of every document in one piece of one window.

    A document is its text's tokens and ``end_id``. Returns a row per piece:
    ``doc_id``, ``source``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the window. Only the last window of a
    lane of about ``lane_bytes`` of text may stay short.

    ``mixture`` gives the target share of tokens per source; without it, sources
    keep their share of the corpus. NULL and empty texts have ``end_id`` alone, a
    NULL source is a source of its own, and repeated rows are packed each.
    """
    texts = id_and_text(docs, id_col, text_col, F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    lanes = text_groups(texts, lane_bytes)
    texts = texts.withColumn("lane", F.pmod(F.xxhash64("doc", "text"), F.lit(lanes)).cast("int"))
    supply = texts.groupBy("lane", "source").agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
    if mixture:
        given = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        share = F.coalesce(F.element_at(given, F.col("source")), F.lit(0.0)) / sum(mixture.values())
    else:
        total = supply.groupBy("source").agg(F.sum("bytes").alias("of_source"))
        whole = total.agg(F.sum("of_source").alias("of_all"))
        supply = supply.join(total, "source").join(F.broadcast(whole))  # one row
        share = F.col("of_source") / F.col("of_all")
    lane_total = supply.groupBy("lane").agg(F.sum("bytes").alias("of_lane"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    credits = (supply.withColumn("share", share).join(lane_total, "lane")
               .withColumn("credit", F.coalesce(F.sum(F.col("share") * F.col("of_lane") - F.col("bytes")).over(before), F.lit(0.0)))
               .select(F.col("lane").alias("to_lane"), F.col("source").alias("name"), "share", "credit", "of_lane"))

    def packed(texts: pa.Table, credits: pa.Table) -> pa.Table:
        texts = texts.sort_by([("doc", "ascending"), ("text", "ascending")])
        ids, first = tokenizer.encode(texts["text"])
        names, lane = texts["source"].to_pylist(), texts["lane"][0].as_py()
        rows: dict[str, list[int]] = {}
        for i, name in enumerate(names):
            rows.setdefault(name, []).append(i)
        size = (np.diff(first) + 1).tolist()
        per_byte = sum(size) / credits["of_lane"][0].as_py()  # credits count bytes until here
        source = credits["name"].to_pylist()
        pieces = fill_windows({s: [size[i] for i in r] for s, r in rows.items()},
                              dict(zip(source, credits["share"].to_pylist())),
                              {s: c * per_byte for s, c in zip(source, credits["credit"].to_pylist())}, window)
        stop, doc, out = np.array([end_id], "<u4"), texts["doc"].to_pylist(), []
        for name, document, start, length, number, offset in pieces:
            row = rows[name][document]
            part = ids[first[row] + start:min(first[row] + start + length, first[row + 1])].astype("<u4")
            if len(part) < length:
                part = np.concatenate([part, stop])
            out.append((doc[row], name, start, length, part.tobytes(), size[row], (lane << 32) + number, offset))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                        ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return texts.groupBy("lane").cogroup(credits.groupBy("to_lane")).applyInArrow(
        packed, "doc_id long, source string, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")
