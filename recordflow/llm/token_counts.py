"""Token counts of whole texts under a unigram model, without encoding them.

The distinct words of a slice of texts go into a trie. For every node, from the
root down, the best segmentation of its prefix is computed once from those of
its ancestors, so words share the work of their common beginnings. A word's last
node then holds its token count, and a text has the sum over its words. Long
words share little, so they are searched one after another instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from recordflow.llm.frames import id_and_text, small_batches
from recordflow.llm.words import read_words, word_digests

#: Marks the start of a word in the vocabulary.
WORD_START = "▁".encode()

#: Words of more bytes stay out of the trie.
TRIE_BYTES = 96

#: Bytes of long words whose pieces are looked up at a time.
BLOCK_BYTES = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> dict[bytes, float]:
    """The pieces of a sentencepiece vocabulary with their log probabilities.

    The file ranks pieces by usefulness without probabilities, so these follow
    Zipf's law: a piece is as likely as one over its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = np.log(sum(1 / r for r in range(1, len(usable) + 1)))
    return {model.id_to_piece(i).encode(): -float(np.log(rank) + total) for rank, i in enumerate(usable, 1)}


class UnigramCounter:
    """Counts tokens of words; a byte that no piece covers is a token of its own."""

    def __init__(self, pieces: dict[bytes, float]):
        keys = np.array([self._digest(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array(list(pieces.values()))[order]
        self.longest = max(map(len, pieces), default=1)
        self.hint = np.zeros(1 << 22, bool)
        self.hint[self._slot(keys)] = True
        self.byte_score = min(pieces.values(), default=0.0) - 10.0
        self.root = [(0.0, 0, np.uint64(0))]  # score, tokens and digest of each prefix of the word start

        for n in range(1, len(WORD_START) + 1):
            options = [(self.root[n - 1][0] + self.byte_score, self.root[n - 1][1] + 1)]
            options += [(self.root[n - k][0] + pieces[WORD_START[n - k:n]], self.root[n - k][1] + 1)
                        for k in range(1, n + 1) if WORD_START[n - k:n] in pieces]
            best = max(options, key=lambda o: (o[0], -o[1]))
            self.root.append((*best, np.uint64(self._digest(WORD_START[:n]))))

    @staticmethod
    def _digest(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * _BASE) >> np.uint64(42)

    def _known(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which digests are those of pieces, and of which."""
        maybe = np.flatnonzero(self.hint[self._slot(digests)])
        at = np.minimum(np.searchsorted(self.keys, digests[maybe]), len(self.keys) - 1)
        real = self.keys[at] == digests[maybe]
        return maybe[real], at[real]

    def count(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of the distinct words text[start:end]."""
        tokens, long = np.zeros(len(start), np.int64), end - start > TRIE_BYTES
        tokens[~long] = self._count_short(text, start[~long], end[~long])
        if long.any():
            tokens[long] = self._count_long(text, start[long], end[long])
        return tokens

    def _pieces_within(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, size and score of every piece in ``part``, by end and size."""
        values = part.astype(np.uint64) + np.uint64(1)
        digests, found = np.zeros(len(part) + 1, np.uint64), []
        for size in range(1, min(self.longest, len(part)) + 1):
            digests = digests[:-1] * _BASE + values[size - 1:]
            start, piece = self._known(digests)
            found.append((start + size, np.full(len(start), size), self.scores[piece]))
        end, size, score = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        return end[order], size[order], score[order]

    def _count_long(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[int]:
        """Tokens of each word; the time grows with the bytes, however long a word is."""
        head = np.array([256, *WORD_START], np.uint16)  # no piece has the value 256, so none spans two words
        stream = np.concatenate([x for a, b in zip(start, end) for x in (head, text[a:b])])
        after = np.cumsum(end - start + len(head))
        begins, tokens = set((after - (end - start) - len(head) + 1).tolist()), []
        ends = set(after.tolist())
        scores, tallies = [0.0], [0]  # of the best segmentation up to each byte, from ``low`` on
        low = 0
        for a in range(0, len(stream), BLOCK_BYTES):
            keep = min(self.longest, a)
            scores, tallies, low = scores[a - keep - low:], tallies[a - keep - low:], a - keep
            found = self._pieces_within(stream[low:a + BLOCK_BYTES])
            new = np.searchsorted(found[0], keep, "right")
            pieces = zip(*(x[new:].tolist() for x in found))
            at, size, value = next(pieces, (0, 0, 0.0))
            for i in range(keep + 1, min(len(stream) - low, keep + BLOCK_BYTES) + 1):
                score, tally = scores[-1] + self.byte_score, tallies[-1] + 1
                while at == i:
                    other, fewer = scores[i - size] + value, tallies[i - size] + 1
                    if other > score or other == score and fewer < tally:
                        score, tally = other, fewer
                    at, size, value = next(pieces, (0, 0, 0.0))
                if low + i in begins:
                    score, tally = 0.0, 0
                elif low + i in ends:
                    tokens.append(tally)
                scores.append(score)
                tallies.append(tally)
        return tokens

    def _count_short(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        tokens = np.full(len(start), self.root[-1][1], np.int64)
        # for each depth: score, tokens, digest and parent of its nodes
        levels = [(np.array([s]), np.array([t]), np.array([d], np.uint64), np.zeros(1, np.int64)) for s, t, d in self.root]
        active, node, power = np.arange(len(start)), np.zeros(len(start), np.int64), [np.uint64(1)]
        for _ in range(self.longest):
            power.append(np.uint64(int(power[-1]) * int(_BASE) & 0xFFFFFFFFFFFFFFFF))
        depth = 0
        while True:
            longer = end[active] - start[active] > depth
            active, node = active[longer], node[longer]
            if not len(active):
                return tokens
            byte = text[start[active] + depth]
            edges, node = np.unique(node * 256 + byte, return_inverse=True)
            parent = edges >> 8
            digest = levels[-1][2][parent] * _BASE + (edges & 255).astype(np.uint64) + np.uint64(1)
            score, tally = levels[-1][0][parent] + self.byte_score, levels[-1][1][parent] + 1
            above = parent
            for size in range(1, min(self.longest, len(levels)) + 1):
                level = levels[-size]
                piece = digest - level[2][above] * power[size]
                maybe, at = self._known(piece)
                other, fewer = level[0][above[maybe]] + self.scores[at], level[1][above[maybe]] + 1
                better = (other > score[maybe]) | ((other == score[maybe]) & (fewer < tally[maybe]))
                score[maybe[better]], tally[maybe[better]] = other[better], fewer[better]
                above = level[3][above]
            levels.append((score, tally, digest, parent))
            tokens[active] = tally[node]
            depth += 1


def token_counts(docs: DataFrame, pieces: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Words are separated by ASCII white space, and each begins with the
    vocabulary's word mark. NULL and empty texts have no tokens.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(pieces)
        for batch in small_batches(batches, limit=32 << 20):  # larger slices share more words
            words = read_words(batch.column("text"))
            counts = words.counts
            _, first, which = np.unique(word_digests(words), return_index=True, return_inverse=True)
            tokens = counter.count(words.text, words.start[first], words.end[first])[which]
            total = np.bincount(words.document, tokens, minlength=len(counts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(total)], ["doc_id", "n_words", "n_tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(counted, "doc_id long, n_words long, n_tokens long")
