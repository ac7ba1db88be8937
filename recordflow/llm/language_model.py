"""Log probabilities of whole texts under a hashed maximum-entropy model.

The words fall into classes by their endings, and each class into cells. A token's
probability is that of its class given the tokens before it, times that of its
cell given its class and the same tokens, times its share of the cell. The first
two factors are softmaxes over hashed features of the previous word and the word
before it, on top of how often each class and cell occurs at all. Tasks take gradient
steps on their own documents from common weights, the changes are averaged, and the
next round goes on from there. The shares come from counts of all training words,
which lie in blocks and grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from recordflow.llm.frames import SLICE_BYTES, checkpointed, id_and_text, small_batches, text_groups
from recordflow.llm.packed import pack, pack_sorted, range_cuts, unpack, unpack_sorted
from recordflow.llm.words import LOWER, _mixed, read_words, word_digests

#: The last class holds the end of a text alone. The low bits of a digest are a token's class, then its cell within it.
CLASSES = CELLS = 32
_END = np.uint64(0x5851F42D4C957F00 | CLASSES - 1)

#: Rows of the weight table for the class: the previous word, the class pair and the skipped word;
#: and for the cell: the previous word with the class, and the skipped word with the class.
PREVIOUS, PAIRS, SKIPPED = 4096, CLASSES * CLASSES, 2048
PREVIOUS_CELL, SKIPPED_CELL = 16384, 4096
FEATURES = PREVIOUS + PAIRS + SKIPPED + PREVIOUS_CELL + SKIPPED_CELL

#: Tokens per gradient step, and rounds of averaging. Each round reads its own share of the documents.
STEP_TOKENS, ROUNDS = 1 << 16, 3


def read_tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all tokens, one end after each text's words, and where each text's begin.

    The low bits of a digest are the token's class.
    """
    words = read_words(texts, LOWER)
    last = words.text[words.end - 1].astype(np.uint64)
    before = words.text[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    ending = (last * np.uint64(37) + before * np.uint64(101)) % np.uint64(CLASSES - 1)
    digests = word_digests(words) & ~np.uint64(CLASSES - 1) | ending
    return np.insert(digests, words.first[1:], _END), words.first + np.arange(len(words.first))


def _before(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, and the one before that."""
    one, two = np.zeros_like(tokens), np.zeros_like(tokens)  # 0 before the start of a text
    one[1:], two[2:] = tokens[:-1], tokens[:-2]
    starts = first[:-1]
    one[starts] = two[starts] = 0
    second = starts + 1
    two[second[second < len(tokens)]] = 0
    return one, two


def _features(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three rows of the weight table for each token's class and two for its cell; the class; the cell."""
    low = np.uint64(CLASSES - 1)
    kind, cell = (tokens & low).astype(np.int64), (tokens // np.uint64(CLASSES) % np.uint64(CELLS)).astype(np.int64)
    one, two = _before(tokens, first)
    inner = lambda word, rows: _mixed((word & ~low) + tokens % np.uint64(CLASSES)) % np.uint64(rows)
    sizes = np.cumsum([0, PREVIOUS, PAIRS, SKIPPED, PREVIOUS_CELL])
    rows = np.stack([(one >> np.uint64(20)) % np.uint64(PREVIOUS), (one & low) * np.uint64(CLASSES) + (two & low),
                     (two >> np.uint64(20)) % np.uint64(SKIPPED), inner(one, PREVIOUS_CELL), inner(two, SKIPPED_CELL)])
    return (rows.astype(np.int32) + sizes[:, None].astype(np.int32)), kind, cell


def _logs(weights: np.ndarray, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Natural log probability of every outcome for each token."""
    out = np.broadcast_to(prior, (rows.shape[1], prior.shape[-1])).copy()
    for feature in rows:
        out += weights[feature]
    out -= out.max(axis=1, keepdims=True)
    out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
    return out


@dataclass(frozen=True)
class Priors:
    """How likely each class is, and each cell within its class, without regard to the words before."""

    kinds: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, used: np.ndarray) -> Priors:
        """From the training tokens of each class (rows) and cell. The end of a text has its class for itself."""
        logs = lambda n: np.log(n + 0.5) - np.log((n + 0.5).sum(axis=-1, keepdims=True))
        cells = logs(used).astype(np.float32)
        cells[-1] = -50
        cells[-1, int(_END) // CLASSES % CELLS] = 0
        return cls(logs(used.sum(axis=1)).astype(np.float32), cells)


def place_logs(weights: np.ndarray, priors: Priors, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's class and cell after the tokens before it."""
    rows, kind, cell = _features(tokens, first)
    out = np.empty(len(tokens))
    for a in range(0, len(tokens), STEP_TOKENS):
        part = slice(a, a + STEP_TOKENS)
        at = np.arange(len(kind[part]))
        out[part] = _logs(weights, rows[:3, part], priors.kinds)[at, kind[part]]
        out[part] += _logs(weights, rows[3:, part], priors.cells[kind[part]])[at, cell[part]]
    return out


def _steps(weights: np.ndarray, priors: Priors, tokens: np.ndarray, first: np.ndarray) -> None:
    """Gradient steps over the tokens, in place; each row moves by the mean of its own errors."""
    rows, kind, cell = _features(tokens, first)
    for a in range(0, len(tokens), STEP_TOKENS):
        part = slice(a, a + STEP_TOKENS)
        for features, true, prior in ((rows[:3, part], kind[part], priors.kinds), (rows[3:, part], cell[part], priors.cells[kind[part]])):
            error = -np.exp(_logs(weights, features, prior))
            error[np.arange(len(true)), true] += 1
            for feature in features:
                order = np.argsort(feature, kind="stable")
                ordered = feature[order]
                start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                count = np.diff(start, append=len(ordered)).astype(np.float32)
                weights[ordered[start]] += np.add.reduceat(error[order], start, axis=0) * (2 / (count + 20))[:, None]


def _trained(texts: DataFrame, priors: Priors) -> np.ndarray:
    """Weights after all rounds, over all rows of ``texts``."""
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for number in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            own, seen = weights.copy(), 0
            for batch in small_batches(batches):
                tokens, first = read_tokens(batch.column("text"))
                _steps(own, priors, tokens, first)
                seen += len(tokens)
            parts = np.split((own - weights).astype(np.float16), 8)
            yield pa.RecordBatch.from_arrays([pa.array(range(8), pa.int32()), pa.array([seen] * 8, pa.int64()),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "seen", "change"])

        def mean(batches: pa.Table) -> pa.Table:
            total, seen = 0.0, batches["seen"].to_pylist()
            for change, n in zip(batches["change"], seen):
                total += np.frombuffer(change.as_py(), np.float16).astype(np.float64) * n
            return pa.table({"part": batches["part"][:1], "mean": pa.array([(total / max(sum(seen), 1)).astype("<f4").tobytes()], pa.binary())})

        share = texts.where(F.pmod(F.xxhash64("doc", "text"), F.lit(ROUNDS)) == number).select("text")
        parts = (share.mapInArrow(learn, "part int, seen long, change binary").where("seen > 0")
                 .groupBy("part").applyInArrow(mean, "part int, mean binary").orderBy("part").collect())
        if parts:
            weights = weights + np.frombuffer(b"".join(p["mean"] for p in parts), "<f4").reshape(FEATURES, CLASSES)
    return weights


def _counted(blocks: int):
    def count(texts: pa.Table) -> pa.Table:
        """Distinct tokens of a group and how often its training texts have them, cut into blocks."""
        tokens, first = read_tokens(texts["text"])
        learned = np.repeat(~texts["held_out"].to_numpy(), np.diff(first))
        distinct, which = np.unique(tokens, return_inverse=True)
        counts = np.bincount(which[learned], minlength=len(distinct)).astype(np.uint64)
        cuts = range_cuts(distinct, blocks)
        return pa.table({
            "block": pa.array(range(blocks), pa.int32()), "sender": pa.array([texts["group"][0].as_py()] * blocks, pa.int32()),
            "tokens": pa.array([pack_sorted(distinct[x:y]) for x, y in zip(cuts, cuts[1:])], pa.binary()),
            "counts": pa.array([pack(counts[x:y]) for x, y in zip(cuts, cuts[1:])], pa.binary())})
    return count


def _summed(sent: pa.Table) -> pa.Table:
    """For one block: counts over all groups, for each sender, and totals by class and cell on one row."""
    values = [unpack_sorted(x.as_py()) for x in sent["tokens"]]
    counts = np.concatenate([unpack(x.as_py()) for x in sent["counts"]])
    distinct, which = np.unique(np.concatenate(values), return_inverse=True)
    total = np.bincount(which, counts, minlength=len(distinct)).astype(np.uint64)
    place = (distinct % np.uint64(CLASSES * CELLS)).astype(np.int64)
    stats = [np.bincount(place, x, minlength=CLASSES * CELLS).astype(np.int64).tolist() for x in (total, total > 0)]
    rest = [None] * (len(values) - 1)
    return pa.table({
        "group": sent["sender"], "block": sent["block"],
        "counts": pa.array([pack(x) for x in np.split(total[which], np.cumsum([len(v) for v in values])[:-1])], pa.binary()),
        "used": pa.array([stats[0], *rest], pa.list_(pa.int64())), "known": pa.array([stats[1], *rest], pa.list_(pa.int64()))})


def language_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    group_bytes: int = SLICE_BYTES) -> DataFrame:
    """Score every row; rows where ``held_out`` is true are scored but not learned from.

    Tokens are the words of a text with A-Z in lower case, and one end. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under word frequencies
    with 0.5 added to each count) and ``score`` (log10 probability under the model).

    NULL and empty texts are an end alone. A NULL ``held_out`` counts as false.
    Repeated rows are learned from and scored each.
    """
    texts = id_and_text(docs, id_col, text_col, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    groups = text_groups(texts, group_bytes)
    grouped = texts.withColumn("group", F.pmod(F.xxhash64("doc", "text"), F.lit(groups)).cast("int"))
    answers = checkpointed(
        grouped.groupBy("group").applyInArrow(_counted(groups), "block int, sender int, tokens binary, counts binary")
        .groupBy("block").applyInArrow(_summed, "group int, block int, counts binary, used array<long>, known array<long>"))
    totals = (answers.where("used IS NOT NULL").select(F.posexplode(F.arrays_zip("used", "known")).alias("place", "n"))
              .groupBy("place").agg(F.sum("n.used").alias("used"), F.sum("n.known").alias("known")).collect())
    used, known = np.zeros(CLASSES * CELLS), np.zeros(CLASSES * CELLS)
    for row in totals:
        used[row["place"]], known[row["place"]] = row["used"], row["known"]
    priors = Priors.of(used.reshape(CELLS, CLASSES).T)
    weights = _trained(texts.where("NOT held_out"), priors)

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, first = read_tokens(texts["text"])
        distinct, which = np.unique(tokens, return_inverse=True)
        count = np.concatenate([unpack(x.as_py()) for x in answers.sort_by("block")["counts"]]).astype(np.float64)
        share = np.log10(count + 0.5)
        within = share - np.log10(used + 0.5 * (known + 1))[(distinct % np.uint64(CLASSES * CELLS)).astype(np.int64)]
        base = share - np.log10(used.sum() + 0.5 * (known.sum() + 1))
        n, rows = np.diff(first), len(texts)
        add = lambda x: np.add.reduceat(x.astype(np.float64), first[:-1])
        return pa.table({
            "doc_id": texts["doc"], "held_out": texts["held_out"], "n_tokens": pa.array(n, pa.int64()),
            "n_known": pa.array(add((count > 0)[which]).astype(np.int64)),
            "train_tokens": pa.array(np.full(rows, int(used.sum()), np.int64)), "base_score": pa.array(add(base[which])),
            "score": pa.array(add(within[which]) + add(place_logs(weights, priors, tokens, first)) / np.log(10))})

    answers = answers.select(F.col("group").alias("to_group"), "block", "counts")
    return grouped.groupBy("group").cogroup(answers.groupBy("to_group")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
