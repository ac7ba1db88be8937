"""Toxic texts, told by how well two zstandard dictionaries compress them.

One dictionary holds frequent words of ordinary text. The other holds the same
words and, before them, the words that set toxic text apart. Every window of a
text is compressed with both: a window is suspicious when the toxic dictionary
saves bytes. The shared part of the dictionaries keeps other savings equal.
Thresholds on the saved bytes are calibrated by a logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from recordflow.llm.frames import checkpointed, id_and_text, small_batches
from recordflow.llm.words import LOWER, PLAIN, read_words, sequence_digests, word_digests

#: Words per window, and the compression levels of the first and the second look.
WINDOW_WORDS, FIRST_LEVEL, SECOND_LEVEL = 8, 5, 19
#: Saved bytes that count as suspicious, one feature each per look.
SAVINGS = (2, 3, 4, 6)
#: Bytes of common words in either dictionary.
COMMON_BYTES = 8000
#: Bytes of a word's beginning that are compared between the classes; shorter words are compared whole.
STEM_BYTES = 4
#: Texts of each label to learn from, and the bytes none of them exceeds.
PER_CLASS, TEXT_LIMIT = 4000, 20_000


@dataclass
class ToxicityModel:
    ordinary: bytes         # dictionary contents
    toxic: bytes
    weights: np.ndarray     # of the features, the last one constant


def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False,
                                    write_dict_id=False, write_checksum=False)


def _sizes(compressor: zstandard.ZstdCompressor, text: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, np.int64)
    parts = zstandard.BufferWithSegments(text, np.stack([start, end - start], axis=1).astype("<u8").tobytes())
    packed = compressor.multi_compress_to_buffer(parts, threads=1)
    return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))


def toxicity_features(texts, looks: list[tuple]) -> np.ndarray:
    """For each text, how often windows save each number of bytes, relative to its length, in both looks."""
    words = read_words(texts, LOWER)
    at = np.flatnonzero((np.arange(len(words.start)) - np.repeat(words.first[:-1], words.counts)) % WINDOW_WORDS == 0)
    document = words.document
    start = np.maximum(words.start[at] - (words.start[at] > words.offsets[document[at]]), 0)
    end = words.end[np.append(at[1:], len(words.start)) - 1] if len(at) else at
    row, text, rows = document[at], words.text.tobytes(), len(words.counts)
    windows = np.maximum(np.bincount(row, minlength=rows), 1)
    seen, out = np.arange(len(at)), []
    for toxic, ordinary in looks:
        saved = _sizes(ordinary, text, start[seen], end[seen]) - _sizes(toxic, text, start[seen], end[seen])
        for least in SAVINGS:
            hits = np.bincount(row[seen[saved >= least]], minlength=rows)
            out += [np.sqrt(hits / windows), np.log1p(hits)]
        seen = seen[saved >= SAVINGS[0]]  # only these are worth the slower second look
    return np.stack([*out, np.log1p(windows), np.ones(rows)], axis=1)


def _looks(model: ToxicityModel) -> list[tuple]:
    return [(_compressor(model.toxic, level), _compressor(model.ordinary, level)) for level in (FIRST_LEVEL, SECOND_LEVEL)]


def _in_context(texts):
    """The words that follow each distinct word, one for each such pair, so copied passages count once."""
    words = read_words(texts, PLAIN)
    digests = word_digests(words)
    pairs, at = sequence_digests(digests, words.first, 2)
    word = at[np.unique(pairs, return_index=True)[1]] + 1
    text = np.concatenate([words.text, np.zeros(8, np.uint8)])
    inside = lambda i: words.start[word] + i < words.end[word]  # a shorter word is its own stem
    stem = sum(np.where(inside(i), text[words.start[word] + i], 0).astype(np.int64) << 8 * i for i in range(STEM_BYTES))
    return words, digests, word, stem


def _frequent(words, digests, chosen: np.ndarray, size: int) -> bytes:
    """The chosen words by rising frequency, so the most frequent lie nearest to the text."""
    _, first, count = np.unique(digests[chosen], return_index=True, return_counts=True)
    order = chosen[first][np.argsort(count, kind="stable")]
    text = words.text.tobytes()
    return b" ".join(text[words.start[i]:words.end[i]] for i in order[-size // 4:].tolist())[-size:]


def train_dictionaries(toxic, ordinary) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary."""
    t_words, t_digests, t_at, t_stem = _in_context(toxic)
    o_words, o_digests, o_at, o_stem = _in_context(ordinary)
    stems, count = np.unique(t_stem, return_counts=True)
    known, known_count = np.unique(o_stem, return_counts=True)
    usual = np.zeros(len(stems))
    if len(known):
        place = np.minimum(np.searchsorted(known, stems), len(known) - 1)
        usual = np.where(known[place] == stems, known_count[place], 0)
    telling = stems[(count >= 10) & (count / max(len(t_at), 1) > 10 * (usual + 1) / max(len(o_at), 1))]
    common = _frequent(o_words, o_digests, o_at, COMMON_BYTES)
    return _frequent(t_words, t_digests, t_at[np.isin(t_stem, telling)], 1 << 16) + b" " + common, common


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_class: int = PER_CLASS, text_limit: int = TEXT_LIMIT) -> DataFrame:
    """``text`` and ``toxic`` of up to ``per_class`` documents of each label, none over ``text_limit`` bytes.

    All labelled documents take part in the choice, by digests of their texts.
    Only ids and digests are joined and shuffled; texts are read for the chosen
    documents, which are few enough to broadcast. Rows with a NULL id, text or
    label are not chosen, and repeated rows count once.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where(F.octet_length("text") <= text_limit).withColumn("digest", F.xxhash64("text"))
    known = labels.select(F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("int").alias("toxic"))
    found = checkpointed(texts.select("doc", "digest").join(known.where(F.col("toxic").isin(0, 1)), "doc").distinct())
    ordinary, toxic = (found.where(F.col("toxic") == label).orderBy("digest", "doc").limit(per_class) for label in (0, 1))
    return (texts.join(F.broadcast(ordinary.unionByName(toxic)), ["doc", "digest"])
            .dropDuplicates(["doc", "digest", "toxic"]).select("text", "toxic"))


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   per_class: int = PER_CLASS, text_limit: int = TEXT_LIMIT) -> ToxicityModel:
    """Learn from a bounded sample: up to ``per_class`` texts of each label, none over ``text_limit`` bytes.

    Half of the sample makes the dictionaries, the other half calibrates the
    thresholds. Rows with a NULL text or label are not used. Without texts of
    both labels, every score is the share of toxic rows.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        (F.octet_length("text") <= text_limit) & F.col("label").isin(0, 1))
    sample = [usable.where(F.col("label") == label).orderBy(F.xxhash64("text"), "text").limit(per_class)
              .select("text").toArrow()["text"].combine_chunks() for label in (0, 1)]
    ordinary, toxic = (pa.concat_arrays(x.chunks) if isinstance(x, pa.ChunkedArray) else x for x in sample)
    if len(ordinary) < 2 or len(toxic) < 2:
        share = len(toxic) / max(1, len(toxic) + len(ordinary))
        weights = np.zeros(4 * len(SAVINGS) + 2)
        weights[-1] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return ToxicityModel(b" " * 8, b" " * 8, weights)
    half_o, half_t = len(ordinary) // 2, len(toxic) // 2
    model = ToxicityModel(*reversed(train_dictionaries(toxic[:half_t], ordinary[:half_o])), np.zeros(0))
    looks = _looks(model)
    x = np.concatenate([toxicity_features(part, looks) for part in (ordinary[half_o:], toxic[half_t:])])
    y = np.concatenate([np.zeros(len(ordinary) - half_o), np.ones(len(toxic) - half_t)])
    model.weights = _logistic(x, y)
    return model


def _score(texts, looks: list[tuple], weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(toxicity_features(texts, looks) @ weights, -30, 30)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1 and higher for toxic texts, for every row.

    NULL and empty texts have no windows and get the lowest evidence.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looks = _looks(model)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(_score(batch.column("text"), looks, model.weights))], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looks = _looks(model)
        for batch in small_batches(batches, text_col):
            texts = batch.column(text_col).fill_null("")
            yield batch.filter(pa.array(_score(texts, looks, model.weights) < threshold))

    return docs.mapInArrow(passed, docs.schema)
