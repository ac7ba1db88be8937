"""Near copies of documents, by fast similarity sketching, banding and exact verification.

A document is the set of its five-word sequences. Sketching throws all members
of a set into the bins of the sketch, round after round, until every bin is
filled; a bin keeps its smallest value, so two sketches agree in a bin with the
probability of the sets' similarity. Documents that agree in a whole band become
candidates, and only links confirmed on the full sets count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from recordflow.llm.frames import checkpointed, id_and_text, one_row_each, small_batches
from recordflow.llm.words import LOWER, _mixed, read_words, sequence_digests, word_digests
from recordflow.operators.components import connected_components

#: Words of a shingle, and the least similarity of linked documents.
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

#: A pair at the least similarity misses all bands with probability (1 - 0.75^4)^32 = 5e-6.
BANDS, BAND_BINS = 32, 4
BINS = BANDS * BAND_BINS

#: Members of a crowded band are compared by sketches of one byte a bin: short ones to find
#: best partners, long ones to find all pairs. A pair that agrees in fewer bins is given up;
#: each bound lies over four standard deviations below the least similarity.
SHORT_BINS, SHORT_AGREEING = 128, 76
LONG_BINS, LONG_AGREEING = 1024, 707

#: Sets that are sketched at a time.
SKETCHED_SETS = 1000

#: Members of one band that are compared in one task.
CROWD = 3000


def shingle_sets(texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, and where each text's begin.

    A text of fewer words than a shingle has one shingle, its whole sequence; one
    without words has none.
    """
    words = read_words(texts, LOWER)
    digests = word_digests(words)
    shingles, at = sequence_digests(digests, words.first, SHINGLE_WORDS)
    row = words.document[at]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            whole, start = sequence_digests(digests, words.first, size)
            at = np.searchsorted(start, words.first[short])
            shingles, row = np.concatenate([shingles, whole[at]]), np.concatenate([row, short])
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(words.first)))


def similarity_sketches(members: np.ndarray, first: np.ndarray, bins: int = BINS) -> np.ndarray:
    """A row of ``bins`` values for each set; empty sets keep the largest value.

    In the first ``bins`` rounds a hash picks each member's bin, in the next
    ``bins`` rounds all members go to the round's own bin, so every bin fills.
    Values of later rounds are larger. A set leaves after the round that fills it.
    ``bins`` is a power of two up to 1024.
    """
    empty = np.iinfo(np.uint64).max
    sketch = np.full((len(first) - 1, bins), empty)
    flat, open_bins = sketch.reshape(-1), np.full(len(first) - 1, bins)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for turn in range(2 * bins):
        if not len(row):
            break
        value = _mixed(members + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        into = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        at = row * bins + into
        filled = np.unique(at[flat[at] == empty]) // bins
        np.minimum.at(flat, at, (value >> np.uint64(12)) + np.uint64(turn << 52))
        open_bins -= np.bincount(filled, minlength=len(open_bins))
        left = open_bins[row] > 0
        members, row = members[left], row[left]
    return sketch


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        members, first = shingle_sets(batch.column("text"))
        sums = np.zeros((2, len(members) + 1), np.uint64)
        np.cumsum([members, _mixed(members ^ np.uint64(0xA5A5A5A5))], axis=1, out=sums[:, 1:])
        key = np.ascontiguousarray((sums[:, first[1:]] - sums[:, first[:-1]]).T)
        sketch = similarity_sketches(members, first)
        bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(sketch), axis=0)
        for i in range(BAND_BINS):
            bands = _mixed(bands ^ sketch[:, i::BAND_BINS])
        rows = len(first) - 1
        yield pa.RecordBatch.from_arrays([
            batch.column("doc"), batch.column("id"), pa.array(np.diff(first), pa.int64()),
            pa.array([k.tobytes() for k in key], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * BANDS, pa.int32()),
                                     pa.array(bands.ravel().view(np.int64)))],
            ["doc", "id", "n_shingles", "set_key", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        members, first = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(members.view(np.int64)))],
            ["doc", "members"])


def _crowd_marks(batches: Iterator[pa.RecordBatch], bins: int) -> Iterator[pa.RecordBatch]:
    """Sketches of full sets, one byte a bin."""
    for batch in batches:
        for part in (batch.slice(i, SKETCHED_SETS) for i in range(0, batch.num_rows, SKETCHED_SETS)):
            sets = part.column("members")
            first = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))])
            sketch = similarity_sketches(sets.flatten().to_numpy(zero_copy_only=False).view(np.uint64), first, bins)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array([s.tobytes() for s in sketch.astype(np.uint8)], pa.binary())], ["doc", "marks"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(right, "b").join(left, "a")
            .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * SIMILARITY_PERCENT).select("a", "b"))


def _across(crowd: pa.Table, best_only: bool) -> pa.Table:
    """Pairs of one band between different components whose sketches agree well enough.

    With ``best_only``, each member outside the largest component names only the
    other member that its sketch agrees with most. Otherwise a pair that meets in
    several bands is named in the first of them alone.
    """
    doc, group = crowd["doc"].to_numpy(), crowd["component"].to_numpy()
    part = crowd["part"].to_numpy()
    two_parts = part.min() < part.max()
    marks = np.frombuffer(b"".join(crowd["marks"].to_pylist()), np.uint8).reshape(len(doc), -1)
    early = np.ascontiguousarray(marks[:, :SHORT_BINS])  # a fair share of a long sketch's bins
    band, bands = crowd["band"][0].as_py(), None
    if not best_only:
        bands = crowd["bands"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(doc), BANDS)
    names, size = np.unique(group, return_counts=True)
    # every pair has a member outside the largest component
    minor = np.flatnonzero(group != names[size.argmax()])
    a, b = [], []
    for i in minor:
        # a pair of two minor members is met twice and kept once; one within a part belongs to that part's own task
        other = (group != group[i]) & (best_only | (group == names[size.argmax()]) | (doc > doc[i]))
        if two_parts:
            other &= part != part[i]
        other = np.flatnonzero(other)
        other = other[(early[other] == early[i]).sum(axis=1) >= SHORT_AGREEING]
        agreeing = (marks[other] == marks[i]).sum(axis=1)
        near = other[agreeing >= (SHORT_AGREEING if best_only else LONG_AGREEING)]
        if best_only and len(near):
            near = other[[agreeing.argmax()]]
        elif len(near):
            near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == band]
        a.append(np.minimum(doc[near], doc[i]))
        b.append(np.maximum(doc[near], doc[i]))
    return pa.table({"a": np.concatenate(a) if a else np.zeros(0, np.int64),
                     "b": np.concatenate(b) if b else np.zeros(0, np.int64)})


def _between(members: DataFrame, nodes: DataFrame, sets: DataFrame, found: DataFrame, best_only: bool) -> DataFrame:
    """Distinct candidates (a, b) of a common band that ``found`` has in different components."""
    placed = (members.join(found.withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = checkpointed(placed.join(mixed, "band").select("band", "doc", "crowd", "component"))
    marks = sets.join(placed.select("doc").distinct(), "doc", "left_semi").mapInArrow(
        lambda batches: _crowd_marks(batches, SHORT_BINS if best_only else LONG_BINS), "doc long, marks binary")
    if not best_only:
        marks = marks.join(nodes.select("doc", "bands"), "doc")
    # a crowd in several parts meets itself in every pair of parts
    parts = F.ceil(F.col("crowd") / CROWD).cast("int")
    crowds = (placed.join(marks, "doc")
              .withColumn("part", F.pmod(F.xxhash64("doc"), parts).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("band", F.least("part", "with").alias("x"), F.greatest("part", "with").alias("y"),
                      *marks.columns, "component", "part"))
    return crowds.groupBy("band", "x", "y").applyInArrow(
        lambda crowd: _across(crowd, best_only), "a long, b long").distinct()


def _node(doc: Column, text: Column) -> Column:
    """Names a document by its id and text, so that those without an id or under a common one differ."""
    return F.xxhash64(doc.cast("long"), F.coalesce(text.cast("string"), F.lit("")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more over five-word shingles.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept``, whether the document is
    that one. ASCII letters compare in lower case.

    Equal sets are one node from the start. In every band each document is first
    compared with two leaders of the band, the smallest by either of two hashes,
    which links large groups without listing their pairs. Bands that then still
    hold several components are searched for links between these, in blocks.

    NULL, empty and blank texts have no shingles and are linked with nothing. A
    NULL id leads a group only when no other id is in it; of several texts under
    the leading id one is kept. Rows repeated under one id and text share one result.
    """
    return _grouped(docs, id_col, text_col).drop("doc")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The result of :func:`near_copies` with ``doc``, the name of each row's document."""
    texts = id_and_text(docs, id_col, text_col).select(
        _node(F.col("doc"), F.col("text")).alias("doc"), F.col("doc").alias("id"), "text")
    rows = checkpointed(texts.mapInArrow(
        _sketched, "doc long, id long, n_shingles long, set_key binary, bands array<long>"))
    nodes = (rows.where("n_shingles > 0").groupBy("set_key")
             .agg(F.min("doc").alias("doc"), F.first("bands").alias("bands"),
                  F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "doc")).alias("lead")))
    nodes = checkpointed(nodes)
    banded = nodes.select("doc", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count("*").alias("crowd"), F.min("doc").alias("first"),
                                         F.min(F.struct(F.xxhash64("doc"), "doc"))["doc"].alias("second"))
              .where("crowd > 1"))
    members = checkpointed(banded.join(shared, "band"))
    leads = members.select(F.explode(F.array("first", "second")).alias("a"), F.col("doc").alias("b")).where("a <> b")
    leads = leads.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sets = checkpointed(texts.join(members.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
                        .mapInArrow(_full_sets, "doc long, members array<long>"))
    found = connected_components(checkpointed(_confirmed(leads, sets)), "a", "b")

    tested = leads
    for best_only in (True, False):  # crowds merge by best partners before all pairs left between components are tried
        pairs = checkpointed(_between(members, nodes, sets, found, best_only).join(tested, ["a", "b"], "left_anti"))
        more = checkpointed(_confirmed(pairs, sets))
        tested = tested.unionByName(pairs)
        if not more.isEmpty():
            stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
            found = connected_components(stars.unionByName(more), "a", "b")

    component = (nodes.join(found.withColumnRenamed("node", "doc"), "doc", "left")
                 .select("set_key", "lead", F.coalesce("component", "doc").alias("component")))
    leads = component.groupBy("component").agg(F.min("lead").alias("lead"))
    component = component.select("set_key", "component").join(leads, "component").select("set_key", "lead")
    alone = F.col("n_shingles") == 0
    return (rows.select("doc", "id", "n_shingles", "set_key").join(component, "set_key", "left")
            .select("doc", F.col("id").alias("doc_id"), "n_shingles",
                    F.when(alone, F.col("id")).otherwise(F.col("lead.id")).alias("component_id"),
                    (alone | (F.col("doc") == F.col("lead.doc"))).alias("kept")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that :func:`near_copies` keeps: one document of each group.

    Of rows repeated under one id and text, one stays.
    """
    kept = _grouped(docs, id_col, text_col).where("kept").select(F.col("doc").alias("key"))
    return one_row_each(docs, _node(F.col(id_col), F.col(text_col)), F.lit(0), kept)
