"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from recordflow.llm.exact_copies import exact_copies, without_exact_copies
from recordflow.llm.near_copies import near_copies, without_near_copies
from recordflow.llm.repeated_passages import repeated_passages
from tests.llm.cases import ODD, frame, random_documents, words


def test_exact_copies_match_grouping_by_text(spark):
    rows = random_documents(1) + [r for r in ODD if r[0] is not None]
    got = {r["doc_id"]: r for r in exact_copies(frame(spark, rows), common_share=0.02).collect()}
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    for bare, members in groups.items():
        for _, doc in members:
            assert got[doc]["keep_id"] == min(members)[1] and got[doc]["group_size"] == len(members)
            assert got[doc]["kept"] == (doc == min(members)[1])
            assert got[doc]["text_sha256"] == hashlib.sha256(bare.encode()).hexdigest()


def _similar_groups(rows):
    sets, parent = {}, {}
    for doc, text, _ in rows:
        w = words(text, lower=True)
        sets[doc] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
        parent[doc] = doc

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: (len(s), root(doc)) for doc, s in sets.items()}


def test_near_copies_match_all_pairs(spark):
    rows = random_documents(2) + [r for r in ODD if r[0] is not None]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(frame(spark, rows)).collect()}
    assert got == _similar_groups(rows)


def test_repeated_passages_match_a_scan_of_all_phrases(spark):
    rows = random_documents(3) + [r for r in ODD if r[0] is not None]
    first = {}
    for doc, text, _ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            first[tuple(w[i:i + 13])] = min(first.get(tuple(w[i:i + 13]), doc), doc)
    got = {r["doc_id"]: r for r in repeated_passages(frame(spark, rows), group_bytes=3000).collect()}
    removed = 0
    for doc, text, _ in rows:
        w, covered = words(text), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < doc:
                covered.update(range(i, i + 13))
        removed += len(covered)
        assert got[doc]["n_words"] == len(w)
        assert sum(s["length"] for s in got[doc]["spans"]) == len(covered)
        assert got[doc]["kept_text"] == " ".join(x for i, x in enumerate(w) if i not in covered)
    assert removed > 0


def test_texts_without_an_id_are_dealt_over_many_groups(spark):
    rows = [(None, text, source) for _, text, source in random_documents(3)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be merged
    try:
        found = repeated_passages(frame(spark, rows), group_bytes=3000).select(F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(found) == len(rows) and len({r["part"] for r in found}) > 1


@pytest.mark.parametrize("operator", [exact_copies, near_copies, repeated_passages])
def test_odd_rows_keep_one_result_each_and_empty_tables_stay_empty(spark, operator):
    assert operator(frame(spark, ODD)).count() == len(ODD)
    assert operator(frame(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("operator", [without_exact_copies, without_near_copies])
def test_filters_return_the_columns_of_their_input(spark, operator):
    docs = frame(spark, [(1, "a b c d e f g", "s"), (2, "a b c d e f g", "s"), (3, "quite another text", "s")])
    kept = operator(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("operator", [without_exact_copies, without_near_copies])
def test_filters_keep_one_of_repeated_rows(spark, operator):
    text, other = " ".join(f"word{i}" for i in range(60)), "a text that only rows without an id have"
    rows = [(1, text, "s"), (2, text, "s"), (3, "quite another text", "s"), (None, text, "s"), (None, other, "s")]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in operator(frame(spark, rows * 2)).collect()) == [
        (0, other), (1, text), (3, "quite another text")]


def test_near_copies_without_an_id_or_under_one_id_compete(spark):
    text = " ".join(f"word{i}" for i in range(60))
    for doc in (None, 5):
        rows = [(doc, text, "s"), (doc, f"{text} more", "s"), (doc, "quite another text", "s")]
        kept = [r["text"] for r in without_near_copies(frame(spark, rows)).collect()]
        assert len(kept) == 2 and "quite another text" in kept
    assert [r["doc_id"] for r in without_near_copies(frame(spark, [(None, text, "s"), (7, f"{text} more", "s")])).collect()] == [7]
