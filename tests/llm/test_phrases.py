"""Phrases against a count of every word sequence in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from recordflow.llm.phrases import collocations, frequent_phrases
from tests.llm.cases import ODD

SCHEMA = "doc_id long, text string, lang string, phrase string, score string, n string"


def _documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    common = ["New", "york", "the", "a", "é", "x-ray"]
    rare = ["".join(rng.choice("abcde") for _ in range(3)) for _ in range(40)]
    line = "new york is the place to be"
    rows = []
    for i in range(150):
        text = "".join(rng.choice(common if rng.random() < 0.7 else rare) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", " \r "])
                       for _ in range(rng.choice([0, 1, 2, 3, 40])))
        rows.append((i, text + rng.choice(["", line, f"{line}. {line}"]), rng.choice(["en", "de", "und", None])))
    return rows + [(i, text, None) for i, text, _ in ODD]


def _counts(rows, longest):
    found, words_of = Counter(), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                found.update((lang or "und", " ".join(words[i:i + size])) for i in range(len(words) - size + 1))
    return found, words_of


def _collocations(rows, longest, least, top):
    found, words_of = _counts(rows, longest)
    candidates = {k: a for k, a in found.items() if " " in k[1] and a >= least}
    around = Counter()
    for (lang, phrase), a in candidates.items():
        words = phrase.split(" ")
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, " ".join(words[i:i + size])
                around[part] = max(around[part], a)
    scored = {}
    for (lang, phrase), a in candidates.items():
        if 100 * around[lang, phrase] >= 50 * a:
            continue
        words, cuts = phrase.split(" "), []
        for k in range(1, len(words)):
            l, r = found[lang, " ".join(words[:k])], found[lang, " ".join(words[k:])]
            cuts.append((1000000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        scored.setdefault(lang, []).append((-score, -a, phrase.encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score) for lang, rows in scored.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


def test_collocations_match_counting_every_sequence(spark):
    rows = _documents(1)
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5)
    for longest, top in ((3, 2000), (4, 7), (2, 5)):
        got = {tuple(r) for r in collocations(docs, longest=longest, top=top).collect()}
        assert got == _collocations(rows, longest, 10, top) and got


def test_every_occurrence_is_counted_once(spark):
    rows = _documents(2)
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    got = {(r["lang"], r["phrase"]): r["times"] for r in frequent_phrases(docs, 4, 1).where("phrase <> ''").collect()}
    assert got == _counts(rows, 4)[0]


def test_tables_without_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "", "", "")], SCHEMA)).count() == 0
