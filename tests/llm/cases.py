"""Small documents that the tests of the corpus operators build."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, kept string, digest string, text_sha256 string"

#: Rows that no operator may stumble over: NULLs, blanks, ties, repeats, one long text and one long word.
ODD = [(None, "one text without an id here", "a"), (None, None, None), (900, None, "a"), (901, "", "a"), (902, " \t\n", None),
       (903, "x", "a"), (904, "tie tie tie tie tie tie", "b"), (905, "tie tie tie tie tie tie", "b"),
       (906, "again and again and again", "b"), (906, "again and again and again", "b"),
       (907, "long " * 30000, "c"), (908, "w" * 50000, "c"), (909, "漢字 é 😀     end", "c")]


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def frame(spark, rows):
    """The rows with three columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)


def random_documents(seed: int, count: int = 120) -> list[tuple]:
    """Texts over few words with shared passages, edited copies and odd white space."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdé,") for _ in range(rng.randint(1, 12))) for _ in range(150)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 4, 5, 14, 40, 90]))] for _ in range(count // 4)]
    rows = []
    for i in range(count):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rows.append((i, "".join(w + rng.choice([" ", " ", "  ", "\n"]) for w in text), rng.choice("aab")))
    rng.shuffle(rows)
    return rows
