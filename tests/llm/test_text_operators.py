"""Leaks, personal data, token counts, packing, chat format, toxicity and language scores."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm.benchmark_leaks import benchmark_leaks, string_tiles, without_leaks
from recordflow.llm.chat_format import CONTROLS, escape, format_conversations, read_conversations, unescape
from recordflow.llm.language_model import CELLS, CLASSES, FEATURES, Priors, language_scores, place_logs, read_tokens
from recordflow.llm.packing import LEAST_PIECE, fill_windows, pack_documents, read_tokenizer
from recordflow.llm.personal_data import personal_data
from recordflow.llm.templates import TemplateError, compile_template
from recordflow.llm.token_counts import WORD_START, UnigramCounter, read_pieces, token_counts
from recordflow.llm.toxicity import labelled_sample, toxicity_scores, train_toxicity, without_toxic
from tests.llm.cases import ODD, frame, random_documents, words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
#: Made-up texts around a string that is one token of its own.
SPECIAL = ["<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|>b  <|endoftext|>  <|endoftext|>\n", "<|endoftext|", "x <|endoftext|><|endoftext|>é "]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(BPE)


def test_leaks_are_found_in_any_order_and_clean_texts_are_left(spark):
    item = [f"word{i}" for i in range(30)]
    moved = item[20:] + ["between"] * 7 + item[:20]
    rows = [(1, "before " + " ".join(item) + " after", "s"), (2, " ".join(moved).upper().replace(" ", ", "), "s"),
            (3, " ".join(item[:10]) + " and nothing else", "s"), (4, "clean", "s"), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short"), (None, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_leaks(frame(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[2, 7]["tiles"] == 2 and found[2, 7]["longest_tile"] == 20
    assert without_leaks(frame(spark, rows), benchmark).count() == len(rows) - 2
    assert benchmark_leaks(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_tiles_are_longest_first_and_never_overlap():
    item = np.arange(1, 13, dtype=np.uint64)
    text = np.array([1, 2, 3, 4, 5, 6, 0, 5, 6, 7, 8, 9, 10, 11, 12], np.uint64)
    assert string_tiles(item, text, 3) == [(4, 7, 8), (0, 0, 4)]


def test_personal_data_spans_and_checks(spark):
    # all addresses and numbers are made up; the card and account numbers are published examples
    text = ("é a.b@c.d.ef, x@y 1.2.3.400 10.0.0.255.7 card 4111 1111-1111 1111 or 4111111111111112 "
            "call +1 (555) 010-99 99 iban GB82 WEST 1234 5698 7654 32 end")
    rows = [(1, text, "s"), (2, "1" * 500_000 + " 1.2", "s"), (3, "a" * 60000, "s"), *ODD]
    found = {r["doc_id"]: r["findings"] for r in personal_data(frame(spark, rows)).collect()}
    spans = [(f["kind"], text[f["start"]:f["end"]]) for f in found[1]]
    assert spans == [("email", "a.b@c.d.ef"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
                     ("phone", "+1 (555) 010-99 99"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not any(v for k, v in found.items() if k != 1)


def test_account_numbers_end_where_their_country_says(spark):
    # published example numbers in made-up sentences
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    texts = [f"{british} BIC WESTGB2L", f"{british} The bank", f"{british} 2024 7", f"{british} {german} {german}",
             f"London SE12 {british}", f"{british}X", f"é {german}. BIC"]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    found = {r["doc_id"]: [texts[r["doc_id"]][f["start"]:f["end"]] for f in r["findings"] if f["kind"] == "iban"]
             for r in personal_data(frame(spark, rows)).collect()}
    assert [found[i] for i in range(7)] == [[british]] * 3 + [[british, german, german], [british], [], [german]]


def test_token_counts_match_a_search_per_word(spark, monkeypatch):
    pieces = read_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    counter = UnigramCounter(pieces)

    def best(word: bytes) -> int:
        text, states = WORD_START + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            options = [(states[-1][0] + counter.byte_score, states[-1][1] + 1)]
            options += [(states[a][0] + pieces[text[a:end]], states[a][1] + 1)
                        for a in range(max(0, end - counter.longest), end) if text[a:end] in pieces]
            states.append(max(options, key=lambda o: (o[0], -o[1])))
        return states[-1][1]

    rng = random.Random(9)  # long words are made up
    long = ["https://example.org/" + "/".join(rng.choices(["internationalization", "of", "the-words", "%20"], k=60)),
            "".join(rng.choices("漢字仮名交じり文の例です。", k=300)), "é" + "-" * 700, "a" * 96, "b" * 97,
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", k=900))]
    rows = random_documents(4, 40) + [(500, "internationalization straße 漢字 😀 the", "s")]
    rows += [(501 + i, f"the {word} end", "s") for i, word in enumerate(long)] + [(520, " ".join(long), "s")]
    got = {r["doc_id"]: r for r in token_counts(frame(spark, rows), pieces).collect()}
    for doc, text, _ in rows:
        assert got[doc]["n_tokens"] == sum(best(w.encode()) for w in words(text))
    assert token_counts(frame(spark, ODD), pieces).count() == len(ODD)

    monkeypatch.setattr("recordflow.llm.token_counts.BLOCK_BYTES", 50)  # words go on over many blocks
    texts = [np.frombuffer(word.encode(), np.uint8) for word in long]
    end = np.cumsum([len(t) for t in texts])
    assert counter.count(np.concatenate(texts), np.append(0, end[:-1]), end).tolist() == [best(w.encode()) for w in long]


def test_corpus_tokenizer_gives_the_tokenizers_own_ids(tokenizer):
    texts = ["", " ", "a  b ", "a b\n c\n\nd", "it's 's x 12", "<|endoftext|> a", "a  b", "\x1c b", "tail  ", "　 q", *SPECIAL,
             *[t or "" for _, t, _ in random_documents(5)]]
    ids, first = tokenizer.encode(pa.array(texts))
    for i, encoded in enumerate(Tokenizer.from_file(BPE).encode_batch(texts, add_special_tokens=False)):
        assert ids[first[i]:first[i + 1]].tolist() == encoded.ids


def test_packing_places_every_token_once(spark, tokenizer):
    rows = [r for r in random_documents(6) + ODD if r[0] != 906]
    rows += [(i, text, "s") for i, text in enumerate(SPECIAL, 7000)]
    pieces = pack_documents(frame(spark, rows), tokenizer, window=64, lane_bytes=4000).collect()
    windows, documents = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"], p["doc_tokens"]].append((p["start"], p["length"], p["ids"]))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    plain = Tokenizer.from_file(BPE)
    for doc, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        placed = b"".join(part for _, _, part in sorted(documents[doc, len(ids)]))
        assert np.frombuffer(placed, "<u4").tolist() == ids
    assert pack_documents(frame(spark, ODD).limit(0), tokenizer).count() == 0


def test_windows_keep_the_mixture():
    sizes = {"a": [700] * 60, "b": [90] * 155}
    pieces = fill_windows(sizes, {"a": 0.75, "b": 0.25}, {}, 1000)
    seen = collections.Counter()
    for source, _, _, length, window, _ in pieces:
        if window < 50:
            seen[source] += length
    assert abs(seen["a"] - 37500) <= 1000


def test_every_window_keeps_the_mixture_with_long_documents():
    share = {"a": 0.5, "b": 0.4, "c": 0.1}
    sizes = {"a": [5000] * 20, "b": [4000, 8000] * 7, "c": [30] * 700}
    pieces = fill_windows(sizes, share, {"a": 1e6, "b": -1e6}, 1024)
    seen, last = collections.defaultdict(collections.Counter), {}
    for source, document, start, length, window, _ in pieces:
        seen[window][source] += length
        assert last.get((source, document), 0) == start
        last[source, document] = start + length
    assert all(last[s, i] == size for s in sizes for i, size in enumerate(sizes[s]))
    assert [sum(w.values()) for w in seen.values()][:-1] == [1024] * (len(seen) - 1)
    for window in range(1, 190):
        assert all(abs(seen[window][s] - 1024 * share[s]) <= LEAST_PIECE for s in share)


def test_conversations_come_back_from_their_text(spark):
    # made-up turns that hold control strings and parts of them
    texts = ["".join(random.Random(i).choices([*CONTROLS, "\\", "<", "|", "[", "a", "\n"], k=12)) for i in range(40)]
    assert all(unescape(escape(t)) == t and not any(c in escape(t) for c in CONTROLS) for t in texts)
    rows = [(i // 4, i % 4, ["user", "assistant", None, "assistant"][i % 4], t) for i, t in enumerate(texts)]
    rows += [(None, None, None, None), (50, 1, "assistant", None), (50, 1, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_conversations(format_conversations(turns)).collect()}
    assert len(got) == 12 and len(got[50]["turns"]) == 2
    for conv in range(10):
        mine = [r for r in rows if r[0] == conv]
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == [(r[2] or "", r[3]) for r in mine]
        assert got[conv]["learned"] == [r[3] for r in mine if r[2] == "assistant"]


def test_templates_fold_branch_and_refuse():
    render = compile_template("{% if 'a' + 'b' == 'ab' and not x %}{{ y | up }}{% generation %}é{% endgeneration %}"
                              "{% else %}no{% endif %}", {"up": str.upper})
    assert render({"x": "", "y": "q"}) == ("Qé", [(1, 2)]) and render({"x": "1", "y": "q"}) == ("no", [])
    for wrong in ("{% if x %}", "{{ x.y( }}", "{{ x | nope }}", "{% endfor %}", "{{ 'a' 'b' }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


@pytest.mark.parametrize("rude", [["grumblefax", "snorkwit", "blatherpod", "vexmonger"], ["zqk", "vxg", "kqz", "wjx"]])
def test_toxic_words_are_learned_and_found_in_held_out_texts(spark, rude):
    rng = random.Random(7)  # all vocabularies are made up
    usual = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(400)]

    def text(toxic):
        w = rng.choices(usual, k=80)
        for i in rng.sample(range(80), 6 if toxic else 0):
            w[i] = rng.choice(rude)
        return " ".join(w)
    train = spark.createDataFrame([(text(i % 2), i % 2) for i in range(400)] + [(None, 1), ("x", None)], "text string, toxic int")
    model = train_toxicity(train)
    test = frame(spark, [(i, text(i % 2), "s") for i in range(100)])
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(test, model).collect()}
    assert sum((s >= 0.7) == (i % 2 == 1) for i, s in scores.items()) >= 95
    assert 45 <= without_toxic(test, model).count() <= 55
    assert toxicity_scores(frame(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)
    assert without_toxic(frame(spark, ODD), train_toxicity(train.limit(0))).count() == len(ODD)


def test_language_scores_count_exactly_and_beat_word_frequencies(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(w for _ in range(60) for w in rng.choice([("Red", "apple"), ("blue", "sky,"), ("old", "tree.")])), "s")
            for i in range(150)] + [r for r in ODD if r[0] is not None and r[0] not in (906, 907)]
    held = F.col("doc_id") % 5 == 1
    got = {r["doc_id"]: r for r in language_scores(frame(spark, rows), held, group_bytes=20000).collect()}
    tokens = {doc: [*words(text, lower=True), None] for doc, text, _ in rows}
    count = collections.Counter(t for doc, w in tokens.items() if doc % 5 != 1 for t in w)
    total = sum(count.values())
    for doc, w in tokens.items():
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in w)
        assert math.isclose(got[doc]["base_score"], base, rel_tol=1e-9)
        assert (got[doc]["n_tokens"], got[doc]["n_known"], got[doc]["train_tokens"]) == (len(w), sum(count[t] > 0 for t in w), total)
    fresh = [got[i] for i in range(150) if i % 5 == 1]
    assert sum(r["score"] for r in fresh) > sum(r["base_score"] for r in fresh)
    assert language_scores(frame(spark, ODD), F.lit(None).cast("boolean")).count() == len(ODD)
    assert language_scores(frame(spark, ODD).limit(0), held).count() == 0


def test_context_tells_words_of_one_ending_apart(spark):
    rng = random.Random(10)
    pairs = [("red", "cat"), ("blue", "rat"), ("old", "bat"), ("new", "hat")]
    rows = [(i, " ".join(w for _ in range(50) for w in rng.choice(pairs)), "s") for i in range(200)]
    scores = language_scores(frame(spark, rows), F.col("doc_id") % 5 == 1, group_bytes=20000).where("held_out").collect()
    # the first word of a pair is one of four, the second follows from it
    assert sum(r["score"] for r in scores) / len(scores) > 50 * 1.5 * math.log10(1 / 4)


def test_labelled_sample_takes_bounded_texts_of_both_labels(spark):
    docs = spark.createDataFrame(
        [(i, f"text {i}", "x") for i in range(20)] + [(3, "text 3", "x"), (20, None, "x"), (21, "long " * 20, "x"), (None, "no id", "x")],
        "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(22)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    every = labelled_sample(docs, labels, text_limit=50)
    assert sorted(map(tuple, every.collect())) == sorted((f"text {i}", i % 2) for i in range(20))
    few = labelled_sample(docs, labels, per_class=3, text_limit=50).groupBy("toxic").count()
    assert {r["toxic"]: r["count"] for r in few.collect()} == {0: 3, 1: 3}
    assert labelled_sample(docs.limit(0), labels).isEmpty()


def test_classes_and_cells_have_a_probability_of_one():
    """After any two words, the chances of all classes and cells add up to 1."""
    rng = np.random.default_rng(3)
    priors = Priors.of(rng.integers(0, 1000, (CLASSES, CELLS)).astype(float))
    weights = rng.normal(size=(FEATURES, CLASSES)).astype(np.float32)
    every = np.arange((CLASSES - 1) * CELLS, dtype=np.uint64) // np.uint64(CELLS) + np.arange((CLASSES - 1) * CELLS, dtype=np.uint64) % np.uint64(CELLS) * np.uint64(CLASSES)
    end = read_tokens(pa.array([""]))[0]
    last = np.concatenate([every, end])
    texts = np.stack([np.full(len(last), word, np.uint64) for word in (12345 << 20, 999 << 30)] + [last], axis=1)
    logs = place_logs(weights, priors, texts.ravel(), np.arange(0, texts.size + 1, 3))
    assert math.isclose(np.exp(logs[2::3]).sum(), 1, rel_tol=1e-5)
