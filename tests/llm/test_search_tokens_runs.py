"""Ranked search, byte-pair encoding and periodic runs against plain versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from peergrid.llm import byte_pairs, periodic_runs, ranked_search
from peergrid.llm.queries import run_report

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, k):
    """Every document scored for every query."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for q, text in set(queries):
        found = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            found += [(-score, i is None, i)] if score > 0 else []
        out += [(q, r, i, -score) for r, (score, _, i) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("seed,vocabulary", [(1, 12), (2, 400), (3, 90)])
def test_search_matches_scoring_everything(spark, seed, vocabulary):
    rng = random.Random(seed)
    words = [rng.choice(["Ab", "c", "é", "ÉÜ", "7"]) + str(i) for i in range(vocabulary)]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", "-", ", ", "\n", "_"]) for _ in range(n))

    docs = [(i, text(rng.randrange(60))) for i in range(300)] + [(900, None), (901, ""), (902, "?!"), (3, text(20)), (None, text(30))]
    docs += [(1000 + i, docs[7][1]) for i in range(25)]  # copies tie
    asked = [(i, text(rng.randrange(1, 90))) for i in range(12)] + [(50, None), (51, "-"), (None, words[0]), (1, docs[7][1])]
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    q = spark.createDataFrame(asked + asked[:2], "item_id long, text string")
    for block in (ranked_search.BLOCK_CHARS, 900):  # in one block of queries, and in several
        got = [tuple(r) for r in ranked_search.search(d, q, 10, block_chars=block).collect()]
        assert sorted(got, key=repr) == sorted(ranked(docs, asked, 10), key=repr)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0


def test_pieces_of_long_texts_keep_terms_whole(monkeypatch):
    text = "Alpha beta_gamma 12 " * 50 + "x" * 100 + " end"
    monkeypatch.setattr(ranked_search, "PIECE", 33)
    assert [t.decode() for piece in ranked_search.terms_of(text) for t in piece] == terms(text)


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def tokenizers(request):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_pairs.read_ranks(os.path.join(folder, request.param))
    known = tiktoken.Encoding("known", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    return byte_pairs.Tokenizer(ranks), known


def random_texts(n, seed):
    rng = random.Random(seed)
    ranges = [(32, 127), (0, 0x250), (0x370, 0x3000), (0x3000, 0xD800), (0xE000, 0x20000), (0x32000, 0x33500), (9, 33)]
    for _ in range(n):
        parts = [rng.choice(ranges) for _ in range(rng.randrange(6))]
        yield "".join(chr(rng.randrange(*r)) for r in parts for _ in range(rng.randrange(12)))


def test_ids_equal_those_of_the_rank_encoder(tokenizers, monkeypatch):
    own, known = tokenizers
    texts = ["", "don't we'll  go\n\n to <|endoftext|> 'S", "x" * 3000, "ab" * 2000, " " * 500, "a\u0000b", *random_texts(800, 4)]
    texts.append("some words and more of them " * 400)
    monkeypatch.setattr(byte_pairs, "BLOCK", 2000)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3000)
    ids = own.encode([*texts, None])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [known.encode_ordinary(t) for t in texts] + [[]]
    assert own.decode([*ids, None]) == [t.encode() for t in texts] + [b"", b""]


def test_encoded_tables_turn_back(spark, tokenizers):
    rows = [(i, t, "kept") for i, t in enumerate(random_texts(40, 9))] + [(None, None, None), (1, "", "x"), (1, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, tokenizers[0]), tokenizers[0])
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted((repr(r["doc_id"]), bytes(r["decoded"]).decode()) for r in out.collect()) == sorted((repr(i), t or "") for i, t, _ in rows)
    assert byte_pairs.encode_texts(docs.limit(0), tokenizers[0]).count() == 0


def test_vocabularies_must_be_whole():
    with pytest.raises(ValueError):
        byte_pairs.Tokenizer({b"a": 0})
    with pytest.raises(ValueError):
        byte_pairs.Tokenizer({bytes([i]): i + 1 for i in range(256)})


def plain_runs(words, least):
    """Runs as (start, length, period), and the words that stay."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        s = 0
        while s < len(words) - p:
            e = s
            while e < len(words) - p and words[e] == words[e + p]:
                e += 1
            if e + p - s >= max(least, 2 * p):
                found.setdefault((s, e + p), p)
            s = e + 1
    gone = {i for (s, e), p in found.items() for i in range(s + p, e)}
    return sorted([s, e - s, p] for (s, e), p in found.items()), [w for i, w in enumerate(words) if i not in gone]


@pytest.mark.parametrize("least", [2, 12])
@pytest.mark.parametrize("seed", range(6))
def test_runs_match_plain_search(seed, least):
    rng = random.Random(seed)
    texts = []
    for _ in range(150):
        words = [rng.choice("abcdefg"[:rng.choice([1, 2, 3, 7])]) for _ in range(rng.randrange(90))]
        if words and rng.random() < 0.6:
            at = rng.randrange(len(words))
            unit = words[at:at + rng.randrange(1, 16)]
            words = words[:at] + [unit[i % len(unit)] for i in range(len(words) - at)]
        texts.append(" ".join(words))
    for text, (runs, left) in zip(texts, periodic_runs.collapse_texts(texts, least)):
        want = plain_runs(text.split(), least)
        assert (sorted(runs), left.split()) == want
        assert [(r[0], r[2]) for r in runs] == sorted((r[0], r[2]) for r in runs)


def test_fibonacci_word_has_many_runs():
    a, b = "a", "a b"
    while len(b) < 2000:
        a, b = b, f"{b} {a}"
    runs, left = periodic_runs.collapse_texts([b])[0]
    assert (sorted(runs), left.split()) == plain_runs(b.split(), 12) and len(runs) > 50


def test_runs_of_odd_rows(spark):
    rows = [(1, None, "n"), (2, "", None), (3, " \n ", "n"), (4, "la " * 40, "n"), (4, "la " * 40, "n"), (None, "x y\tz " * 9, None),
            (6, " ".join(map(str, range(50_000))), "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "runs", "collapsed"]
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in out.collect()}
    assert found[1] == found[2] == found[3] == ([], "") and found[4] == ([(0, 40, 1)], "la")
    assert found[None] == ([(0, 27, 3)], "x y z") and found[6] == ([], rows[-1][1])
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert report[1]["n_runs"] == 0 and report[1]["start"] is None and report[None]["exponent_milli"] == 9000
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_long_batches_are_sent_in_parts():
    texts = ["a b " * 20_000, None, "", "c " * 100_000, "d"] * 3
    sent = list(byte_pairs.in_parts(lambda part: [(t or "").encode() for t in part], iter([pd.Series(texts, dtype=object)])))
    assert [v for part in sent for v in part] == [(t or "").encode() for t in texts]
    assert len(sent) > 1 and all(part.map(len).sum() <= byte_pairs.BLOCK for part in sent)
