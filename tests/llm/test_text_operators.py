"""Text operators on small tables that the tests build, odd rows included."""

import html
import itertools
import random
import re
import urllib.parse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peergrid.llm import (fingerprints, html_text, language_id, line_cleaning, mixing, near_duplicates, packing,
                          pseudonyms, queries, toxicity, url_blocks)
from peergrid.llm.text import sampled

DOCS = "doc_id long, text string, source string, lang string, n_words string"

#: Made-up sentences; the sounds differ between the two invented languages.
ONE = "the thonder ran with the whether and another gathered thither".split()
TWO = "kazo miku zuvi kamozu viku zomi kuvaz mokiz zukavi".split()


def prose(words, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "ar", "en", "ol"]) for _ in range(n)) + "."


def odd_rows():
    """Null and empty texts, null columns, a repeated row, one very long text."""
    return [(1, None, None, None, None), (2, "", "a", None, "x"), (3, " \n\t ", "a", "q", None),
            (4, prose(ONE, 40, 4), "a", "one", "7"), (4, prose(ONE, 40, 4), "a", "one", "7"),
            (5, prose(TWO, 9000, 5), None, "two", None), (6, "12345 67890", "b", None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_line_rules_keep_prose_and_drop_menus(spark, odd, empty):
    good = prose(ONE, 30, 1)
    text = f"Home | About | News | Contact\n{good}\nAll rights reserved."
    assert line_cleaning.clean_text(text)[0] == good
    rows = {r["doc_id"]: r for r in line_cleaning.quality_report(odd).collect()}
    assert not rows[1]["kept"] and not rows[2]["kept"] and rows[4]["kept"] and rows[1]["n_words"] == 0
    assert line_cleaning.quality_report(odd).count() == 7 and line_cleaning.quality_report(empty).count() == 0
    assert {r["doc_id"] for r in line_cleaning.clean_documents(odd).collect()} >= {4, 5}


@pytest.mark.parametrize("seed", range(8))
def test_repeated_words_match_brute_force(seed):
    rng = random.Random(seed)
    words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(0, 60))]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    held = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert line_cleaning.repeated_words(words) == len(held)


def test_languages_of_mixed_text(spark, odd, empty):
    rows = [(i, prose(w, 60, i), "s", lang, None) for i, (w, lang) in enumerate([(ONE, "one"), (TWO, "two")] * 20)]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS))
    first, second = prose(ONE, 30, 99), prose(TWO, 50, 98)
    (lang, share, spans), (none, zero, no_spans) = language_id.label_texts([first + " " + second, "12 + 3"], model)
    assert lang == "two" and 0.5 < share < 0.75 and [s["lang"] for s in spans] == ["one", "two"]
    assert abs(spans[1]["start"] - len(first)) < 12 and (none, zero, no_spans) == ("und", 0.0, [])
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(odd, model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "one", 5: "two", 6: "und"}
    assert language_id.identify_languages(empty, model).count() == 0
    nothing = language_id.learn_languages(empty)
    assert {r["lang_pred"] for r in language_id.identify_languages(odd, nothing).collect()} == {"und"}


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(3)
    score, text = rng.normal(size=(11, 2)).astype(np.float32), np.array([0] * 7 + [2] * 4)
    label = language_id._viterbi(score, text, 3, 1.5)

    def worth(path, rows):
        return sum(score[r, k] for r, k in zip(rows, path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    for rows in (range(7), range(7, 11)):
        best = max(worth([n >> i & 1 for i in range(len(rows))], rows) for n in range(2 ** len(rows)))
        assert worth([label[r] for r in rows], rows) == pytest.approx(best, abs=1e-4)


def test_toxicity_grammar_and_learning(spark, odd, empty):
    # "zorkhead" is a word made up for the test, standing for an insult.
    lexicon = toxicity.Lexicon({"zorkhead": 5.0, "zork*": 4.0})

    def score(text):
        return sum(toxicity.clause_scores(text, lexicon))

    assert score("You are a zorkhead.") > score("A zorkhead walked in.") > score("You are not a zorkhead.") > 0
    assert score("She said that you are a zorkhead.") < score("You are a zorkhead.")
    assert score("I will hurt you!") == toxicity.THREAT_WEIGHT and score("It will not hurt.") == 0
    for joined in ("d'zorkhead", "l’zorkhead", "zorkhead's", "qu'l'zorkhead"):
        assert score(f"You are {joined}.") == score("You are zorkhead.")
    assert score("You aren’t a zorkhead.") == score("You aren't a zorkhead.") < score("You're a zorkhead.")
    assert score("zorkish") == 4.0 and score(None) == score("") == 0
    rows = [(i, prose(ONE, 30, i) + (" zorkhead zorkheads" if i % 3 == 0 else ""), "s", None, None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(1, 0), (None, 1), (5000, None)],
                                   "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.learn_toxicity(docs.filter("doc_id < 240"), labels)
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs.filter("doc_id >= 240"), model).collect()}
    assert kept == {i for i in range(240, 300) if i % 3}
    assert toxicity.drop_toxic(odd, model).columns == odd.columns and toxicity.drop_toxic(odd, model).count() == 7
    assert toxicity.score_toxicity(empty, model).count() == 0


#: Numbers and addresses made up for the test; the card and account numbers only have valid check digits.
PRIVATE = ["4539578763621486", "4845 1681 1440 7329", "jo.doe@mail.example.com", "+1 (017) 555-7713", "10.0.0.25",
           "1984-02-29", "29/02/1984", "12/25/1999", "GB82 WEST 1234 5698 7654 32", "078-05-1120",
           'token = "04dbebab91ab85687d33eeaaf9ac699e1188f961"']


@pytest.mark.parametrize("value", PRIVATE)
def test_pseudonyms_keep_format_and_turn_back(value):
    worker = pseudonyms.Pseudonymizer("key")
    text = f"see {value}, please"
    new, counts = worker.replace(text)
    assert new != text and sum(counts.values()) == 1
    if counts.keys() <= {"card", "phone", "date", "account", "social"}:
        assert [c.isdigit() for c in new] == [c.isdigit() for c in text]
    assert worker.replace(new, inverse=True)[0] == text and worker.replace(text)[0] == new
    assert pseudonyms.Pseudonymizer("other").replace(text)[0] != new


@pytest.mark.parametrize("joint", [" ", "\n", ", ", "/"])
def test_neighbours_are_all_replaced(joint):
    worker = pseudonyms.Pseudonymizer("key")
    for a in PRIVATE:
        for b in PRIVATE:
            text = f"see {a}{joint}{b} there"
            new, counts = worker.replace(text)
            alone = [worker.replace(x)[0] for x in (a, b)]
            assert (new, sum(counts.values())) == (f"see {joint.join(alone)} there", 2)
            assert worker.replace(new, inverse=True)[0] == text


def test_values_beside_other_numbers():
    worker = pseudonyms.Pseudonymizer("key")
    for value in ("4539578763621486", "4845 1681 1440 7329", "+1 (017) 555-7713", "ES91 2100 0418 4502 0005 1332"):
        for text in ("{} 123", "{} 2027", "{} 12/27", "2027 {}", "{} CODE 7"):
            assert worker.replace(text.format(value))[0] == text.format(worker.replace(value)[0])
    # A token made up for the test, without two digits side by side.
    assert worker.replace("token=abcdefabcdefabcdef")[1] == {"secret": 1}
    years = " ".join(map(str, range(1950, 2030)))
    assert worker.replace(years)[1].get("card", 0) <= 1


def test_invalid_numbers_stay(spark, odd, empty):
    worker = pseudonyms.Pseudonymizer("key")
    for text in ("4539578763621487", "10.0.0.256", "31/02/1999", "version 1.2.3", "a @ b", ""):
        assert worker.replace(text) == (text, {})
    out = pseudonyms.pseudonymize(odd, "key", counts_col="n_words")
    assert out.columns == odd.columns and out.count() == 7 and out.filter("text is null").count() == 1
    assert pseudonyms.pseudonymize(empty, "key").count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutations_are_one_to_one(size):
    p = pseudonyms.Permutation(b"k")
    assert sorted(p.apply(i, size, "x") for i in range(size)) == list(range(size))


def test_mix_meets_targets(spark, odd, empty):
    rows = [(i, prose(ONE, 5 + i % 40, i), f"s{i % 7}" if i % 7 else None, None, None) for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).cache()
    by = {r["source"]: r for r in mixed.groupBy("row.source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    names = sorted((s for s in by if s), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, want, free = 1.5 * sum(r["size"] for r in by.values()), {}, set(names)
    while free:  # share, stop at the limits, share the rest again
        level = (total - sum(want.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * by[s]["size"]}
        want |= {s: 2 * by[s]["size"] for s in over} or {s: level * weight[s] for s in free}
        free -= over or free
    for s in names:
        assert by[s]["target"] == pytest.approx(want[s]) and by[s]["taken"] == int(by[s]["target"] + 1e-6)
    assert mixed.filter("taken > 2 * size").count() == 0
    assert mixing.training_order(mixed).columns == odd.columns
    assert mixing.mix_sources(odd).count() == 7 and mixing.training_order(mixing.mix_sources(empty)).count() == 0


def test_near_duplicates_match_brute_force(spark, odd, empty):
    rng = random.Random(1)
    texts = []
    for group in range(12):
        words = prose(ONE + TWO, 80, group).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[5].upper(), "a b", "A  b", None, "", " "]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame([(i, t, "s", None, None) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_documents_without_own_id_are_kept(spark):
    a, b, c, d = (prose(ONE + TWO, 60, i) for i in range(4))
    rows = [(None, a, "s", None, None), (None, b, "s", None, None), (None, None, "s", None, None), (None, None, None, "s", None),
            (7, c, "s", None, None), (7, d, "s", None, None), (9, c, "s", None, None), (None, c, "s", None, None),
            (3, b, "t", None, None), (3, b, "t", None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[i] for i in (0, 2, 3, 4, 5, 8)]))
    clash = spark.createDataFrame(rows, DOCS).withColumn("_row", F.lit("own"))
    assert {r["_row"] for r in near_duplicates.drop_near_duplicates(clash).collect()} == {"own"}


def test_packing_keeps_every_word_and_conflict(spark, odd, empty):
    rows = [(i, prose(ONE, 3 + i * 7 % 90, i % 50), f"s{i % 3}", None, None) for i in range(200)]
    rows += [(900 + i, "same text here", "hot", None, None) for i in range(30)]
    out = packing.pack_documents(spark.createDataFrame(rows, DOCS), capacity=64, per_source=2).collect()
    words = sorted(w for r in out for w in r["text"].split())
    assert words == sorted(w for r in rows for w in r[1].split())
    source = {r[0]: r[2] for r in rows}
    for r in out:
        assert r["n_words"] == sum(r["sizes"]) <= 64
        assert sum(i >= 900 for i in r["doc_ids"]) <= 1
        assert all([source[i] for i in r["doc_ids"]].count(s) <= 2 for s in ("s0", "s1", "s2"))
    ids = [i for r in packing.pack_documents(odd).collect() for i in r["doc_ids"]]
    assert sorted(set(ids)) == [1, 2, 3, 4, 5, 6] and ids.count(4) == 2 and ids.count(5) == 5
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_packer_takes_the_tightest_compatible_sequence(seed):
    rng = random.Random(seed)
    pieces = sorted(((rng.randint(0, 60), i, rng.choice([None, 0, 1, 2]), rng.choice([None, *range(9)])) for i in range(400)), reverse=True)
    packer, opened = packing.Packer(64, per_source=2), []
    for size, i, source, cluster in pieces:
        free = [64 - sum(p[0] for p in s) for s in opened]
        fits = [room for s, room in zip(opened, free) if room and room >= size
                and (source is None or sum(p[2] == source for p in s) < 2)
                and (cluster is None or all(p[3] != cluster for p in s))]
        full = packer.add(size, i, source, cluster, 0, "")
        place = (full or next(s for s in packer.rest() if s.pieces[-1][0] == i)).number
        if place == len(opened):
            assert not fits
            opened.append([])
        else:
            assert free[place] == min(fits)
        opened[place].append((size, i, source, cluster))


def test_packing_spreads_long_texts_and_rows_without_ids(spark):
    book = prose(ONE, 30_000, 1)
    rows = [(None, prose(ONE, 20, i), "a", None, None) for i in range(300)] + [(1, book, "b", None, None)]
    out = packing.pack_documents(spark.createDataFrame(rows, DOCS), capacity=256, shard_bytes=20_000).collect()
    shards = {}
    for r in out:
        shards[r["sequence_id"] >> 32] = shards.get(r["sequence_id"] >> 32, 0) + r["n_words"]
    assert sum(shards.values()) == 36_000 and len(shards) > 5 and max(shards.values()) < 12_000


def test_fingerprints_follow_edits(spark, odd, empty):
    docs = spark.createDataFrame([(i, prose(ONE + TWO, 150, i), None, None, None) for i in range(60)], DOCS)
    lexicon = fingerprints.learn_lexicon(docs, min_share=0.05, max_share=0.9)
    a, b = (prose([f"w{i}" for i in range(900)], 300, k) for k in (1, 2))
    half = a[:len(a) // 2] + b[len(b) // 2:]
    rows = spark.createDataFrame([(a, a), (a, half), (a, b), ("", ""), (None, "")], "x string, y string")
    both = rows.select(*[fingerprints.fingerprint_column(spark, F.col(c), lexicon).alias(c) for c in "xy"])
    near = [fingerprints.likeness(*r) for r in both.collect()]
    assert near[0] == near[3] == near[4] == 1 and 1 > near[1] > near[2]
    assert not len(fingerprints.learn_lexicon(empty)) and len(fingerprints.fingerprint(None, lexicon)) == 1024
    assert fingerprints.learn_lexicon(odd).dtype == np.uint64


def test_fingerprints_hash_fixed_subsets_of_the_exact_lexicon(spark):
    texts = [prose(ONE + TWO, 5 + 3 * i, i) for i in range(40)] + ["", None, "once only"]
    docs = spark.createDataFrame([(i, x, None, None, None) for i, x in enumerate(texts)], DOCS).repartition(3)
    lexicon = fingerprints.learn_lexicon(docs, min_share=0.1, max_share=0.6)
    held = [set((x or "").lower().split()) for x in texts]
    counts = {w: sum(w in h for h in held) for w in set().union(*held)}
    band = {w for w, n in counts.items() if 4.3 <= n <= 25.8}
    assert 0 < len(band) < len(counts)
    term = {w: int(fingerprints.terms(w)[0]) for w in counts}
    assert sorted(term[w] for w in band) == lexicon.tolist()

    # Each subset is named by its place alone; a text's digits change there if
    # and only if its terms in that subset do.
    def inside(word, order, depth):
        return term[word] * int(fingerprints._FACTORS[order]) % 2 ** 64 < 2 ** (63 - 2 * depth)

    subsets = [{w for w in band if inside(w, o, d)} for o in range(fingerprints.ORDERS) for d in range(fingerprints.DEPTHS)]
    digits = {}
    for text, own in zip(texts, held):
        if own & band:
            found = bytes.fromhex(fingerprints.fingerprint(text, lexicon))
            for place, (subset, value) in enumerate(zip(subsets, found)):
                assert (value == 0) == (not own & subset)
                assert digits.setdefault((place, frozenset(own & subset)), value) == value


def test_likeness_estimates_common_terms():
    words = [f"w{i}" for i in range(3000)]
    for size in (40, 400, 2000):
        for common in (0.0, 0.5, 0.9):
            n = int(size * common)
            a, b = words[:size], words[size - n:2 * size - n] if size < 1500 else words[size - n:size] + ["x" + w for w in words[n:size]]
            share = len(set(a) & set(b)) / len(set(a) | set(b))
            near = fingerprints.likeness(*(fingerprints.fingerprint(" ".join(x), np.zeros(0, np.uint64)) for x in (a, b)))
            assert abs(near - share) < 0.15


def test_versions_are_compared_with_the_next_row(spark):
    rows = [(g, i, prose(ONE, 60, 10 * g + i), prose(TWO, 60, i), "kept") for g in range(3) for i in range(g + 1)]
    lexicon = np.zeros(0, np.uint64)
    out = fingerprints.fingerprint_versions(spark.createDataFrame(rows, "g int, i int, text string, edited string, near string")
                                            .withColumn("near_next", F.lit("old")), lexicon, "g", ["i"]).collect()
    prints = {(g, i): fingerprints.fingerprint(text, lexicon) for g, i, text, _, _ in rows}
    assert len(out) == len(rows) and {r["near"] for r in out} == {"kept"}
    for r in out:
        after = prints.get((r["g"], r["i"] + 1))
        assert r["fingerprint"] == prints[r["g"], r["i"]]
        assert r["near_next"] == (after and fingerprints.likeness(r["fingerprint"], after))
        assert r["near_edited"] == fingerprints.likeness(r["fingerprint"], r["edited_fingerprint"])


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="post-{n}"><h1>Title {n}</h1><p>First <b>bo</b>ld &amp; more
text of the page, long enough to count.<p>Second&nbsp;one</div><div class="comments">{comments}</div><footer>f</footer>"""


def test_pages_follow_their_host(spark):
    rows = [(n, f"http://a.example/{n}", PAGE.format(n=n, comments="<p>words of readers</p>" * n * 9)) for n in range(5)]
    rows += [(7, "http://b.example/", "<p>alone"), (8, None, None), (9, "x", ""), (9, "x", "")]
    out = {r["page_id"]: r for r in html_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))).collect()}
    for n in range(5):
        assert out[n]["text"] == f"Title {n} First bold & more text of the page, long enough to count. Second one"
        assert out[n]["n_chars"] == len(out[n]["text"])
    assert (out[7]["text"], out[8]["text"], out[9]["text"]) == ("alone", "", "")


LONG = "Running text of the page that goes on and on. " * 20


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class=entry>{}</div></article><div>beside</div>",
    "<main><h1>Title</h1><p>Lead</p><article>{}</article></main><div>beside</div>",
    "<article><section class=a>Title</section><section class=b>Lead</section><section class=c>{}</section></article>",
    "<div class=page><h1>Title</h1><p>Lead</p><div class=entry>{}</div></div><div>beside</div>"])
def test_title_and_lead_outside_the_content_stay(spark, page):
    source = page.format(LONG)
    assert html_text.main_text(source, None) == f"Title Lead {LONG.strip()}"
    rows = [(i, f"http://a.example/{i}", source) for i in range(3)] + [(3, None, source)]
    out = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in out] == [f"Title Lead {LONG.strip()}"] * 4


@pytest.mark.parametrize("page", [
    "<form id=f action=/x>{}</form>", "<form><div class=page>{}</div><div class=comments><p>reader</p></div></form>",
    "<div class=article-with-comments>{}</div>", "<div class='content has-sidebar'>{}<div class=sidebar>other</div></div>",
    "<div class=main-content-area><div class=post-comments>{}<div class=comments>reader</div></div></div>"])
def test_wrappers_of_the_article_are_kept(page):
    body = f"<h1>Title</h1><p>{LONG}</p>"
    assert html_text.main_text(f"<nav>n</nav>{page.format(body)}<form><p>Search here</p></form><footer>f</footer>", None) == f"Title {LONG.strip()}"


def test_long_comments_stay_out():
    page = f"<article><h1>Title</h1><p>{LONG}</p></article><div class=comments>{f'<p>{LONG}</p>' * 9}</div>"
    assert html_text.main_text(page, None) == f"Title {LONG.strip()}"


def test_memory_of_nested_pages_grows_with_their_size():
    page = html_text.parse_page("<table>" + "<td>word" * 8000)
    assert sum(map(len, page.paths)) < 100_000 and len(page.blocks) == 8000


def test_aliases_match_union_find(spark):
    rng = random.Random(2)
    urls = [f"http://{h}.example{p}" for h in "abcd" for p in ("/", "/x/", "/x/y", "/x/y?q=1&r=2", "/x/z/w")]
    forms = [lambda u: u.replace("&", "&amp;"), lambda u: u.replace("/", "&#x2F;"), lambda u: u.replace("&", "&#38;"),
             lambda u: u[5:], lambda u: u.replace("/x", "/no/../x/./", 1)]
    tails = ["../x/y", "./", "y", "/x/y?q=1&amp;r=2", "?q=1&amp;r=2", "../../..", "z/../z/w"]
    rows = []
    for i in range(14):
        url = rng.choice(urls)
        to = rng.choice(tails) if rng.random() < 0.5 else rng.choice(forms)(rng.choice(urls))
        rows.append((i, url, f'<link rel="canonical" href="{to}">'))
    rows += [(100 + i, u, None) for i, u in enumerate(urls)]
    label = {}
    for _, url, link in rows:
        ends = {url}
        if link:
            ends.add(urllib.parse.urljoin(url, html.unescape(re.search('href="(.*)"', link)[1])))
        group = set().union(*(label.get(e, {e}) for e in ends))
        label |= {e: group for e in group}
    blocked = "http://a.example/x/y"
    out = url_blocks.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("block", "a.example/x/y")])
    for r, (_, url, _) in zip(sorted(out.collect()), rows):
        hit = any(e.startswith(blocked) for e in label[url])
        assert (r["verdict"] == "block") == hit, url


def test_url_rules_reach_aliases(spark):
    def canonical(to):
        return f'<head><link rel="canonical" href="{to}"></head>'

    rules = [("block", "bad.example/"), ("allow", "bad.example/fine/"), ("allow", "good.example/")]
    pages = [(1, "http://WWW.bad.example/x?q=1", ""), (2, "https://bad.example/fine/y", None), (3, "http://new.example/a", ""),
             (4, "http://alias.example/a", canonical("//bad.example/p")), (5, "http://far.example/", canonical("http://alias.example/a")),
             (6, "http://mix.example/b/c", canonical("/d")), (7, "http://notbad.example/", ""), (8, None, None), (9, "none", "")]
    links = spark.createDataFrame([("http://mix.example/d", "http://bad.example/"), ("http://mix.example/d", "http://good.example/"),
                                   (None, "http://bad.example/")], "source string, target string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    out = {r["page_id"]: r for r in url_blocks.judge_urls(table, rules, links).collect()}
    assert [out[i]["verdict"] for i in range(1, 10)] == ["block", "allow", "allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert (out[1]["host"], out[1]["path"], out[1]["rule"]) == ("www.bad.example", "/x", "bad.example/")
    assert out[8]["host"] == out[9]["path"] == "" and out[4]["rule"] is None
    assert url_blocks.judge_urls(table.limit(0), rules).count() == 0


#: Made-up values in capitals with dots, accents and scripts of their own.
FOREIGN = ["ALİ@FIRMA.COM", "özgür.şahin@örnek.com", "иван@почта.рф", "josé+x@correo.es", "zoë@post.example",
           "٤٥٣٩٥٧٨٧٦٣٦٢١٤٨٦", "+١ (٠١٧) ٥٥٥-٧٧١٣", "२९/०२/१९८४", "१०.०.०.२५"]


@pytest.mark.parametrize("value", FOREIGN)
def test_values_in_all_scripts_turn_back(value):
    worker = pseudonyms.Pseudonymizer("key")
    text = f"see {value}, please"
    new, counts = worker.replace(text)
    assert sum(counts.values()) == 1 and new != text and worker.replace(new, inverse=True)[0] == text
    shared = sum(a == b for a, b in zip(new, text) if a.isalnum()) - len("seeplease")
    assert shared <= max(6, len(value) // 2)


def test_addresses_between_words_without_spaces():
    worker = pseudonyms.Pseudonymizer("key")
    new, counts = worker.replace("联系jo.doe@mail.example.com请")
    assert counts == {"email": 1} and new.startswith("联系") and new.endswith(".com请") and "doe" not in new


@pytest.mark.parametrize("size", [16, 20, 511, 1024, 6000, 100_000])
def test_long_secrets_change_throughout(size):
    # Random digits, made up for the test.
    token = "".join(random.Random(size).choice("0123456789abcdef") for _ in range(size))
    worker = pseudonyms.Pseudonymizer("key")
    text = f"token={token} end"
    new, counts = worker.replace(text)
    assert counts == {"secret": 1} and worker.replace(new, inverse=True)[0] == text
    same = [a == b for a, b in zip(new[6:-4], token)]
    assert all(sum(same[i:i + 256]) < 0.25 * 256 for i in range(0, max(1, size - 255), 256)) and (size < 50 or sum(same) < size / 8)


def test_random_texts_turn_back():
    rng = random.Random(11)
    worker = pseudonyms.Pseudonymizer("key")
    signs = "@@@...---+ 0123456789٣٤५İıßŒaBcé联̈\n/:=(\"'"
    for _ in range(3000):
        text = "".join(rng.choice(signs) if rng.random() < 0.9 else chr(rng.randrange(0xD800)) for _ in range(rng.randrange(60)))
        new, _ = worker.replace(text)
        assert len(new) >= len(text) - 12


def test_short_texts_are_permuted_one_to_one():
    p = pseudonyms.Permutation(b"k")
    for shape in ("7", "42", "a1", "Zz", "é9"):
        texts = ["".join(x) for x in itertools.product(*map(pseudonyms.alphabet_of, shape))]
        new = [p.symbols(t, "x") for t in texts]
        assert sorted(new) == sorted(texts) and [p.symbols(t, "x", inverse=True) for t in new] == texts


def test_labels_of_one_kind_find_nothing_toxic(spark, odd, empty):
    labels = spark.createDataFrame([(4, 0), (5, 0), (6, 0)], "doc_id long, toxic int")
    for docs, marks in ((odd, labels), (odd, labels.limit(0)), (empty, labels)):
        model = toxicity.learn_toxicity(docs, marks)
        assert toxicity.drop_toxic(odd, model).count() == 7


def test_samples_of_any_share(spark):
    rows = spark.range(20_000)
    for share in (1.0, 0.5, 0.01):
        assert abs(sampled(rows, F.col("id"), share).count() - 20_000 * share) <= 300 * (share < 1)
    assert sampled(rows, F.col("id"), 1e-15).count() == 0


def test_corpus_of_odd_tables(spark, tmp_path):
    """The whole pipeline on no rows, and on odd rows with clashing names."""
    for name, rows in (("none", []), ("odd", odd_rows() + [(None, prose(ONE, 50, i), "a", None, None) for i in range(3)])):
        docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in ("_row", "score", "size")})
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert (packed.count() > 0) == bool(rows)
        assert queries.document_languages(spark, f"{tmp_path}/{name}").count() == len(rows)
        assert queries.document_toxicity(spark, f"{tmp_path}/{name}").count() == len(rows)
