"""Language identification of mixed-language texts.

The script of a word (a range of code points) first narrows the languages it
can belong to.  Each remaining language scores the word by its letter
trigrams, and a Viterbi pass over the words of a text, with a penalty for
every switch of language, labels spans; the language that holds most of the
words names the text.

A model is learned from labelled texts as trigram counts per language.  It is
a fixed-size array, so that it can be shipped to every task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import sampled, slices

UNDETERMINED = "und"

#: Unicode ranges of the scripts told apart; other letters share one more class.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F), (0x1C80, 0x1C8F)),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFEFF)),
    "devanagari": ((0x900, 0x97F),),
    "bengali": ((0x980, 0x9FF),),
    "tamil": ((0xB80, 0xBFF),),
    "thai": ((0xE00, 0xE7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF)),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)),
}
OTHER_SCRIPT = len(SCRIPTS) + 1

#: Trigrams are hashed to this many cells.
CELLS = 1 << 17
#: A language is a candidate for a script that makes up this share of its letters.
MIN_SCRIPT_SHARE = 0.01
#: Log-probability lost by a change of language between two words.
SWITCH_PENALTY = 12.0
#: Characters scored at a time.
BLOCK = 2_000_000


@functools.lru_cache(maxsize=1)
def _code_points() -> tuple[np.ndarray, np.ndarray]:
    """Script of every code point (0: not a letter) and its lower-case form."""
    script = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x40000):
        c = chr(i)
        if c.isalpha():
            script[i] = OTHER_SCRIPT
            low = c.lower()
            if len(low) == 1:
                lower[i] = ord(low)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for a, b in ranges:
            part = script[a:b + 1]
            part[part > 0] = k
    return script, lower


@dataclass
class _Words:
    """The words of a block of texts, as positions among its letters."""

    cell: np.ndarray     # hashed trigram around each letter
    first: np.ndarray    # index of each word's first letter
    script: np.ndarray   # script of each word's first letter
    start: np.ndarray    # character offset of each word in the block
    text: np.ndarray     # text that each word belongs to
    offset: np.ndarray   # character offset of each text in the block


def _words(texts: list[str]) -> _Words:
    script_of, lower = _code_points()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.minimum(points, 0x10FFFF)
    script = script_of[points]
    letter = script > 0
    low = np.where(letter, lower[points], 0).astype(np.uint32)
    before = np.zeros_like(low)
    before[1:] = low[:-1]
    after = np.zeros_like(low)
    after[:-1] = low[1:]
    mix = before * np.uint32(0x9E3779B1) ^ low * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)
    mix ^= mix >> np.uint32(15)
    cell = ((mix * np.uint32(0x27D4EB2F)) >> np.uint32(32 - CELLS.bit_length() + 1))[letter]
    at = np.flatnonzero(letter)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    first = np.flatnonzero(new)
    offset = np.cumsum([0, *(len(t) + 1 for t in texts)])
    start = at[first]
    return _Words(cell, first, script[start], start, np.searchsorted(offset, start, side="right") - 1, offset)


@dataclass
class LanguageModel:
    """``logp[cell, language]`` and the scripts each language is written in."""

    languages: list[str]
    logp: np.ndarray
    allowed: np.ndarray


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        frame = batch.to_pandas()
        texts, langs = [t or "" for t in frame["text"]], list(frame["lang"])
        for part in slices([len(t) for t in texts], BLOCK):
            w = _words(texts[part])
            names, code = np.unique(np.array(langs[part], dtype=object).astype(str), return_inverse=True)
            if not len(w.first):
                continue
            size = np.diff([*w.first, len(w.cell)])
            owner = code[w.text]
            letters = np.repeat(owner, size)
            for k, lang in enumerate(names):
                tally = counts.setdefault(lang, np.zeros(CELLS + OTHER_SCRIPT + 1, np.int64))
                tally[:CELLS] += np.bincount(w.cell[letters == k], minlength=CELLS)
                tally[CELLS:] += np.bincount(w.script[owner == k], minlength=OTHER_SCRIPT + 1)
    for lang, tally in counts.items():
        cells = np.flatnonzero(tally)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * len(cells), pa.string()), "cell": pa.array(cells.astype(np.int32)),
             "n": pa.array(tally[cells])})


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    max_rows: int = 50_000) -> LanguageModel:
    """Learn trigram counts from the rows with a language and a text.

    ``max_rows`` bounds the sample in expectation: with more labelled rows,
    each is taken with the same probability, by a hash of its text.  The
    counts are summed in Spark; what reaches the driver has a fixed size per
    language.  A model learned from no row answers ``und`` to every text.
    """
    rows = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .filter(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    rows = sampled(rows, F.col("text"), max_rows / max(1, rows.count()))
    table = (rows.mapInArrow(_count_batches, "lang string, cell int, n long")
             .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    n = np.zeros((CELLS + OTHER_SCRIPT + 1, len(languages)))
    n[table["cell"], table["lang"].map({x: i for i, x in enumerate(languages)})] = table["n"]
    grams, scripts = n[:CELLS] + 0.1, n[CELLS:]
    allowed = scripts >= MIN_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    allowed[~allowed.any(axis=1)] = True  # a script no language was seen in excludes none
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed)


def _viterbi(score: np.ndarray, text: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """The best language of every word.  All texts advance by one word at a
    time; longer texts stand first, so those still running are a prefix."""
    count = np.bincount(text, minlength=n_texts)
    begin = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    begin, count = begin[order], count[order]
    running = np.searchsorted(-count, -np.arange(count[0] if n_texts else 0), side="left")
    came = np.zeros(score.shape, np.int8 if score.shape[1] < 128 else np.int16)
    stay = np.arange(score.shape[1], dtype=came.dtype)
    best = np.zeros((n_texts, score.shape[1]), np.float32)
    for t, m in enumerate(running):
        at, now = begin[:m] + t, best[:m]
        if t:
            top = now.argmax(axis=1)
            switched = now[np.arange(m), top] - penalty
            moves = switched[:, None] > now
            came[at] = np.where(moves, top[:, None], stay)
            now = np.where(moves, switched[:, None], now)
        best[:m] = now + score[at]
    label = np.zeros(len(text), came.dtype)
    state = best.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        m = running[t]
        at = begin[:m] + t
        label[at] = state[:m]
        state[:m] = came[at, state[:m]] if t else state[:m]
    return label


def label_texts(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[tuple]:
    """``(language, share of the words it holds, spans)`` of every text; a span
    is (start, end, language) in characters.  Texts without letters are
    ``und`` with share 0 and no span."""
    w = _words(texts)
    out: list[tuple] = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not len(w.first) or not model.languages:
        return out
    score = np.add.reduceat(model.logp[w.cell], w.first, axis=0)
    score = np.where(model.allowed[w.script], score, score.min() - 1000)
    label = _viterbi(score, w.text, len(texts), penalty)
    size = np.diff([*w.first, len(w.cell)])
    turn = np.flatnonzero((np.diff(w.text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
    last = np.append(turn[1:], len(label)) - 1
    words = last - turn + 1
    held = np.zeros((len(texts), len(model.languages)))
    np.add.at(held, (w.text[turn], label[turn]), words)
    spans: dict[int, list] = {}
    for i, a, b, k in zip(w.text[turn], w.start[turn], w.start[last] + size[last], label[turn]):
        spans.setdefault(int(i), []).append(
            {"start": int(a - w.offset[i]), "end": int(b - w.offset[i]), "lang": model.languages[k]})
    total = held.sum(axis=1)
    for i, found in spans.items():
        k = int(held[i].argmax())
        out[i] = (model.languages[k], float(held[i, k] / total[i]), found)
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label every text: ``lang_pred``, ``score`` (the share of its words in
    spans of that language) and ``spans`` with character offsets.

    One row per input row, whole texts, other columns ignored.  Null texts
    and texts without letters give ``und``, score 0 and no spans; of
    languages with equally many words the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            rows = []
            for part in slices([len(t) for t in texts], BLOCK):
                rows += label_texts(texts[part], shared.value, penalty)
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])

    kind = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    return docs.select(F.col(id_col), F.pandas_udf(label, kind)(F.col(text_col)).alias("_l")).select(id_col, "_l.*")
