"""Line-first quality rules.

Every line of a text is judged on its own: navigation, boilerplate, symbol
noise, shouting, repetition and missing punctuation.  Failing lines are
removed, and a document that loses too large a share of its words is
rejected as a whole.  Judging lines first keeps a good article with a menu
above it and a license line below it, which document-wide averages would
either reject or keep with its noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import WHITE_SPACE, utf8

SYMBOLS = b"#*$%&|<>"
#: Characters that end a sentence, after closing quotes and brackets are stripped.
ENDINGS = tuple(".!?:;…。！？؟।")
CLOSERS = "\"'”’»)]}*_ \t\r\v\f"
#: Signs that part the entries of a menu.
SEPARATORS = frozenset("| » › > • · / ::".split())
BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed under|terms of (?:use|service)|privacy policy|(?:use|accept) cookies"
    r"|enable javascript|click here|sign up for|subscribe to|©|\(c\) \d{4}", re.I)

#: A line without closing punctuation fails when it has fewer words than this.
MIN_UNPUNCTUATED = 6
#: Share of a line's words that may be menu separators, symbol-ridden or upper case.
MAX_NOISE = 0.3
#: Least share of different words in a line of 10 words or more; 100 words are enough to show it.
MIN_DISTINCT = 0.2
#: A document losing more than this share of its words is rejected.
MAX_LOST = 0.5

_SYMBOL_RUN = re.compile(r"[#*$%&|<>]{2,}|!!")


def line_passes(line: str) -> bool:
    """Whether a line with at least one word reads as running text."""
    words = line.split()
    n = len(words)
    if sum(w in SEPARATORS for w in words) > max(1, MAX_NOISE * n / 2):
        return False
    if len(_SYMBOL_RUN.findall(line)) > max(1, MAX_NOISE * n):
        return False
    if n >= 5 and sum(w.isupper() and len(w) > 1 for w in words) > 2 * MAX_NOISE * n:
        return False
    if n >= 10 and len(set(words)) < MIN_DISTINCT * min(n, 100):
        return False
    if n < 40 and BOILERPLATE.search(line):
        return False
    return n >= MIN_UNPUNCTUATED or line.rstrip(CLOSERS).endswith(ENDINGS)


def clean_text(text: str | None) -> tuple[str, int, int]:
    """The text without failing lines, its number of words and those lost.
    Blank lines stay, so paragraphs stay apart."""
    kept, total, lost = [], 0, 0
    for line in (text or "").split("\n"):
        n = len(line.split())
        total += n
        if n and not line_passes(line):
            lost += n
        else:
            kept.append(line)
    return "\n".join(kept), total, lost


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that stand in a window of ``window`` words found at least twice."""
    n = len(words)
    if n <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    key = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + ids[k:n - window + 1 + k]
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(n - window + 1, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edge = np.zeros(n + 1, np.int32)
    starts = np.flatnonzero(again)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int((np.cumsum(edge[:n]) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, repeated words."""
    raw = utf8(text)
    words = raw.split()
    seen: set[bytes] = set()
    repeats = 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)
    chars = len(text or "") - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), chars, symbols, repeats, repeated_words(words)


_REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "lost_share double")


def _report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in _REPORT.split(", ")]
    for texts in batches:
        rows = []
        for t in texts:
            _, total, lost = clean_text(t)
            rows.append((*text_statistics(t), lost / total if total else 0.0))
        yield pd.DataFrame(rows, columns=names)


def _cleaned(texts: pd.Series) -> pd.Series:
    return pd.Series([clean_text(t)[0] for t in texts], dtype=object)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 10, max_repeat_pct: int = 20, max_lost: float = MAX_LOST) -> DataFrame:
    """Judge every document: its statistics, ``base_failed`` (too short or too
    repetitive) and ``kept``.

    One row per input row; other columns are ignored.  A null or blank text
    has no words and fails.  Repeated rows are judged alike.
    """
    report = F.pandas_udf(_report, _REPORT)
    r = docs.select(F.col(id_col), report(F.col(text_col)).alias("_r")).select(id_col, "_r.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return (r.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("lost_share") <= max_lost)))


def clean_documents(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """The documents that keep enough of their words, without failing lines.
    All columns stay; null and blank texts are dropped."""
    share = F.pandas_udf(_report, _REPORT)(F.col(text_col))
    return (docs.filter((share["lost_share"] <= max_lost) & (share["n_words"] > 0))
            .withColumn(text_col, F.pandas_udf(_cleaned, "string")(F.col(text_col))))
