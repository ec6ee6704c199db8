"""Periodic runs of words, found by recompression.

A run is a longest stretch of words that repeats itself with some period at
least twice.  Texts are compressed in rounds: first every block of equal
symbols becomes one symbol, then letters are split into left and right ones
and each pair of a left and a right letter becomes one symbol.  Equal stretches
of text are compressed alike but for their edges, so the rounds form a grammar
that tells how far two places agree: a comparison climbs it as long as both
sides stand at the start of a symbol, and comes down where they differ.

A run of period ``p`` holds two neighbouring places of a grid of width ``p``.
Equal words there are candidates, and two comparisons, one to each side, give
the exact ends of the run.  Many texts are handled as one sequence, parted by
symbols that occur once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import scramble, slices, utf8

#: Shortest run, in words.
MIN_LENGTH = 12
#: Characters of text compressed as one sequence; a longer text is one of its own.
BLOCK = 3_000_000


@dataclass
class Level:
    """One round: the symbols before it, the index of the symbol that each
    became part of, and the first part of every new symbol."""

    symbols: np.ndarray
    parent: np.ndarray
    begin: np.ndarray
    blocks: bool


def _level(symbols: np.ndarray, joined: np.ndarray, blocks: bool) -> Level:
    """``joined`` marks symbols that belong to the one before them."""
    begin = np.flatnonzero(~joined)
    return Level(symbols, (np.cumsum(~joined) - 1).astype(np.int32), np.append(begin, len(symbols)).astype(np.int32), blocks)


def _named(level: Level, fresh: int) -> np.ndarray:
    """Symbols after a round: those made of several parts get new names from
    ``fresh`` on, equal ones the same."""
    size = np.diff(level.begin)
    out = level.symbols[level.begin[:-1]].copy()
    several = np.flatnonzero(size > 1)
    first = level.symbols[level.begin[several]].astype(np.int64)
    second = size[several] if level.blocks else level.symbols[level.begin[several] + 1]
    out[several] = fresh + np.unique(first << 32 | second, return_inverse=True)[1]
    return out


class Grammar:
    """Compresses a sequence whose first and last symbols occur only once."""

    def __init__(self, symbols: np.ndarray):
        symbols = symbols.astype(np.int32)
        self.levels: list[Level] = []
        fresh, draw = int(symbols.max()) + 1, 0
        while True:
            equal = np.append(False, symbols[1:] == symbols[:-1])
            if equal.any():
                symbols, fresh = self._add(_level(symbols, equal, True), fresh)
            seen = np.zeros(fresh, bool)
            seen[symbols] = True
            if np.count_nonzero(seen) == len(symbols):  # any two places differ at once
                return
            draw += 1
            left = scramble(symbols.astype(np.uint64) + np.uint64(draw << 40)) & np.uint64(1) == 0
            pairs = np.append(False, left[:-1] & ~left[1:])
            turned = np.append(False, ~left[:-1] & left[1:])
            symbols, fresh = self._add(_level(symbols, max(pairs, turned, key=np.count_nonzero), False), fresh)

    def _add(self, level: Level, fresh: int) -> tuple[np.ndarray, int]:
        self.levels.append(level)
        named = _named(level, fresh)
        return named, max(fresh, int(named.max()) + 1)

    def agreement(self, a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for arrays
        of different places; backwards, symbols up to and including them."""
        sign = 1 if forward else -1
        start, a, b = a, a.astype(np.int64), b.astype(np.int64)

        def advance(level: Level, at: np.ndarray) -> None:
            """Pass the equal parts of symbols that may still differ."""
            x, y = a[at], b[at]
            same = level.symbols[x] == level.symbols[y]
            at, x, y = at[same], x[same], y[same]
            step = 1
            if level.blocks:
                if forward:
                    step = np.minimum(level.begin[level.parent[x] + 1] - x, level.begin[level.parent[y] + 1] - y)
                else:
                    step = np.minimum(x - level.begin[level.parent[x]], y - level.begin[level.parent[y]]) + 1
            a[at] += sign * step
            b[at] += sign * step

        active, stopped = np.arange(len(a)), []
        for level in self.levels:
            x, y = level.parent[a[active]], level.parent[b[active]]
            if forward:
                inside = (level.begin[x] != a[active]) | (level.begin[y] != b[active])
            else:
                inside = (level.begin[x + 1] - 1 != a[active]) | (level.begin[y + 1] - 1 != b[active])
            advance(level, active[inside])
            same = level.symbols[a[active]] == level.symbols[b[active]]
            stopped.append(active[~same])
            active = active[same]
            a[active], b[active] = level.parent[a[active]], level.parent[b[active]]
        for level, here in zip(reversed(self.levels), reversed(stopped)):
            if len(active):
                for side in (a, b):
                    side[active] = level.begin[side[active]] if forward else level.begin[side[active] + 1] - 1
                advance(level, active)
            active = np.concatenate([active, here])
        return sign * (a - start)


def find_runs(symbols: np.ndarray, sizes: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Runs in texts that stand one after the other, longest first, with a
    symbol of its own before each and at the end.  ``sizes`` holds their
    lengths.  Rows of (start, end, smallest period), by start and period."""
    ends = np.cumsum(sizes + 1)
    found = [np.empty((0, 2), np.int64)]
    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        texts = int(np.searchsorted(-sizes, -max(min_length, 2 * period), side="right"))
        if not texts:
            break
        part = symbols[:ends[texts - 1]]
        # A run has at least this many places whose word returns a period later, side by side.
        width = max(period, min_length - period)
        at = np.flatnonzero(part[:-period:width] == part[period::width]) * width
        if len(at):
            found.append(np.stack([at, np.full(len(at), period)], axis=1))
    at, period = np.concatenate(found).T
    if not len(at):
        return np.empty((0, 3), np.int64)
    grammar = Grammar(symbols)
    start = at + 1 - grammar.agreement(at, at + period, forward=False)
    end = at + period + grammar.agreement(at, at + period)
    long = end - start >= np.maximum(min_length, 2 * period)
    rows = np.stack([start[long], end[long], period[long]], axis=1)
    rows = rows[np.lexsort(rows.T[::-1])]
    # The same stretch is found again at other places and for multiples of its period.
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse_texts(texts: list[str | None], min_length: int = MIN_LENGTH) -> list[tuple[list[tuple[int, int, int]], str]]:
    """For every text its runs as (start, length, period) and its words,
    joined by single spaces, with only the first period of each run left."""
    words = [utf8(t).split() for t in texts]
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    sizes = np.array([len(words[i]) for i in order], np.int64)
    number: dict[bytes, int] = defaultdict(count(len(texts) + 1).__next__)
    symbols = np.full(int(sizes.sum()) + len(texts) + 1, len(texts), np.int32)
    offset = np.cumsum(sizes + 1) - sizes
    for k, i in enumerate(order):
        symbols[offset[k] - 1] = k
        symbols[offset[k]:offset[k] + sizes[k]] = np.fromiter(map(number.__getitem__, words[i]), np.int32, sizes[k])
    runs = find_runs(symbols, sizes, min_length)
    edge = np.zeros(len(symbols) + 1, np.int32)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 1], -1)
    kept = np.cumsum(edge) == 0
    bounds = np.searchsorted(runs[:, 0], [*offset, len(symbols)])
    out: list[tuple] = [([], "")] * len(texts)
    for k, i in enumerate(order):
        own = runs[bounds[k]:bounds[k + 1]]
        left = words[i]
        if len(own):
            left = [left[j] for j in np.flatnonzero(kept[offset[k]:offset[k] + sizes[k]])]
        found = np.stack([own[:, 0] - offset[k], own[:, 1] - own[:, 0], own[:, 2]], axis=1)
        out[i] = (found.tolist(), b" ".join(left).decode("utf-8", "replace"))
    return out


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, runs_col: str = "runs",
                  collapsed_col: str = "collapsed") -> DataFrame:
    """All rows and columns with the periodic runs of the whole text.

    ``runs_col`` lists them by start and period, in words from 0;
    ``collapsed_col`` is the text with the first period of each run only and
    single spaces between its words.  Columns of these names are replaced.
    Null, empty and blank texts have no runs and an empty collapsed text.
    Every row is handled by itself, so repeated rows get equal results.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for part in slices([len(t or "") for t in texts], BLOCK):
                for runs, text in collapse_texts(list(texts[part]), min_length):
                    rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs], text))
            yield pd.DataFrame(rows, columns=["runs", "text"])

    found = F.pandas_udf(run, "runs array<struct<start: long, length: long, period: long>>, text string")(F.col(text_col))
    held = docs.select(F.struct(*docs.columns).alias("_row"), found.alias("_found"))
    keep = [F.col("_row")[c].alias(c) for c in docs.columns if c not in (runs_col, collapsed_col)]
    return held.select(*keep, F.col("_found.runs").alias(runs_col), F.col("_found.text").alias(collapsed_col))
