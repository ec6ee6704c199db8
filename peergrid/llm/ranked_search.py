"""Ranked lexical search of many texts at once.

Every document is scored for every query by the terms they share, weighted by
how rare a term is and how often the document has it.  All documents are read
once for the statistics of the queries' terms and once for the scores, and
only the best of each part leave it.

Within a part, a query's documents are grouped by their presence mask: the
bitmap of the query's terms that they hold.  The masks are taken by falling
greatest possible score, and only their documents are scored exactly.  Once
that bound is below the worst of the best documents so far, no mask that is
left can change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import utf8
from peergrid.operators.topk import top_k_per_group

#: A term is a run of digits, letters and non-ASCII characters; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of text split at a time.
PIECE = 1 << 22

#: Characters of the queries that are searched in one pass over the documents.
BLOCK_CHARS = 20_000_000

#: Part of a document's length, against the mean, that makes its terms count for less.
LENGTH_PERCENT = 90


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in pieces of bounded size."""
    raw = utf8(text).translate(_TERM_BYTES)
    at = 0
    while at < len(raw):
        end = len(raw) if len(raw) - at <= PIECE else raw.find(b" ", at + PIECE)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


@dataclass
class Queries:
    """A block of queries over one vocabulary, with the terms' weights."""

    keys: list[tuple]
    terms: dict[bytes, int]
    held: list[np.ndarray]           # distinct terms of each query
    n_docs: int = 0
    n_terms: int = 0
    weight: np.ndarray | None = None

    @classmethod
    def read(cls, rows: list[tuple]) -> Queries:
        """From (id, text) rows."""
        terms: dict[bytes, int] = {}
        held = [np.array(sorted({terms.setdefault(t, len(terms)) for piece in terms_of(text) for t in piece}), np.int64)
                for _, text in rows]
        return cls([key for key, _ in rows], terms, held)

    def weigh(self, n_docs: int, n_terms: int, doc_counts: np.ndarray) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in doc_counts.tolist()],
                               np.int64)

    def found(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of terms in a text, and its terms that are in the vocabulary."""
        n, known = 0, [np.empty(0, np.int64)]
        for piece in terms_of(text):
            n += len(piece)
            at = np.fromiter(map(self.terms.get, piece, repeat(-1)), np.int64, len(piece))
            known.append(at[at >= 0])
        return n, np.concatenate(known)

    def length_share(self, n: int) -> int:
        """What a document of ``n`` terms adds to the saturation of a count."""
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.n_docs // max(1, self.n_terms)


def _count_terms(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term; last, documents with any term, and all terms."""
    size = len(queries.terms)
    tally = np.zeros(size + 2, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            n, known = queries.found(text.as_py())
            tally[np.unique(known)] += 1
            tally[size] += n > 0
            tally[size + 1] += n
    at = np.flatnonzero(tally)
    yield pa.RecordBatch.from_pydict({"term": at, "n": tally[at]})


class _Best:
    """The best documents of one query so far: by score, then by place."""

    def __init__(self, k: int):
        self.k, self.score, self.doc = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document must score at least this to enter."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.concatenate([self.score, score]), np.concatenate([self.doc, doc])
        order = np.lexsort((doc, -score))[:self.k]
        order = order[score[order] > 0]
        self.score, self.doc = score[order], doc[order]


class _Part:
    """The terms of some documents as postings, with what each adds to a score."""

    def __init__(self, queries: Queries, ids: np.ndarray, texts: list[str | None]):
        self.ids, self.size = ids, len(queries.terms)
        lengths, keys = [], [np.empty(0, np.int64)]
        for i, text in enumerate(texts):
            n, known = queries.found(text)
            lengths.append(queries.length_share(n))
            keys.append(known + i * self.size)
        self.key, times = np.unique(np.concatenate(keys), return_counts=True)
        doc, term = np.divmod(self.key, max(1, self.size))
        share = np.minimum(np.array(lengths, object), 10 ** 15).astype(np.int64)
        self.worth = queries.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * share[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.by_term = doc[order], np.searchsorted(term[order], np.arange(self.size + 1))
        self.most = np.zeros(self.size, np.int64)
        np.maximum.at(self.most, term, self.worth)

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.size + terms
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        return np.where(self.key[at] == wanted, self.worth[at], 0).sum(axis=1)

    def search(self, terms: np.ndarray, best: _Best) -> None:
        terms = terms[self.most[terms] > 0]
        mask = np.zeros((len(self.ids), len(terms) // 64 + 1), np.uint64)
        bound = np.zeros(len(self.ids), np.int64)
        for bit, t in enumerate(terms):
            docs = self.doc[self.by_term[t]:self.by_term[t + 1]]
            mask[docs, bit // 64] |= np.uint64(1 << bit % 64)
            bound[docs] += self.most[t]
        able = np.flatnonzero(bound >= best.least)
        if not len(able):
            return
        # Documents by mask, the masks by falling bound.
        able = able[np.lexsort((*mask[able].T, -bound[able]))]
        first = np.append(True, (mask[able[1:]] != mask[able[:-1]]).any(axis=1))
        starts = np.append(np.flatnonzero(first), len(able))
        at, step = 0, 16
        while at < len(starts) - 1 and bound[able[starts[at]]] >= best.least:
            docs = able[starts[at]:starts[min(at + step, len(starts) - 1)]]
            for i in range(0, len(docs), 4096):
                some = docs[i:i + 4096]
                best.add(self.scores(some, terms), self.ids[some])
            at, step = at + step, 2 * step


#: Stands for a null id, which comes after all others.
_NO_ID = np.iinfo(np.int64).max


def _search_part(queries: Queries, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = [_Best(k) for _ in queries.keys]
    for batch in batches:
        ids = batch.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        part = _Part(queries, ids, batch.column("text").to_pylist())
        if len(part.key):
            for terms, b in zip(queries.held, best):
                part.search(terms, b)
    query = np.repeat(np.arange(len(best)), [len(b.doc) for b in best])
    doc = np.concatenate([np.empty(0, np.int64), *(b.doc for b in best)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(query), pa.array(doc, mask=doc == _NO_ID), pa.array(np.concatenate([np.empty(0, np.int64), *(b.score for b in best)]))],
        names=["query", "doc", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents of every query, from their whole texts.

    Returns the query's id, ``rank`` from 1, the document's id (a whole number)
    and ``score``, which is above 0; equal scores go by ascending id, a null id
    last.  Queries are searched in blocks of about ``block_chars`` characters,
    each of which reads the documents twice.  Null and empty texts have no terms:
    such queries find nothing and such documents are not found.  Repeated
    queries are searched once, repeated documents are ranked each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    size = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    found = None
    for n in range(blocks):
        block = Queries.read([tuple(r) for r in asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == n).collect()])
        shared = spark.sparkContext.broadcast(block)
        counts = (texts.select("text").mapInArrow(lambda b, q=shared: _count_terms(q.value, b), "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).collect())
        tally = np.zeros(len(block.terms) + 2, np.int64)
        for term, total in counts:
            tally[term] = total
        block.weigh(int(tally[-2]), int(tally[-1]), tally[:-2])
        weighed = spark.sparkContext.broadcast(block)
        part = texts.mapInArrow(lambda b, q=weighed: _search_part(q.value, k, b), "query long, doc long, score long")
        order = [F.desc("score"), F.asc_nulls_last("doc")]
        ranked = top_k_per_group(part, ["query"], order, k, spread_by="doc")
        keys = spark.createDataFrame([(i, key) for i, key in enumerate(block.keys)],
                                     f"query long, id {asked.schema['id'].dataType.simpleString()}")
        named = keys.join(ranked, "query").select(F.col("id").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")
        found = named if found is None else found.unionByName(named)
    return found
