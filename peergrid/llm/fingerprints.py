"""Document fingerprints from terms of middling document frequency (I-Match).

Very common terms say nothing about a document, and very rare ones are often
slips, so only terms within a band of inverse document frequency count.  One
hash of all of them would change with every edit.  Instead a fixed family of
random subsets of the lexicon is drawn, from a half of it down to a few terms,
and the fingerprint holds one hash for each subset: that of the document's
terms in it.  Small subsets survive large edits, large ones tell near copies
apart, so documents of any length have subsets that suit them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peergrid.llm.text import scramble, utf8, word_hashes

#: Hash cells that rule terms out before they are counted, sent in so many parts.
CELLS, PARTS = 1 << 22, 64

#: Terms a task holds between two summings of its counts.
HELD = 1 << 21

#: The subsets: random orders of all terms, and from each order its first half,
#: eighth, 32nd, ... (each a quarter of the one before).
ORDERS, DEPTHS = 64, 8
_FACTORS = np.random.default_rng(7).integers(1, 2 ** 63, ORDERS, dtype=np.uint64) | np.uint64(1)


def terms(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct words of a text, A-Z lower-cased."""
    return np.unique(word_hashes(utf8(text).lower()))


def _cells(own: np.ndarray) -> np.ndarray:
    return (own & np.uint64(CELLS - 1)).astype(np.int64)


def _possible_cells(texts: DataFrame, low: float) -> np.ndarray:
    """The hash cells that ``low`` documents or more have a term in, as a table
    of booleans.  Terms in other cells are rarer than that.  Each task sends
    one compressed set of counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                n[np.unique(_cells(terms(text)))] += 1
        if n.any():
            yield pa.RecordBatch.from_pydict({"part": np.arange(PARTS, dtype=np.int32),
                                              "counts": [zlib.compress(x.tobytes(), 1) for x in np.split(n, PARTS)]})

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = None, np.zeros(0, np.uint64)

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"cell": np.flatnonzero(n >= low).astype(np.int64) + (part or 0) * (CELLS // PARTS)})

        for batch in batches:
            for number, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                if number != part:
                    yield found()
                    part, n = number, np.zeros(CELLS // PARTS, np.uint64)
                n += np.frombuffer(zlib.decompress(counts), np.uint32)
        yield found()

    cells = (texts.mapInArrow(count, "part int, counts binary").repartition("part").sortWithinPartitions("part")
             .mapInArrow(select, "cell long").toPandas()["cell"])
    possible = np.zeros(CELLS, bool)
    possible[cells.to_numpy(np.int64)] = True
    return possible


def learn_lexicon(docs: DataFrame, text_col: str = "text", min_share: float = 0.0005,
                  max_share: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms that occur in between ``min_share`` and
    ``max_share`` of all documents, and in two at least.

    Document frequencies are exact, over all whole texts.  A first pass by hash
    cells rules out most rare terms, so that the second counts few.  The
    lexicon has at most (mean distinct terms of a document) / ``min_share``
    terms, whatever the number of documents: 600,000 for a mean of 300.  It is
    empty for a table without texts.
    """
    total = docs.count()
    low, high = max(2.0, min_share * total), max(2.0, max_share * total)
    texts = docs.select(F.col(text_col).alias("text"))
    possible = docs.sparkSession.sparkContext.broadcast(_possible_cells(texts, low))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            every, place = np.unique(np.concatenate([found, *waiting]), return_inverse=True)
            weights = np.concatenate([n, np.ones(size, np.int64)])
            return every, np.bincount(place, weights, len(every)).astype(np.int64)

        for batch in batches:
            for text in batch.column("text").to_pylist():
                own = terms(text)
                waiting.append(own[possible.value[_cells(own)]])
                size += len(waiting[-1])
                if size > HELD:
                    found, n = summed()
                    waiting, size = [], 0
        found, n = summed()
        yield pa.RecordBatch.from_pydict({"term": found.view(np.int64), "n": n})

    band = (texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
            .filter(F.col("n").between(low, high)).select("term").toPandas()["term"])
    return np.sort(band.to_numpy(np.int64).view(np.uint64))


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """The fingerprint of one text: two hexadecimal digits for each subset, 00
    where the text has no term in it.  A text without a term in the band
    counts by all its terms; one without any word has only zeros."""
    own = terms(text)
    if len(lexicon) and len(own):
        known = own[lexicon[np.minimum(np.searchsorted(lexicon, own), len(lexicon) - 1)] == own]
        own = known if len(known) else own
    images = own[:, None] * _FACTORS
    # A term stands in the first half of an order if its image has a leading
    # zero bit, in the first eighth if it has three, and so on.
    zeros = 64 - np.frexp(images.astype(np.float64))[1]
    depth = np.minimum((zeros + 1) // 2, DEPTHS)
    place = (depth + np.arange(ORDERS) * (DEPTHS + 1)).ravel()
    values = (images & np.uint64(0xFFFFFFFF)).astype(np.float64).ravel()
    sums, n = (np.bincount(place, w, ORDERS * (DEPTHS + 1)).reshape(ORDERS, -1)[:, :0:-1].cumsum(axis=1)[:, ::-1]
               for w in (values, None))
    hashes = scramble(sums.astype(np.uint64)) % np.uint64(255) + np.uint64(1)
    return np.where(n > 0, hashes, 0).astype(np.uint8).tobytes().hex()


def fingerprint_column(spark: SparkSession, text: Column, lexicon: np.ndarray) -> Column:
    """The fingerprint of a text column; null counts as empty."""
    shared = spark.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shared.value) for t in texts], dtype=object)

    return F.pandas_udf(run, "string")(text)


def likeness(a: str, b: str) -> float:
    """Estimated share of common terms among all terms of two texts, from their
    fingerprints; 1 for equal ones.

    Of the subsets of one order, each a quarter of the last, two texts with a
    share s in common have the same terms in -log4(1 - s) on average, leaving out
    subsets without any.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), np.uint8) for f in (a, b))
    return 1.0 - 4.0 ** (-np.count_nonzero((x == y) & (x > 0)) / ORDERS)


def fingerprint_versions(rows: DataFrame, lexicon: np.ndarray, group: str, order: list[str]) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and the likeness of each row's
    text to its edited version and to the text of the next row.

    Rows are next to each other by ``order`` within ``group``; the last of a
    group has a null ``near_next``.  Other columns stay, but for those with the name
    of a new one.  Rows stream through, so a task holds one batch of them,
    however large the group.
    """
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    new = {"fingerprint": "string", "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
    kept = [f for f in rows.schema.fields if f.name not in ("text", "edited", *new)]
    schema = StructType(list(kept))
    for name, kind in new.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = [] if last is None else [last]
            others = batch.select([f.name for f in kept]).to_pylist()
            for row, text, edited in zip(others, batch.column("text"), batch.column("edited")):
                own, other = (fingerprint(x.as_py(), shared.value) for x in (text, edited))
                if done and done[-1][group] == row[group]:
                    done[-1]["near_next"] = likeness(done[-1]["fingerprint"], own)
                done.append(row | {"fingerprint": own, "edited_fingerprint": other, "near_edited": likeness(own, other),
                                   "near_next": None})
            if done:
                last = done.pop()
                yield pa.RecordBatch.from_pylist(done, out)
        if last is not None:
            yield pa.RecordBatch.from_pylist([last], out)

    out = to_arrow_schema(schema)
    return rows.repartition(group).sortWithinPartitions(group, *order).mapInArrow(run, schema)
