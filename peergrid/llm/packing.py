"""Best-fit packing of documents into training sequences, with conflicts.

Texts are cut into pieces of at most ``capacity`` words.  Longest first, each
piece goes to the open sequence that it fills best, unless the two conflict:
a sequence takes one document of a cluster of duplicates, and a few of one
source.  Open sequences are ordered by their free words and carry their
clusters and sources as bitmaps; the search moves on from the tightest fit
until it finds a compatible one.

Pieces are dealt at random to shards with a bounded number of documents and
bytes, which are packed independently of each other, each in one stream over
its sorted rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import WORD

_WORD = re.compile(WORD)
_WHITE = " \t\n\r\v\f"

PIECES = "id long, source long, cluster long, start int, size int, text string"
SEQUENCES = "sequence_id long, doc_ids array<long>, starts array<int>, sizes array<int>, n_words int, text string"


def cut_text(text: str | None, capacity: int) -> list[tuple[int, int, str]]:
    """Pieces of at most ``capacity`` words as (first word, words, text).  The
    white space inside a piece stays.  A text without words is one empty piece."""
    text = text or ""
    size = len(text.encode("utf-8", "surrogatepass").split())
    if size <= capacity:
        return [(0, size, text.strip(_WHITE))]
    bounds, last = [], None
    for n, m in enumerate(_WORD.finditer(text)):
        if n % capacity == 0:
            if last is not None:
                bounds[-1] = (*bounds[-1], last)
            bounds.append((n, m.start()))
        last = m.end()
    bounds[-1] = (*bounds[-1], last)
    return [(n, min(capacity, size - n), text[a:b]) for n, a, b in bounds]


@dataclass
class _Sequence:
    number: int
    free: int
    clusters: int = 0
    sources: list[int] = field(default_factory=list)  # bitmap i: sources with over i documents
    pieces: list[tuple[int, int, int, str]] = field(default_factory=list)


class Packer:
    """Packs one shard.  Pieces must come in falling order of size."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.by_free: dict[int, list[_Sequence]] = {}
        self.occupied = 0  # bitmap of the free sizes that have an open sequence
        self.bits: dict[tuple[str, int | None], int] = {}
        self.opened = 0

    def _bit(self, kind: str, value: int | None) -> int:
        """The bit of a source or cluster in this shard; null conflicts with nothing."""
        return 0 if value is None else 1 << self.bits.setdefault((kind, value), len(self.bits))

    def _fit(self, size: int, cluster: int, source: int) -> _Sequence | None:
        rest = self.occupied >> size << size
        while rest:
            low = rest & -rest
            free = low.bit_length() - 1
            peers = self.by_free[free]
            for i, s in enumerate(peers):
                if not s.clusters & cluster and not s.sources[-1] & source:
                    peers[i] = peers[-1]
                    peers.pop()
                    if not peers:
                        self.occupied ^= low
                    return s
            rest ^= low
        return None

    def add(self, size: int, doc_id: int, source: int | None, cluster: int | None, start: int,
            text: str) -> _Sequence | None:
        """Place a piece; returns its sequence if that is now full."""
        c, s = self._bit("cluster", cluster), self._bit("source", source)
        found = self._fit(size, c, s)
        if found is None:
            found = _Sequence(self.opened, self.capacity, sources=[0] * self.per_source)
            self.opened += 1
        found.pieces.append((doc_id, start, size, text))
        found.free -= size
        if not found.free:
            return found
        found.clusters |= c
        for i, seen in enumerate(found.sources):
            if not seen & s:
                found.sources[i] |= s
                break
        self.by_free.setdefault(found.free, []).append(found)
        self.occupied |= 1 << found.free
        return None

    def rest(self) -> Iterator[_Sequence]:
        for peers in self.by_free.values():
            yield from peers


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 4, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source", cluster: Column | None = None,
                   separator: str = "\n\n", shard_docs: int = 5000,
                   shard_bytes: int = 1 << 25) -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` words.

    ``cluster`` tells duplicates apart; by default equal texts, whatever
    their case, are one cluster.  Returns one row per sequence:
    ``sequence_id``, ``doc_ids``, ``starts`` (first word of each piece in its
    document), ``sizes``, ``n_words`` and ``text``, the pieces joined by
    ``separator``.  Every word of every row is packed once; repeated rows are
    duplicates of each other and go to different sequences.  Null and blank
    texts take no room but keep their place as an empty piece.  A null source
    is never full.  Rows with a null or shared id are spread by their texts.

    A shard holds about ``shard_docs`` documents or ``shard_bytes`` of text,
    whichever is less, so that long books do not fill a worker's memory.
    """
    spark = docs.sparkSession
    n_docs, n_bytes = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    shards = max(1, -(-n_docs // shard_docs), -(-n_bytes // shard_bytes))
    same = cluster if cluster is not None else F.xxhash64(F.lower(text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.when(F.col(source_col).isNotNull(), F.xxhash64(source_col)).alias("source"),
                       same.alias("cluster"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = batch.to_pydict()
            out: list[tuple] = []
            for i, source, same, text in zip(c["id"], c["source"], c["cluster"], c["text"]):
                out += [(i, source, same, *piece) for piece in cut_text(text, capacity)]
            yield _batch(out, PIECES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, packer, full = None, None, []

        def emit(sequences) -> list[tuple]:
            return [((shard << 32) + s.number, [p[0] for p in s.pieces], [p[1] for p in s.pieces],
                     [p[2] for p in s.pieces], capacity - s.free, separator.join(p[3] for p in s.pieces if p[3]))
                    for s in sequences]

        for batch in batches:
            c = batch.to_pydict()
            for number, *piece in zip(c["shard"], c["size"], c["id"], c["source"], c["cluster"], c["start"], c["text"]):
                if number != shard:
                    if packer:
                        full += emit(packer.rest())
                    shard, packer = number, Packer(capacity, per_source)
                done = packer.add(*piece)
                if done:
                    full += emit([done])
                if len(full) >= 1000:
                    yield _batch(full, SEQUENCES)
                    full = []
        if packer:
            full += emit(packer.rest())
        for i in range(0, len(full), 1000):
            yield _batch(full[i:i + 1000], SEQUENCES)

    tasks = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = (rows.mapInArrow(cut, PIECES)
             .withColumn("shard", F.pmod(F.xxhash64("id", "start", "text"), F.lit(shards)))
             .repartition(tasks, "shard").sortWithinPartitions("shard", F.desc("size"), "id", "start"))
    return dealt.mapInArrow(pack, SEQUENCES)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(),
          "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}


def _batch(rows: list[tuple], kind: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of a schema given as in the constants above."""
    fields = [f.split() for f in kind.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[t]) for c, (_, t) in zip(columns, fields)],
                                      names=[n for n, _ in fields])
