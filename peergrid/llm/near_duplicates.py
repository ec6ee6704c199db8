"""Near duplicates by min-max hashing, confirmed on whole texts.

A text is the set of its distinct word shingles.  For every permutation of
the shingles both the smallest and the largest are kept, so half as many
permutations give a signature of the same length.  Texts that agree in a band
of their signatures are candidates.

Links are found in three steps, none of which lists the pairs of a group:

1. Texts with equal sets become one class.
2. In each bucket of candidates every class is compared with one centre.
   Most groups of copies are joined by this.
3. Buckets that still hold several components are searched as a whole, for
   links between components only; a signature estimate passes over pairs that
   cannot be similar, and merged components are not compared again.

Every link is confirmed on full shingle sets.  Groups are the connected
components of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import scramble, utf8, word_hashes
from peergrid.operators.graph import connected_components
from peergrid.session import ensure_checkpoint_dir, scratch_path

#: 32 bands of 5 values miss a pair of similarity 0.8 in 3 of a million cases.
BANDS, ROWS = 32, 5
PERMUTATIONS = BANDS * ROWS // 2
_FACTORS = np.random.default_rng(20240229).integers(1, 2 ** 63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)

#: Shingles that a task holds at a time when it searches a bucket.
PART_SHINGLES = 2_000_000
#: Classes compared with the same centre in one run of rows.
PART_CLASSES = 1_000


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words, A-Z
    lower-cased.  A shorter text is one shingle; a blank text has none."""
    words = word_hashes(utf8(text).lower())
    n = min(width, len(words))
    if not n:
        return words
    shingles = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        shingles = scramble(shingles * np.uint64(3) + words[i:len(words) - n + 1 + i])
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and then largest shingle under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingles), 4096):
        images = shingles[i:i + 4096, None] * _FACTORS
        np.minimum(low, images.min(axis=0), out=low)
        np.maximum(high, images.max(axis=0), out=high)
    return np.concatenate([low, high])


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        keys = scramble(keys * np.uint64(3) + column)
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def links_between(sets: list[np.ndarray], component: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the components of a bucket, as positions in it."""
    sizes = np.array([len(s) for s in sets])
    label = np.unique(component, return_inverse=True)[1]
    sketch = np.array([signature(s) for s in sets]).astype(np.uint16)
    share = percent / 100
    least = share - 5 * (share * (1 - share) / sketch.shape[1]) ** 0.5
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        close = (label[rest] != label[i]) & (100 * np.minimum(sizes[rest], sizes[i])
                                             >= percent * np.maximum(sizes[rest], sizes[i]))
        at = np.flatnonzero(close) + i + 1
        likeness = (sketch[at] == sketch[i]).mean(axis=1)
        for j in at[np.argsort(-likeness, kind="stable")][:int((likeness >= least).sum())]:
            if label[i] != label[j] and similar(sets[i], sets[j], percent):
                label[label == label[j]] = label[i]
                yield i, int(j)


def _set_batches(width: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                s = shingle_set(text, width)
                total = scramble(s).sum(dtype=np.uint64), scramble(s ^ np.uint64(len(s))).sum(dtype=np.uint64)
                rows.append((len(s), *np.array(total, np.uint64).view(np.int64), band_keys(signature(s)) if len(s) else None))
            yield pd.DataFrame(rows, columns=["n", "sum1", "sum2", "bands"])

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows of a sorted stream as (group, row)."""
    for batch in batches:
        for row in batch.to_pylist():
            yield row["part"], row


def _with_centre(width: int, percent: int) -> Callable:
    """Compare each row of a run with the centre that leads it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, at, found = None, None, []
        for part, row in _groups(batches):
            s = shingle_set(row["text"], width)
            if row["leads"]:
                centre, at = s, (part, row["id"])
            elif at and at[0] == part and similar(centre, s, percent):
                found.append((at[1], row["id"]))
        yield _links(found)

    return run


def _within_bucket(width: int, percent: int) -> Callable:
    """Search each run of rows for links between its components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def search() -> pa.RecordBatch:
            sets = [shingle_set(r["text"], width) for r in held]
            pairs = links_between(sets, [r["component"] for r in held], percent) if len(held) > 1 else ()
            return _links([(held[i]["id"], held[j]["id"]) for i, j in pairs])

        for part, row in _groups(batches):
            if part != current:
                yield search()
                current, held = part, []
            held.append(row)
        yield search()

    return run


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"src": pa.array([a for a, _ in pairs], pa.int64()),
                                       "dst": pa.array([b for _, b in pairs], pa.int64())})


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Returns one row per input row: id, ``n_shingles``, ``component_id`` (the
    smallest id in its group) and ``kept`` (whether it is that document).
    Other columns are ignored.  Null and blank texts have no shingles and
    stand alone.  Ids must be integers and not null; rows that repeat an id
    with the same text get equal results.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, "near-duplicates", name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    made = F.pandas_udf(_set_batches(width), "n long, sum1 long, sum2 long, bands array<long>")("text")
    sets = stored(texts.select("id", made.alias("s")).select("id", "s.*"), "sets")

    # One class for each distinct set, named by its smallest id.
    same = ["n", "sum1", "sum2"]
    classes = sets.filter("n > 0").groupBy(*same).agg(F.min("id").alias("class"))
    heads = (sets.select(F.col("id").alias("class"), *same, "bands").join(classes, ["class", *same])
             .dropDuplicates(["class"]).select("class", "n", F.explode("bands").alias("key")))
    members = stored(heads, "members")

    # Buckets with the same members are searched once.
    buckets = (members.groupBy("key").agg(
        F.count("*").alias("size"), F.min("class").alias("centre"), F.sum("n").alias("total"),
        F.bit_xor(F.xxhash64("class")).alias("check")).filter("size > 1")
        .groupBy("size", "centre", "total", "check").agg(F.min("key").alias("key")))
    held = stored(members.join(buckets, "key").select("key", "class", "centre", "size", "total"), "buckets")

    def compared(wanted: DataFrame, search: Callable, name: str) -> DataFrame:
        """Links found by a search through runs of rows with their texts."""
        rows = (texts.join(wanted, "id").repartition("part").sortWithinPartitions("part", F.desc("leads"), "id"))
        return stored(rows.mapInArrow(search(width, percent), "src long, dst long"), name)

    pairs = held.filter("class != centre").select("centre", "class").distinct()
    runs = F.ceil(F.col("count") / PART_CLASSES).cast("long")
    centres = pairs.groupBy("centre").count().select("centre", runs.alias("runs"))
    led = F.pmod(F.xxhash64("class"), F.col("runs"))
    nothing = F.lit(None).cast("long").alias("component")
    spokes = pairs.join(centres, "centre").select(
        F.col("class").alias("id"), F.struct("centre", led.alias("run")).alias("part"), F.lit(False).alias("leads"), nothing)
    hubs = centres.withColumn("run", F.explode(F.sequence(F.lit(0), F.col("runs") - 1))).select(
        F.col("centre").alias("id"), F.struct("centre", "run").alias("part"), F.lit(True).alias("leads"), nothing)
    first = compared(spokes.unionByName(hubs), _with_centre, "first-links")

    nodes = held.select(F.col("class").alias("node")).distinct()
    joined = stored(connected_components(nodes, first, []), "components")
    open_rows = held.join(joined.withColumnRenamed("node", "class"), "class")
    split = (open_rows.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .filter("a != b").select("key"))
    # A bucket with more shingles than a task may hold is cut into blocks, and
    # every two blocks meet in one run.
    blocks = F.ceil(F.col("total") / PART_SHINGLES).cast("long")
    mine = F.pmod(F.xxhash64("class"), F.col("blocks"))
    wanted = (open_rows.join(split, "key").withColumn("blocks", blocks).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("class").alias("id"), F.struct("key", F.least("mine", "other").alias("a"),
                                                           F.greatest("mine", "other").alias("b")).alias("part"),
                      F.lit(False).alias("leads"), "component"))
    second = compared(wanted, _within_bucket, "second-links")

    both = joined.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(second)
    final = connected_components(nodes, both, []).withColumnRenamed("node", "class")
    named = classes.join(final, "class", "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    return (sets.select("id", *same).join(named, same, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with its columns: the
    one with the smallest id, and of equal rows one.

    Ids may be null, repeated or of any type that sorts: rows are told apart by
    all their columns but maps.  A null id comes after all others.
    """
    told = [F.col(c) for c, kind in docs.dtypes if "map<" not in kind]
    # The hash passes over nulls, so their places are hashed too.
    key = "_row"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64(*told, *map(F.isnull, told)))
    groups = near_duplicates(keyed, width, percent, key, text_col).select(key, "component_id").distinct()
    ids = keyed.select(key, F.col(id_col).alias("_id")).distinct()
    kept = (groups.join(ids, key).groupBy("component_id")
            .agg(F.min(F.struct(F.isnull("_id").alias("none"), "_id", key)).alias("first")).select(f"first.{key}"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
