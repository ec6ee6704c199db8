"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight for each phase of the training run.  The integral
of its schedule is its share of the mix; the cumulative share up to a moment
is its cumulative demand for words.  Reading the documents of a source in a
fixed random order and inverting that demand gives each document the moment
at which it is due, its *position* between 0 and 1.  Sorting all documents by
position interleaves the sources at the scheduled rates at every moment.

Running totals of words inside a source are built in two steps, over blocks
of the random order and then inside each block, so that no task ever holds a
whole source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peergrid.llm.text import n_words


@dataclass(frozen=True)
class Curriculum:
    """How much of which source is read, and when.

    ``weights`` go to the sources in code point order (null last), repeating
    when there are more sources.  ``phases`` split the run: each is its length
    and a factor per weight; the factors shift a source's reading in time and
    are scaled so that its total share stays what its weight says.
    ``share`` is the size of the mix relative to all sources, ``repeats`` the
    most passes over one source.
    """

    weights: Sequence[float] = (5.0, 2.0, 1.0)
    phases: Sequence[tuple[float, Sequence[float]]] = field(
        default=((0.5, (1.2, 1.0, 0.6)), (0.3, (1.0, 1.0, 1.0)), (0.2, (0.5, 1.0, 2.0))))
    share: float = 1.5
    repeats: int = 2

    def integrals(self, k: int) -> list[float]:
        """Cumulative share of a source with the k-th weight at each phase's end."""
        parts = [length * factors[k % len(factors)] for length, factors in self.phases]
        total, done = sum(parts), 0.0
        out = []
        for part in parts:
            done += part
            out.append(done / total)
        return out

    def ends(self) -> list[float]:
        total, done, out = sum(length for length, _ in self.phases), 0.0, []
        for length, _ in self.phases:
            done += length
            out.append(done / total)
        return out


#: Blocks that each source's random order is cut into.
BLOCKS = 4096


def source_targets(sizes: DataFrame, plan: Curriculum) -> DataFrame:
    """Words to take from each source, from its words ``source_size``.

    A target stops at ``repeats`` times its source; the excess goes to the
    others by weight.  That is: target = min(limit, level * weight) with one
    level for all, found by passing the sources in the order in which they
    reach their limits.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    s = (sizes.withColumn("k", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(plan.weights))))
         .withColumn("weight", weights[F.col("k")])
         .withColumn("limit", F.lit(float(plan.repeats)) * F.col("source_size")))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.lit(plan.share) * F.sum("source_size").over(everything)
    # The level if this source and all later ones stay below their limits.
    level = (wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    s = s.withColumn("open", F.when(level * F.col("weight") <= F.col("limit"), level))
    s = s.withColumn("level", F.max("open").over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return s.select("source", "k", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def _position(words_before: Column, target: Column, plan: Curriculum) -> Column:
    """The moment at which a source's cumulative demand reaches a number of words."""
    ends = [0.0, *plan.ends()]
    out = None
    share = F.least(F.try_divide(words_before, target), F.lit(1.0))
    for k in range(len(plan.weights)):
        marks = [0.0, *plan.integrals(k)]
        at = F.lit(1.0)
        for i in reversed(range(len(plan.phases))):
            width = marks[i + 1] - marks[i]
            if width > 0:
                inside = F.lit(ends[i]) + (share - marks[i]) / width * (ends[i + 1] - ends[i])
                at = F.when(share <= marks[i + 1], inside).otherwise(at)
        out = F.when(F.col("k") == k, at) if out is None else out.when(F.col("k") == k, at)
    return out


def mix_sources(docs: DataFrame, plan: Curriculum = Curriculum(), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", carry: Sequence[str] | None = None,
                seed: int = 17) -> DataFrame:
    """Take documents from all sources by a curriculum.

    Returns one row per input row: ``row`` (a struct of its columns, or of
    those named in ``carry``, so that texts need not be shuffled),
    ``size`` (words), ``source_size``, ``target``, ``taken`` (words that the
    mix takes from it, repeats counted) and ``positions`` (a moment in the
    run for each pass that takes words of it).  The last document of a
    source's last pass may be taken in part, so that the words taken from a
    source equal its target, rounded down.

    The order inside a source hangs on id, text and seed alone: reruns agree,
    and copies of a row are interchangeable.  A null source is a source of
    its own; null and blank texts have size 0 and are never taken.
    """
    d = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.col(source_col).alias("source"),
                    F.col(id_col).alias("id"), n_words(F.col(text_col)).alias("size"))
    d = d.withColumn("place", F.xxhash64(F.lit(seed), "id"))
    d = d.withColumn("block", F.shiftrightunsigned("place", 64 - (BLOCKS.bit_length() - 1)))
    blocks = d.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(F.col("source").alias("s"), F.col("block").alias("b"),
                           F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("block_start"))
    targets = source_targets(sizes, plan).withColumnRenamed("source", "t")
    plan_of = starts.join(targets, F.col("s").eqNullSafe(F.col("t"))).drop("t")
    d = d.join(plan_of, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    inside = (Window.partitionBy("source", "block").orderBy("place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("start", F.col("block_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    whole = F.floor("target")
    passes = [F.greatest(F.lit(0), F.least(F.col("size"), whole - n * F.col("source_size") - F.col("start")))
              for n in range(plan.repeats)]
    moments = [F.when(p > 0, _position(n * F.col("source_size") + F.col("start"), F.col("target"), plan))
               for n, p in enumerate(passes)]
    taken = passes[0]
    for p in passes[1:]:
        taken = taken + p
    return d.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"),
                    F.array_compact(F.array(*moments)).alias("positions"))


def training_order(mixed: DataFrame, id_col: str = "doc_id", min_part: float = 0.5) -> DataFrame:
    """The mix as rows in reading order: a document once for every pass that
    takes it, with its original columns.

    Whole documents are kept: the one that a source's target cuts is read if
    at least ``min_part`` of it was due.
    """
    due = F.floor(F.col("taken") / F.col("size") + (1 - min_part)).cast("int")
    rows = (mixed.filter(F.col("size") > 0)
            .select("row", F.explode(F.slice("positions", F.lit(1), F.least(due, F.size("positions")))).alias("position")))
    return rows.sort("position", F.col("row")[id_col]).select("row.*")
