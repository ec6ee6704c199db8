"""Many small groups to a task, for solvers that go round many times.

A round on DataFrames shuffles all rows, and hundreds of rounds are needed for
groups of which most have a few hundred rows.  Such groups are packed into
blocks that a task solves in memory.  Larger groups are given back, to be solved
by rounds on DataFrames, so that no task holds more than it can bear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the largest group that a task solves in memory.
MOST_ROWS = 500_000
BLOCK_ROWS = 100_000


def in_blocks(df: DataFrame, keys: list[str], most: int = MOST_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """Rows of the groups of up to ``most`` rows with their ``block``, and the rows
    of larger groups (None if there are none).  Rows with a null key are left out.

    ``df`` should be stored, since it is read several times.
    """
    df = df.dropna(subset=keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    blocks = (total or 0) // BLOCK_ROWS + 1
    small, large = df, None
    if (largest or 0) > most:
        above = F.broadcast(sizes.filter(F.col("n") > most).select(*keys))
        small, large = df.join(above, keys, "left_anti"), df.join(above, keys, "left_semi")
    return small.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(blocks))).repartition(blocks, "block"), large
