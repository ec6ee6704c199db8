"""Running totals over large groups, so no group is summed by one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], by: str, value: Column, out: str, order: list[str] | None = None,
                  buckets: int = 256) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each row.

    Rows of a group are ordered by ``order``, then by a hash bucket of ``by``
    and ``by`` itself, which must tell the group's rows apart.  Buckets are
    summed first, so a task orders the rows of one bucket only.
    """
    order = [*(order or []), "_bucket"]
    d = df.withColumn("_value", value).withColumn("_bucket", F.pmod(F.xxhash64(by), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (d.groupBy(*keys, *order).agg(F.sum("_value").alias("_sum"))
              .select(*keys, *order, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys, *order).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    total = (F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0))).alias(out)
    return d.join(starts, [*keys, *order]).select(*df.columns, total)
