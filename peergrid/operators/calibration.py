"""Joint estimate of submission grades and reviewer biases.

Model: a peer total x given by assessor a to submission s is
t_s + b_a + noise.  The least-squares fit is unique up to moving a
constant between the t's and b's of one connected component of the
assessor-submission graph, so the biases of each component are made to
sum to zero.

For given biases the best grade of a submission is the mean of x - b_a, so
only the biases are unknown.  They are found by conjugate gradients: in memory
for blocks of small groups, and on DataFrames for groups that are too large for
a task.  There, observations are laid out twice, by assessor and by submission,
so that a step shuffles only partial sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from peergrid.operators.blocks import MOST_ROWS, in_blocks
from peergrid.operators.graph import connected_components
from peergrid.session import ensure_checkpoint_dir, scratch_path, ship_package
from peergrid.sources.sinks import delete_path

SUBMISSION, ASSESSOR = "submission", "assessor"


def _biases(obs: DataFrame, keys: list[str], tolerance: float, max_steps: int) -> DataFrame:
    """keys + ``a``, ``b`` (bias) and ``n`` (observations), up to a constant per component.

    Raises when the largest remaining correction of a bias is still above
    ``tolerance`` after ``max_steps`` steps.
    """
    tasks = int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assessor, submission = keys + ["a"], keys + ["s"]
    by_assessor = obs.repartition(tasks, *assessor).persist()
    by_submission = obs.repartition(tasks, *submission).persist()

    means = by_submission.groupBy(*submission).agg(F.avg("x").alias("m"))
    start = (by_submission.join(means, submission).groupBy(*assessor)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x") - F.col("m")).alias("r")))
    state = start.select(*assessor, "n", F.lit(0.0).alias("b"), "r", (F.col("r") / F.col("n")).alias("p")).checkpoint()
    r, p, q, n = (F.col(c) for c in "rpqn")
    folder, stored = scratch_path(obs.sparkSession, "calibration"), None
    for step in range(max_steps):
        # The normal equations applied to the search direction p.
        shared = by_assessor.join(state.select(*assessor, "p"), assessor).groupBy(*submission).agg(F.avg("p").alias("u"))
        moved = by_submission.join(shared, submission).groupBy(*assessor).agg(F.sum("u").alias("w"))
        sums = Observation()
        (state.join(moved, assessor).select(*assessor, "n", "b", "r", "p", (n * p - F.col("w")).alias("q"))
         .observe(sums, F.max(F.abs(r / n)).alias("left"), F.sum(p * q).alias("pq"), F.sum(r * r / n).alias("rr"),
                  F.sum(r * q / n).alias("rq"), F.sum(q * q / n).alias("qq"))
         .write.parquet(f"{folder}/{step}"))
        if stored is not None:
            delete_path(obs.sparkSession, stored)
        stored = f"{folder}/{step}"
        state, d = obs.sparkSession.read.parquet(stored), sums.get
        if d["left"] is None or d["left"] <= tolerance:
            break
        length = d["rr"] / d["pq"]
        turn = max(0.0, 1 - 2 * length * d["rq"] / d["rr"] + length * length * d["qq"] / d["rr"])
        rest = r - F.lit(length) * q
        state = state.select(*assessor, "n", (F.col("b") + F.lit(length) * p).alias("b"), rest.alias("r"),
                             (rest / n + F.lit(turn) * p).alias("p"))
    else:
        raise RuntimeError(f"calibration did not converge in {max_steps} steps")
    by_assessor.unpersist()
    by_submission.unpersist()
    return state.select(*assessor, "b", "n")


def _linked(a: np.ndarray, s: np.ndarray) -> np.ndarray:
    """For each assessor, the first one that submissions link it to."""
    label, n_s = np.arange(a.max() + 1), s.max() + 1
    while True:
        low = np.full(n_s, len(label))
        np.minimum.at(low, s, label[a])
        new = label.copy()
        np.minimum.at(new, a, low[s])
        np.minimum.at(new, label, new.copy())
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _solve_block(rows: pd.DataFrame, keys: list[str], tolerance: float, max_steps: int) -> pd.DataFrame:
    """Grades and biases of the groups of one block; NaN in groups that did not settle."""
    x = rows["x"].to_numpy()
    g, s, a = (rows.groupby([*keys, *of], sort=False).ngroup().to_numpy() for of in ([], ["s"], ["a"]))
    first_s, first_a = np.unique(s, return_index=True)[1], np.unique(a, return_index=True)[1]
    n_s, n_a, group = np.bincount(s), np.bincount(a), g[first_a]

    def spread(of_assessor):
        return np.bincount(a, (np.bincount(s, of_assessor[a]) / n_s)[s])

    def ratio(over, under):
        return np.divide(over, under, out=np.zeros_like(over), where=under > 0)

    b, r = np.zeros(len(n_a)), np.bincount(a, x - (np.bincount(s, x) / n_s)[s])
    p = r / n_a
    for _ in range(max_steps):
        off = np.zeros(group.max() + 1, bool)
        off[group[~(np.abs(r / n_a) <= tolerance)]] = True
        if not off.any():
            break
        q, rr = n_a * p - spread(p), np.bincount(group, r * r / n_a)
        # Settled groups stay as they are.
        length = np.where(off, ratio(rr, np.bincount(group, p * q)), 0.0)[group]
        b, r = b + length * p, r - length * q
        p = r / n_a + ratio(np.bincount(group, r * r / n_a), rr)[group] * p
    else:
        b[off[group]] = np.nan
    part = _linked(a, s)
    b -= (np.bincount(part, b) / np.maximum(np.bincount(part), 1))[part]
    grade = np.bincount(s, x - b[a]) / n_s
    return pd.concat([rows.iloc[first][keys].assign(kind=kind, entity_id=rows[of].to_numpy()[first], value=value, n_obs=n)
                      for kind, of, first, value, n in ((SUBMISSION, "s", first_s, grade, n_s), (ASSESSOR, "a", first_a, b, n_a))])


def calibrate(obs: DataFrame, keys: list[str], tolerance: float = 1e-9, max_steps: int = 10_000,
              most_in_task: int = MOST_ROWS) -> DataFrame:
    """``obs``: keys + ``s`` (submission), ``a`` (assessor), ``x`` (total).

    Returns keys + kind ('submission' | 'assessor'), entity_id, value, n_obs.
    """
    ensure_checkpoint_dir(obs.sparkSession)
    ship_package(obs.sparkSession)
    obs = obs.select(*keys, "s", "a", F.col("x").cast("double").alias("x")).checkpoint()
    small, large = in_blocks(obs, keys, most_in_task)
    types = ", ".join(f"`{k}` {obs.schema[k].dataType.simpleString()}" for k in keys)
    found = small.groupBy("block").applyInPandas(
        lambda rows: _solve_block(rows, keys, tolerance, max_steps),
        f"{types}, kind string, entity_id long, value double, n_obs long").checkpoint()
    if not found.filter("value is null or isnan(value)").isEmpty():
        raise RuntimeError(f"calibration did not converge in {max_steps} steps")
    return found if large is None else found.unionByName(_calibrate_large(large, keys, tolerance, max_steps))


def _calibrate_large(obs: DataFrame, keys: list[str], tolerance: float, max_steps: int) -> DataFrame:
    """``calibrate`` for groups of any size, by joins and aggregations."""
    node_s, node_a = F.col("s") * 2, F.col("a") * 2 + 1
    nodes = (obs.select(*keys, node_s.alias("node"))
             .unionByName(obs.select(*keys, node_a.alias("node"))))
    component = connected_components(nodes, obs.select(*keys, node_s.alias("src"), node_a.alias("dst")), keys)
    biases = (_biases(obs, keys, tolerance, max_steps).withColumn("node", node_a)
              .join(component, keys + ["node"]).drop("node"))
    centre = biases.groupBy(*keys, "component").agg(F.avg("b").alias("c"))
    biases = biases.join(centre, keys + ["component"]).select(*keys, "a", (F.col("b") - F.col("c")).alias("b"), "n")
    grades = obs.join(biases, keys + ["a"]).groupBy(*keys, "s").agg(
        F.avg(F.col("x") - F.col("b")).alias("t"), F.count(F.lit(1)).alias("n"))

    def rows(df: DataFrame, kind: str, entity: str, value: str) -> DataFrame:
        return df.select(*keys, F.lit(kind).alias("kind"), F.col(entity).alias("entity_id"),
                         F.col(value).alias("value"), F.col("n").alias("n_obs"))

    return rows(grades, SUBMISSION, "s", "t").unionByName(rows(biases, ASSESSOR, "a", "b"))
