"""Patterns in peer scores: weaknesses that go together, shifts of level over
the term, and the order of submissions whatever scale a reviewer used."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peergrid.functions.points import OK, points_status, points_value
from peergrid.functions.timeutil import utc_day
from peergrid.operators.blocks import MOST_ROWS, in_blocks
from peergrid.operators.cleaning import distinct_assessments
from peergrid.operators.matching import single_scores
from peergrid.operators.running import running_total
from peergrid.session import ensure_checkpoint_dir, ship_package

SCOPE = ["course_id", "assignment_id"]


def _failed_criteria(t) -> DataFrame:
    """Peer assessments by rubric and by the set of criteria that they score
    below half of the maximum: ``rubric_id``, ``failed`` (sorted ids), ``n``."""
    rubrics = t.rubrics.select(F.col("id").alias("rubric_id"), F.coalesce("data", F.array()).alias("defined"))
    peers = distinct_assessments(t.rubric_assessments).filter("assessment_type = 'peer_review'")
    rows = (peers.select("rubric_id", F.reverse(F.coalesce("data", F.array())).alias("items")).join(rubrics, "rubric_id"))

    def fails(criterion_id):
        given = F.get(F.filter("items", lambda i: i["criterion_id"] == criterion_id), F.lit(0))["points"]
        most = F.get(F.filter("defined", lambda c: c["id"] == criterion_id), F.lit(0))["points"]
        return F.coalesce((points_status(given) == OK) & (most > 0) & (points_value(given) < most / 2), F.lit(False))

    ids = F.array_distinct(F.filter(F.col("defined")["id"], lambda c: c.isNotNull()))
    return (rows.select("rubric_id", F.array_sort(F.filter(ids, fails)).alias("failed"))
            .groupBy("rubric_id", "failed").agg(F.count(F.lit(1)).alias("n")))


def criteria_failing_together(t, min_share: float = 0.05) -> DataFrame:
    """Sets of two or more criteria that reviewers score low together in at
    least ``min_share`` of a rubric's assessments, and how much more often than
    if they failed independently (``lift``).

    Assessments with the same failures are counted first.  Sets then grow by one
    criterion at a time, and only those that are frequent grow on, since no
    larger set is more frequent than its parts.
    """
    ensure_checkpoint_dir(t.spark)
    rows = _failed_criteria(t).checkpoint()
    totals = rows.groupBy("rubric_id").agg(F.sum("n").alias("n_all"))
    # Shares are compared as the quotients that the result shows.
    frequent = F.col("n_together") / F.col("n_all") >= min_share

    def counted(grown: DataFrame) -> DataFrame:
        return (grown.groupBy("rubric_id", "criteria").agg(F.sum("n").alias("n_together"))
                .join(totals, "rubric_id").filter(frequent))

    single = counted(rows.select("rubric_id", "n", F.explode("failed").alias("c")).select("rubric_id", "n", F.array("c").alias("criteria")))
    single = single.checkpoint()
    grown = rows.select("rubric_id", "failed", "n", F.explode("failed").alias("c")).select(
        "rubric_id", "failed", "n", F.array("c").alias("criteria")).join(single.select("rubric_id", "criteria"), ["rubric_id", "criteria"])
    last = single.select("rubric_id", F.col("criteria")[0].alias("next"))
    found = None
    while True:
        following = F.filter("failed", lambda c: c > F.element_at("criteria", -1))
        grown = (grown.select("rubric_id", "failed", "n", "criteria", F.explode(following).alias("next")).join(last, ["rubric_id", "next"])
                 .select("rubric_id", "failed", "n", F.array_append("criteria", F.col("next")).alias("criteria")).checkpoint())
        level = counted(grown).checkpoint()
        found = level if found is None else found.unionByName(level)
        if level.isEmpty():
            break
        grown = grown.join(level.select("rubric_id", "criteria"), ["rubric_id", "criteria"])
    alone = single.select("rubric_id", F.col("criteria")[0].alias("c"), (F.col("n_together") / F.col("n_all")).alias("p"))
    chance = (found.select("rubric_id", "criteria", F.explode("criteria").alias("c")).join(alone, ["rubric_id", "c"])
              .groupBy("rubric_id", "criteria").agg(F.product("p").alias("chance")))
    share = F.col("n_together") / F.col("n_all")
    return (found.join(chance, ["rubric_id", "criteria"])
            .select("rubric_id", "criteria", "n_together", share.alias("share"), (share / F.col("chance")).alias("lift")))


def level_stretches(n: np.ndarray, mean: np.ndarray, within: np.ndarray, cut_cost: float) -> list[int]:
    """First days of the stretches that cost least: the squared differences of
    all scores from their stretch's mean, plus ``cut_cost`` for every cut.

    Days are given by number of scores, mean, and squared differences from the
    day's mean.  The best stretches up to a day follow from the best ones up to
    each earlier day.
    """
    count, total = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(n * mean))
    squares = np.append(0, np.cumsum(within + n * mean * mean))
    best, came = np.zeros(len(n) + 1), np.zeros(len(n) + 1, int)
    best[0] = -cut_cost
    for day in range(1, len(n) + 1):
        k, s = count[day] - count[:day], total[day] - total[:day]
        cost = best[:day] + cut_cost + squares[day] - squares[:day] - s * s / k
        # Of stretches that cost the same, the longest.
        came[day] = int(np.argmax(cost <= cost.min() + 1e-10))
        best[day] = cost[came[day]]
    starts, day = [], len(n)
    while day:
        day = int(came[day])
        starts.append(day)
    return starts[::-1]


_STRETCHES = ("course_id long, stretch_no int, first_day date, last_day date, n_scores long, mean_score double, "
              "change double")


def _course_stretches(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    n, mean, within = (days[c].to_numpy(float) for c in ("n", "mean", "within"))
    centre = (n * mean).sum() / n.sum()
    variance = (within + n * (mean - centre) ** 2).sum() / n.sum()
    # Equal scores leave rounding behind, which is no variance.
    starts = level_stretches(n, mean - centre, within, 3 * variance * math.log(n.sum())) if variance > 1e-20 else [0]
    rows, before = [], None
    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(n)]), 1):
        level = float((n[a:b] * mean[a:b]).sum() / n[a:b].sum())
        rows.append((days["course_id"].iloc[0], k, days["day"].iloc[a], days["day"].iloc[b - 1], int(n[a:b].sum()), level,
                     None if before is None else level - before))
        before = level
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _STRETCHES.split(", ")])


def score_level_shifts(t) -> DataFrame:
    """Stretches of the term over which a course's peer scores kept their level.

    Scores are summed by day in Spark, so what one course hands to a task is a
    row for each day of the term, whatever its size.
    """
    score = F.col("total_score") / F.col("points_possible")
    days = (single_scores(t).filter("points_possible > 0").groupBy("course_id", utc_day(F.col("assessed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean"), (F.var_pop(score) * F.count(F.lit(1))).alias("within")))
    return days.groupBy("course_id").applyInPandas(_course_stretches, _STRETCHES)


#: Part of the last step that is taken again with the next one.
MOMENTUM = 0.5


def _block_strengths(rows: pd.DataFrame, tolerance: float, max_rounds: int) -> pd.DataFrame:
    """Strengths (as logarithms, ``now``) of the submissions of one block of
    assignments; NaN if they did not settle."""
    rows = rows.sort_values([*SCOPE, "assessor_id", "place"])
    reviewer, place = (rows.groupby([*SCOPE, "assessor_id", *of], sort=False).ngroup().to_numpy() for of in ([], ["place"]))
    sub = rows.groupby([*SCOPE, "submission_id"], sort=False).ngroup().to_numpy()
    first, n = np.unique(sub, return_index=True)[1], np.bincount(sub)

    def bounds(run):
        """For each row, where its run of equal values starts and ends."""
        ends = np.cumsum(np.bincount(run))
        return np.append(0, ends)[run], ends[run]

    (all_from, all_to), (same_from, same_to) = bounds(reviewer), bounds(place)
    now = before = np.zeros(len(n))
    for _ in range(max_rounds):
        w = np.exp(now + MOMENTUM * (now - before))
        up_to = np.append(0, np.cumsum(w[sub]))
        chance = 1 / (w[sub] + up_to[same_from] - up_to[all_from])
        up_to = np.append(0, np.cumsum(chance))
        calls = np.bincount(sub, chance + up_to[all_to] - up_to[same_to])
        now, before = np.log((n + 1) / (calls + 2 / (1 + w))), now
        if np.abs(now - before).max() <= tolerance:
            break
    else:
        now = np.full(len(n), np.nan)
    # Equal strengths differ by rounding here, which would decide their order.
    return rows.iloc[first][[*SCOPE, "submission_id"]].assign(n=n, now=np.round(now, 11) + 0.0)


def _strengths(scores: DataFrame, tolerance: float, max_rounds: int) -> DataFrame:
    """``_block_strengths`` for assignments of any size, by joins and windows."""
    by_reviewer, by_submission = [*SCOPE, "assessor_id"], [*SCOPE, "submission_id"]
    placed = Window.partitionBy(*by_reviewer).orderBy("place")
    state = scores.groupBy(*by_submission).agg(F.count(F.lit(1)).alias("n"), F.lit(0.0).alias("now"), F.lit(0.0).alias("before")).checkpoint()
    for _ in range(max_rounds):
        ahead = state.withColumn("w", F.exp(F.col("now") + MOMENTUM * (F.col("now") - F.col("before"))))
        rows = scores.join(ahead.select(*by_submission, "w"), by_submission)
        lower = F.coalesce(F.sum("w").over(placed.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rows = rows.withColumn("chance", 1 / (F.col("w") + lower))
        higher = F.coalesce(F.sum("chance").over(placed.rangeBetween(1, Window.unboundedFollowing)), F.lit(0.0))
        calls = rows.withColumn("calls", F.col("chance") + higher).groupBy(*by_submission).agg(F.sum("calls").alias("calls"))
        new = F.log((F.col("n") + 1) / (F.col("calls") + 2 / (1 + F.col("w"))))
        state = (ahead.join(calls, by_submission).select(*by_submission, "n", new.alias("now"), F.col("now").alias("before")).checkpoint())
        if (state.agg(F.max(F.abs(F.col("now") - F.col("before")))).first()[0] or 0) <= tolerance:
            return state.drop("before")
    raise RuntimeError(f"strengths did not settle in {max_rounds} rounds")


def submission_ranking(t, tolerance: float = 1e-5, max_rounds: int = 1000, most_in_task: int = MOST_ROWS) -> DataFrame:
    """Strengths that explain best in which order reviewers placed submissions.

    For each reviewer and submission, the submission was chosen over those that
    the reviewer scored strictly lower; a weak pull towards 1 keeps strengths
    finite.  Every round sets each strength to what its choices call for, given
    all others, until none changes by more than ``tolerance``, as a share.
    Assignments of up to ``most_in_task`` rows go through their rounds in a task.
    """
    ensure_checkpoint_dir(t.spark)
    ship_package(t.spark)
    by_reviewer, by_submission = [*SCOPE, "assessor_id"], [*SCOPE, "submission_id"]
    order = Window.partitionBy(*by_reviewer).orderBy("score")
    scores = (single_scores(t).groupBy(*by_reviewer, F.col("asset_id").alias("submission_id")).agg(F.avg("total_score").alias("score"))
              .withColumn("place", F.dense_rank().over(order)).drop("score").checkpoint())
    small, large = in_blocks(scores, SCOPE, most_in_task)
    state = small.groupBy("block").applyInPandas(
        lambda rows: _block_strengths(rows, tolerance, max_rounds),
        "course_id long, assignment_id long, submission_id long, n long, now double").checkpoint()
    if not state.filter("now is null or isnan(now)").isEmpty():
        raise RuntimeError(f"strengths did not settle in {max_rounds} rounds")
    if large is not None:
        state = state.unionByName(_strengths(large, tolerance, max_rounds))
    # Positions by narrow bands of strength, so that no task orders a whole assignment.
    ranked = state.withColumn("band", F.floor(-50 * F.col("now"))).withColumn("rank", F.struct((-F.col("now")).alias("s"), "submission_id"))
    ranked = running_total(ranked, SCOPE, "rank", F.lit(1), "above", order=["band"], buckets=1)
    return ranked.select(*by_submission, F.exp("now").alias("strength"), (F.col("above") + 1).cast("long").alias("position"),
                         F.col("n").alias("n_assessors"))
