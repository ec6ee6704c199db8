"""Peer totals: spread, agreement, leniency and comparison with staff grades.

Observations are (current review, matching assessment) pairs with a
non-null entered total.  Per-submission and per-assessor statistics are
built from sums and counts, which Spark aggregates partially on the map
side, instead of comparing reviewers pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.functions.points import OK, points_status
from peergrid.operators.cleaning import (
    current_reviews, distinct_assessments, is_completed, student_roster,
)
from peergrid.operators.matching import assignment_rubrics, matched_scores, review_rows
from peergrid.operators.pairs import gaps_from_histogram, value_histogram
from peergrid.operators.rubric_items import assessment_items, rubric_criteria, winning_items
from peergrid.plans.quality import flag_invalid_points
from peergrid.session import ensure_checkpoint_dir


def _per_submission(t) -> DataFrame:
    obs = matched_scores(t)
    return obs.groupBy("asset_id").agg(
        F.min("course_id").alias("course_id"), F.min("assignment_id").alias("assignment_id"),
        F.min("user_id").alias("user_id"), F.max("points_possible").alias("points_possible"),
        F.count(F.lit(1)).alias("n_scores"), F.avg("total_score").alias("mean_score"),
        F.min("total_score").alias("min_score"), F.max("total_score").alias("max_score"),
        F.stddev_samp("total_score").alias("stddev_score"))


def _ratio(num, den):
    return F.when(den.isNotNull() & (den != 0), num / den)


def peer_score_stats_per_submission(t) -> DataFrame:
    """Summary statistics of the peer totals each submission received."""
    s = _per_submission(t)
    return s.select("course_id", "assignment_id", F.col("asset_id").alias("submission_id"), "user_id",
                    "n_scores", "mean_score", "min_score", "max_score", "stddev_score",
                    _ratio(F.col("mean_score"), F.col("points_possible")).alias("mean_pct"))


def inconsistent_received_scores(t, threshold: float = 0.3) -> DataFrame:
    """Submissions whose peer totals spread more than ``threshold`` of the
    rubric maximum."""
    s = _per_submission(t).filter((F.col("n_scores") >= 2) & (F.col("points_possible") > 0))
    spread = (F.col("max_score") - F.col("min_score")) / F.col("points_possible")
    return (s.withColumn("spread", spread).filter(F.col("spread") > F.lit(threshold))
            .select("course_id", "assignment_id", F.col("asset_id").alias("submission_id"), "user_id",
                    "n_scores", "min_score", "max_score", "spread"))


def peer_vs_staff_scores(t) -> DataFrame:
    """Staff score beside the mean peer total for each graded submission."""
    peer = matched_scores(t).groupBy("asset_id").agg(F.avg("total_score").alias("peer_mean"),
                                                     F.count(F.lit(1)).alias("n_peer"))
    s = t.submissions.filter(F.col("score").isNotNull()).select(
        "course_id", "assignment_id", F.col("id").alias("submission_id"), "user_id",
        F.col("score").alias("staff_score"))
    return (s.join(peer, F.col("submission_id") == F.col("asset_id"))
            .select("course_id", "assignment_id", "submission_id", "user_id", "staff_score", "peer_mean",
                    "n_peer", (F.col("peer_mean") - F.col("staff_score")).alias("difference")))


def peer_staff_agreement_by_assignment(t) -> DataFrame:
    """How well mean peer totals track staff scores, per assignment."""
    rows = peer_vs_staff_scores(t)
    agg = rows.groupBy("course_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("peer_mean", "staff_score").alias("_c"),
        F.var_pop("peer_mean").alias("_vp"), F.var_pop("staff_score").alias("_vs"),
        F.avg(F.abs("difference")).alias("mean_abs_difference"), F.avg("difference").alias("mean_difference"))
    # Spark's corr() divides by zero where all scores are equal, so the quotient is formed here.
    spread = F.sqrt("_vp") * F.sqrt("_vs")
    return agg.select("course_id", "assignment_id", "n", F.when(spread > 0, F.col("_c") / spread).alias("pearson"),
                      "mean_abs_difference", "mean_difference")


def grading_vs_peer_assessments(t) -> DataFrame:
    """Staff rubric total beside the mean peer rubric total per submission.

    The staff total is the latest (greatest ``assessment_seq``) grading
    assessment of the submission that has a total.
    """
    grading = (distinct_assessments(t.rubric_assessments)
               .filter((F.col("assessment_type") == "grading") & F.col("score").isNotNull())
               .groupBy("artifact_id")
               .agg(F.max_by("score", F.struct("assessment_seq", "id")).alias("staff_rubric_score")))
    peer = matched_scores(t).groupBy("asset_id").agg(F.avg("total_score").alias("peer_mean"),
                                                     F.count(F.lit(1)).alias("n_peer"))
    subs = t.submissions.select(F.col("id").alias("submission_id"), "course_id", "assignment_id")
    return (grading.join(peer, F.col("artifact_id") == F.col("asset_id"))
            .join(subs, F.col("artifact_id") == F.col("submission_id"), "left")
            .select("course_id", "assignment_id", F.col("artifact_id").alias("submission_id"),
                    "staff_rubric_score", "peer_mean", "n_peer",
                    (F.col("peer_mean") - F.col("staff_rubric_score")).alias("difference")))


def zero_score_reviews(t) -> DataFrame:
    """Review rows whose entered total is zero, for a check before grading."""
    pairs = review_rows(t, "inner", with_items=True).filter(F.col("total_score") == 0)
    items = F.coalesce(F.col("items"), F.array())
    ok = lambda it: points_status(it["points"]) == F.lit(OK)
    value = lambda it: F.trim(it["points"]).try_cast("double")
    all_zero = F.exists(items, ok) & F.forall(items, lambda it: ~ok(it) | (value(it) == 0))
    return pairs.select("course_id", "assignment_id", "review_id", "assessment_id", "assessor_id", "user_id",
                        "workflow_state", F.size(items).cast("long").alias("n_items"),
                        all_zero.alias("all_items_zero"))


def reviewer_leniency(t) -> DataFrame:
    """How far each reviewer's totals sit from the other reviewers' mean on
    the same submissions, per assignment."""
    obs = matched_scores(t).select("course_id", "assignment_id", "asset_id", "assessor_id", "total_score")
    sub = obs.groupBy("asset_id").agg(F.sum("total_score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    mine = obs.groupBy("asset_id", "assessor_id").agg(F.sum("total_score").alias("_sa"),
                                                      F.count(F.lit(1)).alias("_na"))
    others = (sub.join(mine, "asset_id")
              .filter(F.col("_n") > F.col("_na"))
              .select("asset_id", "assessor_id",
                      ((F.col("_s") - F.col("_sa")) / (F.col("_n") - F.col("_na"))).alias("_other_mean")))
    dev = obs.join(others, ["asset_id", "assessor_id"]).withColumn(
        "_d", F.col("total_score") - F.col("_other_mean"))
    return dev.groupBy("course_id", "assignment_id", "assessor_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_d").alias("mean_deviation"),
        F.avg(F.abs("_d")).alias("mean_abs_deviation"))


def reviewer_agreement_by_assignment(t) -> DataFrame:
    """Mean absolute gap between totals that different reviewers gave the
    same submission, per assignment.

    All pairs on a submission minus the pairs by the same assessor give the
    cross-reviewer pairs; both sums come from sorted histograms, so no pair
    is ever materialised.
    """
    obs = matched_scores(t).select("course_id", "assignment_id", "asset_id", "assessor_id", "total_score",
                                   "points_possible")
    by_assessor = value_histogram(obs, ["asset_id", "assessor_id"], "total_score")
    by_submission = by_assessor.groupBy("asset_id", "_x").agg(F.sum("_c").alias("_c"))
    allp = gaps_from_histogram(by_submission, ["asset_id"])
    same = (gaps_from_histogram(by_assessor, ["asset_id", "assessor_id"])
            .groupBy("asset_id").agg(F.sum("n_pairs").alias("_sp"), F.sum("abs_sum").alias("_ss")))
    meta = obs.groupBy("asset_id").agg(F.min("course_id").alias("course_id"),
                                       F.min("assignment_id").alias("assignment_id"),
                                       F.max("points_possible").alias("points_possible"))
    per_sub = (allp.join(same, "asset_id").join(meta, "asset_id")
               .select("course_id", "assignment_id", "points_possible",
                       (F.col("n_pairs") - F.col("_sp")).alias("_p"), (F.col("abs_sum") - F.col("_ss")).alias("_g"))
               .filter(F.col("_p") > 0))
    agg = per_sub.groupBy("course_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.sum("_p").cast("long").alias("n_pairs"),
        F.sum("_g").alias("_g"), F.max("points_possible").alias("_pp"))
    gap = F.col("_g") / F.col("n_pairs")
    return agg.select("course_id", "assignment_id", "n_submissions", "n_pairs", gap.alias("mean_abs_gap"),
                      _ratio(gap, F.col("_pp")).alias("mean_abs_gap_pct"))


def reciprocal_review_pairs(t) -> DataFrame:
    """Students who review each other in the same assignment."""
    rows = review_rows(t, "left").filter(F.col("assessor_id").isNotNull() & (F.col("assessor_id") != F.col("user_id")))
    edges = rows.groupBy("course_id", "assignment_id", "assessor_id", "user_id").agg(
        F.avg("total_score").alias("_mean"))
    ab = edges.filter(F.col("assessor_id") < F.col("user_id")).select(
        "course_id", "assignment_id", F.col("assessor_id").alias("user_a"), F.col("user_id").alias("user_b"),
        F.col("_mean").alias("score_a_to_b"))
    ba = edges.filter(F.col("assessor_id") > F.col("user_id")).select(
        "course_id", "assignment_id", F.col("user_id").alias("user_a"), F.col("assessor_id").alias("user_b"),
        F.col("_mean").alias("score_b_to_a"))
    return ab.join(ba, ["course_id", "assignment_id", "user_a", "user_b"]).select(
        "course_id", "assignment_id", "user_a", "user_b", "score_a_to_b", "score_b_to_a")


def criterion_score_distribution(t) -> DataFrame:
    """How reviewers scored each rubric criterion, including unscored ones."""
    wins = winning_items(assessment_items(distinct_assessments(t.rubric_assessments)))
    crit = rubric_criteria(t.rubrics).select("rubric_id", "criterion_pos", "criterion_id",
                                              F.col("points").alias("max_points"))
    ok = F.col("points_status") == OK
    stats = (crit.join(wins, ["rubric_id", "criterion_id"], "left")
             .groupBy("rubric_id", "criterion_pos", "criterion_id", "max_points").agg(
                 F.count_if(ok).alias("n_ok"), F.count_if(F.col("points_status") == "invalid").alias("n_invalid"),
                 F.count_if(F.col("points_status") == "nan").alias("n_nan"),
                 F.avg(F.when(ok, F.col("points"))).alias("mean_points"),
                 F.stddev_samp(F.when(ok, F.col("points"))).alias("stddev_points"),
                 F.count_if(ok & (F.col("points") == F.col("max_points"))).alias("_full"),
                 F.count_if(F.col("comment").isNotNull()).alias("n_comments")))
    return stats.select("rubric_id", "criterion_pos", "criterion_id", "max_points", "n_ok", "n_invalid", "n_nan",
                        "mean_points", "stddev_points",
                        F.when(F.col("n_ok") > 0, F.col("_full") / F.col("n_ok")).alias("full_marks_rate"),
                        "n_comments")


def late_submission_review_outcomes(t) -> DataFrame:
    """Reviews and peer totals received by late versus on-time submissions."""
    reviews = current_reviews(t.peer_reviews).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("_r"), F.count_if(is_completed()).alias("_c"))
    peer = matched_scores(t).groupBy("asset_id").agg(F.sum("total_score").alias("_s"),
                                                     F.count(F.lit(1)).alias("_n"))
    subs = (t.submissions.filter(F.coalesce(F.col("workflow_state") != "unsubmitted", F.lit(True)))
            .select("course_id", "assignment_id", F.col("id").alias("asset_id"), "late"))
    joined = subs.join(reviews, "asset_id", "left").join(peer, "asset_id", "left")
    agg = joined.groupBy("course_id", "assignment_id", "late").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("n_reviews"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_completed"),
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return agg.select("course_id", "assignment_id", "late", "n_submissions", "n_reviews", "n_completed",
                      F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_peer_score"))


def rubric_usage(t) -> DataFrame:
    """Per rubric: assignments and courses using it, assessments by kind."""
    uses = (t.assignments.filter(F.col("rubric_settings.id").isNotNull())
            .groupBy(F.col("rubric_settings.id").alias("rubric_id"))
            .agg(F.count(F.lit(1)).alias("n_assignments"), F.count_distinct("course_id").alias("n_courses")))
    kinds = distinct_assessments(t.rubric_assessments).groupBy("rubric_id").agg(
        F.count_if(F.col("assessment_type") == "peer_review").alias("n_peer"),
        F.count_if(F.col("assessment_type") == "grading").alias("n_grading"),
        F.count_if(F.coalesce(~F.col("assessment_type").isin("peer_review", "grading"), F.lit(True))).alias("n_other"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (t.rubrics.select(F.col("id").alias("rubric_id"), "title",
                             F.size(F.coalesce("data", F.array())).cast("int").alias("n_criteria"))
            .join(uses, "rubric_id", "left").join(kinds, "rubric_id", "left")
            .select("rubric_id", "title", "n_criteria", z("n_assignments"), z("n_courses"), z("n_peer"),
                    z("n_grading"), z("n_other")))


def assignment_dashboard(t) -> DataFrame:
    """One summary row per assignment: rubric, roster, workload, scores, issues."""
    from peergrid.plans.quality import validate_inputs

    ar = assignment_rubrics(t.assignments, t.rubrics).select("course_id", "assignment_id", "status")
    students = student_roster(t.users).groupBy("course_id").agg(F.count(F.lit(1)).alias("n_students"))
    rows = review_rows(t, "left")
    per_review = rows.groupBy("assignment_id", "review_id").agg(
        F.max(is_completed().cast("int")).alias("_done"),
        F.max(F.col("assessment_id").isNotNull().cast("int")).alias("_scored"),
        F.sum("total_score").alias("_s"), F.count("total_score").alias("_n"))
    per_assignment = per_review.groupBy("assignment_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("_done").cast("long").alias("n_completed"),
        F.sum("_scored").cast("long").alias("n_scored"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    issues = validate_inputs(t).groupBy("assignment_id").agg(F.count(F.lit(1)).alias("n_issues"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (ar.join(students, "course_id", "left").join(per_assignment, "assignment_id", "left")
            .join(issues, "assignment_id", "left")
            .select("course_id", "assignment_id", F.col("status").alias("rubric_status"), z("n_students"),
                    z("n_reviews"), z("n_completed"), z("n_scored"),
                    F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_score"), z("n_issues")))


def approx_score_quantiles(t, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of peer totals per assignment.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built
    on the map side and merged, with rank error at most n / accuracy.
    """
    obs = matched_scores(t)
    return (obs.groupBy("course_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_score", [0.5, 0.9], accuracy).alias("_q"))
        .select("course_id", "assignment_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def calibrated_peer_grades(t) -> DataFrame:
    """Each submission's estimated grade and each reviewer's bias, fitted
    jointly by least squares from all peer totals of an assignment (biases
    of each connected group of reviewers and submissions sum to zero)."""
    from peergrid.operators.calibration import calibrate

    obs = matched_scores(t).select("course_id", "assignment_id", F.col("asset_id").alias("s"),
                                   F.col("assessor_id").alias("a"), F.col("total_score").alias("x"))
    return calibrate(obs, ["course_id", "assignment_id"]).select(
        "course_id", "assignment_id", "kind", "entity_id", "value", "n_obs")


def assessor_reliability(t) -> DataFrame:
    """How far each assessor's totals sit from the calibrated grades of the
    submissions, as a share of the rubric's maximum, over all courses."""
    from peergrid.operators.calibration import SUBMISSION, calibrate

    ensure_checkpoint_dir(t.spark)
    keys = ["course_id", "assignment_id"]
    obs = (matched_scores(t).filter(F.col("points_possible") > 0)
           .select(*keys, F.col("asset_id").alias("s"), F.col("assessor_id").alias("a"), F.col("total_score").alias("x"),
                   "points_possible").checkpoint())
    grades = (calibrate(obs, keys).filter(F.col("kind") == SUBMISSION)
              .select(*keys, F.col("entity_id").alias("s"), F.col("value").alias("t")))
    deviation = (F.col("x") - F.col("t")) / F.col("points_possible")
    return obs.join(grades, keys + ["s"]).groupBy(F.col("a").alias("assessor_id")).agg(
        F.count_distinct("course_id").alias("n_courses"), F.count_distinct("assignment_id").alias("n_assignments"),
        F.count(F.lit(1)).alias("n_scores"), F.avg(deviation).alias("mean_deviation"),
        F.avg(F.abs(deviation)).alias("mean_abs_deviation"))


def rubric_criterion_drift(t) -> DataFrame:
    """How each criterion of a shared rubric is scored in each assignment
    that uses it, against the rubric-wide mean.

    Uses the valid points (last entry per criterion) of assessments that
    match a current review.  ``drift`` is the assignment's mean minus the
    mean over all assignments of the rubric; ``drift_pct`` divides it by
    the criterion's maximum.  Only rubrics of two or more assignments.
    """
    pairs = (review_rows(t, "inner").select("course_id", "assignment_id", "assessment_id", "rubric_id")
             .dropDuplicates(["assignment_id", "assessment_id"]))
    wins = (winning_items(assessment_items(distinct_assessments(t.rubric_assessments)))
            .filter(F.col("points_status") == OK).select("assessment_id", "criterion_id", "points"))
    crit = (rubric_criteria(t.rubrics).groupBy("rubric_id", "criterion_id")
            .agg(F.min("criterion_pos").alias("criterion_pos"), F.min_by("points", "criterion_pos").alias("max_points")))
    cells = pairs.join(wins, "assessment_id").join(crit, ["rubric_id", "criterion_id"])
    per = cells.groupBy("rubric_id", "criterion_id", "criterion_pos", "max_points", "course_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("points").alias("_s"))
    overall = per.groupBy("rubric_id", "criterion_id").agg(
        (F.sum("_s") / F.sum("n")).alias("rubric_mean"), F.count(F.lit(1)).alias("_k"))
    drift = F.col("_s") / F.col("n") - F.col("rubric_mean")
    return (per.join(overall.filter(F.col("_k") >= 2), ["rubric_id", "criterion_id"])
            .select("rubric_id", "criterion_id", "criterion_pos", "course_id", "assignment_id", "n",
                    (F.col("_s") / F.col("n")).alias("mean_points"), "rubric_mean", drift.alias("drift"),
                    _ratio(drift, F.col("max_points")).alias("drift_pct")))


def grading_decision_sheet(t) -> DataFrame:
    """Per submission the median of its peer totals, as a share of the rubric's
    maximum, and what to check before accepting it as the grade."""
    flagged = flag_invalid_points(t).select("assessment_id", F.lit(True).alias("_invalid"))
    given = (review_rows(t, "inner").select(F.col("asset_id").alias("submission_id"), "assessment_id", "total_score")
             .distinct().join(flagged, "assessment_id", "left").groupBy("submission_id").agg(
                 F.count("total_score").alias("n_scores"), F.median("total_score").alias("_median"),
                 F.min("total_score").alias("_low"), F.max("total_score").alias("_high"),
                 F.bool_or(F.col("total_score") == 0).alias("_zero"), F.max("_invalid").alias("_invalid")))
    done = (current_reviews(t.peer_reviews).filter(is_completed()).groupBy(F.col("asset_id").alias("submission_id"))
            .agg(F.count(F.lit(1)).alias("n_completed")))
    rubric = assignment_rubrics(t.assignments, t.rubrics).select("assignment_id", "points_possible", "peer_review_count")
    most = F.when(F.col("points_possible") > 0, F.col("points_possible"))
    n_completed = F.coalesce("n_completed", F.lit(0))
    checks = F.array(F.when(F.col("_zero"), "zero_score"),
                     F.when((F.col("_high") - F.col("_low")) / most > 0.3, "inconsistent"),
                     F.when(n_completed < F.col("peer_review_count"), "few_reviews"),
                     F.when(F.col("_invalid"), "invalid_points"))
    return (t.submissions.filter("workflow_state != 'unsubmitted'").withColumnRenamed("id", "submission_id")
            .join(rubric, "assignment_id").join(given, "submission_id", "left").join(done, "submission_id", "left")
            .select("course_id", "assignment_id", "submission_id", "user_id",
                    F.coalesce("n_scores", F.lit(0)).alias("n_scores"), (F.col("_median") / most).alias("suggested_pct"),
                    n_completed.alias("n_completed"), F.col("score").alias("staff_score"),
                    F.array_compact(checks).alias("checks")))


def criterion_rater_reliability(t) -> DataFrame:
    """Krippendorff's alpha (interval data) of each rubric criterion.

    The squared differences of all pairs of values follow from their number,
    sum and sum of squares, so no pairs are formed.
    """
    peers = distinct_assessments(t.rubric_assessments).filter(
        (F.col("assessment_type") == "peer_review") & F.col("assessor_id").isNotNull())
    latest = peers.groupBy("rubric_id", "artifact_id", "assessor_id").agg(
        F.max_by(F.struct("id", "data"), "assessment_seq").alias("a"))
    items = winning_items(assessment_items(latest.select("rubric_id", "a.*")))
    owner = latest.select(F.col("a.id").alias("assessment_id"), "artifact_id")

    def spread(n, total, squares):
        return 2 * F.greatest(F.lit(0.0), n * squares - total * total)

    v = F.col("points")
    per = (items.filter(F.col("points_status") == OK).join(owner, "assessment_id")
           .groupBy("rubric_id", "criterion_id", "artifact_id")
           .agg(F.count(v).alias("m"), F.sum(v).alias("s"), F.sum(v * v).alias("q"), F.min(v).alias("lo"), F.max(v).alias("hi"))
           .filter("m > 1"))
    within = F.when(F.col("lo") < F.col("hi"), spread(F.col("m"), F.col("s"), F.col("q"))).otherwise(0.0) / (F.col("m") - 1)
    total = per.groupBy("rubric_id", "criterion_id").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.sum("m").alias("n_values"), F.sum(within).alias("within"),
        F.sum("s").alias("s"), F.sum("q").alias("q"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    n = F.col("n_values")
    alpha = F.when(F.col("lo") < F.col("hi"), 1 - (F.col("within") / n) / (spread(n, F.col("s"), F.col("q")) / (n * (n - 1))))
    return (rubric_criteria(t.rubrics).join(total, ["rubric_id", "criterion_id"], "left")
            .select("rubric_id", "criterion_pos", "criterion_id", F.coalesce("n_submissions", F.lit(0)).alias("n_submissions"),
                    F.coalesce("n_values", F.lit(0)).alias("n_values"), alpha.alias("alpha")))
