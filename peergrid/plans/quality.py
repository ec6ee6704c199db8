"""Data-quality checks returned as tables instead of stopping a run.

Each check names the rows a report would silently drop, double count or
mislabel, so staff can fix the export or read the report with care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.functions.points import INVALID, NAN, OK, points_status
from peergrid.operators.cleaning import (
    current_reviews, distinct_assessments, first_roster_entries, student_roster,
)
from peergrid.operators.matching import assignment_rubrics, review_rows
from peergrid.operators.rubric_items import assessment_items, first_criteria, winning_items

ERROR, WARNING = "error", "warning"


def validate_inputs(t) -> DataFrame:
    """Per assignment, the input problems that stop or weaken its reports.

    Errors (the scope is skipped): ``unknown_course``, ``no_students``,
    ``no_reviews``.  Warnings (reported without scores): ``no_rubric``,
    ``missing_rubric``, ``no_assessments``.  Other assignments are still
    reported.
    """
    ar = assignment_rubrics(t.assignments, t.rubrics)
    courses = t.courses.select(F.col("id").alias("course_id"), F.lit(True).alias("_course"))
    students = student_roster(t.users).groupBy("course_id").agg(F.lit(True).alias("_students"))
    reviewed = current_reviews(t.peer_reviews).groupBy("assignment_id").agg(F.lit(True).alias("_reviews"))
    assessed = (distinct_assessments(t.rubric_assessments).groupBy("rubric_id")
                .agg(F.lit(True).alias("_assessed")))
    a = (ar.join(courses, "course_id", "left").join(students, "course_id", "left")
         .join(reviewed, "assignment_id", "left").join(assessed, "rubric_id", "left"))
    issues = F.array(
        F.when(F.col("_course").isNull(), F.struct(F.lit("unknown_course").alias("issue"), F.lit(ERROR).alias("severity"))),
        F.when(F.col("_students").isNull(), F.struct(F.lit("no_students").alias("issue"), F.lit(ERROR).alias("severity"))),
        F.when(F.col("_reviews").isNull(), F.struct(F.lit("no_reviews").alias("issue"), F.lit(ERROR).alias("severity"))),
        F.when(F.col("status") == "none", F.struct(F.lit("no_rubric").alias("issue"), F.lit(WARNING).alias("severity"))),
        F.when(F.col("status") == "missing", F.struct(F.lit("missing_rubric").alias("issue"), F.lit(WARNING).alias("severity"))),
        F.when((F.col("status") == "ok") & F.col("_assessed").isNull(),
               F.struct(F.lit("no_assessments").alias("issue"), F.lit(WARNING).alias("severity"))),
    )
    return (a.select("course_id", "assignment_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
            .select("course_id", "assignment_id", "i.issue", "i.severity"))


def clean_points(t) -> DataFrame:
    """Every entered rubric item with its raw token, value and status."""
    items = assessment_items(distinct_assessments(t.rubric_assessments))
    return items.select("assessment_id", "item_pos", "criterion_id", "raw", "points", "points_status")


def flag_invalid_points(t) -> DataFrame:
    """Assessments with at least one invalid points entry, in any position.

    NaN alone does not qualify; an empty item list is valid.  Items are counted
    within their row, so that no item list is shuffled.
    """
    def n_items(status: str):
        return F.size(F.filter("data", lambda i: points_status(i["points"]) == F.lit(status))).cast("long")

    return (t.rubric_assessments.withColumn("n_invalid", n_items(INVALID)).filter(F.col("n_invalid") > 0)
            .select(F.col("id").alias("assessment_id"), "rubric_id", "assessor_id", "artifact_id", "n_invalid",
                    n_items(NAN).alias("n_nan"), F.size("data").cast("long").alias("n_items"))
            .dropDuplicates(["assessment_id"]))


def orphan_assessments(t) -> DataFrame:
    """Peer assessments that match no current review (left out of reports)."""
    matched = review_rows(t, "inner").select("assessment_id").distinct()
    a = distinct_assessments(t.rubric_assessments).filter(F.col("assessment_type") == "peer_review")
    return (a.select(F.col("id").alias("assessment_id"), "rubric_id", "assessor_id", "artifact_id", "score")
            .join(matched, "assessment_id", "left_anti"))


def duplicate_assessments(t) -> DataFrame:
    """Current reviews with two or more matching assessments."""
    pairs = review_rows(t, "inner")
    key = F.struct(F.col("assessment_seq"), F.col("assessment_id"), F.col("total_score").alias("v"))
    return (pairs.groupBy("course_id", "assignment_id", "review_id", "assessor_id", "user_id")
            .agg(F.count_distinct("assessment_id").alias("n_assessments"),
                 F.array_sort(F.collect_list(key)).alias("_k"))
            .filter(F.col("n_assessments") >= 2)
            .select("course_id", "assignment_id", "review_id", "assessor_id", "user_id", "n_assessments",
                    F.transform("_k", lambda x: x["v"]).alias("scores")))


def score_total_mismatch(t) -> DataFrame:
    """Assessments whose entered total differs from the sum of valid points
    (last entry per criterion)."""
    a = distinct_assessments(t.rubric_assessments)
    wins = winning_items(assessment_items(a))
    sums = wins.groupBy("assessment_id").agg(
        F.sum(F.when(F.col("points_status") == OK, F.col("points"))).alias("_s"))
    return (a.filter(F.col("score").isNotNull())
            .select(F.col("id").alias("assessment_id"), "rubric_id", "score")
            .join(sums, "assessment_id", "left")
            .withColumn("item_sum", F.coalesce("_s", F.lit(0.0)))
            .filter(F.abs(F.col("score") - F.col("item_sum")) > F.lit(1e-9))
            .select("assessment_id", "rubric_id", "score", "item_sum",
                    (F.col("score") - F.col("item_sum")).alias("difference")))


def points_out_of_range(t) -> DataFrame:
    """Valid points below zero or above the criterion's maximum."""
    items = assessment_items(distinct_assessments(t.rubric_assessments)).filter(F.col("points_status") == OK)
    crit = first_criteria(t.rubrics).select("rubric_id", "criterion_id", F.col("points").alias("max_points"))
    return (items.join(crit, ["rubric_id", "criterion_id"])
            .filter((F.col("points") < 0) | (F.col("points") > F.col("max_points")))
            .select("assessment_id", "item_pos", "criterion_id", "points", "max_points"))


def unknown_criteria_usage(t) -> DataFrame:
    """Per rubric, assessment items whose criterion id it does not define."""
    items = assessment_items(distinct_assessments(t.rubric_assessments))
    crit = first_criteria(t.rubrics).select("rubric_id", "criterion_id", F.lit(True).alias("_known"))
    known = items.join(crit, ["rubric_id", "criterion_id"], "left")
    return (known.filter(F.col("_known").isNull())
            .groupBy("rubric_id", "criterion_id")
            .agg(F.count(F.lit(1)).alias("n_items"), F.count_distinct("assessment_id").alias("n_assessments")))


def self_reviews(t) -> DataFrame:
    """Current reviews whose assessor is the assessee."""
    return (current_reviews(t.peer_reviews).filter(F.col("assessor_id") == F.col("user_id"))
            .select("course_id", "assignment_id", F.col("id").alias("review_id"), "user_id",
                    "workflow_state"))


def off_roster_participants(t) -> DataFrame:
    """Current reviews whose assessor or assessee is not a roster student of
    the course (the reports name them ``User Not Found``)."""
    reviews = current_reviews(t.peer_reviews)
    roles = reviews.select(
        "course_id", "assignment_id", F.col("id").alias("review_id"),
        F.explode(F.array(F.struct(F.lit("assessor").alias("role"), F.col("assessor_id").alias("user_id")),
                          F.struct(F.lit("assessee").alias("role"), F.col("user_id").alias("user_id"))))
        .alias("p")).select("course_id", "assignment_id", "review_id", "p.role", "p.user_id")
    roles = roles.filter(F.col("user_id").isNotNull())
    students = student_roster(t.users).select("course_id", F.col("id").alias("user_id"))
    entries = first_roster_entries(t.users).select("course_id", F.col("id").alias("user_id"),
                                                    "enrollment_type")
    return (roles.join(students, ["course_id", "user_id"], "left_anti")
            .join(entries, ["course_id", "user_id"], "left")
            .select("course_id", "assignment_id", "review_id", "role", "user_id", "enrollment_type"))


def roster_duplicates(t) -> DataFrame:
    """Users listed more than once on a course roster, with their names."""
    u = t.users
    per_name = (u.filter(F.col("name").isNotNull()).groupBy("course_id", "id", "name")
                .agg(F.min("roster_seq").alias("_first")))
    names = (per_name.groupBy("course_id", "id")
             .agg(F.array_sort(F.collect_list(F.struct("_first", "name"))).alias("_n")))
    dups = u.groupBy("course_id", "id").agg(F.count(F.lit(1)).alias("entries")).filter(F.col("entries") >= 2)
    empty = F.array().cast("array<string>")
    return (dups.join(names, ["course_id", "id"], "left")
            .select("course_id", F.col("id").alias("user_id"), "entries",
                    F.coalesce(F.transform("_n", lambda x: x["name"]), empty).alias("names"))
            .withColumn("name_conflict", F.size("names") > 1))


def reviews_by_staff(t) -> DataFrame:
    """Current reviews whose assessor is enrolled in the course, not as a student."""
    entries = first_roster_entries(t.users).filter(F.col("enrollment_type") != "student").select(
        "course_id", F.col("id").alias("assessor_id"), "enrollment_type")
    return (current_reviews(t.peer_reviews).join(entries, ["course_id", "assessor_id"])
            .select("course_id", "assignment_id", F.col("id").alias("review_id"), "assessor_id",
                    "enrollment_type", "workflow_state"))


def courses_without_peer_reviews(t) -> DataFrame:
    """Courses with no current review at all, with their assignment and roster sizes."""
    reviewed = current_reviews(t.peer_reviews).select("course_id").distinct()
    n_assign = t.assignments.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_assignments"))
    n_students = student_roster(t.users).groupBy("course_id").agg(F.count(F.lit(1)).alias("n_students"))
    return (t.courses.select(F.col("id").alias("course_id"), "name")
            .join(reviewed, "course_id", "left_anti")
            .join(n_assign, "course_id", "left").join(n_students, "course_id", "left")
            .select("course_id", "name", F.coalesce("n_assignments", F.lit(0)).cast("long").alias("n_assignments"),
                    F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students")))


def explode_criterion_items(t) -> DataFrame:
    """One value per (assessment, criterion id): the last entry wins, even
    when it is NULL or invalid; ``item_pos`` is that entry's position."""
    wins = winning_items(assessment_items(distinct_assessments(t.rubric_assessments)))
    return wins.select("assessment_id", "rubric_id", "criterion_id", "item_pos", "raw", "points", "points_status",
                       "comment")
