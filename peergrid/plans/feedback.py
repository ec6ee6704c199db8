"""What comes back to the authors of submissions: staff grades and feedback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peergrid.functions.points import points_value
from peergrid.functions.text import double_text, none_text
from peergrid.functions.timeutil import hours_between
from peergrid.operators.cleaning import current_reviews, is_completed
from peergrid.operators.matching import review_rows
from peergrid.operators.quantiles import exact_quantile
from peergrid.session import ensure_checkpoint_dir


def staff_grading_turnaround(t) -> DataFrame:
    """Per assignment, how long staff took to grade the work handed in.

    A submission's first grade is its earliest entry with a score that was not
    made before the work was handed in; earlier ones are placeholders.
    ``n_before_reviews`` counts grades given while a peer review of the work
    was still open, or before its last update.
    """
    keys = ["course_id", "assignment_id"]
    handed_in = (t.submissions.filter(F.col("submitted_at").isNotNull())
                 .select(*keys, F.col("id").alias("submission_id"), "submitted_at"))
    scored = t.grade_entries.filter(F.col("score").isNotNull()).groupBy("submission_id").agg(
        F.collect_set("graded_at").alias("times"))
    reviews = current_reviews(t.peer_reviews).groupBy(F.col("asset_id").alias("submission_id")).agg(
        F.count_if(~is_completed()).alias("open"), F.max("updated_at").alias("last"))
    first = F.array_min(F.filter("times", lambda at: at >= F.col("submitted_at")))
    graded = (handed_in.join(scored, "submission_id", "left").withColumn("first", first)
              .join(reviews, "submission_id", "left"))
    early = (F.col("open") > 0) | (F.col("last") > F.col("first"))
    ensure_checkpoint_dir(t.spark)
    graded = graded.select(*keys, hours_between(F.col("submitted_at"), F.col("first")).alias("hours"),
                           (F.col("first").isNotNull() & early).alias("early")).checkpoint()
    counts = graded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_submitted"), F.count("hours").alias("n_graded"), F.avg("hours").alias("mean_hours"),
        F.count_if("early").alias("n_before_reviews"))
    return (counts.join(exact_quantile(graded, keys, "hours", 0.5, "median_hours"), keys, "left")
            .select(*keys, "n_submitted", "n_graded", "mean_hours", "median_hours", "n_before_reviews"))


def _given(values: Column) -> Column:
    return F.array_sort(F.filter(values, lambda v: v.isNotNull()))


def student_feedback_digest(t) -> DataFrame:
    """All feedback on a submission in one row, without telling who gave it.

    Totals, the points and comments of each criterion, and the reviewers'
    submission comments are each sorted by value, so that positions do not link
    the entries of one reviewer.  ``criteria`` lists the rubric's criteria in
    order, then the ids that only the assessments have.  Rows are grouped by
    submission, so a group holds the few reviews of one piece of work.
    """
    keys = ["course_id", "assignment_id", "asset_id", "user_id"]
    entered = F.reverse(F.filter(F.coalesce("items", F.array()), lambda i: i["criterion_id"].isNotNull()))
    assessed = F.when(F.col("assessment_id").isNotNull(),
                      F.struct("assessment_id", "total_score", entered.alias("items")))
    # Two reviews by one person match the same assessment, which counts once.
    work = (review_rows(t, "left", with_items=True).groupBy(*keys, "rubric_id")
            .agg(F.array_distinct(F.collect_list(assessed)).alias("given"), F.collect_set("assessor_id").alias("reviewers")))
    rubrics = t.rubrics.select(F.col("id").alias("rubric_id"), F.col("data").alias("defined"))
    said = t.submissions.select(F.col("id").alias("asset_id"), "user_id", "submission_comments")
    work = work.join(rubrics, "rubric_id", "left").join(said, ["asset_id", "user_id"], "left")

    def cell(criterion_id: Column, heading: Column) -> Column:
        last = F.transform("given", lambda g: F.get(F.filter(g["items"], lambda i: i["criterion_id"] == criterion_id), F.lit(0)))
        return F.struct(criterion_id.alias("criterion_id"), heading.alias("heading"), last.alias("last"))

    defined = F.coalesce("defined", F.array())
    known = F.transform(defined, lambda c: cell(c["id"], F.concat(
        none_text(c["description"]), F.lit(" ("), double_text(c["points"]), F.lit(")"))))
    used = F.flatten(F.transform("given", lambda g: g["items"]["criterion_id"]))
    others = F.array_sort(F.array_except(used, defined["id"]))
    criteria = F.transform(F.concat(known, F.transform(others, lambda i: cell(i, i))), lambda c: F.struct(
        c["criterion_id"].alias("criterion_id"), c["heading"].alias("heading"),
        _given(F.transform(c["last"], lambda e: points_value(e["points"]))).alias("points"),
        _given(c["last"]["comments"]).alias("comments")))
    by_reviewers = F.filter(F.coalesce("submission_comments", F.array()),
                            lambda c: F.array_contains("reviewers", c["author_id"]))
    return (work.withColumn("comments", _given(by_reviewers["comment"]))
            .filter((F.size("given") > 0) | (F.size("comments") > 0))
            .select("course_id", "assignment_id", F.col("asset_id").alias("submission_id"), "user_id",
                    _given(F.col("given")["total_score"]).alias("totals"), criteria.alias("criteria"),
                    F.col("comments").alias("submission_comments")))
