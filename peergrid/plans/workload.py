"""Reviewing workload, completion and timing across scopes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peergrid.functions.timeutil import days_later, hours_between, utc_day, whole_days_between
from peergrid.operators.cleaning import current_reviews, is_completed, student_roster
from peergrid.operators.quantiles import exact_quantile
from peergrid.plans.reports import workload


def completion_by_assignment(t) -> DataFrame:
    """Per assignment with reviews: assigned, completed and the rate."""
    reviews = current_reviews(t.peer_reviews)
    agg = reviews.groupBy("course_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("n_assigned"), F.count_if(is_completed()).alias("n_completed"),
        F.count_if(F.col("workflow_state").isNull()).alias("n_null_state"),
        F.count_distinct("assessor_id").alias("n_assessors"))
    names = t.assignments.select(F.col("id").alias("assignment_id"), F.col("name").alias("assignment_name"))
    return (agg.join(names, "assignment_id", "left")
            .select("course_id", "assignment_id", "assignment_name", "n_assigned", "n_completed",
                    "n_null_state", "n_assessors",
                    (F.col("n_completed") / F.col("n_assigned")).alias("completion_rate")))


def completion_by_course(t) -> DataFrame:
    """Per course with reviews: completion totals and roster size."""
    reviews = current_reviews(t.peer_reviews)
    agg = reviews.groupBy("course_id").agg(
        F.count_distinct("assignment_id").alias("n_assignments"),
        F.count(F.lit(1)).alias("n_assigned"), F.count_if(is_completed()).alias("n_completed"))
    n_students = student_roster(t.users).groupBy("course_id").agg(F.count(F.lit(1)).alias("n_students"))
    names = t.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    return (agg.join(names, "course_id", "left").join(n_students, "course_id", "left")
            .select("course_id", "course_name", "n_assignments",
                    F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
                    "n_assigned", "n_completed",
                    (F.col("n_completed") / F.col("n_assigned")).alias("completion_rate")))


def reviewer_load_balance(t) -> DataFrame:
    """How evenly reviews are spread over an assignment's assessors.

    ``n_over_assigned`` counts assessors whose load exceeds the lower
    median load by more than one.
    """
    loads = (current_reviews(t.peer_reviews).filter(F.col("assessor_id").isNotNull())
             .groupBy("course_id", "assignment_id", "assessor_id").agg(F.count(F.lit(1)).alias("load")))
    keys = ["course_id", "assignment_id"]
    med = exact_quantile(loads, keys, "load", 0.5, "_median")
    return (loads.join(med, keys)
            .groupBy(*keys).agg(
                F.count(F.lit(1)).alias("n_assessors"), F.min("load").alias("min_load"),
                F.max("load").alias("max_load"), F.avg("load").alias("mean_load"),
                F.count_if(F.col("load") > F.col("_median") + 1).alias("n_over_assigned")))


def review_degree_per_user(t) -> DataFrame:
    """Per user, reviews given and received across the institution."""
    r = current_reviews(t.peer_reviews)
    done = is_completed().cast("long")
    roles = r.select("course_id", "assignment_id", F.explode(F.array(
        F.struct(F.col("assessor_id").alias("user_id"), F.lit(1).alias("g"), done.alias("gc"),
                 F.lit(0).alias("r"), F.lit(0).cast("long").alias("rc")),
        F.struct(F.col("user_id").alias("user_id"), F.lit(0).alias("g"), F.lit(0).cast("long").alias("gc"),
                 F.lit(1).alias("r"), done.alias("rc")))).alias("p")).select("course_id", "assignment_id", "p.*")
    return (roles.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("g").cast("long").alias("given"), F.sum("gc").cast("long").alias("given_completed"),
        F.sum("r").cast("long").alias("received"), F.sum("rc").cast("long").alias("received_completed"),
        F.count_distinct("course_id").alias("n_courses"),
        F.count_distinct("assignment_id").alias("n_assignments")))


def student_review_history(t) -> DataFrame:
    """Per roster student and course: their reviewing record over all the
    course's assignments."""
    r = current_reviews(t.peer_reviews)
    per_assignment = workload(r).select(
        "course_id", F.col("assessor_id").alias("user_id"), "num_assigned", "num_completed",
        (F.col("num_assigned") == F.col("num_completed")).alias("all_done"))
    given = per_assignment.groupBy("course_id", "user_id").agg(
        F.count(F.lit(1)).alias("n_assignments_owed"), F.sum("num_assigned").alias("n_assigned"),
        F.sum("num_completed").alias("n_completed"), F.count_if("all_done").alias("n_assignments_all_done"))
    received = r.groupBy("course_id", "user_id").agg(F.count(F.lit(1)).alias("received"))
    roster = student_roster(t.users).select("course_id", F.col("id").alias("user_id"), "name")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (roster.join(given, ["course_id", "user_id"], "left").join(received, ["course_id", "user_id"], "left")
            .select("course_id", "user_id", "name", z("n_assignments_owed"), z("n_assigned"), z("n_completed"),
                    z("n_assignments_all_done"), z("received")))


def review_turnaround(t) -> DataFrame:
    """Hours from assignment of a review to its completion, per assignment."""
    done = (current_reviews(t.peer_reviews).filter(is_completed())
            .withColumn("hours", hours_between(F.col("created_at"), F.col("updated_at"))))
    keys = ["course_id", "assignment_id"]
    med = exact_quantile(done, keys, "hours", 0.5, "median_hours")
    agg = done.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("hours").alias("mean_hours"),
                                  F.max("hours").alias("max_hours"))
    return agg.join(med, keys, "left").select(*keys, "n", "mean_hours", "median_hours", "max_hours")


def daily_completions(t) -> DataFrame:
    """Reviews completed per course and UTC day of their last update."""
    done = current_reviews(t.peer_reviews).filter(is_completed())
    return (done.groupBy("course_id", utc_day(F.col("updated_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_completed"), F.count_distinct("assessor_id").alias("n_assessors")))


def cumulative_completion_curve(t) -> DataFrame:
    """Running share of an assignment's reviews completed by each day.

    Daily counts are aggregated first, so the running sum's window holds
    one row per day, never the reviews themselves.
    """
    r = current_reviews(t.peer_reviews)
    keys = ["course_id", "assignment_id"]
    span = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), F.min(utc_day(F.col("created_at"))).alias("_first"),
        F.max(F.when(is_completed(), utc_day(F.col("updated_at")))).alias("_last"))
    span = span.filter(F.col("_last") >= F.col("_first"))
    daily = (r.filter(is_completed()).groupBy(*keys, utc_day(F.col("updated_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("_done")))
    days = span.select(*keys, "total", F.explode(F.sequence("_first", "_last")).alias("day"))
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Completions dated before the first creation date count on the first day.
    early = (daily.join(span.select(*keys, "_first"), keys)
             .withColumn("day", F.greatest("day", "_first")).groupBy(*keys, "day").agg(F.sum("_done").alias("_done")))
    return (days.join(early, keys + ["day"], "left")
            .withColumn("completed_to_date", F.sum(F.coalesce("_done", F.lit(0))).over(w).cast("long"))
            .select(*keys, "day", "completed_to_date", "total",
                    (F.col("completed_to_date") / F.col("total")).alias("share")))


def overdue_reviews(t, as_of=None, grace_days: int = 7) -> DataFrame:
    """Reviews not completed ``grace_days`` after the assignment's due date.

    ``as_of`` defaults to the export's snapshot time: the latest
    ``updated_at`` among the review records.
    """
    r = current_reviews(t.peer_reviews)
    due = t.assignments.select(F.col("id").alias("assignment_id"), "due_at").filter(F.col("due_at").isNotNull())
    if as_of is None:
        # One scalar: the snapshot time of the export.
        as_of = t.peer_reviews.agg(F.max("updated_at")).first()[0]
    elif isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of is None:
        return r.filter(F.lit(False)).select("course_id", "assignment_id", F.col("id").alias("review_id"), "assessor_id",
                                 "user_id", F.lit(None).cast("timestamp").alias("due_at"),
                                 F.lit(None).cast("long").alias("days_overdue"))
    now = F.lit(as_of).cast("timestamp")
    limit = days_later(F.col("due_at"), grace_days)
    return (r.filter(~is_completed()).join(due, "assignment_id")
            .filter(limit < now)
            .select("course_id", "assignment_id", F.col("id").alias("review_id"), "assessor_id", "user_id",
                    "due_at", whole_days_between(limit, now).alias("days_overdue")))


def missing_review_assignments(t) -> DataFrame:
    """Submissions given fewer reviewers than the assignment asks for."""
    n = current_reviews(t.peer_reviews).groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    a = t.assignments.select(F.col("id").alias("assignment_id"), F.col("peer_review_count").alias("required"))
    s = (t.submissions.filter(F.coalesce(F.col("workflow_state") != "unsubmitted", F.lit(True)))
         .select("course_id", "assignment_id", F.col("id").alias("submission_id"), "user_id"))
    return (s.join(a, "assignment_id").join(n, F.col("submission_id") == F.col("asset_id"), "left")
            .withColumn("n_reviews", F.coalesce("n_reviews", F.lit(0)).cast("long"))
            .filter(F.col("n_reviews") < F.col("required"))
            .select("course_id", "assignment_id", "submission_id", "user_id", "required", "n_reviews",
                    (F.col("required") - F.col("n_reviews")).alias("shortfall")))


def unreviewed_submissions(t) -> DataFrame:
    """Submitted work with no completed peer review at all."""
    n = current_reviews(t.peer_reviews).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_assigned"), F.count_if(is_completed()).alias("_done"))
    s = (t.submissions.filter(F.coalesce(F.col("workflow_state") != "unsubmitted", F.lit(True)))
         .select("course_id", "assignment_id", F.col("id").alias("submission_id"), "user_id"))
    return (s.join(n, F.col("submission_id") == F.col("asset_id"), "left")
            .filter(F.coalesce(F.col("_done"), F.lit(0)) == 0)
            .select("course_id", "assignment_id", "submission_id", "user_id",
                    F.coalesce("n_assigned", F.lit(0)).cast("long").alias("n_assigned")))


def review_version_changes(t) -> DataFrame:
    """Reviews exported in several versions: first and current state."""
    fields = F.struct("workflow_state", "updated_at", "course_id", "assignment_id")
    first = F.min_by(fields, F.struct("updated_at", "review_seq"))
    last = F.max_by(fields, F.struct("updated_at", "review_seq"))
    return (t.peer_reviews.groupBy("id").agg(
                F.count_distinct("review_seq").alias("n_versions"), first.alias("_f"), last.alias("_l"))
            .filter(F.col("n_versions") >= 2)
            .select(F.col("id").alias("review_id"), F.col("_l.course_id").alias("course_id"),
                    F.col("_l.assignment_id").alias("assignment_id"), "n_versions",
                    F.col("_f.workflow_state").alias("first_state"), F.col("_l.workflow_state").alias("current_state"),
                    hours_between(F.col("_f.updated_at"), F.col("_l.updated_at")).alias("hours_between")))


def approx_distinct_reviewers(t, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reviewers and assessees per course, over all
    review records.

    HyperLogLog++ sketches (``approx_count_distinct``) are built per
    partition and merged, so the shuffle carries one small sketch per
    course and partition instead of the ids; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    pr = t.peer_reviews
    return pr.groupBy("course_id").agg(
        F.approx_count_distinct("assessor_id", rsd).alias("reviewers"),
        F.approx_count_distinct("user_id", rsd).alias("assessees"))


def review_reminders(t, as_of=None) -> DataFrame:
    """Per assessor and course: open reviews to remind them of.

    Open means a current review not exactly ``completed``.  Lists how many
    are open, over how many assignments, how many are already past their
    assignment's due date at ``as_of`` (default: the export's snapshot
    time), and the next due date still ahead.  Names are the roster's,
    ``User Not Found`` for reviewers off the student roster.
    """
    from peergrid.operators.names import with_roster_name

    if as_of is None:
        as_of = t.peer_reviews.agg(F.max("updated_at")).first()[0]
    elif isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    now = F.lit(as_of).cast("timestamp")
    due = t.assignments.select(F.col("id").alias("assignment_id"), "due_at")
    open_reviews = (current_reviews(t.peer_reviews)
                    .filter(~is_completed() & F.col("assessor_id").isNotNull())
                    .join(due, "assignment_id", "left"))
    per = open_reviews.groupBy("course_id", "assessor_id").agg(
        F.count(F.lit(1)).alias("n_open"), F.count_distinct("assignment_id").alias("n_open_assignments"),
        F.count_if(F.col("due_at") < now).alias("n_past_due"),
        F.min(F.when(F.col("due_at") >= now, F.col("due_at"))).alias("next_due_at"))
    named = with_roster_name(per, student_roster(t.users), "assessor_id", "name")
    return named.select("course_id", "assessor_id", "name", "n_open", "n_open_assignments", "n_past_due",
                        "next_due_at")


def fully_reviewed_submissions(t) -> DataFrame:
    """Submissions with all the completed reviews their assignment asks for,
    and when the required number was reached."""
    done = current_reviews(t.peer_reviews).filter(is_completed())
    times = done.groupBy("course_id", "assignment_id", F.col("asset_id").alias("submission_id")).agg(
        F.count(F.lit(1)).alias("n_completed"), F.array_sort(F.collect_list("updated_at")).alias("times"))
    asked = t.assignments.select(F.col("id").alias("assignment_id"), F.col("peer_review_count").cast("int").alias("asked"))
    return (times.join(asked, "assignment_id").filter((F.col("asked") >= 1) & (F.col("n_completed") >= F.col("asked")))
            .select("course_id", "assignment_id", "submission_id", "n_completed",
                    F.get("times", F.col("asked") - 1).alias("ready_at")))


def stored_reviews_by_course(reviews: DataFrame) -> DataFrame:
    """Per course, the size and the latest change of a table of current reviews."""
    return reviews.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(is_completed()).alias("n_completed"),
        F.max("updated_at").alias("last_updated"))
