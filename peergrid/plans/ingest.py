"""Ingest jobs: landed exports to clean, typed tables.

Each reads one export with its declared schema (see ``sources.schemas``),
resolves repeats the same way the reports do, and returns the table that
``write_table`` stores.  Counting columns tell what the cleaning folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.functions.points import OK, points_status
from peergrid.operators.cleaning import REVIEW_COLUMNS, distinct_assessments, first_roster_entries
from peergrid.operators.rubric_items import rubric_criteria


def ingest_peer_reviews(t) -> DataFrame:
    """The current review table: one row per review id, latest record, with
    the number of distinct records seen for it."""
    return (current_review_table(t)
            .select("id", "course_id", "assignment_id", "review_seq", "user_id", "assessor_id", "asset_id",
                    "workflow_state", "updated_at", "versions"))


def current_review_table(t) -> DataFrame:
    """The stored current review table: every column of the current record
    plus ``versions``; it reads back as a ``peer_reviews`` export whose
    repeats are already resolved."""
    pr = t.peer_reviews
    cols = [c for c in REVIEW_COLUMNS if c in pr.columns]
    latest = F.max_by(F.struct(*cols), F.struct("updated_at", "review_seq"))
    # A set of the few numbers an id has takes one pass; counting them as distinct takes two more.
    versions = F.size(F.collect_set("review_seq")).cast("long")
    return (pr.groupBy("id").agg(latest.alias("_r"), versions.alias("versions"))
            .select("_r.*", "versions"))


def ingest_rubric_assessments(t) -> DataFrame:
    """One row per assessment id; the item list is kept in entry order with
    raw points text, and counted."""
    return ingest_rubric_assessments_table(t).drop("data", "artifact_type", "created_at")


def ingest_rubric_assessments_table(t) -> DataFrame:
    """The stored assessment table: every column of the assessment with its
    item list intact (raw points text, entry order), plus the counts; it
    reads back as a ``rubric_assessments`` export without repeats."""
    items = F.coalesce(F.col("data"), F.array())
    not_ok = F.filter(items, lambda it: points_status(it["points"]) != F.lit(OK))
    # Counting before repeats are dropped keeps item lists out of the shuffle where only counts are wanted.
    return distinct_assessments(t.rubric_assessments.select(
        "id", "rubric_id", "assessment_seq", "assessor_id", "artifact_id", "assessment_type", "score",
        F.size(items).cast("long").alias("n_items"), F.size(not_ok).cast("long").alias("n_invalid"),
        "data", "artifact_type", "created_at"))


def _count_repeated(arr):
    present = F.filter(arr, lambda x: x.isNotNull())
    repeated = F.filter(present, lambda x: F.size(F.filter(present, lambda y: y == x)) > 1)
    return F.size(F.array_distinct(repeated)).cast("int")


def ingest_rubrics(t) -> DataFrame:
    """Rubric headers with a check that criterion points add up to the maximum."""
    r = t.rubrics
    data = F.coalesce(F.col("data"), F.array())
    total = F.aggregate(data, F.lit(0.0), lambda acc, c: acc + F.coalesce(c["points"], F.lit(0.0)))
    return r.select(
        F.col("id").alias("rubric_id"), "title", "points_possible", F.size(data).cast("int").alias("n_criteria"),
        total.alias("criteria_sum"),
        F.coalesce(F.abs(F.col("points_possible") - total) < F.lit(1e-9), F.lit(False)).alias("sum_matches"),
        _count_repeated(F.transform(data, lambda c: c["id"])).alias("duplicate_ids"),
        _count_repeated(F.transform(data, lambda c: c["description"])).alias("duplicate_descriptions"))


def rubric_criteria_rows(t) -> DataFrame:
    """The criteria table written beside the rubric headers."""
    return rubric_criteria(t.rubrics)


def ingest_roster(t) -> DataFrame:
    """One roster row per course and user: the first exported entry."""
    u = first_roster_entries(t.users)
    return u.select("course_id", F.col("id").alias("user_id"), "enrollment_type", "name", "sortable_name",
                    "sis_user_id", "roster_seq", "entries")


def ingest_submissions(t) -> DataFrame:
    """The submission table with the user record flattened."""
    s = t.submissions
    comments = F.coalesce(F.col("submission_comments"), F.array())
    authors = F.array_distinct(F.filter(F.transform(comments, lambda c: c["author_id"]), lambda x: x.isNotNull()))
    return s.select("id", "course_id", "assignment_id", "user_id", F.col("user.name").alias("user_name"), "score",
                    "workflow_state", "submitted_at", "late", F.size(comments).cast("int").alias("n_comments"),
                    F.size(authors).cast("int").alias("n_comment_authors"))
