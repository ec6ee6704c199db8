"""Rubric resolution and the review-to-assessment match.

An assigned review (assessor A, submission S, assignment G) is scored by
the rubric assessments of G's rubric by A on S.  The match is an equi-join
on (rubric_id, assessor_id, submission id); NULL keys never match.  One
review may match several assessments (each gives a report row) and many
assessments match no review (they are left out of the reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.operators.cleaning import current_reviews, distinct_assessments


def rubric_headers(rubrics: DataFrame) -> DataFrame:
    """Rubric header without the criteria array: id, title, maximum, size."""
    return rubrics.select(F.col("id").alias("rubric_id"), "title", "points_possible",
                          F.size(F.coalesce("data", F.array())).cast("int").alias("n_criteria"))


def assignment_rubrics(assignments: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Each assignment's rubric, or none.

    ``status`` is ``ok`` (rubric found), ``none`` (no rubric settings) or
    ``missing`` (an id that is not in the rubric export).
    """
    headers = rubric_headers(rubrics).select(F.col("rubric_id").alias("_rid"), "points_possible",
                                             "n_criteria")
    wanted = F.col("rubric_settings.id")
    joined = assignments.join(headers, wanted == F.col("_rid"), "left")
    return joined.select(
        F.col("course_id"), F.col("id").alias("assignment_id"), F.col("name").alias("assignment_name"),
        F.col("_rid").alias("rubric_id"),
        F.when(F.col("rubric_settings").isNull() | wanted.isNull(), F.lit("none"))
         .when(F.col("_rid").isNull(), F.lit("missing"))
         .otherwise(F.lit("ok")).alias("status"),
        F.col("points_possible"), F.col("n_criteria"), F.col("peer_review_count"), F.col("due_at"),
    )


def reviews_with_rubric(t, reviews: DataFrame | None = None) -> DataFrame:
    """Current reviews with their assignment's rubric id and maximum."""
    rubric = assignment_rubrics(t.assignments, t.rubrics).select(
        "assignment_id", "rubric_id", "points_possible")
    reviews = current_reviews(t.peer_reviews) if reviews is None else reviews
    return reviews.join(rubric, "assignment_id", "left")


def assessments_for_matching(t) -> DataFrame:
    a = distinct_assessments(t.rubric_assessments)
    return a.select(
        F.col("id").alias("assessment_id"), F.col("rubric_id").alias("_m_rubric"),
        F.col("assessor_id").alias("_m_assessor"), F.col("artifact_id").alias("_m_artifact"),
        "assessment_seq", F.col("score").alias("total_score"), F.col("data").alias("items"),
        "assessment_type", F.col("created_at").alias("assessed_at"),
    )


def review_rows(t, how: str = "left", with_items: bool = False, reviews: DataFrame | None = None) -> DataFrame:
    """(current review, matching assessment) rows.

    ``how="left"`` keeps an unmatched review as one row with NULL
    assessment columns (the report rows); ``how="inner"`` keeps matched
    pairs only.  ``reviews`` gives the current reviews, if they are known.
    """
    reviews = reviews_with_rubric(t, reviews)
    a = assessments_for_matching(t)
    if not with_items:
        a = a.drop("items")
    cond = ((reviews["rubric_id"] == a["_m_rubric"]) & (reviews["assessor_id"] == a["_m_assessor"])
            & (reviews["asset_id"] == a["_m_artifact"]))
    return (reviews.join(a, cond, how)
            .drop("_m_rubric", "_m_assessor", "_m_artifact")
            .withColumnRenamed("id", "review_id"))


def matched_scores(t) -> DataFrame:
    """Matched pairs with a non-null total score: one observation each."""
    return review_rows(t, "inner").filter(F.col("total_score").isNotNull())


def single_scores(t) -> DataFrame:
    """Matching assessments with a total, each once per assignment, however many
    review records it matches."""
    return matched_scores(t).dropDuplicates(["assignment_id", "assessment_id"])
