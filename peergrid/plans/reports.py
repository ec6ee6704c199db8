"""The three peer-review reports, for every course and assignment at once.

* assessments: one row per assigned review (times each matching
  assessment) with names and the entered total;
* overview: one row per roster student and assignment with the reviews
  they owe, have completed, and the totals they received in order;
* given scores: one row per submission with the staff grade.

All scopes (course, assignment) are carried as key columns, so one job
covers an institution; no driver-side loop over assignments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peergrid.functions.points import points_status, points_value
from peergrid.functions.text import double_text, none_text
from peergrid.operators.cleaning import (
    current_reviews, distinct_assessments, is_completed, student_roster,
)
from peergrid.operators.matching import assignment_rubrics, review_rows
from peergrid.operators.names import with_roster_name
from peergrid.operators.rubric_items import assessment_items, rubric_criteria
from peergrid.plans.comments import review_submission_comments

LONG_MIN = -(2 ** 63)


def assessments_report(t, rows: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Who reviewed whom, the state, both names and each matching total.

    ``rows`` gives the result of ``review_rows``, if it is known; its columns
    ``keep`` are added to the report.
    """
    rows = review_rows(t, "left") if rows is None else rows
    roster = student_roster(t.users)
    rows = with_roster_name(rows, roster, "assessor_id", "assessor")
    rows = with_roster_name(rows, roster, "user_id", "assessee")
    return rows.select(
        "course_id", "assignment_id", "review_id", "assessment_id", "user_id", "assessor_id",
        F.col("workflow_state").alias("state"), "assessor", "assessee", "total_score",
        "points_possible", *keep,
    )


def assessments_report_unscored(t) -> DataFrame:
    """Reviews of assignments with no usable rubric or no matched assessment.

    Such assignments have no score columns in the report: each current
    review is listed with its state and both names only.
    """
    rows = review_rows(t, "left")
    qualifying = (rows.groupBy("assignment_id")
                  .agg(F.max(F.col("rubric_id").isNotNull() & F.col("assessment_id").isNotNull())
                       .alias("_scored"))
                  .filter(~F.col("_scored")).select("assignment_id"))
    reviews = (current_reviews(t.peer_reviews).withColumnRenamed("id", "review_id")
               .join(qualifying, "assignment_id", "left_semi"))
    roster = student_roster(t.users)
    reviews = with_roster_name(reviews, roster, "assessor_id", "assessor")
    reviews = with_roster_name(reviews, roster, "user_id", "assessee")
    return reviews.select("course_id", "assignment_id", "review_id", "user_id", "assessor_id",
                          F.col("workflow_state").alias("state"), "assessor", "assessee")


def workload(reviews: DataFrame) -> DataFrame:
    """Per (course, assignment, assessor): reviews assigned and completed."""
    return (reviews.filter(F.col("assessor_id").isNotNull())
            .groupBy("course_id", "assignment_id", "assessor_id")
            .agg(F.count(F.lit(1)).alias("num_assigned"),
                 F.count_if(is_completed()).alias("num_completed")))


def count_reviews_by_assessor(t) -> DataFrame:
    """Reviews assigned to and completed by each assessor, per assignment,
    including assessors who are not on the roster."""
    return workload(current_reviews(t.peer_reviews))


def _ordered_scores(rows: DataFrame) -> DataFrame:
    """Per (course, assignment, assessee): totals in review order."""
    key = F.struct(F.col("review_seq"), F.coalesce(F.col("assessment_seq"), F.lit(LONG_MIN)).alias("s"),
                   F.coalesce(F.col("assessment_id"), F.lit(LONG_MIN)).alias("a"),
                   F.col("total_score").alias("v"))
    return (rows.groupBy("course_id", "assignment_id", "user_id")
            .agg(F.array_sort(F.collect_list(key)).alias("_k"))
            .select("course_id", "assignment_id", "user_id",
                    F.transform("_k", lambda x: x["v"]).alias("review_scores")))


def overview_report(t, reviews: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """One row per roster student and assignment with reviews.

    ``num_assigned``/``num_completed`` count reviews the student gives;
    ``review_scores`` lists the totals of the report rows they received,
    ordered by review then assessment export order (NULL when unscored).
    It is empty for everyone in an assignment without a rubric, or whose
    rubric has no assessment: that report has no score columns.
    ``reviews`` and ``rows`` give the current reviews and the result of
    ``review_rows``, if they are known.
    """
    reviews = current_reviews(t.peer_reviews) if reviews is None else reviews
    rows = review_rows(t, "left") if rows is None else rows
    scopes = reviews.select("course_id", "assignment_id").distinct()
    roster = student_roster(t.users).select("course_id", F.col("id").alias("user_id"), "name",
                                            "roster_seq")
    base = scopes.join(roster, "course_id")
    counts = workload(reviews).withColumnRenamed("assessor_id", "user_id")
    scored = t.rubric_assessments.select("rubric_id").distinct()
    received = _ordered_scores(rows.join(scored, "rubric_id", "left_semi"))
    empty = F.array().cast("array<double>")
    return (base.join(counts, ["course_id", "assignment_id", "user_id"], "left")
            .join(received, ["course_id", "assignment_id", "user_id"], "left")
            .select("course_id", "assignment_id", "user_id", "name",
                    F.coalesce("num_assigned", F.lit(0)).cast("long").alias("num_assigned"),
                    F.coalesce("num_completed", F.lit(0)).cast("long").alias("num_completed"),
                    F.coalesce("review_scores", empty).alias("review_scores")))


def received_scores(t) -> DataFrame:
    """The overview's ``Review: n`` cells in long form.

    Each assessee's report rows are numbered from 1 by review, then
    assessment export order; unscored reviews keep their number.
    Assignments without a rubric have no score columns and give no rows.
    """
    rows = review_rows(t, "left").filter(F.col("rubric_id").isNotNull())
    w = (Window.partitionBy("course_id", "assignment_id", "user_id")
         .orderBy(F.col("review_seq"), F.col("assessment_seq").asc_nulls_first(),
                  F.col("assessment_id").asc_nulls_first()))
    return rows.select("course_id", "assignment_id", "user_id",
                       F.row_number().over(w).cast("int").alias("review_no"),
                       "review_id", "total_score")


def criterion_scores_report(t, of_review: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Points and comment per matched assessment and rubric criterion.

    Every criterion of the rubric gets a row (NULL when not entered); ids
    the rubric does not define get a row too, with a NULL position and the
    raw id as label.  A criterion entered twice keeps its last entry.
    ``of_review`` (one row per ``review_id``) adds its columns to the rows.
    ``pairs`` limits the report to these matched reviews and assessments.
    """
    pairs = review_rows(t, "inner") if pairs is None else pairs
    pairs = pairs.select("course_id", "assignment_id", "review_id", "assessment_id", "rubric_id")
    added = [c for c in of_review.columns if c != "review_id"] if of_review is not None else []
    if added:
        pairs = pairs.join(of_review, "review_id", "left")
    given = distinct_assessments(t.rubric_assessments).select(
        F.col("id").alias("assessment_id"), F.reverse(F.coalesce("data", F.array())).alias("items"))
    defined = t.rubrics.select(F.col("id").alias("rubric_id"), F.coalesce("data", F.array()).alias("defined"))

    def cell(criterion_id, position, description, most):
        last = F.get(F.filter("items", lambda i: i["criterion_id"].eqNullSafe(criterion_id)), F.lit(0))
        return F.struct(criterion_id.alias("criterion_id"), position.cast("int").alias("criterion_pos"),
                        description.alias("description"), most.alias("most"), last.alias("item"))

    # Items are matched to the rubric within the row, and become rows only when nothing is shuffled any more.
    known = F.transform("defined", lambda c, i: cell(c["id"], i, c["description"], c["points"]))
    own = F.filter(F.col("defined.id"), lambda c: c.isNotNull())
    unknown = F.transform(F.array_except(F.col("items.criterion_id"), own),
                          lambda c: cell(c, F.lit(None), F.lit(None).cast("string"), F.lit(None).cast("double")))
    cells = (pairs.join(given, "assessment_id").join(defined, "rubric_id")
             .select("course_id", "assignment_id", "review_id", "assessment_id", *added, F.explode(F.concat(known, unknown)).alias("c"))
             .select("course_id", "assignment_id", "review_id", "assessment_id", *added, "c.*"))
    heading = F.concat(none_text(F.col("description")), F.lit(" ("), double_text(F.col("most")), F.lit(")"))
    in_rubric = F.col("criterion_pos").isNotNull()
    # A criterion without an id has no entries; entries without an id belong to no criterion.
    entered = ~in_rubric | (F.col("item").isNotNull() & F.col("criterion_id").isNotNull())
    return cells.select(
        "course_id", "assignment_id", "review_id", "assessment_id", "criterion_id", "criterion_pos",
        F.when(in_rubric, heading).otherwise(F.col("criterion_id")).alias("label"),
        F.when(entered, points_value(F.col("item.points"))).alias("points"),
        F.when(entered, points_status(F.col("item.points"))).alias("points_status"),
        F.when(entered, F.col("item.comments")).alias("comment"), *added)


def full_assessments_report(t) -> DataFrame:
    """The assessments report with all criteria and submission comments in
    the same row.

    ``criteria`` lists the rubric's criteria in order, then the ids that only
    the assessment has, sorted.  An assessment's items are matched to its
    rubric within the row, so they are never shuffled one by one.
    """
    rubrics = t.rubrics.select(F.col("id").alias("rubric_id"), F.coalesce("data", F.array()).alias("defined"))
    items = F.filter(F.coalesce("data", F.array()), lambda i: i["criterion_id"].isNotNull())
    given = (distinct_assessments(t.rubric_assessments)
             .select(F.col("id").alias("assessment_id"), "rubric_id", F.reverse(items).alias("items"))
             .join(rubrics, "rubric_id"))

    def cell(criterion_id, heading):
        last = F.get(F.filter("items", lambda i: i["criterion_id"] == criterion_id), F.lit(0))
        return F.struct(criterion_id.alias("criterion_id"), heading.alias("heading"),
                        points_value(last["points"]).alias("points"), last["comments"].alias("comment"))

    known = F.transform("defined", lambda c: cell(c["id"], F.concat(
        none_text(c["description"]), F.lit(" ("), double_text(c["points"]), F.lit(")"))))
    others = F.array_sort(F.array_except(F.col("items.criterion_id"), F.col("defined.id")))
    criteria = given.select("assessment_id", F.concat(known, F.transform(others, lambda i: cell(i, i))).alias("criteria"))
    comments = review_submission_comments(t).select("review_id", F.col("comments").alias("submission_comments"))
    return (assessments_report(t).join(criteria, "assessment_id", "left").join(comments, "review_id", "left")
            .select("course_id", "assignment_id", "review_id", "assessment_id", "user_id", "assessor_id", "state",
                    "assessor", "assessee", "total_score", "criteria", "submission_comments"))


def given_scores_report(t) -> DataFrame:
    """The staff grade of each submission with the name the submission carries."""
    s = t.submissions
    return s.select("course_id", "assignment_id", F.col("id").alias("submission_id"), "user_id",
                    F.col("user.name").alias("name"), "score",
                    F.col("workflow_state").alias("grading_workflow_state"))


def resolve_rubric(t) -> DataFrame:
    """Each assignment's rubric, its status, maximum, size and sharing."""
    ar = assignment_rubrics(t.assignments, t.rubrics)
    shared = (ar.filter(F.col("rubric_id").isNotNull()).groupBy("rubric_id")
              .agg(F.count(F.lit(1)).alias("shared")))
    return (ar.join(shared, "rubric_id", "left")
            .select("course_id", "assignment_id", "rubric_id", "status", "points_possible",
                    "n_criteria", "shared"))


def rubric_criteria_table(t) -> DataFrame:
    """Each rubric's criteria in order, as a dimension table."""
    return rubric_criteria(t.rubrics)


def label_rubric_columns(t) -> DataFrame:
    """Report headings of each rubric's total, criterion and comment columns.

    Position 0 is the total; criteria follow in rubric order (a points and a
    comment heading each), then ids that assessments use but the rubric
    lacks (sorted; headed by the raw id).  Headings of one kind that clash get
    `` [id]`` appended.
    """
    rubrics = t.rubrics
    total = rubrics.select(F.col("id").alias("rubric_id"), F.lit("total").alias("kind"),
                           F.lit(None).cast("string").alias("criterion_id"),
                           F.lit(0).alias("position"),
                           F.concat(F.lit("Total Score ("), double_text(F.col("points_possible")),
                                    F.lit(")")).alias("heading"))
    crit = rubric_criteria(rubrics)
    points = crit.select("rubric_id", F.lit("points").alias("kind"), "criterion_id",
                         (F.col("criterion_pos") + 1).alias("position"),
                         F.concat(none_text(F.col("description")), F.lit(" ("),
                                  double_text(F.col("points")), F.lit(")")).alias("heading"))
    comments = crit.select("rubric_id", F.lit("comment").alias("kind"), "criterion_id",
                           (F.col("criterion_pos") + 1).alias("position"),
                           F.concat(none_text(F.col("description")), F.lit(" comment")).alias("heading"))
    used = (assessment_items(distinct_assessments(t.rubric_assessments))
            .filter(F.col("criterion_id").isNotNull())
            .select("rubric_id", "criterion_id").distinct()
            .join(crit.select("rubric_id", "criterion_id"), ["rubric_id", "criterion_id"], "left_anti")
            .join(rubrics.select(F.col("id").alias("rubric_id"),
                                 F.size(F.coalesce("data", F.array())).alias("_n")), "rubric_id"))
    order = Window.partitionBy("rubric_id").orderBy("criterion_id")
    unknown = used.select("rubric_id", "criterion_id",
                          (F.col("_n") + F.row_number().over(order)).alias("position"))
    unknown_rows = unknown.select(
        "rubric_id", "criterion_id", "position",
        F.inline(F.array(F.struct(F.lit("points").alias("kind"), F.col("criterion_id").alias("heading")),
                         F.struct(F.lit("comment").alias("kind"),
                                  F.concat("criterion_id", F.lit(" comment")).alias("heading")))))
    allrows = total.unionByName(points).unionByName(comments).unionByName(unknown_rows)
    clash = Window.partitionBy("rubric_id", "kind", "heading")
    return allrows.select(
        "rubric_id", "kind", "criterion_id", F.col("position").cast("int"),
        F.when(F.count(F.lit(1)).over(clash) > 1,
               F.concat(F.col("heading"), F.lit(" ["), none_text(F.col("criterion_id")), F.lit("]")))
         .otherwise(F.col("heading")).alias("heading"))


def select_scope(t, course_id: int, assignment_id: int) -> DataFrame:
    """One chosen course and assignment with their names and sizes.

    No row when the assignment does not exist in that course.  The filters
    reach the Parquet scans as pushed predicates, so only the scope's rows
    are read from files laid out by course.
    """
    a = (t.assignments
         .filter((F.col("id") == F.lit(assignment_id)) & (F.col("course_id") == F.lit(course_id)))
         .select("course_id", F.col("id").alias("assignment_id"), F.col("name").alias("assignment_name")))
    c = t.courses.filter(F.col("id") == F.lit(course_id)).select(F.col("id").alias("course_id"),
                                                                 F.col("name").alias("course_name"))
    students = (student_roster(t.users.filter(F.col("course_id") == F.lit(course_id)))
                .groupBy("course_id").agg(F.count(F.lit(1)).alias("n_students")))
    reviews = (current_reviews(t.peer_reviews.filter(F.col("assignment_id") == F.lit(assignment_id)))
               .groupBy("assignment_id")
               .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(is_completed()).alias("n_completed")))
    return (a.join(c, "course_id", "left").join(students, "course_id", "left")
            .join(reviews, "assignment_id", "left")
            .select("course_id", "course_name", "assignment_id", "assignment_name",
                    F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
                    F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
                    F.coalesce("n_completed", F.lit(0)).cast("long").alias("n_completed")))


def resolve_user_names(t) -> DataFrame:
    """Each current review with its assessor's and assessee's roster names
    in the review's course (``User Not Found`` off the student roster)."""
    reviews = current_reviews(t.peer_reviews).withColumnRenamed("id", "review_id")
    roster = student_roster(t.users)
    named = with_roster_name(with_roster_name(reviews, roster, "assessor_id", "assessor"), roster, "user_id", "assessee")
    return named.select("course_id", "assignment_id", "review_id", "assessor_id", "user_id", "assessor", "assessee")


def compare_report_runs(t, earlier: str = "2026-04-01T00:00:00+00:00", later: str | None = None) -> DataFrame:
    """Reviews that are new or changed between two runs of the assessments
    report: one built from the records up to ``earlier``, one up to ``later``
    (all records when not given)."""

    def run(until: str | None) -> DataFrame:
        def known(df: DataFrame, time: str) -> DataFrame:
            return df if until is None else df.filter(F.col(time) <= F.lit(until).cast("timestamp"))

        past = t.replace(peer_reviews=known(t.peer_reviews, "updated_at"),
                         rubric_assessments=known(t.rubric_assessments, "created_at"))
        entry = F.when(F.col("assessment_id").isNotNull(), F.struct("assessment_seq", "assessment_id", "total_score"))
        return (review_rows(past, "left").groupBy("course_id", "assignment_id", "review_id", "workflow_state")
                .agg(F.array_sort(F.collect_list(entry))["total_score"].alias("scores")))

    before = run(earlier).select("review_id", F.struct(F.col("workflow_state").alias("state"), "scores").alias("b"))
    now = run(later).join(before, "review_id", "left")
    same = F.col("b.state").eqNullSafe(F.col("workflow_state")) & F.col("b.scores").eqNullSafe(F.col("scores"))
    return (now.filter(F.col("b").isNull() | ~same)
            .select("course_id", "assignment_id", "review_id",
                    F.when(F.col("b").isNull(), "new").otherwise("changed").alias("change"),
                    F.col("b.state").alias("state_before"), F.col("workflow_state").alias("state_after"),
                    F.col("b.scores").alias("scores_before"), F.col("scores").alias("scores_after")))
