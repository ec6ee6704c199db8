"""The three reports on a small hand-worked case and on edge cases."""

import pytest
from peergrid.plans import reports
from peergrid.plans.export import pivot_criterion_comments_wide
from tests.builders import assessment, assignment, course, review, rubric, submission, tables, user

ESSAY, LAB = 31, 32


@pytest.fixture(scope="module")
def two_scopes(spark):
    """Made up for the test: an essay that Ada and Ben review for each other
    and for Cem, and a lab without a rubric; Dov left the course."""
    roster = [user(3, 71, "Ada", 2), user(3, 72, "Ben", 0), user(3, 73, "Cem", 1), user(3, 90, "Prof", 3, "teacher")]
    reviews = [
        review(1, 3, ESSAY, 5, 71, 72, 601, "completed"), review(2, 3, ESSAY, 6, 72, 71, 602, "completed"),
        review(3, 3, ESSAY, 7, 73, 71, 603, "assigned"), review(4, 3, ESSAY, 4, 73, 72, 603, "completed"),
        review(5, 3, LAB, 8, 74, 73, 701, "completed"),
    ]
    given = [
        assessment(11, 8, 1, 72, 601, 3.5, [("_b", "1.5", "terse"), ("_a", "2", None)]),
        assessment(12, 8, 2, 72, 603, 0.0, [("_a", "0", "blank page")]),
        assessment(13, 8, 3, 90, 602, 4.0, [("_a", "4", None)], kind="grading"),
    ]
    return tables(spark, courses=[course(3)], assignments=[assignment(ESSAY, 3, 8), assignment(LAB, 3)], users=roster,
                  rubrics=[rubric(8, 6.0, [("_a", "Argument", 4.0), ("_b", "Style", 2.0)])], peer_reviews=reviews,
                  rubric_assessments=given)


def test_overview_of_two_scopes(two_scopes):
    got = {r.user_id: (r.num_assigned, r.num_completed, r.review_scores)
           for r in reports.overview_report(two_scopes).collect() if r.assignment_id == ESSAY}
    assert got == {71: (2, 1, [3.5]), 72: (2, 2, [None]), 73: (0, 0, [0.0, None])}


def test_headings_name_criteria_and_maxima(two_scopes):
    heads = {(r.kind, r.position): r.heading for r in reports.label_rubric_columns(two_scopes).collect()}
    assert heads[("total", 0)] == "Total Score (6.0)" and heads[("comment", 2)] == "Style comment"
    assert [heads[("points", i)] for i in (1, 2)] == ["Argument (4.0)", "Style (2.0)"]


def test_criterion_comments_stand_beside_points(two_scopes):
    rows = {r.assessment_id: r for r in pivot_criterion_comments_wide(two_scopes).collect() if r.assessment_id}
    assert (rows[11].points_1, rows[11].comment_1, rows[11].points_2, rows[11].comment_2) == (2.0, None, 1.5, "terse")


def test_unscored_review_keeps_its_slot(spark):
    # An unscored review comes first, then one scored 8.
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1, 7)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1), user(1, 3, "c", 2)],
               rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50), review(2, 1, 10, 1, 1, 3, 50)],
               rubric_assessments=[assessment(9, 7, 0, 3, 50, 8.0, [("_1", "8", None)])])
    ov = {r.user_id: r.review_scores for r in reports.overview_report(t).collect()}
    assert ov[1] == [None, 8.0]
    rs = sorted((r.review_no, r.total_score) for r in reports.received_scores(t).collect())
    assert rs == [(1, None), (2, 8.0)]


def test_zero_score_on_assigned_review(spark):
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1, 7)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1)], rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "assigned")],
               rubric_assessments=[assessment(9, 7, 0, 2, 50, 0.0, [("_1", "0", None)])])
    (row,) = reports.assessments_report(t).collect()
    assert row.total_score == 0.0 and row.state == "assigned"
    counts = {r.assessor_id: (r.num_assigned, r.num_completed) for r in reports.count_reviews_by_assessor(t).collect()}
    assert counts[2] == (1, 0)


def test_fan_out_and_unmatched(spark):
    # Two assessments of one review; one for no review; one with no assessor.
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1, 7)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1)], rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "completed")],
               rubric_assessments=[assessment(9, 7, 0, 2, 50, 4.0), assessment(10, 7, 1, 2, 50, 6.0),
                                   assessment(11, 7, 2, 1, 60, 3.0), assessment(12, 7, 3, None, 50, 2.0)])
    rows = sorted((r.assessment_id, r.total_score) for r in reports.assessments_report(t).collect())
    assert rows == [(9, 4.0), (10, 6.0)]
    assert reports.overview_report(t).filter("user_id = 1").first().review_scores == [4.0, 6.0]
    assert reports.count_reviews_by_assessor(t).first().num_assigned == 1


def test_scopes_do_not_leak(spark):
    # One student in two courses; one rubric used by two assignments.
    t = tables(spark, courses=[course(1), course(2)], assignments=[assignment(10, 1, 7), assignment(20, 2, 7)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1), user(2, 1, "a2", 0), user(2, 3, "c", 1)],
               rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "completed"), review(2, 2, 20, 1, 1, 3, 60, "completed")],
               rubric_assessments=[assessment(9, 7, 0, 2, 50, 4.0), assessment(10, 7, 1, 3, 60, 6.0)])
    ov = {(r.course_id, r.user_id): r.review_scores for r in reports.overview_report(t).collect()}
    assert ov[(1, 1)] == [4.0] and ov[(2, 1)] == [6.0]
    names = {r.review_id: r.assessee for r in reports.assessments_report(t).collect()}
    assert names == {1: "a", 2: "a2"}


def test_unscored_variant(spark):
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1), assignment(11, 1, 7)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1)], rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50), review(2, 1, 11, 1, 1, 2, 51)])
    got = sorted(r.review_id for r in reports.assessments_report_unscored(t).collect())
    assert got == [1, 2]


def test_given_scores_without_user(spark):
    t = tables(spark, submissions=[submission(1, 1, 10, 5, user=False), submission(2, 1, 10, 6, name="Z", score=7.0)])
    got = {r.submission_id: (r.name, r.score) for r in reports.given_scores_report(t).collect()}
    assert got == {1: (None, None), 2: ("Z", 7.0)}


def test_current_review_is_latest_version(spark):
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1)], users=[user(1, 1, "a", 0), user(1, 2, "b", 1)],
               peer_reviews=[review(1, 1, 10, 5, 1, 2, 50, "completed", hours=5), review(1, 1, 10, 9, 1, 2, 50, "assigned", hours=1),
                             review(1, 1, 10, 5, 1, 2, 50, "completed", hours=5)])
    (row,) = reports.count_reviews_by_assessor(t).collect()
    assert (row.num_assigned, row.num_completed) == (1, 1)


def test_a_run_compared_with_itself_has_no_changes(two_scopes):
    moment = "2026-03-02T12:00:00+00:00"
    assert reports.compare_report_runs(two_scopes, moment, moment).count() == 0
    assert {r.change for r in reports.compare_report_runs(two_scopes, "2000-01-01T00:00:00+00:00").collect()} == {"new"}
