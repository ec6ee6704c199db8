"""Grading turnaround, feedback digests and the report archive on small cases.

Names, comments and grades are made up for the tests.
"""

import pytest

from peergrid.plans import feedback
from tests.builders import assessment, assignment, review, rubric, submission, tables, ts
from tests.compare import assert_same_rows


def grade(id, submission_id, score, hours):
    return {"id": id, "submission_id": submission_id, "grader_id": None, "score": score, "graded_at": ts(hours)}


def test_first_grade_counts(spark):
    # Work is handed in 20 hours before the builders' zero hour.
    t = tables(spark, submissions=[submission(i, 1, 10, i) for i in (1, 2, 3, 4)],
               peer_reviews=[review(1, 1, 10, 1, 1, 2, 1, "completed", hours=5), review(2, 1, 10, 2, 2, 1, 2, "completed", hours=-15)],
               grade_entries=[grade(1, 1, 0.0, -30), grade(2, 1, 8.0, 0), grade(2, 1, 8.0, 0), grade(3, 1, 9.0, 9),
                              grade(4, 2, None, -18), grade(5, 2, 3.0, -10), grade(6, 3, 5.0, -19), grade(7, 99, 5.0, 1)])
    row = tuple(feedback.staff_grading_turnaround(t).first())
    assert row == (1, 10, 4, 3, pytest.approx((20 + 10 + 1) / 3), 10.0, 1)


def test_digest_hides_the_reviewer(spark):
    crit = [("_1", "Style", 5.0), ("_2", "Depth", 5.0)]
    t = tables(spark, assignments=[assignment(10, 1, 7), assignment(11, 1)], rubrics=[rubric(7, 10.0, crit)],
               submissions=[submission(50, 1, 10, 1, comments=[(1, 3, "c", "zeal"), (2, 2, "b", "apt"), (3, 1, "a", "thanks"), (4, 2, "b", None)]),
                            submission(51, 1, 11, 1, comments=[(5, 2, "b", "ok")]), submission(52, 1, 10, 2)],
               peer_reviews=[review(1, 1, 10, 1, 1, 2, 50), review(2, 1, 10, 2, 1, 3, 50), review(3, 1, 10, 3, 1, 3, 50),
                             review(4, 1, 11, 4, 1, 2, 51), review(5, 1, 10, 5, 2, 1, 52)],
               rubric_assessments=[assessment(8, 7, 1, 2, 50, 9.0, [("_1", "5", "y"), ("_1", "4", None), ("_9", "1", "odd")]),
                                   assessment(9, 7, 2, 3, 50, 6.0, [("_1", "3", "x"), (None, "2", "lost")])])
    got = [tuple(r) for r in feedback.student_feedback_digest(t).collect()]
    assert_same_rows(got, [
        (1, 10, 50, 1, [6.0, 9.0], [("_1", "Style (5.0)", [3.0, 4.0], ["x"]), ("_2", "Depth (5.0)", [], []), ("_9", "_9", [1.0], ["odd"])],
         ["apt", "zeal"]),
        (1, 11, 51, 1, [], [], ["ok"])])
