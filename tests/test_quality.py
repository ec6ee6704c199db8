"""Points parsing, quality checks, comments and the CSV round trip."""

import os
import tempfile

from peergrid.plans import quality, reports, scores
from tests.builders import assessment, assignment, course, review, rubric, submission, tables, user


def test_points_tokens(spark):
    items = [("_1", "5", None), ("_2", "2.5", None), ("_3", '"5"', None), ("_4", "null", None), ("_5", None, None),
             ("_6", "true", None), ("_7", "NaN", None), ("_8", "-1", None), ("_9", "1e1", None), ("_10", " 4 ", None),
             ("_11", "04", None), ("_12", "", None)]
    t = tables(spark, rubric_assessments=[assessment(1, 7, 0, 2, 50, 1.0, items)])
    got = {r.criterion_id: (r.points, r.points_status) for r in quality.clean_points(t).collect()}
    assert got == {"_1": (5.0, "ok"), "_2": (2.5, "ok"), "_3": (None, "invalid"), "_4": (None, "invalid"),
                   "_5": (None, "invalid"), "_6": (None, "invalid"), "_7": (None, "nan"), "_8": (-1.0, "ok"),
                   "_9": (10.0, "ok"), "_10": (4.0, "ok"), "_11": (None, "invalid"), "_12": (None, "invalid")}


def test_flag_any_position_and_empty_list(spark):
    t = tables(spark, rubric_assessments=[
        assessment(1, 7, 0, 2, 50, 1.0, [("_1", "true", None), ("_2", "3", None)]),
        assessment(2, 7, 1, 2, 51, 4.0, []),
        assessment(3, 7, 2, 2, 52, 4.0, [("_1", "NaN", None)]),
        assessment(1, 7, 0, 2, 50, 1.0, [("_1", "true", None), ("_2", "3", None)])])
    rows = quality.flag_invalid_points(t).collect()
    assert [(r.assessment_id, r.n_invalid, r.n_nan, r.n_items) for r in rows] == [(1, 1, 0, 2)]


def test_last_entry_wins_and_unknown_ids(spark):
    crit = [("_1", "Same", 5.0), ("_2", "Same", 5.0), ("_3", "Unused", 2.0)]
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1, 7)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1)], rubrics=[rubric(7, 12.0, crit)],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50)],
               rubric_assessments=[assessment(9, 7, 0, 2, 50, 4.0,
                                              [("_1", "4", "first"), ("_1", "null", None), ("_99", "1", "odd")])])
    cells = {r.criterion_id: (r.criterion_pos, r.label, r.points, r.points_status, r.comment)
             for r in reports.criterion_scores_report(t).collect()}
    assert cells["_1"] == (0, "Same (5.0)", None, "invalid", None)
    assert cells["_3"] == (2, "Unused (2.0)", None, None, None)
    assert cells["_99"] == (None, "_99", 1.0, "ok", "odd")
    heads = {(r.kind, r.position): r.heading for r in reports.label_rubric_columns(t).collect()}
    assert heads[("points", 1)] == "Same (5.0) [_1]" and heads[("points", 2)] == "Same (5.0) [_2]"
    assert heads[("points", 4)] == "_99" and heads[("comment", 4)] == "_99 comment"

    mism = quality.score_total_mismatch(t).collect()
    assert [(r.assessment_id, r.item_sum) for r in mism] == [(9, 1.0)]
    unknown = [(r.rubric_id, r.criterion_id, r.n_items) for r in quality.unknown_criteria_usage(t).collect()]
    assert unknown == [(7, "_99", 1)]


def test_scope_of_one_assignment(spark):
    t = tables(spark, courses=[course(1, "Writing"), course(2)], assignments=[assignment(10, 1, name="Essay"), assignment(20, 2)],
               users=[user(1, 1, "a", 0), user(1, 1, "A", 1), user(1, 2, "b", 2), user(1, 3, "c", 3, "ta"), user(2, 4, "d", 4)],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "assigned"), review(1, 1, 10, 1, 1, 2, 50, "completed", hours=1),
                             review(2, 1, 10, 2, 2, 1, 51), review(3, 2, 20, 3, 4, 4, 52)])
    assert [tuple(r) for r in reports.select_scope(t, 1, 10).collect()] == [(1, "Writing", 10, "Essay", 2, 2, 1)]
    assert reports.select_scope(t, 1, 20).count() == reports.select_scope(t, 1, 99).count() == 0


def test_validate_inputs_per_scope(spark):
    t = tables(spark, courses=[course(1), course(2)],
               assignments=[assignment(10, 1, 7), assignment(11, 9, 7), assignment(12, 2), assignment(13, 1, 8),
                            assignment(14, 1, 99), assignment(15, 1)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1)], rubrics=[rubric(7, 1.0, []), rubric(8, 1.0, [])],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50), review(2, 9, 11, 1, 1, 2, 51), review(3, 2, 12, 2, 1, 2, 52),
                             review(4, 1, 13, 3, 1, 2, 53), review(5, 1, 14, 4, 1, 2, 54)],
               rubric_assessments=[assessment(1, 7, 0, 2, 50, 1.0)])
    got = sorted((r.assignment_id, r.issue, r.severity) for r in quality.validate_inputs(t).collect())
    assert got == [(11, "no_students", "error"), (11, "unknown_course", "error"),
                   (12, "no_rubric", "warning"), (12, "no_students", "error"),
                   (13, "no_assessments", "warning"), (14, "missing_rubric", "warning"),
                   (15, "no_reviews", "error"), (15, "no_rubric", "warning")]


def test_peer_vs_staff_and_agreement(spark):
    rv = [review(i, 1, 10, i, 1, 10 + i, 50, "completed") for i in range(3)]
    ra = [assessment(100 + i, 7, i, 10 + i, 50, s) for i, s in enumerate([4.0, 6.0, 8.0])]
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1, 7)], users=[user(1, 1, "a", 0)],
               rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])], peer_reviews=rv, rubric_assessments=ra,
               submissions=[submission(50, 1, 10, 1, score=5.0)])
    (pv,) = scores.peer_vs_staff_scores(t).collect()
    assert (pv.peer_mean, pv.n_peer, pv.difference) == (6.0, 3, 1.0)
    (ag,) = scores.reviewer_agreement_by_assignment(t).collect()
    assert (ag.n_submissions, ag.n_pairs) == (1, 3)
    assert abs(ag.mean_abs_gap - 8.0 / 3) < 1e-12 and abs(ag.mean_abs_gap_pct - 8.0 / 30) < 1e-12
    len_ = {r.assessor_id: r.mean_deviation for r in scores.reviewer_leniency(t).collect()}
    assert len_ == {10: -3.0, 11: 0.0, 12: 3.0}
