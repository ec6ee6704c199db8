"""Wide per-assignment CSV exports: one heading line per file, rows as
wide as their heading, values that survive a CSV reader."""

import csv
import glob
import os
import tempfile

from peergrid.plans import export
from tests.builders import assessment, assignment, course, review, rubric, submission, tables, user


def _files(folder):
    out = {}
    for f in glob.glob(os.path.join(folder, "**", "*.txt"), recursive=True):
        scope = tuple(p.split("=")[1] for p in f.split(os.sep) if p.startswith(("course_id=", "assignment_id=")))
        with open(f, newline="", encoding="utf-8") as fh:
            out[scope] = list(csv.reader(fh))
    return out


def test_wide_exports(spark):
    crit = [("_1", "Clarity", 10.0), ("_2", 'Use of "sources"', 5.0)]
    t = tables(
        spark, courses=[course(1)],
        assignments=[assignment(10, 1, 7), assignment(11, 1, 8), assignment(12, 1)],
        users=[user(1, 1, "Ann, B.", 0), user(1, 2, "Bo", 1)],
        rubrics=[rubric(7, 15.0, crit), rubric(8, 3.0, [])],
        peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "completed"), review(2, 1, 10, 1, 2, 1, 51),
                      review(3, 1, 11, 2, 1, 2, 52, "completed"), review(4, 1, 12, 3, 2, 1, 53)],
        rubric_assessments=[assessment(9, 7, 0, 2, 50, 12.5, [("_1", "10", "line one\nline two"), ("_2", "2.5", None)]),
                            assessment(10, 8, 1, 2, 52, 3.0, [])],
        # Made-up comment text with a quote and a comma.
        submissions=[submission(50, 1, 10, 1, comments=[(1, 2, "Bo", 'Good, "clear" work')])])
    out = os.path.join(tempfile.mkdtemp(prefix="peergrid-wide-"), "a")
    manifest = {r.assignment_id: r.rows for r in export.assessments_wide_csv_export(t, out).collect()}
    assert manifest == {10: 2, 11: 1, 12: 1}
    files = _files(out)
    a10 = files[("1", "10")]
    assert a10[0] == ["user_id", "assessor_id", "State", "Assessor", "Assessee", "Total Score (15.0)",
                      "Clarity (10.0)", 'Use of "sources" (5.0)', "Clarity comment", 'Use of "sources" comment',
                      "Submission Comments"]
    assert a10[1] == ["1", "2", "completed", "Bo", "Ann, B.", "12.5", "10.0", "2.5", "line one\nline two", "",
                      '["Good, \\"clear\\" work"]']
    assert len(a10[2]) == len(a10[0])
    assert files[("1", "11")][0][-2:] == ["Total Score (3.0)", "Submission Comments"]
    assert files[("1", "12")][0] == ["user_id", "assessor_id", "State", "Assessor", "Assessee", "Submission Comments"]
    ov_dir = os.path.join(os.path.dirname(out), "o")
    export.overview_wide_csv_export(t, ov_dir).collect()
    ov = _files(ov_dir)[("1", "10")]
    assert ov[0] == ["user_id", "Name", "Num Assigned Peer Reviews", "Num Completed Peer Reviews", "Review: 1"]
    assert ov[1] == ["1", "Ann, B.", "1", "0", "12.5"]


def test_stray_criterion_ids_widen_only_their_own_rubric(spark):
    t = tables(
        spark, courses=[course(1)], assignments=[assignment(10, 1, 7), assignment(11, 1, 8)],
        users=[user(1, 1, "Ann", 0), user(1, 2, "Bo", 1)],
        rubrics=[rubric(7, 5.0, [("_1", "Clarity", 5.0)]), rubric(8, 3.0, [("_1", "Style", 2.0), ("_2", "Tone", 1.0)])],
        peer_reviews=[review(1, 1, 10, 0, 1, 2, 50), review(2, 1, 11, 1, 1, 2, 51)],
        rubric_assessments=[assessment(9, 7, 0, 2, 50, 4.0, [("_1", "4", None)] + [(f"x{i}", str(i), f"c{i}") for i in range(30)]),
                            assessment(10, 8, 1, 2, 51, 3.0, [("_2", "1", "calm")])])
    wide = {r.assessment_id: r.asDict(recursive=True) for r in export.pivot_criterion_comments_wide(t).collect()}
    assert list(wide[9]) == ["course_id", "assignment_id", "review_id", "assessment_id", "points_1", "comment_1",
                             "points_2", "comment_2", "other_criteria"]
    assert wide[9]["points_1"] == 4.0 and wide[9]["points_2"] is None
    assert wide[9]["other_criteria"] == {f"x{i}": {"points": float(i), "comment": f"c{i}"} for i in range(30)}
    assert (wide[10]["points_1"], wide[10]["points_2"], wide[10]["comment_2"]) == (None, 1.0, "calm")
    assert wide[10]["other_criteria"] == {}
    out = os.path.join(tempfile.mkdtemp(prefix="peergrid-wide-"), "a")
    export.assessments_wide_csv_export(t, out).collect()
    files = _files(out)
    assert len(files[("1", "10")][0]) == len(files[("1", "10")][1]) == 5 + 1 + 2 * 31 + 1
    assert len(files[("1", "11")][0]) == len(files[("1", "11")][1]) == 5 + 1 + 2 * 2 + 1


def test_export_makes_one_plain_file_for_a_small_assignment(spark):
    t = tables(
        spark, courses=[course(1)], assignments=[assignment(10, 1, 7), assignment(11, 1)],
        users=[user(1, 1, "Ann", 0), user(1, 2, "Bo", 1)], rubrics=[rubric(7, 5.0, [("_1", "Clarity", 5.0)])],
        peer_reviews=[review(1, 1, 10, 0, 1, 2, 50), review(2, 1, 10, 1, 2, 1, 51), review(3, 1, 11, 2, 1, 2, 52)],
        rubric_assessments=[assessment(9, 7, 0, 2, 50, 4.0, [("_1", "4", None)])])
    out = os.path.join(tempfile.mkdtemp(prefix="peergrid-wide-"), "a")
    manifest = export.overview_wide_csv_export(t, out).collect()
    folders = [os.path.join(out, "course_id=1", f"assignment_id={a}") for a in (10, 11)]
    for folder, width in zip(folders, (5, 4)):
        names = os.listdir(folder)
        assert all(n.endswith(".txt") for n in names)
        for name in names:
            with open(os.path.join(folder, name), newline="", encoding="utf-8") as fh:
                lines = list(csv.reader(fh))
            assert lines[0][0] == "user_id" and len(lines[0]) == width
            assert all(line[0] != "user_id" for line in lines[1:])
    assert {r.assignment_id: (r.rows, r.header.count("Review: ")) for r in manifest} == {10: (2, 1), 11: (2, 0)}
