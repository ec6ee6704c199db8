"""Declared-schema reads, write-once sinks and the report bundle."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from peergrid.plans import export, ingest
from peergrid.sources.sinks import write_report_csv, write_table
from peergrid.sources.tables import Tables, read_export
from tests.builders import assessment, assignment, course, review, rubric, submission, tables, user


def _scratch():
    return tempfile.mkdtemp(prefix="peergrid-io-")


def test_json_export_absent_nested_fields_are_null(spark):
    folder = _scratch()
    # Made-up submission records; the second lacks its user and comment fields.
    records = [
        {"id": 1, "course_id": 1, "assignment_id": 10, "user_id": 5, "user": {"id": 5, "name": "Ann"},
         "score": 3.0, "workflow_state": "graded", "late": False,
         "submission_comments": [{"id": 7, "author_id": 6, "comment": "ok"}]},
        {"id": 2, "course_id": 1, "assignment_id": 10, "user_id": 6, "workflow_state": "submitted", "late": True,
         "submission_comments": []},
    ]
    with open(os.path.join(folder, "submissions.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    t = Tables.read(spark, folder, fmt="json")
    rows = {r.id: r for r in ingest.ingest_submissions(t).collect()}
    assert rows[1].user_name == "Ann" and rows[1].n_comments == 1 and rows[1].n_comment_authors == 1
    assert rows[2].user_name is None and rows[2].score is None and rows[2].n_comments == 0


def test_parquet_with_other_types_fails(spark):
    folder = _scratch()
    spark.createDataFrame([("x", 1)], "id string, course_id int").write.parquet(os.path.join(folder, "courses.parquet"))
    with pytest.raises(Exception):
        read_export(spark, os.path.join(folder, "courses.parquet"), "courses").collect()


def test_sinks_refuse_existing_folder(spark):
    target = os.path.join(_scratch(), "out")
    df = spark.createDataFrame([(1, 2, "a")], "course_id long, assignment_id long, v string")
    write_report_csv(df, target)
    with pytest.raises(Exception):
        write_report_csv(df, target)
    with pytest.raises(Exception):
        write_table(df, target)


def test_build_reports_skips_failing_scopes(spark):
    t = tables(spark, courses=[course(1)],
               assignments=[assignment(10, 1, 7), assignment(11, 1, 7), assignment(12, 9, 7)],
               users=[user(1, 1, "a", 0), user(1, 2, "b", 1)], rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])],
               peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "completed"), review(2, 9, 12, 1, 1, 2, 60)],
               rubric_assessments=[assessment(9, 7, 0, 2, 50, 4.0, [("_1", "4", None)])],
               submissions=[submission(50, 1, 10, 1), submission(51, 1, 11, 2), submission(60, 9, 12, 1)])
    out = os.path.join(_scratch(), "reports")
    manifest = {(r.assignment_id, r.report): r.rows
                for r in export.build_reports(t, out, stamp="2026-05-01 10 00 00").collect()}
    # 11 has no reviews and 12 an unknown course without students: both are skipped.
    assert manifest == {(10, "assessments"): 1, (10, "overview"): 2, (10, "given_scores"): 1}
    assert os.path.isdir(os.path.join(out, "2026-05-01 10 00 00", "overview", "course_id=1", "assignment_id=10"))
    with pytest.raises(FileExistsError):
        export.build_reports(t, out, stamp="2026-05-01 10 00 00")


def test_report_bundle_finds_input_problems_once(spark, monkeypatch):
    found = []
    validate = export.quality.validate_inputs
    monkeypatch.setattr(export.quality, "validate_inputs", lambda t: found.append(1) or validate(t))
    t = tables(spark, courses=[course(1)], assignments=[assignment(10, 1), assignment(11, 1)], users=[user(1, 1, "a", 0)],
               rubrics=[], rubric_assessments=[], peer_reviews=[review(1, 1, 10, 0, 1, 2, 50)], submissions=[submission(50, 1, 10, 1)])
    out = os.path.join(_scratch(), "reports")
    export.build_reports(t, out, stamp="run")
    assert len(found) == 1
    issues = spark.read.option("header", True).csv(f"{out}/run/issues").collect()
    assert sorted((r.assignment_id, r.issue, r.skipped) for r in issues) == [
        ("10", "no_rubric", "false"), ("11", "no_reviews", "true"), ("11", "no_rubric", "true")]


def test_ingest_reviews_counts_versions(spark):
    t = tables(spark, peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "assigned", hours=1),
                                    review(1, 1, 10, 3, 1, 2, 50, "completed", hours=4),
                                    review(1, 1, 10, 3, 1, 2, 50, "completed", hours=4),
                                    review(2, 1, 10, 1, 1, None, 50, None)])
    rows = {r.id: (r.review_seq, r.workflow_state, r.versions) for r in ingest.ingest_peer_reviews(t).collect()}
    assert rows == {1: (3, "completed", 2), 2: (1, None, 1)}
    split = t.replace(peer_reviews=t.peer_reviews.repartition(3, F.col("review_seq")))
    assert sorted(map(tuple, ingest.ingest_peer_reviews(split).collect())) == sorted(
        map(tuple, ingest.ingest_peer_reviews(t).collect()))
