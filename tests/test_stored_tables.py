"""Stored tables keep their declared types, and small time rules hold."""

import datetime as dt

import pytest
from pyspark.sql.types import LongType

from peergrid import jobs
from peergrid.plans import ingest, workload
from peergrid.sources.sinks import read_report_csv, write_report_csv, write_table
from tests.builders import assignment, course, review, rubric, submission, tables, user

NAMES = ("courses", "assignments", "users", "rubrics", "submissions", "peer_reviews", "rubric_assessments")


@pytest.fixture(scope="module")
def small(spark):
    return dict(courses=[course(1)], assignments=[assignment(2, 1, 3)], users=[user(1, 4, "a", 0), user(1, 5, "b", 1)],
                rubrics=[rubric(3, 5.0, [("_1", "x", 5.0)])], submissions=[submission(6, 2, 1, 4)],
                peer_reviews=[review(7, 1, 2, 0, 4, 5, 6)], rubric_assessments=[])


@pytest.mark.parametrize("job", ["assessments_report", "ingest_peer_reviews", "ingest_submissions", "ingest_roster"])
def test_small_ids_stay_long(spark, small, tmp_path, job):
    t = tables(spark, **small)
    for name in NAMES:
        t[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    types = {f.name: f.dataType for f in getattr(jobs, job)(spark, str(tmp_path)).schema}
    assert all(types[c] == LongType() for c in ("course_id", "assignment_id") if c in types)


@pytest.mark.parametrize("job, table", [("ingest_peer_reviews", "peer_reviews"), ("ingest_submissions", "submissions")])
def test_ingest_writes_few_files_for_many_assignments(spark, tmp_path, job, table):
    t = tables(spark, peer_reviews=[review(i, i % 7, i, i, 4, 5, 6) for i in range(60)],
               submissions=[submission(i, i, i % 7, 4) for i in range(60)])
    t[table].write.parquet(str(tmp_path / f"{table}.parquet"))
    assert getattr(jobs, job)(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == 60
    assert len(list((tmp_path / "out").rglob("*.parquet"))) < 20


def test_curve_needs_a_day_between_creation_and_completion(spark, small):
    before = review(7, 1, 2, 0, 4, 5, 6, "completed")
    before["updated_at"] = before["created_at"] - dt.timedelta(days=3)
    assert workload.cumulative_completion_curve(tables(spark, **{**small, "peer_reviews": [before]})).count() == 0


def test_current_reviews_take_one_shuffle(spark):
    t = tables(spark, peer_reviews=[review(1, 1, 10, 0, 1, 2, 50), review(1, 1, 10, 3, 1, 2, 50, "completed", hours=4)])
    plan = ingest.current_review_table(t)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_scope_folders_hold_nothing_but_their_table_files(spark, tmp_path):
    rows = spark.range(12).selectExpr("id % 3 AS course_id", "id % 6 AS assignment_id", "id AS v")
    for write, kind in ((write_table, "parquet"), (write_report_csv, "csv")):
        out = tmp_path / kind
        write(rows, str(out))
        files = list(out.glob("course_id=*/assignment_id=*/*"))
        assert len(files) == 6 and all(f.suffix == f".{kind}" for f in files)


def _child_page_faults(spark) -> int:
    """Page faults of all processes that Spark's JVM has started and that have ended."""
    pid = spark.sparkContext._jvm.java.lang.ProcessHandle.current().pid()
    with open(f"/proc/{pid}/stat") as fh:
        return int(fh.read().rsplit(")", 1)[1].split()[8])


def test_csv_folders_are_made_without_a_process_each(spark, tmp_path):
    def faults(n: int) -> int:
        before = _child_page_faults(spark)
        write_report_csv(spark.range(n).selectExpr("id % 3 AS course_id", "id AS assignment_id", "id AS v"), str(tmp_path / f"n{n}"))
        assert len(list((tmp_path / f"n{n}").glob("course_id=*/assignment_id=*/*.csv"))) == n
        return _child_page_faults(spark) - before

    faults(1)
    assert faults(300) < 2 * faults(3) + 5000


def test_csv_rows_without_an_assignment_are_kept(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2, None, "a"), (1, None, "e", 'b "c"'), (None, None, "d\ne", None)],
                                 "course_id long, assignment_id long, `x,y` string, z string")
    write_report_csv(rows, str(tmp_path / "out"))
    back = read_report_csv(spark, str(tmp_path / "out"), rows.select("x,y", "z", "course_id", "assignment_id").schema)
    assert sorted(map(str, back.select(*[f"`{c}`" for c in rows.columns]).collect())) == sorted(map(str, rows.collect()))
    assert (tmp_path / "out/course_id=1/assignment_id=2").glob("*.csv").__next__().read_text() == '"x,y",z\n,a\n'
