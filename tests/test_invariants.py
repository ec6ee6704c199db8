"""Invariants of the reports on a real-sized export: counts are
consistent, keys are unique, file layout does not matter, and running all
scopes at once equals running one scope alone."""

import os

import pytest
from pyspark.sql import functions as F

from peergrid import Tables
from peergrid.plans import reports
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables.read(spark, os.path.join(data_root, "odd"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_completed_never_exceeds_assigned(t):
    ov = reports.overview_report(t)
    assert ov.filter(F.col("num_completed") > F.col("num_assigned")).count() == 0
    assert ov.count() == ov.select("course_id", "assignment_id", "user_id").distinct().count()
    wl = reports.count_reviews_by_assessor(t)
    assert wl.filter(F.col("num_completed") > F.col("num_assigned")).count() == 0


def test_file_layout_does_not_matter(t):
    shuffled = t.replace(**{name: t[name].repartition(5, F.rand(seed=3))
                            for name in ("peer_reviews", "rubric_assessments", "users", "submissions")})
    for plan in (reports.assessments_report, reports.overview_report, reports.criterion_scores_report):
        assert_same_rows(_rows(plan(shuffled)), _rows(plan(t)), plan.__name__)


def test_one_scope_alone_equals_its_part_of_all(t):
    biggest = (reports.count_reviews_by_assessor(t).groupBy("assignment_id").agg(F.sum("num_assigned").alias("n"))
               .orderBy(F.col("n").desc(), "assignment_id").first()["assignment_id"])
    alone = t.replace(peer_reviews=t.peer_reviews.filter(F.col("assignment_id") == biggest))
    for plan in (reports.assessments_report, reports.overview_report, reports.received_scores):
        part = plan(t).filter(F.col("assignment_id") == biggest)
        assert_same_rows(_rows(plan(alone)), _rows(part), plan.__name__)
