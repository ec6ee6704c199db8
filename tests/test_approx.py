"""Sketch-based queries stay within their stated error bounds."""

import math
import os

import duckdb
import pytest

from peergrid import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _duck(path):
    con = duckdb.connect()
    for t in ["courses", "assignments", "users", "rubrics", "submissions", "peer_reviews", "rubric_assessments"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    return con


def test_distinct_reviewers_within_five_percent(spark, base):
    exact = {r[0]: (r[1], r[2]) for r in _duck(base).execute(
        "SELECT course_id, count(DISTINCT assessor_id), count(DISTINCT user_id) FROM peer_reviews GROUP BY 1").fetchall()}
    got = {r.course_id: (r.reviewers, r.assessees) for r in jobs.approx_distinct_reviewers(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, (a, b) in exact.items():
        assert abs(got[k][0] - a) <= 0.05 * a and abs(got[k][1] - b) <= 0.05 * b


def test_frequent_comments_support(spark, base):
    con = _duck(base)
    counts = dict(con.execute("SELECT c.comment, count(*) FROM (SELECT unnest(submission_comments) AS c FROM submissions) "
                              "WHERE c.comment IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.comment: r.est_count for r in jobs.approx_frequent_comments(spark, base).collect()}
    for text, c in counts.items():
        if c >= 0.001 * n:
            assert text in got
    for text, est in got.items():
        assert counts[text] >= 0.0005 * n and counts[text] - 0.0005 * n <= est <= counts[text]
