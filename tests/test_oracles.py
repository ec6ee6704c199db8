"""Each query with reference SQL returns the same rows as DuckDB running
that SQL over the same exports (sf0.01 and the dirty sample)."""

import os

import duckdb
import pytest

from peergrid import jobs
from peergrid.plans.oracles import ORACLES
from tests.compare import assert_same_rows

TABLES = ["courses", "assignments", "users", "rubrics", "submissions", "peer_reviews", "rubric_assessments",
          "grade_entries"]


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return base, _duck(base)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, dataset, name):
    base, con = dataset
    df = getattr(jobs, name)(spark, base)
    got = [tuple(r) for r in df.collect()]
    cur = con.execute(ORACLES[name])
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert want_cols == df.columns, f"{name}: columns {df.columns} != {want_cols}"
    assert_same_rows(got, want, name)
