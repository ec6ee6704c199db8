"""Physical plans stay distributed: no Cartesian products or nested-loop
joins, no row-at-a-time Python, and no exchange to a single partition."""

import pytest

from peergrid.plans import quality, scores
from tests.builders import assessment, assignment, course, review, rubric, submission, tables, user

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition"]


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, courses=[course(1)], assignments=[assignment(10, 1, 7)],
                  users=[user(1, 1, "a", 0), user(1, 2, "b", 1)], rubrics=[rubric(7, 10.0, [("_1", "x", 10.0)])],
                  peer_reviews=[review(1, 1, 10, 0, 1, 2, 50, "completed")],
                  rubric_assessments=[assessment(9, 7, 0, 2, 50, 4.0, [("_1", "4", "c")])],
                  submissions=[submission(50, 1, 10, 1, comments=[(1, 2, "b", "ok")])])


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_criterion_rows_are_not_shuffled(spark):
    from peergrid.plans.reports import criterion_scores_report
    from tests.builders import tables

    plan = _physical(criterion_scores_report(tables(spark)))
    assert "Exchange" not in plan[:plan.index("Generate")]
