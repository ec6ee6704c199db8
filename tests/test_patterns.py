"""Score patterns against brute force on random tables and the dirty sample."""

import collections
import itertools
import math
import re

import numpy as np
import pytest

from peergrid.functions.points import JSON_NUMBER
from peergrid.plans import patterns
from tests.builders import assessment, rubric, tables


def failing_sets(t, least):
    most = {}
    for r in t.rubrics.collect():
        for c in r.data or []:
            most.setdefault((r.id, c.id), c.points)
    known = {r for r, in t.rubrics.select("id").collect()}
    failed, total = collections.Counter(), collections.Counter()
    for r in {a.id: a for a in t.rubric_assessments.collect() if a.assessment_type == "peer_review"}.values():
        if r.rubric_id not in known:
            continue
        total[r.rubric_id] += 1
        last = {i.criterion_id: (i.points or "").strip(" \t\r\n") for i in r.data or []}
        bad = sorted(c for c, p in last.items() if c is not None and re.match(JSON_NUMBER, p)
                     and (most.get((r.rubric_id, c)) or 0) > 0 and float(p) < most[r.rubric_id, c] / 2)
        for n in range(1, len(bad) + 1):
            for s in itertools.combinations(bad, n):
                failed[r.rubric_id, s] += 1
    return {(r, s): (n, n / total[r], n / total[r] / math.prod(failed[r, (c,)] / total[r] for c in s))
            for (r, s), n in failed.items() if len(s) > 1 and n / total[r] >= least}


def test_failing_together_hand_worked(spark):
    low, high = "0", "4"
    rows = [(low, low, low)] * 2 + [(low, low, high)] + [(high, high, low)] + [(high, high, high)] * 16
    given = [assessment(i, 7, i, 1, i, 1.0, list(zip("cab", row, "xyz"))) for i, row in enumerate(rows)]
    t = tables(spark, rubrics=[rubric(7, 12.0, [(c, c, 4.0) for c in "cab"])], rubric_assessments=given)
    got = {tuple(r.criteria): (r.n_together, round(r.lift, 6)) for r in patterns.criteria_failing_together(t).collect()}
    single = 3 / 20
    assert got == {("a", "c"): (3, round(1 / single, 6)), ("a", "b"): (2, round(0.1 / single ** 2, 6)),
                   ("b", "c"): (2, round(0.1 / single ** 2, 6)), ("a", "b", "c"): (2, round(0.1 / single ** 3, 6))}


def cost(days, starts, penalty):
    parts = [np.concatenate(days[a:b]) for a, b in zip(starts, [*starts[1:], len(days)])]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1)


@pytest.mark.parametrize("seed", range(6))
def test_stretches_cost_least(seed):
    rng = np.random.default_rng(seed)
    days = [rng.normal(0.5 + 0.3 * (i > 4) - 0.2 * (i > 7), 0.1, rng.integers(1, 9)).round(1) for i in range(10)]
    every = np.concatenate(days)
    penalty = 3 * every.var() * math.log(len(every)) / (1 + seed % 3)
    n, mean, within = np.array([len(d) for d in days]), np.array([d.mean() for d in days]), np.array([d.var() * len(d) for d in days])
    found = cost(days, patterns.level_stretches(n, mean, within, penalty), penalty)
    best = min(cost(days, [0, *cuts], penalty) for k in range(10) for cuts in itertools.combinations(range(1, 10), k))
    assert found == pytest.approx(best, abs=1e-9)


def test_equal_strengths_are_ranked_by_submission(spark):
    from tests.builders import assignment, review

    # In every assignment each reviewer scored one submission, so all are equally strong.
    given = [(g, 100 * g + i) for g in range(1, 9) for i in range(12)]
    t = tables(spark, assignments=[assignment(g, 1, 7) for g in range(1, 9)], rubrics=[rubric(7, 10.0, [])],
               peer_reviews=[review(s, 1, g, s, 1, s, s) for g, s in given],
               rubric_assessments=[assessment(s, 7, s, s, s, float(s % 5)) for _, s in given])
    got = {(r.assignment_id, r.submission_id): r.position for r in patterns.submission_ranking(t).collect()}
    assert got == {(g, s): s % 100 + 1 for g, s in given}
