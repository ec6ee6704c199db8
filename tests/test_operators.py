"""Operators that replace a group-wide step, checked against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from peergrid.operators.calibration import calibrate
from peergrid.operators.graph import connected_components
from peergrid.operators.pairs import pairwise_abs_gaps
from peergrid.operators.quantiles import exact_quantile
from peergrid.operators.topk import top_k_per_group


def _values(seed):
    rnd = random.Random(seed)
    rows = []
    # One hot group with many ties, several small groups, one single value.
    rows += [(1, float(rnd.choice([1, 2, 2, 3, 5, 8]))) for _ in range(3000)]
    rows += [(g, rnd.uniform(-5, 5)) for g in range(2, 8) for _ in range(rnd.randint(1, 40))]
    rows += [(9, 7.5), (9, None)]
    return rows


@pytest.mark.parametrize("q", [0.5, 0.9, 0.01, 1.0])
def test_exact_quantile(spark, q):
    rows = _values(3)
    df = spark.createDataFrame(rows, "g long, x double")
    got = {r.g: r.v for r in exact_quantile(df, ["g"], "x", q, "v").collect()}
    for g in {r[0] for r in rows}:
        xs = sorted(x for h, x in rows if h == g and x is not None)
        k = max(1, int(np.ceil(q * len(xs))))
        assert got[g] == xs[k - 1]


def test_exact_quantile_when_sketch_misses(spark):
    rows = _values(5)
    df = spark.createDataFrame(rows, "g long, x double")
    # A very coarse sketch makes the bracket miss; the fallback still answers exactly.
    got = {r.g: r.v for r in exact_quantile(df, ["g"], "x", 0.5, "v", accuracy=1).collect()}
    for g in {r[0] for r in rows}:
        xs = sorted(x for h, x in rows if h == g and x is not None)
        assert got[g] == xs[(len(xs) + 1) // 2 - 1]


def test_pairwise_abs_gaps(spark):
    rnd = random.Random(1)
    rows = [(g, float(rnd.randint(0, 6))) for g in range(5) for _ in range(rnd.randint(1, 12))]
    got = {r.g: (r.n, r.n_pairs, r.abs_sum) for r in pairwise_abs_gaps(spark.createDataFrame(rows, "g long, x double"), ["g"], "x").collect()}
    for g in range(5):
        xs = [x for h, x in rows if h == g]
        pairs = list(itertools.combinations(xs, 2))
        assert got[g] == (len(xs), len(pairs), float(sum(abs(a - b) for a, b in pairs)))


def test_top_k(spark):
    rnd = random.Random(2)
    rows = [(g, i, rnd.randint(0, 5)) for g in range(3) for i in range(200 if g == 0 else 7)]
    df = spark.createDataFrame(rows, "g long, id long, n long")
    got = sorted((r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id")], 10, "id", buckets=8).collect())
    want = []
    for g in range(3):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, k + 1, r[1]) for k, r in enumerate(ranked)]
    assert got == sorted(want)


def test_connected_components(spark):
    rnd = random.Random(4)
    edges = [(1, i, i + 1) for i in range(60)]                      # a long chain
    edges += [(2, rnd.randint(0, 40), rnd.randint(0, 40)) for _ in range(30)]
    edges += [(2, 5, 5)]                                            # self loop only
    nodes = [(g, a) for g, a, _ in edges] + [(g, b) for g, _, b in edges] + [(2, 99)]
    ndf = spark.createDataFrame(nodes, "g long, node long")
    edf = spark.createDataFrame(edges, "g long, src long, dst long")
    got = {(r.g, r.node): r.component for r in connected_components(ndf, edf, ["g"]).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for g, a, b in edges:
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for g, n in set(nodes):
        assert got[(g, n)] == find((g, n))[1]


def _obs(seed):
    rnd = np.random.default_rng(seed)
    rows = []
    for g in (1, 2):
        subs, assessors = range(100 * g, 100 * g + 12), range(1000 * g, 1000 * g + 8)
        bias = {a: rnd.normal() for a in assessors}
        for s in subs:
            for a in rnd.choice(list(assessors), size=3, replace=False):
                rows.append((g, s, int(a), float(50 + 5 * rnd.normal() + bias[a])))
    rows.append((3, 1, 2, 7.0))                                      # a lone observation
    rows += [(4, i // 2, (i + 1) // 2, float(rnd.normal())) for i in range(40)]  # one long chain
    return rows


@pytest.mark.parametrize("most_in_task", [500_000, 20, 0])
def test_calibration_matches_dense_solution(spark, most_in_task):
    rows = _obs(0)
    df = spark.createDataFrame(rows, "g long, s long, a long, x double")
    got = {(r.g, r.kind, r.entity_id): r.value for r in calibrate(df, ["g"], most_in_task=most_in_task).collect()}
    for g in (1, 2, 3, 4):
        obs = [(s, a, x) for h, s, a, x in rows if h == g]
        S, A = sorted({o[0] for o in obs}), sorted({o[1] for o in obs})
        m = np.zeros((len(obs) + 1, len(S) + len(A)))
        y = np.zeros(len(obs) + 1)
        for i, (s, a, x) in enumerate(obs):
            m[i, S.index(s)] = m[i, len(S) + A.index(a)] = 1.0
            y[i] = x
        m[-1, len(S):] = 1.0
        dense = np.linalg.lstsq(m, y, rcond=None)[0]
        for i, s in enumerate(S):
            assert abs(got[(g, "submission", s)] - dense[i]) < 1e-7
        for i, a in enumerate(A):
            assert abs(got[(g, "assessor", a)] - dense[len(S) + i]) < 1e-7
        assert abs(sum(got[(g, "assessor", a)] for a in A)) < 1e-7


def test_calibration_says_when_it_does_not_converge(spark):
    chain = spark.createDataFrame([r for r in _obs(1) if r[0] == 4], "g long, s long, a long, x double")
    with pytest.raises(RuntimeError, match="did not converge"):
        calibrate(chain, ["g"], max_steps=2)


def test_small_groups_are_calibrated_without_a_job_for_every_step(spark):
    chain = spark.createDataFrame([r for r in _obs(1) if r[0] == 4], "g long, s long, a long, x double")
    spark.sparkContext.setJobGroup("calibration", "one chain of reviews")
    calibrate(chain, ["g"]).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("calibration")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 20


def test_points_ignore_all_white_space_around(spark):
    from peergrid.functions.points import points_status, points_value

    rows = spark.createDataFrame([("\t4",), ("\n2.5\r\n",), (' "5"',)], "raw string")
    got = [tuple(r) for r in rows.select(points_status(F.col("raw")), points_value(F.col("raw"))).collect()]
    assert got == [("ok", 4.0), ("ok", 2.5), ("invalid", None)]


def test_assessor_reliability_by_hand(spark):
    from peergrid.plans.scores import assessor_reliability
    from tests.builders import assessment, assignment, review, rubric, tables

    # Both assessors scored both submissions; 8 is always 2 points above 9.
    given = [(8, 50, 7.0), (9, 50, 5.0), (8, 51, 4.0), (9, 51, 2.0)]
    t = tables(spark, assignments=[assignment(10, 1, 7)], rubrics=[rubric(7, 10.0, [])],
               peer_reviews=[review(i, 1, 10, i, 1, a, s) for i, (a, s, _) in enumerate(given)],
               rubric_assessments=[assessment(i, 7, i, a, s, x) for i, (a, s, x) in enumerate(given)])
    got = {r.assessor_id: tuple(round(v, 6) for v in r[1:]) for r in assessor_reliability(t).collect()}
    assert got == {8: (1, 1, 2, 0.1, 0.1), 9: (1, 1, 2, -0.1, 0.1)}


def test_reliability_over_a_long_chain_of_reviewers_takes_few_jobs(spark):
    from peergrid.plans.scores import assessor_reliability
    from tests.builders import assessment, assignment, review, rubric, tables

    given = [((i + 1) // 2, 50 + i // 2, float(i % 7)) for i in range(60)]
    t = tables(spark, assignments=[assignment(10, 1, 7)], rubrics=[rubric(7, 10.0, [])],
               peer_reviews=[review(i, 1, 10, i, 99, a, s) for i, (a, s, _) in enumerate(given)],
               rubric_assessments=[assessment(i, 7, i, a, s, x) for i, (a, s, x) in enumerate(given)])
    spark.sparkContext.setJobGroup("reliability", "one chain of reviewers")
    rows = assessor_reliability(t).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("reliability")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # A chain can be fitted exactly, so what is left is the reviewers' own biases.
    assert len(rows) == 31 and all(abs(abs(r.mean_deviation) - r.mean_abs_deviation) < 1e-6 for r in rows)
    assert len(jobs) < 40


def test_agreement_where_all_staff_scores_are_equal(spark):
    from peergrid.plans.scores import peer_staff_agreement_by_assignment
    from tests.builders import assessment, assignment, review, rubric, submission, tables

    given = [(10, 50, 4.0, 6.0), (10, 51, 5.0, 6.0), (11, 52, 4.0, 3.0), (11, 53, 6.0, 5.0)]
    t = tables(spark, assignments=[assignment(10, 1, 7), assignment(11, 1, 7)], rubrics=[rubric(7, 10.0, [])],
               peer_reviews=[review(s, 1, g, s, 1, 2, s) for g, s, _, _ in given],
               rubric_assessments=[assessment(s, 7, s, 2, s, peer) for _, s, peer, _ in given],
               submissions=[submission(s, 1, g, 1, score=staff) for g, s, _, staff in given])
    got = {r.assignment_id: (r.n, r.pearson and round(r.pearson, 9)) for r in peer_staff_agreement_by_assignment(t).collect()}
    assert got == {10: (2, None), 11: (2, 1.0)}
