"""Review graph clusters and calibrated grades on a real-sized export,
against brute force (union-find, dense least squares)."""

import collections
import os

import numpy as np
import pytest

from peergrid import Tables
from peergrid.operators.cleaning import current_reviews
from peergrid.operators.matching import matched_scores
from peergrid.plans import graphs, scores


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables.read(spark, os.path.join(data_root, "odd"))


def test_components_match_union_find(t):
    got = {(r.assignment_id, r.user_id): (r.component_id, r.component_size)
           for r in graphs.review_graph_components(t).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in current_reviews(t.peer_reviews).collect():
        nodes = [(r.assignment_id, n) for n in (r.user_id, r.assessor_id) if n is not None]
        for n in nodes:
            find(n)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.Counter(find(n) for n in parent)
    want = {n: (find(n)[1], members[find(n)]) for n in parent}
    assert got == want


def test_calibration_matches_least_squares(t):
    got = {(r.assignment_id, r.kind, r.entity_id): r.value for r in scores.calibrated_peer_grades(t).collect()}
    obs = collections.defaultdict(list)
    for r in matched_scores(t).collect():
        obs[r.assignment_id].append((r.asset_id, r.assessor_id, r.total_score))
    for g, rows in obs.items():
        subs = sorted({s for s, _, _ in rows})
        assessors = sorted({a for _, a, _ in rows})
        ns = len(subs)
        m = np.zeros((len(rows), ns + len(assessors)))
        y = np.array([x for _, _, x in rows])
        for i, (s, a, _) in enumerate(rows):
            m[i, subs.index(s)] = m[i, ns + assessors.index(a)] = 1.0
        sol = np.linalg.lstsq(m, y, rcond=None)[0]
        fitted = m @ sol
        mine = np.array([got[(g, "submission", s)] for s, _, _ in rows]) + \
            np.array([got[(g, "assessor", a)] for _, a, _ in rows])
        # Same fit (the split between grades and biases is fixed by the zero-sum rule).
        assert np.max(np.abs(mine - fitted)) < 1e-6
