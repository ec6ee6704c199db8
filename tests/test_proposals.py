"""Proposed reviewers follow their rules on random small assignments."""

import collections
import os
import random

import pytest

from peergrid import Tables
from peergrid.plans.proposals import assign_further_reviewers
from tests.builders import assignment, course, review, submission, tables, user


def check(t):
    """Every rule, straight from the tables."""
    count = {a.id: a.peer_review_count for a in t.assignments.collect()}
    students = {(u.course_id, u.id) for u in t.users.collect() if u.enrollment_type == "student"}
    subs = {s.id: s for s in t.submissions.collect() if s.workflow_state != "unsubmitted"}
    latest = {}
    for r in t.peer_reviews.collect():
        if r.id not in latest or (r.updated_at, r.review_seq) > (latest[r.id].updated_at, latest[r.id].review_seq):
            latest[r.id] = r
    reviewers, done = collections.defaultdict(set), collections.Counter()
    for r in latest.values():
        reviewers[r.asset_id].add(r.assessor_id)
        done[r.asset_id] += r.workflow_state == "completed"
    able = collections.defaultdict(set)
    for s in subs.values():
        if (s.course_id, s.user_id) in students:
            able[s.assignment_id].add(s.user_id)
    got = collections.defaultdict(list)
    rows = assign_further_reviewers(t).collect()
    load = collections.Counter((r.assignment_id, r.assessor_id) for r in rows)
    for r in sorted(rows, key=lambda r: r.slot):
        assert (r.course_id, r.assignment_id, r.user_id) == (subs[r.submission_id].course_id, subs[r.submission_id].assignment_id,
                                                             subs[r.submission_id].user_id)
        got[r.submission_id].append(r.assessor_id)
        assert len(got[r.submission_id]) == r.slot
    for s in subs.values():
        candidates = able[s.assignment_id] - reviewers[s.id] - {s.user_id}
        lacks = max(0, count.get(s.assignment_id, 0) - done[s.id])
        chosen = got[s.id]
        assert len(set(chosen)) == len(chosen) == min(lacks, len(candidates)) and set(chosen) <= candidates
        for c in chosen:
            for other in candidates - set(chosen):
                assert load[s.assignment_id, other] >= load[s.assignment_id, c] - 1
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_random_assignments(spark, seed):
    rng = random.Random(seed)
    users, subs, reviews, assignments = [], [], [], []
    for a in range(1, 7):
        n = rng.choice([1, 2, 5, 14])
        assignments.append(assignment(a, 1, count=rng.choice([0, 1, 3, 6])))
        for k in range(n):
            uid = a * 100 + k
            users.append(user(1, uid, f"u{uid}", uid, "student" if rng.random() < 0.9 else "ta"))
            subs.append(submission(uid, 1, a, uid, state=rng.choice(["submitted"] * 5 + ["unsubmitted"])))
        # A few students review nearly everything, so many proposals can't go to them.
        for k in range(n):
            for other in {a * 100 + min(n - 1, int(rng.expovariate(0.5))) for _ in range(rng.randrange(5))}:
                rid = len(reviews) + 1
                reviews.append(review(rid, 1, a, rid, a * 100 + k, other, a * 100 + k, rng.choice(["assigned", "completed"])))
    check(tables(spark, courses=[course(1)], assignments=assignments, users=users, submissions=subs, peer_reviews=reviews))


def test_hand_worked_case(spark):
    # Work 1 has its review; 2 lacks one and only student 3 is left for it; 3 can go to 1 or 2.
    t = tables(spark, courses=[course(1)], assignments=[assignment(9, 1, count=1)],
               users=[user(1, i, "x", i) for i in (1, 2, 3)] + [user(1, 4, "t", 4, "teacher")],
               submissions=[submission(i, 1, 9, i) for i in (1, 2, 3)] + [submission(4, 1, 9, 4, state="unsubmitted")],
               peer_reviews=[review(1, 1, 9, 1, 1, 2, 1, "completed"), review(2, 1, 9, 2, 2, 1, 2, "assigned")])
    rows = {r.submission_id: r.assessor_id for r in check(t)}
    assert set(rows) == {2, 3} and rows[2] == 3 and rows[3] in (1, 2)


def test_dirty_sample(spark, data_root):
    assert check(Tables.read(spark, os.path.join(data_root, "odd")))
