"""Small export tables built in tests, with the declared schemas.

All names, ids and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from peergrid.sources.schemas import SCHEMAS
from peergrid.sources.tables import Tables

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def ts(hours: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema)


def course(id, name="Course"):
    return {"id": id, "name": name, "course_code": f"C{id}", "start_at": ts(-100)}


def assignment(id, course_id, rubric_id=None, name=None, count=1, due=None, no_settings=False):
    settings = None if no_settings or rubric_id is None else {"id": rubric_id, "points_possible": None}
    return {"id": id, "course_id": course_id, "name": name or f"A{id}", "rubric_settings": settings,
            "peer_review_count": count, "due_at": due}


def user(course_id, id, name, seq, kind="student"):
    return {"course_id": course_id, "roster_seq": seq, "enrollment_type": kind, "id": id, "name": name,
            "short_name": name, "sortable_name": name, "login_id": None, "sis_user_id": None, "created_at": ts(-500)}


def rubric(id, points_possible, criteria, title="R"):
    return {"id": id, "title": title, "points_possible": points_possible,
            "data": [{"id": c, "description": d, "long_description": None, "points": p} for c, d, p in criteria]}


def review(id, course_id, assignment_id, seq, user_id, assessor_id, asset_id, state="assigned", hours=0.0,
           created=-10.0):
    return {"id": id, "course_id": course_id, "assignment_id": assignment_id, "review_seq": seq, "user_id": user_id,
            "assessor_id": assessor_id, "asset_id": asset_id, "asset_type": "Submission", "workflow_state": state,
            "created_at": ts(created), "updated_at": ts(hours)}


def assessment(id, rubric_id, seq, assessor_id, artifact_id, score, items=(), kind="peer_review"):
    return {"id": id, "rubric_id": rubric_id, "assessment_seq": seq, "assessor_id": assessor_id,
            "artifact_id": artifact_id, "artifact_type": "Submission", "assessment_type": kind, "score": score,
            "data": [{"criterion_id": c, "points": p, "comments": m} for c, p, m in items], "created_at": ts(1)}


def submission(id, course_id, assignment_id, user_id, name="x", score=None, state="submitted", comments=(),
               late=False, user=True):
    return {"id": id, "course_id": course_id, "assignment_id": assignment_id, "user_id": user_id,
            "user": {"id": user_id, "name": name} if user else None, "score": score, "workflow_state": state,
            "submitted_at": ts(-20), "late": late,
            "submission_comments": [{"id": cid, "author_id": a, "author_name": n, "comment": c, "created_at": ts(k)}
                                    for k, (cid, a, n, c) in enumerate(comments)]}


def tables(spark, **rows) -> Tables:
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Tables.of(spark, **frames)
