"""Declared schemas of the eight exports.

Reading with a declared schema (never inferring) keeps the column types
stable whatever the files hold, lets Parquet prune nested fields, and makes
a file whose types disagree fail the read instead of silently changing the
reports.  Ids are BIGINT, timestamps are UTC instants.  Rubric item points
are kept as the raw JSON token text so that ``5`` and ``"5"`` stay apart.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COURSES = _s(("id", LongType()), ("name", StringType()), ("course_code", StringType()),
             ("start_at", TimestampType()))

ASSIGNMENTS = _s(
    ("id", LongType()), ("course_id", LongType()), ("name", StringType()),
    ("rubric_settings", _s(("id", LongType()), ("points_possible", DoubleType()))),
    ("peer_review_count", LongType()), ("due_at", TimestampType()),
)

USERS = _s(
    ("course_id", LongType()), ("roster_seq", LongType()), ("enrollment_type", StringType()),
    ("id", LongType()), ("name", StringType()), ("short_name", StringType()),
    ("sortable_name", StringType()), ("login_id", StringType()), ("sis_user_id", StringType()),
    ("created_at", TimestampType()),
)

RUBRIC_CRITERION = _s(("id", StringType()), ("description", StringType()),
                      ("long_description", StringType()), ("points", DoubleType()))

RUBRICS = _s(("id", LongType()), ("title", StringType()), ("points_possible", DoubleType()),
             ("data", ArrayType(RUBRIC_CRITERION, True)))

SUBMISSION_COMMENT = _s(("id", LongType()), ("author_id", LongType()), ("author_name", StringType()),
                        ("comment", StringType()), ("created_at", TimestampType()))

SUBMISSIONS = _s(
    ("id", LongType()), ("course_id", LongType()), ("assignment_id", LongType()),
    ("user_id", LongType()), ("user", _s(("id", LongType()), ("name", StringType()))),
    ("score", DoubleType()), ("workflow_state", StringType()), ("submitted_at", TimestampType()),
    ("late", BooleanType()), ("submission_comments", ArrayType(SUBMISSION_COMMENT, True)),
)

PEER_REVIEWS = _s(
    ("id", LongType()), ("course_id", LongType()), ("assignment_id", LongType()),
    ("review_seq", LongType()), ("user_id", LongType()), ("assessor_id", LongType()),
    ("asset_id", LongType()), ("asset_type", StringType()), ("workflow_state", StringType()),
    ("created_at", TimestampType()), ("updated_at", TimestampType()),
)

ASSESSMENT_ITEM = _s(("criterion_id", StringType()), ("points", StringType()), ("comments", StringType()))

RUBRIC_ASSESSMENTS = _s(
    ("id", LongType()), ("rubric_id", LongType()), ("assessment_seq", LongType()),
    ("assessor_id", LongType()), ("artifact_id", LongType()), ("artifact_type", StringType()),
    ("assessment_type", StringType()), ("score", DoubleType()),
    ("data", ArrayType(ASSESSMENT_ITEM, True)), ("created_at", TimestampType()),
)

GRADE_ENTRIES = _s(("id", LongType()), ("submission_id", LongType()), ("grader_id", LongType()),
                   ("score", DoubleType()), ("graded_at", TimestampType()))

SCHEMAS: dict[str, StructType] = {
    "courses": COURSES,
    "assignments": ASSIGNMENTS,
    "users": USERS,
    "rubrics": RUBRICS,
    "submissions": SUBMISSIONS,
    "peer_reviews": PEER_REVIEWS,
    "rubric_assessments": RUBRIC_ASSESSMENTS,
    "grade_entries": GRADE_ENTRIES,
}
