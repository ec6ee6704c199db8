"""Turn raw exports into the tables every report agrees on.

Exports are dirty: review records are exported twice or in several
versions, roster entries repeat, assessments repeat.  These functions fix
one reading of each, so that all reports count the same things.  Each is a
single hash aggregation with map-side partial aggregation, so repeated
records collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["id", "course_id", "assignment_id", "review_seq", "user_id", "assessor_id",
                  "asset_id", "asset_type", "workflow_state", "created_at", "updated_at"]

COMPLETED = "completed"
STUDENT = "student"


def latest_by(df: DataFrame, keys: list[str], order: list[str], cols: list[str] | None = None,
              smallest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) ``order``.

    Written as ``row_number`` over a window partitioned by the key, so
    only the columns a caller uses are read (an aggregate of a struct of
    all columns would read every column), and groups are single entities
    (a review, a roster entry), never large.
    """
    cols = cols or df.columns
    ordering = [F.col(c).asc_nulls_last() if smallest else F.col(c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return (df.select(*cols).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def current_reviews(peer_reviews: DataFrame) -> DataFrame:
    """One row per review id: the record with the latest ``updated_at``.

    Identical repeats collapse; an older version of a review (an earlier
    ``assigned`` record) is replaced by its newer one.  ``review_seq`` breaks
    ties so that the choice never depends on file order.
    """
    cols = [c for c in REVIEW_COLUMNS if c in peer_reviews.columns]
    return latest_by(peer_reviews.select(*cols), ["id"], ["updated_at", "review_seq"], cols)


def is_completed(state_col: str = "workflow_state"):
    """Exactly ``completed``: case and white space matter, NULL is not."""
    return F.coalesce(F.col(state_col) == F.lit(COMPLETED), F.lit(False))


def first_roster_entries(users: DataFrame) -> DataFrame:
    """Per (course_id, id) the roster row with the smallest ``roster_seq``,
    any enrollment type, with ``entries`` = rows for that pair."""
    w = Window.partitionBy("course_id", "id")
    first = latest_by(users.withColumn("entries", F.count(F.lit(1)).over(w)), ["course_id", "id"],
                      ["roster_seq"], smallest=True)
    return first


def student_roster(users: DataFrame) -> DataFrame:
    """Roster students: enrollment_type exactly ``student``; per (course_id,
    id) the entry with the smallest ``roster_seq``."""
    students = users.filter(F.col("enrollment_type") == F.lit(STUDENT))
    return latest_by(students, ["course_id", "id"], ["roster_seq"], smallest=True)


def distinct_assessments(rubric_assessments: DataFrame) -> DataFrame:
    """Rubric assessments with identical repeats (same id) counted once."""
    return rubric_assessments.dropDuplicates(["id"])
