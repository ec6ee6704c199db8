"""Incremental report refresh as new export batches land.

Layout: each export lands under ``<incoming>/<table>/batch=<k>/`` (k = 0,
1, ...).  ``refresh`` applies every landed batch not yet applied, in order:

1. batch k's review records are merged into the stored current review
   table (upsert by id, latest ``updated_at`` wins); the other inputs are
   all batches up to k (partition pruning on ``batch``);
2. the scopes touched by batch k are found: assignments with new review
   records, assignments whose rubric got new assessments, assignments of
   courses with new roster rows (everything when a reference table such as
   assignments or rubrics changes);
3. the current reviews and the assessments and overview reports are recomputed
   for the touched assignments only and written, with the touched list, to a
   new attempt folder of batch k.  Reviews are matched to assessments once, for
   all reports.  The criterion report is worked out for new matches only: an
   assessment's entries do not change, so the rows of a match that an earlier
   batch had stay where they are, unless a reference table changed;
4. a progress marker naming that attempt is written last.

The stored tables are read as, for every assignment, the rows of the latest
applied batch that touched it; each match names the batch that holds its
criterion rows.  A stop at any point leaves batch k without
a marker; the next run recomputes it from the same inputs into a new
attempt folder, so no batch is skipped or counted twice and nothing written
earlier is removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peergrid.operators.cleaning import current_reviews
from peergrid.operators.matching import review_rows
from peergrid.plans import reports
from peergrid.sources.schemas import SCHEMAS
from peergrid.sources.sinks import committed_attempts, new_attempt, path_exists, write_attempt
from peergrid.sources.tables import Tables

REPORTS = {
    "assessments": reports.assessments_report,
    "criterion_scores": reports.criterion_scores_report,
    "overview": reports.overview_report,
}
SCOPED_TABLES = ("peer_reviews", "rubric_assessments", "users")
#: Stored beside the columns of the assessments report, for the other two reports.
MATCH_COLUMNS = ("review_seq", "assessment_seq", "rubric_id", "criteria_batch")
#: The exports that the reports read.
LANDED_TABLES = [name for name in SCHEMAS if name != "grade_entries"]


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch numbers present under ``folder`` (``batch=<k>`` sub-folders)."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _inputs_upto(spark: SparkSession, incoming: str, k: int) -> Tables:
    frames = {}
    for name in LANDED_TABLES:
        df = spark.read.schema(_with_batch(name)).parquet(f"{incoming}/{name}")
        frames[name] = df.filter(F.col("batch") <= k).drop("batch")
    return Tables.of(spark, **frames)


def _with_batch(name: str):
    from pyspark.sql.types import IntegerType, StructField, StructType

    return StructType(SCHEMAS[name].fields + [StructField("batch", IntegerType())])


def _batch_rows(spark: SparkSession, incoming: str, name: str, k: int) -> DataFrame:
    return spark.read.schema(_with_batch(name)).parquet(f"{incoming}/{name}").filter(F.col("batch") == k).drop("batch")


def _reference_changed(spark: SparkSession, incoming: str, k: int) -> bool:
    """Whether batch ``k`` has rows of a table that every report depends on."""
    return any(not _batch_rows(spark, incoming, n, k).isEmpty() for n in LANDED_TABLES if n not in SCOPED_TABLES)


def touched_assignments(spark: SparkSession, incoming: str, t: Tables, k: int) -> DataFrame:
    """Assignment ids whose reports batch ``k`` can change."""
    if _reference_changed(spark, incoming, k):
        every = t.assignments.select(F.col("id").alias("assignment_id")).unionByName(
            t.peer_reviews.select("assignment_id"))
        return every.distinct()
    by_review = _batch_rows(spark, incoming, "peer_reviews", k).select("assignment_id")
    rubrics = _batch_rows(spark, incoming, "rubric_assessments", k).select(F.col("rubric_id").alias("_r")).distinct()
    by_rubric = (t.assignments.join(rubrics, F.col("rubric_settings.id") == F.col("_r"), "left_semi")
                 .select(F.col("id").alias("assignment_id")))
    courses = _batch_rows(spark, incoming, "users", k).select("course_id").distinct()
    by_course = (t.assignments.select("course_id", F.col("id").alias("assignment_id"))
                 .unionByName(t.peer_reviews.select("course_id", "assignment_id"))
                 .join(courses, "course_id", "left_semi").select("assignment_id"))
    return by_review.unionByName(by_rubric).unionByName(by_course).filter(F.col("assignment_id").isNotNull()).distinct()


def _applied(spark: SparkSession, state_dir: str, upto: int | None = None) -> dict[int, str]:
    """The folder of each applied batch's attempt that counts (``upto`` limits the batches)."""
    return {int(b): f"{state_dir}/batches/batch={b}/attempt={marker.rsplit('attempt=', 1)[1]}"
            for b, marker in committed_attempts(spark, f"{state_dir}/progress").items()
            if upto is None or int(b) <= upto}


def _all_rows(spark: SparkSession, applied: dict[int, str], table: str) -> DataFrame | None:
    """What the applied batches wrote to ``table``, with the batch as ``_batch``."""
    parts = [spark.read.parquet(f"{base}/{table}").withColumn("_batch", F.lit(b))
             for b, base in applied.items() if path_exists(spark, f"{base}/{table}")]
    return reduce(DataFrame.unionByName, parts) if parts else None


def _stored_rows(spark: SparkSession, state_dir: str, table: str, upto: int | None = None) -> DataFrame | None:
    """The live rows of a stored table: for every assignment, the rows that
    the latest applied batch touching it wrote (``upto`` limits the
    batches).  Each batch writes only its touched assignments, to its own
    attempt folder; nothing is overwritten."""
    applied = _applied(spark, state_dir, upto)
    rows = _all_rows(spark, applied, table)
    if rows is None:
        return None
    latest = _all_rows(spark, applied, "touched").groupBy("assignment_id").agg(F.max("_batch").alias("_batch"))
    return rows.join(latest, ["assignment_id", "_batch"], "left_semi").drop("_batch")


def _stored_criteria(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The live rows of the criterion report: for every match of a review and
    an assessment, the rows in the batch that the match names."""
    rows = _all_rows(spark, _applied(spark, state_dir), "report_criterion_scores")
    if rows is None:
        return None
    matches = _stored_rows(spark, state_dir, "report_assessments").select(
        "review_id", "assessment_id", F.col("criteria_batch").alias("_batch"))
    return rows.join(matches, ["review_id", "assessment_id", "_batch"], "left_semi").drop("_batch")


def upsert_current_reviews(spark: SparkSession, incoming: str, state_dir: str, k: int,
                           touched: DataFrame) -> DataFrame:
    """Batch ``k``'s review records merged into the stored current reviews
    of the touched assignments (latest ``updated_at`` per id wins).

    A review keeps its course and assignment across versions, so only the
    touched assignments' current reviews are read; ``apply_batch`` stores the
    merged rows with the batch.
    """
    arrived = _batch_rows(spark, incoming, "peer_reviews", k)
    held = _stored_rows(spark, state_dir, "current_reviews", upto=k - 1)
    if held is not None:
        arrived = held.join(touched, "assignment_id", "left_semi").select(*arrived.columns).unionByName(arrived)
    return current_reviews(arrived)


def _with_criteria_batch(spark: SparkSession, incoming: str, state_dir: str, k: int, rows: DataFrame) -> DataFrame:
    """Add to each match the batch that holds its criterion rows: an earlier
    one that had the same match, else ``k``.  Reviews without an assessment
    have none."""
    held = None if _reference_changed(spark, incoming, k) else _stored_rows(spark, state_dir, "report_assessments", k - 1)
    if held is None:
        return rows.withColumn("criteria_batch", F.when(F.col("assessment_id").isNotNull(), F.lit(k)))
    held = held.filter(F.col("assessment_id").isNotNull()).select(
        F.col("review_id").alias("_review"), F.col("assessment_id").alias("_assessment"),
        F.col("course_id").alias("_course"), F.col("assignment_id").alias("_assignment"),
        F.col("criteria_batch").alias("_held"))
    same = ((F.col("review_id") == F.col("_review")) & (F.col("assessment_id") == F.col("_assessment"))
            & F.col("course_id").eqNullSafe(F.col("_course")) & F.col("assignment_id").eqNullSafe(F.col("_assignment")))
    return (rows.join(held, same, "left")
            .withColumn("criteria_batch", F.when(F.col("assessment_id").isNotNull(), F.coalesce("_held", F.lit(k))))
            .drop("_review", "_assessment", "_course", "_assignment", "_held"))


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return the written rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_batch(spark: SparkSession, incoming: str, state_dir: str, k: int) -> None:
    """Recompute the touched scopes of batch ``k`` and mark it applied.

    Everything the batch writes goes to a fresh attempt folder; the
    progress marker, written last, names the attempt that counts.  A stop
    before the marker leaves an unreferenced attempt, and the next run
    writes a new one.
    """
    attempt = new_attempt()
    base = f"{state_dir}/batches/batch={k}/attempt={attempt}"
    t = _inputs_upto(spark, incoming, k)
    touched = _store(touched_assignments(spark, incoming, t, k), f"{base}/touched")
    current = _store(upsert_current_reviews(spark, incoming, state_dir, k, touched), f"{base}/current_reviews")
    rows = _with_criteria_batch(spark, incoming, state_dir, k, review_rows(t, reviews=current))
    rows = _store(reports.assessments_report(t, rows, MATCH_COLUMNS), f"{base}/report_assessments")
    new = rows.filter(F.col("criteria_batch") == k)
    _store(reports.criterion_scores_report(t, pairs=new), f"{base}/report_criterion_scores")
    _store(reports.overview_report(t, current, rows), f"{base}/report_overview")
    write_attempt(spark.range(1).select(F.lit(k).alias("batch"), F.current_timestamp().alias("applied_at")),
                  f"{state_dir}/progress/batch={k}", attempt)


def refresh(spark: SparkSession, incoming: str, state_dir: str, upto: int | None = None) -> list[int]:
    """Apply landed batches not yet applied (up to ``upto``), in order.
    Returns the batches applied by this call."""
    from peergrid.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    landed = _batches(spark, f"{incoming}/peer_reviews")
    done = {int(b) for b in committed_attempts(spark, f"{state_dir}/progress")}
    applied = []
    for k in landed:
        if k in done or (upto is not None and k > upto):
            continue
        missing = [b for b in range(k) if b not in done]
        if missing:
            raise RuntimeError(f"batch {k} cannot be applied before batches {missing}")
        apply_batch(spark, incoming, state_dir, k)
        done.add(k)
        applied.append(k)
    return applied


REPORT_COLUMNS = {
    "assessments": ["course_id", "assignment_id", "review_id", "assessment_id", "user_id", "assessor_id", "state",
                    "assessor", "assessee", "total_score", "points_possible"],
    "criterion_scores": ["course_id", "assignment_id", "review_id", "assessment_id", "criterion_id", "criterion_pos",
                         "label", "points", "points_status", "comment"],
    "overview": ["course_id", "assignment_id", "user_id", "name", "num_assigned", "num_completed", "review_scores"],
}


def read_report(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """A stored report table, columns in report order, as of the latest
    applied batch."""
    rows = (_stored_criteria(spark, state_dir) if name == "criterion_scores"
            else _stored_rows(spark, state_dir, f"report_{name}"))
    if rows is None:
        raise FileNotFoundError(f"no applied batch under {state_dir}")
    return rows.select(*REPORT_COLUMNS[name])
