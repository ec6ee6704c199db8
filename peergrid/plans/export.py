"""Wide report views and CSV export for every scope in one job.

Different rubrics have different criterion columns, so wide views use
positional columns (``points_1`` ... in heading order) and the headings
come from ``label_rubric_columns``.  The CSV exports write each
assignment's own heading line at the top of its files: lines are built as
CSV text, partitioned by course and assignment, and sorted within each
file, so the whole institution is written by one job with no loop over
assignments on the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from peergrid.functions.text import csv_cell, double_text, number_cell
from peergrid.operators.cleaning import current_reviews
from peergrid.operators.matching import assignment_rubrics, review_rows
from peergrid.plans import quality, reports
from peergrid.plans.comments import review_submission_comments
from peergrid.session import ensure_checkpoint_dir
from peergrid.sources import sinks

#: Adds each file's heading ``line`` to rows with what it depends on as ``_key``.
Heading = Callable[[DataFrame], DataFrame]


def _headings(t) -> DataFrame:
    """The heading table, stored as a checkpoint: several parts of one export
    read it."""
    ensure_checkpoint_dir(t.spark)
    return reports.label_rubric_columns(t).checkpoint()


def _cells_with_position(t, headings: DataFrame) -> DataFrame:
    """Criterion cells of matched assessments with their heading position."""
    cells = reports.criterion_scores_report(t)
    rub = assignment_rubrics(t.assignments, t.rubrics).select("assignment_id", "rubric_id")
    heads = (headings.filter(F.col("kind") == "points")
             .select("rubric_id", "criterion_id", F.col("position").alias("_upos")))
    cells = cells.join(rub, "assignment_id", "left")
    unknown_pos = heads.groupBy("rubric_id", "criterion_id").agg(F.max("_upos").alias("_upos"))
    return (cells.join(unknown_pos, ["rubric_id", "criterion_id"], "left")
            .withColumn("position", F.coalesce(F.col("criterion_pos") + 1, F.col("_upos")))
            .filter(F.col("position").isNotNull()))


def _pivot(t, *values: str) -> DataFrame:
    """One row per matched assessment with ``values`` for each criterion of its
    rubric.  Ids that the rubric lacks share the map ``other_criteria``, so
    stray ids in one rubric's assessments never add columns to all rows."""
    width = t.rubrics.agg(F.max(F.size(F.coalesce("data", F.array())))).first()[0] or 0
    cell, own = F.struct(*values), F.col("criterion_pos").isNotNull()
    wide = (reports.criterion_scores_report(t).filter(own | F.col("criterion_id").isNotNull())
            .groupBy("course_id", "assignment_id", "review_id", "assessment_id")
            .agg(F.map_from_entries(F.collect_list(F.when(own, F.struct(F.col("criterion_pos") + 1, cell)))).alias("_own"),
                 F.map_from_entries(F.collect_list(F.when(~own, F.struct("criterion_id", cell)))).alias("other_criteria")))
    return wide.select("course_id", "assignment_id", "review_id", "assessment_id",
                       *[F.col("_own")[i][v].alias(f"{v}_{i}") for i in range(1, width + 1) for v in values],
                       "other_criteria")


def pivot_criterion_points_wide(t) -> DataFrame:
    """One points column per criterion of the assignment's rubric, in its
    order, and a map of the points for ids that the rubric lacks."""
    return _pivot(t, "points")


def pivot_criterion_comments_wide(t) -> DataFrame:
    """Points and, beside them, the comment for each criterion of the
    assignment's rubric, and a map of both for ids that the rubric lacks."""
    return _pivot(t, "points", "comment")


def _write_lines(data: DataFrame, heading: Heading, path: str) -> DataFrame:
    """Write CSV lines per course and assignment; return the manifest.

    Each task writes a range of the export order, so the files of an assignment
    follow each other, a large one is spread over several tasks, and a course's
    folders are made and moved together.  Every file starts with the heading
    line (``_order`` -1).  The lines are stored, since writing and counting
    both read them.
    """
    parted = (data.repartitionByRange("course_id", "assignment_id", "_order", "_tie")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    files = parted.dropna(subset=sinks.SCOPE).groupBy(*sinks.SCOPE, "part").agg(F.max("_key").alias("_key"))
    heads = heading(files).withColumns({"_order": F.lit(-1).cast("long"), "_tie": F.lit(-1).cast("long")})
    lines = parted.drop("_key").unionByName(heads.drop("_key"))
    sinks.write_scope_lines(
        lines.repartitionById(max(1, parted.rdd.getNumPartitions()), "part")
        .sortWithinPartitions(*sinks.SCOPE, "_order", "_tie").select(*sinks.SCOPE, F.col("line").alias("value")), path)
    return lines.groupBy(*sinks.SCOPE).agg(
        F.count_if(F.col("_order") >= 0).alias("rows"), F.max(F.when(F.col("_order") < 0, F.col("line"))).alias("header"))


def assessments_wide_lines(t, include_comments: bool = True) -> tuple[DataFrame, Heading]:
    """CSV lines of the wide assessments report, and their heading lines."""
    base = reports.assessments_report(t)
    headings = _headings(t)
    # Cells become text while each is a row of its own: that is far quicker than within a list.
    cells = _cells_with_position(t, headings).select(
        "review_id", "assessment_id", "position",
        number_cell(F.when(F.col("points").isNotNull(), double_text(F.col("points")))).alias("points"),
        csv_cell(F.col("comment")).alias("comment"))
    packed = cells.groupBy("review_id", "assessment_id").agg(
        F.map_from_entries(F.collect_list(F.struct("position", F.struct("points", "comment")))).alias("_m"))
    order = current_reviews(t.peer_reviews).select(F.col("id").alias("review_id"), "review_seq")
    rows = (base.join(packed, ["review_id", "assessment_id"], "left").join(order, "review_id", "left"))
    if include_comments:
        sc = review_submission_comments(t).select("review_id", "comments_json")
        rows = rows.join(sc, "review_id", "left")
    n_heads = headings.filter(F.col("kind") == "points").groupBy("rubric_id").agg(
        F.max("position").alias("_w"))
    rub = assignment_rubrics(t.assignments, t.rubrics).select("assignment_id", "rubric_id").join(
        n_heads, "rubric_id", "left")
    rows = rows.join(rub, "assignment_id", "left").withColumn("_w", F.coalesce("_w", F.lit(0)))
    scored = F.col("rubric_id").isNotNull()

    def cell_list(field: str):
        vals = F.transform(F.sequence(F.lit(1), F.greatest("_w", F.lit(1))), lambda i: F.col("_m")[i][field])
        return F.array_join(vals, ",", "")

    data_cells = [*[number_cell(F.col(c).cast("string")) for c in ("user_id", "assessor_id")],
                  *[csv_cell(F.col(c)) for c in ("state", "assessor", "assessee")]]
    score_cells = [number_cell(F.when(F.col("total_score").isNotNull(), double_text(F.col("total_score")))),
                   cell_list("points")]
    if include_comments:
        score_cells.append(cell_list("comment"))
    tail = [csv_cell(F.col("comments_json"))] if include_comments else []
    # The total needs a rubric; criterion columns also need criteria (NULL cells drop out of the line).
    gated = [F.when(scored, score_cells[0])] + [F.when(scored & (F.col("_w") > 0), c) for c in score_cells[1:]]
    line = F.concat_ws(",", *data_cells, *gated, *tail)
    data = rows.select("course_id", "assignment_id", line.alias("line"),
                       F.col("review_seq").alias("_order"),
                       F.coalesce("assessment_id", F.lit(-1)).cast("long").alias("_tie"),
                       F.col("rubric_id").alias("_key"))
    head_map = headings.groupBy("rubric_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat(F.col("kind"), F.lit(":"), F.col("position").cast("string")),
                                                   F.col("heading")))).alias("_h"),
        F.max(F.when(F.col("kind") == "points", F.col("position"))).alias("_hw"))
    hw = F.coalesce(F.col("_hw"), F.lit(0))

    def head_list(kind: str):
        return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(hw, F.lit(1))),
                                        lambda i: csv_cell(F.col("_h")[F.concat(F.lit(kind + ":"), i.cast("string"))])), ",")

    head_cells = [F.lit("user_id,assessor_id,State,Assessor,Assessee")]
    head_score = [csv_cell(F.col("_h")["total:0"]), head_list("points")]
    if include_comments:
        head_score.append(head_list("comment"))
    head_tail = [F.lit("Submission Comments")] if include_comments else []
    has_rubric = F.col("_key").isNotNull()
    head_gated = [F.when(has_rubric, head_score[0])] + [F.when(has_rubric & (hw > 0), c) for c in head_score[1:]]
    head_line = F.concat_ws(",", *head_cells, *head_gated, *head_tail)
    return data, lambda files: (files.join(head_map, F.col("_key") == F.col("rubric_id"), "left")
                                .select(*files.columns, head_line.alias("line")))


def assessments_wide_csv_export(t, out_dir: str, include_comments: bool = True) -> DataFrame:
    """Write the wide assessments report per assignment; return a manifest
    of (course_id, assignment_id, rows, header)."""
    ensure_checkpoint_dir(t.spark)
    return _write_lines(*assessments_wide_lines(t, include_comments), out_dir)


def overview_wide_lines(t) -> tuple[DataFrame, Heading]:
    """CSV lines of the wide overview, and their heading lines."""
    ov = reports.overview_report(t)
    order = ov.groupBy("course_id", "assignment_id").agg(F.max(F.size("review_scores")).alias("_n"))
    roster_seq = reports.student_roster(t.users).select("course_id", F.col("id").alias("user_id"), "roster_seq")
    rows = ov.join(order, ["course_id", "assignment_id"]).join(roster_seq, ["course_id", "user_id"], "left")
    slots = F.sequence(F.lit(1), F.greatest(F.col("_n"), F.lit(1)))
    scores = F.array_join(F.transform(F.filter(slots, lambda i: i <= F.col("_n")),
                                      lambda i: number_cell(F.when(F.get(F.col("review_scores"), i - 1).isNotNull(),
                                                                   double_text(F.get(F.col("review_scores"), i - 1))))), ",")
    line = F.concat_ws(",", number_cell(F.col("user_id").cast("string")), csv_cell(F.col("name")),
                       F.col("num_assigned").cast("string"), F.col("num_completed").cast("string"),
                       F.when(F.col("_n") > 0, scores))
    data = rows.select("course_id", "assignment_id", line.alias("line"),
                       F.col("roster_seq").alias("_order"), F.col("user_id").alias("_tie"), F.col("_n").alias("_key"))
    heads = F.array_join(F.transform(F.sequence(F.lit(1), F.greatest("_key", F.lit(1))),
                                     lambda i: F.concat(F.lit("Review: "), i.cast("string"))), ",")
    head_line = F.concat_ws(",", F.lit("user_id,Name,Num Assigned Peer Reviews,Num Completed Peer Reviews"),
                            F.when(F.col("_key") > 0, heads))
    return data, lambda files: files.withColumn("line", head_line)


def overview_wide_csv_export(t, out_dir: str) -> DataFrame:
    """Write the wide overview (``Review: 1`` .. ``Review: n``) per assignment."""
    ensure_checkpoint_dir(t.spark)
    return _write_lines(*overview_wide_lines(t), out_dir)


EXPORT_SCHEMA = StructType([StructField(c, LongType()) for c in ("review_id", "assessor_id", "user_id")]
                           + [StructField("comments_json", StringType()), StructField("course_id", LongType()),
                              StructField("assignment_id", LongType())])


def export_report_csv(t, out_dir: str) -> DataFrame:
    """Write the review comments report as header CSV per course and
    assignment, then read it back (the returned rows equal the input)."""
    rows = review_submission_comments(t).drop("comments")
    sinks.write_report_csv(rows, out_dir)
    back = sinks.read_report_csv(t.spark, out_dir, EXPORT_SCHEMA)
    return back.select("course_id", "assignment_id", "review_id", "assessor_id", "user_id", "comments_json")


def run_stamp(now: _dt.datetime | None = None) -> str:
    """Folder name of one report run, e.g. ``2026-03-01 14 05 09`` (UTC)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y-%m-%d %H %M %S")


GIVEN_SCORES_HEADINGS = {"user_id": "user_id", "name": "Name", "score": "Score",
                         "grading_workflow_state": "GradingWorkflowState"}


def report_issues(t, found: DataFrame | None = None) -> DataFrame:
    """Per assignment, which reports a bundle leaves out and why, and how many
    matching assessments hold an invalid points entry.  ``found`` are the input
    problems, if they are known already."""
    flagged = quality.flag_invalid_points(t).select("assessment_id")
    invalid = (review_rows(t, "inner").select("course_id", "assignment_id", "assessment_id").distinct()
               .join(flagged, "assessment_id", "left_semi").groupBy("course_id", "assignment_id")
               .agg(F.count(F.lit(1)).alias("n_assessments"))
               .withColumns({"issue": F.lit("invalid_points"), "severity": F.lit(quality.WARNING)}))
    found = found or quality.validate_inputs(t)
    skipped = (found.filter(F.col("severity") == quality.ERROR).select("assignment_id").distinct()
               .withColumn("skipped", F.lit(True)))
    return (found.unionByName(invalid, allowMissingColumns=True).join(skipped, "assignment_id", "left")
            .select("course_id", "assignment_id", "issue", "severity", F.coalesce("skipped", F.lit(False)).alias("skipped"),
                    "n_assessments"))


def report_bundle_issues(t, out_dir: str) -> DataFrame:
    """Build a report bundle and return the issues table stored in it."""
    stamp = run_stamp()
    build_reports(t, out_dir, stamp=stamp)
    schema = report_issues(t).schema
    return t.spark.read.schema(schema).option("header", True).csv(f"{out_dir.rstrip('/')}/{stamp}/issues")


def build_reports(t, out_dir: str, include_comments: bool = True, include_given_scores: bool = True,
                  stamp: str | None = None) -> DataFrame:
    """Validate, build and write the report bundle of every scope.

    Scopes with an input error are skipped; ``<out_dir>/<run stamp>/issues``
    says which and why (``report_issues``).  The others are written under
    ``<out_dir>/<run stamp>/<report>/course_id=../assignment_id=..``:

    * ``assessments``: the wide assessments report with the rubric's own
      headings (``State``, ``Assessor``, ``Total Score (45.0)``, criterion
      points and, with ``include_comments``, criterion comments and the
      submission comments as a JSON array);
    * ``overview``: the wide overview with ``Review: 1`` .. ``Review: n``;
    * ``given_scores`` (optional): ``user_id, Name, Score,
      GradingWorkflowState`` per submission.

    The run fails if its folder already exists.  Returns the manifest:
    (course_id, assignment_id, report, rows) for every scope written.
    """
    run_dir = f"{out_dir.rstrip('/')}/{stamp or run_stamp()}"
    if sinks.path_exists(t.spark, run_dir):
        raise FileExistsError(f"report run folder already exists: {run_dir}")
    ensure_checkpoint_dir(t.spark)
    # Every report leaves the failing scopes out, so they are found once and stored.
    found = quality.validate_inputs(t).checkpoint()
    failing = found.filter(F.col("severity") == quality.ERROR).select("assignment_id").distinct()

    def keep(df: DataFrame) -> DataFrame:
        return df.join(failing, "assignment_id", "left_anti")

    counts = []
    for name, (data, heading) in (("assessments", assessments_wide_lines(t, include_comments)),
                                  ("overview", overview_wide_lines(t))):
        manifest = _write_lines(keep(data), heading, f"{run_dir}/{name}")
        counts.append(manifest.select("course_id", "assignment_id", F.lit(name).alias("report"), "rows").checkpoint())
    if include_given_scores:
        given = keep(reports.given_scores_report(t)).persist()
        sinks.write_report_csv(given.select("course_id", "assignment_id",
                                            *[F.col(c).alias(h) for c, h in GIVEN_SCORES_HEADINGS.items()]),
                               f"{run_dir}/given_scores")
        counts.append(given.groupBy("course_id", "assignment_id").agg(F.count(F.lit(1)).alias("rows"))
                      .select("course_id", "assignment_id", F.lit("given_scores").alias("report"), "rows")
                      .checkpoint())
        given.unpersist()
    report_issues(t, found).write.option("header", True).csv(f"{run_dir}/issues")
    written = counts[0]
    for c in counts[1:]:
        written = written.unionByName(c)
    # Every scope gets a manifest row per report, also when a report has no rows for it.
    reviewed = current_reviews(t.peer_reviews).select("course_id", "assignment_id").distinct()
    expected = reviewed.select("course_id", "assignment_id", F.explode(F.array(F.lit("assessments"), F.lit("overview")))
                               .alias("report"))
    if include_given_scores:
        expected = expected.unionByName(t.submissions.select("course_id", "assignment_id").distinct()
                                        .withColumn("report", F.lit("given_scores")))
    expected = keep(expected)
    return (expected.join(written, ["course_id", "assignment_id", "report"], "full")
            .select("course_id", "assignment_id", "report", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
