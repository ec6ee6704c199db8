"""Every report and analytic bound to ``(spark, base_dir)``.

``base_dir`` is a folder with one export per table (``<table>.parquet``).
Each function reads only the tables its plan needs and returns the result
DataFrame without collecting it.  Functions with parameters take them as
keyword arguments after the two positional ones.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peergrid.plans import (comments, conduct, export, feedback, graphs, ingest, models, patterns, proposals, quality,
                            reports, research, scores, workload)
from peergrid.session import scratch_path
from peergrid.sources.sinks import rebalanced, write_table
from peergrid.sources.tables import Tables


def on_files(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bind a plan of ``Tables`` to a folder of exports."""

    @functools.wraps(plan)
    def run(spark: SparkSession, base_dir: str, **params) -> DataFrame:
        return plan(Tables.read(spark, base_dir), **params)

    return run


def _on_files_writing(plan: Callable[..., DataFrame], name: str) -> Callable[..., DataFrame]:
    """Bind a plan that writes output; ``out_dir`` defaults to a fresh
    folder under the session's shared checkpoint root."""

    @functools.wraps(plan)
    def run(spark: SparkSession, base_dir: str, out_dir: str | None = None, **params) -> DataFrame:
        target = out_dir or scratch_path(spark, name)
        return plan(Tables.read(spark, base_dir), target, **params)

    return run


def _ingest(summary: Callable[..., DataFrame], name: str, sort_by=(), stored=None, extra=None):
    """Bind an ingest job: write the clean table ``<out_dir>/<name>.parquet``
    (``stored`` rows, or the summary itself) and return the summary columns
    read back from it.  Written under the export's table names, the folder
    can be read again with ``Tables.read``.

    Rows are grouped and sorted by ``sort_by``, so a reader of one course or
    assignment skips most of each file.  A folder for each would cost more than its
    few rows."""

    @functools.wraps(summary)
    def run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
        t = Tables.read(spark, base_dir)
        target = out_dir or scratch_path(spark, "ingest")
        table = f"{target}/{name}.parquet"
        write_table(rebalanced((stored or summary)(t), sort_by).sortWithinPartitions(*sort_by) if sort_by
                    else (stored or summary)(t), table, None)
        for sub, extra_plan in (extra or {}).items():
            write_table(extra_plan(t), f"{target}/{sub}.parquet", None)
        return spark.read.schema((stored or summary)(t).schema).parquet(table).select(*summary(t).columns)

    return run


def _stored(plan: Callable[..., DataFrame], name: str):
    """Bind a report that must be stored as a table partitioned by scope."""

    @functools.wraps(plan)
    def run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
        df = plan(Tables.read(spark, base_dir))
        target = out_dir or scratch_path(spark, name)
        write_table(df, target, ("course_id", "assignment_id"))
        return spark.read.schema(df.schema).parquet(target).select(*df.columns)

    return run


# Reports.
assessments_report = _stored(reports.assessments_report, "assessments_report")
assessments_report_unscored = on_files(reports.assessments_report_unscored)
full_assessments_report = on_files(reports.full_assessments_report)
overview_report = on_files(reports.overview_report)
compare_report_runs = on_files(reports.compare_report_runs)
received_scores = on_files(reports.received_scores)
criterion_scores_report = on_files(reports.criterion_scores_report)
given_scores_report = on_files(reports.given_scores_report)
count_reviews_by_assessor = on_files(reports.count_reviews_by_assessor)
resolve_rubric = on_files(reports.resolve_rubric)
rubric_criteria = on_files(reports.rubric_criteria_table)
label_rubric_columns = on_files(reports.label_rubric_columns)
resolve_user_names = on_files(reports.resolve_user_names)


def select_scope(spark: SparkSession, base_dir: str, course_id: int | None = None,
                 assignment_id: int | None = None) -> DataFrame:
    """Names and sizes of one scope; without arguments, the export's first
    assignment (smallest id)."""
    t = Tables.read(spark, base_dir)
    if assignment_id is None:
        from pyspark.sql import functions as F

        first = t.assignments.agg(F.min_by(F.struct("course_id", "id"), F.col("id")).alias("a")).first()["a"]
        course_id, assignment_id = first["course_id"], first["id"]
    return reports.select_scope(t, course_id, assignment_id)


# Data quality.
validate_inputs = on_files(quality.validate_inputs)
clean_points = on_files(quality.clean_points)
explode_criterion_items = on_files(quality.explode_criterion_items)
flag_invalid_points = on_files(quality.flag_invalid_points)
orphan_assessments = on_files(quality.orphan_assessments)
duplicate_assessments = on_files(quality.duplicate_assessments)
score_total_mismatch = on_files(quality.score_total_mismatch)
points_out_of_range = on_files(quality.points_out_of_range)
unknown_criteria_usage = on_files(quality.unknown_criteria_usage)
self_reviews = on_files(quality.self_reviews)
off_roster_participants = on_files(quality.off_roster_participants)
roster_duplicates = on_files(quality.roster_duplicates)
reviews_by_staff = on_files(quality.reviews_by_staff)
courses_without_peer_reviews = on_files(quality.courses_without_peer_reviews)

# Workload and completion.
completion_by_assignment = on_files(workload.completion_by_assignment)
completion_by_course = on_files(workload.completion_by_course)
reviewer_load_balance = on_files(workload.reviewer_load_balance)
review_degree_per_user = on_files(workload.review_degree_per_user)
student_review_history = on_files(workload.student_review_history)
review_turnaround = on_files(workload.review_turnaround)
daily_completions = on_files(workload.daily_completions)
cumulative_completion_curve = on_files(workload.cumulative_completion_curve)
overdue_reviews = on_files(workload.overdue_reviews)
missing_review_assignments = on_files(workload.missing_review_assignments)
unreviewed_submissions = on_files(workload.unreviewed_submissions)
review_version_changes = on_files(workload.review_version_changes)
approx_distinct_reviewers = on_files(workload.approx_distinct_reviewers)
review_reminders = on_files(workload.review_reminders)

# Scores.
peer_score_stats_per_submission = on_files(scores.peer_score_stats_per_submission)
inconsistent_received_scores = on_files(scores.inconsistent_received_scores)
peer_vs_staff_scores = on_files(scores.peer_vs_staff_scores)
peer_staff_agreement_by_assignment = on_files(scores.peer_staff_agreement_by_assignment)
grading_vs_peer_assessments = on_files(scores.grading_vs_peer_assessments)
zero_score_reviews = on_files(scores.zero_score_reviews)
reviewer_leniency = on_files(scores.reviewer_leniency)
reviewer_agreement_by_assignment = on_files(scores.reviewer_agreement_by_assignment)
reciprocal_review_pairs = on_files(scores.reciprocal_review_pairs)
criterion_score_distribution = on_files(scores.criterion_score_distribution)
late_submission_review_outcomes = on_files(scores.late_submission_review_outcomes)
rubric_usage = on_files(scores.rubric_usage)
assignment_dashboard = on_files(scores.assignment_dashboard)
approx_score_quantiles = on_files(scores.approx_score_quantiles)
calibrated_peer_grades = on_files(scores.calibrated_peer_grades)
assessor_reliability = on_files(scores.assessor_reliability)
rubric_criterion_drift = on_files(scores.rubric_criterion_drift)
criterion_rater_reliability = on_files(scores.criterion_rater_reliability)
grading_decision_sheet = on_files(scores.grading_decision_sheet)

# Grades and feedback for authors.
staff_grading_turnaround = on_files(feedback.staff_grading_turnaround)
student_feedback_digest = on_files(feedback.student_feedback_digest)

# Predictive models.
predict_staff_score = on_files(models.predict_staff_score)
predict_review_completion = on_files(models.predict_review_completion)

# Review graphs.
review_graph_components = on_files(graphs.review_graph_components)

# New reviewers, reviewing habits and patterns in scores.
assign_further_reviewers = on_files(proposals.assign_further_reviewers)
review_rings = on_files(conduct.review_rings)
pasted_review_comments = on_files(conduct.pasted_review_comments)
rushed_review_sittings = on_files(conduct.rushed_review_sittings)
score_anchoring = on_files(conduct.score_anchoring)
reviewer_trust = on_files(conduct.reviewer_trust)
submission_ranking = on_files(patterns.submission_ranking)
criteria_failing_together = on_files(patterns.criteria_failing_together)
score_level_shifts = on_files(patterns.score_level_shifts)

# Comments.
review_submission_comments = on_files(comments.review_submission_comments)
explode_submission_comments = on_files(comments.explode_submission_comments)
comment_activity_by_submission = on_files(comments.comment_activity_by_submission)
comment_length_stats_by_assignment = on_files(comments.comment_length_stats_by_assignment)
top_commenters_per_course = on_files(comments.top_commenters_per_course)
approx_frequent_comments = on_files(comments.approx_frequent_comments)

# Ingest (each writes its table and returns the stored rows).
ingest_peer_reviews = _ingest(ingest.ingest_peer_reviews, "peer_reviews", ("course_id", "assignment_id"),
                              stored=ingest.current_review_table)
ingest_rubric_assessments = _ingest(ingest.ingest_rubric_assessments, "rubric_assessments",
                                    stored=ingest.ingest_rubric_assessments_table)
ingest_rubrics = _ingest(ingest.ingest_rubrics, "rubrics", extra={"rubric_criteria": ingest.rubric_criteria_rows})
ingest_roster = _ingest(ingest.ingest_roster, "roster", ("course_id",))
ingest_submissions = _ingest(ingest.ingest_submissions, "submissions", ("course_id", "assignment_id"))

# Wide views and CSV export.
pivot_criterion_points_wide = on_files(export.pivot_criterion_points_wide)
pivot_criterion_comments_wide = on_files(export.pivot_criterion_comments_wide)
assessments_wide_csv_export = _on_files_writing(export.assessments_wide_csv_export, "assessments_wide")
overview_wide_csv_export = _on_files_writing(export.overview_wide_csv_export, "overview_wide")
export_report_csv = _on_files_writing(export.export_report_csv, "review_comments_csv")
pseudonymised_research_export = _on_files_writing(research.pseudonymised_research_export, "research")
build_reports = _on_files_writing(export.build_reports, "reports")
report_bundle_issues = _on_files_writing(export.report_bundle_issues, "reports")
