"""Incremental refresh: what each batch works out, and the stored reports after it."""

from peergrid.session import scratch_path
from peergrid.streaming import incremental
from tests.builders import assessment, assignment, course, frame, review, rubric, tables, user
from tests.compare import assert_same_rows


def test_criterion_rows_are_written_once_per_match(spark):
    root = scratch_path(spark, "incremental-matches")
    landed = {name: [] for name in incremental.LANDED_TABLES}

    def land(k, **rows):
        """Land batch ``k``, apply it, compare all reports with a full run and
        return the assessments whose criterion rows the batch wrote."""
        for name in landed:
            landed[name] += rows.get(name, [])
            frame(spark, name, rows.get(name, [])).coalesce(1).write.parquet(f"{root}/incoming/{name}/batch={k}")
        assert incremental.refresh(spark, f"{root}/incoming", f"{root}/state") == [k]
        full = tables(spark, **landed)
        for name, plan in incremental.REPORTS.items():
            columns = incremental.REPORT_COLUMNS[name]
            got = incremental.read_report(spark, f"{root}/state", name).select(*columns)
            assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in plan(full).select(*columns).collect()], f"{name} {k}")
        written = spark.read.parquet(f"{root}/state/batches/batch={k}/attempt=*/report_criterion_scores")
        return sorted({r.assessment_id for r in written.collect()})

    items = [("c1", "3", "good"), ("other", "1", None)]
    assert land(0, courses=[course(1)], assignments=[assignment(2, 1, 7)], rubrics=[rubric(7, 5.0, [("c1", "Clear", 5.0)])],
                users=[user(1, 11, "Ann", 1), user(1, 12, "Bo", 2)],
                peer_reviews=[review(1, 1, 2, 1, 12, 11, 6), review(2, 1, 2, 2, 11, 12, 5)],
                rubric_assessments=[assessment(1, 7, 1, 11, 6, 3.0, items)]) == [1]
    # A new match leaves the rows of the earlier one where they are.
    assert land(1, users=[user(1, 13, "Cy", 3)], rubric_assessments=[assessment(2, 7, 2, 12, 5, 4.0, items)]) == [2]
    # A review given to someone else loses its match, and has it again when it is given back.
    assert land(2, peer_reviews=[review(1, 1, 2, 3, 12, 13, 6, hours=1)]) == []
    assert land(3, peer_reviews=[review(1, 1, 2, 4, 12, 11, 6, "completed", hours=2)]) == [1]
    # A new rubric may change every report.
    assert land(4, rubrics=[rubric(8, 5.0, [])]) == [1, 2]
