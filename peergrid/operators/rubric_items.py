"""Rubric criteria and assessment items in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.functions.points import points_status, points_value


def rubric_criteria(rubrics: DataFrame) -> DataFrame:
    """One row per (rubric, criterion position from 0), in rubric order."""
    return (rubrics.select(F.col("id").alias("rubric_id"), "points_possible",
                           F.posexplode("data").alias("criterion_pos", "c"))
            .select("rubric_id", F.col("criterion_pos").cast("int"),
                    F.col("c.id").alias("criterion_id"), F.col("c.description").alias("description"),
                    F.col("c.points").alias("points"), "points_possible"))


def first_criteria(rubrics: DataFrame) -> DataFrame:
    """Per (rubric, criterion id) the first criterion with that id."""
    crit = rubric_criteria(rubrics).filter(F.col("criterion_id").isNotNull())
    row = F.min_by(F.struct("criterion_pos", "description", "points"), F.col("criterion_pos"))
    return (crit.groupBy("rubric_id", "criterion_id").agg(row.alias("_c"))
            .select("rubric_id", "criterion_id", "_c.*"))


def assessment_items(assessments: DataFrame) -> DataFrame:
    """One row per entered item of each assessment, in entry order.

    ``assessments`` are distinct assessments with their ``data`` list.
    Keeps the raw points token and adds its value and status.
    """
    return (assessments.select(F.col("id").alias("assessment_id"), "rubric_id",
                               F.posexplode("data").alias("item_pos", "it"))
            .select("assessment_id", "rubric_id", F.col("item_pos").cast("int"),
                    F.col("it.criterion_id").alias("criterion_id"), F.col("it.points").alias("raw"),
                    points_value(F.col("it.points")).alias("points"),
                    points_status(F.col("it.points")).alias("points_status"),
                    F.col("it.comments").alias("comment")))


def winning_items(items: DataFrame) -> DataFrame:
    """Per (assessment, criterion id) the last entered item, even when NULL.

    A NULL criterion id forms one group of its own.
    """
    row = F.max_by(F.struct("item_pos", "raw", "points", "points_status", "comment"), F.col("item_pos"))
    return (items.groupBy("assessment_id", "rubric_id", "criterion_id").agg(row.alias("_w"))
            .select("assessment_id", "rubric_id", "criterion_id", "_w.*"))
