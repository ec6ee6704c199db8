"""Table access: the eight exports as lazily read DataFrames."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from peergrid.sources.schemas import SCHEMAS


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines as landed from the API).
    JSON is read in FAILFAST mode so that a malformed record stops the load
    rather than turning into a row of NULLs; nested fields absent from a
    record become NULL.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported export format: {fmt}")


class Tables:
    """The exports of one institution snapshot.

    Built either from a folder holding ``<name>.parquet`` (or ``.json``)
    per table, or from ready DataFrames (``Tables.of``).  Tables are read on
    first use, so a report only scans the exports it needs.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, fmt: str = "parquet") -> "Tables":
        return cls(spark, base_dir=base_dir, fmt=fmt)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def path(self, name: str) -> str:
        if self.base_dir is None:
            raise KeyError(f"table {name} was not given")
        return os.path.join(self.base_dir, f"{name}.{self.fmt}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_export(self.spark, self.path(name), name, self.fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, e.g. one scope's slice."""
        out = Tables(self.spark, self.base_dir, self._frames, self.fmt)
        out._frames.update(frames)
        return out

    courses = property(lambda self: self["courses"])
    assignments = property(lambda self: self["assignments"])
    users = property(lambda self: self["users"])
    rubrics = property(lambda self: self["rubrics"])
    submissions = property(lambda self: self["submissions"])
    peer_reviews = property(lambda self: self["peer_reviews"])
    rubric_assessments = property(lambda self: self["rubric_assessments"])
    grade_entries = property(lambda self: self["grade_entries"])
