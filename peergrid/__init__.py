"""peergrid: peer-review analytics on Apache Spark.

Reads the exports of a learning platform's peer-review feature (rosters,
assignments, rubrics, assigned reviews, filled-in rubric assessments and
submissions) and computes the review reports, data-quality checks and
analytics for every course and assignment in one Spark job.

Layout:

* ``sources``   declared schemas and table readers (Parquet or JSON exports)
* ``functions`` column expressions (points parsing, headings, time helpers)
* ``operators`` reusable DataFrame building blocks (current reviews, roster,
  assessment matching, exact quantiles, connected components, ...)
* ``plans``     the reports and analytics, each a function of the tables
* ``streaming`` Structured Streaming jobs over arriving export files
* ``jobs``      every plan bound to ``(spark, base_dir)`` for batch runs
"""

from peergrid.sources.tables import Tables

__all__ = ["Tables"]
