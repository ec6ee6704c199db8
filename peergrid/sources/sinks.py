"""Writers for report tables and CSV bundles, and their readers.

Reports are written partitioned by course and assignment, so that one job
writes every scope and a reader of one scope prunes to its folder.  A
sink never overwrites: writing into an existing folder fails.
"""

from __future__ import annotations

import itertools
import os
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from peergrid.session import ship_package

SCOPE = ("course_id", "assignment_id")
#: Folder name of rows without an id, as Spark reads it.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

#: Write options for a folder per scope.  On a local or mounted disk, Hadoop
#: adds a checksum file to every file and starts a process to set its mode,
#: which costs more than the few rows; without them, only the files are written.
#: Other file systems are not affected.
MANY_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# CSV options that keep text exact: quotes doubled rather than
# backslash-escaped, no trimming of leading or trailing white space, empty
# strings written as "" so they differ from NULL (an empty field).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def render_arrays(df: DataFrame) -> DataFrame:
    """Array and struct columns as JSON text, which CSV can hold."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """Group rows of one output folder into few tasks before a partitioned
    write.  The REBALANCE hint lets adaptive execution merge small folders'
    rows into one file and split an oversized folder over several tasks,
    instead of every task writing a small file into every folder."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _in_folders(df: DataFrame, partition_by) -> DataFrameWriter:
    """A writer of one folder for each value of ``partition_by``.  Rows are grouped
    by its first column, so that an outer folder is made and moved once."""
    if not partition_by:
        return df.write
    return rebalanced(df, partition_by[:1]).write.partitionBy(*partition_by).options(**MANY_FILES)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] | None = SCOPE,
                fmt: str = "parquet") -> None:
    """Write a table once; fails if ``path`` already exists."""
    _in_folders(df, partition_by).mode("errorifexists").format(fmt).save(path)


def write_report_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] | None = SCOPE) -> None:
    """Write a report as header CSV, one folder per course and assignment.

    Arrays are rendered as JSON arrays.  Fails if ``path`` exists.
    """
    df = render_arrays(df)
    if partition_by != SCOPE or _local_folder(df.sparkSession, path) is None:
        _in_folders(df, partition_by).mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
        return
    names = [c for c in df.columns if c not in SCOPE]
    heading = df.sparkSession.range(1).select(F.to_csv(F.struct(*map(F.lit, names)), CSV_WRITE_OPTIONS)).first()[0]
    lines = df.select(*SCOPE, F.to_csv(F.struct(*names), CSV_WRITE_OPTIONS).alias("value"))
    write_scope_lines(rebalanced(lines, SCOPE[:1]).sortWithinPartitions(*SCOPE), path, ".csv", heading)


def write_scope_lines(lines: DataFrame, path: str, suffix: str = ".txt", heading: str | None = None) -> None:
    """Write the text column ``value`` to files per course and assignment.

    The rows of a partition must be sorted by course and assignment; each
    partition writes one file into every folder it has rows for, which starts
    with ``heading``, if given.  Fails if ``path`` exists.

    On a local or mounted disk, Spark's writer starts a process for every new
    folder and file to set its mode, which takes far longer than writing a few
    rows.  There the tasks write the files themselves, into a new folder that
    gets its name when it is complete.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    if _local_folder(spark, path) is None:
        if heading is not None:
            raise ValueError("a common heading needs a local or mounted disk")
        lines.write.mode("errorifexists").partitionBy(*SCOPE).text(path)
        return
    ship_package(spark)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    staging = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}-{uuid.uuid4().hex}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE))) for c in SCOPE])
    try:
        (lines.select(folder.alias("folder"), F.col("value").cast("binary"))
         .mapInArrow(_file_writer(_local_folder(spark, staging.toString()), suffix, heading), "folder string")
         .write.format("noop").mode("overwrite").save())
        fs.create(jvm.org.apache.hadoop.fs.Path(staging, "_SUCCESS")).close()
        if fs.exists(target) or not fs.rename(staging, target):
            raise FileExistsError(f"output folder already exists: {path}")
    except BaseException:
        fs.delete(staging, True)
        raise


def _file_writer(root: str, suffix: str, heading: str | None):
    """A function that writes a partition's ``(folder, value)`` rows to one file
    per folder under ``root``.  A file gets its name when it is complete, so a
    repeated task replaces it with the same rows."""

    def write(batches):
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}{suffix}"
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        for folder, group in itertools.groupby(rows, key=lambda row: row[0]):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            part = f"{root}/{folder}/.{name}.{task.taskAttemptId()}"
            with open(part, "wb") as out:
                if heading is not None:
                    out.write(heading.encode() + b"\n")
                out.writelines((line or b"") + b"\n" for _, line in group)
            os.replace(part, f"{root}/{folder}/{name}")
        yield from ()

    return write


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it, if it is on a local or mounted disk."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report written by ``write_report_csv`` with its schema.

    Partition columns come back from the folder names, typed by ``schema``.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def new_attempt() -> str:
    """A fresh attempt name: later attempts sort after earlier ones."""
    import time
    import uuid

    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_attempt(df: DataFrame, folder: str, attempt: str | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` once under ``<folder>/attempt=<name>`` and return that path.

    Jobs that may be replayed after a stop (a streaming micro-batch, an
    incremental batch) write each try to a new attempt folder instead of
    overwriting: nothing written earlier is removed, and readers take one
    committed attempt per folder (``committed_attempts``).
    """
    path = f"{folder.rstrip('/')}/attempt={attempt or new_attempt()}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def committed_attempts(spark: SparkSession, folder: str) -> dict[str, str]:
    """For each sub-folder ``<name>=<value>`` of ``folder``, the path of its
    first attempt whose write committed (has ``_SUCCESS``).  Metadata only:
    one entry per micro-batch or export batch."""
    if not path_exists(spark, folder):
        return {}
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for part in fs.listStatus(root):
        if not part.isDirectory() or "=" not in part.getPath().getName():
            continue
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(part.getPath())
                          if a.isDirectory() and a.getPath().getName().startswith("attempt=")
                          and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            out[part.getPath().getName().split("=", 1)[1]] = attempts[0]
    return out
