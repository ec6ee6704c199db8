"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "peergrid", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins at run time (broadcasting a side only once its real
    size is known to be small, splitting skewed partitions) and coalesces
    small shuffle partitions.  Timestamps are computed in UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the SparkContext's checkpoint directory or the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_subdir(current) else current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and written tables")
        # A single-machine session: its own disk is the shared storage.
        configured = tempfile.mkdtemp(prefix="peergrid-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder of its own.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared checkpoint root for this run."""
    root = ensure_checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), "peergrid", *parts, uuid.uuid4().hex])


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files``
    would), once per SparkContext; needed by the pandas-function paths."""
    sc = spark.sparkContext
    if getattr(sc, "_peergrid_shipped", False):
        return
    import importlib.util
    import shutil

    spec = importlib.util.find_spec("peergrid")
    pkg_dir = os.path.dirname(spec.origin)
    staging = tempfile.mkdtemp(prefix="peergrid-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "peergrid"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="peergrid")
    sc.addPyFile(archive)
    sc._peergrid_shipped = True
