"""Session settings and the shared scratch area used for checkpoints and job outputs.

Jobs that write results, cut lineage or keep streaming progress need a folder every executor can
reach. That folder is the one the cluster names in ``spark.checkpoint.dir``; it is read from the
session and only filled in when it is unset on a local session (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and zone-less UTC time handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; falls back to the directory already set on the context. Only a
    local-mode session without either gets a fresh temporary folder, never a cluster.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        # The setting cannot change on a running session; the context's folder is read above.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    Used where a result is read several times: it cuts the lineage, so a lost executor costs a
    re-read of the written files rather than a re-run of the whole plan.
    """
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def package_archive() -> str:
    """This package zipped into a fresh temporary folder of the Spark driver; returns the path."""
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tessera-package-")).resolve() / "tessera.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for file in sorted(package.rglob("*")):
            if file.suffix in (".py", ".sql"):
                zf.write(file, file.relative_to(package.parent))
    return str(archive)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Python functions defined here are unpickled on executors, which need the package. The driver
    zips it locally and Spark hands the archive to every executor, so no shared folder is needed.
    """
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        spark.sparkContext.addPyFile(package_archive())
        _SHIPPED.add(app)
