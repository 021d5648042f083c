"""Tables at a folder that the caller names, always replaced as a whole.

Each write goes to a new sub-folder ``v<number>``. Spark adds its ``_SUCCESS`` marker when every task
has finished, and readers take the highest number that has one. So a reader finds the old table until
the new one is complete, and a write that fails half-way changes nothing. Old versions stay for readers
that still use them; when to delete them is up to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, destination: str) -> dict[int, bool]:
    """The versions under ``destination``, and whether each is complete."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(destination)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(root)]
    return {int(name[1:]): files.exists(hadoop.Path(root, f"{name}/_SUCCESS")) for name in names if name[:1] == "v" and name[1:].isdigit()}


def has_version(spark: SparkSession, destination: str) -> bool:
    return any(_versions(spark, destination).values())


def write_version(df: DataFrame, destination: str) -> None:
    """Store ``df`` as the newest version. It may be made from the version before."""
    number = max(_versions(df.sparkSession, destination), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{destination.rstrip('/')}/v{number}")


def read_latest(spark: SparkSession, destination: str) -> DataFrame:
    complete = [number for number, done in _versions(spark, destination).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version under {destination}")
    return spark.read.parquet(f"{destination.rstrip('/')}/v{max(complete)}")
