"""Session settings and the shared work folder.

Jobs write their tables, checkpoints and exports under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). On a local session
without that setting a private folder is created once per session, which
is what tests and single-machine runs use; a cluster session without the
setting is refused, because machine-local folders do not survive the loss
of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def builder(app_name: str = "profileflow", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings every job assumes."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )


# Settings every job runs under: reports are defined in UTC, and a JSON object
# that repeats a key keeps its last value, as common JSON readers do.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` (UTC time zone, last value of a repeated JSON key)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Read from the session; set only when unset on a local session.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="profileflow-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back.

    Used where a result feeds several branches of a plan: the input is
    scanned and parsed once, and the lineage is cut at a table on the shared
    file system, which a lost executor can re-read.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (Hadoop) file system."""
    p, files = _file_system(spark, path)
    return files.exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a table was written to ``path`` to the end; a killed write leaves only parts."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what ``folder`` holds, in order."""
    path, files = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(path))


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which the calling job wrote itself in the same run."""
    path, files = _file_system(spark, folder)
    files.delete(path, True)


def publish_folder(spark: SparkSession, written: str, target: str) -> None:
    """Give the finished folder ``written`` its final name ``target``, which does not exist yet.

    Readers see the whole folder or none where the file system renames atomically.
    """
    path, files = _file_system(spark, written)
    goal, _ = _file_system(spark, target)
    files.mkdirs(goal.getParent())
    if not files.rename(path, goal):
        raise OSError(f"{written} could not be renamed to {target}")
