"""Where jobs keep their checkpoints, state and intermediate tables.

The location comes from the cluster's `spark.checkpoint.dir`, a folder every executor can
reach. Only a local session without that setting gets a fresh folder of its own, which is
then registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for local sessions if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the cluster a shared checkpoint folder"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snaprank-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for one run of job `name`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as a parquet table below the checkpoint folder and read it back.

    Used where a plan branches (a summary joined back to its own rows): the branches then
    scan the written table instead of recomputing the expensive part (JSON decoding, a
    shuffle) once per branch. The table also cuts the lineage, so a lost executor costs a
    re-read, not a recomputation from the raw topic.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The path on the file system that its scheme names, and that file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system the cluster uses."""
    path, files = _file_system(spark, path)
    return files.exists(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, on whatever file system the cluster uses."""
    path, files = _file_system(spark, path)
    return files.exists(path) and files.getFileStatus(path).isDirectory()
