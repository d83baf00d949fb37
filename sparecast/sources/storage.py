"""Paths on the cluster file system (through Hadoop's FileSystem API) and the shared work area."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for materialised intermediates: the cluster's ``spark.checkpoint.dir``.

    When the session names none, the context's checkpoint directory serves, or else a new folder on
    Hadoop's default file system becomes it. On a cluster that must not be a machine's own disk, which
    other executors cannot read.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if root:
            context.setCheckpointDir(root)
        else:
            conf = context._jsc.hadoopConfiguration()
            folder = context._jvm.org.apache.hadoop.fs.Path(f"{conf.get('hadoop.tmp.dir')}/sparecast-{uuid.uuid4().hex}")
            made = folder.getFileSystem(conf).makeQualified(folder).toString()
            check_shared(made, context.master)
            context.setCheckpointDir(made)
    return (root or context.getCheckpointDir()).rstrip("/")


def check_shared(root: str, master: str) -> None:
    """Raises ValueError for a folder on a machine's own disk where executors run on other machines."""
    if root.startswith("file:") and not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path under the work area that no earlier run used."""
    return f"{work_root(spark)}/sparecast/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created under the work area (never a caller's path)."""
    if "/sparecast/" not in path or not path.startswith(work_root(spark)):
        raise ValueError(f"refusing to remove {path}: not a work folder of this library")
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)]
