"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from debtlens.operators.ids import ensure_checkpoint_dir


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app_name: str = "debtlens",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session tuned for the panel jobs (AQE on, UI off, UTC).

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the shared folder for
    checkpoints and published outputs.
    """
    partitions = shuffle_partitions or cores
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and published outputs:
    ``spark.checkpoint.dir`` (see :func:`ensure_checkpoint_dir`)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))


_scratch_folders: set[str] = set()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, empty folder for intermediate tables. It lives as long as the
    session, which deletes it at its end, unless :func:`remove_scratch` does before."""
    folder = new_run_dir(spark, label)
    path, files = _hadoop_path(spark, folder)
    files.mkdirs(path)
    files.deleteOnExit(path)
    _scratch_folders.add(folder)
    return folder


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`scratch_dir` made in this process; others are refused."""
    if folder not in _scratch_folders:
        raise ValueError(f"{folder} is not a scratch folder of this session")
    path, files = _hadoop_path(spark, folder)
    files.delete(path, True)
    _scratch_folders.discard(folder)


def _hadoop_path(spark: SparkSession, folder: str):
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(context._jsc.hadoopConfiguration())


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "debtlens", f"{label}-{uuid.uuid4().hex[:12]}")
