"""Path utilities for any Hadoop file system, and reliable checkpoints that survive executor loss.

The library never deletes files. Intermediate results accumulate under ``spark.checkpoint.dir`` and backups of
replaced results in ``_replaced`` folders; configure a retention policy for both.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BACKUP_FOLDER = "_replaced"


def join_path(folder: str, *segments: str) -> str:
    """Append path ``segments`` to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def unique_name(prefix: str) -> str:
    """Generate a file name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it is not on a mounted file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a model's settings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace a small UTF-8 file, staging it first so that readers never see a partial write."""
    staging_path = join_path(posixpath.dirname(path) or ".", unique_name("_draft"))
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    publish(spark, staging_path, path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a staged file or folder to ``path``, backing up any existing output first."""
    move_to_backup(spark, path)
    _move(spark, staging_path, path)


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into the sibling ``_replaced`` folder so the path can be reused."""
    if exists(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        _move(spark, path, join_path(folder or ".", BACKUP_FOLDER, unique_name(name)))


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="crescendo-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path for the job under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else join_path(shared_folder(spark), "crescendo", unique_name(job_name))
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, preserving its partitions and their row order."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, destination = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"Could not move {source} to {target}")
