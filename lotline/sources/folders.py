"""Utilities for inspecting paths and publishing output on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Sibling directory with backups of output replaced by reruns. Spark's readers ignore names with a leading underscore.
REPLACED_FOLDER = "_replaced"
_IN_PROGRESS_MARKER = "_temporary"
_STAGING_PREFIX = "_draft-"
# Matches the timestamp and random suffix of a staging directory name.
_RUN_ID_GLOB = "????????T??????-????????"


class InvalidInputError(ValueError):
    """Raised when a file cannot be read without data loss. The message identifies the file."""


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, without a directory listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    (fs, source), (_, destination) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(f"{path} could not be moved to {new_path}.")


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Callers must only pass directories they created in the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def overwrite_note(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file in place. This is not atomic, so readers may see partial content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    overwrite_note(spark, f"{path}.draft", text)
    move(spark, f"{path}.draft", path)


def read_note(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def check_replaceable(spark: SparkSession, path: str, marked_in: str = ".") -> None:
    """Raise unless ``path`` is missing, empty, or the output of an earlier Spark write, complete or partial."""
    marker_paths = (
        f"{path}/{marked_in}/{marker}"
        for marker in (SUCCESS_MARKER, _IN_PROGRESS_MARKER)
    )
    if has_content(spark, path) and not any(
        exists(spark, marker_path) for marker_path in marker_paths
    ):
        raise FileExistsError(
            f"{path} holds files that Spark did not write. Name another output folder."
        )


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    return parent, name


def _find_pending_swaps(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each completed staging directory not yet renamed to ``path`` to the backup of the previous output."""
    parent, name = _split_path(spark, path)
    glob_prefix = re.sub(
        r"[\\*?\[\]{}]", r"\\\g<0>", f"{parent}/{_STAGING_PREFIX}{name}"
    )
    run_names = (
        staging.rpartition(f"/{_STAGING_PREFIX}")[2]
        for staging in matching_paths(spark, f"{glob_prefix}-{_RUN_ID_GLOB}")
    )
    swaps = {
        f"{parent}/{_STAGING_PREFIX}{run_name}": f"{parent}/{REPLACED_FOLDER}/{run_name}"
        for run_name in run_names
    }
    return {
        staging: backup for staging, backup in swaps.items() if exists(spark, backup)
    }


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its backup if a rerun has moved the output away without replacing it.

    This happens between the two renames in ``publish``, and persists if the rerun is killed at that point.
    """
    return (
        path
        if exists(spark, path)
        else max(_find_pending_swaps(spark, path).values(), default=path)
    )


def publish(df: DataFrame, path: str, file_format: str, **options: object) -> None:
    """Write ``df`` to ``path``, replacing previous Spark output but never unrelated files.

    A rerun writes to a staging directory, so the previous output stays readable and may even be the source of ``df``.
    Once the write completes, two renames move the previous output to ``REPLACED_FOLDER`` and swap in the new one.
    If the job is killed between them, ``resolve_published_path`` returns the backup until the next rerun completes.
    """
    spark = df.sparkSession
    writer = df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    pending_swaps = {} if exists(spark, path) else _find_pending_swaps(spark, path)
    if not pending_swaps and not has_content(spark, path):
        writer.save(path, file_format, **options)
        return

    check_replaceable(spark, path)
    parent, name = _split_path(spark, path)
    run_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = f"{parent}/{_STAGING_PREFIX}{run_name}"
    backup = f"{parent}/{REPLACED_FOLDER}/{run_name}"
    try:
        writer.save(staging, file_format, **options)
        if pending_swaps:
            # Complete the interrupted run's swap first, so its output is backed up like any other.
            move(spark, max(pending_swaps), path)
        move(spark, path, backup)
        move(spark, staging, path)
    except BaseException:
        if not exists(spark, path) and exists(spark, backup):
            move(spark, backup, path)
        remove_own(spark, staging)
        raise
    spark.catalog.refreshByPath(path)
