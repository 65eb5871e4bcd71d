"""Spark session setup and helpers for storing intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotline.sources.folders import remove_own

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Paths written by ``materialize_as_table`` during the current ``run_stages`` call.
_STAGE_OUTPUT_PATHS: ContextVar[list[str]] = ContextVar("steps")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Crawl tables compress about 10x, and Spark bases broadcast decisions on file size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Per-listing streaming state outgrows the heap, so it is stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # For jobs with many columns, recording each column's Python call site takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches rerun the same plans. These two settings avoid recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "lotline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_python_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``PYTHON_BATCH_BYTES``, unless a limit is already configured.

    Spark's default allows thousands of pages per batch, and a worker needs several times that much memory to process
    them. The setting is read at execution time, so it cannot be restored after the plan is built and stays in effect.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(PYTHON_BATCH_BYTES))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lotline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new path for ``job_name`` under the checkpoint directory."""
    if not output_dir:
        output_dir = _new_checkpoint_path(spark, job_name)
        logging.getLogger(__name__).info(
            "No output folder was named; writing to %s", output_dir
        )
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that Spark has accurate size statistics.

    A checkpoint retains its plan's size estimate, which joins inflate. Spark may then broadcast
    the wrong side of the next join, and in iterative self-joins the estimate is squared on every
    iteration, until computing it takes longer than the join.

    Spark cleans up the upstream shuffle files once the table is written.
    """
    spark = rows.sparkSession
    path = _new_checkpoint_path(spark, "step")
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path)
    _STAGE_OUTPUT_PATHS.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``stages`` in order, materializing each output, and return the final result.

    Once a stage's output is written, earlier intermediate tables from this call are no longer needed and are deleted.
    """
    token = _STAGE_OUTPUT_PATHS.set(output_paths := [])
    try:
        for stage in stages:
            rows = materialize_as_table(stage(rows))
            while len(output_paths) > 1:
                remove_own(rows.sparkSession, output_paths.pop(0))
    finally:
        _STAGE_OUTPUT_PATHS.reset(token)
    return rows
