"""Test helpers for building small tables, comparing results regardless of row order, and collecting Spark metrics."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.schemas import TABLE_SCHEMAS
from lotline.session import session_setting

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
SITE_URL = "https://listings.example.com"


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the sample crawl tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def ad_link(listing_id: int) -> str:
    return f"{SITE_URL}/Detail.asp?ID={listing_id}"


def card(card_id: int, listing_id: int = 1, **changes) -> dict:
    """Build a complete card row, captured ``card_id`` seconds after ``START_TIME`` and received with no delay."""
    row = {
        "card_id": card_id,
        "crawl_id": 1,
        "page_no": 1,
        "slot": 1,
        "table_no": 1,
        "title": "Casa con patio",
        "rooms": "3 Cuartos | 2 Baños",
        "price": "$100,000",
        "type_1": ", Casa",
        "type_2": "",
        "location": "Barrio-Alto , Peñón",
        "link": ad_link(listing_id),
        "broker_alt": "ExampleSite Alto de Sol Realty",
        "published_at": None,
        "captured_at": at(seconds=card_id),
    } | changes
    return {"received_at": row["captured_at"]} | row


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    )


def frame(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a DDL string or the name of a crawl table."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_name), path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every crawl table to ``data_dir`` and return its path. Tables not passed in are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def _sort_key(row: dict) -> list:
    values = [row[name] for name in sorted(row)]
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in values
    ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_key(row: dict) -> tuple:
        return _sort_key(
            {name: row[name] for name in row if name not in float_columns}
        ), _sort_key(row)

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        approx_values = {
            name: pytest.approx(expected_row[name], rel=1e-9)
            for name in float_columns
            if expected_row[name] is not None
        }
        assert actual_row == expected_row | approx_values


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the columns and rows match the result of a DuckDB query, and return the row count."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected.to_pylist())
    return expected.num_rows


@dataclass
class StageMetrics:
    """Input, shuffle and task metrics aggregated over the stages of a group of Spark jobs."""

    jobs: int = 0
    rows_read: int = 0
    bytes_read: int = 0
    bytes_shuffled: int = 0
    rows_shuffled: int = 0
    most_shuffle_readers: int = 0
    first_stage_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect metrics for the Spark jobs this thread starts inside the block. They are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = StageMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        # Disable vectored reads because Spark's input metrics do not count them.
        with session_setting(spark, "parquet.hadoop.vectored.io.enabled", "false"):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in sc.statusTracker().getJobIdsForGroup(job_group)
    ]
    metrics.jobs = len(jobs)
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        # In a long-running session, Spark quickly evicts skipped stages from the status store.
        if sc.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.bytes_read += stage.inputBytes()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        if stage.shuffleReadBytes():
            metrics.most_shuffle_readers = max(
                metrics.most_shuffle_readers, stage.numCompleteTasks()
            )
        metrics.first_stage_tasks = (
            metrics.first_stage_tasks or stage.numCompleteTasks()
        )
