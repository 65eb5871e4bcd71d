"""Test backfills that stream captured pages directly from the source files, without copying them."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lotline import cli
from lotline.sources.folders import InvalidInputError
from lotline.streaming.in_place import InPlaceSource
from lotline.streaming.listings import PagesToListings
from tests.site_pages import make_capture
from tests.support import card, write_table


def add(input_dir: Path, file_name: str, capture_ids) -> None:
    pages = [make_capture(n, n, 1, [card(n)]) for n in capture_ids]
    write_table(input_dir / "result_pages.parquet" / file_name, "result_pages", pages)


def collect_capture_ids(listings_df) -> list[int]:
    return sorted(row.capture_id for row in listings_df.collect())


@pytest.fixture
def job(spark, tmp_path):
    for n in range(7):
        add(tmp_path, f"day {n % 2}/{n}.parquet", [n])
    return PagesToListings(spark, f"{tmp_path}/out")


def test_backfill_reads_each_page_once_across_batches_without_copying(job, tmp_path):
    assert collect_capture_ids(job.backfill(str(tmp_path), batches=3)) == list(range(7))
    page_counts = [row.pages for row in job.card_counts.read().collect()]
    assert (
        len(page_counts) >= 3
        and sum(page_counts) == 7
        and not (tmp_path / "out" / "landing").exists()
    )


def test_rerun_after_lost_commit_adds_new_files_and_live_stream_resumes(job, tmp_path):
    job.backfill(str(tmp_path), batches=1)
    for commit_file in (
        tmp_path / "out" / "progress" / "listings" / "commits"
    ).iterdir():
        commit_file.unlink()
    add(tmp_path, "again.parquet", [3, 7])
    assert collect_capture_ids(job.backfill(str(tmp_path))) == [
        0,
        1,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
    ]
    assert job.backfill(str(tmp_path)).count() == 9
    add(tmp_path, "live.parquet", [8])
    job.catch_up(str(tmp_path))
    assert collect_capture_ids(job.result()) == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]


def test_interruption_after_manifest_write_loses_no_data(job, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "run", Mock(side_effect=InterruptedError))
        job.backfill(str(tmp_path))
    assert collect_capture_ids(job.backfill(str(tmp_path))) == list(range(7))


def test_rejects_rewritten_file_by_name_even_if_added_mid_run(
    job, tmp_path, monkeypatch
):
    def add_file_then_run(*args, **kwargs):
        add(tmp_path, "late.parquet", [7])
        monkeypatch.undo()
        job.run(*args, **kwargs)

    monkeypatch.setattr(job, "run", add_file_then_run)
    job.backfill(str(tmp_path), batches=1)
    add(tmp_path, "late.parquet", [7, 8])
    with pytest.raises(InvalidInputError, match="late.parquet has changed"):
        job.backfill(str(tmp_path))
    assert collect_capture_ids(job.result()) == list(range(8))


def test_copy_mode_backfill_resumes_after_source_rewrite(job, tmp_path):
    cli.main(
        [
            "stream_pages_to_listings",
            f"--input={tmp_path}",
            f"--output={job.folder}",
            "--copy",
        ]
    )
    add(tmp_path, "day 0/0.parquet", [0, 7])
    assert collect_capture_ids(job.backfill(str(tmp_path), batches=1)) == list(range(8))


def test_rejects_unsupported_partition_column(job, tmp_path):
    add(tmp_path, "url=a/7.parquet", [7])
    with pytest.raises(InvalidInputError, match="url=a/7.parquet"):
        job.backfill(str(tmp_path))


def test_source_cannot_be_batched_when_files_are_too_few_or_too_large(job, tmp_path):
    source = InPlaceSource(job.spark, job.folder, str(tmp_path), "result_pages")
    assert [
        source.can_be_cut(*args) for args in [(3, 2**40), (8, 2**40), (3, 100)]
    ] == [True, False, False]
