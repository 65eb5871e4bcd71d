"""Test staging stored tables as stream input: file discovery, scan counts and recovery from interruptions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lotline.operators import skew
from lotline.sources.folders import InvalidInputError
from lotline.streaming import landing
from lotline.streaming.cities import CitySummary
from lotline.streaming.landing import LandingTable
from lotline.streaming.monitoring import CrawlSessions
from tests.support import card, frame, measured, write_table


def add(input_dir: Path, file_name: str, card_ids) -> None:
    write_table(
        input_dir / "listing_cards.parquet" / file_name,
        "listing_cards",
        [card(n) for n in card_ids],
    )


def make_landing_table(spark, base_dir: Path) -> LandingTable:
    return LandingTable(
        spark,
        f"{base_dir}/landing",
        "listing_cards",
        lambda df: df.select("card_id", "received_at"),
    )


def land_card_batches(spark, base_dir: Path, num_slices: int = 1) -> list[list[int]]:
    slice_dirs = make_landing_table(spark, base_dir).slices(
        str(base_dir), num_slices, 2**40
    )
    return [
        sorted(row.card_id for row in spark.read.parquet(path).collect())
        for path in slice_dirs
    ]


def test_rows_read_is_independent_of_slice_count(spark, tmp_path):
    add(tmp_path, "a.parquet", range(0, 1200, 2))
    add(tmp_path, "b.parquet", range(1199, 0, -2))
    rows_read = []
    for num_slices in (2, 60):
        with measured(spark) as metrics:
            slice_dirs = list(
                make_landing_table(spark, tmp_path / str(num_slices)).slices(
                    str(tmp_path), num_slices, 2**40
                )
            )
        assert len(slice_dirs) == num_slices
        rows_read.append(metrics.rows_read)
    assert 2 * 1200 <= rows_read[0] == rows_read[1] < 2.1 * 1200
    landed_rows = (
        spark.read.parquet(*slice_dirs)
        .select("card_id", "_metadata.file_path")
        .orderBy("card_id")
        .collect()
    )
    slice_names = [path.split("/")[-2] for _, path in landed_rows]
    assert [card_id for card_id, _ in landed_rows] == list(
        range(1200)
    ) and slice_names == sorted(slice_names)


@pytest.mark.parametrize("broadcast_limit", [skew.MAX_NARROW_ROWS, 0])
def test_incremental_run_reads_only_new_files(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_NARROW_ROWS", broadcast_limit)
    add(tmp_path, "old.parquet", range(2000))
    land_card_batches(spark, tmp_path)
    add(tmp_path, "day 2/[new] 100%.parquet", [7, 2001])
    with measured(spark) as metrics:
        assert land_card_batches(spark, tmp_path) == [[7, 2001]]
    assert metrics.rows_read < 100 and land_card_batches(spark, tmp_path) == []
    assert make_landing_table(spark, tmp_path).manifest().count() == 2


def test_reads_files_in_nested_directories(spark, tmp_path):
    add(tmp_path, "day1/a.parquet", range(6))
    assert (
        CitySummary(spark, f"{tmp_path}/out")
        .backfill(str(tmp_path), batches=1)
        .first()
        .properties_sold
        == 6
    )


@pytest.mark.parametrize("run", [CrawlSessions.backfill, CrawlSessions.catch_up])
def test_reads_input_partitioned_by_crawl_and_page(spark, tmp_path, run):
    cards_df = frame(spark, "listing_cards", [card(1, crawl_id=7, page_no=2)])
    cards_df.write.partitionBy("crawl_id", "page_no").parquet(
        f"{tmp_path}/listing_cards.parquet"
    )
    run(job := CrawlSessions(spark, f"{tmp_path}/out"), str(tmp_path))
    assert job.result().select("crawl_id", "first_page").collect() == [(7, 2)]


def test_rejects_unsupported_partition_column(spark, tmp_path):
    add(tmp_path, "price=5/a.parquet", [1])
    with pytest.raises(InvalidInputError, match="price=5/a.parquet"):
        land_card_batches(spark, tmp_path)


def test_run_interrupted_before_metadata_write_commits_nothing(
    spark, tmp_path, monkeypatch
):
    add(tmp_path, "a.parquet", range(4))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "write_note", Mock(side_effect=InterruptedError))
        land_card_batches(spark, tmp_path)
    assert land_card_batches(spark, tmp_path) == [[0, 1, 2, 3]]


def test_interrupted_run_resumes_after_source_rewrite(spark, tmp_path):
    add(tmp_path, "a.parquet", range(9))
    next(make_landing_table(spark, tmp_path).slices(str(tmp_path), 3, 2**40))
    add(tmp_path, "a.parquet", [*range(10), 4])
    assert land_card_batches(spark, tmp_path) == [[2, 3, 4], [5, 6, 7, 8], [4, 9]]


def test_file_added_mid_run_is_deferred_to_next_run(spark, tmp_path, monkeypatch):
    def add_file_then_save(files_df, path):
        add(tmp_path, "b.parquet", [2])
        monkeypatch.undo()
        return landing.save_table(files_df, path)

    add(tmp_path, "a.parquet", [1])
    monkeypatch.setattr(landing, "save_table", add_file_then_save)
    assert [land_card_batches(spark, tmp_path), land_card_batches(spark, tmp_path)] == [
        [[1]],
        [[2]],
    ]


def test_equal_timestamps_share_a_slice_and_null_timestamps_land_last(spark, tmp_path):
    rows = [card(1), *[card(2)] * 5, card(0, received_at=None)]
    write_table(tmp_path / "listing_cards.parquet", "listing_cards", rows)
    assert land_card_batches(spark, tmp_path, 4) == [[1], [0, 2, 2, 2, 2, 2]]
