"""Check that time-range reads of a batch log scan only the overlapping batches, regardless of log length."""

from unittest.mock import Mock

import pytest

from lotline.incremental.page_load import PageListingsTable
from lotline.incremental.version_history import VersionHistory
from lotline.sources import batch_tables
from lotline.sources.batch_tables import BatchLog, KeyedTable
from tests.site_pages import make_capture
from tests.support import at, card, frame

SCHEMA = "id bigint, time timestamp"


@pytest.fixture
def log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchLog, "RECENT", 2)
    return BatchLog(spark, str(tmp_path), SCHEMA)


def make_events(log: BatchLog, *hours: int):
    return frame(
        log.spark, SCHEMA, [{"id": hour, "time": at(hours=hour)} for hour in hours]
    )


def deliver(log: BatchLog, *hours: int) -> list[int]:
    return sorted(
        row.id
        for row in log.append_unseen(
            make_events(log, *hours), log.next_batch(), ["id"], "time"
        ).collect()
    )


def get_scanned_batches(df) -> set[int]:
    return {int(file.partition("/batch-")[2][:8]) for file in df.inputFiles()}


def test_on_time_rows_skip_directory_listing_and_late_rows_scan_only_overlapping_batches(
    log, monkeypatch
):
    for hours in ([-600_000, 0], [10, 12], [], [20], [30], [40]):
        assert deliver(log, *hours) == hours
    monkeypatch.setattr(
        batch_tables,
        "matching_paths",
        list_paths_spy := Mock(wraps=batch_tables.matching_paths),
    )
    assert deliver(log, 40, 41, 41) == [41] and not list_paths_spy.called

    assert get_scanned_batches(log.read_around(make_events(log, 11), "time")) == {1}
    in_range_df = log.read_around(make_events(log, 16), "time", margin_seconds=4 * 3600)
    assert get_scanned_batches(in_range_df) == {1, 3} and sorted(
        row.id for row in in_range_df.collect()
    ) == [12, 20]
    assert (
        deliver(log, -600_000, 11, 12) == [11]
        and log.read_around(make_events(log), "time").isEmpty()
    )


def test_old_batch_with_later_timestamp_is_still_scanned(log):
    for hour in (500, 1, 2, 3, 4):
        deliver(log, hour)
    assert deliver(log, 500, 501) == [501]


def test_batch_without_time_range_metadata_is_always_scanned(log):
    log.append(make_events(log, 500), 0)
    for hour in (1, 2, 3, 4):
        deliver(log, hour)
    assert deliver(log, 500, 501) == [501]


def spy_on(monkeypatch, name: str) -> Mock:
    monkeypatch.setattr(
        batch_tables, name, spy := Mock(wraps=getattr(batch_tables, name))
    )
    return spy


def test_late_row_lookup_cost_depends_on_lateness_not_log_length(log, monkeypatch):
    metadata_read_counts = []
    for last_hour in (6, 12):
        for hour in range(log.next_batch(), last_hour + 1):
            log.append(
                events_df := make_events(log, hour),
                hour,
                log.time_label(events_df, "time"),
            )
        with monkeypatch.context() as patch:
            list_paths_spy, read_metadata_spy = spy_on(patch, "matching_paths"), spy_on(
                patch, "read_note"
            )
            assert (
                get_scanned_batches(
                    log.read_around(make_events(log, last_hour - 5), "time")
                )
                == {last_hour - 5}
                and not list_paths_spy.called
            )
        metadata_read_counts.append(read_metadata_spy.call_count)
    assert metadata_read_counts[0] == metadata_read_counts[1]
    assert get_scanned_batches(log.read_from("time", 0)) == set(range(13))


@pytest.mark.parametrize(
    "damage", [lambda path: path.unlink(), lambda path: path.write_text("[[0, ")]
)
def test_earlier_batches_are_found_when_pointer_copy_is_missing_or_corrupt(
    log, tmp_path, damage
):
    for hour in range(5):
        deliver(log, hour)
    damage(next(tmp_path.glob("batch-00000002*/_earlier.json")))
    assert deliver(log, 0, 9) == [9]


def test_version_history_merges_late_and_duplicate_cards_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "RECENT", 2)
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    # Simulate crawler clock skew: card 90's capture time is well after its arrival time.
    first_batch = [card(10), card(90, price="$3", received_at=at(seconds=10))]
    history = VersionHistory(spark, str(tmp_path))
    history.merge(frame(spark, "listing_cards", first_batch))
    list_paths_spy = spy_on(monkeypatch, "matching_paths")
    for rows in (
        [card(20)],
        [card(30)],
        [card(40)],
        [card(10), card(15, price="$2", received_at=at(days=6))],
    ):
        history.merge(frame(spark, "listing_cards", rows))
    versions = history.read().orderBy("version").select("price", "sightings").collect()
    assert (
        versions == [("$100,000", 1), ("$2", 1), ("$100,000", 3), ("$3", 1)]
        and not list_paths_spy.called
    )


def test_page_load_deduplicates_old_capture_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "RECENT", 2)
    table = PageListingsTable(spark, str(tmp_path))
    pages = [
        make_capture(n, n, 1, [card(n)]) | {"captured_at": at(days=n)} for n in range(5)
    ]
    table.load(frame(spark, "result_pages", pages[:1]))
    list_paths_spy = spy_on(monkeypatch, "matching_paths")
    for page in [*pages[1:], pages[0]]:
        table.load(frame(spark, "result_pages", [page]))
    assert not list_paths_spy.called
    assert sorted(table.page_report().collect()) == [(n, 1, n, 1, 1) for n in range(5)]
