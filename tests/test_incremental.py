"""Test incremental tables under interruptions, replays, late data and out-of-order batches."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotline.incremental import page_load, version_history
from lotline.incremental.current_listings import CurrentListingsTable
from lotline.incremental.version_history import VersionHistory
from lotline.sources.batch_tables import BatchLog, KeyedTable, split_by_time
from tests.site_pages import make_capture
from tests.support import at, card, frame, measured, collect_rows


def cards(spark, *rows):
    return frame(spark, "listing_cards", list(rows))


def test_failed_write_leaves_batch_log_unchanged(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(3), 0)
    with pytest.raises(PySparkException, match="disk on fire"):
        log.append(
            spark.range(8).where(
                F.assert_true(F.col("id") < 7, "disk on fire").isNull()
            ),
            1,
        )
    assert (log.next_batch(), log.read().count()) == (1, 3)

    log.append(spark.range(2), 1)
    log.append(spark.range(99), 1)
    assert log.read().count() == 5


def test_batch_without_success_marker_is_ignored(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(3), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert log.read().count() == 0
    log.append(spark.range(2), 0)
    assert log.read().count() == 2


def test_keyed_table_upserts_and_deletes_across_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    table, expected = (
        KeyedTable(spark, str(tmp_path), "key int, value string", ["key"]),
        {},
    )
    batches = [{1: "a", 2: "b", 3: "c"}, {1: "d", 2: None}, {3: None, 4: "e"}, {2: "f"}]
    for batch_id, changes in enumerate(batches):
        rows = [
            {"key": key, "value": value, "is_deleted": value is None}
            for key, value in changes.items()
        ]
        table.merge(
            frame(spark, "key int, value string, is_deleted boolean", rows), batch_id
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(table.read().collect()) == expected
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch-00000002",
        "batch-00000003",
    }


@pytest.mark.parametrize("table", [CurrentListingsTable, VersionHistory])
def test_merging_small_batch_skips_most_stored_rows(strained_spark, tmp_path, table):
    target_table = table(strained_spark, str(tmp_path))
    batches = {
        "large": [card(n, n) for n in range(4000)],
        "small": [card(5000, 7), card(5001, 9)],
    }
    for label, rows in batches.items():
        with measured(strained_spark) as metrics:
            target_table.merge(
                cards(strained_spark, *rows), *[label] * (table is CurrentListingsTable)
            )
    assert (
        metrics.rows_read < 1000
        and target_table.read().agg(F.sum("sightings")).first()[0] == 4002
    )


@pytest.mark.parametrize("seconds", [[0], [5, 5], [0, 1, 2, 3, 1000]])
def test_split_by_time_returns_each_row_once_in_order(spark, seconds):
    slices = split_by_time(cards(spark, *map(card, seconds)), "captured_at", 3)
    assert [row.card_id for slice_df in slices for row in slice_df.collect()] == seconds


def test_current_listings_merge_is_idempotent_and_order_independent(spark, tmp_path):
    batches = {
        "old": [card(1, price="$1"), card(1, price="$1"), card(2, 2)],
        "new": [card(3, price="Llame"), card(0)],
    }
    table = CurrentListingsTable(spark, str(tmp_path))
    for label in ("new", "old", "new", "old"):
        table.merge(cards(spark, *batches[label]), label)
    first, second = collect_rows(table.read().orderBy("listing_id"))
    assert (
        first["card_id"],
        first["amount"],
        first["sightings"],
        second["sightings"],
    ) == (3, None, 3, 1)
    assert (first["first_seen"], first["last_seen"]) == (at(), at(seconds=3))


def test_restart_merges_only_months_with_new_rows(spark, tmp_path):
    rows = [
        card(n, received_at=at(days=days)) for n, days in enumerate([30, 31, 32, 60])
    ]
    CurrentListingsTable(spark, str(tmp_path)).merge_months(cards(spark, *rows[:2]))
    restarted = CurrentListingsTable(spark, str(tmp_path))
    restarted.merge_months(cards(spark, *rows))
    months = [label[:7] for _, label in sorted(restarted.table.log.batches().items())]
    assert months == ["2024-01", "2024-02", "2024-02", "2024-03"]
    assert restarted.read().first().sightings == 4


def test_late_card_splits_version_after_interrupted_merge(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    def read_versions():
        versions_df = (
            VersionHistory(spark, str(tmp_path))
            .read()
            .where("listing_id = 1")
            .orderBy("version")
        )
        return [
            (row["price"], row["sightings"], row["valid_to"])
            for row in collect_rows(versions_df)
        ]

    history = VersionHistory(spark, str(tmp_path))
    history.merge(
        cards(spark, card(1, price="$1"), card(3, price="$1"), card(4, price="$1"))
    )
    monkeypatch.setattr(history.versions, "merge", raise_interrupted)
    with pytest.raises(InterruptedError):
        history.merge(
            cards(
                spark, card(2, price="$2", received_at=at(days=9)), card(3, price="$1")
            )
        )
    assert read_versions() == [("$1", 3, None)]

    VersionHistory(spark, str(tmp_path)).merge(cards(spark, card(5, listing_id=2)))
    assert read_versions() == [
        ("$1", 1, at(seconds=2)),
        ("$2", 1, at(seconds=3)),
        ("$1", 2, None),
    ]


def test_merge_rereads_only_sightings_since_earliest_card_in_batch(
    spark, tmp_path, monkeypatch
):
    reread_ids = []
    build_versions = version_history.versions_of

    def build_versions_spy(sightings_df, among):
        reread_ids.append(
            sorted(row.card_id for row in sightings_df.where("is_merged").collect())
        )
        return build_versions(sightings_df, among)

    monkeypatch.setattr(version_history, "versions_of", build_versions_spy)
    history = VersionHistory(spark, str(tmp_path))
    prices = {10: "$1", 20: "$2", 30: "$2", 40: "$2", 50: "$2", 60: "$3", 45: "$9"}
    for batch in ([10, 20, 30], [40, 50, 60], [], [40], [45]):
        history.merge(
            cards(spark, *(card(card_id, price=prices[card_id]) for card_id in batch))
        )
    assert (
        reread_ids == [[], [], [50, 60]]
        and history.sightings.next_batch() == history.versions.log.next_batch() == 3
    )
    versions = (
        history.read()
        .select("version", "price", "sightings")
        .orderBy("version")
        .collect()
    )
    assert versions == [
        (1, "$1", 1),
        (2, "$2", 3),
        (3, "$9", 1),
        (4, "$2", 1),
        (5, "$3", 1),
    ]


def test_page_loads_replace_recaptured_pages_and_extract_each_capture_once(
    spark, tmp_path, monkeypatch
):
    extracted_ids = []
    extract = page_load.pages_to_listings

    def extract_spy(pages_df, **options):
        extracted_ids.extend(row.capture_id for row in pages_df.collect())
        return extract(pages_df, **options)

    def load_captures(*captures):
        table = page_load.PageListingsTable(spark, str(tmp_path))
        table.load(frame(spark, "result_pages", list(captures)))
        return sorted((row.capture_id, row.slot) for row in table.read().collect())

    monkeypatch.setattr(page_load, "pages_to_listings", extract_spy)
    older, first, newer, empty = (
        make_capture(capture_id, 1, 1, [card(slot, slot=slot) for slot in slots])
        for capture_id, slots in enumerate([[4], [1, 2], [2], []])
    )
    assert load_captures(first) == [(1, 1), (1, 2)]
    assert load_captures(first, newer) == [(2, 2)]
    assert load_captures(older, newer) == [(2, 2)]
    assert load_captures(empty) == []
    assert extracted_ids == [1, 2, 0, 3]
