"""Test streaming jobs with late and duplicate rows, restarts, and a crash between writing and committing a batch."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lotline.operators.summary import city_summary
from lotline.sql_twins import load_sql_equivalents
from lotline.streaming.base import StreamJob
from lotline.streaming.cities import CitySummary, DailyCityCounts
from lotline.streaming.jobs import STREAM_JOBS
from lotline.streaming.listings import (
    NewListings,
    PagesToListings,
    PriceDrops,
    stream_listings,
)
from lotline.streaming.monitoring import CrawlSessions, ProbeMatches
from tests.plain_rules import select_columns
from tests.site_pages import make_capture
from tests.support import (
    ad_link,
    assert_matches_sql,
    assert_same_rows,
    at,
    card,
    collect_rows,
    read_table_rows,
    write_data_folder,
    write_table,
)


class StreamHarness:
    """Writes input files to a landing directory and runs a new instance of the streaming job after each delivery."""

    def __init__(self, spark, base_dir: Path, stream: type[StreamJob], *columns: str):
        self.spark = spark
        self.folder = base_dir
        self.stream = stream
        self.columns = columns
        self.deliveries = 0

    def job(self) -> StreamJob:
        return self.stream(self.spark, str(self.folder / "out"))

    def deliver(self, *tables: list[dict]) -> list[tuple]:
        self.deliveries += 1
        for name, rows in zip(self.stream.inputs, tables):
            write_table(
                self.folder
                / "landing"
                / f"{name}.parquet"
                / f"{self.deliveries}.parquet",
                name,
                rows,
            )
        self.job().catch_up(str(self.folder / "landing"))
        return sorted(
            tuple(row.values())
            for row in collect_rows(self.job().result().select(*self.columns))
        )

    def lose_last_commit(self) -> None:
        """Delete the latest commit to simulate a crash after the last write, so Spark replays that batch."""
        for commits_dir in (self.folder / "out" / "progress").glob("*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return lambda stream, *columns: StreamHarness(spark, tmp_path, stream, *columns)


def test_pages_are_appended_exactly_once(feed):
    harness = feed(PagesToListings, "capture_id", "City")
    assert harness.deliver(
        [make_capture(1, 1, 1, [card(1)]), make_capture(2, 1, 2, [], html=None)]
    ) == [(1, "Peñón")]
    harness.lose_last_commit()
    assert harness.deliver([make_capture(3, 1, 1, [card(1)])]) == [
        (1, "Peñón"),
        (3, "Peñón"),
    ]


def test_city_summary_groups_streaming_listings_by_custom_column(spark, tmp_path):
    write_table(
        tmp_path / "pages" / "1.parquet",
        "result_pages",
        [make_capture(1, 1, 1, [card(1), card(2, slot=2)])],
    )
    report_df = city_summary(
        stream_listings(spark, str(tmp_path / "pages")), by="Neighborhood"
    )
    writer = (
        report_df.writeStream.format("memory")
        .queryName("neighborhoods")
        .outputMode("complete")
    )
    writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert spark.table("neighborhoods").collect() == [("Barrio-Alto", 2, 100_000)]


def test_complete_city_summary_is_published_after_each_batch(feed):
    harness = feed(CitySummary, "City", "properties_sold", "average_price")
    first_batch = [card(1, price="$10"), card(2, location="a, Loma", price="Llame")]
    assert harness.deliver(first_batch) == [("Loma", 1, None), ("Peñón", 1, 10)]
    harness.lose_last_commit()
    assert harness.deliver([first_batch[0], card(3, price="$40")]) == [
        ("Loma", 1, None),
        ("Peñón", 3, 20),
    ]


def test_new_listing_is_emitted_once_with_first_received_card(feed):
    harness = feed(NewListings, "listing_id", "card_id")
    assert harness.deliver(
        [card(1, received_at=at(hours=1)), card(2), card(2), card(0, title=None)]
    ) == [(1, 2)]
    harness.lose_last_commit()
    assert harness.deliver([card(3, listing_id=2)]) == [(1, 2), (2, 3)]
    assert harness.deliver(
        [card(-5), card(3, listing_id=2), card(9, received_at=at(days=900))]
    ) == [(1, 2), (2, 3)]


def test_price_drops_inserts_updates_and_deletes_rows(feed):
    harness = feed(PriceDrops, "listing_id", "peak_amount", "current_amount")
    assert harness.deliver(
        [card(2, price="$100"), card(3, price="$95"), card(4, 2, price="$50")]
    ) == [(1, 100, 95)]
    harness.lose_last_commit()
    assert harness.deliver([card(0, price="$120"), card(1, 2, price="$60")]) == [
        (1, 120, 95),
        (2, 60, 50),
    ]
    assert harness.deliver([card(5, price="$114.01")]) == [(2, 60, 50)]


def test_daily_counts_deduplicate_across_batches_and_quarantine_very_late_cards(feed):
    harness = feed(DailyCityCounts, "capture_date", "cards")
    assert harness.deliver([card(1)] * 25_000) == [(at().date(), 1)]
    harness.lose_last_commit()
    on_time_card = card(2, received_at=at(hours=48, seconds=2))
    late_card = card(3, received_at=at(hours=48, seconds=3.000001))
    assert harness.deliver([card(1), on_time_card, late_card]) == [(at().date(), 2)]
    assert [row.card_id for row in harness.job().late_cards().collect()] == [3]


def test_daily_counts_accept_file_weeks_out_of_order_and_ignore_its_duplicate(feed):
    harness = feed(DailyCityCounts, "capture_date", "cards", "average_price")
    harness.deliver([card(1, captured_at=at(days=30), price="$10")])
    harness.deliver(
        [
            card(2, captured_at=at(days=30), price="$20"),
            card(3, captured_at=at(days=30), price="Llame"),
        ]
    )
    for _ in range(2):
        assert harness.deliver([card(4, price="$7")]) == [
            (at().date(), 1, 7),
            (at(days=30).date(), 3, 15),
        ]


def test_late_card_merges_two_sessions(feed):
    harness = feed(CrawlSessions, "session_start", "session_end", "cards")
    assert harness.deliver([card(0), card(240)]) == [
        (at(), at(), 1),
        (at(seconds=240), at(seconds=240), 1),
    ]
    assert harness.deliver([card(120, received_at=at(days=400)), card(0)]) == [
        (at(), at(seconds=240), 3)
    ]
    harness.lose_last_commit()
    assert harness.deliver([card(-120), card(240)]) == [
        (at(seconds=-120), at(seconds=240), 4)
    ]


def test_probes_and_cards_match_regardless_of_arrival_order(feed):
    def make_probe(probe_id: int, seconds: float, status: int | None) -> dict:
        return {
            "probe_id": probe_id,
            "link": ad_link(1) + "#x",
            "requested_at": at(seconds=seconds),
            "status": status,
        }

    harness = feed(ProbeMatches, "card_id", "probe_id", "is_broken")
    assert harness.deliver(
        [card(10)],
        [make_probe(1, 9, 404), make_probe(2, 3610, None), make_probe(9, 9e6, 200)],
    ) == [(10, 2, False)]
    harness.lose_last_commit()
    result = harness.deliver(
        [card(9), card(10)],
        [
            make_probe(2, 3610, None),
            make_probe(3, 10, 410),
            make_probe(4, 3610.001, 200),
        ],
    )
    assert result == [(9, 1, True), (9, 3, True), (10, 2, False), (10, 3, True)]


def test_probe_matches_emit_each_pair_once_for_hot_key(strained_spark, tmp_path):
    probes = [
        {
            "probe_id": n,
            "link": ad_link(1),
            "requested_at": at(seconds=n),
            "status": 200,
        }
        for n in (9, 50)
    ]
    pairs = StreamHarness(
        strained_spark, tmp_path, ProbeMatches, "card_id", "probe_id"
    ).deliver([*map(card, range(20))], probes)
    assert pairs == [
        (card_id, probe_id)
        for card_id in range(20)
        for probe_id in (9, 50)
        if card_id <= probe_id
    ]


def add_files(data_dir: Path, *file_numbers: int) -> None:
    """Add one file per number to each table. Files from one call overlap in time, and each is unsorted."""
    for file_number in file_numbers:
        ids = [
            100 * file_numbers[0] + 10 * step + file_number
            for step in (4, 0, 7, 2, 2, 5)
        ]
        cards = [
            card(
                n,
                n // 30,
                price=f"${100 - n % 30}",
                captured_at=at(minutes=n),
                page_no=n,
            )
            for n in ids
        ]
        tables = {
            "listing_cards": cards,
            "detail_probes": [
                {"probe_id": n, "link": ad_link(n // 30), "requested_at": at(minutes=n)}
                for n in ids
            ],
            "result_pages": [
                make_capture(row["card_id"], 1, 1, [row]) for row in cards
            ],
        }
        for name, rows in tables.items():
            write_table(
                data_dir / f"{name}.parquet" / f"{file_number}.parquet", name, rows
            )


def assert_stream_complete(name: str, result_df, data_dir: Path) -> None:
    tables = {
        table: read_table_rows(str(data_dir), table)
        for table in STREAM_JOBS[name].inputs
    }
    if name == "pages_to_listings":
        assert_same_rows(
            result_df.select("capture_id"),
            select_columns(tables["result_pages"], "capture_id"),
        )
    else:
        assert assert_matches_sql(
            result_df,
            load_sql_equivalents()[f"stream_{name}"],
            write_data_folder(data_dir / "all", **tables),
        )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_backfill_picks_up_new_files_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch, name
):
    def make_job() -> StreamJob:
        return STREAM_JOBS[name](spark, str(tmp_path / "out"))

    add_files(tmp_path, 0)
    assert_stream_complete(
        name, make_job().backfill(str(tmp_path), batches=1), tmp_path
    )

    add_files(tmp_path, 1)
    interrupted_job = make_job()
    monkeypatch.setattr(interrupted_job, "catch_up", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        interrupted_job.backfill(str(tmp_path), batches=2)

    add_files(tmp_path, 2, 3, 4)
    assert_stream_complete(
        name, make_job().backfill(str(tmp_path), batches=1), tmp_path
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_backfill_splits_table_exceeding_batch_limit_into_more_time_ranges(
    spark, tmp_path, name
):
    add_files(tmp_path, 0, 1, 2)
    job = STREAM_JOBS[name](spark, str(tmp_path / "out"))
    table_bytes = sum(
        path.stat().st_size
        for path in (tmp_path / f"{job.inputs[0]}.parquet").iterdir()
    )
    assert_stream_complete(
        name,
        job.backfill(str(tmp_path), batches=1, batch_bytes=table_bytes - 1),
        tmp_path,
    )
    assert {path.name for path in tmp_path.glob("out/progress/*/commits/[0-9]")} == {
        "0",
        "1",
    }


def test_backfill_rerun_adds_only_new_rows_from_rewritten_file(spark, tmp_path):
    for count in (6, 6, 10):
        data_dir = write_data_folder(
            tmp_path / "data", listing_cards=[card(n % 8) for n in range(count)]
        )
        assert (
            CitySummary(spark, str(tmp_path / "out"))
            .backfill(data_dir, batches=1)
            .first()
            .properties_sold
            == count
        )
    assert (
        CitySummary(spark, str(tmp_path / "out"))
        .backfill(data_dir)
        .first()
        .properties_sold
        == 10
    )


def test_backfill_and_live_stream_cannot_share_output_dir(spark, tmp_path):
    add_files(tmp_path, 0)
    backfill_job, live_job = (
        CitySummary(spark, str(tmp_path / name)) for name in ("backfilled", "live")
    )
    backfill_job.backfill(str(tmp_path), batches=1)
    live_job.catch_up(str(tmp_path))
    for run in (backfill_job.catch_up, live_job.backfill):
        with pytest.raises(FileExistsError):
            run(str(tmp_path))
