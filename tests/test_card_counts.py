"""Tests that scrape jobs report skipped-card counts without rescanning the input pages."""

import time
from threading import Thread

import pytest
from pyspark.sql import Observation

from lotline.operators.listings import CARD_METRICS, pages_to_listings
from lotline.plans import scrape
from lotline.sources.tables import read_table
from lotline.streaming import base
from lotline.streaming.listings import PagesToListings
from tests.site_pages import make_capture
from tests.support import card, measured, collect_rows, write_data_folder, write_table

PAGES = [
    make_capture(
        1,
        1,
        1,
        [card(1), card(2, slot=2, price=None), card(3, slot=3, price=None, title=None)],
    ),
    make_capture(2, 1, 2, [card(4, broker_alt=None)]),
    make_capture(3, 1, 3, []),
]
EXPECTED_COUNTS = dict.fromkeys(CARD_METRICS, 0) | {
    "pages": 3,
    "pages_without_cards": 1,
    "cards": 4,
    "skipped_cards": 2,
}
EXPECTED_COUNTS |= {"no_price": 2, "no_title": 1}


def test_counts_are_collected_in_single_pass(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, result_pages=[*PAGES, make_capture(4, 1, 4, [], html=None)]
    )
    with measured(spark) as metrics:
        listings_df = pages_to_listings(
            read_table(spark, data_dir, "result_pages"),
            observation=(counts := Observation()),
        )
        assert len(listings_df.collect()) == 2 and counts.get == EXPECTED_COUNTS | {
            "pages": 4,
            "pages_without_cards": 2,
        }
    assert (metrics.jobs, metrics.rows_read) == (1, 4)


@pytest.mark.parametrize("job", [scrape.scrape_to_clean_csv, scrape.scrape_to_raw_csv])
def test_scrape_counts_only_processed_pages(spark, tmp_path, job):
    pages = [*PAGES, PAGES[0], make_capture(4, 1, 4, [card(5, price=None)])]
    job(spark, write_data_folder(tmp_path, result_pages=pages), f"{tmp_path}/out")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/card_counts")) == [
        EXPECTED_COUNTS
    ]


def test_stream_records_counts_once_per_batch_including_while_running(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(base, "_NOTE_EVERY_SECONDS", 1)
    job = PagesToListings(spark, f"{tmp_path}/out")
    write_table(tmp_path / "result_pages.parquet" / "a.parquet", "result_pages", PAGES)
    job.catch_up(str(tmp_path))
    job.catch_up(str(tmp_path))

    write_table(tmp_path / "result_pages.parquet" / "b.parquet", "result_pages", PAGES)
    stream_thread = Thread(
        target=job.run, args=[str(tmp_path)], kwargs={"processingTime": "1 second"}
    )
    stream_thread.start()
    deadline = time.monotonic() + 120
    while job.card_counts.next_batch() < 2 and time.monotonic() < deadline:
        time.sleep(0.2)
    batch_counts = collect_rows(job.card_counts.read().orderBy("batch_no"))
    for query in spark.streams.active:
        query.stop()
    stream_thread.join()
    assert batch_counts == [
        EXPECTED_COUNTS | {"batch_no": 0},
        EXPECTED_COUNTS | {"batch_no": 1},
    ]
