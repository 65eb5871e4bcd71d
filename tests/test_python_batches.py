"""Tests that Arrow batches sent to Python workers are capped at a few megabytes regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotline.incremental.jobs import resumable_page_load
from lotline.operators.extract import map_pages
from lotline.plans.scrape import (
    scrape_to_clean_csv,
    scrape_to_raw_csv,
    scrape_with_layouts,
)
from lotline.sources.csv_records import read_csv_files
from lotline.sources.page_files import read_html_files
from lotline.streaming.jobs import stream_pages_to_listings
from tests.site_pages import make_capture
from tests.support import card, write_data_folder

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    """Return a new session so that batch size settings from earlier jobs do not leak into the test."""
    return spark.newSession()


@pytest.fixture
def one_page(tmp_path):
    return write_data_folder(
        tmp_path / "data", result_pages=[make_capture(1, 1, 1, [card(1, 1)])]
    )


def make_large_pages(session):
    """Build a DataFrame with 40 MB of pages in a single partition."""
    html = F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 100_000))
    return session.range(0, 400, 1, 1).select(
        F.lit("https://example.org/").alias("url"), html.alias("html")
    )


def measure_max_batch_size(session) -> int:
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return (
        make_large_pages(session)
        .mapInArrow(get_batch_sizes, "size bigint")
        .agg(F.max("size"))
        .first()[0]
    )


def test_map_pages_limits_batch_size(session):
    parsed_df = map_pages(
        make_large_pages(session),
        {"elements int": lambda page, url: len(list(page.document.iter()))},
    )
    assert parsed_df.where("elements = 4").count() == 400
    assert measure_max_batch_size(session) < 5 << 20


def test_user_configured_batch_size_is_preserved(session):
    session.conf.set(MAX_BATCH_BYTES_SETTING, "1048576")
    map_pages(make_large_pages(session), {"nothing int": lambda page, url: None})
    assert measure_max_batch_size(session) < 2 << 20


def test_read_csv_files_limits_batch_size(session, tmp_path):
    (tmp_path / "listings.csv").write_text("Price,City\n$1,Ponce\n")
    assert read_csv_files(session, f"{tmp_path}/listings.csv").records.count() == 1
    assert measure_max_batch_size(session) < 5 << 20


def test_resumable_page_load_limits_batch_size(session, one_page):
    assert resumable_page_load(session, one_page).count() == 1
    assert measure_max_batch_size(session) < 5 << 20


def test_scrape_to_clean_csv_limits_batch_size(session, one_page):
    assert scrape_to_clean_csv(session, one_page).count() == 1
    assert measure_max_batch_size(session) < 5 << 20


def test_scrape_with_layouts_limits_batch_size(session, one_page):
    assert scrape_with_layouts(session, one_page).count() == 1
    assert measure_max_batch_size(session) < 5 << 20


def test_stream_pages_to_listings_limits_batch_size(session, one_page):
    assert stream_pages_to_listings(session, one_page).count() == 1
    assert measure_max_batch_size(session) < 5 << 20


def test_scrape_to_raw_csv_limits_batch_size(session, one_page):
    assert scrape_to_raw_csv(session, one_page).count() == 1
    assert measure_max_batch_size(session) < 5 << 20


def test_read_html_files_limits_batch_size(session, tmp_path):
    (tmp_path / "1.html").write_text("<p>Casa")
    assert read_html_files(session, str(tmp_path)).first().html == "<p>Casa"
    assert measure_max_batch_size(session) < 5 << 20
