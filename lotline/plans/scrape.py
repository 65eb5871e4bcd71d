"""Jobs that extract listings from captured pages and save them.

A ``layout_file`` describes markup that differs from the site's original; see ``lotline.sources.layout_files``.
The ``card_counts`` table records how many pages and cards a scrape read, and how many cards it skipped and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotline.functions.brokers import NO_BROKER
from lotline.functions.text import extract_first_match
from lotline.operators.crawls import (
    DEFAULT_PAGE_LIMIT,
    PAGE_KEYS,
    explode_page_cards,
    crawled_pages,
)
from lotline.operators.extract import read_with_layouts
from lotline.operators.layout import KNOWN_LAYOUTS, SITE_LAYOUT, SITE_NAME, PageLayout
from lotline.operators.listings import (
    as_listing_columns,
    card_counts,
    cards_to_listings,
    count_complete,
    observe_cards,
    pages_to_listings,
    to_raw_listings,
)
from lotline.operators.ranges import in_ranges, parse_ranges
from lotline.schemas import CAPTURED_PAGE_COLUMNS, LISTING_COLUMNS
from lotline.session import materialize, materialize_as_table, resolve_output_dir
from lotline.sources.csv_folders import write_listings_csv
from lotline.sources.layout_files import read_layout, read_layouts
from lotline.sources.page_files import read_html_files
from lotline.sources.small_files import lower_file_open_cost
from lotline.sources.tables import read_captures, save_table

SNAPSHOT_COLUMNS = ("Type", "Broker", "Title", "Rooms", "Price", "Location", "Link")


def scrape_listings(
    captures: DataFrame,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    site_name: str = SITE_NAME,
    layout: PageLayout = SITE_LAYOUT,
    observation: Observation | None = None,
) -> DataFrame:
    """Return cleaned listings and their positions from each crawl's first pages that are sorted newest first."""
    pages = crawled_pages(captures, max_pages, newest_first_only=True, layout=layout)
    return cards_to_listings(
        explode_page_cards(observe_cards(pages, observation)), site_name
    )


def scrape_to_clean_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    site_name: str = SITE_NAME,
    layout_file: str | None = None,
    crawls: str | None = None,
) -> DataFrame:
    """Extract cleaned listings from each crawl's first pages that are sorted newest first, and save them as CSV.

    The files in ``listings_csv`` have the eleven listing columns; the result also includes the position columns.
    ``crawls`` filters by crawl ID, e.g. ``7,20-29``.
    """
    layout = read_layout(spark, layout_file)
    captures = read_captures(spark, data_dir)
    observation = Observation()
    if crawls is not None:
        captures = captures.where(in_ranges("crawl_id", parse_ranges(crawls)))
    listings = materialize(
        scrape_listings(captures, max_pages, site_name, layout, observation)
    )
    folder = resolve_output_dir(spark, output_dir, "scrape")
    write_listings_csv(listings, f"{folder}/listings_csv")
    save_table(card_counts(spark, observation.get), f"{folder}/card_counts")
    return listings


def scrape_to_raw_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    layout_file: str | None = None,
) -> DataFrame:
    """Save the six basic card fields from each crawl's first pages as CSV, without cleaning.

    Pages are included regardless of sort order. Writes ``raw_listings_csv``.
    """
    layout = read_layout(spark, layout_file)
    captures = read_captures(spark, data_dir)
    observation = Observation()
    cards = explode_page_cards(
        observe_cards(crawled_pages(captures, max_pages, layout=layout), observation)
    )
    listings = materialize(to_raw_listings(cards, basic=True))
    folder = resolve_output_dir(spark, output_dir, "scrape")
    write_listings_csv(listings, f"{folder}/raw_listings_csv")
    save_table(card_counts(spark, observation.get), f"{folder}/card_counts")
    return listings


def scrape_with_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout_file: str | None = None,
    site_name: str = SITE_NAME,
) -> DataFrame:
    """Scrape an archive that spans markup changes, parsing each card with the first layout that yields a complete one.

    Defaults to the site's known layouts if no ``layout_file`` is given. Writes ``listings``,
    ``listings_per_layout`` and ``unread_captures`` (captures for which no layout yields a complete card).
    """
    layouts = read_layouts(spark, layout_file) if layout_file else KNOWN_LAYOUTS
    folder = resolve_output_dir(spark, output_dir, "scrape")
    pages = read_with_layouts(
        read_captures(spark, data_dir).select(*CAPTURED_PAGE_COLUMNS), layouts
    )
    pages = materialize_as_table(pages.drop("url").distinct())
    save_table(
        pages.where(count_complete(F.col("cards")) == 0).drop("cards"),
        f"{folder}/unread_captures",
    )

    cards = pages.select("capture_id", *PAGE_KEYS, F.inline("cards"))
    listings = save_table(cards_to_listings(cards, site_name), f"{folder}/listings")
    counts = [
        F.struct(F.lit(name), F.count_if(F.col("layout") == name)) for name in layouts
    ]
    report = listings.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts").alias("layout", "listings")
    )
    save_table(report, f"{folder}/listings_per_layout")
    return listings


def mixed_encoding_scrape(
    spark: SparkSession,
    data_dir: str,
    base_url: str,
    output_dir: str | None = None,
    site_name: str = SITE_NAME,
    layout_file: str | None = None,
) -> DataFrame:
    """Extract cleaned listings from a folder of result pages in mixed encodings, decoding each as a browser would.

    Writes ``listings``, including the ``encoding`` of each row's source file. ``capture_id`` is the file name up to
    the first dot if that is numeric, and otherwise a hash of the path. Links are resolved against ``base_url``.
    """
    file_number = extract_first_match(
        F.col("file"), r"/(-?[0-9]+)(\.[^/]*)?$"
    ).try_cast("bigint")
    capture_id = F.coalesce(file_number, F.xxhash64("file")).alias("capture_id")
    pages = read_html_files(spark, data_dir).select(
        capture_id, "encoding", F.lit(base_url).alias("url"), "html"
    )
    folder = resolve_output_dir(spark, output_dir, "scrape")
    observation = Observation()
    listings = pages_to_listings(
        pages, read_layout(spark, layout_file), site_name, observation
    )
    listings = listings.select(
        "capture_id", "slot", "table_no", "encoding", *LISTING_COLUMNS
    )
    with lower_file_open_cost(spark):
        listings = save_table(listings, f"{folder}/listings")
    save_table(card_counts(spark, observation.get), f"{folder}/card_counts")
    return listings


def first_page_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract listings from each crawl's first page, rejecting the page unless all thirty cards are complete.

    Rejected crawls go to ``refused_crawls`` with their count of complete cards, which is null
    if the first page was never captured.
    """
    captures = read_captures(spark, data_dir)
    pages = crawled_pages(captures, max_pages=1).withColumn(
        "complete_cards", count_complete(F.col("cards"))
    )
    pages = materialize(pages)
    is_full_page = F.col("complete_cards").eqNullSafe(SITE_LAYOUT.cards_per_page)

    crawls = captures.select("crawl_id").distinct().join(pages, "crawl_id", "left")
    rejected = crawls.where(~is_full_page).select(
        "crawl_id", "capture_id", "complete_cards"
    )
    save_table(
        rejected, f"{resolve_output_dir(spark, output_dir, 'snapshot')}/refused_crawls"
    )
    return _paired_listings(pages.where(is_full_page))


def _paired_listings(full_pages: DataFrame) -> DataFrame:
    """Build raw listings, using a second type or a broker logo only if both cards in the slot have one."""
    cards = full_pages.select(
        "crawl_id", "cards", F.posexplode("cards").alias("row_no", "card")
    )
    sibling = F.col("cards")[F.col("row_no").bitwiseXOR(1)]
    second_type, logo = (
        F.when(sibling[name].isNotNull(), F.col("card")[name])
        for name in ("type_2", "broker_alt")
    )
    resolved_cards = cards.select(
        "crawl_id",
        "row_no",
        "card.*",
        F.concat_ws(" ", "card.type_1", second_type).alias("Type"),
        F.coalesce(logo, F.lit(NO_BROKER)).alias("Broker"),
    )
    return as_listing_columns(resolved_cards.drop("slot", "table_no"), SNAPSHOT_COLUMNS)
