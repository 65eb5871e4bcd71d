"""Tests that result page jobs recover the source records used to render the pages."""

import csv
import re
from html import unescape
from pathlib import Path
from urllib.parse import urljoin

from lotline.incremental.jobs import resumable_page_load
from lotline.operators import extract
from lotline.operators.layout import Field
from lotline.plans import dashboard, loads, pages, scrape
from lotline.quality import jobs as quality
from lotline.schemas import (
    BASIC_COLUMNS,
    LISTING_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_FIELDS,
)
from lotline.sources.page_files import read_pages
from lotline.streaming.jobs import stream_pages_to_listings
from tests.awkward_tables import generate_edge_case_tables
from tests.plain_rules import (
    amount,
    reference_city_report,
    reference_cleaned_listing,
    group_rows,
    is_complete,
    select_columns,
    reference_raw_listing,
)
from tests.site_pages import (
    NEWEST_FIRST_LABEL,
    make_capture,
    page_url,
    render_result_page,
)
from tests.support import (
    assert_same_rows,
    at,
    card,
    frame,
    collect_rows,
    read_table_rows,
    write_data_folder,
)

TABLES = generate_edge_case_tables()
CAPTURES = sorted(
    {row["capture_id"]: row for row in TABLES["result_pages"]}.values(),
    key=lambda row: (row["captured_at"], row["capture_id"]),
)


def expected_cards(*captures: dict) -> list[dict]:
    return [
        card_row | {name: row[name] for name in ("capture_id", "crawl_id", "page_no")}
        for row in captures
        for card_row in row["cards"]
        if card_row["slot"] <= 15
    ]


def expected_listings(*captures: dict) -> list[dict]:
    return [
        reference_cleaned_listing(reference_raw_listing(row))
        for row in expected_cards(*captures)
        if is_complete(row)
    ]


def expected_pages_read(captures: list[dict], max_pages: int = 3) -> list[dict]:
    latest = {
        (row["crawl_id"], row["page_no"]): row
        for row in captures
        if 1 <= row["page_no"] <= max_pages
    }
    last_pages = {page for page, row in latest.items() if row["next_url"] is None}
    return [
        row
        for (crawl, page), row in latest.items()
        if not any((crawl, n) in last_pages for n in range(page))
    ]


def expected_scraped_listings(max_pages: int = 3) -> list[dict]:
    return expected_listings(
        *expected_pages_read(
            [row for row in CAPTURES if row["sort_label"] == NEWEST_FIRST_LABEL],
            max_pages,
        )
    )


def read_saved_records(csv_dir: Path) -> list[dict]:
    records = []
    for path in csv_dir.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_explode_cards(strained_spark, awkward_dir):
    assert_same_rows(
        pages.explode_cards(strained_spark, awkward_dir), expected_cards(*CAPTURES)
    )


def test_explode_cards_matches_regex_extraction(spark, sample_dir):
    """Extract the first 15 rows of each table without a DOM parser, by splitting on table and row delimiters."""
    expected = []
    for row in {
        row["capture_id"]: row for row in read_table_rows(sample_dir, "result_pages")
    }.values():
        for table_no, table in enumerate((row["html"] or "").split("<hr>"), 1):
            for slot, text in enumerate(table.split('<div class="')[1:16], 1):
                if "dv-classified-row-v2" in text.partition('"')[0]:
                    href = re.search(r'(?i)colspan="?2"?><a href="([^"]*)"', text)
                    price = re.search(r"(?i)<font>(.*?)</font>", text)
                    logo = re.search(r'logo.png" alt="([^"]*)"', text)
                    values = {
                        "link": href and urljoin(row["url"], unescape(href[1])),
                        "price": price and unescape(price[1]).replace("\xa0", " "),
                        "broker_alt": logo and unescape(logo[1]),
                    }
                    expected.append(
                        {
                            "capture_id": row["capture_id"],
                            "slot": slot,
                            "table_no": table_no,
                        }
                        | values
                    )
    assert_same_rows(
        pages.explode_cards(spark, sample_dir).select(*expected[0]), expected
    )


def test_page_navigation(strained_spark, awkward_dir):
    expected = select_columns(
        CAPTURES, "capture_id", "crawl_id", "page_no", "next_url", "sort_label"
    )
    expected = [
        row | {"is_newest_first": row["sort_label"] == NEWEST_FIRST_LABEL}
        for row in expected
    ]
    assert_same_rows(pages.page_navigation(strained_spark, awkward_dir), expected)


def test_scrape_to_clean_csv_overwrites_output_on_rerun(
    strained_spark, awkward_dir, tmp_path
):
    for max_pages in (3, 1):
        expected = expected_scraped_listings(max_pages)
        result = scrape.scrape_to_clean_csv(
            strained_spark, awkward_dir, str(tmp_path), max_pages
        )
        assert_same_rows(
            result, select_columns(expected, *POSITION_COLUMNS, *LISTING_COLUMNS)
        )
        csv_rows = read_saved_records(tmp_path / "listings_csv")
        assert tuple(csv_rows[0]) == LISTING_COLUMNS
        expected_csv = [
            {
                name: "" if row[name] is None else str(row[name])
                for name in LISTING_COLUMNS
            }
            for row in expected
        ]
        assert_same_rows(csv_rows, expected_csv)


def test_csv_rows_are_sorted_by_page_slot_and_table(strained_spark, tmp_path):
    def make_cards(page_no: int) -> list[dict]:
        return [
            card(0, slot=slot, table_no=n, title=f"{page_no}{slot}{n}")
            for n in (2, 1)
            for slot in (2, 1)
        ]

    data_dir = write_data_folder(
        tmp_path,
        result_pages=[make_capture(-n, 1, n, make_cards(n)) for n in (3, 5, 1, 4, 2)],
    )
    scrape.scrape_to_clean_csv(strained_spark, data_dir, str(tmp_path), max_pages=5)
    titles = [row["Title"] for row in read_saved_records(tmp_path / "listings_csv")]
    assert len(titles) == 20 and titles == sorted(titles)


def test_scrape_to_raw_csv(strained_spark, awkward_dir, tmp_path):
    complete_cards = filter(is_complete, expected_cards(*expected_pages_read(CAPTURES)))
    expected = [
        reference_raw_listing(card_row) | {"Type": card_row["type_1"]}
        for card_row in complete_cards
    ]
    result = scrape.scrape_to_raw_csv(strained_spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result, select_columns(expected, *POSITION_COLUMNS, *BASIC_COLUMNS)
    )
    assert_same_rows(
        read_saved_records(tmp_path / "raw_listings_csv"),
        select_columns(expected, *BASIC_COLUMNS),
    )


def test_first_page_snapshot(strained_spark, awkward_dir, tmp_path):
    expected = []
    for page in expected_pages_read(CAPTURES, max_pages=1):
        if len(expected_listings(page)) < 30:
            continue
        for slot, pair in group_rows(
            expected_cards(page), lambda card_row: card_row["slot"]
        ).items():
            both_have = {
                name: all(card_row[name] is not None for card_row in pair)
                for name in ("type_2", "broker_alt")
            }
            for card_row in pair:
                overrides = {
                    "row_no": 2 * (slot - 1) + card_row["table_no"] - 1,
                    "Type": (
                        f"{card_row['type_1']} {card_row['type_2']}"
                        if both_have["type_2"]
                        else card_row["type_1"]
                    ),
                    "Broker": (
                        card_row["broker_alt"]
                        if both_have["broker_alt"]
                        else "No Broker"
                    ),
                }
                expected.append(reference_raw_listing(card_row) | overrides)
    assert len(expected) == 60
    result = scrape.first_page_snapshot(strained_spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result, select_columns(expected, "crawl_id", "row_no", *scrape.SNAPSHOT_COLUMNS)
    )
    rejected_ids = {
        row.crawl_id
        for row in strained_spark.read.parquet(f"{tmp_path}/refused_crawls").collect()
    }
    assert rejected_ids == {row["crawl_id"] for row in CAPTURES} - {
        row["crawl_id"] for row in expected
    }


def test_pages_to_city_dashboard_full_and_report_only_runs(
    strained_spark, awkward_dir, tmp_path
):
    by_crawl = group_rows(expected_scraped_listings(), lambda row: row["crawl_id"])
    sorted_crawls = sorted(
        TABLES["crawls"], key=lambda row: (row["started_at"], row["crawl_id"])
    )
    latest_crawls = {
        row["search_id"]: row["crawl_id"]
        for row in sorted_crawls
        if row["crawl_id"] in by_crawl
    }
    expected = [
        row | {"search_id": search_id, "crawl_id": crawl_id}
        for search_id, crawl_id in latest_crawls.items()
        for row in reference_city_report(by_crawl[crawl_id])
    ]
    assert_same_rows(
        dashboard.pages_to_city_dashboard(strained_spark, awkward_dir, str(tmp_path)),
        expected,
    )
    report_df = dashboard.pages_to_city_dashboard(
        strained_spark, "no pages here", str(tmp_path), report_only=True
    )
    assert_same_rows(report_df, expected)

    invalid_price_counts = {
        search_id: sum(
            bool(row["Price"]) and amount(row["Price"]) is None
            for row in by_crawl[crawl_id]
        )
        for search_id, crawl_id in latest_crawls.items()
    }
    assert (
        dict(strained_spark.read.parquet(f"{tmp_path}/invalid_prices").collect())
        == invalid_price_counts
    )


def test_dashboard_overwrites_only_searches_with_listings_in_input(spark, tmp_path):
    def run_dashboard(name: str, searches: dict[int, int]) -> dict[int, int]:
        crawls = [
            {"crawl_id": crawl, "search_id": search, "started_at": at()}
            for search, crawl in searches.items()
        ]
        captures = [
            make_capture(crawl, crawl, 1, [card(1)]) for crawl in searches.values()
        ]
        data_dir = write_data_folder(
            tmp_path / name, crawls=crawls, result_pages=captures
        )
        report_df = dashboard.pages_to_city_dashboard(
            spark, data_dir, str(tmp_path / "out")
        )
        return sorted(report_df.select("search_id", "crawl_id").collect())

    assert run_dashboard("first", {1: 10, 2: 20}) == [(1, 10), (2, 20)]
    assert run_dashboard("second", {2: 21}) == [(1, 10), (2, 21)]


def test_layout_drift_by_day(strained_spark, awkward_dir):
    expected = []
    for day, captures in group_rows(
        CAPTURES, lambda row: row["captured_at"].date()
    ).items():
        cards, empty_count = expected_cards(*captures), sum(
            not expected_listings(row) for row in captures
        )
        null_counts = {
            name: sum(card_row[name] is None for card_row in cards)
            for name in REQUIRED_FIELDS
        }
        expected.append(
            {
                "capture_date": day,
                "captures": len(captures),
                "barren_captures": empty_count,
                "cards": len(cards),
                "complete_cards": len(expected_listings(*captures)),
                "worst_field": (
                    max(null_counts, key=null_counts.get)
                    if any(null_counts.values())
                    else None
                ),
                "drifted": empty_count > len(captures) / 2,
            }
        )
    assert_same_rows(quality.layout_drift_by_day(strained_spark, awkward_dir), expected)


def test_follow_next_links(strained_spark, awkward_dir):
    expected = []
    for crawl in (row for row in TABLES["crawls"] if row["delivers"] == "pages"):
        by_url = {
            row["url"]: row for row in CAPTURES if row["crawl_id"] == crawl["crawl_id"]
        }
        url, visited = crawl["start_url"], []
        while url in by_url and url not in visited:
            visited.append(url)
            url = by_url[url]["next_url"]
        reason = (
            ("last" if visited else "no_start")
            if url is None
            else ("loop" if url in visited else "missing")
        )
        expected.append(
            {
                "crawl_id": crawl["crawl_id"],
                "pages_reached": len(visited),
                "last_capture_id": (
                    by_url[visited[-1]]["capture_id"] if visited else None
                ),
                "end_reason": reason,
                "pages_unreached": len(by_url) - len(visited),
            }
        )
    assert {row["end_reason"] for row in expected} == {
        "no_start",
        "missing",
        "last",
        "loop",
    }
    assert_same_rows(quality.follow_next_links(strained_spark, awkward_dir), expected)


def test_capture_usage(strained_spark, awkward_dir):
    newest_first = [row for row in CAPTURES if row["sort_label"] == NEWEST_FIRST_LABEL]
    latest = {(row["crawl_id"], row["page_no"]): row for row in newest_first}.values()

    def classify_usage(row: dict) -> str:
        reasons = {
            "beyond_limit": not 1 <= row["page_no"] <= 3,
            "no_results": row["sort_label"] is None,
            "wrong_order": row not in newest_first,
            "superseded": row not in latest,
            "after_last_page": row not in expected_pages_read(newest_first),
        }
        return next((reason for reason, applies in reasons.items() if applies), "used")

    expected = select_columns(
        (row | {"usage": classify_usage(row)} for row in CAPTURES),
        "capture_id",
        "crawl_id",
        "page_no",
        "usage",
    )
    assert len({row["usage"] for row in expected}) == 6
    assert_same_rows(quality.capture_usage(strained_spark, awkward_dir), expected)


def test_resumable_page_load(strained_spark, awkward_dir):
    expected = [
        {
            "crawl_id": crawl_id,
            "page_no": page_no,
            "capture_id": captures[-1]["capture_id"],
            "captures": len(captures),
            "listings": len(expected_listings(captures[-1])),
        }
        for (crawl_id, page_no), captures in group_rows(
            CAPTURES, lambda row: (row["crawl_id"], row["page_no"])
        ).items()
    ]
    assert_same_rows(resumable_page_load(strained_spark, awkward_dir), expected)


def test_stream_pages_to_listings_keeps_duplicate_captures(strained_spark, awkward_dir):
    assert_same_rows(
        stream_pages_to_listings(strained_spark, awkward_dir),
        expected_listings(*TABLES["result_pages"]),
    )


def test_extract_page_fields_on_sample_pages(spark, sample_dir):
    def get_tag_text(html: str, tag: str) -> str:
        return " ".join(
            unescape(re.search(f"(?s)<{tag}>(.*?)</{tag}>", html)[1]).split()
        )

    def get_second_link(row: dict) -> str | None:
        hrefs = re.findall('<li><a href="([^"]*)"', row["html"])
        return urljoin(row["url"], unescape(hrefs[1])) if len(hrefs) > 1 else None

    expected = [
        {
            "page_id": row["page_id"],
            "title": get_tag_text(row["html"], "title"),
            "heading": get_tag_text(row["html"], "h1"),
            "lang": re.search('<html lang="([^"]*)"', row["html"])[1],
            "second_link": get_second_link(row),
        }
        for row in read_table_rows(sample_dir, "pages")
    ]
    assert_same_rows(pages.extract_page_fields(spark, sample_dir), expected)


def test_sort_mode_uses_first_selected_option_and_defaults_to_first_option(spark):
    menus = [
        f"<option>{NEWEST_FIRST_LABEL}<option>b",
        "<option>a<optgroup><option SELECTED>b<option selected>c",
        "",
    ]
    pages_df = frame(
        spark,
        "pages",
        [{"html": f"<select id=jumpMenu>{options}</select>"} for options in menus],
    )
    modes = (
        extract.page_sort_mode(pages_df)
        .select("sort_label", "is_newest_first")
        .collect()
    )
    assert modes == [(NEWEST_FIRST_LABEL, True), ("b", False), (None, False)]


def test_extractors_distinguish_missing_from_empty_values(spark):
    htmls = ['<a href="b" title="t">x</a>', "<a title></a>", "<p>", None]
    pages_df = frame(
        spark,
        "pages",
        [
            {"page_id": n, "url": "http://h/a/", "html": html}
            for n, html in enumerate(htmls)
        ],
    )

    def collect_last_column(df):
        return [row[-1] for row in df.orderBy("page_id").collect()]

    assert collect_last_column(
        extract.extract_text(pages_df, {"the text": "html/body/a"})
    ) == ["x", "", None, None]
    assert collect_last_column(
        extract.extract_attribute(pages_df, "html/body/a", "title")
    ) == ["t", "", None, None]
    assert collect_last_column(extract.extract_link(pages_df, "html/body/a")) == [
        "http://h/a/b",
        None,
        None,
        None,
    ]
    assert collect_last_column(
        extract.extract_fields(pages_df, {"body": Field("html/body")})
    ) == ["x", "", "", None]


def test_html_folder_ingest_writes_readable_result_pages_table(spark, tmp_path):
    html = render_result_page([card(1, 7)], page_url(2)) + "\r\n"
    path = tmp_path / "saved" / "crawl_id=5" / "page_no=1" / "index.html"
    path.parent.mkdir(parents=True)
    path.write_bytes(html.encode())

    base_url = "https://mirror.example.org/saved/"
    output_dir = str(tmp_path / "out")
    [entry] = collect_rows(
        loads.html_folder_ingest(spark, str(tmp_path / "saved"), base_url, output_dir)
    )
    assert (entry["crawl_id"], entry["page_no"], entry["html_chars"]) == (
        5,
        1,
        len(html),
    )
    assert (
        entry["next_url"] == "https://mirror.example.org/homes/Results.asp?q=1&page=2"
    )

    [stored_page] = collect_rows(
        read_pages(spark, f"{output_dir}/result_pages.parquet")
    )
    assert (
        stored_page["html"],
        stored_page["headers"],
        stored_page["dom_modified"],
    ) == (html, None, None)
    assert collect_rows(
        read_pages(spark, str(tmp_path / "saved"), "html", base_url)
    ) == [stored_page]
    assert (
        scrape.scrape_to_clean_csv(spark, output_dir).first().Link
        == "https://mirror.example.org/Detail.asp?ID=7"
    )
