"""Test card recovery against synthetic markup changes."""

import re
from dataclasses import replace

from lotline.operators.extract import explode_cards
from lotline.operators.layout import SITE_LAYOUT
from lotline.plans.scrape import scrape_with_layouts
from lotline.quality import jobs, recovery
from lotline.schemas import CAPTURED_PAGE_COLUMNS, CARD_FIELDS
from tests.plain_rules import is_complete, select_columns
from tests.site_pages import ERROR_PAGE, make_capture, to_tag_soup
from tests.support import (
    assert_same_rows,
    card,
    frame,
    measured,
    collect_rows,
    read_table_rows,
    write_data_folder,
)

LAYOUT_MUTATIONS = [
    lambda html: html.replace("row-v2", "row-v9"),
    lambda html: to_tag_soup(html.replace("font>", "strong>")),
    lambda html: html.replace('<div id="listing">', "<main><section>").replace(
        "<center>", "<center><hr>"
    ),
    lambda html: re.sub(
        r"<span>(Casa n[^<]*)</span>((?s:.*?))<span>([^<]*Cuartos[^<]*)</span>",
        r"<span>\3</span>\2<span>\1</span><hr>",
        html.replace("dv-classified-row", "offer"),
    ),
]


def offer(listing_id: int, index: int) -> dict:
    return card(
        listing_id,
        listing_id,
        slot=index // 2 + 1,
        table_no=index % 2 + 1,
        title=f"Casa número {listing_id} ",
        rooms=f"{index % 4 + 1} Cuartos | 1 Baños",
        price=None if index == 7 else f"${listing_id},000",
        type_2=["Repo", "", None][index % 3],
        location=f"Barrio-{index} , Peñón",
        broker_alt=None if index % 5 == 4 else f"ExampleSite de Sol {index}",
    )


def test_recovers_cards_from_every_layout_mutation(strained_spark, tmp_path):
    """Half of the ads are known from other crawls, and a third of those have a different price there."""
    captures, known_cards, expected = [], [], []
    for page_no, mutate in enumerate(LAYOUT_MUTATIONS, 1):
        page_cards = [
            offer(100 * page_no + index, index) for index in range(32) if index != 10
        ]
        row = make_capture(page_no, 1, page_no, page_cards)
        captures += [row | {"html": mutate(row["html"])}] * 2
        known_cards += [
            ad | {"price": "$1"} if ad["slot"] % 3 == 0 else ad
            for ad in page_cards[:16]
        ]
        expected += [
            ad | {"capture_id": page_no} for ad in page_cards if is_complete(ad)
        ]
    captures += [
        make_capture(8, 1, 8, known_cards[:4]),
        make_capture(9, 1, 9, [], html=ERROR_PAGE),
        make_capture(10, 1, 9, [], html=None),
    ]

    data_dir = write_data_folder(
        tmp_path / "data", result_pages=captures, listing_cards=known_cards
    )
    columns = ("capture_id", "slot", "table_no", *CARD_FIELDS)
    recovered_df = jobs.recover_drifted_cards(
        strained_spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(recovered_df.select(*columns), select_columns(expected, *columns))
    price_paths = (
        strained_spark.read.parquet(f"{tmp_path}/out/learned_paths")
        .where("field = 'price'")
        .collect()
    )
    assert {row.path.split("/")[-1] for row in price_paths} == {"font[1]", "strong[1]"}


def test_recovers_skipped_cards_and_layouts_from_partially_drifted_and_single_list_pages(
    spark, tmp_path
):
    two_table_cards = [offer(100 + index, index) for index in range(30)]
    single_list_cards = [
        offer(200 + index, index) | {"slot": index + 1, "table_no": 1, "price": "$9"}
        for index in range(30)
    ]
    partial_drift_page = make_capture(1, 1, 1, two_table_cards)
    redesigned_page = make_capture(2, 1, 2, single_list_cards)
    partial_drift_page["html"] = (
        partial_drift_page["html"]
        .replace("row-v2", "row-v9")
        .replace("row-v9", "row-v2", 1)
    )
    redesigned_page["html"] = redesigned_page["html"].replace("font>", "b>")
    data_dir = write_data_folder(
        tmp_path / "data",
        result_pages=[partial_drift_page, redesigned_page],
        listing_cards=single_list_cards,
    )

    skipped_cards = [
        ad for ad in two_table_cards[1:] + single_list_cards if is_complete(ad)
    ]
    recovered_df = jobs.recover_drifted_cards(spark, data_dir, f"{tmp_path}/out")
    columns = ("slot", "table_no", *CARD_FIELDS)
    assert_same_rows(
        recovered_df.select(*columns), select_columns(skipped_cards, *columns)
    )
    scraped_df = scrape_with_layouts(
        spark, data_dir, layout_file=f"{tmp_path}/out/layouts"
    )
    expected = [(ad["link"], ad["price"]) for ad in two_table_cards[:1] + skipped_cards]
    assert sorted(scraped_df.select("Link", "Price").collect()) == expected


def test_recovers_all_cards_from_pages_exceeding_typical_length_or_slot_limit(
    spark, tmp_path
):
    def make_cards(page_no: int, count: int) -> list[dict]:
        return [
            offer(100 * page_no + n, n) | {"slot": n + 1, "table_no": 1, "price": "$9"}
            for n in range(count)
        ]

    cards_by_page = {1: make_cards(1, 20), 2: make_cards(2, 20), 3: make_cards(3, 30)}
    pages = [
        make_capture(page_no, 1, page_no, cards)
        for page_no, cards in cards_by_page.items()
    ]
    pages = [page | {"html": page["html"].replace("font>", "b>")} for page in pages]
    pages.append(
        make_capture(4, 1, 4, [offer(400 + n, n) | {"price": "$9"} for n in range(34)])
    )
    data_dir = write_data_folder(
        tmp_path / "data",
        result_pages=pages,
        listing_cards=sum(cards_by_page.values(), []),
    )
    counts_df = (
        jobs.recover_drifted_cards(spark, data_dir, f"{tmp_path}/out")
        .groupBy("page_no", "is_extra")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (1, False, 20),
        (2, False, 20),
        (3, False, 20),
        (3, True, 10),
        (4, True, 4),
    ]
    scraped_df = scrape_with_layouts(
        spark, data_dir, layout_file=f"{tmp_path}/out/layouts"
    )
    assert sorted(scraped_df.groupBy("page_no").count().collect()) == [
        (1, 20),
        (2, 20),
        (3, 30),
        (4, 34),
    ]


def test_sample_recovery_matches_extraction_with_drift_reverted(spark, sample_dir):
    captures = [
        row for row in read_table_rows(sample_dir, "result_pages") if row["html"]
    ]
    drifted_ids = {
        row["capture_id"]
        for row in captures
        if re.search("row-v3|<strong>", row["html"])
    }
    reverted_captures = [
        row
        | {"html": row["html"].replace("row-v3", "row-v2").replace("strong>", "font>")}
        for row in captures
    ]
    pages_df = (
        frame(spark, "result_pages", reverted_captures)
        .select(*CAPTURED_PAGE_COLUMNS)
        .distinct()
    )
    cards = filter(
        is_complete,
        collect_rows(explode_cards(pages_df, replace(SITE_LAYOUT, slots=40))),
    )
    expected = [
        ad | {"is_extra": ad["slot"] > 15}
        for ad in cards
        if ad["capture_id"] in drifted_ids or ad["slot"] > 15
    ]
    assert drifted_ids
    assert_same_rows(
        jobs.recover_drifted_cards(spark, sample_dir).drop("template"), expected
    )


def test_recovery_does_not_shuffle_one_row_per_page_value(spark):
    page_cards = [offer(100 + index, index) | {"price": "$9"} for index in range(30)]
    page = make_capture(1, 1, 1, page_cards)
    page["html"] = page["html"].replace("row-v2", "row-v9") + "<p>Aviso</p>" * 20_000
    captures_df = frame(spark, "result_pages", [page])
    known_cards_df = frame(spark, "listing_cards", page_cards)
    with measured(spark) as metrics:
        result = recovery.recover_drifted_cards(captures_df, known_cards_df)
    assert result.cards.count() == 30 and metrics.rows_shuffled < 10_000
