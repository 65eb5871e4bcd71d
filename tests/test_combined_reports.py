"""Tests for reports that aggregate across delivery formats or across multiple ads for the same home."""

import json

from lotline.linking.homes import home_city_summary
from lotline.plans import deliveries
from tests.site_pages import make_capture
from tests.support import card, frame, write_data_folder


def test_all_delivery_formats_yield_cleaned_deduplicated_listings(spark, tmp_path):
    record = {
        "record_id": 1,
        "crawl_id": 3,
        "payload": json.dumps({"Price": "$3", "Location": "a , Peñón"}),
    }
    csv_contents = [
        'Price,Location\n$4,"a , Peñón"\n',
        "City,Price\nPeñón,$5\nshort\n",
        ",Price,City\n0,$6, Peñón\n",
        None,
    ]
    exports = [
        {"export_id": n, "crawl_id": n, "content": content}
        for n, content in enumerate(csv_contents, 4)
    ]
    data_dir = write_data_folder(
        tmp_path,
        listing_cards=[card(1, price="$1")] * 2 + [card(2, link=None)],
        result_pages=[
            make_capture(1, 2, 1, [card(1, price="$99")]),
            *[make_capture(2, 2, 1, [card(1, price="$2")])] * 2,
        ],
        card_records=[record, record, {"record_id": 2, "crawl_id": 3, "payload": "{"}],
        csv_exports=[*exports, exports[1] | {"export_id": 99}],
    )
    listings_df = deliveries.all_delivered_listings(spark, data_dir).orderBy("crawl_id")
    assert listings_df.select(
        "delivered_as", "crawl_id", "Price", "Bedrooms"
    ).collect() == [
        ("cards", 1, "$1", 3),
        ("pages", 2, "$2", 3),
        ("records", 3, "$3", 0),
        ("csv", 4, "$4", 0),
        ("csv", 5, "$5", 0),
        ("csv", 6, "$6", 0),
    ]
    assert deliveries.all_deliveries_city_summary(spark, data_dir).collect() == [
        ("Peñón", 6, 3.5)
    ]


def test_counts_each_home_once_at_lowest_valid_price(spark):
    distinctive_title = "Casa con patio y vista al mar"
    ads = [
        (distinctive_title, "$1"),
        (distinctive_title, "$90,000"),
        ("Casa", "$90,000"),
        (distinctive_title, "$80,000"),
        ("Casa", "$40,000"),
    ]
    cards = [
        card(n, n, title=title, price=price) for n, (title, price) in enumerate(ads)
    ]
    assert home_city_summary(frame(spark, "listing_cards", cards)).collect() == [
        ("Peñón", 5, 2, 60_000)
    ]
