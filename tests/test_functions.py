"""Test column functions with explicit cases and against a Python reference on synthetic malformed text."""

import sys
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lotline.functions import (
    brokers,
    http,
    land,
    links,
    places,
    prices,
    property_types,
    rooms,
    text,
    times,
)
from lotline.operators.listings import append_listings, clean_listings, to_raw_listings
from lotline.schemas import BASIC_COLUMNS, LISTING_COLUMNS, RAW_COLUMNS
from tests import plain_rules
from tests.support import assert_same_rows, at, card, frame, collect_rows

CASES = {
    "clean_type": (
        property_types.clean_type,
        {", Casa ": "Casa ", ",\xa0Casa": "Casa", " , Casa": " , Casa", ",,x": ",x"},
    ),
    "base_type": (
        property_types.base_type_of,
        {" , Casa ": "Casa", ", ": None, "": None},
    ),
    "is_repossessed": (
        property_types.is_repossessed,
        {" Repo\xa0": True, "repo": False, None: False},
    ),
    "clean_broker": (
        brokers.clean_broker,
        {
            "Sol Realty - Norte": "Sol Realty",
            "Ruiz-Vega Realty": "Ruiz",
            "Sol #12 y #34": "Sol y",
            "Sol lic. 77": "Sol",
            "Sol Lic. 77": "Sol Lic. 77",
            "Sol Lic. C-77": "Sol Lic. C",
            "Sol lic. #77": "Sol lic.",
            "Sol - a\rb": "Sol",
            "Sol - a\nb": "Sol - a\nb",
            None: None,
        },
    ),
    "strip_site_name": (
        lambda name: brokers.strip_site_name(name, "A.b"),
        {"A.b Sol A.b": "Sol", "Axb": "Axb"},
    ),
    "firm": (
        lambda logo: brokers.firm_of(F.lit("/Detail.asp"), logo),
        {
            "S Altos de Oro de SOL Lic. 7": "sol",
            "S de de Oro": "oro",
            "S de #1": None,
            "Sol": None,
            None: None,
        },
    ),
    "parse_rooms": (
        lambda value: F.array(*rooms.parse_rooms(value)),
        {
            "3 Cuartos | 2 Baños": [3, 2],
            "3\xa0Cuartos\xa0|\xa02\xa0Baños": [3, 2],
            ">=6 Cuartos | 4 Baños": [6, 4],
            "99999999999 Cuartos | 4 Baños": [None, 4],
            "3 Cuartos | 2 1/2 Baños": [None, None],
            "3 Cuartos | >=6 Baños": [None, None],
            "3 Cuartos\n| 2 Baños": [None, None],
            "2 Baños": [None, None],
        },
    ),
    "split_location": (
        lambda value: F.array(*places.split_location(places.fill_location(value))),
        {
            "a , b, c": ["a", "b, c"],
            "a": ["a", None],
            "a ,": ["a", ""],
            "ñ,é - R": ["ñ", "é - R"],
            None: ["", None],
        },
    ),
    "parse_price": (
        prices.parse_price,
        {
            "$1,250,000": Decimal(1_250_000),
            " $ 0.005\xa0": Decimal("0.01"),
            "0.00" + "4" * 60: Decimal(0),
            "9" * 15 + ".995": Decimal(10**15),
            **dict.fromkeys(
                [
                    "9" * 16,
                    "",
                    "$",
                    "NaN",
                    "12d",
                    "1e3",
                    "-5",
                    ".5",
                    "5.",
                    "\N{ARABIC-INDIC DIGIT ONE}",
                ]
            ),
        },
    ),
    "price_status": (
        prices.price_status,
        {"$0": "ok", None: "absent", "": "empty", " ": "invalid", "$150K": "invalid"},
    ),
    "listing_id": (
        links.listing_id_of,
        {
            "?ID=007#a": 7,
            "?ID=" + "9" * 18: 10**18 - 1,
            "?ID=" + "1" * 19: None,
            "?ID=&?ID=5": None,
            "&ID=5": None,
        },
    ),
    "lot_area": (
        land.lot_area_of,
        {"1,250.5M² y 2 cds": 1250.5, "2\xa0CUERDAS": 7860.7912, "calle 12": None},
    ),
    "parse_http_date": (
        http.parse_http_date,
        {
            " Tue, 10 Mar 2024 02:30:00 GMT\n": datetime(
                2024, 3, 10, 2, 30, tzinfo=UTC
            ),
            "Fri, 30 Feb 2024 02:30:00 GMT": None,
            "Sun, 10 Mar 2024 02:30:60 GMT": None,
            "Sun, 10 Mar 0000 02:30:00 GMT": None,
            "Sunday, 10-Mar-24 02:30:00 GMT": None,
        },
    ),
    "dom_last_modified": (
        http.dom_last_modified,
        {
            "03/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
            " 03/10/2024 02:30:00": None,
            "": None,
        },
    ),
    "distinct_words": (
        text.distinct_words,
        {"ÁTICO, ático y 12casas en": ["ático", "casas"], "": []},
    ),
}

TEXT_FRAGMENTS = (
    *"$,.-#|0127 \t\n\r\xa0\N{LINE SEPARATOR}\N{ARABIC-INDIC DIGIT ONE}ñ",
    *(
        "lic.",
        "Lic.",
        "ExampleSite",
        "Example",
        "Site",
        " de ",
        "3 Cuartos",
        "| 2 Baños",
        "9999999999",
        "Casa",
    ),
)


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(strained_spark, name):
    column_fn, cases = CASES[name]
    input_df = frame(
        strained_spark, "input string", [{"input": value} for value in cases]
    )
    results = collect_rows(input_df.withColumn("output", column_fn(F.col("input"))))
    assert {row["input"]: row["output"] for row in results} == cases


def test_whitespace_chars_match_unicode():
    python_only_whitespace = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITESPACE_CHARS) == python_whitespace - python_only_whitespace


def test_clean_listings_matches_reference_on_random_text(spark):
    rng = Random(0)

    def make_random_text() -> str | None:
        return (
            None
            if rng.random() < 0.03
            else "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))
        )

    raw_rows = [{name: make_random_text() for name in RAW_COLUMNS} for _ in range(8000)]
    cleaned_df = clean_listings(
        frame(spark, ", ".join(f"{name} string" for name in RAW_COLUMNS), raw_rows)
    )
    assert cleaned_df.columns == list(LISTING_COLUMNS)
    assert_same_rows(
        cleaned_df.withColumn("amount", prices.parse_price(F.col("Price"))),
        [
            plain_rules.reference_cleaned_listing(row)
            | {"amount": plain_rules.amount(row["Price"])}
            for row in raw_rows
        ],
    )


def test_strict_parse_price_raises_with_invalid_value_in_message(spark):
    def parse_strict(*values):
        df = frame(spark, "price string", [{"price": value} for value in values])
        return [
            row[0]
            for row in df.select(
                prices.parse_price(F.col("price"), strict=True)
            ).collect()
        ]

    assert parse_strict("$5", "", None) == [5, None, None]
    with pytest.raises(SparkRuntimeException, match="'Llame'"):
        parse_strict("$5", "Llame")


def test_dates_and_durations_use_utc_and_round_down(strained_spark):
    df = frame(
        strained_spark,
        "a timestamp, b timestamp",
        [{"a": at(), "b": at(microseconds=-1)}],
    )
    a, b = F.col("a"), F.col("b")
    result = df.select(
        times.utc_date(a),
        times.utc_week_start(b),
        times.utc_month_start(b),
        times.seconds_between(a, b),
    )
    assert tuple(result.first()) == (
        date(2024, 1, 1),
        date(2023, 12, 25),
        date(2023, 12, 1),
        -1,
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [", Casa", ", Casa Repo", ", Casa ", ", Casa"]),
        ({"all_tables": True}, [", Casa Repo", ", Casa Repo", ", Casa ", ", Casa"]),
        ({"basic": True}, [", Casa"] * 4),
    ],
)
def test_raw_listing_secondary_type_depends_on_options(spark, options, expected):
    cases = [(1, "Repo"), (2, "Repo"), (2, ""), (2, None)]
    cards = [
        card(n, table_no=table_no, type_2=type_2)
        for n, (table_no, type_2) in enumerate(cases)
    ]
    listings_df = to_raw_listings(
        frame(spark, "listing_cards", cards), **options
    ).orderBy("card_id")
    assert [row.Type for row in listings_df.collect()] == expected


def test_append_listings_keeps_duplicates_and_fills_missing_columns(spark):
    cards_df = frame(spark, "listing_cards", [card(1, broker_alt=None)])
    basic_df = to_raw_listings(cards_df, basic=True).select(*BASIC_COLUMNS)
    full_df = to_raw_listings(cards_df).select(*RAW_COLUMNS)
    assert [
        row.Broker for row in append_listings(basic_df, full_df, full_df).collect()
    ] == [None, "No Broker", "No Broker"]
