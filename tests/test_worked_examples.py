"""One small test per report, with hand-computed expected rows covering ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from lotline.catalog import get_all_jobs
from tests.support import ad_link, assert_same_rows, at, card, write_data_folder

CITY = "Peñón"
NO_CITY = "Barrio-Alto , "
LOMA = "Centro , Loma"


@pytest.fixture
def expect(spark, tmp_path, request):
    """Return a helper that runs the job matching the test's name and asserts its output equals the expected rows."""

    def assert_job_output(
        cards: list[dict], expected_rows: list[tuple], **tables: list[dict]
    ) -> None:
        job = get_all_jobs()[request.node.name.removeprefix("test_")]
        result = job(spark, write_data_folder(tmp_path, listing_cards=cards, **tables))
        assert_same_rows(
            result,
            [dict(zip(result.columns, row, strict=True)) for row in expected_rows],
        )

    return assert_job_output


def priced(first_id: int, *prices: int | str, **overrides) -> list[dict]:
    """Build one listing card per price, with sequential IDs starting at `first_id`."""
    return [
        card(row_id, row_id, price=f"${price}", **overrides)
        for row_id, price in enumerate(prices, first_id)
    ]


def make_listing_history(
    listing_id: int, *observations: tuple[float, int | str], **overrides
) -> list[dict]:
    """Build the cards for a single listing, one per (day, price) observation."""
    return [
        card(
            10 * listing_id + index,
            listing_id,
            captured_at=at(days=day),
            price=f"${price}",
            **overrides,
        )
        for index, (day, price) in enumerate(observations)
    ]


def probe(
    probe_id: int, listing_id: int, seconds: float, status: int | None, **headers: str
) -> dict:
    entries = [
        {"name": name.replace("_", "-"), "value": value}
        for name, value in headers.items()
    ]
    link = ad_link(listing_id) + "&from=probe"
    return {
        "probe_id": probe_id,
        "link": link,
        "requested_at": at(seconds=seconds),
        "status": status,
        "headers": entries,
    }


def make_crawl(
    crawl_id: int, search_id: int, day: int = 0, delivers: str = "cards"
) -> dict:
    return {
        "crawl_id": crawl_id,
        "search_id": search_id,
        "started_at": at(days=day),
        "delivers": delivers,
    }


def test_latest_listings(expect):
    cards = [
        card(1, 7, published_at=at(days=9)),
        card(2, 7),
        card(3, 9, published_at=at(days=1)),
    ]
    cards += [
        card(4, 8, published_at=at(days=1)),
        card(5, 8, published_at=at(days=5), title=None),
    ]
    defaults = ("Casa con patio", "$100,000", "Barrio-Alto , Peñón")
    expect(
        cards,
        [
            (1, 8, at(days=1), *defaults),
            (2, 9, at(days=1), *defaults),
            (3, 7, None, *defaults),
        ],
    )


def test_crawl_order(expect):
    cards = [
        card(1, page_no=2),
        card(2, slot=2),
        card(3, table_no=2),
        card(5),
        card(4),
        card(4),
        card(0, price=None),
    ]
    positions = [
        (4, 1, 1, 1, 1, 0),
        (5, 1, 1, 1, 1, 1),
        (3, 1, 1, 1, 2, 2),
        (2, 1, 1, 2, 1, 3),
        (1, 1, 2, 1, 1, 4),
    ]
    expect(
        [*cards, card(6, crawl_id=2)],
        [(*position, ad_link(1)) for position in [*positions, (6, 2, 1, 1, 1, 0)]],
    )


def test_distinct_city_summary(expect):
    cards = [
        *priced(1, 10, 0, 50, 70) * 2,
        card(8, 3, price="Llame"),
        card(9, 4, location=NO_CITY),
    ]
    expect(
        cards + priced(5, "", location=LOMA),
        [(CITY, 3, 2, 5.0, 0, 10), ("Loma", 1, 0, None, None, None)],
    )


def test_region_rollup(expect):
    areas = [
        {"city": city, "municipality": CITY, "region": "Sur"}
        for city in (CITY, "Peñón - Río")
    ]
    rows = [
        ("city", "Sur", CITY, CITY, 2, 10.0),
        ("city", "Sur", CITY, "Peñón - Río", 0, None),
    ]
    rows += [
        ("municipality", "Sur", CITY, "", 2, 10.0),
        ("region", "Sur", "", "", 2, 10.0),
    ]
    rows += [
        ("city", *["Unknown"] * 3, 2, 40.0),
        ("municipality", "Unknown", "Unknown", "", 2, 40.0),
    ]
    rows += [("region", "Unknown", "", "", 2, 40.0), ("total", "", "", "", 4, 30.0)]
    cards = (
        priced(1, 10, "")
        + priced(3, 30, location=NO_CITY)
        + priced(4, 50, location="a , Peñon")
    )
    expect(cards, rows, search_areas=areas)


def test_city_type_matrix(expect):
    property_types = [", Casa", "Casa\xa0", "casa", ",", "Apt/WalkUp", "Finca"]
    cards = [
        card(n, n, type_1=property_type, type_2="Repo")
        for n, property_type in enumerate(property_types)
    ]
    expect([*cards, card(9, 9, location=NO_CITY)], [(CITY, 2, 0, 1, 0, 0, 1, 0, 2, 6)])


def test_top_neighborhoods(expect):
    prices = {
        "a": (1, 5, 9),
        "Z": (4, 5, 6),
        "m": (1, 6, 7, 99),
        "b": (5, 5, 5),
        "two": (50, 50, ""),
        "": (90, 90, 90),
    }
    cards = [
        row
        for n, name in enumerate(prices)
        for row in priced(10 * n, *prices[name], location=f"{name} , Loma")
    ]
    expect(
        cards,
        [("Loma", 1, "m", 4, 6.5), ("Loma", 2, "Z", 3, 5.0), ("Loma", 3, "a", 3, 5.0)],
    )


def test_broker_market_share(expect):
    alt_texts = [
        f"x de {broker}" for broker in ("G", "g - Sur", "g #4", "f", "e", "d", "c", "b")
    ] + [None, "no firm"]
    top_brokers = [("g", 3), ("b", 1), ("c", 1), ("d", 1), ("e", 1)]
    rows = [
        (CITY, rank, broker, count, count / 8, 14 / 64)
        for rank, (broker, count) in enumerate(top_brokers, 1)
    ]
    expect(
        [card(n, n, broker_alt=alt_text) for n, alt_text in enumerate(alt_texts)], rows
    )


def test_city_price_quartiles(expect):
    cards = (
        priced(1, 10, 10, 20, 60, "")
        + priced(6, 7, type_1="Solar")
        + priced(7, 9, type_1="")
    )
    expect(
        cards, [(CITY, "Casa", 4, 10.0, 15.0, 30.0), (CITY, "Solar", 1, 7.0, 7.0, 7.0)]
    )


def test_price_bands_by_bedrooms(expect):
    cards = priced(1, "49999.99", 50_000, 1_000_000, 9_000_000, "") + priced(
        6, 0, rooms=""
    )
    expect(
        cards,
        [(3, 0, 1, 0.25), (3, 50_000, 1, 0.5), (3, 1_000_000, 2, 1.0), (0, 0, 1, 1.0)],
    )


def test_repossession_discount(expect):
    cards = (
        priced(1, 40, 0, type_2=" Repo")
        + priced(3, 60, type_2="Repo", table_no=2)
        + priced(4, 100, type_2=None)
    )
    cards += priced(5, 300, type_2="repo") + priced(6, 8, type_2="Repo", location=LOMA)
    expect(
        cards,
        [
            (CITY, "Casa", 2, 1, 2, 50.0, 200.0, 0.25),
            ("Loma", "Casa", 1, 1, 0, 8.0, None, None),
        ],
    )


def test_land_price_per_area(expect):
    titles = ["Solar de 1,000 M2 o 5 cuerdas", "0.5cds", "0 metros", "sin medida"]
    cards = [
        card(n, n, title=title, type_1="Solar", price="$500", location=NO_CITY)
        for n, title in enumerate(titles)
    ]
    rows = [(0, None, 500, 1000.0, 0.5), (1, None, 500, 1965.1978, 500 / 1965.1978)]
    expect([*cards, card(9, 9, title="Casa en 100 m2")], rows)


def test_title_word_premiums(expect):
    cards = priced(0, *[10_000] * 5, title="VISTA, vista al mar") + priced(
        5, *[40_000] * 4, title="mar2vista"
    )
    cards += priced(9, 40_000, title="vista már") + priced(10, 9_999, title="mar vista")
    expect(cards, [("vista", 10, 20_000 / 25_000)])


def test_price_outliers(expect):
    cards = priced(1, 0, 20, 100, 500, "500.01") + priced(
        6, 1, 100, 100, 100, location=LOMA
    )
    expect(
        cards,
        [
            (1, CITY, "Casa", 0, 5, 100.0, "low"),
            (5, CITY, "Casa", Decimal("500.01"), 5, 100.0, "high"),
        ],
    )


def test_clipped_city_average(expect):
    """A single outlier is exactly three standard deviations from the mean of ten values, and further for 11 or more."""
    cards = priced(0, *[100] * 20, 200, 10**9, 0) + priced(
        30, *[100] * 9, 1100, location=LOMA
    )
    expect(cards, [(CITY, 22, 20, 2, 100.0), ("Loma", 10, 10, 0, 200.0)])


def test_comparable_listings(expect):
    prices = [30, 10, 20, 10, 30, 10, 30]
    nearest_neighbors = ["57324", "46315", "12456", "26315", "17324", "24315", "15324"]
    rows = [
        (
            listing_id,
            rank,
            int(neighbor_id),
            prices[int(neighbor_id) - 1] - prices[listing_id - 1],
        )
        for listing_id, neighbor_ids in enumerate(nearest_neighbors, 1)
        for rank, neighbor_id in enumerate(neighbor_ids, 1)
    ]
    expect(priced(1, *prices, 0) + priced(9, 20, rooms=""), rows)


def test_price_changes(expect):
    cards = make_listing_history(
        1, (0.9, "1,000"), (2, "1000.00"), (3, ""), (4.1, 0), (5, 500)
    )
    expect(
        cards * 2,
        [(13, 1, at(days=4.1), 1000, 0, 0.0, 4), (14, 1, at(days=5), 0, 500, None, 1)],
    )


def test_broker_handovers(expect):
    history = [
        ("Sol", "$9"),
        ("SOL", "$8"),
        (None, "$1"),
        ("Mar", "$7"),
        ("Sol", "Llame"),
        ("Mar", "$5"),
    ]
    cards = [
        card(n, broker_alt=broker and f"x de {broker}", price=price)
        for n, (broker, price) in enumerate(history)
    ]
    expect(cards * 2, [("sol", "mar", 2, 1, 1), ("mar", "sol", 1, 1, 0)])


def test_republished_listings(expect):
    timestamps = [at(seconds=100), None, at(), at(seconds=110.9), at()]
    cards = [card(n, published_at=timestamp) for n, timestamp in enumerate(timestamps)]
    expect(
        [*cards, card(8, 2, published_at=at()), card(9, 2)],
        [(1, 2, at(), at(seconds=110.9), 10)],
    )


def test_crawl_to_crawl_changes(expect):
    earlier = priced(1, 10, 20, 30, 40, crawl_id=5)
    later = [
        card(10 + n, n, crawl_id=3, price=price)
        for n, price in [(1, "$10"), (2, "$21"), (3, ""), (9, "$1")]
    ]
    cards = [
        *earlier,
        *later,
        card(7, 1, crawl_id=3, price="$99"),
        card(8, crawl_id=4, link=None),
        card(9, crawl_id=6),
    ]
    expect(
        cards,
        [(3, 1, 5, 1, 1, 3, 1)],
        crawls=[make_crawl(5, 1, 0), make_crawl(4, 1, 1), make_crawl(3, 1, 2)],
    )


def test_daily_city_inventory(expect):
    cards = (
        make_listing_history(1, (0.9, 10), (2.1, 99), (2.2, 30))
        + make_listing_history(2, (1, 20), (2, ""))
        + [card(9, 2, location=LOMA, price="")]
    )
    daily_rows = [(1, 2, 2, 0, 10.0), (2, 2, 0, 0, 15.0), (3, 2, 0, 2, 30.0)]
    expect(
        cards, [(CITY, date(2024, 1, day), *metrics) for day, *metrics in daily_rows]
    )


def test_weekly_new_listings(expect):
    cards = (
        make_listing_history(1, (0, 1), (9, 1))
        + make_listing_history(2, (6.99, 1))
        + make_listing_history(3, (28, 1))
        + make_listing_history(4, (50, 1), location=NO_CITY)
    )
    weekly_rows = [
        (1, 2, None, 2.0),
        (8, 0, -2, 1.0),
        (15, 0, 0, 2 / 3),
        (22, 0, 0, 0.5),
        (29, 1, 1, 0.25),
    ]
    expect(
        cards, [(CITY, date(2024, 1, day), *metrics) for day, *metrics in weekly_rows]
    )


def test_time_on_market(expect):
    cards = (
        make_listing_history(1, (0, 1), (2, 1))
        + make_listing_history(2, (6, 1), (11, 1))
        + make_listing_history(3, (10, 1), (12, 1))
        + make_listing_history(4, (0, 1), (30, 1))
    )
    latest_card = card(99, captured_at=at(days=40), title=None)
    expect([*cards, latest_card], [("Casa", 2, 4, 1, 0.75), ("Casa", 5, 2, 1, 0.375)])


def test_matched_price_index(expect):
    cards = make_listing_history(
        1, (0, 7), (30, 100), (31, 200), (32, 0), (60, 100)
    ) + make_listing_history(2, (0, 100), (40, 72))
    cards += make_listing_history(3, (0, 100), (40, 201)) + make_listing_history(
        4, (0, 100), (60, 100)
    )
    expect(
        cards,
        [
            (CITY, date(2024, 2, 1), 2, 1.2, 120.0),
            (CITY, date(2024, 3, 1), 1, 0.5, 60.0),
        ],
    )


def test_city_price_trend(expect):
    cards = priced(0, *[10_000] * 5, 9_999, captured_at=at(days=-30))
    cards += priced(6, *[40_000] * 5, captured_at=at(days=30))
    cards += [card(99, 0, price="$900,000"), *priced(20, *[50_000] * 10, location=LOMA)]
    expect(cards, [(CITY, 10, 20_000.0, 2.0)])


def test_card_freshness(expect):
    probes = [
        probe(1, 1, 10, 200, last_modified="Mon, 01 Jan 2024 00:00:04 GMT"),
        probe(2, 1, 15, 404),
    ]
    probes += [
        probe(3, 1, 30, 200, last_modified="Mon, 01 Jan 2024 00:00:05 GMT"),
        probe(4, 1, 30, 200),
    ]
    rows = [
        (9, 1, None, None, None),
        (10, 1, 1, at(seconds=4), 6),
        (20, 1, 1, at(seconds=4), 16),
    ]
    expect(
        [card(9), card(10), card(20), card(20), card(30)],
        [*rows, (30, 1, 4, None, None)],
        detail_probes=probes,
    )


def test_dead_links_still_shown(expect):
    probes = [
        probe(n, 1, 10 * n, status)
        for n, status in enumerate([404, 301, 410, 503, 404, None])
    ]
    cards = [
        card(15),
        card(20),
        card(21),
        card(21),
        card(60),
        card(70, title=None),
        card(80, 2),
    ]
    probes += [probe(8, 2, 1, 404), probe(9, 2, 1, 200)]
    expect(cards, [(1, at(seconds=20), 2, at(seconds=60))], detail_probes=probes)


def test_detail_fetch_queue(expect):
    cards = (
        make_listing_history(1, (0, 5), (1, 6), (2, 6), (3, 5), (4, 7))
        + make_listing_history(2, (0, 5), (9, 5))
        + make_listing_history(3, (2, 5), (3, 6))
    )
    modified = "Mon, 01 Jan 2024 00:00:00 GMT"
    probes = [
        probe(1, 1, 86_400, 200, last_modified=modified),
        probe(2, 1, 9e5, 503),
        probe(3, 2, 0, 200),
    ]
    probes += [
        probe(4, 4, 0, 200, last_modified=modified),
        probe(5, 4, 0, 404, last_modified=modified),
    ]
    rows = [(1, ad_link(1), "changed", at(days=3), at(days=1), at())]
    rows += [(3, ad_link(3), "unchecked", at(days=2), None, None)]
    expect(
        cards + make_listing_history(4, (1, 5)),
        [*rows, (4, ad_link(4), "changed", at(days=1), at(), None)],
        detail_probes=probes,
    )


def test_cross_posted_homes(expect):
    cards = priced(1, 10_000, 10_000, 9_999, 20_000, 20_000) + priced(
        6, 10_000, 9_999, broker_alt="x de Mar"
    )
    expect(
        cards + priced(0, 10_000, broker_alt=None),
        [(1, "Barrio-Alto", CITY, 10_000, 3, 2)],
    )


def test_same_property_groups(expect):
    title_20_chars = "Casa con vista al ma"
    title_19_chars = "Casa con vista al m"
    cards = (
        priced(1, 5, title=f" {title_20_chars.upper()}")
        + priced(2, 10_000, title=title_20_chars)
        + priced(3, 10_000)
    )
    cards += priced(4, 9_999, 9_999, title=title_19_chars) + priced(6, 10_000, rooms="")
    expect(cards, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)])


def test_broker_spelling_groups(expect):
    brokers = ["casa sol", "casa sól", "casa sóls", "casa sóls", "casa sól", "casa so"]
    cards = [card(n, broker_alt=f"x de {broker}") for n, broker in enumerate(brokers)]
    rows = [
        ("casa sol", 1, "casa sól", 3),
        ("casa sól", 2, "casa sól", 3),
        ("casa sóls", 2, "casa sól", 3),
    ]
    expect(cards + cards[:1] * 3, [*rows, ("casa so", 1, "casa so", 1)])


def test_resolve_redirects(expect):
    redirects = {1: 2, 2: 3, 4: 99, 5: 6, 6: 6, 7: 1}
    probes = [
        probe(n, n, 1, 301, LOCATION=ad_link(target)) for n, target in redirects.items()
    ]
    probes += [probe(10, 3, 0, 302), probe(11, 1, 5, 429), probe(12, 7, 1, 200)]
    rows = [(1, 3, 2, 302, False), (2, 3, 1, 302, False), (4, 99, 1, None, False)]
    expect(
        [],
        [*rows, (5, None, None, None, True), (6, None, None, None, True)],
        detail_probes=probes,
    )


def test_validate_prices(expect):
    rows = [
        ("\xa0$1,000.005 ", Decimal("1000.01"), "ok"),
        ("$0", 0, "ok"),
        (None, None, "absent"),
        ("", None, "empty"),
    ]
    rows += [
        (price, None, "invalid") for price in (" ", "$", "NaN", "12d", "1.", "1" * 16)
    ]
    cards = [card(n, price=row[0], title=None) for n, row in enumerate(rows)]
    expect(cards * 2, [(n, *row) for n, row in enumerate(rows)])


def test_rejected_cards(expect, spark, tmp_path):
    rejected = card(1, link=None, title=None, type_2=None, published_at=at())
    expect(
        [rejected, rejected, card(2, title="", broker_alt=None)],
        [(1, 1, 1, 1, 1, "title,link")],
    )
    get_all_jobs()["rejected_cards"](spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [rejected | {"missing_fields": "title,link"}],
    )


def test_recover_room_counts(expect):
    cases = {
        "3 Cuartos | 2 Baños": (3, 2.0, False, False),
        ">=6\xa0cuartos": (6, None, True, True),
        "4 Cuartos | 2 1/2 Baños": (4, 2.5, False, True),
        ">=100 Cuartos": (None, None, False, False),
        None: (None, None, False, False),
    }
    expect(
        [card(n, rooms=text) for n, text in enumerate(cases)],
        [(n, *row) for n, row in enumerate(cases.values())],
    )


def test_card_field_profile(expect):
    common_fields = {
        "rooms": "",
        "price": "$1",
        "type_1": "a",
        "location": "b ",
        "link": "c",
        "broker_alt": None,
    }
    cards = [
        card(1, title=title, type_2=type_2, **common_fields)
        for title, type_2 in [("a", ""), ("B", None), ("\xa0😀", "")]
    ]
    rows = [
        ("title", 0, 0, 1, 3, 2, "B", 1),
        ("rooms", 0, 3, 0, 1, 0, "", 3),
        ("price", 0, 0, 0, 1, 2, "$1", 3),
    ]
    rows += [
        ("type_1", 0, 0, 0, 1, 1, "a", 3),
        ("type_2", 1, 2, 0, 1, 0, "", 2),
        ("location", 0, 0, 3, 1, 2, "b ", 3),
    ]
    expect(
        cards,
        [
            *rows,
            ("link", 0, 0, 0, 1, 1, "c", 3),
            ("broker_alt", 3, 0, 0, 0, None, None, 0),
        ],
    )


def test_match_unknown_cities(expect):
    cards = [
        card(n, location=f"a , {city}")
        for n, city in enumerate([CITY, "PENON", "PENON", "Luma", "Lxxa", "Lxxx"])
    ]
    areas = [
        {"city": city, "municipality": city, "region": "Sur"}
        for city in (CITY, "Loma", "Lima")
    ]
    rows = [
        ("PENON", 2, CITY, 0),
        ("Luma", 1, "Lima", 1),
        ("Lxxa", 1, "Lima", 2),
        ("Lxxx", 1, None, None),
    ]
    expect(cards * 2, rows, search_areas=areas)


def test_crawl_completeness(expect):
    cards = [
        card(1, received_at=at(seconds=3601)),
        *[card(2, received_at=at(seconds=3602.001))] * 2,
    ]
    cards += [
        card(3, page_no=4, title=None),
        card(4, crawl_id=2),
        card(5, crawl_id=9, page_no=2),
    ]
    rows = [
        (1, 7, 3, 1, 1, 2, 2, 1, "gaps"),
        (2, 7, 1, 0, 0, 1, 0, 0, "ok"),
        (3, 7, 0, 0, 0, 0, 0, 0, "empty"),
    ]
    crawls = [
        make_crawl(1, 7),
        make_crawl(2, 7),
        make_crawl(3, 7),
        make_crawl(4, 7, delivers="csv"),
    ]
    expect(cards, [*rows, (9, None, 1, 0, 0, 1, 1, 0, "unlogged")], crawls=crawls)


def test_repeats_within_crawl(expect):
    cards = [
        card(1, 1),
        card(2, 1),
        card(3, 1, page_no=2),
        card(4, 2),
        card(5, 2, table_no=2),
        card(6, 3),
        card(7, 3),
    ]
    expect(
        [*cards, card(8, 3, crawl_id=2, slot=5)],
        [(1, 1, 2, 1, 2, True), (1, 2, 2, 1, 1, False)],
    )


def test_coverage_by_page_limit(expect):
    cards = [
        card(1, 1),
        card(1, 1),
        card(2, 1, crawl_id=2, page_no=2),
        card(3, 1, crawl_id=3, page_no=4),
    ]
    cards += [card(4, 2, page_no=4), card(5, 3, crawl_id=9), card(6, link="no id")]
    rows = [(1, 1, 1, 1 / 3, 0.25), (2, 1, 0, 1 / 3, 0.5), (4, 2, 2, 1.0, 1.0)]
    expect(cards, rows, crawls=[make_crawl(1, 7), make_crawl(2, 7), make_crawl(3, 8)])
