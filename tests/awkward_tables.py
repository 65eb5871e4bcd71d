"""Small edge-case crawl tables with ties, duplicates, boundary values and deliberately malformed text.

All data is synthetic and skewed: one listing, one crawl and one location each account for about a
third of the cards.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from lotline.schemas import CARD_FIELDS
from tests.site_pages import (
    PRICE_ASCENDING_LABEL,
    ERROR_PAGE,
    NEWEST_FIRST_LABEL,
    make_capture,
    page_url,
    to_tag_soup,
)
from tests.support import SITE_URL, ad_link, at, card

REGIONS = {
    "Norte": ["Peñón", "Peñón - Río", "Loma", "Lima"],
    "Sur": ["Vega Baja", "Úr", "Sinads"],
}
AREAS = [
    {"city": city, "municipality": city.split(" - ")[0], "region": region}
    for region, cities in REGIONS.items()
    for city in cities
]

TITLES = [
    "Casa con patio y vista al mar",
    "  CASA CON PATIO Y VISTA AL MAR ",
    "Finca 2.5 cuerdas junto al río",
    "Solar 1,250 M² llano, 3 cds",
    "Solar 0 m2",
    'Dice "hola", \\ y\nadiós \N{HOUSE BUILDING}',
    "Urge vender <casa> & solar " * 60,
    "NA",
    "",
]
ROOMS = [
    ">=6 Cuartos | 4 Baños",
    "3 Cuartos | 2 1/2 Baños",
    "2 CUARTOS | >=1.5 BAÑOS",
    "3 Cuartos\n| 2 Baños",
    "99999999999 Cuartos | 2 Baños",
    ">=100 Cuartos",
    "007 Baños",
    "",
]
PRICES = [
    "$0",
    "$1",
    "$99,999,999",
    "$95,000",
    "$50,000",
    "$200,000",
    " $ 100,000.004 ",
    "99999.995",
    "$10,000",
]
BAD_PRICES = [
    "",
    "$",
    "NaN",
    "12d",
    "$150K",
    "$1.500.000",
    "$5 - $9",
    "1234567890123456",
    "-5",
    "1e3",
    "5.",
]
TYPES = [
    "Solar",
    ", Finca",
    " , Apartamento ",
    ",Apt/WalkUp",
    ", MultiFamiliar",
    "Comercial",
    "casa",
    ", ",
    "",
]
LOCATIONS = [
    "Sector-Bajo , Peñón",
    "Barrio-Sur,Peñón",
    "Barrio-Este , Peñón",
    " , Peñón",
    "Barrio-Alto , Peñón - Río",
    "Barrio-Alto , PENON",
    "Barrio-Alto , Pen\N{COMBINING TILDE}ón",
    "Barrio-Uno , Lama",
    "Barrio-Uno , Vega Bajaxx",
    "Barrio-Uno , ega Bja",
    "Barrio-Uno , Vega Alta",
    "Barrio-Dos , Loma, Norte",
    "Barrio-Dos , NA",
    "Sector-Sin Ciudad",
    "Sector-Vacío , ",
    "",
]
BROKERS = [
    "Sol Realty",
    "SOL REALTY - Norte",
    "Sol Realty #12 y #34",
    "Sol Realti lic. 77",
    "Sal Realti Lic. C-77",
    "Sal Reálti lic. #77",
    "Sal Reálti s",
    "Sal Reáltis",
    "Ruiz-Vega Homes",
    "Ruiz",
    "Ruis",
    "Casas de de Oro",
    "- nadie",
]
HTTP_DATES = [
    "Mon, 01 Jan 2024 09:30:00 GMT",
    " Fri, 29 Feb 2024 23:59:59 GMT\xa0",
    "Wed, 31 Dec 2025 00:00:01 GMT",
    "Thu, 30 Feb 2024 10:00:00 GMT",
    "Mon, 1 Jan 2024 09:30:00 GMT",
    "Mon, 01 JAN 2024 09:30:00 GMT",
    "Mon, 01 Jan 2024 24:00:00 GMT",
    "Mon, 01 Jan 2024 09:30:00 UTC",
    "0",
    None,
]
BROWSER_DATES = [
    "03/10/2024 02:30:00",
    "01/02/2024 03:04:05",
    "25/01/2024 08:00:00",
    "1/2/2024 03:04:05",
    "",
    None,
]


def _generate_card_fields(
    rng: Random, listing_id: int, null_rate: float = 0.02
) -> dict:
    def sample_value(default: str, alternatives: list[str], default_rate: float) -> str:
        return default if rng.random() < default_rate else rng.choice(alternatives)

    edge_case_links = [
        f"{SITE_URL}/MultipleSellers.asp?ID={listing_id}&copy=1",
        f"{SITE_URL}/multiplesellers.asp?ID=00{listing_id}#fotos",
        f"{SITE_URL}/Detail.asp?ID=&from=?ID=5",
        f"{SITE_URL}/Detail.asp?ID={'9' * 18}",
        f"{SITE_URL}/Detail.asp?ID={'1' * 19}",
        f"{SITE_URL}/Promo.asp",
    ]
    fields = {
        "title": rng.choice(TITLES),
        "rooms": sample_value("3 Cuartos | 2 Baños", ROOMS, 0.7),
        "price": sample_value(
            f"${rng.randrange(90, 130)},000", PRICES + BAD_PRICES, 0.7
        ),
        "type_1": sample_value(", Casa", TYPES, 0.6),
        "type_2": sample_value("", ["Repo", " Repo ", "repo"], 0.6),
        "location": sample_value("Barrio-Alto , Peñón", LOCATIONS, 0.35),
        "link": sample_value(ad_link(listing_id), edge_case_links, 0.9),
        "broker_alt": sample_value(
            f"ExampleSite Alto de {rng.choice(BROKERS)}",
            ["", "ExampleSite", "x de A-b\nc"],
            0.9,
        ),
    }
    return {
        name: None if rng.random() < null_rate else value
        for name, value in fields.items()
    }


def _random_timestamp(rng: Random):
    """Sample a timestamp from a coarse grid, so that many values tie or fall exactly on a boundary."""
    seconds = rng.choice([0, 0, 0.5, 120, 240.000001, 360, 3600, 3600.5, 86399.999999])
    return at(
        days=rng.choice([-1, 0, 1, 6, 7, 29, 30, 31, 40, 41, 68, 69]), seconds=seconds
    )


def _generate_cards(rng: Random) -> list[dict]:
    cards, fields_by_listing = [], {}
    for card_id in range(1, 901):
        listing_id = 1 if rng.random() < 0.33 else rng.randrange(2, 260)
        fields = fields_by_listing.setdefault(
            listing_id, _generate_card_fields(rng, listing_id)
        )
        if rng.random() < 0.4:
            fields = _generate_card_fields(rng, listing_id)
        captured_at = _random_timestamp(rng)
        delay = rng.choice(
            [1, 1, 1, -30, 3600, 3600.001, 172800, 172800.001, 40 * 86400]
        )
        position = {
            "crawl_id": 1 if rng.random() < 0.33 else rng.randrange(2, 24),
            "page_no": (
                rng.choice([0, 1, 1, 1, 2, 2, 3, 3, 4, 4]) if rng.random() < 0.98 else 9
            ),
            "slot": rng.randint(1, 3),
            "table_no": rng.randint(1, 2),
        }
        timestamps = {
            "published_at": rng.choice([None, _random_timestamp(rng)]),
            "captured_at": captured_at,
            "received_at": captured_at + timedelta(seconds=delay),
        }
        cards.append(card(card_id, **fields, **position, **timestamps))
    unicode_whitespace_fields = {
        "rooms": "4\xa0Cuartos\r|\N{EM SPACE}1\xa0Baños",
        "price": "\N{IDEOGRAPHIC SPACE}$120,000\n",
        "type_1": ",\xa0Casa\x85",
        "location": "\tBarrio-Alto\xa0,\N{LINE SEPARATOR}Peñón\N{NARROW NO-BREAK SPACE}",
    }
    cards.append(card(1000, 1000, **unicode_whitespace_fields))
    # With nine equal amounts, the tenth is exactly three standard deviations from the mean and must be retained.
    cards += [
        card(n, n, location="Uno , Loma", price="$77,777" if n > 1001 else "$77,778")
        for n in range(1001, 1011)
    ]
    return cards + rng.choices(cards, k=40) + [cards[-1]] * 30


def _generate_probes(rng: Random) -> list[dict]:
    def make_probe(listing_id: int, status: int | None, redirect_id: int) -> dict:
        headers = [
            {"name": None, "value": "x"},
            {
                "name": rng.choice(["Last-Modified", "last-modified", "Date"]),
                "value": rng.choice(HTTP_DATES),
            },
            {"name": "LAST-MODIFIED", "value": HTTP_DATES[0]},
            {
                "name": rng.choice(["Location", "location"]),
                "value": f"/Detail.asp?ID={redirect_id or ''}",
            },
        ]
        return {
            "link": ad_link(listing_id),
            "requested_at": _random_timestamp(rng),
            "status": status,
            "headers": headers,
        }

    statuses = [200, 200, 200, 301, 302, 404, 404, 410, 503, None]
    probes = [
        make_probe(
            1 if rng.random() < 0.33 else rng.randrange(2, 90),
            rng.choice(statuses),
            rng.randrange(90),
        )
        for _ in range(330)
    ]
    probes += [make_probe(n, 301, n + 1) for n in range(2000, 2019)]
    probes += [
        make_probe(n, 302, redirect_id)
        for n, redirect_id in {
            3000: 3001,
            3001: 3002,
            3002: 3003,
            3003: 3001,
            7: 7,
        }.items()
    ]
    probes += [make_probe(n, 301, 2015) for n in range(4000, 4010)]
    probes += [
        make_probe(5, 301, 6) | {"headers": None},
        make_probe(5, 404, 6) | {"link": f"{SITE_URL}/Promo.asp", "headers": []},
    ]
    probes = [row | {"probe_id": probe_id} for probe_id, row in enumerate(probes)]
    return probes + rng.choices(probes, k=20)


def _generate_captures(rng: Random) -> list[dict]:
    def generate_page_cards(slots: range, null_rate: float) -> list[dict]:
        return [
            _generate_card_fields(rng, rng.randrange(1, 260), null_rate)
            | {"slot": slot, "table_no": table_no}
            for slot in slots
            for table_no in (1, 2)
        ]

    captures = []

    def add_capture(
        crawl_id: int, page_no: int, cards: list[dict], **overrides
    ) -> None:
        metadata = {
            "captured_at": _random_timestamp(rng),
            "dom_modified": rng.choice(BROWSER_DATES),
            "headers": rng.choice(
                [None]
                + [[{"name": "last-Modified", "value": date}] for date in HTTP_DATES]
            ),
        }
        row = make_capture(
            len(captures), crawl_id, page_no, cards, **metadata | overrides
        )
        captures.append(
            row | {"html": to_tag_soup(row["html"])}
            if row["html"] and crawl_id % 2
            else row
        )

    for _ in range(70):
        crawl_id, page_no = rng.randrange(100, 115), rng.choice(
            [0, 1, 1, 1, 2, 2, 3, 3, 4]
        )
        if rng.random() < 0.12:
            add_capture(
                crawl_id,
                page_no,
                [],
                html=rng.choice([None, "", ERROR_PAGE]),
                next_url=None,
                sort_label=None,
            )
            continue
        next_url = rng.choice([None, page_url(1), *[page_url(page_no + 1)] * 6])
        sort_label = rng.choice([PRICE_ASCENDING_LABEL, *[NEWEST_FIRST_LABEL] * 4])
        add_capture(
            crawl_id,
            page_no,
            generate_page_cards(range(1, 17, 5), 0.05),
            next_url=next_url,
            sort_label=sort_label,
        )
    for crawl_id in (115, 116, 117):
        full_page_cards = generate_page_cards(range(1, 16), 0)
        for row in rng.sample(full_page_cards, 12):
            row[
                rng.choice(["type_2", "broker_alt"] if crawl_id < 117 else CARD_FIELDS)
            ] = None
        add_capture(crawl_id, 1, full_page_cards)
    for page_no in range(1, 20):
        add_capture(
            118, page_no, [], next_url=page_url(page_no + 1 if page_no < 19 else 12)
        )
    return captures + rng.choices(captures, k=8)


def _generate_crawls(rng: Random) -> list[dict]:
    def make_crawl(crawl_id: int, delivery_format: str) -> dict:
        return {
            "crawl_id": crawl_id,
            "search_id": rng.randrange(4),
            "started_at": at(days=99 if crawl_id == 118 else rng.randrange(4)),
            "start_url": None if crawl_id == 103 else page_url(1),
            "delivers": delivery_format,
        }

    card_crawls = [
        make_crawl(n, "csv" if n in (5, 25) else "cards")
        for n in range(1, 26)
        if n != 7
    ]
    return card_crawls + [make_crawl(n, "pages") for n in range(101, 120)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each table, keyed by table name."""
    rng = Random(seed)
    return {
        "listing_cards": _generate_cards(rng),
        "detail_probes": _generate_probes(rng),
        "result_pages": _generate_captures(rng),
        "crawls": _generate_crawls(rng),
        "search_areas": AREAS,
    }
