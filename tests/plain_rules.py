"""Row-by-row Python reference implementations of the listing rules, used to verify the Spark versions."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from decimal import ROUND_HALF_UP, Decimal

from lotline.schemas import CARD_FIELDS, REQUIRED_FIELDS


def is_complete(card: dict) -> bool:
    return all(card[name] is not None for name in REQUIRED_FIELDS)


def amount(price: str | None) -> Decimal | None:
    text = (price or "").replace("$", "").replace(",", "").strip()
    if not re.fullmatch(r"[0-9]{1,15}(\.[0-9]+)?", text):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def reference_raw_listing(card: dict) -> dict:
    types = [card["type_1"]] + (
        [card["type_2"]] if card["table_no"] == 2 and card["type_2"] is not None else []
    )
    broker = "No Broker" if card["broker_alt"] is None else card["broker_alt"]
    return (
        {name: value for name, value in card.items() if name not in CARD_FIELDS}
        | {
            name.title(): card[name]
            for name in ("title", "rooms", "price", "location", "link")
        }
        | {
            "Type": " ".join(types),
            "Broker": (
                "Multiple Sellers" if "MultipleSellers" in card["link"] else broker
            ),
        }
    )


def reference_cleaned_listing(raw_listing: dict) -> dict:
    broker = raw_listing["Broker"]
    listing_type = raw_listing["Type"]
    location = raw_listing["Location"] or ""
    # Strip these patterns from the broker name, in order.
    for pattern in (
        r"\s*-\s*.*$",
        r"\s*#\d+",
        r"\s*lic\.\s*\d+",
        "ExampleSite",
        r"\A\s+|\s+\Z",
    ):
        broker = broker and re.sub(pattern, "", broker)
    rooms_match = re.search(
        r"([0-9]+)\s+Cuartos.*\|\s*([0-9]+)\s+Baños", raw_listing["Rooms"] or ""
    )
    bedrooms, bathrooms = (
        count if count < 2**31 else 0
        for count in map(int, rooms_match.groups() if rooms_match else "00")
    )
    neighborhood, comma, city = location.partition(",")
    return raw_listing | {
        "Type": (
            listing_type[1:].lstrip()
            if listing_type and listing_type[0] == ","
            else listing_type
        ),
        "Location": location,
        "Broker": broker,
        "Bedrooms": bedrooms,
        "Bathrooms": bathrooms,
        "Neighborhood": neighborhood.strip(),
        "City": city.strip() if comma else None,
    }


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def reference_city_report(listings: Iterable[dict]) -> list[dict]:
    report = []
    for city, rows in group_rows(
        (row for row in listings if row["City"]), lambda row: row["City"]
    ).items():
        prices = [price for row in rows if (price := amount(row["Price"])) is not None]
        average_price = float(sum(prices) / len(prices)) if prices else None
        report.append(
            {"City": city, "properties_sold": len(rows), "average_price": average_price}
        )
    return report


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]
