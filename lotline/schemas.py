"""Crawl table schemas and column lists shared across jobs."""

HEADERS_TYPE = "array<struct<name: string, value: string>>"

TABLE_SCHEMAS = {
    "listing_cards": """
        card_id bigint, crawl_id bigint, page_no int, slot int, table_no int,
        title string, rooms string, price string, type_1 string, type_2 string,
        location string, link string, broker_alt string,
        published_at timestamp, captured_at timestamp, received_at timestamp""",
    "result_pages": f"""
        capture_id bigint, crawl_id bigint, page_no int, url string, html string,
        headers {HEADERS_TYPE}, dom_modified string, captured_at timestamp""",
    "card_records": "record_id bigint, crawl_id bigint, payload string",
    "csv_exports": "export_id bigint, crawl_id bigint, saved_at timestamp, content string",
    "detail_probes": f"probe_id bigint, link string, requested_at timestamp, status int, headers {HEADERS_TYPE}",
    "crawls": "crawl_id bigint, search_id bigint, started_at timestamp, start_url string, delivers string",
    "search_areas": "city string, municipality string, region string",
    "pages": "page_id bigint, url string, html string",
}

# Destination table for each delivery format in the crawl log's ``delivers`` column.
TABLE_BY_DELIVERY_FORMAT = {
    "cards": "listing_cards",
    "pages": "result_pages",
    "records": "card_records",
    "csv": "csv_exports",
}

# Card position, in reading order: cards alternate between a page's two tables.
POSITION_COLUMNS = ("crawl_id", "page_no", "slot", "table_no")
POSITION_SCHEMA = "crawl_id bigint, page_no int, slot int, table_no int"

# Capture columns required for extraction.
CAPTURED_PAGE_COLUMNS = ("capture_id", "crawl_id", "page_no", "url", "html")

# Chronological sort keys, with the id as a tiebreaker.
CARD_ORDER = ("captured_at", "card_id")
CAPTURE_ORDER = ("captured_at", "capture_id")
PROBE_ORDER = ("requested_at", "probe_id")
CRAWL_ORDER = ("started_at", "crawl_id")

CARD_FIELDS = (
    "title",
    "rooms",
    "price",
    "type_1",
    "type_2",
    "location",
    "link",
    "broker_alt",
)
REQUIRED_FIELDS = ("title", "rooms", "price", "type_1", "location", "link")

BASIC_COLUMNS = ("Title", "Rooms", "Price", "Type", "Location", "Link")
RAW_COLUMNS = (*BASIC_COLUMNS, "Broker")
COUNT_COLUMNS = ("Bedrooms", "Bathrooms")
LISTING_COLUMNS = (*RAW_COLUMNS, *COUNT_COLUMNS, "Neighborhood", "City")
LISTING_SCHEMA = ", ".join(
    f"{name} {'int' if name in COUNT_COLUMNS else 'string'}" for name in LISTING_COLUMNS
)

# Listing columns required for the city report.
REPORT_COLUMNS = ("Price", "City")

# The property types that the site offers.
APARTMENT_TYPES = ("Apartamento", "Apt/WalkUp")
HOME_TYPES = ("Casa", *APARTMENT_TYPES, "MultiFamiliar")
LAND_TYPES = ("Solar", "Finca")
PROPERTY_TYPES = (*HOME_TYPES, *LAND_TYPES, "Comercial")
