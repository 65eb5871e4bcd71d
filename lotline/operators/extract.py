"""Extract columns and listing cards from DataFrames of HTML pages.

Spark has no HTML parser, so this is the only step that processes rows in Python. Each page is parsed once,
in the task that scanned it, and its HTML is then dropped, so later shuffles only move extracted values.
Filter pushdown and column pruning do not work across this step, so filter and ``select`` pages first.
All transformations require ``url`` and ``html`` columns, keep every column except ``html``, and support streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotline.operators import markup
from lotline.operators.layout import SITE_LAYOUT, Field, PageLayout
from lotline.schemas import CARD_FIELDS, REQUIRED_FIELDS
from lotline.session import limit_python_batch_size

# Serialize the markup module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

PageReader = Callable[[markup.Page, str | None], object]

_CARD_SCHEMA = ", ".join(
    ["slot: int", "table_no: int", *(f"{name}: string" for name in CARD_FIELDS)]
)


def map_pages(pages: DataFrame, readers: Mapping[str, PageReader]) -> DataFrame:
    """Add one column per entry in ``readers``, keyed by ``"<name> <type>"``. All are null where ``html`` is null."""
    limit_python_batch_size(pages.sparkSession)
    added_schema = StructType.fromDDL(", ".join(readers))
    base_schema = pages.drop("html").schema
    base_cols = base_schema.names
    added_cols = added_schema.names
    arrow_type = to_arrow_type(added_schema)

    def parse_page(html: str | None, url: str | None) -> tuple:
        if html is None:
            return (None,) * len(readers)
        page = markup.Page(html)
        return tuple(reader(page, url) for reader in readers.values())

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                parse_page(html.as_py(), url.as_py())
                for html, url in zip(batch["html"], batch["url"])
            ]
            columns = (
                batch.select(base_cols).columns + pa.array(rows, arrow_type).flatten()
            )
            yield pa.RecordBatch.from_arrays(columns, base_cols + added_cols)

    return pages.mapInArrow(
        parse_batches, StructType(base_schema.fields + added_schema.fields)
    )


def field_reader(field: Field) -> PageReader:
    """Build a reader for a field whose path starts at the document root."""
    path = markup.compile_path(field.path)
    attribute = field.attribute
    return lambda page, url: markup.read_first(page.select(path), attribute, url)


def _sort_label_reader(layout: PageLayout) -> PageReader:
    path = markup.compile_path(layout.sort_menu)

    def read_sort_label(page: markup.Page, url: str | None) -> str | None:
        options = [
            option for menu in page.select(path)[:1] for option in menu.iter("option")
        ]
        selected = [option for option in options if "selected" in option.attrib]
        return markup.read_first(selected or options, None, url)

    return read_sort_label


def _card_slot_finder(layout: PageLayout) -> Callable[[markup.Page], Iterator[tuple]]:
    """Build a function that yields the slot, table number and elements of each card, in reading order."""
    table_paths = [markup.compile_path(table) for table in layout.tables]
    card_paths = [
        markup.compile_path(layout.card_path(slot))
        for slot in range(1, layout.slots + 1)
    ]

    def find_slots(page: markup.Page) -> Iterator[tuple]:
        table_bodies = [page.select(table_path) for table_path in table_paths]
        for slot, card_path in enumerate(card_paths, 1):
            for table_no, body in enumerate(table_bodies, 1):
                if card := markup.select(body, card_path):
                    yield slot, table_no, card

    return find_slots


def card_finder(layout: PageLayout, complete_only: bool = False) -> PageReader:
    """Build a reader that yields ``(element, (slot, table_no, *fields))`` for each card, in reading order."""
    find_slots = _card_slot_finder(layout)
    fields = [
        (markup.compile_path(field.path), field.attribute)
        for field in layout.fields.values()
    ]
    required_indices = [
        index
        for index, name in enumerate(layout.fields)
        if complete_only and name in REQUIRED_FIELDS
    ]

    def find_cards(page: markup.Page, url: str | None) -> Iterator[tuple]:
        for slot, table_no, card in find_slots(page):
            values = [
                markup.read_first(markup.select(card, path), attribute, url)
                for path, attribute in fields
            ]
            if all(values[index] is not None for index in required_indices):
                yield card[0], (slot, table_no, *values)

    return find_cards


def complete_card_finder(layout: PageLayout) -> Callable[[markup.Page], set]:
    """Build a function that returns the elements of complete cards. Fields are checked for presence, not extracted."""
    find_slots = _card_slot_finder(layout)
    required_fields = [layout.fields[name] for name in REQUIRED_FIELDS]
    fields = [
        (markup.compile_path(field.path), field.attribute) for field in required_fields
    ]

    def has_field(card: list, path: tuple, attribute: str | None) -> bool:
        matches = markup.select(card, path)
        return bool(matches) and (
            attribute is None or matches[0].get(attribute) is not None
        )

    return lambda page: {
        card[0]
        for _, _, card in find_slots(page)
        if all(has_field(card, *field) for field in fields)
    }


def _cards_reader(layout: PageLayout) -> PageReader:
    find_cards = card_finder(layout)
    return lambda page, url: [card for _, card in find_cards(page, url)]


def extract_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Add one string column per named field. Missing fields are null and empty fields are empty strings."""
    return map_pages(
        pages,
        {f"`{name}` string": field_reader(field) for name, field in fields.items()},
    )


def extract_text(pages: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add one column per named path, containing the text of the first matching element."""
    return extract_fields(pages, {name: Field(path) for name, path in paths.items()})


def extract_attribute(pages: DataFrame, path: str, attribute: str) -> DataFrame:
    """Extract an attribute of the first element at ``path`` into a column named after the attribute."""
    return extract_fields(pages, {attribute: Field(path, attribute)})


def extract_link(pages: DataFrame, path: str, output_col: str = "link") -> DataFrame:
    """Extract the ``href`` of the first element at ``path`` as an absolute URL."""
    return extract_fields(pages, {output_col: Field(path, "href")})


def read_result_pages(
    pages: DataFrame, *parts: str, layout: PageLayout = SITE_LAYOUT
) -> DataFrame:
    """Add the requested parts of each page as columns: ``next_url``, ``sort_label`` or the ``cards`` array.

    Requesting ``sort_label`` also adds ``is_newest_first``, which is never null.
    """
    part_specs = {
        "next_url": ("string", field_reader(Field(layout.next_link, "href"))),
        "sort_label": ("string", _sort_label_reader(layout)),
        "cards": (f"array<struct<{_CARD_SCHEMA}>>", _cards_reader(layout)),
    }
    parsed = map_pages(
        pages, {f"{part} {part_specs[part][0]}": part_specs[part][1] for part in parts}
    )
    if "sort_label" in parts:
        return parsed.withColumn(
            "is_newest_first", F.col("sort_label").eqNullSafe(layout.newest_first_label)
        )
    return parsed


def next_page_link(pages: DataFrame, layout: PageLayout = SITE_LAYOUT) -> DataFrame:
    """Add ``next_url``, which is null on the last page of a search."""
    return read_result_pages(pages, "next_url", layout=layout)


def page_sort_mode(pages: DataFrame, layout: PageLayout = SITE_LAYOUT) -> DataFrame:
    """Add ``sort_label``, the selected option of the sort menu, and ``is_newest_first``."""
    return read_result_pages(pages, "sort_label", layout=layout)


def explode_cards(pages: DataFrame, layout: PageLayout = SITE_LAYOUT) -> DataFrame:
    """Return one row per card, complete or not, with the page's other columns, ``slot``, ``table_no`` and fields."""
    passthrough_cols = pages.drop("url", "html").columns
    return read_result_pages(pages, "cards", layout=layout).select(
        *passthrough_cols, F.inline("cards")
    )


def read_with_layouts(pages: DataFrame, layouts: Mapping[str, PageLayout]) -> DataFrame:
    """Add the ``cards`` array, using for each slot and table the first ``layout`` that yields a complete card."""
    finders = {
        name: card_finder(layout, complete_only=True)
        for name, layout in layouts.items()
    }

    def parse_cards(page: markup.Page, url: str | None) -> list[tuple]:
        cards_by_position = {}
        for name, find_cards in finders.items():
            for _, card in find_cards(page, url):
                cards_by_position.setdefault(card[:2], (*card, name))
        return list(cards_by_position.values())

    return map_pages(
        pages, {f"cards array<struct<{_CARD_SCHEMA}, layout: string>>": parse_cards}
    )
