"""Selectors for search result pages. Supporting another site or new markup only requires a new ``PageLayout``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from lotline.operators.markup import compile_path

SITE_NAME = "ExampleSite"


class LayoutError(ValueError):
    """Raised when a page layout definition is invalid."""


@dataclass(frozen=True)
class Field:
    """Selector for the text or ``attribute`` of the first element at ``path``. An ``href`` resolves to an absolute URL.

    See ``lotline.operators.markup.compile_path`` for the path syntax.
    """

    path: str
    attribute: str | None = None

    @classmethod
    def parse(cls, selector: str) -> Field:
        """Parse a selector of the form ``path`` or ``path@attribute``."""
        path, _, attribute = selector.partition("@")
        return cls(path, attribute or None)


# Selectors for the site's markup: the table cell containing the results, and the fields within a card.
_RESULTS_PATH = "#listing/table/tbody/tr/td/table/tbody/tr[2]/td"
_CARD_FIELDS = {
    "title": Field("tr[1]/td/a/div/span"),
    "rooms": Field("tr[2]/td[1]/div[1]/span"),
    "price": Field("tr[2]/td[1]/div[2]/span[2]/font"),
    "type_1": Field("tr[2]/td[1]/div[2]/span[4]"),
    "type_2": Field("tr[2]/td[1]/div[2]/span[5]"),
    "location": Field("tr[3]/td"),
    "link": Field("tr[1]/td/a", "href"),
    "broker_alt": Field("tr[2]/td[2]/center/a/img", "alt"),
}


@dataclass(frozen=True)
class PageLayout:
    """Selectors describing the HTML structure of a result page.

    Each path in ``tables`` selects an element whose first ``slots`` children, with tag ``row``, each contain one card.
    ``card`` is the path from a row to its card, and the paths in ``fields`` are relative to the card.
    """

    tables: Sequence[str] = (
        f"{_RESULTS_PATH}/div/div[2]/table[1]/tbody",
        f"{_RESULTS_PATH}/div/div[2]/table[3]/tbody",
    )
    row: str = "tr"
    slots: int = 15
    card: str = (
        "td/div.dv-classified-row.dv-classified-row-v2/table/tbody/tr/td[2]/table/tbody"
    )
    fields: Mapping[str, Field] = field(default_factory=_CARD_FIELDS.copy)
    next_link: str = _RESULTS_PATH + "/table{5}/tbody/tr{1}/td{3}/div/a"
    sort_menu: str = "#jumpMenu"
    newest_first_label: str = "Ultimos Publicados (Más Recientes Primeros)"

    def __post_init__(self) -> None:
        if type(self.slots) is not int or self.slots < 1:
            raise LayoutError(
                f"slots must be a positive whole number, not {self.slots!r}."
            )
        if isinstance(self.tables, str) or not self.tables:
            raise LayoutError("tables must be a list of paths.")
        if list(self.fields) != list(_CARD_FIELDS):
            raise LayoutError(f"The fields must be {', '.join(_CARD_FIELDS)}.")
        for path in (*self.tables, self.next_link, self.sort_menu):
            compile_path(path)
        for card_field in self.fields.values():
            compile_path(f"{self.card_path(1)}/{card_field.path}".removesuffix("/"))

    def card_path(self, slot: int) -> str:
        """Return the path to the card in ``slot``, relative to its table."""
        return "/".join([f"{self.row}[{slot}]", self.card]).removesuffix("/")

    @property
    def cards_per_page(self) -> int:
        """The number of cards on a full page."""
        return len(self.tables) * self.slots


SITE_LAYOUT = PageLayout()
# Known versions of the site's markup, oldest first.
KNOWN_LAYOUTS = {
    "original": SITE_LAYOUT,
    "new_class": replace(
        SITE_LAYOUT, card=SITE_LAYOUT.card.replace("row-v2", "row-v3")
    ),
    "new_price": replace(
        SITE_LAYOUT,
        fields=_CARD_FIELDS | {"price": Field("tr[2]/td[1]/div[2]/span[2]/strong")},
    ),
}
