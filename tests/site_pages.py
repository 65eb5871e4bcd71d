"""Builders for synthetic result pages in the site's HTML markup.

The markup is handwritten rather than derived from the page layout, so the tests catch incorrect element paths.
"""

from __future__ import annotations

import re
from html import escape

from tests.support import SITE_URL, at

NEWEST_FIRST_LABEL = "Ultimos Publicados (Más Recientes Primeros)"
PRICE_ASCENDING_LABEL = "Precio ascendente"
ERROR_PAGE = (
    "<html><head><title>Espere</title></head><body><p>Vuelva luego.</body></html>"
)


def _escape_text(text: str) -> str:
    """Escape text as HTML so that it renders verbatim, including leading, trailing and repeated spaces."""
    return (
        re.sub(r"(?m)^ | $|(?<= ) ", "&nbsp;", escape(text))
        .replace("\n", "<br>")
        .replace("ñ", "&ntilde;")
    )


def _render_element(tag: str, text: str | None, default: str = "") -> str:
    return default if text is None else f"<{tag}>{_escape_text(text)}</{tag}>"


def _render_card_row(card: dict | None) -> str:
    if card is None:
        return (
            '<tr><td><div class="dv-classified-row"><p>Anúnciese aquí</div></td></tr>'
        )
    href = (
        ""
        if card["link"] is None
        else f' href="{escape(card["link"].removeprefix(SITE_URL))}"'
    )
    logo = (
        ""
        if card["broker_alt"] is None
        else f'<a href="/f"><img alt="{escape(card["broker_alt"])}"></a>'
    )
    return f"""
        <tr><td><div class="dv-classified-row-v2 starred dv-classified-row"><table><tbody><tr>
          <td><img src="p.jpg" alt="foto"></td>
          <td><table><tbody>
            <tr><td><a{href}><div>{_render_element("span", card["title"])}</div></a></td></tr>
            <tr>
              <td>
                <div>{_render_element("span", card["rooms"])}</div>
                <div><img src="t.png"><span>{_render_element("font", card["price"])}</span><span></span>
                  {_render_element("span", card["type_1"], "<i></i>")}{_render_element("span", card["type_2"])}</div>
              </td>
              <td><center>{logo}</center></td>
            </tr>
            <tr>{_render_element("td", card["location"])}</tr>
          </tbody></table></td>
        </tr></tbody></table></div></td></tr>"""


def render_result_page(
    cards: list[dict], next_url: str | None = None, sort_label: str = NEWEST_FIRST_LABEL
) -> str:
    """Render a page with each card at its ``slot`` and ``table_no``, filling empty slots with ad banners."""
    cards_by_position = {(card["table_no"], card["slot"]): card for card in cards}
    slots = range(1, max((card["slot"] for card in cards), default=0) + 1)
    first_table, second_table = (
        "".join(
            _render_card_row(cards_by_position.get((table_no, slot))) for slot in slots
        )
        for table_no in (1, 2)
    )
    selected = " selected" if sort_label == NEWEST_FIRST_LABEL else ""
    next_link = (
        ""
        if next_url is None
        else f'<a href="{escape(next_url.removeprefix(SITE_URL))}">Siguiente</a>'
    )
    return f"""<!DOCTYPE html><html><head><script>var decoy = '<div id="listing"><table>';</script></head><body>
      <div id="listing"><table><tbody><tr><td><table><tbody><tr><td>Resultados</td></tr><tr><td>
        <table><tbody><tr><td><h1>Inmuebles</h1></td></tr></tbody></table>
        <table><tbody><tr><td><select id="jumpMenu">
          <option value="1">{PRICE_ASCENDING_LABEL}</option><option value="7"{selected}>{NEWEST_FIRST_LABEL}</option>
        </select></td></tr></tbody></table>
        <table><tbody><tr><td></td><td></td><td><div><a href="/Help.asp">Ayuda</a></div></td></tr></tbody></table>
        <div><div>Página</div><div>
          <table><tbody>{first_table}</tbody></table><hr><table><tbody>{second_table}</tbody></table>
        </div></div>
        <table><tbody><tr><td><p>Los precios pueden cambiar.</td></tr></tbody></table>
        <table><tbody><tr><td></td><td></td><td><div>{next_link}</div></td></tr></tbody></table>
      </td></tr></tbody></table></td></tr></tbody></table></div></body></html>"""


def to_tag_soup(html: str) -> str:
    """Drop optional tags and uppercase some names without changing how a browser parses the page."""
    html = re.sub(r"</?tbody>|</(?:td|tr|option|body|html)>", "", html)
    return (
        html.replace("<tr>", "<TR>")
        .replace("font>", "FONT>")
        .replace(" href=", " HREF=")
    )


def page_url(page_no: int) -> str:
    return f"{SITE_URL}/homes/Results.asp?q=1&page={page_no}"


def make_capture(
    capture_id: int, crawl_id: int, page_no: int, cards: list[dict], **changes
) -> dict:
    """Build a ``result_pages`` row that also includes the rendered ``cards``, ``next_url`` and ``sort_label``."""
    row = {
        "capture_id": capture_id,
        "crawl_id": crawl_id,
        "page_no": page_no,
        "url": page_url(page_no),
        "captured_at": at(seconds=capture_id),
        "cards": cards,
        "next_url": page_url(page_no + 1),
        "sort_label": NEWEST_FIRST_LABEL,
    } | changes
    return {
        "html": render_result_page(row["cards"], row["next_url"], row["sort_label"])
    } | row
