"""Tests for decoding saved pages in encodings other than UTF-8. The malformed byte sequences are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.operators.listings import pages_to_listings
from lotline.plans.scrape import mixed_encoding_scrape
from lotline.schemas import LISTING_COLUMNS
from lotline.sources.page_encodings import decode_page
from lotline.sources.page_files import read_pages
from tests.site_pages import render_result_page
from tests.support import SITE_URL, ad_link, card

WINDOWS_1252_META_TAG = '<meta charset="windows-1252">'
PAGE = render_result_page([card(1, title="Casa “Ñandú” €")]).replace("&ntilde;", "ñ")
ENCODED_PAGES = [
    ("utf-8", PAGE.encode()),
    ("utf-8", (WINDOWS_1252_META_TAG + PAGE).encode("utf-8-sig")),
    ("utf-16le", f"\ufeff{WINDOWS_1252_META_TAG}{PAGE}".encode("utf-16-le")),
    ("utf-16be", f"\ufeff{PAGE}".encode("utf-16-be")),
    ("windows-1252", (WINDOWS_1252_META_TAG + PAGE).encode("cp1252")),
    ("gb18030", f"<meta charset=GB18030>{PAGE}".encode("gb18030")),
]


@pytest.mark.parametrize(
    ("head", "encoding"),
    [
        ("", "utf-8"),
        ("<META CharSet = ' Latin1 '/>", "windows-1252"),
        ("<meta/charset=us-ascii>", "windows-1252"),
        (
            '<meta content="text/html; charset=ISO-8859-1;" http-equiv=Content-Type>',
            "windows-1252",
        ),
        ("<meta http-equiv='content-type' content='charset=\"x-sjis\"'>", "shift_jis"),
        ('<meta content="text/html; charset=latin1">', "utf-8"),
        (
            '<meta http-equiv=content-type content="charset=latin2" charset=koi8-r charset=latin1>',
            "koi8-r",
        ),
        (
            "<meta charset=rot13><meta charset=utf-7><meta charset=latin5><meta charset=latin2>",
            "windows-1254",
        ),
        ("<meta charset=utf-16><meta charset=latin1>", "utf-8"),
        (
            f"<!-- > {WINDOWS_1252_META_TAG} --><p title='>{WINDOWS_1252_META_TAG}'><metal charset=latin1>",
            "utf-8",
        ),
        (f"<!-->{WINDOWS_1252_META_TAG}", "windows-1252"),
        (WINDOWS_1252_META_TAG.rjust(1024), "windows-1252"),
        (WINDOWS_1252_META_TAG.rjust(1025), "utf-8"),
    ],
)
def test_decode_page_uses_first_valid_charset_declaration(head, encoding):
    assert decode_page(head.encode()) == (encoding, head)


def test_invalid_bytes_are_replaced_and_explicit_encoding_overrides_meta_tag():
    assert decode_page(b"Ba\xf1os") == ("utf-8", "Ba\ufffdos")
    assert decode_page(b"\xff\xfea\x00\x00\xd8b\x00c") == ("utf-16le", "a\ufffdb\ufffd")
    assert (
        decode_page(WINDOWS_1252_META_TAG.encode() + b"\x80\x81")[1]
        == WINDOWS_1252_META_TAG + "€\x81"
    )
    assert decode_page(f"{WINDOWS_1252_META_TAG}ñ".encode(), "utf-8") == (
        "utf-8",
        f"{WINDOWS_1252_META_TAG}ñ",
    )


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"<meta ", b"charset=", b">", b'"', b"big5", b"\xff\xfe"])
    )
)
def test_arbitrary_bytes_decode_to_valid_unicode(parts):
    decode_page(b"".join(parts))[1].encode()


def test_listings_are_identical_across_encodings(spark, tmp_path):
    for page_no, (_, content) in enumerate(ENCODED_PAGES):
        path = (
            tmp_path
            / "in"
            / "crawl_id=1"
            / f"page_no={page_no}"
            / f"{page_no - 1}.html"
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
    for _ in range(2):
        listings = mixed_encoding_scrape(
            spark, f"{tmp_path}/in", SITE_URL, f"{tmp_path}/out"
        ).collect()
    assert sorted((row.capture_id, row.encoding) for row in listings) == [
        *enumerate((name for name, _ in ENCODED_PAGES), -1)
    ]
    page_listings = pages_to_listings(
        read_pages(spark, f"{tmp_path}/in", "html", SITE_URL)
    ).collect()
    assert len(
        {row[-len(LISTING_COLUMNS) :] for row in listings + page_listings}
    ) == 1 and len(page_listings) == len(ENCODED_PAGES)
    assert (listings[0].Title, listings[0].Bathrooms, listings[0].Link) == (
        "Casa “Ñandú” €",
        2,
        ad_link(1),
    )


def test_empty_folder_returns_no_listings(spark, tmp_path):
    assert mixed_encoding_scrape(spark, str(tmp_path), SITE_URL).collect() == []
