"""Detect a saved page's encoding and decode it, as a browser does when there is no HTTP charset header.

A byte order mark (BOM) takes precedence, followed by the first ``meta`` declaration with a recognized label in the
first 1024 bytes. The fallback is UTF-8. Undecodable bytes are replaced with U+FFFD.
"""

import codecs
import re

PRESCAN_BYTES = 1024

_ENCODING_BY_BOM = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
# WHATWG Encoding Standard labels for the most common encodings.
_ENCODING_LABELS = {
    "utf-8": "unicode-1-1-utf-8 unicode11utf8 unicode20utf8 utf-8 utf8 x-unicode20utf8",
    "utf-16le": "csunicode iso-10646-ucs-2 ucs-2 unicode unicodefeff utf-16 utf-16le",
    "utf-16be": "unicodefffe utf-16be",
    "windows-1252": """ansi_x3.4-1968 ascii cp1252 cp819 csisolatin1 ibm819 iso-8859-1 iso-ir-100 iso8859-1 iso88591
        iso_8859-1 iso_8859-1:1987 l1 latin1 us-ascii windows-1252 x-cp1252 x-user-defined""",
}
# Other labels are resolved through Python's codec registry. Maps each codec name to the encoding browsers use.
_ENCODING_BY_CODEC = {
    **{
        f"iso8859-{number}": f"iso-8859-{number}"
        for number in (*range(2, 9), 10, *range(13, 17))
    },
    **{
        f"cp{number}": f"windows-{number}"
        for number in (874, 1250, 1251, *range(1253, 1259))
    },
    **{
        "iso8859-9": "windows-1254",
        "iso8859-11": "windows-874",
        "tis-620": "windows-874",
    },
    **{
        "cp866": "ibm866",
        "koi8-r": "koi8-r",
        "koi8-u": "koi8-u",
        "mac-roman": "macintosh",
    },
    **{
        "shift_jis": "shift_jis",
        "cp932": "shift_jis",
        "euc_jp": "euc-jp",
        "iso2022_jp": "iso-2022-jp",
    },
    **{
        "euc_kr": "euc-kr",
        "cp949": "euc-kr",
        "gb2312": "gbk",
        "gbk": "gbk",
        "gb18030": "gb18030",
        "big5": "big5",
    },
}
# Overrides for browser encodings that do not match a Python codec of the same name.
_CODEC_BY_ENCODING = {
    "windows-874": "cp874",
    "shift_jis": "cp932",
    "euc-kr": "cp949",
    "gbk": "gb18030",
    "big5": "big5hkscs",
}
# Browsers decode the five bytes that Windows leaves unassigned as control characters.
_WINDOWS_1252_TABLE = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(256)
)

_ATTRIBUTE_PATTERN = (
    r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_TAG_PATTERN = rf"<(?P<tag>meta(?=[\s/])|/?[a-z][^\s>]*+)(?P<attributes>(?:{_ATTRIBUTE_PATTERN})*+)[\s/]*(?P<end>>?)"
_MARKUP_PATTERN = re.compile(
    rf"<!(?=--).*?(?:-->|\Z)|{_TAG_PATTERN}|<[!/?][^>]*", re.ASCII | re.DOTALL
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s;]*))""", re.ASCII
)


def resolve_encoding_label(label: str) -> str | None:
    """The encoding that browsers mean by a label; ``ISO-8859-1`` is ``windows-1252``. ``None`` if they know none."""
    label = label.strip("\t\n\f\r ").lower()
    for encoding, labels in _ENCODING_LABELS.items():
        if label in labels.split():
            return encoding
    try:
        return _ENCODING_BY_CODEC.get(
            codecs.lookup(
                re.sub(r"^windows-(?=\d+$)", "cp", label.removeprefix("x-"))
            ).name
        )
    except (LookupError, ValueError):
        return None


def _find_declared_encoding(head: str) -> str | None:
    """Return the first valid ``meta`` encoding, ignoring declarations in comments or in other tags' attributes."""
    for markup in _MARKUP_PATTERN.finditer(head):
        if markup["tag"] == "meta" and markup["end"]:
            attribute_matches = re.findall(
                _ATTRIBUTE_PATTERN, markup["attributes"], re.ASCII
            )
            attributes = {
                name: "".join(value) for name, *value in reversed(attribute_matches)
            }
            label = attributes.get("charset")
            if label is None and attributes.get("http-equiv") == "content-type":
                label = next(
                    map(
                        "".join, _CHARSET_PATTERN.findall(attributes.get("content", ""))
                    ),
                    None,
                )
            if label and (encoding := resolve_encoding_label(label)):
                # The declaration was readable as single-byte text, so the page cannot actually be UTF-16.
                return "utf-8" if encoding.startswith("utf-16") else encoding
    return None


def decode_page(content: bytes, encoding: str | None = None) -> tuple[str, str]:
    """Return a page's encoding and decoded text. An explicit ``encoding`` overrides any BOM or ``meta`` declaration."""
    if encoding is None:
        bom = next(filter(content.startswith, _ENCODING_BY_BOM), b"")
        encoding = (
            _ENCODING_BY_BOM.get(bom)
            or _find_declared_encoding(
                content[:PRESCAN_BYTES].lower().decode("latin-1")
            )
            or "utf-8"
        )
        content = content[len(bom) :]
    if encoding == "windows-1252":
        return (
            encoding,
            codecs.charmap_decode(content, "strict", _WINDOWS_1252_TABLE)[0],
        )
    return encoding, content.decode(
        _CODEC_BY_ENCODING.get(encoding, encoding), "replace"
    )
