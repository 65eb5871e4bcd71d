"""Parse a single HTML page into an element tree and extract values by path.

Paths use child positions, so the tree must match the DOM a browser builds: implied ``tbody`` elements are
inserted, unclosed elements are closed, and invalid content is moved out of tables (foster parenting).
Misnested formatting tags, which a browser would clone, are left as written.
"""

from __future__ import annotations

import re
from collections.abc import Container
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, SubElement

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (   # A tag. Those whose content is no markup take it along.
            /[a-z]++>
          | (?i:(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}>(?:[^<]++|<(?!/\2[\s/>]))*+)
          | /?[A-Za-z][^\s/>]*+(?:>|{_ATTRIBUTES_PATTERN}>)
        )
      | !--(?:-?>|.*?(?:--!?>|\Z))  # A comment.
      | /?[A-Za-z].*                # A tag that is cut off.
      | [!?/][^>]*>?                # A declaration.
    )""",
    re.DOTALL | re.ASCII | re.VERBOSE,
)
_TAG_PATTERN = re.compile(
    rf"(/?)([^\s/>]++)({_ATTRIBUTES_PATTERN})>(.*)", re.DOTALL | re.ASCII
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)")
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")
_WHITESPACE = " \t\n\r\f"
# Matches any run of whitespace except a single space, which is already collapsed.
_WHITESPACE_PATTERN = re.compile(f"[\t\n\r\f][{_WHITESPACE}]*| [{_WHITESPACE}]+")
_PATH_STEP_PATTERN = re.compile(
    r"([a-z][a-z0-9-]*)((?:\.[\w-]+)*)(?:\[([1-9]\d*)\]|\{([1-9]\d*)\})?"
)
_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)

# Tag categories from the tree construction rules of the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = set("base link meta noscript script style title".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form "
    "header hr li main menu nav ol p pre section summary table ul".split()
)
# Self-closing syntax (``<tag/>``) only closes an element within these tags.
_FOREIGN_TAGS = ("svg", "math")
_TABLE_SECTION_TAGS = ("tbody", "thead", "tfoot")
_TABLE_STRUCTURE_TAGS = {"table", *_TABLE_SECTION_TAGS, "tr"}
_SCOPE_TAGS = {"table", "td", "th", "caption"}
_INLINE_SCOPE_TAGS = _SCOPE_TAGS | _BLOCK_TAGS
# Maps each table part to its required ancestors below the table. A missing level is filled with its first tag.
_TABLE_PARTS = {
    **dict.fromkeys([*_TABLE_SECTION_TAGS, "caption", "colgroup"], ()),
    **dict.fromkeys(["td", "th"], (_TABLE_SECTION_TAGS, ("tr",))),
    "tr": (_TABLE_SECTION_TAGS,),
    "col": (("colgroup",),),
}
_ALLOWED_TABLE_CHILDREN = {*_TABLE_PARTS, "script", "style", "form"}
# Start tags that implicitly close an open element, mapped to (tags to close, scope boundary tags).
_LIST_ITEM_SCOPE_TAGS = _INLINE_SCOPE_TAGS - {"address", "div", "p"}
_IMPLICIT_CLOSE_RULES = {
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "a": ({"a"}, _INLINE_SCOPE_TAGS),
    "option": ({"option"}, _INLINE_SCOPE_TAGS),
    "optgroup": ({"optgroup"}, _INLINE_SCOPE_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
}
# Child and parent combinations unaffected by the rules above. They make up most of a page and skip the checks.
_FAST_PATH_PARENTS = {
    "tbody": {"table"},
    "tr": {"tbody"},
    "td": {"tr"},
    **dict.fromkeys(["div", "center", "a"], {"td", "div", "center"}),
    **dict.fromkeys(["span", "font"], {"td", "div", "span"}),
}
# Matches the browser nesting limit; deeper elements become siblings.
_MAX_DEPTH = 512
# Placeholder for ``br`` until whitespace has been collapsed. Browsers strip this character from text.
_LINE_BREAK = "\0"


def _decode_entities(text: str) -> str:
    text = text.replace(_LINE_BREAK, "")
    return (
        unescape(_OVERLONG_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value, leaving query parameters such as ``&copy=1`` unchanged."""
    return (
        _decode_entities(match[0])
        if match[1][0] == "#" or match[1] in html5
        else match[0]
    )


def _parse_tag(token: str) -> tuple:
    """Parse a tag token into ``(is_end_tag, tag, attributes, visible_text, fast_path_parents)``."""
    slash, name, raw_attributes, raw_text = _TAG_PATTERN.match(token).groups()
    tag, attributes = name.lower(), {}
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
        raw_attributes
    ):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            key.lower(),
            (
                _ENTITY_PATTERN.sub(_decode_attribute_entity, value)
                if "&" in value
                else value
            ),
        )
    visible_text = _decode_entities(raw_text) if tag in ("title", "textarea") else ""
    fast_path_parents = () if "id" in attributes else _FAST_PATH_PARENTS.get(tag, ())
    return bool(slash), tag, attributes, visible_text, fast_path_parents


class Page:
    """A parsed HTML page. Any input produces an element tree, including truncated or malformed HTML."""

    def __init__(self, html: str):
        self.document = Element("")
        root = SubElement(self.document, "html")
        self._frame = {
            "html": root,
            "head": SubElement(root, "head"),
            "body": SubElement(root, "body"),
        }
        self._open = [self.document, root, self._frame["body"]]
        self._with_id = list(self._frame.values())
        self._in_head = True
        self._read(_MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}")))

    def select(self, path: tuple) -> list[Element]:
        """Return all elements matching a compiled path that starts at ``#id`` or ``html``, in document order."""
        if path and isinstance(path[0], str):
            return select(
                [element for element in self._with_id if element.get("id") == path[0]],
                path[1:],
            )
        return select([self.document], path)

    def _read(self, tokens: list[str | None]) -> None:
        stack, cache = self._open, {}
        self._text(tokens[0])
        for token, text in zip(tokens[1::3], tokens[3::3]):
            if token:
                is_end_tag, tag, attributes, visible_text, fast_path_parents = (
                    cache.get(token) or cache.setdefault(token, _parse_tag(token))
                )
                parent = stack[-1]
                if is_end_tag and tag == parent.tag != "body":
                    stack.pop()
                elif is_end_tag:
                    self._end(tag)
                elif parent.tag in fast_path_parents and len(stack) < _MAX_DEPTH:
                    stack.append(
                        SubElement(parent, tag, attributes)
                        if attributes
                        else SubElement(parent, tag)
                    )
                elif (
                    element := self._start(tag, attributes)
                ) is not None and visible_text:
                    element.text = visible_text
                elif (
                    token.endswith("/>")
                    and element is stack[-1]
                    and self._depth(_FOREIGN_TAGS, _INLINE_SCOPE_TAGS)
                ):
                    stack.pop()
            if text:
                self._text(text)

    def _start(self, tag: str, attributes: dict[str, str]) -> Element | None:
        if tag in _TABLE_PARTS:
            return self._add(tag, attributes) if self._make_room_in_table(tag) else None
        if tag in self._frame:
            self._frame[tag].attrib = attributes | self._frame[tag].attrib
            self._in_head = self._in_head and tag != "body"
            return None
        if self._in_head and tag in _HEAD_TAGS:
            return SubElement(self._frame["head"], tag, attributes)
        self._in_head = False
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _BLOCK_TAGS:
            self._close(("p",), _INLINE_SCOPE_TAGS)
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                self._open.pop()
        return self._add(tag, attributes)

    def _end(self, tag: str) -> None:
        if tag in self._frame:
            return
        if tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), ("table",))
        elif tag in _HEADING_TAGS:
            self._close(_HEADING_TAGS, _SCOPE_TAGS)
        elif not self._close(
            (tag,), _SCOPE_TAGS if tag in _BLOCK_TAGS else _INLINE_SCOPE_TAGS
        ) and tag in ("p", "br"):
            self._add(tag, {})
            self._close((tag,), _INLINE_SCOPE_TAGS)

    def _text(self, text: str) -> None:
        parent, sibling_index = self._open[-1], -1
        if self._in_head or parent.tag in _TABLE_STRUCTURE_TAGS:
            if not text.strip(_WHITESPACE):
                return
            self._in_head = False
            if parent.tag in _TABLE_STRUCTURE_TAGS:
                parent, sibling_index = self._table_parent(), -2
        if len(parent) >= -sibling_index:
            parent[sibling_index].tail = (
                parent[sibling_index].tail or ""
            ) + _decode_entities(text)
        else:
            parent.text = (parent.text or "") + _decode_entities(text)

    def _add(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(tag, attributes)
        parent = self._open[-1]
        is_hidden_input = (
            tag == "input" and attributes.get("type", "").lower() == "hidden"
        )
        if (
            tag in _ALLOWED_TABLE_CHILDREN
            or parent.tag not in _TABLE_STRUCTURE_TAGS
            or is_hidden_input
        ):
            parent.append(element)
        else:
            self._table_parent().insert(-1, element)
        if "id" in attributes:
            self._with_id.append(element)
        if tag == "br":
            element.text = _LINE_BREAK
        elif tag not in _VOID_TAGS and len(self._open) < _MAX_DEPTH:
            self._open.append(element)
        return element

    def _depth(self, tags: Container[str], boundary_tags: Container[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found before a boundary tag."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Container[str], boundary_tags: Container[str]) -> bool:
        depth = self._depth(tags, boundary_tags)
        if depth:
            del self._open[depth:]
        return depth > 0

    def _table_parent(self) -> Element:
        return self._open[self._depth(("table",)) - 1]

    def _make_room_in_table(self, tag: str) -> bool:
        """Close or insert elements until the innermost is a valid parent for ``tag``. Return False outside a table."""
        depth = self._depth(("table",))
        if not depth:
            return False
        for ancestor_tags in _TABLE_PARTS[tag]:
            depth += 1
            if depth >= len(self._open) or self._open[depth].tag not in ancestor_tags:
                del self._open[depth:]
                self._add(ancestor_tags[0], {})
        del self._open[depth + 1 :]
        return True


def compile_path(path: str) -> tuple:
    """Compile a path such as ``#listing/table/tbody/tr[2]/td/div.row/table{5}``.

    Each step selects direct children. ``tag[n]`` selects the n-th child element if it has that tag (CSS
    ``:nth-child``), and ``tag{n}`` selects the n-th child with that tag (CSS ``:nth-of-type``).
    """
    segments = path.split("/") if path else []
    steps: list = [segments.pop(0)[1:]] if path.startswith("#") else []
    for segment in segments:
        match = _PATH_STEP_PATTERN.fullmatch(segment)
        if not match:
            raise ValueError(f"Cannot read the step {segment!r} of the path {path!r}.")
        nth_child, nth_of_type = (
            position and slice(int(position) - 1, int(position))
            for position in match.group(3, 4)
        )
        steps.append((match[1], set(match[2].split(".")[1:]), nth_child, nth_of_type))
    return tuple(steps)


def select(elements: list[Element], path: tuple) -> list[Element]:
    """Return all elements matching a compiled path relative to ``elements``, in document order."""
    for tag, classes, nth_child, nth_of_type in path:
        if nth_of_type:
            elements = [
                child
                for parent in elements
                for child in parent.findall(tag)[nth_of_type]
            ]
        elif nth_child:
            elements = [
                child
                for parent in elements
                for child in parent[nth_child]
                if child.tag == tag
            ]
        else:
            elements = [child for parent in elements for child in parent.findall(tag)]
        if classes:
            elements = [
                child
                for child in elements
                if classes.issubset(child.get("class", "").split())
            ]
    return elements


def get_visible_text(element: Element) -> str:
    """Return the rendered text, without scripts or styles, with whitespace collapsed and ``br`` as a newline."""
    lines = _WHITESPACE_PATTERN.sub(" ", "".join(element.itertext())).split(_LINE_BREAK)
    return "\n".join([line.strip(" ") for line in lines]).replace("\xa0", " ")


def read_first(
    elements: list[Element], attribute: str | None, url: str | None
) -> str | None:
    """Return the text or ``attribute`` of the first element. An ``href`` is resolved against ``url``."""
    if not elements:
        return None
    if attribute is None:
        return get_visible_text(elements[0])
    value = elements[0].get(attribute)
    return (
        resolve_url(url, value) if attribute == "href" and value is not None else value
    )


def flatten(
    page: Page, url: str | None, link_only_elements: Container[Element] = ()
) -> list[tuple]:
    """Return one record per link, alt text and run of inline text, with its tag path and indexed path.

    The paths have the form ``html/body/a`` and ``html[1]/body[2]/a[7]``. Only links are extracted from the subtrees
    of ``link_only_elements``, and the last item of each record flags whether it came from such a subtree.
    """
    records = []
    stack = [(page.document[0], "html", "html[1]", 1, False)]
    while stack:
        element, tag_path, indexed_path, depth, is_link_only = stack.pop()
        is_link_only = is_link_only or element in link_only_elements
        if (href := element.get("href")) is not None:
            records.append(
                (tag_path, indexed_path, "href", resolve_url(url, href), is_link_only)
            )
        if not is_link_only:
            if (alt := element.get("alt")) is not None:
                records.append((tag_path, indexed_path, "alt", alt, False))
            if depth > 2 and not any(
                child.tag in _INLINE_SCOPE_TAGS or child.tag in _TABLE_STRUCTURE_TAGS
                for child in element
            ):
                records.append(
                    (tag_path, indexed_path, None, get_visible_text(element), False)
                )
        for position, child in enumerate(element, 1):
            if not is_link_only or len(child) or child.get("href") is not None:
                stack.append(
                    (
                        child,
                        f"{tag_path}/{child.tag}",
                        f"{indexed_path}/{child.tag}[{position}]",
                        depth + 1,
                        is_link_only,
                    )
                )
    return records


def resolve_url(base_url: str | None, href: str) -> str:
    """Resolve ``href`` against ``base_url`` per RFC 3986, or return it unchanged if ``base_url`` is not absolute.

    Unlike ``urllib.parse.urljoin``, this never raises and preserves case, empty queries and empty segments.
    """
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url or ""
    ).groups("")
    if not base_scheme:
        return href
    scheme, host, path, query, fragment = _URL_PATTERN.fullmatch(
        href.strip(_WHITESPACE)
    ).groups("")
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if path[0] != "/":
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if host else "")
            ) + path
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def _remove_dot_segments(path: str) -> str:
    if "/." not in path:
        return path
    first_segment, *segments = path.split("/")
    output_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if segments and segments[-1] in (".", ".."):
        output_segments.append("")
    return "/".join([first_segment, *output_segments])
