"""Test that the HTML parser builds the same DOM tree as a browser. The malformed markup is synthetic."""

import time
from xml.etree.ElementTree import Element

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.operators.markup import Page, compile_path, read_first, resolve_url


def format_element_tree(element: Element) -> str:
    return " ".join(
        f"{child.tag}({format_element_tree(child)})" if len(child) else child.tag
        for child in element
    )


def read(html: str, path: str, attribute: str | None = None) -> str | None:
    return read_first(Page(html).select(compile_path(path)), attribute, None)


@pytest.mark.parametrize(
    ("html", "body"),
    [
        ("<table><td>a<td>b<TR><th>c</table><p>", "table(tbody(tr(td td) tr(th))) p"),
        (
            "<table><thead><tr><td><tbody><td></table>",
            "table(thead(tr(td)) tbody(tr(td)))",
        ),
        ("<table><td></tbody><td>", "table(tbody(tr(td)) tbody(tr(td)))"),
        ("<table><caption>a<col><tr>", "table(caption colgroup(col) tbody(tr))"),
        (
            "<table><td><table><td></table><td>",
            "table(tbody(tr(td(table(tbody(tr(td)))) td)))",
        ),
        ("<table><tr><table><tr>", "table(tbody(tr)) table(tbody(tr))"),
        (
            "<table><tr></tr><div><b>ad</b></div><tr></table>",
            "div(b) table(tbody(tr tr))",
        ),
        (
            "<div><table><td></div><span></table></div><hr>",
            "div(table(tbody(tr(td(span))))) hr",
        ),
        (
            "<table><input type=Hidden><tr><input type=hidden><input><td>",
            "input table(input tbody(tr(input td)))",
        ),
        (
            "<svg/><i></i><svg><path/><g><path d='a'/></g></svg><b/><u>",
            "svg i svg(path g(path)) b(u)",
        ),
        ("<td><tr><span>", "span"),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li><p>d<li>e</ul>",
            "ul(li(ul(li li)) li(p) li)",
        ),
        ("<p>a<p>b<div>c</div></p>", "p p div p"),
        ("<h1>a<h2>b</h3><dl><dt><dd><dt>", "h1 h2 dl(dt dd dt)"),
        (
            "<select><optgroup><option>a<option>b<optgroup><option>",
            "select(optgroup(option option) optgroup(option))",
        ),
        ("<a>one<a>two</a><img><br/><span/><i>", "a a img br span(i)"),
        ("<span><div></span><hr></div>", "span(div(hr))"),
        (
            "x<script>a='<div>'</script><!-- <p> --><textarea><b></textarea>",
            "script textarea",
        ),
        ('<div title="a>b"><span></span><a href="cut off', "div(span)"),
        ("<div><!-- cut off <p>", "div"),
    ],
)
def test_builds_expected_dom_tree(html, body):
    assert format_element_tree(Page(html).select(compile_path("html/body"))[0]) == body


@pytest.mark.parametrize(
    ("content", "shown"),
    [
        ("  a \n\t b ", "a b"),
        ("a <br> b<br>", "a\nb\n"),
        (" &nbsp;a&nbsp; ", " a "),
        ("a<b> b </b> c", "a b c"),
        ("a<script>x</script><style>y</style><!-- z -->b", "ab"),
        ("&aacute;&#233;&#xF3;&amp;lt;&amp 1 < 2", "áéó&lt;& 1 < 2"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("", ""),
    ],
)
def test_extracts_visible_text(content, shown):
    assert read(f"<div>{content}</div>", "html/body/div") == shown


def test_parses_attributes():
    html = """<A HREF=/a?b=1&copy=2&amp;c ALT='"x" &ntilde;' alt=second hidden>"""
    values = [
        read(html, "html/body/a", name) for name in ("href", "alt", "hidden", "title")
    ]
    assert values == ["/a?b=1&copy=2&c", '"x" ñ', "", None]


def test_head_and_body_are_implied():
    html = "<!DOCTYPE html>\n<noscript><img></noscript><title>a &amp; <b></title>\n<p>b<html lang=es>"
    assert read(html, "html/head/title") == "a & <b>"
    assert read(html, "html/body/p") == "b"
    assert read(html, "html", "lang") == "es"


@pytest.mark.parametrize(
    ("path", "found"),
    [
        ("#top/p", "one"),
        ("#top/p[1]", None),
        ("#top/p[2]", "one"),
        ("#top/p{2}", "two"),
        ("#top/p/b", "two"),
        ("#top/p.b.a", "two"),
        ("#top/p.c", None),
        ("#top/b", None),
        ("#TOP", None),
    ],
)
def test_selects_elements_by_path(path, found):
    assert (
        read(
            '<div id="top"><hr><p class="a">one<p class="a x b"><b>two</b></div>', path
        )
        == found
    )


@pytest.mark.parametrize("path", ["html//p", "html/p[0]", "html/p[x]", "html/#top"])
def test_rejects_invalid_path(path):
    with pytest.raises(ValueError, match="Cannot read the step"):
        compile_path(path)


# Examples from RFC 3986 section 5.4, followed by additional cases derived from its rules.
@pytest.mark.parametrize(
    ("href", "resolved"),
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("/Für x//y?", "http://a/Für x//y?"),
        ("HTTP://[A/b", "HTTP://[A/b"),
    ],
)
def test_resolve_url(href, resolved):
    assert resolve_url("http://a/b/c/d;p?q#top", href) == resolved


@pytest.mark.parametrize("base", [None, "", "/a/b", "example.org/a"])
def test_resolve_url_returns_href_unchanged_without_absolute_base(base):
    assert resolve_url(base, "../x") == "../x"


TAGS = "table tbody tr td col caption div p li a b h1 br option script title html head body form".split()
TAG_SOUP_TOKENS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
TAG_SOUP_TOKENS += ["x", " ", "<", ">", '="', "<!--", "-->", "<a ", "&#"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS), max_size=40).map("".join))
def test_parses_arbitrary_tag_soup(html):
    assert isinstance(read(html, "html/body"), str)


@pytest.mark.parametrize(
    "piece",
    [
        "<b>",
        "<table><td>",
        "<table><tr>x",
        "<b></i>",
        "<a ",
        '<a x="',
        "<script ",
        "<!--",
    ],
)
def test_pathological_html_does_not_overflow_stack_or_hang(piece):
    start_time = time.process_time()
    assert isinstance(read(piece * 20_000, "html/body"), str)
    assert time.process_time() - start_time < 10
