import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagbook.llm import jobs
from lagbook.llm.html_text import extract_text, render_html
from tests.llm.support import has_clashing_columns, table, with_conflicting_columns

# Synthetic pages, many with deliberately malformed markup.
PAGES = {
    "spacing": (
        "<h1>T</h1><div>a <b> b</b>c\n d</div><div>e<br>f</div>",
        "T\n\na bc d\ne\nf",
    ),
    "implied ends": ("<p>a<p><b>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "misnested": ("<b><p>a</b>b</p>c</i></div>", "ab\n\nc"),
    "entities": (
        "a &lt; b &amp; c&nbsp;d &#233; 1 < 2 &nope;",
        "a < b & c d é 1 < 2 &nope;",
    ),
    "metadata": (
        '<head><title>t</title><script>x="</p><p>"</script><!-- <p>c --><p>a',
        "a",
    ),
    "quoted bracket": ("<a title='>' href=x>link</a><img alt=picture>", "link"),
    "hidden": ('<p hidden>a<p style="DISPLAY: none">b<p aria-hidden=true>c', "c"),
    "visibility": (
        "<i style=visibility:hidden>a<b style=visibility:visible>b</b></i>",
        "b",
    ),
    "style rules": (
        "<style>.x, #y {display:none} @media print {.z {display:none}} a .z {display:none}</style>"
        "<p class='w x'>a<p id=y>b<p class=z>c<p class=x style=display:block>d",
        "c\n\nd",
    ),
    "compound selectors": (
        "<style>P.x.y, [data-state='off'], body.dark b {display:none} i:not(a, p, q) {display:none}"
        "</style><body class=dark><p class='x y'>a<p class=x>b<p data-state=off>c<p>d<b>e</b>",
        "b\n\nd",
    ),
    "descendants and children": (
        "<style>.m b, .m>i, table > tbody > .r {display:none}</style>"
        "<p class=m><u><b>a</b><i>b</i></u><i>c</i><p><b>d</b><table><tr class=r><td>e<tr><td>f",
        "b\n\nd\n\nf",
    ),
    "cascade": (
        "<style>#k {display:block} .b {display:block} .a {display:none} .i {display:none!important}"
        "</style><p class='a b'>a<p id=k class=a>b<p class=i style=display:block>c",
        "b",
    ),
    "hidden until loaded": (
        "<style>html, body {display:none}</style><body hidden>a",
        "a",
    ),
    "numbering": (
        "<ol reversed><li>a<li>b</ol><ol type=a start=26><li>c<li>d</ol>"
        "<ol type=I><li value=49>e<li>f<li value=0>g</ol>",
        "2. a\n1. b\n\nz. c\naa. d\n\nXLIX. e\nL. f\n0. g",
    ),
    "unmarked list": (
        "<ul style=list-style-type:none><li>a<ul><li>b</ul><li>c</ul>",
        "a\n- b\nc",
    ),
    "closed parts": (
        "<details><summary>s</summary>a</details><dialog>b</dialog><template><p>c</template>d",
        "s\nd",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li hidden>x<li><p>d</ul><li>e</ol>f",
        "9. a\n   - b\n     c\n   - d\n\n10. e\n\nf",
    ),
    "list in an empty item": ("<ol><li><ul><li>a</ul><li><li>b</ol>", "1. - a\n3. b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>",
        "a\n  b\nc\n\n  q",
    ),
    "verbatim": ("x<pre>\n a  b\n\n  c</pre>", "x\n\n a  b\n\n  c"),
    "table": (
        "<table><caption>C</caption><th>Name<th>N<tr><td>Jo<td>12<tr><td>確認<td>3</table>x",
        "C\nName  N\nJo    12\n確認  3\n\nx",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<tr><td>d<br>e<td><td>f",
        "a  wide cell\n   b  c\nd     f\ne",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e",
        "a  b   c  e\n   dd",
    ),
    "stray content": ("<table>x<tr><td>a<tr hidden><td>b</table><td>c", "x\na\n\nc"),
    "long word in a cell": (
        f"<table><td>menu<td>{'w' * 300}</table>",
        f"menu  {'w' * 300}",
    ),
    "long cell": (
        f"<table><td>{'word ' * 17}<td>a<tr><td>b<td>c",
        f"{'word ' * 16} a\nword\n{'b':81}c",
    ),
    "print sheet": ("<style media=print>.x {display:none}</style><p class=x>a", "a"),
    "sheet in a template": (
        "<template><style>p {display:none}</style></template><p>a",
        "a",
    ),
    "media queries": (
        "<style media='print, screen'>@media screen {.a {display:none}}"
        "@media only screen and (min-width: 48em) {@media not print {.b {display:none}}}"
        "@media screen and (max-width: 600px) {.c {display:none}} .d {display:none}"
        "@supports (color: red) {@media screen {.e {display:none}}}</style>"
        "<p class=a>a<p class=b>b<p class=c>c<p class=d>d<p class=e>e",
        "c\n\ne",
    ),
    "link in a link": ("<a hidden href=x>one<a href=y>two</a>three", "twothree"),
    "link that ends in a block": (
        "<a hidden><ul><li>one</a>two<li>three",
        "- two\n- three",
    ),
    "cut off": ("a<svg><title>t</title><path/></svg>b<a href='", "ab"),
    "closed title in a drawing": ("a<svg><title/></svg>b", "ab"),
}
FRAGMENTS = (
    "<p> </p> <ul> <li> </ul> <table> </table> <tr> <td> </td> <tbody> <caption> <b> </b> <div>"
    " </div> <br> <pre> <h1> <dd> <option>"
).split()


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    page, expected = PAGES[name]
    assert render_html(page) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = render_html("".join(f"{tag} w{index} " for index, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<b></i>x",
        "<table><td>x",
        "<a b='",
        "<!--",
        "&#99999999999",
    ],
)
def test_pathological_html_renders_within_time_limit(unit):
    start = time.process_time()
    assert render_html(unit * 20_000).count("x") == unit.count("x") * 20_000
    assert time.process_time() - start < 20


@settings(deadline=None, database=None)
@given(st.integers(1, 40), st.integers(1, 4), st.randoms())
def test_pads_table_cells_to_column_width(n_columns, n_rows, rng):
    rows = [
        ["x", *("y" * rng.randint(0, 20) for _ in range(n_columns))]
        for _ in range(n_rows)
    ]
    widths = [max(map(len, column)) for column in zip(*rows)]
    page = "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in rows)
    padded = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in rows]
    assert render_html(page).split("\n") == padded


@pytest.mark.parametrize("depth", [8, 9, 100])
def test_nested_lists_and_tables_render_consistently_at_any_depth(depth):
    assert render_html("<ul><li>x" * depth).split("\n") == [
        "  " * n + "- x" for n in range(depth)
    ]
    assert render_html("<ol><li>" * depth + "x") == "1. " * depth + "x"
    assert render_html("<table><td>x<td>" * depth + "a<br>b").split("\n") == [
        "x  " * depth + "a",
        "   " * depth + "b",
    ]


@pytest.mark.parametrize("selector", [".c{} p", "p", ".a.c{}", "div > p .c{}"])
def test_css_matching_scales_linearly_with_rules_and_elements(selector):
    def time_render(count):
        rules = "".join(selector.format(n) + "{display:block}" for n in range(count))
        start = time.process_time()
        page = f"<style>{rules}</style><div>" + "<p class=a>x" * count
        assert render_html(page).count("x") == count
        return time.process_time() - start

    assert time_render(16_000) < 16 * 4 * time_render(1000) + 1


def test_deep_nesting_does_not_slow_descendant_selectors():
    start = time.process_time()
    page = (
        "<style>.a div div, div > div b {display:none}</style>"
        + "<div>x" * 20_000
        + "<b>x"
    )
    assert render_html(page).count("x") == 20_000
    assert time.process_time() - start < 20


def test_preserves_all_visible_words_in_sample_pages(spark, sample_book):
    pages = jobs.read_corpus_table(spark, sample_book, "pages")
    for page in jobs.page_texts(spark, sample_book).join(pages, "page_id").collect():
        body = re.sub("<li>", " - ", page.html.partition("<body>")[2])
        assert page.text.split() == html.unescape(re.sub("<[^>]*>", " ", body)).split()


def test_extract_text_handles_edge_case_rows(spark):
    rows = [(None, "old"), ("", "old"), ("<p>a", "old"), ("<p>a", None)]
    pages = with_conflicting_columns(table(spark, rows, "html string, text string"))
    actual = extract_text(pages).collect()
    assert [row.text for row in actual] == ["", "", "a", "a"] and has_clashing_columns(
        actual[0]
    )
    assert extract_text(pages.limit(0)).collect() == []
