"""Tests for HTML text extraction, using small synthetic pages with hand-written expected output."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tunehouse.llm import queries
from tunehouse.llm.html_text import extract_text, render

PAGE_CASES = {
    "blocks": (
        "<h1>A</h1>b <i> c</i>\n d<div>e</div><div><p>f<p>g<br>h</div>i",
        "A\n\nb c d\ne\n\nf\n\ng\nh\n\ni",
    ),
    "implied head and body": (
        "<head><title>t</title><meta charset=x><style>p{}</style>one<p>two",
        "one\n\ntwo",
    ),
    "script with markup": ('<p>a<script>x="</p><!--"</script>b<!-- <p>c --></p>', "ab"),
    "references and stray signs": (
        "a &lt; b &amp c&nbsp;&#x64; 1 < 2 <a href='x>y'>e</a>",
        "a < b & c d 1 < 2 e",
    ),
    "hidden": (
        "a<p hidden>x<p>b<span style='DISPLAY: none !important'>x</span><template>x</template>",
        "a\n\nb",
    ),
    "visibility is inherited": (
        "<p style=visibility:hidden>x<b>x</b><b style='visibility:visible'>a</b>",
        "a",
    ),
    "closed details": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>",
        "a\nb",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li>d</ul><li>e<li value=1>f</ol>",
        "9. a\n   * b\n     c\n   * d\n10. e\n1. f",
    ),
    "hidden item ends at the next": ("<ol><li hidden>x<li>a</ol>", "1. a"),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "preformatted": ("a<pre>\n b  c\n\n  <b>d</b></pre>e", "a\n\n b  c\n\n  d\n\ne"),
    "table": (
        "<table><caption>T</caption><th>name<th>n<tr><td>a<br>b<td align=right>1<tr><td>梦想家<td>100</table>",
        "T\nname    n\na         1\nb\n梦想家  100",
    ),
    "spans": (
        "<table><tfoot><tr><td colspan=2>wide one<td>z<tbody><tr><td rowspan=2>a<td>b<td>c<tr><td><td>d</table>",
        "a  b      c\n          d\nwide one  z",
    ),
    "nested table and stray text": (
        "<table>s<tr><td>a<td><table><td>b<td>c<tr><td>dd</table></table>",
        "s\na  b   c\n   dd",
    ),
    "stray end tags": ("a</div></td>b</p>c<b><p>d</b>e</br>f", "ab\n\nc\n\nde\nf"),
    "kinds of marker": (
        "<ol reversed type=I><li>a<li>b</ol><ol type=a start=26><li>c<li>d<li type=i value=1994>e<li value=-1>f</ol>",
        "II. a\nI. b\n\nz. c\naa. d\nmcmxciv. e\n-1. f",
    ),
    "menus": (
        "<style>ul{list-style:none inside}ol li{display:inline}</style><ul><li>a<li>b</ul><ol><li>c<li>d",
        "a\nb\n\nc d",
    ),
    "kept breaks without kept spaces": (
        "<p style='white-space:pre-line'>a   b \n  c",
        "a b\nc",
    ),
    "fields": (
        "a<input value='B &amp; c'><input type=hidden value=x><input type=Submit value=Go>",
        "a B & c Go",
    ),
    "a sheet styles what precedes it": (
        "<p class='a Ad'>x<p class=ad>a<style>.Ad{display:none}</style>",
        "a",
    ),
    "sheets that do not apply": (
        "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a",
        "a",
    ),
    "self-closed drawing": ("<svg><defs/><desc>x</desc><text>a</text></svg>b<p", "ab"),
}
STYLED_HTML = "<body class=home><div id=top><p class='note old'>a <b lang=en>b</b></p> <b>c</b></div><p style=display:block>d"
# Maps each stylesheet to the words of STYLED_HTML that a browser displays on at least one screen size.
STYLESHEET_CASES = {
    ".note.old, q {display: none}": "cd",
    ".note.new {display: none}": "abcd",
    "html > .home #top B {display: none}": "ad",
    "div > b {display: none}": "abd",
    "[lang='en'] {visibility: hidden}": "acd",
    "div {visibility: hidden} [lang] {visibility: visible}": "bd",
    "#top p {display: block} p.note.old {display: none}": "abcd",
    "p {display: block} p {display: none}": "cd",
    "p {display: none !important}": "c",
    "@charset 'x'; /* b {display: none} */ p {content: '}'; display: none": "cd",
    "@media screen {b {display: none}} @media print {b {display: inline} p {display: none}}": "ad",
    "@media (max-width: 30em) {p {display: none}}": "abcd",
    "p {display: none} @media (min-width: 30em) {p {display: block}}": "abcd",
    "p:not(.note, .new), i + b, p::after, body {display: none}": "abcd",
    "p {display: none} p:first-child {display: block}": "abcd",
    "p {display: none} div:hover p {display: block}": "cd",
}
TAGS = "p div ul ol li table tbody tr td th caption b a pre h1 dl dd br select option".split()


@pytest.mark.parametrize("name", PAGE_CASES)
def test_layout(name):
    html, expected = PAGE_CASES[name]
    assert render(html) == expected


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheets_remove_only_definitely_hidden_text(sheet):
    assert (
        "".join(render(f"<style>{sheet}</style>{STYLED_HTML}").split())
        == STYLESHEET_CASES[sheet]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"{}[]()'\"\\,>+:;*. p", "/*", "@media", "{display:block}"]),
        max_size=20,
    )
)
def test_malformed_stylesheet_preserves_visible_text(css_tokens):
    assert (
        "".join(render(f"<style>{''.join(css_tokens)}</style>{STYLED_HTML}").split())
        == "abcd"
    )


def test_selector_matching_scales_to_many_rules_and_elements():
    sheet = "".join(f".c{i} p {{display: none}}" for i in range(10_000))
    assert (
        render(
            f"<style>{sheet}</style><div class=c77><p>x</div>" + "<p>a" * 10_000
        ).split()
        == ["a"] * 10_000
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=25
    )
)
def test_malformed_html_renders_every_word_exactly_once(tags):
    html = "".join(f"{prefix}{tag}> w{i}w " for i, (prefix, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<ul><li>",
        "<table><td>",
        "<blockquote>",
        "<",
        "&#99999",
        "<td colspan=1e9>",
    ],
)
def test_handles_deep_nesting_and_invalid_markup(unit):
    assert render(unit * 5000 + "&#" + "9" * 5000 + "; end").endswith("end")


def test_handles_null_empty_long_and_duplicate_pages_with_conflicting_column(spark):
    hidden_html = "<style>p{display:none}</style><p>x</p><script>x"
    rows = [
        (None, None),
        (1, ""),
        (2, hidden_html),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, "<p>word" * 100_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    assert [row.text for row in extract_text(pages).collect()] == [
        None,
        "",
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 100_000),
    ]
    assert extract_text(pages.limit(0)).collect() == []


def test_query_extracts_non_empty_text_without_markup(spark, data_dirs):
    texts = [
        row.text for row in queries.page_texts(spark, data_dirs["medium"]).collect()
    ]
    assert all(texts) and not any(
        markup in text for text in texts for markup in ("</", "margin:0", "&copy;")
    )
