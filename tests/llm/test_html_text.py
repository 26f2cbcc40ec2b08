import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
)
from tillflow.llm.html_text import extract_text, render

CASES = {
    "white space": (
        "<p> a \n b<b> c </b>d<i>e</i>&nbsp;&amp;&#33;</p>",
        "a b c de\xa0&!",
    ),
    "blocks": (
        "<h1>T</h1><div>a</div><div><div></div>b</div><p>c<p>d<br>e<br><br>f",
        "T\n\na\nb\n\nc\n\nd\ne\n\nf",
    ),
    "head": (
        "<!DOCTYPE html><head><title>t</title><style>p{}</style><meta x>a<!-- b --><?x?>",
        "a",
    ),
    "script": ('a<script>var t="</p>";</SCRIPT >b<script>never closed', "ab"),
    "quoted bracket": ("<a title='a>b' href=x>link</a> 1 < 2", "link 1 < 2"),
    "hidden": (
        "<p hidden>a<p>b<span style='DISPLAY: none'>c</span><template><p>d</template><noscript>e",
        "b",
    ),
    "visible again": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>",
        "b",
    ),
    "hidden item ends at the next": ("<ul><li hidden>a<li>b</ul>", "- b"),
    "misnested": ("<b hidden>a<p>b</b>c</p>d", "c\n\nd"),
    "unclosed inline": ("<p><b>a<br><p>b</p>c</p>d", "a\n\nb\n\nc\n\nd"),
    "details": (
        "<details><summary>s</summary>a</details><details open>b</details><dialog>c</dialog>",
        "s\nb",
    ),
    "svg": ("<svg><title/><style/><text>a</text></svg>b", "ab"),
    "pre": ("a<pre>\n x  y\n\n  z</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><li>e</ul>f",
        "- a\n  9. b\n  10. c\n      d\n- e\n\nf",
    ),
    "numbering": ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    "list at once": (
        "<ol><li><ul><li>a</ul></ol><ul style='list-style:none'><li>b</ul>",
        "1. - a\n\nb",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>",
        "a\n  b\nc\n\n  q",
    ),
    "table": (
        "<table><th>name<th>n<tr><td>a<td>1<tr><td><td>22</table>",
        "name  n\na     1\n      22",
    ),
    "wide and right": (
        "<table><td>東京<td align=right>1<tr><td>a<td>100</table>",
        "東京    1\na     100",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>long one<tr><td>b<td>c</table>",
        "a  long one\n   b  c",
    ),
    "tall cells": (
        "<table><td>a<br>bb<td><table><td>c<td>d</table></table>",
        "a   c  d\nbb",
    ),
    "table order": (
        "<table><tfoot><td>f<tbody><td>b</td>x<caption>c</caption></table>",
        "x\nc\nb\nf",
    ),
    "long references": (
        f"<a title='&#{'1' * 5_000}'>&#{'0' * 5_000}65;&#{'9' * 5_000};&#00000000;",
        "A\ufffd\ufffd",
    ),
    "plaintext": (
        "a<plaintext><b>b</b>  &amp;</plaintext>",
        "a\n\n<b>b</b>  &amp;</plaintext>",
    ),
    "stray cell": ("<td>a</td></table></div>b", "ab"),
}
MARKUP_TEMPLATES = ["<{}>", "</{}>", "<{} style=x>", "word"]
TAGS = "a b div p li ul ol table tr td tbody caption h1 pre dd span button select option svg".split()


@pytest.mark.parametrize("case", CASES)
def test_renders_expected_layout(case):
    html, expected = CASES[case]
    assert render(html) == expected


@settings(deadline=None, max_examples=1_500)
@given(
    st.lists(
        st.tuples(st.sampled_from(MARKUP_TEMPLATES), st.sampled_from(TAGS)), max_size=40
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(fragments):
    html = "".join(
        f"[{n}]" if template == "word" else template.format(tag)
        for n, (template, tag) in enumerate(fragments)
    )
    assert sorted(re.findall(r"\[\d+\]", render(html))) == sorted(
        re.findall(r"\[\d+\]", html)
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<table><td>", "<ol><li>", "<b><p></b>", "<table><tr><td><ul>"],
)
def test_deep_nesting_preserves_text(opening):
    assert render(f"{opening}x" * 3_000).count("x") == 3_000


@pytest.mark.parametrize(
    "cells",
    [
        "<tr><td rowspan=0>x" * 4_000,
        "<tr><td rowspan=0 colspan=9>x" * 2_000,
        "<td>x" * 4_000 + "<br>x" * 4_000,
    ],
    ids=["staircase", "wide staircase", "tall last cell"],
)
def test_large_table_preserves_text_with_bounded_padding(cells):
    text = render(f"<table>{cells}")
    assert text.count("x") == cells.count("x")
    assert max(map(len, re.findall(" +", text))) <= 1_000


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", "<a b='", "</", "<!"])
def test_unclosed_markup_takes_linear_time(unclosed):
    assert render("text" + unclosed * 200_000) == "text"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "<p>a"),
        (1, "<p>a"),
        (None, "plain"),
        (2, None),
        (3, ""),
        (4, "<p>long" * 50_000),
    ]
    pages = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string"), "text"
    )
    result = extract_text(pages).collect()
    assert [row.text for row in result] == [
        "a",
        "a",
        "plain",
        "",
        "",
        "\n\n".join(["long"] * 50_000),
    ]
    assert_conflicting_columns_preserved(result)
    assert extract_text(pages.limit(0)).collect() == []
