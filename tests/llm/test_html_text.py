import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lousa.llm.html_layout import render
from lousa.llm.html_text import extract_text
from lousa.llm.html_tree import parse
from tests.llm import corpus
from tests.support.compare import assert_same_rows

PAGES = {
    "blocks": (
        "<h1>Title</h1><div>a</div><div>b<br>c</div><p>d",
        "Title\n\na\nb\nc\n\nd",
    ),
    "white space": ("<p>  a \n <b> b</b>c <i></i> d&nbsp;&nbsp;e ", "a bc d  e"),
    "breaks": ("a<br><br>b<br><p>c", "a\n\nb\n\nc"),
    "references": (
        "&lt;b&gt; &amp;amp; &copy &#x41; &#" + "9" * 5000 + ";",
        "<b> &amp; © A �",
    ),
    "not markup": ("1 < 2 <3 <a title='>'>b</a> <b", "1 < 2 <3 b"),
    "implied head": ("<title>T</title><meta a=b><style>p{}</style>shown", "shown"),
    "scripts and comments": (
        "a<script>'</p><p>'</SCRIPT ><!-- <p> -->b<!-- open",
        "ab",
    ),
    "hidden": (
        "a<p hidden>b<p style='color:red; DISPLAY: none'>c<p>d<template>e</template>",
        "a\n\nd",
    ),
    "visible again": (
        "<i style=visibility:hidden>a<b style=visibility:visible>b</b></i>c",
        "bc",
    ),
    "closed details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "display": (
        "<div style=display:inline>a</div>b<span style=display:block>c</span>",
        "ab\nc",
    ),
    "foreign": ("<svg><title/><desc>a</desc><text>b</text></svg>c", "bc"),
    "preformatted": ("a<pre>\n  x  y\n\n z</pre>b", "a\n\n  x  y\n\n z\n\nb"),
    "lists": (
        "<ol start=9><li>a<li>b<br>c<ul><li>d<li hidden>e<li>f</ul><li value=1>g</ol>h",
        "9. a\n10. b\n    c\n    * d\n    * f\n1. g\n\nh",
    ),
    "letters": (
        "<ol type=a start=26><li>x<li>y<li value=0>z</ol>",
        "z. x\naa. y\n0. z",
    ),
    "numerals": (
        "<ol type=I start=1994><li>x<li value=4000>y</ol>",
        "MCMXCIV. x\n4000. y",
    ),
    "reversed": ("<ol reversed><li>x<li hidden>y<li>z</ol>", "2. x\n1. z"),
    "style sheet": (
        "a<b class='x ad'>b</b><b class=AD>c</b><b id=n>d</b><I>e</I>"
        "<style>@import 'o'; /* b{display:none} */ .ad, #n, I { color: red; display: none",
        "ac",
    ),
    "cascade": (
        "<style>#n{display:inline}.x{display:none}.y{display:inline}.z{display:none!important}"
        "</style><b id=n class=x>a</b><b class='y x'>b</b><b class=x style=display:inline>c</b>"
        "<b class=z style=display:inline>d</b><b class=x>e</b>",
        "abc",
    ),
    "conditional rules": (
        "<style>@media print{b{display:none}} u{display:none}</style>"
        "<style media=print>i{display:none}</style><template><style>s{display:none}</style>"
        "</template><b>a</b><i>b</i><s>c</s><u>d</u>",
        "abc",
    ),
    "perhaps shown again": (
        "<style>html,.tab,.ad{display:none} nav:not(.a) > .tab[open]{display:inline}</style>"
        "<b class=tab>a</b><b class=ad>b</b>",
        "a",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "x<table><caption>Staff<tr><th>Name<th>Age<tr><td>Al<td>7<tr><td>日本<td>10</table>y",
        "x\n\nStaff\nName  Age\nAl    7\n日本  10\n\ny",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "a  wide cell  z\n   b  c       d",
    ),
    "tall and empty cells": (
        "<table><td>a<br>bb<td>c<tr><td><td>d</table>",
        "a   c\nbb\n    d",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e",
        "a  b  c  e\n   d",
    ),
    "strays": (
        "<table><tr><td>a</div>b</td>c</table><td>d</span></p>e",
        "c\nab\n\nd\n\ne",
    ),
}

MARKUP = (
    [
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in """table tr td th tbody caption colgroup ul ol li dl dd p div b a h1 h2 pre br select
        option button svg body""".split()
    ]
    + ["<td rowspan=3>", "<td colspan=2>", "<td colspan=3 rowspan=2>"]
)


@pytest.mark.parametrize(("html", "text"), PAGES.values(), ids=PAGES)
def test_renders_expected_layout(html, text):
    assert render(parse(html)) == text


@given(st.lists(st.sampled_from([*MARKUP, *["{}"] * 15]), min_size=20, max_size=120))
def test_arbitrary_markup_does_not_drop_or_duplicate_words(fragments):
    words = [f"w{n}." for n in range(fragments.count("{}"))]
    rendered = render(parse("".join(fragments).format(*words)))
    assert sorted(re.findall(r"w\d+\.", rendered)) == sorted(words)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x</i>",
        "<ul><li>x",
        "<table><td>x",
        "<tr><td colspan=999 rowspan=9>x",
    ],
)
def test_output_size_is_bounded_for_pathological_nesting(unit):
    rendered = render(parse("<table>" + unit * 5000))
    assert rendered.count("x") == 5000 and len(rendered) < 5000 * 1100


@given(
    st.lists(
        st.sampled_from(
            [*"{}[]();:,.#*> a", "/*", "*/", "display:none", "display:flex"]
        )
    )
)
def test_malformed_css_does_not_hide_unrelated_elements(fragments):
    assert render(parse(f"<style>{''.join(fragments)}</style><p>shown")) == "shown"


def test_css_matching_scales_to_many_rules_and_elements():
    css = "".join(
        f".c{n},b{{display:{'none' if n % 2 else 'inline'}}}" for n in range(20_000)
    )
    body = "".join(f"<b class=c{n}>x</b>" for n in range(20_000))
    assert render(parse(f"<style>{css}</style>{body}")) == "x" * 10_000


def test_extract_text_handles_every_row_and_preserves_columns(spark):
    edge_cases = [(None, None), ("", ""), ("<p>a" * 50_000, "\n\n".join("a" * 50_000))]
    rows = [*PAGES.values(), *edge_cases, *edge_cases]
    pages_df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "html string, text string")
    )
    result_df = extract_text(pages_df.withColumn("text", pages_df.html))
    corpus.assert_preserves_columns(result_df)
    assert_same_rows(result_df.select("html", "text"), rows)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<b>one<p>two</b> three</p>four", "one\n\ntwo three\n\nfour"),
        ("<font><ol><li>one</font> more<li>two</ol>", "1. one more\n2. two"),
        ("<a><div>one<a> two</div>", "one two"),
        ("<b hidden><div><p>secret</b>shown</p></div>after", "shown\n\nafter"),
        ("<b><div hidden>secret</b>still secret</div>shown", "shown"),
        ("<span><div hidden>secret</span>still secret</div>shown", "shown"),
        ("<span><div>one</span> line</div>", "one line"),
        (
            "<table><tr><td>one</tr><table><tr><td>two</table>three",
            "one\n\ntwo\n\nthree",
        ),
    ],
)
def test_misnested_tags_match_browser_block_layout(html, text):
    assert render(parse(html)) == text


def test_deeply_misnested_tags_preserve_text():
    assert (
        render(parse("<b>" * 20_000 + "<div>" * 20_000 + "x</b>" * 20_000))
        == "x" * 20_000
    )
