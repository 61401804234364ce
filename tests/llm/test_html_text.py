import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.llm.html_text import LayoutLimits, render, render_pages
from ledgerwatch.llm.queries import page_texts
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

LAYOUT_CASES = {
    "<h1>Title</h1><p>One \n <b>bo</b>ld <p>Two<br>lines<div>a</div><div>b</div>": (
        "Title\n\nOne bold\n\nTwo\nlines\n\na\nb"
    ),
    "a<br><br>b<hr>c</p>d": "a\n\nb\n\nc\n\nd",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><li>e</ul>f": "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said<p>twice</blockquote>": (
        "term\n    sense\nnext\n\n    said\n\n    twice"
    ),
    "x<pre>\n  if a:\n\n    <i>b</i>\n</pre>y": "x\n\n  if a:\n\n    b\n\ny",
    "1 < 2 &amp;&nbsp;&copy &#x41;&#66; &nosuch; <a title='>'>ok</A>": "1 < 2 & © AB &nosuch; ok",
    "<span style='display:block'>a</span>b<div style='display: inline'>c</div>": "a\nbc",
    "<table><tr><th>Name<th>Sum<tr><td>漢字漢<td align=right>5<tr><td><td>12345</table>": (
        "Name    Sum\n漢字漢      5\n        12345"
    ),
    "<table><td rowspan=2>r<td>a<td>b<tr><td colspan=2>wide cell<tr><td>x<br>y<td>long<td>z</table>": (
        "r  a     b\n   wide cell\nx  long  z\ny"
    ),
    "<table><tfoot><tr><td>foot<thead><tr><td>head</thead>stray<caption>cap</table>": "stray\ncap\nhead\nfoot",
    "<table><tr><td>out<td><table><tr><td>a<td>b<tr><td>cc<td>d</table><td>end</table>": "out  a   b  end\n     cc  d",
    "<table><tr><td>a</div></p><td>b</table><td>c": "a  b\n\nc",
    "<b><p>one</b> two</p>": "one two",
    "<style>td.sum{text-align:right} i{display:block}</style><table><td class=sum>5<tr><td>123</table><i>a</i>b": (
        "  5\n123\n\na\nb"
    ),
}
HIDDEN_CONTENT_CASES = [
    "<head><title>t</title><style>p{}</style><meta charset=utf-8>shown",
    '<script>var end = "</p><!--";</SCRIPT >shown<!-- <p>no --><!-- never closed',
    "<p hidden>no<p>shown<template><table><td>no</template>",
    "<div style='color:red; DISPLAY : none !important'><div>no</div>no</div>shown",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>shown</b></div>",
    "<details><summary>shown</summary>no<p>no</details><dialog>no</dialog>",
    "<svg/><svg><title/><text>no</text></svg><noscript><p>no</noscript>shown<a href='cut off",
    "<span><div hidden>a</span>no</div>shown",
    "<b hidden><p>no</b>shown</p>",
    "<body style='visibility:hidden'>no<p style='visibility:visible'>shown",
    "<p class='a x'>no<p id=y>no<p class=X>shown<em>no</em><style>/* c */ .x, #y, EM { display : none }</style>",
    "<style>#a{display:block} p.x{display:none} .x{display:block}</style><p class=x>no<p class=x id=a>shown",
    "<style>b{display:none!important} i{display:none}</style><b style=display:flex>no</b><i style=display:flex>shown",
    "<style>@import 'a';b{display:none}@media print{p{display:none}}i p,p:hover{display:none}</style><p>shown<b>no",
    "<style media=print>p{display:none}</style><!-- <style>p{display:none}</style> --><p>shown",
]
TAGS = "table tr td th tbody caption ul ol li p div b pre h1 dl dd blockquote select option".split()


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_block_list_and_table_layout(page):
    assert render(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize("page", HIDDEN_CONTENT_CASES)
def test_renders_only_visible_text(page):
    assert render(page)[1] == "shown"


@pytest.mark.parametrize(
    "page",
    ["<body hidden>no", "<html style='display:none'>no", "no<style>body{display:none}"],
)
def test_hidden_page_renders_empty_text(page):
    assert render(page)[1] == ""


def test_wraps_wide_cell_to_keep_following_columns_aligned():
    page = "<table><td>one two three<td>x<tr><td>a<td>the last cell runs on</table>"
    assert (
        render(page, LayoutLimits(column_width=7))[1]
        == "one two  x\nthree\na        the last cell runs on"
    )


@pytest.mark.parametrize(
    "rows",
    [
        "<tr>" + f"<td>{'w' * 80}" * 999 + "<tr><td colspan=999><td>w" * 2000,
        "<td colspan=999999999 rowspan=0>w" * 10_000 + "<tr><td>w" * 10_000,
        "<td rowspan=0>w" * 10_000 + "<tr><td>w" * 10_000,
    ],
    ids=["wide", "spanning", "tall"],
)
def test_pathological_tables_preserve_text_with_bounded_output_size(rows):
    text = render(f"<table>{rows}")[1]
    assert text.count("w") == re.sub("<[^>]*>", "", rows).count("w") and len(
        text
    ) < len(rows)


@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + ["@"] * 12
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(parts):
    assert render("".join(parts))[1].count("@") == parts.count("@")


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><tr><td>", "<ul><li>"])
def test_deeply_nested_pages_preserve_text(opening):
    text = render(
        "".join(f"{opening}w{i} " for i in range(3000))
        + "<i hidden>w</i>&#"
        + "9" * 5000
    )[1]
    assert sorted(re.findall(r"w\d*", text)) == sorted(f"w{i}" for i in range(3000))


def test_render_pages_handles_null_empty_and_large_inputs(spark):
    pages_df = documents(
        spark,
        {1: "<title> A\n&amp; B </title>x", 2: None, 3: "", 4: "<p>word" * 50_000},
    )
    rendered_df = render_pages(
        pages_df.withColumnRenamed("row", "title"), "doc_id", "text"
    )
    long_text = "\n\n".join(["word"] * 50_000)
    assert collect_sorted_rows(rendered_df) == [
        (1, "A & B", "x"),
        (2, None, ""),
        (3, None, ""),
        (4, None, long_text),
    ]
    assert render_pages(documents(spark, {}), "doc_id", "text").isEmpty()


def test_sample_pages_preserve_visible_characters_in_order(spark, sample_dir):
    def strip_formatting(text):
        return re.sub(r"[\s*]", "", text)

    markup_pattern = r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>"
    pages = collect_sorted_rows(
        pq.read_table(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    rendered = collect_sorted_rows(page_texts(spark, sample_dir), "page_id", "text")
    expected = [
        strip_formatting(html.unescape(re.sub(markup_pattern, "", page)))
        for _, page in pages
    ]
    assert [strip_formatting(text) for _, text in rendered] == expected
