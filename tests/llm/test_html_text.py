"""Tests for HTML text extraction. All pages are synthetic, and many are intentionally malformed."""

import html
import random
import re

import pytest

from tests.llm.corpus import SAMPLE_SCALE, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, get_dataset_path
from tillstar.llm.html_text import extract_text, extract_visible_text
from tillstar.llm.queries import page_texts
from tillstar.session import create_local_df

RENDERING_CASES = {
    "spacing": (
        "<h1>A</h1><p> b \n <b>c</b>d </p><div>e</div><div><div>f</div></div>g",
        "A\n\nb cd\n\ne\nf\ng",
    ),
    "breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e<hr>f", "a\nb\n\nc\nd\n\ne\n\nf"),
    "open paragraphs": ("<P><b>a<p>b<div>c</div></p>d</b></i>", "a\n\nb\n\nc\n\nd"),
    "crossed tags": ("<b>a<p>b</b> c</p>d", "a\n\nb c\n\nd"),
    "open head": (
        "<head><title>a<b></title><meta x><style>p{}</style>shown</body>too",
        "showntoo",
    ),
    "scripts": (
        "a<script>x='</p><p>no'</SCRIPT >b<!-- <p>no --><?no?><![no]>c<!-->d<!-- no",
        "abcd",
    ),
    "references": (
        "&lt;a&gt; &amp;amp; &copy &#x41;&#00066;&nbsp;&nbsp;c < 3",
        "<a> &amp; © AB  c < 3",
    ),
    "attributes": ("<a title='a>b' href=x/>c</a><img alt=\"it's>\">d<b class='", "cd"),
    "hidden": (
        "<p hidden>no<p>a<i style='color:red; DISPLAY : None'>no<b>no</b></i><template><p>no</template>",
        "a",
    ),
    "visibility": (
        "<div style=visibility:hidden>no<b style='visibility:visible'>a</b><i>no</i></div>",
        "a",
    ),
    "folded": (
        "<details><summary>a</summary>no<p>no</details><details open>b</details><dialog>no</dialog>",
        "a\nb",
    ),
    "display": (
        "a<span style='display:block'>b</span>c<div style='display:inline'>d</div>",
        "a\nb\ncd",
    ),
    "sheet": (
        "<p class='x y'>no<p id=z>no<p class=X>a<i>no</i><style>/*}*/ .y.x, #z, I {display: none}</style>",
        "a",
    ),
    "precedence": (
        "<style>#a{display:block} .b{display:none} p{display:block} .c{display:block}</style>"
        "<p id=a class=b>a<p class=b>no<p class='c b'>b<p class=b style=display:block>c",
        "a\n\nb\n\nc",
    ),
    "important": (
        "<style>.a{display:none !important} #b{display:block}</style><p id=b class=a style=display:block>no"
        "<p class=a style='display:block!important;display:none'>a",
        "a",
    ),
    "media": (
        "<style>@import 'x'; @media print{.a{display:none}} @media screen{.b{display:none}}</style>"
        "<style media=print>p{display:none}</style><p class=a>a<p class=b>no",
        "a",
    ),
    "doubtful rules": (
        "<style>.a{display:none} nav>.on{display:block} nav p,p:empty,p[x='1,p,2']{display:none}</style>"
        "<nav><div class='a on'>a</div><div class=a>no</div></nav><p>b",
        "a\n\nb",
    ),
    "bare attribute": (
        "<style>p{display:none} [open]{display:block}</style><p open>a",
        "a",
    ),
    "generated boxes": (
        "<style>p{display:none} p:after,::marker{display:block}</style>a<p>no",
        "a",
    ),
    "hidden until loaded": (
        "<style>body{display:none}</style><body>a<template><style>*{display:none}</style>",
        "a",
    ),
    "sheet layout": (
        "<style>}b{display:block} i{white-space:pre</style>a<b>b</b><i>c  d</i>",
        "a\nb\nc  d",
    ),
    "drawings": ("<svg><title/><g hidden/><desc>no</desc><text>a</text></svg>b", "ab"),
    "preformatted": ("a<pre>\n  b  c\r\n\n\td</pre>e", "a\n\n  b  c\n\n\td\n\ne"),
    "lists": (
        "x<ul><li>a<ol start=9><li>b<li>c<br>d<li value=3>e</ol><li>f</ul>y",
        "x\n\n* a\n  9. b\n  10. c\n      d\n  3. e\n* f\n\ny",
    ),
    "hidden item": ("<ol><li>a<li hidden>no<li>b</ol>", "1. a\n2. b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "table": (
        "<table><caption>T<thead><th>name<th>n<tbody><tr><td>a<td align=right>5<tr><td>b<br>c<td>100</table>",
        "T\nname  n\na       5\nb     100\nc",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>long cell<td>z<tr><td>b<td>c<td>d</table>",
        "a  long cell  z\n   b  c       d",
    ),
    "wide signs": (
        "<table><tr><td>漢字<td>a<tr><td>é<td>b</table>",
        "漢字  a\né     b",
    ),
    "nested table": (
        "<table>stray<tr><td><table><td>a<td>b<tr><td>c</table><td>d</table>",
        "stray\na  b  d\nc",
    ),
}


@pytest.mark.parametrize("name", RENDERING_CASES)
def test_rendering(name):
    page, expected = RENDERING_CASES[name]
    assert extract_visible_text(page) == expected


@pytest.mark.parametrize(
    "nesting", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deeply_nested_pages_preserve_all_text(nesting):
    assert extract_visible_text(f"{nesting}x " * 3000).count("x") == 3000


@pytest.mark.parametrize(
    "part",
    ["{", "}", "/*", "(", "[", " ", "a", ".a", "a,", "a{display:none}", "@media x{"],
)
def test_large_malformed_stylesheet_does_not_hide_content(part):
    assert (
        extract_visible_text(
            f"<style>{part * 50_000}{{display:block;{part * 50_000}</style><p>x"
        )
        == "x"
    )


def test_tag_soup_preserves_all_text():
    rng = random.Random(0)
    tag_names = "p div b ul ol li table tr td th tbody caption pre br h1 dl dd a select option form svg".split()
    for _ in range(500):
        tags = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)} colspan=2 rowspan=3>"
            for _ in range(40)
        ]
        text = extract_visible_text(
            "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
        )
        assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(40))


def test_sample_page_text_matches_body_content(spark):
    def normalize(text: str) -> str:
        return re.sub(r"[\s*]", "", text)

    bodies = {
        page_id: page.partition("<body>")[2]
        for page_id, page in read_sample_rows("pages", "page_id", "html")
    }
    expected = {
        page_id: normalize(html.unescape(re.sub("<[^>]*>", "", body)))
        for page_id, body in bodies.items()
    }
    assert {
        row.page_id: normalize(row.text)
        for row in page_texts(spark, get_dataset_path(SAMPLE_SCALE)).collect()
    } == expected


def test_edge_case_rows(spark):
    expected = [
        (None, None),
        ("", ""),
        ("<script>", ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    expected += [
        ("&#" + "9" * 9000 + ";", "�"),
        ("<p>word" * 200_000, "\n\n".join(["word"] * 200_000)),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [(page,) for page, _ in expected], "html string"), "text"
    )
    assert_rows_equal(
        extract_text(pages_df).select("html", "text", "_added"),
        [(*row, "theirs") for row in expected],
    )
    assert extract_text(pages_df.limit(0)).collect() == []
