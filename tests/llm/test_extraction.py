"""Tests for main text extraction on synthetic HTML pages with varied layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmill.llm import queries
from flightmill.llm.extraction import extract_main_text, extract_page_text
from tests.llm.support import index_by_id, generate_text, read_table_rows

TITLE = "A title without a stop"
LINES = [generate_text(1, 60), "Yes.", generate_text(2, 35), generate_text(3, 8)]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "subtitle": f"<h2>{TITLE}</h2>",
    "paragraphs": "".join(f"<p>{line}</p>" for line in LINES),
    "unclosed": "".join(f"<P><b>{line}<br>" for line in LINES),
    "divisions": "".join(f'<div class="t">{line}</div>' for line in LINES),
    "wrapped": "".join(f"<div><p>{line}</p></div>" for line in LINES),
    "broken_lines": "<br><br>".join(LINES),
    "mixed": "<p>{}</p><h2>{}</h2><blockquote><p>{}</blockquote><ul><li>{}</ul>".format(
        *LINES
    ),
    "halves": "<section><p>{}<p>{}</section><section><p>{}<p>{}</section>".format(
        *LINES
    ),
    "boxed_halves": "<div><p>{}<p>{}</div><div>Advert</div><div><p>{}<p>{}</div>".format(
        *LINES
    ),
    "links": "<ul>" + '<li><a href="/a">Home, sweet home.</a>' * 9 + "</ul>",
    "blurb": generate_text(4, 25),
    "replies": "".join(
        f"<div><b>Name {n}</b><p>{generate_text(n, 70)}</p></div>" for n in range(5, 11)
    ),
    "listed_replies": "".join(f"<li>{generate_text(n, 70)}" for n in range(5, 11)),
}
LAYOUTS = [
    "<header><h1>Site</h1><p>{blurb}</header><nav>{links}</nav><article>{title}{unclosed}</article>"
    "<aside><p>{blurb}</aside><footer>{blurb}</footer>",
    '<main><article><header>{title}<p>By somebody, today.</header>{mixed}<div class="ad-slot">'
    '<p>{blurb}</div><section id="comments">{replies}</section></article></main>',
    '<div class="cookieNotice"><p>{blurb}</div><div id="content">{title}<div class="entry">'
    '{paragraphs}</div><form><p>{blurb}<input></form></div><div class="sidebar">{replies}</div>',
    "<div>{links}</div><div><p>{blurb}</div><div>{title}{paragraphs}</div><div>{replies}</div>",
    '<div class="q">{links}</div><div class="r">{title}{divisions}<div class="u">{blurb}</div>'
    "</div>",
    "<div>{blurb}</div><div>{title}{wrapped}{links}</div><div>{replies}</div><p>{blurb}",
    "<table><tr><td>{links}<td>{title}{broken_lines}<td>{blurb}<tr><td>{blurb}</table>",
    '<form><div class="sidebar-left">{links}<div>{title}{paragraphs}</div></div></form>',
    "<div><p>{blurb}</div><article>{title}{halves}</article><div>{replies}</div>",
    "<main><div>{title}{paragraphs}</div><div>{replies}</div><div><h3>More</h3><p>{blurb}</div>"
    "</main>",
    "<div><h1>Site</h1><p>{blurb}</p>{links}</div><div><div>{title}{paragraphs}</div></div>",
    "<div>{title}{boxed_halves}</div><div><h3>About</h3><p>{blurb}</p>{links}</div>",
    "<header><h1>Site</h1></header><article><header>{subtitle}<p>By me.</header>{mixed}</article>",
    '<div><div class="post-header"><div>{title}<p>By me.</div></div><div>{paragraphs}</div></div>',
    '<article class="post comments-open">{subtitle}{paragraphs}</article>',
    "<form><div>{subtitle}{paragraphs}</div></form>",
    '<main><div class="x-widget">{title}</div><div class="x-widget">{paragraphs}</div></main>',
    "<div>{title}<div><div><div>{paragraphs}</div></div></div></div><div>{blurb}</div>",
    "<div>{title}{paragraphs}</div><div><h3>Comments (6)</h3><ul>{listed_replies}</ul></div>",
    "<article>{title}{mixed}<section><h2>6 Kommentare</h2><ol>{listed_replies}</section></article>",
    "<article>{title}{paragraphs}<aside><h1>See also</h1><p>{blurb}</aside></article>",
    '<main><div role="alertdialog">{blurb}</div>{title}{mixed}<ul class="discussion">'
    "{listed_replies}</ul></main>",
    '<header><h1>Site</h1></header><div class="sidebar-left">{subtitle}{paragraphs}</div>',
    '<div aria-hidden="true">{title}{paragraphs}</div><div role="dialog"><p>{blurb}</div>',
    '<article>{title}{paragraphs}<blockquote aria-hidden="true">{blurb}</blockquote></article>',
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_only_article_text(layout):
    assert extract_page_text(f"<html><body>{layout.format(**PARTS)}").split("\n") == [
        TITLE,
        *LINES,
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a \n\t b&nbsp;c &amp;lt; &#233;&#xe9; &copy </p>", "a b c &lt; éé ©"),
        (
            "<p>un<i>bro</i>ken, <a href='>'>as</a> 1 < 2 > 0<p>so",
            "unbroken, as 1 < 2 > 0\nso",
        ),
        ('<p>a<script>"</p><p>"</script><!-- <p>no --><style>p{}</style>b', "ab"),
        (
            '<p>a <span hidden>x</span><button>y</button><i style="display: none">z</i>b',
            "a b",
        ),
        ('<p>a <i aria-hidden="true">icon</i> <b aria-hidden="false">b</b>', "a b"),
        ("<title>Only a title</title><nav>and a menu</nav>", ""),
        (
            '<div class="with-sidebar css-1ad9"><p>a</div><div id="ad2"><p>b, c.</div>',
            "a",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='", "cut off"),
        ("<p>same</p><p>same</p>", "same\nsame"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_edge_cases(source, text):
    assert extract_page_text(source) == text


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        (
            '<pre><code>x = 1 <span class="hl-comment"># one</span></code></pre>',
            ["x = 1 # one"],
        ),
        ('<div class="scroll"><div><pre>x = 1</pre></div></div>', ["x = 1"]),
        (
            '<section id="social-life"><h2>Social life</h2><p>So.</section>',
            ["Social life", "So."],
        ),
        ('<section id="newsletter"><h2>Newsletter</h2><p>Sign up.</section>', []),
        (
            '<table><thead><tr class="header"><th>Year</thead><tr><td>1999</table>',
            ["Year", "1999"],
        ),
        (
            "<section><header><h2>Part two</h2></header><p>More.</section>",
            ["Part two", "More."],
        ),
        ('<h2><a href="#two">Part two</a></h2>', ["Part two"]),
        (
            "<p>a <picture><img></picture> <math><mi>x</mi></math> <x-y>b</x-y>.</p>",
            ["a x b."],
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_distinguishes_article_content_from_boilerplate(part, lines):
    source = "<nav>{links}</nav><article>{title}{paragraphs}".format(**PARTS) + part
    assert extract_page_text(source).split("\n") == [TITLE, *LINES, *lines]


def test_prefers_short_article_over_longer_sibling_text():
    source = "<article>{title}<p>Yes</article><div>{paragraphs}</div>".format(**PARTS)
    assert extract_page_text(source) == f"{TITLE}\nYes"


def test_drops_dominant_sidebar_when_title_is_outside_it():
    source = '<div>{title}<p>Yes</div><div class="sidebar">{paragraphs}</div>'.format(
        **PARTS
    )
    assert extract_page_text(source) == f"{TITLE}\nYes"


def test_handles_long_and_deeply_nested_pages():
    assert extract_page_text("<p>One more.</p>" * 50_000) == "\n".join(
        ["One more."] * 50_000
    )
    assert (
        extract_page_text("<div><b>" * 20_000 + "Deep down." + "</i>" * 20_000)
        == "Deep down."
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS)) + list("<>&\"' "))
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "<p>Hi.", 0), (None, "<p>Hi.", 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    assert [row.text for row in extract_main_text(pages).collect()] == [
        "",
        "",
        "Hi.",
        "Hi.",
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_returns_full_text_of_every_article(spark, medium_dir):
    results_by_id = index_by_id(queries.page_texts(spark, medium_dir), "page_id")
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert results_by_id[page["page_id"]][1:] == (page["url"], text, len(text))
