"""Main text of pages: cuts equal to trying every labelling, and texts equal to the articles."""

from __future__ import annotations

import html
import random
import re
from functools import cache
from itertools import product

import pytest

from tripscope.llm import html_text
from tripscope.sources.tables import read_table


def test_minimum_cut_costs_least():
    rnd = random.Random(3)
    for _ in range(300):
        n = rnd.randint(0, 7)
        a, b = [rnd.randint(0, 9) for _ in range(n)], [rnd.randint(0, 9) for _ in range(n)]
        edges = [(*rnd.sample(range(n), 2), rnd.randint(0, 6)) for _ in range(rnd.randint(0, 12))] if n > 1 else []

        def cost(labels, a=a, b=b, edges=edges):
            return sum(y if x else z for x, y, z in zip(labels, b, a)) + sum(w for i, j, w in edges if labels[i] != labels[j])

        assert cost(html_text.minimum_cut(a, b, edges)) == min(map(cost, product([False, True], repeat=n)))


def _article(page: str) -> str:
    """The text of the only article element, read with plain replacements."""
    inside = page.split("<article>")[1].split("</article>")[0]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", inside))).split())


def test_stored_pages(spark, small_dir):
    pages = {r.page_id: r for r in read_table(spark, small_dir, "pages").collect()}
    rows = html_text.page_texts_job(spark, small_dir).collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, _article(pages[r.page_id].html), len(r.text))


# Made-up pages around one story.
STORY = "<h1>A  title</h1><p>First <i>part</i>ly told, &amp; then some more of the story.</p><p>Ja.</p><p>The end of the story came late, as ends do.</p>"
TEXT = "A title First partly told, & then some more of the story. Ja. The end of the story came late, as ends do."
NAV = "<ul><li><a href='/'>Home</a></li><li><a href='/x'>Other things</a></li></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><nav>{NAV}</nav><article>{STORY}</article><footer>Rights of all kinds, reserved.</footer>",
        f"<div id=menu>{NAV}</div><main>{STORY}<section class='comments'><article><p>I liked this story a lot, thanks.</p></article></section></main>",
        f"<header><p>Our site, since 1999.</p></header><article>{STORY}<aside>Did you know? We sell books, too.</aside></article>",
        f"<div class='cookie notice'>We use cookies, as you know.</div><article>{STORY}</article><form>Your name: <input></form>",
        f"<SCRIPT>if (a<b) '</p>'</SCRIPT><article>{STORY}</article><!-- <p>gone</p> --><div class='ad'>Buy this, it is good.</div><a href=\"cut",
    ],
)
def test_parts_that_do_not_belong(spark, page):
    pages = spark.createDataFrame([(1, "u", page, "x")], "page_id long, url string, html string, text string")
    assert html_text.page_texts(pages).first().text == TEXT


# A comment or advert that is as long as a story.
LONG = "".join(f"<p>Sentence number {i} of a text that is quite long, and reads like any other text.</p>" for i in range(6))


@pytest.mark.parametrize(
    "page",
    [
        f"<div id='header'><p>Our site has told stories since 1999, and it will go on.</p></div><article>{STORY}</article>",
        f"<div class='site-header'>Our site has told stories since 1999, and it will go on.</div><div>{STORY}</div>",
        f"<article>{STORY}<ol class='commentlist'><li>I liked this story a lot, thanks for telling it.</li></ol></article>",
        f"<article>{STORY}<div class='user-comments'>{LONG}</div></article>",
        f"<div class='gdpr'>We use cookies to make this site better, as you know.</div><article>{STORY}</article>",
        f"<article>{STORY}<div class='ad'>{LONG}</div></article>",
        f"<div><button>Menu</div><article>{STORY}</article>",
        f"<button class=x>Menu<article>{STORY}<p><select><option>One<option>Two</p></article>",
        f"<article><button><div>Buy</div> now</button>{STORY}<object data=x><p>No player.</p></object></article>",
    ],
)
def test_usual_markup(spark, small_dir, page):
    assert html_text.main_text(page, stored_weights(spark, small_dir)) == TEXT


@cache
def stored_weights(spark, data_dir):
    return html_text.learn_weights(read_table(spark, data_dir, "pages"))


@pytest.mark.parametrize(
    "page",
    [
        f"<body class='no-sidebar comments-open'><article class='post no-sidebar'>{STORY}</article><div class='site-footer'>Rights of all kinds, reserved.</div>",
        f"<main class='content with-sidebar widget'>{STORY}</main><div id='main-sidebar'><p>We sell books, too.</p></div>",
        f"<article><section id='social-history'>{STORY}</section><div class='comments-area'><article>Nice story.</article></div></article>",
    ],
)
def test_names_are_compared_whole(spark, page):
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert html_text.page_texts(pages).first().text == TEXT


def test_long_text_outweighs_a_name():
    weights = [-0.4, 1.3, -2.7, -0.5, 0.7]
    story = [f"Part {i} of the story goes on for a while, with more of the same in it." for i in range(8)]
    assert html_text.main_text(f"<div class='widget'><p>{'<p>'.join(story)}</div>", weights) == " ".join(story)
    assert html_text.main_text(f"<div class='widget'><p>{story[0]}</div>", weights) == ""


def test_long_attributes():
    long = "a > b, class='ad' " * 500
    for page in (f'<nav data-props="{long}">Home</nav><article data-props="{long}">{STORY}</article>', f"<article>{STORY}<aside data-x='{long.replace(chr(39), '')}'>More.</aside></article>"):
        assert html_text.main_text(page, [0.0] * 5) == TEXT


def test_quotes_without_an_end():
    assert html_text.main_text(f'<nav>Home</nav><article title="cut>{STORY}</article>', [0.0] * 5) == TEXT
    # Damaged markup made up for the test; each page would take minutes if every tag were searched for up to its end.
    for part in ('<a ">"', "<a b='>\"", '<a b="', "<a '", "<a b=\">\"", "a" * 9 + "<"):
        html_text.blocks(part * 100_000)
    html_text.blocks(f"<div {'a' * 500_000}=b {' ' * 500_000}>")


def test_formulas_and_empty_drawings():
    page = (
        "<article><p>So <math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>a=2</annotation></semantics></math> holds."
        "<svg class='i'/><p>More <svg/>text<math/> here <svg><text>no</text></svg>and<svg-icon></svg-icon> there.</article>"
    )
    assert [b.text for b in html_text.blocks(page)] == ["So a=2 holds.", "More text here and", "there."]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", f"<article>{STORY}"), (3, "u", "<"), (3, "u", "<"), (4, "u", "<div>" * 50_000 + "<article>deep</article>")]
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((str(r.page_id), r.text) for r in found if r.page_id != 3) == [("1", ""), ("2", ""), ("4", "deep"), ("None", TEXT)]
    assert len(found) == 6
    assert html_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
