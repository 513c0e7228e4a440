"""Tests for main-text extraction on synthetic HTML pages with known article text."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm.main_text import (
    TextRegion,
    extract_main_text,
    find_text_regions,
    main_text_from_html,
)
from tests.support import to_multiset, frame

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower road was under water again."
SECOND_PARAGRAPH = "Engineers said that the old wall had held, though nobody could say for how much longer."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>It fell.</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} It fell. Later {SECOND_PARAGRAPH} End."
LINKS = "<ul>" + "<li><a href='/x'>Another story worth reading</a></li>" * 5 + "</ul>"
COMMENTS_HTML = (
    "<p>I have lived here for forty years and never saw the like of it, not once.</p>"
    * 9
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section><article class=comment>{COMMENTS_HTML}</article></section></main>
        <aside><article>{COMMENTS_HTML}</article></aside><footer>{SECOND_PARAGRAPH}</footer>""",
    "named boxes": f"""<div id="cookieNotice">{FIRST_PARAGRAPH}</div><div class="page has-sidebar">
        <div class="text">{BODY}</div><div class="side-bar">{SECOND_PARAGRAPH}</div></div>
        <div id=comments><p>{FIRST_PARAGRAPH}</p></div><div role="contentinfo">{SECOND_PARAGRAPH}</div>""",
    "nameless boxes": f"""<div>We use biscuits.</div><div>{LINKS}</div><div>{BODY}</div>
        <div><h3>Talk</h3>{COMMENTS_HTML}</div><div>&copy; Somebody</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now<tr><td>Imprint</table>",
    "flat": f"<p>Welcome</p>{LINKS}{BODY}{LINKS}<p>Imprint</p>",
    "in a form": f"<form><div>{LINKS}</div><div>{BODY}</div><label>Name</label></form>",
    "interrupted": f"""<article><header><h1><a href=/>Flood</a></h1></header>{LINKS}<div><p>{FIRST_PARAGRAPH}
        <p class=ad>Buy now<p>It fell.</div><form><p>Sign up</p></form><h2>Later</h2>
        <p hidden>x<p>{SECOND_PARAGRAPH}<span class="share">Share</span></p>{LINKS}<p>End.</p>
        <article>{COMMENTS_HTML}</article><footer>Tags</footer></article>""",
    "split": f"""<div><h1>Flood</h1></div><div class=part><p>{FIRST_PARAGRAPH}<p>It fell.</div>
        <div class=advert>{FIRST_PARAGRAPH}</div><div class=part><h2>Later</h2>{SECOND_PARAGRAPH}<br>End.</div>Imprint""",
    "scripts": f"""<!DOCTYPE html><head><title>T</title><style>p{{}}</style></head>
        <SCRIPT>var a = "</p><p>{FIRST_PARAGRAPH}"</SCRIPT ><!-- <p>{SECOND_PARAGRAPH}</p> --><article title="a>b">{BODY}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text_from_html(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "box", ['<div class="page with-sidebar tag-social">', "<form><main>"]
)
def test_untitled_wrapper_is_not_treated_as_boilerplate(box):
    assert (
        main_text_from_html(
            f"<nav>{LINKS}</nav>{box}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
        )
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


# Page templates where "@" is a placeholder for an article with an h1 or h2 heading.
BOILERPLATE_TEMPLATES = {
    "state in the class": f"<nav>{LINKS}</nav><article class='post comments-open'>@</article>",
    "sidebar layout": f"<div class='sidebar-right'><article>@</article><aside>{FIRST_PARAGRAPH}</aside></div>",
    "sidebar wrap": f"<div class=content-sidebar-wrap><div>@</div><div class=sidebar>{FIRST_PARAGRAPH}</div>",
    "page in a form": f"<form><div>{LINKS}</div><div>@</div><label>Name</label></form>",
    "main role": f"<div>{COMMENTS_HTML}</div><div role=main>@</div>",
    "item property": f"<div itemprop=articleBody>@</div><div>{COMMENTS_HTML}</div>",
    "named content": f"<div class=entry-content>@</div><div class=x9>{COMMENTS_HTML}</div>",
    "counted comments": f"<div>@</div><div><div><h3>12 Comments</h3></div>{COMMENTS_HTML}</div>",
    "comments within": f"<article>@<section><h2>Kommentare (9)</h2>{COMMENTS_HTML}</section></article>",
    "flat comments": f"<div>@<h3>Comments</h3>{COMMENTS_HTML}<h3>Leave a reply</h3>{FIRST_PARAGRAPH}</div>",
    "joined names": f"<div id=cookiebar>{FIRST_PARAGRAPH}</div>@<ol class=commentlist><li>{SECOND_PARAGRAPH}</ol>",
    "labelled advert": f"<article>@<div aria-label=Advertisement>{FIRST_PARAGRAPH}</div></article>",
    "reply links": "<main>@"
    + f"<div><b>Al</b><p>{FIRST_PARAGRAPH}</p><a href=#>Reply</a></div>" * 9,
    "worded notices": f"<div>We use cookies. {FIRST_PARAGRAPH}</div>{LINKS}@<div>&copy; {SECOND_PARAGRAPH}</div>",
    "teaser": f"<article>@</article><div><article><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</article></div>",
    "self-closed elements": "<script src='a.js'/><iframe src=b /><article>@</article>",
    "odd comment ends": f"<!--><!-- {FIRST_PARAGRAPH} --!><article>@</article><!-- {SECOND_PARAGRAPH} -->",
    "unclosed link": "<a href=/>Home<a href=/x>More</a><div>@</div>",
    "frame fallback": f"<noframes>{FIRST_PARAGRAPH}</noframes>@",
    "site title": f"<div><h1>The Daily</h1><p>All the news</p></div><div>{LINKS}</div><div>@</div>",
}


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("page", BOILERPLATE_TEMPLATES)
def test_extracts_article_regardless_of_heading_level(page, heading):
    assert (
        main_text_from_html(
            BOILERPLATE_TEMPLATES[page].replace("@", BODY.replace("h1", heading))
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "article",
    [
        "<main><h1>Flood</h1><p>So.</p><section>@</section><section>@</section></main>",
        "<div class=post><header><h1>Flood</h1></header>@<div class=quote>@</div></div>",
        "<div id=content><h1>Flood</h1><div class=intro>@</div><div class=rest>@@@</div></div>",
        "<article>@<section id=side-effects><h2 id=search-and-rescue>Rescue</h2>@</article>",
        "<article>@<p>It was <mark class=search-hit>very</mark> wet.</p></article>",
        "<article><h1>Syntax</h1>@<h2>Comments</h2>@<h2>Strings</h2>@</article>",
        "<article>@<h2 id=discussion>Discussion</h2>@</article>",
        "<article>@<blockquote>@<footer>The mayor</footer></blockquote></article>",
        "<div><h1>Flood</h1>@<section><h2>Then</h2>@</section><section>@</section></div>",
        "<div><h1>Flood</h1>@<table><tr><td>1<td><p>2</p><p>3</p></table></div>",
        "<div><h1>Flood</h1>@<p>See <a href=x>the report of the river board</a> too.</p></div>",
        "<div><h1>Why sites use cookies</h1>@<p>So they use cookies.</p></div>",
        "<nav><article><h1>Flood</h1>@</article>",
    ],
)
def test_preserves_full_article_text(article):
    article = article.replace("@", f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>")
    expected = " ".join(re.sub("<[^>]*>", " ", article).split())
    assert (
        main_text_from_html(f"<nav>{LINKS}</nav>{article}<div>Imprint</div>")
        == expected
    )


def test_extracts_titled_article_inside_widget():
    html = f"<div class=widget><div class=post>{BODY}</div></div><div id=side>{COMMENTS_HTML}</div>"
    assert main_text_from_html(html) == ARTICLE_TEXT


def test_keeps_first_post_of_thread_and_drops_replies():
    posts = (
        f"<div class=m><p>{text}</p><a href=#>Reply</a></div>"
        for text in (FIRST_PARAGRAPH, SECOND_PARAGRAPH, SECOND_PARAGRAPH)
    )
    assert main_text_from_html("".join(posts)) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    "box", ["div id=sidebar", "div id=side-panel", "div id=search", "form"]
)
def test_boilerplate_only_page_returns_empty_text(box):
    assert (
        main_text_from_html(
            f"<nav>{LINKS}</nav><{box}><h3>About</h3><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
        )
        == ""
    )


def test_handles_html_entities_whitespace_and_inline_tags():
    html = "<p> a&amp;b &lt;p&gt;\n\tc&nbsp;<b>d</b><a href=x>e</a> 1 < 2 &#x1F600;<br>&amp;lt;"
    assert main_text_from_html(html) == "a&b <p> c de 1 < 2 \U0001f600 &lt;"


def test_finds_text_regions_from_sliding_window_sums():
    weights = [0, 5, 0, 0, 7, 1, 0, 0, 0, 9]
    assert find_text_regions(weights, 3) == [
        TextRegion(foot=1, dive=6, peak=8, weight=13),
        TextRegion(9, 10, 9, 9),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> </article> <li> <td> <tr> <a href=x> </a> <h1> <nav> "
            "<svg> </svg> <main> <b> </b> </body> <br> < > <!-- x & &#0; <h2> Comments".split()
            + [
                "<div class=post>",
                "<div role=main>",
                "<form>",
                "<section>",
                "Reply",
                FIRST_PARAGRAPH,
            ]
        )
    )
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = main_text_from_html(" ".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b></i>",
        "<a b='",
        "<!--",
        "<script ",
        "<",
        "&#1",
        "<div><h2>Comments</h2>",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    main_text_from_html(piece * 50_000 + "9" * 50_000)
    assert time.process_time() - start_time < 5


def test_returns_text_for_every_input_row(spark):
    long_text = " ".join([FIRST_PARAGRAPH] * 20_000)
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "<p>\U0001f600": "\U0001f600",
        long_text: long_text,
    }
    pages = [(page_id, None, html) for page_id in (None, 1, 1) for html in text_by_html]
    schema = "page_id long, url string, html string, text int, n_chars int"
    result_df = extract_main_text(
        frame(spark, [(*page, 0, 0) for page in pages], schema)
    )
    assert to_multiset(result_df) == to_multiset(
        (n, url, text_by_html[html], len(text_by_html[html])) for n, url, html in pages
    )
    assert extract_main_text(frame(spark, [], schema)).collect() == []
