"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pytest

from nightmiles.llm import decision_tree, html_extraction, queries
from nightmiles.llm.corpus import read_table
from nightmiles.llm.sample_pages import generate_sample_pages
from tests.llm.support import with_conflicting_columns
from tests.support import data_folder, frame, collect_rows

STORY = " ".join(["The river rose slowly through the night and the town waited."] * 4)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">Latest news</a></ul>'
BODY = f"<h1>Flood</h1><p>{STORY}<p>Short.<p>See <a href=/m>the map</a> for the closed roads.</p>"
EXPECTED_TEXT = f"Flood\n{STORY}\nShort.\nSee the map for the closed roads."
COMMENT_TEXT = (
    "I was there and it was not like that at all, whatever they may tell you. " * 9
)

LAYOUTS = {
    "semantic": (
        f"<header><h2>Daily</h2></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
        f"<section id=comments><article><p>{COMMENT_TEXT}</article></section></main>"
        "<aside>About us</aside><footer>Imprint</footer>"
    ),
    "named": (
        f'<body class="has-sidebar"><div id="cookieNotice">We use cookies.</div>{LINKS}'
        f'<div class="post-content">{BODY}<p class="ad">Buy now<div class="share">Share</div></div>'
        f'<div class="comment-content"><p>{COMMENT_TEXT}</div>'
    ),
    "bare": f"<div>{LINKS}</div><div>Sale today</div><div>{BODY}</div><div>Imprint 2024</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Weather: fine</table>",
    "meaningless names and longer comments": (
        f"<div class=c1>{LINKS}</div><div id=main><div class=c2>{BODY}<div class=c3>Buy now</div>"
        f"</div><div class=c4>{f'<div class=c5><b>Sam</b><p>{COMMENT_TEXT}</p></div>' * 3}</div></div>"
    ),
    "headline apart": (
        f"<div><h1>Flood</h1><div>{BODY.partition('</h1>')[2]}</div><div><p>Ads here</div></div>"
    ),
    "own header": (
        f"<header><h1>Daily</h1></header><article><header><h1>Flood</h1><p>By Sam</header>"
        f"{BODY.partition('</h1>')[2]}</article>"
    ),
    "paragraphs as boxes": (
        f"<div class=topnav>Hello</div><div><h1>Flood</h1><div>{STORY}</div><div>Short.</div>"
        "<div>See the map for the closed roads.</div></div><div>Imprint</div>"
    ),
    "in sections": (
        f"<main><h1>Flood</h1><section><p>{STORY}</section><div>Buy now</div><section>"
        "<h2>Short.</h2><ul><li>See the map for the closed roads.</ul></section></main>"
    ),
    "line breaks": f"{LINKS}<div>{'<br><br>'.join(EXPECTED_TEXT.splitlines())}</div><div id=foot>Bye</div>",
    "wrapped in a form": f"<form>{LINKS}<article>{BODY}</article><button>Send</button></form>",
    "furniture inside": (
        f"<article>{BODY}<form>Subscribe <input></form><aside>{STORY}</aside>"
        "<p hidden>unseen</p><script>var p = '<p>x</p>'</script><!-- <p>note --></article>"
    ),
}


@pytest.fixture(scope="module")
def tree(spark):
    return html_extraction.train(generate_sample_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = with_conflicting_columns(
        frame(spark, "id INT, html STRING", list(enumerate(pages)))
    )
    return [
        text
        for _, text in collect_rows(
            html_extraction.extract(pages_df, tree), "id", "text"
        )
    ]


def test_query_extracts_article_from_each_page(spark):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = data_folder("sf0.1")
    pages = collect_rows(read_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_rows(queries.page_texts(spark, data_dir)) == expected


def test_generalizes_to_unseen_layouts(spark, tree):
    texts = extract_texts(spark, tree, LAYOUTS.values())
    assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(LAYOUTS, EXPECTED_TEXT)


def test_extracts_full_article_split_across_sibling_divs(spark, tree):
    pages, expected = [], []
    for lengths in [(40, 60), (60, 40), (20, 60), (100, 300), (40, 200, 50)]:
        paragraphs = [" ".join(["word"] * length) for length in lengths]
        divs = map(
            "<div class={}><p>{}</p></div>".format, ("lead", "text", "end"), paragraphs
        )
        pages.append(f"<main><h1>T</h1>{''.join(divs)}</main>")
        pages.append(
            f"{pages[-1]}<div><p><a href=/s>{STORY}</a></div><aside><p>{COMMENT_TEXT}</aside>"
        )
        expected += ["\n".join(["T", *paragraphs])] * 2
    assert extract_texts(spark, tree, pages) == expected


def test_held_out_pages(spark, tree):
    extracted_df = html_extraction.extract(
        generate_sample_pages(spark, 300, seed=1), tree
    )
    assert extracted_df.filter("text = main_text").count() >= 285


def test_edge_case_pages(spark, tree):
    whitespace_page = "<article><p> A&amp;B &#233;&lt;p&gt;\n\t wo<b>rd</b><br>on<br> <br>next</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (whitespace_page, "A&B é<p> word on\nnext"),
        (whitespace_page, "A&B é<p> word on\nnext"),
        (f"</div></p><![odd]><article><b><p>{STORY}</b></i>", STORY),
        ("<div>" * 20_000 + f"<p>{STORY}", STORY),
        (f"<article>{f'<p>{STORY}' * 20_000}", "\n".join([STORY] * 20_000)),
    ]
    assert extract_texts(spark, tree, [page for page, _ in cases]) == [
        text for _, text in cases
    ]


def test_empty_tables(spark, tree):
    assert extract_texts(spark, tree, []) == []
    assert html_extraction.train(generate_sample_pages(spark).limit(0)) is False


def test_decision_tree_learns_two_feature_rule():
    x, y = np.divmod(np.arange(100.0), 10)
    tree = decision_tree.fit_tree(
        {"x": x, "y": y}, (x > 6) & (y < 5), max_depth=3, min_leaf=1
    )
    assert tree == decision_tree.Split(
        "x", 6.5, False, decision_tree.Split("y", 4.5, True, False)
    )
