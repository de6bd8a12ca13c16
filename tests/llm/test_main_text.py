"""Tests for main text extraction. All pages are synthetic, including the malformed ones."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm.main_text import extract_main_text, extract_page_text
from tests.builders import create_df, read_rows
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = "The wind rose in the night, and by morning every turbine on the ridge was turning. Output doubled."
SECOND_PARAGRAPH = "Prices fell, as they do, until the grid could take no more; then some machines had to stop."
BODY_HTML = f"<h1>Storm</h1><p>{FIRST_PARAGRAPH}</p><h2>Prices</h2><ul><li>low<li>lower</ul><p>{SECOND_PARAGRAPH}<p>End."
ARTICLE_TEXT = f"Storm\n{FIRST_PARAGRAPH}\nPrices\nlow\nlower\n{SECOND_PARAGRAPH}\nEnd."
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(9))
    + "</ul>"
)
COMMENT_TEXT = "I have read this twice, and still, I must say, I don't agree at all."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f'<div id="topNav">{COMMENT_TEXT}</div><div class="story has-sidebar">{BODY_HTML}</div><aside>{COMMENT_TEXT * 9}</aside>',
        f'<article>{BODY_HTML}<div class="ad-slot">{COMMENT_TEXT}</div><section id="comments"><p>{COMMENT_TEXT * 9}</section></article>',
        f'<div class="a">{MENU_HTML}</div><div class="b">{BODY_HTML}</div><div class="c">Made in 2020</div>',
        f'<div class="b">{BODY_HTML}</div><div class="c">'
        + f"<div><p>{COMMENT_TEXT}</p></div>" * 12
        + "</div>",
        f'<form><div class="sidebar-layout"><nav>{MENU_HTML}</nav><div>{BODY_HTML}</div></div></form>',
        f"<main>{BODY_HTML}</p>{MENU_HTML}<form><label>{COMMENT_TEXT}</label><button>Send</button></form></main>",
        f'<title>T</title><script>a="</p>{COMMENT_TEXT}"</script><style>p{{}}</style>{BODY_HTML}<p hidden>{COMMENT_TEXT}</p><!-- x -->',
        f'<div><h1>Storm</h1><div class="x">{BODY_HTML.removeprefix("<h1>Storm</h1>")}</div></div>',
    ],
    ids=[
        "semantic tags",
        "class names",
        "furniture inside the article",
        "no hints at all",
        "unmarked comments longer than the article",
        "wrappers named like furniture",
        "link list and form",
        "unseen text",
        "title outside the text's container",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


BODY_HTML_WITHOUT_TITLE = BODY_HTML.removeprefix("<h1>Storm</h1>")
COMMENTS_HTML = f"<article><p>{COMMENT_TEXT * 3}</p></article>" * 3
MISLEADING_LAYOUTS = {
    "nested articles": f"<article>{BODY_HTML}<section><h2>3 responses</h2>{COMMENTS_HTML}</section></article>",
    "sibling articles": f"<main><article>{BODY_HTML}</article>{COMMENTS_HTML}</main>",
    "only the comments are articles": f"<div>{BODY_HTML}</div><div>{COMMENTS_HTML}</div>",
    "teaser with a headline": f"<article><h1>Also</h1><p>Read on.</article><article>{BODY_HTML}</article>",
    "table cells": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>Buy now, cheap.<tr><td>Made in 2020.</table>",
    "nameless divisions": f"<div><p>We use biscuits, sorry.</div><div>{BODY_HTML}</div><div><p>{COMMENT_TEXT}</div>",
    "numbered classes": f'<div class="col1">{BODY_HTML}</div><div class="col2"><p>{COMMENT_TEXT}</div>',
    "sections": f"<div><section>{BODY_HTML.replace('<h2>', '</section><section><h2>')}</section></div>",
    "header in main": f"<header><h1>Site</h1></header><main><header><h1>Storm</h1></header>{BODY_HTML_WITHOUT_TITLE}</main>",
    "header of the entry": f'<div><div class="entry-header"><h1>Storm</h1></div><div>{BODY_HTML_WITHOUT_TITLE}</div></div>',
    "inline advert": f'<article>{BODY_HTML}<span class="ad">{COMMENT_TEXT}</span></article>',
    "dialog": f'<div role="dialog"><p>{COMMENT_TEXT * 9}</div><div>{BODY_HTML}</div>',
    "custom elements": f"<site-header>{COMMENT_TEXT}</site-header>{BODY_HTML.replace('night', '<x-y>night</x-y>')}",
    "unclosed menu": f"<nav>{MENU_HTML}<main>{BODY_HTML}</main>",
    "article named like furniture": f'<article class="comments-open">{BODY_HTML}</article><aside>{COMMENT_TEXT * 9}</aside>',
    "anchored heading": BODY_HTML.replace(
        "<h2>Prices", '<h2 id="market-share"><a href="#market-share">Prices</a>'
    ),
    "body named like furniture": f'<div><h1>Storm</h1><div class="entry-content share-enabled">{BODY_HTML_WITHOUT_TITLE}</div></div>',
    "body with a hint of furniture": f'<h1>Storm</h1><div class="share-enabled">{BODY_HTML_WITHOUT_TITLE}</div><div>Made in 2020</div>',
    "lesser headline in a wrapper": f'<div class="page right-sidebar"><h2>Storm</h2>{BODY_HTML_WITHOUT_TITLE}</div><div>Since 2020</div>',
    "lesser headline in a form": f"<header><h1>Site</h1></header><form><div><h2>Storm</h2>{BODY_HTML_WITHOUT_TITLE}</div>{MENU_HTML}</form>",
    "lesser headline and comments": f'<h2>Storm</h2>{BODY_HTML_WITHOUT_TITLE}<div id="comments"><h2>Comments</h2><p>{COMMENT_TEXT * 9}</div>',
    "a thousand comments": f'<article>{BODY_HTML}<div id="comments">'
    + f"<p>{COMMENT_TEXT}" * 1000,
    "body beside the article": f"<nav>{MENU_HTML}</nav><article><h1>Storm</h1></article><div>{BODY_HTML_WITHOUT_TITLE}</div><p>Bye</p>",
}
for topic in ("market-share", "related-work", "social-impact", "ad-revenue"):
    MISLEADING_LAYOUTS[topic] = (
        f"<article>{BODY_HTML.replace('<h2>', f'<section id={topic}><h2>')}</section></article>"
    )
BOILERPLATE_SNIPPETS = {
    "advert": f'<div class="werbung">{COMMENT_TEXT}</div>',
    "advert in a paragraph": '<div id="x7"><p>Buy now, cheap.</p></div>',
    "comments": f'<section id="kommentare"><h3>Kommentare</h3><p>{COMMENT_TEXT}</p><p>lol</p></section>',
    "comments in a list": f'<div class="kommentare"><ul><li>{COMMENT_TEXT}<li>lol</ul></div>',
    "many comments": '<div class="kommentare">'
    + f'<div class="x7"><p>{COMMENT_TEXT}</p></div>' * 9
    + "</div>",
    "nameless comments": f"<div><div><p>{COMMENT_TEXT}</p></div><div><p>lol</p></div></div>",
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_article_despite_misleading_or_missing_hints(layout):
    assert extract_page_text(MISLEADING_LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize("insert", BOILERPLATE_SNIPPETS)
def test_text_ratios_detect_boilerplate_without_known_class_or_id(insert, container):
    for body in BODY_HTML + BOILERPLATE_SNIPPETS[insert], BODY_HTML.replace(
        "<h2>", f"{BOILERPLATE_SNIPPETS[insert]}<h2>"
    ):
        assert extract_page_text(f"<{container}>{body}</{container}>") == ARTICLE_TEXT
        assert len(
            extract_page_text(f"<{container}>{body}</{container}>", threshold=0.01)
        ) > len(ARTICLE_TEXT)


def test_keeps_tables_code_blocks_and_short_sections_in_article():
    parts = [
        '<div class="full"><div class="wide"><table><tr><td class="x">a<td><div class="y">b</div></table></div></div>',
        '<div class="highlight"><pre>c</pre></div><div class="note"><p>d</p></div>',
        '<section id="steps"><h2>e</h2><ol><li>f</ol></section><section><section><p>g</section></section>',
    ]
    assert extract_page_text(f"<article>{BODY_HTML}{''.join(parts)}</article>").split(
        "\n"
    ) == [*ARTICLE_TEXT.split("\n"), *"abcdefg"]


def test_keeps_long_prose_despite_boilerplate_class_name():
    body = f"<p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}" * 40
    assert extract_page_text(
        f'<div>Hi</div><div class="sidebar">{body}</div>'
    ) == "\n".join([f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"] * 40)


@given(
    st.lists(
        st.lists(st.lists(st.text("ab,.", min_size=1), min_size=1), min_size=1),
        min_size=1,
    ),
    st.floats(0.2, 1),
)
def test_sibling_divs_are_selected_by_text_ratio_score(paths, threshold):
    def compute_score(containers: list[list[str]]) -> float:
        blocks = sum(containers, [])
        length = len("".join(blocks))
        punctuation_count = len(re.findall("[,.]", "".join(blocks)))
        return (
            length
            / len(blocks)
            * (length / len(containers))
            * (1 + punctuation_count / len(containers))
        ) ** 0.5

    divs = [
        ("k" * number, blocks)
        for number, containers in enumerate(paths, start=1)
        for blocks in containers
    ]
    page = "".join(
        f'<div class="{class_name}"><p>{"<p>".join(blocks)}</div>'
        for class_name, blocks in divs
    )
    selected = [
        containers
        for containers in paths
        if compute_score(containers) >= threshold * max(map(compute_score, paths))
    ]
    assert extract_page_text(page, threshold).split("\n") == sum(sum(selected, []), [])


def test_keeps_lead_paragraph_and_text_after_ad():
    parts = [
        SECOND_PARAGRAPH,
        f"<p>{FIRST_PARAGRAPH}" * 8,
        "Buy now, cheap.",
        f"<p>{SECOND_PARAGRAPH}",
        f"<div><p>{COMMENT_TEXT}</div>" * 3,
    ]
    page = "".join(
        f'<div class="{class_name}">{part}</div>'
        for class_name, part in zip("abcde", parts)
    )
    assert extract_page_text(f"<div><h1>Storm</h1>{page}</div>").split("\n") == [
        "Storm",
        SECOND_PARAGRAPH,
        *[FIRST_PARAGRAPH] * 8,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\tb&nbsp;&amp; <b>c</b><i>d</i><br>&#x1F600;&lt;p&gt;</p>",
            "a b & cd 😀<p>",
        ),
        (
            '<p>Read <a href="/">this</a> today.<p><b>open<br><p>next</b> on',
            "Read this today.\nopen\nnext on",
        ),
        ("<article><h1>A</h1><p>B</p></article><div>" + COMMENT_TEXT * 9, "A\nB"),
        ("plain words", "plain words"),
        (f"<nav>{MENU_HTML}</nav><footer>{COMMENT_TEXT}</footer>", ""),
        ("<div>" * 20_000 + "deep.", "deep."),
    ],
    ids=[
        "white space and references",
        "inline markup",
        "tiny article",
        "no markup",
        "all furniture",
        "deep",
    ],
)
def test_outputs_one_line_per_block(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a </a> <![ <!-- <div/> </div> <td> <tr> <svg> & x. > <? </ ".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    ("markup", "times"),
    [('<a href="/next', 1), ("<a ", 100_000), ("<!-- <b>", 100_000)],
)
def test_drops_unterminated_markup(markup, times):
    assert extract_page_text(BODY_HTML + markup * times) == ARTICLE_TEXT


def test_decodes_character_references_of_any_length():
    page = f"<p>{FIRST_PARAGRAPH} &#{'0' * 9000}65; &#{'9' * 9000}; &#{'0' * 9}; R&D"
    assert (
        extract_page_text(page)
        == f"{FIRST_PARAGRAPH} A \N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER} R&D"
    )


def test_extracts_sample_articles_with_and_without_semantic_tags(data_dir):
    pages = [row["html"] for row in read_rows(str(data_dir / "sf0.1"), "pages")]
    matches_without_hints = 0
    for page in pages:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        article = "\n".join(filter(None, lines))
        assert extract_page_text(page) == article
        matches_without_hints += (
            extract_page_text(
                re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
            )
            == article
        )
    assert matches_without_hints >= 0.95 * len(pages)


def test_extract_main_text_returns_one_row_per_page(spark):
    long_html = f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (1, "u", BODY_HTML),
        (1, "u", BODY_HTML),
        (2, None, None),
        (None, "v", ""),
        (3, "w", long_html),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    texts = [ARTICLE_TEXT, ARTICLE_TEXT, "", "", "\n".join([FIRST_PARAGRAPH] * 20_000)]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert Counter(
        map(
            tuple,
            extract_main_text(pages_df.withColumn("text", pages_df.url)).collect(),
        )
    ) == Counter(expected)
