"""Test main text extraction on synthetic pages with different layouts, and on the sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixlex.llm import queries
from pixlex.llm.__main__ import main
from pixlex.llm.main_text import extract_main_text, main_text
from tests.llm.samples import stored
from tests.samples import make_df
from tests.support import assert_same_rows, get_physical_plan

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, the mill and the school were under water."
SECOND_PARAGRAPH = "Nobody was hurt. Still, the council met at noon, and it asked the county for pumps, sand and boats."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Weather")
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <h1> <header> </b> <b> <![ <!-- < & x.".split()
READER_COMMENT = (
    "I was there, and I can tell you, it was worse than that, much worse. Ask anyone."
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}</article></main>"
        f"<aside><p>{READER_COMMENT}</p></aside><footer>&copy; Site. All rights reserved.</footer>",
        f'<div id="cookieNotice">We use cookies, sadly.</div><div class="story">{BODY}'
        '<div class="ad-300">Buy, buy!</div></div>'
        f'<div class="comments">{f"<article><p>{READER_COMMENT}</p></article>" * 30}</div>',
        f'<div class="q"><ul>{LINKS}</ul></div><div class="w">Sale today</div><div class="e">{BODY}</div>'
        f'<div class="r">{f"<div class=t><p>{READER_COMMENT}</p></div>" * 12}</div><div class="z">Imprint</div>',
        f"<table><tr><td class=a><ul>{LINKS}</ul>Since 1998<td class=b>{BODY}<tr><td class=c>Webmaster</table>",
        f'<title>T</title><style>p{{}}</style><script>var t="</p>";</script><div><p>{FIRST_PARAGRAPH}<!-- no --><p hidden>no'
        f'<p>{SECOND_PARAGRAPH}<button>Share</button></p><form><p>{READER_COMMENT}</p></form><span style="display: none">no</span></div>',
    ],
    ids=[
        "semantic tags",
        "telling names",
        "meaningless names",
        "table layout",
        "unread elements",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_keeps_short_blocks_alongside_article_paragraphs():
    page = (
        f'<form><div class="with-sidebar"><div class="x"><h1>Flood</h1><div class="y"><p>{FIRST_PARAGRAPH}</p><h2>Help</h2>'
        f"<ul><li>sand<li>boats</ul><table><tr><td>3<td>4</table><blockquote><p>Wet</p></blockquote><p>{SECOND_PARAGRAPH}</p>"
        '</div></div><div class="sidebar">Other, things.</div></div></form>'
    )
    assert (
        main_text(page)
        == f"Flood {FIRST_PARAGRAPH} Help sand boats 3 4 Wet {SECOND_PARAGRAPH}"
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><header><h1>A</h1><p>By X</p></header>"
    page += "<p><b>caf&eacute;\n &amp;amp; <i>t</i>ea<br>x<p>&#x1F600; <a>y"
    assert main_text(page) == "A café &amp; tea x 😀 y"


def test_keeps_captions_plain_divs_and_anchors_in_article():
    page = f'<article><a name="top">{BODY}<figure><figcaption>Mill</figcaption></figure><div><div>End</div></article>'
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Mill End"


def test_prefers_one_word_article_over_longer_boilerplate():
    assert (
        main_text(
            f'<div class="ad">{FIRST_PARAGRAPH}</div><article><p>Hi</p></article><footer>{SECOND_PARAGRAPH}</footer>'
        )
        == "Hi"
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_extract_main_text_handles_edge_cases(spark):
    long_page = f"<article>{BODY * 3000}</article>"
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{FIRST_PARAGRAPH}</nav>"),
        (4, long_page),
        (None, "<div>" * 20_000 + "é"),
        *[(5, BODY)] * 2,
    ]
    pages_df = make_df(spark, pages, "page_id long, html string").selectExpr(
        "*", "'clash' AS text", "'clash' AS n_chars"
    )
    expected_texts = [
        "",
        "",
        "",
        " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3000),
        "é",
        *[f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"] * 2,
    ]
    assert_same_rows(
        extract_main_text(pages_df),
        [(page[0], text, len(text)) for page, text in zip(pages, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_articles_matches_article_elements_on_sample_data(spark, data_dir):
    expected = []
    for page_id, url, page in stored(data_dir, "pages", "page_id", "url", "html"):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_articles(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") <= 2
    )


def test_cli_writes_query_result_to_parquet(spark, data_dir, tmp_path):
    main(["page_articles", data_dir, f"{tmp_path}/articles"])
    assert spark.read.parquet(f"{tmp_path}/articles").count() == len(
        stored(data_dir, "pages", "page_id")
    )
