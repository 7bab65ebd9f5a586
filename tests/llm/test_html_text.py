"""Tests that the full article is extracted without boilerplate across page layouts. All pages here are synthetic."""

import random
import re
from html import unescape

import pytest

from legwork.llm.html_text import extract_main_text, main_text
from legwork.llm.queries import page_texts
from tests.llm.support import create_pages_df, random_prose, read_stored_rows
from tests.support import sort_rows, collect_sorted_rows

TITLE = "A title"
FIRST = random_prose(1, 36)
SECOND = random_prose(2, 27)
THIRD = random_prose(3, 18)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><ul><li>one<li>two</ul><p class=last>{THIRD}</p><p>End</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
ARTICLE_WITH_DIVS = re.sub("<p>(.*?)</p>", r"<div>\1</div>", ARTICLE)
EXPECTED = "\n".join([TITLE, FIRST, "Part two", SECOND, "one", "two", THIRD, "End"])
LINKS = "".join(
    f'<li><a href="/{number}">Section {number}, with news</a></li>'
    for number in range(30)
)
COMMENTS = "".join(
    f"<article><p>{random_prose(number, 36)}</p></article>" for number in range(10, 30)
)
COOKIE_NOTICE = "We store some data, as everyone does. Please agree, or leave."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE}</article>
        <aside><p>{random_prose(4, 300)}</p></aside><section id=comments>{COMMENTS}</section></main>
        <footer>{COOKIE_NOTICE}</footer>""",
    "named divisions": f"""<div id="siteHeader">{COOKIE_NOTICE}</div><div class="page has-sidebar"><div class=post>{ARTICLE}
        </div><div class="comment-list">{COMMENTS}</div><div class=sidebar>{random_prose(4, 300)}</div></div>""",
    "nameless divisions": f"""<div class=a><ul>{LINKS}</ul></div><div class=b>{COOKIE_NOTICE}</div><div class=c>{ARTICLE}</div>
        <div class=d><p>{COOKIE_NOTICE}</p><p>{random_prose(4, 18)}</p></div>""",
    "furniture inside the article": f"""<article><header><h1>{TITLE}</h1></header><div class=share>Share this</div>
        <div>{BODY.replace("<h2>", f"<div class='ad slot'>{COOKIE_NOTICE}</div><h2>")}</div><ol>{LINKS}</ol>
        <form><p>{COOKIE_NOTICE}</p><button>Send</button></form><footer>{COOKIE_NOTICE}</footer></article>""",
    "title outside the body": f"<div><h1>{TITLE}</h1><div class=text>{BODY}</div></div><div class=z>{COOKIE_NOTICE}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td class=wide>{ARTICLE}<tr><td>{COOKIE_NOTICE}</table>",
    "form around the page": f"<form><div class=menu>{COOKIE_NOTICE}</div><div>{ARTICLE}</div><p>{COOKIE_NOTICE}</p></form>",
    "bare body": f"<html><head><title>Site</title></head><body><div>{COOKIE_NOTICE}</div>{ARTICLE}<div>{COOKIE_NOTICE}</div>",
    "sections": f"<main><section><h1>{TITLE}</h1></section><section>{BODY}</section></main><div>{COOKIE_NOTICE}</div>",
    "divisions as paragraphs": f"<div class=a>{ARTICLE_WITH_DIVS}</div><div>{COOKIE_NOTICE}</div>",
    "teasers": f"<article class=x><p>{COOKIE_NOTICE}</p></article><article>{ARTICLE}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a \n\t b<br>c </p>", "a b c"),
        (
            "<p>un<b>cu</b>t <a href=x>link</a>, &amp;lt; &#x1F600; &eacute;&nbsp;1 < 2",
            "uncut link, &lt; 😀 é 1 < 2",
        ),
        ("<P TITLE='a>b'>one<P>two", "one\ntwo"),
        ("<b><p>crossed</b> tags</p></div></i>", "crossed tags"),
        (
            "<script>'</p><p>no'</script><!-- <p>no --><style>p{}</style><p>yes<span hidden>no</span><svg/>!",
            "yes!",
        ),
        (
            "<p>seen</p><p style='display: none'>unseen</p><script>never closed <p>no",
            "seen",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        ("no markup at all", "no markup at all"),
        (f"<div class=x>{COOKIE_NOTICE}</div><article><p>Hi.</p></article>", "Hi."),
        (
            f"<header><h1>Site</h1></header><ul>{LINKS}</ul><div class=ad>{COOKIE_NOTICE}</div><footer>{COOKIE_NOTICE}",
            "",
        ),
    ],
    ids=range(11),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


def test_handles_deeply_nested_long_and_malformed_html():
    assert main_text("<div>" * 30_000 + "Deep." + "</span>" * 30_000) == "Deep."
    assert main_text("<article>" + "<p><b>Line." * 30_000) == "\n".join(
        ["Line."] * 30_000
    )
    assert main_text("<a b='" * 100_000) == ""
    rng = random.Random(0)
    fragments = "< > / = ' \" <p <li <td <tr> </ul> <a </a> <article> <form> <h1> <header> <!-- --> <![ &# text. hidden"
    fragments = fragments.split()
    for _ in range(3000):
        text = main_text(rng.choice(["", " "]).join(rng.choices(fragments, k=20)))
        assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for page_id, url, html in read_stored_rows(
        medium_tables, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, medium_tables)) == sort_rows(expected)


def test_handles_null_duplicate_and_empty_input(spark):
    pages_df = create_pages_df(
        spark, [(None, None, "<p>Text."), (1, "u", None), (1, "u", None), (2, "", "")]
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, None, "Text."),
        (1, "u", ""),
        (1, "u", ""),
        (2, "", ""),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
