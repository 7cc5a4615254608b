import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import jobs
from rollcall.llm.html_extraction import extract_articles
from rollcall.llm.html_tree import parse
from rollcall.llm.wrappers import Wrapper
from tests.llm.corpus import make_dataframe, make_random_text, records, stored

# Synthetic site layouts. Only the first identifies the article with semantic markup.
LAYOUTS = {
    "declared": """<header><h1>Site</h1></header><nav>{menu}</nav>
        <div class=cookie-bar>{legal}</div>
        <main><article><h1>{title}</h1>{body}<div class=ad>{advert}</div><div>Share this</div>
        </article><section id=comments>{comments}</section></main><aside>{advert}</aside>""",
    "meaningless classes": """<div class=qa>{menu}</div><div class=qb><p>{legal}</p></div>
        <div class=qc><div class=qd><h1>{title}</h1><div class=qe>{body}</div></div>
        <div class=qf>{comments}</div><div class=qg>{advert}</div></div>""",
    "bare": "{sometimes}<div>{legal}</div><div><h2>{title}</h2>{body}</div><div>All ours</div>",
    "table": """<table><tr><td colspan=2>{legal}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>{advert}</table>""",
    "flat": "<p>{legal}</p><h1>{title}</h1>{body}<p>Please subscribe.</p>",
}


def page(layout, n):
    title = make_random_text(n, 5)
    paragraphs = [make_random_text(100 * n + k, 40) for k in range(1, 2 + n % 4)]
    comments = [
        f"<div class=qx><h4>{make_random_text(-n - k, 2)}</h4><p>{make_random_text(n + k / 9, 45)}</div>"
        for k in (1, 2)
    ]
    source = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}" for text in paragraphs),
        menu="<ul><li><a href=/a>Home</a><li><a href=/b>About</a></ul>",
        legal=make_random_text("legal", 300),
        advert=make_random_text(f"advert {n}", 8),
        comments="".join(comments),
        sometimes="<div>Closed on holidays</div>" * (n % 2),
    )
    return source, " ".join([title, *paragraphs])


def articles(sources):
    trees = [parse(source) for source in sources]
    return list(map(Wrapper(trees).article, trees))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_template_nodes_and_keeps_article_content(layout):
    sources, expected = zip(*(page(layout, n) for n in range(1, 9)))
    assert articles(sources) == list(expected)


def test_template_detection_needs_two_pages_without_semantic_markup():
    sources, expected = zip(*(page("bare", n) for n in (2, 4)))
    assert articles(sources[:1]) != [expected[0]]
    assert articles(sources) == list(expected)


def test_duplicate_pages_and_shared_article_lines_are_not_boilerplate():
    source, text = page("declared", 1)
    assert articles([source.replace("Share this", "")] * 9) == [text] * 9
    texts = [
        ["Released under a licence."] * (n % 2) + [make_random_text(n, 30)]
        for n in range(20)
    ]
    assert articles([f"<article><p>{'<p>'.join(t)}" for t in texts]) == list(
        map(" ".join, texts)
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#x1F642; 1 < 2",
            "ab c d <e> &amp; 🙂 1 < 2",
        ),
        (
            '<title>t</title><SCRIPT>"<p>x"</script><!-- <p>y --><p title="a>b">z<style>p{}',
            "z",
        ),
        ("<p>a<span hidden>b</span></p><form><p>Log in</form></div></p>c", "a c"),
        ("<form><div class=has-sidebar><h1>a</h1><p>b</div></form>", "a b"),
        ("<div class=cookieBar>x</div><p>a <span class=ad>buy</span> b", "a b"),
        (
            "<div><div class=post-header><h1>a</h1></div><div><p>long text</div></div>",
            "a long text",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>nothing else</nav>", ""),
    ],
)
def test_parses_markup_leniently(source, expected):
    assert articles([source]) == [expected]


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<article>",
    "<h1>",
    "<a href>",
    "<li>",
    "<",
    "x",
    "y",
    "&#",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=5))
def test_malformed_html_does_not_raise(sources):
    assert all(text == " ".join(text.split()) for text in articles(sources))


def test_splits_large_host_and_preserves_edge_case_pages(spark):
    rows = [(f"https://big.example/{n}", *page("bare", n)) for n in range(1, 200)]
    rows += [
        (f"HTTP://user@Small.example:80/{n}", *page("table", n)) for n in range(1, 4)
    ]
    rows += [(None, "<p>no host", "no host")] * 2 + [
        ("::", None, ""),
        ("https://big.example", "", ""),
    ]
    rows += [
        ("https://long.example", "<p>word" * 100_000, " ".join(["word"] * 100_000))
    ]
    pages = make_dataframe(
        spark, rows, url=pa.string(), html=pa.string(), expected=pa.string()
    )
    extracted = records(extract_articles(pages, cohort_size=32), "url")
    assert len(extracted) == len(rows)
    assert [row["url"] for row in extracted if row["text"] != row["expected"]] == []


def test_job_extracts_article_element_text(spark, medium_dir):
    rows = records(jobs.page_articles(spark, medium_dir), "page_id")
    for row, input_page in zip(rows, stored(medium_dir, "pages"), strict=True):
        article = re.search("<article>(.*)</article>", input_page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert list(row.values()) == [
            input_page["page_id"],
            input_page["url"],
            text,
            len(text),
        ]
