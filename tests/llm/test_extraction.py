"""All sites and pages here are made up for the tests."""

import html
import os
import random
import re
from itertools import count

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkcurves.llm import jobs
from sparkcurves.llm.alignment import shared_line_mask
from sparkcurves.llm.extraction import extract_main_text
from sparkcurves.llm.html_lines import OUTSIDE, extract_lines
from tests.llm.texts import random_text
from tests.support.frames import assert_rows_equal
from tests.support.sessions import setting


def make_unstructured_page(section: str, *paragraphs: str) -> str:
    """Build an HTML page with no semantic markup identifying the article."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>Home</div><div>All {section}</div><div>{body}</div><div><p>Small print</div>"


def extract_article_lines(markup: str) -> list[str]:
    return [line for line, flags in zip(*extract_lines(markup)) if not flags & OUTSIDE]


@pytest.fixture
def extract(spark):
    def run(pages: list[tuple[str | None, str | None]], **options) -> list[str]:
        rows = [(page_id, *page) for page_id, page in enumerate(pages)]
        df = spark.createDataFrame(rows, "page_id long, url string, html string")
        return [row.text for row in sorted(extract_main_text(df, **options).collect())]

    return run


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("abcd", max_size=25), st.text("bcde", max_size=25))
def test_shared_lines_are_a_longest_common_subsequence(lines, other_lines):
    lengths = np.zeros((len(lines) + 1, len(other_lines) + 1), int)
    for i, j in np.ndindex(len(lines), len(other_lines)):
        matched = lengths[i, j] + (lines[i] == other_lines[j])
        lengths[i + 1, j + 1] = max(matched, lengths[i, j + 1], lengths[i + 1, j])
    common = [
        line
        for line, shared in zip(lines, shared_line_mask(lines, other_lines))
        if shared
    ]
    remaining = iter(other_lines)
    assert len(common) == lengths[-1, -1] and all(line in remaining for line in common)


def test_very_long_pages_are_aligned_without_truncation():
    lines = [f"line {i}" for i in range(30_000)]
    mask = shared_line_mask(lines, lines[10_000:] + lines[:10_000])
    assert mask.tolist() == [False] * 10_000 + [True] * 20_000
    assert shared_line_mask(lines, lines[::-1]).sum() == 1
    assert shared_line_mask(["a", "b", "b"] * 3000, ["b", "a"] * 3000).sum() == 5999


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n <i>c</i>d<br>e<p>1 < 2",
            ["a &lt; b é cd", "e", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            '<div id="cookieNotice">c</div><p class="lead shadow">a<p hidden>x<p>b',
            ["a", "b"],
        ),
        ('<ul><li class="ad">x<li>a<ul><li>b</ul></ul></div></b>c', ["a", "b", "c"]),
        ("<table><tr><td class=sidebar>s<td>a<tr><td>b</table>", ["a", "b"]),
        (
            "x<article><header><h1>t</h1></header>a<footer>f</footer></article>y",
            ["t", "a"],
        ),
        (
            '<article><p>a<section id="comments"><article>c</article></section></article>',
            ["a"],
        ),
        ("<article>teaser</article><article><h1>t</h1>a</article>", ["t", "a"]),
        (
            '<form><div class="sidebar-layout">x<main>a<div class="ad">y</div></main></form>',
            ["a"],
        ),
        ('<body class="menu"><div class="has-sidebar"><![odd]>a<![CDATA[x]]>', ["a"]),
        ("<article><p>a</p><article>reply</article></article>", ["a"]),
        (
            '<div><a href="/">x</a> | <a href="/y">y</a></div><p>see <a>this</a>',
            ["see this"],
        ),
        (
            "<div>offer</div><div><div><h1>t</h1></div><p>long story</div>reply",
            ["t", "long story"],
        ),
        ("<h1>site</h1><article><h1>t</h1>a</article>", ["t", "a"]),
        ("<h1>t</h1><div>by me</div><article>a</article>", ["t", "a"]),
        (
            '<div class="post-header"><h1><a href="/">t</a></h1></div><p>story',
            ["t", "story"],
        ),
        (
            '<div class="text-sidebar"><h1>t</h1><p>story<p class="sidebar">x</div>',
            ["t", "story"],
        ),
        (
            '<h1>t</h1><p>story<div class="comments">a comment of some length',
            ["t", "story"],
        ),
        (
            """<P title="a>b" lang='>'>a<SVG/><Script>x</SCRIPT >b<a """
            + "<a " * 50_000,
            ["ab"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        (
            '<article><h2 id="social-policy">t</h2><h2 id="cookies">u</h2></article>',
            ["t", "u"],
        ),
        (
            '<article><section id="related-work">a</section><div id="market-share">b',
            ["a", "b"],
        ),
        (
            '<article><p>a<div class="share-buttons">x</div><ul id="relatedPosts"><li>y',
            ["a"],
        ),
        (
            '<article><p>a <span class="ad">Buy <b>now</b></span> <i class="comment">b</i>',
            ["a b"],
        ),
        ("<b>" * 20_000 + "a" + "</i>" * 20_000, ["a"]),
    ],
    ids=count(),
)
def test_extracts_article_lines_from_markup(markup, expected):
    assert extract_article_lines(markup) == expected


@pytest.mark.parametrize("partitions", ["1", "17"])
def test_removes_section_templates_regardless_of_partitioning(
    spark, extract, partitions
):
    sections = [
        ("one.test", "news", 30),
        ("one.test", "sport", 2),
        ("two.test", "cars", 3),
    ]
    pages = {
        f"https://{host}/{section}/{i}": (section, random_text(100 * n_pages + i, 30))
        for host, section, n_pages in sections
        for i in range(n_pages)
    }
    crawl = [(url, make_unstructured_page(*page)) for url, page in pages.items()]
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        texts = extract(crawl, use_markup=False)
    assert texts == [article for _, article in pages.values()]


def test_preserves_article_text_despite_duplicates_and_common_sentences(extract):
    article = random_text(1, 30)
    other_article = random_text(2, 30)
    pages = [
        ("http://a.test/1", make_unstructured_page("news", other_article, "Thanks.")),
        ("http://a.test/2", make_unstructured_page("news", article, "Thanks.")),
        ("http://a.test/2?print", make_unstructured_page("news", article, "Thanks.")),
        ("http://a.test/3", make_unstructured_page("news", other_article)),
        (
            "http://b.test/1",
            "<article><p>Same</p><div>Tell a friend</div><p>1</article>",
        ),
        (
            "http://b.test/2",
            "<article><p>Same</p><div>Tell a friend</div><p>2</article>",
        ),
    ]
    with_signoff = [f"{text}\nThanks." for text in (other_article, article, article)]
    assert extract(pages) == [*with_signoff, other_article, "Same\n1", "Same\n2"]


@pytest.mark.parametrize("second", ["/1?utm=x", "/1/print"])
def test_preserves_article_text_of_near_duplicates(extract, second):
    lines = ["Headline", random_text(1, 20), random_text(2, 20)]
    template = "<main><h1>{}</h1><p>{}</p><p>{}</p><div>Updated {}</div></main>"
    pages = [
        (f"http://a.test{path}", template.format(*lines, path))
        for path in ("/1", second)
    ]
    assert extract(pages) == [
        "\n".join([*lines, f"Updated {path}"]) for path in ("/1", second)
    ]


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_page_pairing_and_template_removal_match_brute_force(
    spark, extract, partitions
):
    rng, lines = random.Random(5), {}
    for _ in range(70):
        url = rng.choice(["a.test", "b.test"]), "/" + "".join(rng.choices("xyz", k=4))
        template = [f"item {i}" for i in range(12) if rng.random() < 0.6]
        lines[url] = [*template[:3], random_text(rng.random(), 25), *template[3:]]
    lines["lone.test", "/"] = ["item 1", "story"]
    fetches = [*lines, *rng.choices(list(lines), k=40), *[sorted(lines)[9]] * 60]

    def expected_text(host: str, path: str) -> str:
        prev_url = max(
            (key for key in lines if key[0] == host and key[1] < path), default=None
        )
        next_url = min(
            (key for key in lines if key[0] == host and key[1] > path), default=None
        )
        prefix_lengths = {
            key: len(os.path.commonprefix([path, key[1]]))
            for key in (prev_url, next_url)
            if key
        }
        template = lines.get(
            max(prefix_lengths, key=prefix_lengths.get, default=None), []
        )
        return "\n".join(line for line in lines[host, path] if line not in template)

    crawl = [
        (f"http://{host}{path}?visit={i % 3}", "<div>".join(lines[host, path]))
        for i, (host, path) in enumerate(fetches)
    ]
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        assert extract(crawl) == [expected_text(*url) for url in fetches]


def test_handles_nulls_unpaired_pages_and_very_long_pages(extract):
    unpaired = "<nav>menu</nav><p>a"
    lines = [f"line {i}" for i in range(30_000)]
    long_pages = [
        "".join(f"<div>{line}</div><div>{prefix} {line}</div>" for line in lines)
        for prefix in "xy"
    ]
    pages = [
        (None, unpaired),
        (None, unpaired + "<p>b"),
        ("::", None),
        ("c.test", ""),
        ("d.test", unpaired),
    ]
    texts = extract(
        pages + [("http://e.test/x", long_pages[0]), ("http://e.test/y", long_pages[1])]
    )
    assert texts[:5] == ["a", "a\nb", "", "", "a"]
    assert texts[5:] == [
        "\n".join(f"{prefix} {line}" for line in lines) for prefix in "xy"
    ]


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, n_rows):
    rows = [(None, "http://a.test/", "<p>😀 b", 1, 2)] * n_rows
    schema = "`my.id` string, link string, body string, key int, html int"
    pages = spark.createDataFrame(rows, schema)
    extracted = extract_main_text(pages, "my.id", "link", "body")
    assert extracted.collect() == [(None, "http://a.test/", "😀 b", 3, 0)] * n_rows


def test_page_texts_job_extracts_sample_articles_exactly(spark, sample_dir):
    def parse_article(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    expected = pages[["page_id", "url"]].assign(text=pages.html.map(parse_article))
    expected["n_chars"] = expected.text.map(len)
    assert_rows_equal(
        jobs.page_texts(spark, sample_dir).select(*expected), expected, "page_id"
    )
