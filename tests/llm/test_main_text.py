"""Test main text extraction on synthetic sites, and the suffix array against a brute-force search for shared runs."""

import html
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations, product

import numpy as np
import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.llm.corpus import LONG_TEXT, documents, prose, with_conflicting_columns
from tillbook.llm import jobs
from tillbook.llm.main_text import extract_text, extract_main_text
from tillbook.llm.suffix_array import BOUNDARY, SYMBOL_DTYPE, find_shared_runs

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
NOTICE = prose(900, 12)
STOCK_LINE = prose(901, 12)


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def make_non_semantic_page(page_number: int, text: str) -> str:
    """Build a page with one of three ads and no tags or classes that identify its boilerplate."""
    menu = "".join(
        f"<div>{entry}</div>" for entry in ("Home", "News", "About us", "Contact")
    )
    advert = f'<div class="c7">{prose(910 + page_number % 3, 10)}</div>'
    return f"<body>{menu}{advert}<div>{to_html_paragraphs(text)}</div><div>{NOTICE}</div><div>Top</div>"


def texts(spark, rows: list[tuple]) -> dict[int, str]:
    return dict(
        as_tuples(
            extract_main_text(documents(spark, rows, PAGE_SCHEMA)).select(
                "page_id", "text"
            )
        )
    )


def find_maximal_repeats(left: list[int], right: list[int]) -> Iterator[range]:
    """Yield the index range in `left` of every maximal exact match with `right`, regardless of length."""
    for left_start, right_start in product(range(len(left)), range(len(right))):
        if not (
            left_start
            and right_start
            and left[left_start - 1] == right[right_start - 1]
        ):
            matches = [*map(int.__eq__, left[left_start:], right[right_start:]), False]
            yield range(left_start, left_start + matches.index(False))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("depth", [4, 8, 15])
def test_suffix_array_covers_long_shared_runs_across_slices_and_batches(
    spark, configure, depth
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    rng = random.Random(1)
    phrases = [[BOUNDARY]] * 4 + [
        rng.choices(range(1, 400, 9), k=rng.randint(1, 30)) for _ in range(12)
    ]
    streams = {
        page: sum(rng.choices(phrases, k=rng.randint(0, 9)), []) for page in range(24)
    }
    rows = [
        (page % 2, page, np.array(symbols, SYMBOL_DTYPE).tobytes())
        for page, symbols in streams.items()
    ]
    shared_runs_df = find_shared_runs(
        documents(spark, rows, "host BIGINT, page BIGINT, symbols BINARY"), depth
    )

    covered_positions = defaultdict(set)
    texts_by_page = {
        page: "".join(map(chr, symbols)) for page, symbols in streams.items()
    }
    for page, start, length, n_pages in as_tuples(
        shared_runs_df.selectExpr("page", "inline(runs)")
    ):
        run = texts_by_page[page][start : start + length]
        assert (
            1
            < n_pages
            == sum(
                run in text
                for other_page, text in texts_by_page.items()
                if other_page % 2 == page % 2
            )
        )
        covered_positions[page].update(range(start, start + length))
    for page, other_page in permutations(streams, 2):
        for repeat in (
            find_maximal_repeats(streams[page], streams[other_page])
            if page % 2 == other_page % 2
            else ()
        ):
            if len(repeat) >= depth:
                start_margin, end_margin = (
                    0 if streams[page][endpoint] == BOUNDARY else depth - 2
                    for endpoint in (repeat[0], repeat[-1])
                )
                must_be_covered = len(repeat) >= 2 * depth - 2 or not (
                    start_margin and end_margin
                )
                assert not must_be_covered or covered_positions[page].issuperset(
                    repeat[start_margin : len(repeat) - end_margin]
                )
    assert covered_positions


@pytest.mark.parametrize(
    ("tag", "places"),
    [("p", [30] * 12), ("p", [15] * 12), ("div", range(0, 36, 3))],
    ids=["at the end", "in the middle", "somewhere else on every page"],
)
def test_removes_repeated_notice_containing_page_number(spark, tag, places):
    notice_words = prose(902, 30).split()
    articles = {n: prose(n) for n in range(12)}
    page_notices = [
        " ".join([*notice_words[:position], f"page{n}", *notice_words[position:]])
        for n, position in enumerate(places)
    ]
    articles[0] += f"\n{' '.join(notice_words)} {prose(903, 20)}"
    rows = [
        (
            n,
            "//site.example",
            f"{to_html_paragraphs(articles[n])}<{tag}>{page_notices[n]}",
        )
        for n in articles
    ]
    assert texts(spark, rows) == articles


def test_repeat_detection_removes_template_and_preserves_duplicates_and_quotes(spark):
    articles = {n: prose(n) for n in range(12)} | {
        12: prose(0),
        13: f"{NOTICE}\n{prose(13)}",
    }
    for n in (1, 2):
        articles[n] += f"\n{STOCK_LINE}"
    urls = ("https://site.example/", "http://WWW.Site.example/?page=")
    rows = [
        (n, f"{urls[n % 2]}{n}", make_non_semantic_page(n + n // 12, text))
        for n, text in articles.items()
    ]
    other_host_row = (
        14,
        "https://other.example",
        f"<div>{NOTICE}</div>{to_html_paragraphs(prose(3))}",
    )
    assert texts(spark, [*rows, other_host_row]) == articles | {
        14: f"{NOTICE}\n{prose(3)}"
    }


def test_preserves_shared_headline_unless_site_wide():
    page = f"<h1>{STOCK_LINE}</h1>{to_html_paragraphs(prose(1))}"
    runs = [{"position": 0, "tokens": 14, "pages": 2}]
    assert extract_text(page, runs, host_pages=10)[0] == f"{STOCK_LINE}\n{prose(1)}"
    assert extract_text(page, runs, host_pages=2)[0] == prose(1)


def test_removes_only_site_wide_repeats_inside_article(spark):
    articles = {n: prose(n) + (f"\n{STOCK_LINE}" if n < 6 else "") for n in range(10)}
    rows = [
        (
            n,
            "//site.example",
            f"<article>{to_html_paragraphs(text)}<p>{NOTICE}</article>",
        )
        for n, text in articles.items()
    ]
    assert texts(spark, rows) == articles


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a &amp;lt;\n b&nbsp;&#x1F600;<b>c</b> <i>d</i><p>1 < 2<br>e",
            "a &lt; b 😀c d\n1 < 2\ne",
        ),
        (
            '<title>t</title><script>x = "</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p a=">">kept',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept<aside>s</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            '<p class="ad">x<p>ke<span hidden>x</span>pt<div id="userComments"><article>x</article></div>',
            "kept",
        ),
        (
            "<article><header><h1>Title</h1>By Ann</header><p><a href=x>link</a><p>a<p>a</article>x",
            "Title\nlink\na\na",
        ),
        (
            '<form><div class="has-sidebar"><main>kept<nav>x</nav></main><div class="sidebar">x',
            "kept",
        ),
        ("<ul><li><a>Home</a><li><a>News</a></ul></div></p>kept<a href='", "kept"),
        ("&#" + "0" * 5000 + "65;", "A"),
    ],
)
def test_extracts_text_from_markup_without_repeats(page, expected):
    assert extract_text(page, [], 1)[0] == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            '<div class="page has-sidebar no-ads"><p>kept<div class="sidebar">x</div></div>',
            "kept",
        ),
        (
            '<article><p>a<h2 id="related-work">Related work</h2><p>b<h3 class="share">x',
            "a\nRelated work\nb",
        ),
        (
            "<p>The start<p>See <a>this report</a>.<p>End<p><a>Next</a>",
            "The start\nSee this report.\nEnd",
        ),
        (
            "<p>One <a>longer link</a> and more <i>words</i> here",
            "One longer link and more words here",
        ),
        (
            '<div class="story-intro"><p>The longest</div><p>Second<p>And third',
            "The longest\nSecond\nAnd third",
        ),
        (
            "<p>Foreword<h1>Title</h1><p>The longest one<ul><li>Point</ul>",
            "Foreword\nTitle\nThe longest one\nPoint",
        ),
    ],
)
def test_preserves_article_text_resembling_boilerplate(page, expected):
    assert extract_text(page, [], 1)[0] == expected


@pytest.mark.parametrize(
    "page",
    [
        "<div>Buy now</div><h1>Title</h1><p>The whole story<div>All rights kept</div>",
        '<p>Welcome<h1>Title</h1><div class="entry-content"><p>The whole story</div><div><p>Nice post</div>',
        '<h1>Title</h1><div itemprop="articleBody">The whole story</div><p>Nice post',
        '<main><h1>Title<span aria-hidden="true">#</span></h1><p>The whole story<p style="Visibility: hidden">x',
        '<main><h1>Title</h1><p>The whole story<div id="respond">x</div><div class="gdpr">x</div>',
    ],
)
def test_removes_unique_boilerplate_around_article(page):
    assert extract_text(page, [], 1)[0] == "Title\nThe whole story"


ARTICLE_HTML = "<p>The whole story, which is told at some length.</p>"
TEASER_HTML = "<article><h3><a href=x>Other</a></h3><p>Read on</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post category-social tag-cookies"><h2>Title</h2>{ARTICLE_HTML}</article>',
        f'<div class="content-sidebar-wrap"><div><h1>Title</h1>{ARTICLE_HTML}</div><div class="sidebar">x</div></div>Top',
        f'<header><h1>Site</h1></header><form id="page"><nav>x</nav><h1>Title</h1>{ARTICLE_HTML}<label>Name</label></form>',
        f'<div class="post"><div class="post-header"><h1>Title</h1>By Ann</div>{ARTICLE_HTML}</div>',
        f"<article><header><h2>Title</h2><h3>By Ann</h3></header>{ARTICLE_HTML}</article>",
        f"<main><h1>Title</h1>{ARTICLE_HTML}<section>{TEASER_HTML * 3}</section></main>",
        f"{TEASER_HTML}<article><h1>Title</h1>{ARTICLE_HTML}</article>{TEASER_HTML}",
        f"<main><h1>Title</h1><article>{ARTICLE_HTML}</article><p>{prose(1)}</main>",
        f"<article><h1>Title</h1>{ARTICLE_HTML}<video>Your browser is too old</video></article>",
        f"<h1>Title</h1>{ARTICLE_HTML}<h3>12 Comments</h3><p>{prose(1)}",
        f"<article><h1>Title</h1>{ARTICLE_HTML}<h2>Kommentare (1)</h2><p>Nice post</article>",
    ],
)
def test_extracts_wrapped_article_and_removes_teasers_and_unmarked_comments(page):
    assert (
        extract_text(page, [], 1)[0]
        == "Title\nThe whole story, which is told at some length."
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            '<div class="banner"><h1>Site</h1>Motto</div><p>A longer story than that',
            "A longer story than that",
        ),
        ('<div class="banner"><h1>Site</h1>Motto</div><article></article>', ""),
        ("<nav><h1>Menu</h1>Home</nav><div hidden><h1>Later</h1></div>", ""),
        ("<article><p>Syntax.<h2>Comments</h2><p>Use #.", "Syntax.\nComments\nUse #."),
    ],
)
def test_heading_alone_does_not_indicate_wrapper_or_comment_section(page, expected):
    assert extract_text(page, [], 1)[0] == expected


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (
            "<h2>No comment</h2><p>He said nothing.<h2>Later</h2><p>More",
            "No comment\nHe said nothing.\nLater\nMore",
        ),
        (f"<h2>3 responses</h2><p>{prose(1, 30)}", f"3 responses\n{prose(1, 30)}"),
        (
            '<section id="social-policy"><h2>Policy</h2><p>It changed.</section>',
            "Policy\nIt changed.",
        ),
        (
            '<div class="related-work"><p>Others <a>tried</a> this too.</div>',
            "Others tried this too.",
        ),
        (
            '<pre><code>x = 1 <span class="comment"># counted from one</span></code></pre>',
            "x = 1 # counted from one",
        ),
        ('<p>The <span class="social">social</span> cost.', "The social cost."),
        ('<blockquote class="reply">We deny it.</blockquote>', "We deny it."),
        (
            '<header><p class="lead">What it means.</p><p class="by">By Ann</p></header>',
            "What it means.",
        ),
        (
            '<div class="related-posts"><h3>More</h3><p><a>Another story that we wrote.</a></div>',
            "",
        ),
        (
            '<div class="share-bar">Share this</div><div class="ad-slot">Buy it today.</div><p class="ad">Now.',
            "",
        ),
        (
            f'<div class="user-comments">{"<div>Ann</div><p>Well said.</p>" * 2}</div>',
            "",
        ),
        (f"<h2>Reader comments</h2>{'<div>Bo, 1 May</div><p>Well said.</p>' * 2}", ""),
        ('<section id="comments"><p>Well said.</section><h2>No comments</h2>', ""),
    ],
)
def test_boilerplate_keyword_alone_does_not_remove_article_text(part, expected):
    text, *_ = extract_text(
        f"<article><h1>Title</h1><p>The start.</p>{part}</article>", [], 1
    )
    assert text == f"Title\nThe start.\n{expected}".strip()


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<div>", "</x>", "<!--", "<script>", '<a b="', "<main><h1>", "<p><b>"],
)
def test_parses_malformed_markup_in_linear_time(unit):
    assert extract_text("<p>kept</p>" + unit * 100_000, [], 1)[0].startswith("kept")


def test_handles_edge_case_rows(spark):
    url = "https://site.example/a"
    long_page = f"<nav>menu</nav><article>{to_html_paragraphs(LONG_TEXT)}"
    rows = [
        (None, None, "a"),
        (1, url, None),
        (2, url, ""),
        (3, "?", "<p>"),
        (4, url, long_page),
    ]
    rows += [(5, url, NOTICE)] * 2
    result_df = extract_main_text(
        with_conflicting_columns(documents(spark, rows, PAGE_SCHEMA))
    ).select("page_id", "text")
    assert sorted_tuples(result_df) == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, LONG_TEXT),
        (5, NOTICE),
        (5, NOTICE),
        (None, "a"),
    ]
    assert texts(spark, []) == {}


def test_extracts_articles_from_sample_pages(spark, typical):
    pages_df = jobs.page_texts(spark, typical).join(
        jobs.read_table(spark, typical, "pages"), ["page_id", "url"], "full"
    )
    for text, n_chars, page in as_tuples(pages_df.select("text", "n_chars", "html")):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", ""),
        )
        assert text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert n_chars == len(text)
