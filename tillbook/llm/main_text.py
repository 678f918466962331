"""Main text extraction for web pages: remove boilerplate shared across a host's pages and keep page-specific text.

Markup takes precedence in two cases that repetition alone would misclassify. Comments, and the menus of a single-page
host, are unique, so anything marked up as boilerplate is removed regardless. An article may be republished or quote a
stock phrase, so repeated text inside an article is removed only if it appears on nearly every page of the site.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_join
from tillbook.llm.html_tokens import (
    ARTICLE,
    CONTAINER_TAGS,
    CONTENT,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    LINK,
    MAIN,
)
from tillbook.llm.page_blocks import (
    LONG_BLOCK_LENGTH,
    Block,
    extract_blocks,
    weighted_median,
    build_symbol_streams,
    with_page_counts,
)
from tillbook.llm.suffix_array import find_shared_runs
from tillbook.llm.tasks import (
    Columns,
    make_batch_udf,
    map_batches,
    stored,
    arrow_to_strings,
)
from tillbook.sources.workspace import discard

HOST_EXPR = r"lower(regexp_extract(url, r'(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#]+)', 1))"

# Minimum fraction and number of a host's pages that text inside an article must appear on to count as boilerplate.
SITE_WIDE_SHARE = 0.8
SITE_WIDE_PAGES = 5

# Comment section headings. The keyword alone is not enough, as an article may have a section about comments.
COMMENT_WORDS = (
    "comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?"
)
COMMENTS_HEADING = re.compile(
    rf"(?:\d+|no|reader|leave a) (?:{COMMENT_WORDS}):?|(?:{COMMENT_WORDS}) \(\d+\)",
    re.I,
)


def extract_main_text(pages: DataFrame, min_run: int = 8) -> DataFrame:
    """Return the `page_id`, `url` and main `text` of each row of `pages`, extracted from its full `html`.

    A run of at least `min_run` words and tags counts as repeated if it appears on two different pages of a host, and a
    block counts as repeated if such runs cover most of it. The output text contains the remaining blocks, one per
    line, with character references decoded and whitespace collapsed to single spaces.
    `n_repeated_chars` counts the characters removed as repeated text, and `n_marked_chars` those by markup alone.

    Null html is treated as an empty page, and a page without main text yields an empty string. A page whose url is
    null or has no host is not compared with others. Rows with the same host and html count as one page and get the
    same text. Ids do not affect extraction, other columns are ignored, and empty input yields empty output.
    """

    def token_stream(html_batch: pa.Array) -> list[bytes]:
        return build_symbol_streams(arrow_to_strings(html_batch))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            arguments = zip(
                arrow_to_strings(batch["html"]),
                batch["runs"].to_pylist(),
                batch["host_pages"].to_pylist(),
            )
            results = zip(
                *(
                    extract_text(html, runs or [], host_pages or 1)
                    for html, runs, host_pages in arguments
                )
            )
            text_columns = dict(
                zip(("text", "n_repeated_chars", "n_marked_chars"), results)
            )
            yield {"page_id": batch["page_id"], "url": batch["url"]} | text_columns

    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    df = df.withColumn("page", F.expr(f"xxhash64({HOST_EXPR}, html)"))
    symbols = make_batch_udf(pages.sparkSession, token_stream, "binary")("html").alias(
        "symbols"
    )
    streams = df.where(f"{HOST_EXPR} <> '' AND html <> ''").select(
        F.expr(f"xxhash64({HOST_EXPR}) AS host"), "page", symbols
    )
    streams = stored(streams.distinct())
    shared_runs = find_shared_runs(streams, min_run)
    discard(streams)
    schema = "page_id long, url string, text string, n_repeated_chars long, n_marked_chars long"
    return map_batches(skew_join(df, shared_runs, "page", "left"), extract, schema)


def extract_text(
    html: str, runs: Sequence[dict], host_pages: int
) -> tuple[str, int, int]:
    """Return (text, n_repeated_chars, n_marked_chars) for one page, given its `runs` from `find_shared_runs`."""
    blocks = with_page_counts(list(extract_blocks(html)), runs)
    candidates = _drop_confirmed_boilerplate(list(filter(_is_unmarked, blocks)))
    content_blocks = _filter_page_specific_blocks(
        _truncate_at_comments(candidates), host_pages
    )
    removed_chars = [0, 0]
    for sign, group in ((1, blocks), (-1, content_blocks)):
        for block in group:
            removed_chars[block.pages == 1] += sign * len(block.text)
    return "\n".join(block.text for block in content_blocks), *removed_chars


def _filter_page_specific_blocks(blocks: list[Block], host_pages: int) -> list[Block]:
    """Keep page-specific blocks, using the article's page count as the baseline because it may be republished."""
    prose = [block for block in blocks if not block.within & LINK]
    site_wide_threshold = SITE_WIDE_SHARE * host_pages
    if article := _select_marked_article(blocks):
        article_pages = _median_page_count(article)
        return [
            block
            for block in article
            if block.pages
            < max(site_wide_threshold, SITE_WIDE_PAGES, 2 * article_pages)
        ]
    if not prose:
        return []
    body = max(prose, key=lambda block: len(block.text) / block.pages**2)

    def is_quoted(block: Block) -> bool:
        return block.pages < site_wide_threshold and (
            block.look == body.look or block.element == "h1"
        )

    page_specific = [
        block for block in blocks if block.pages <= body.pages or is_quoted(block)
    ]
    return _drop_link_lists(
        _trim_to_article(_select_content_container(page_specific, body), body), body
    )


def _prose_size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks if not block.within & LINK)


def _is_unmarked(block: Block) -> bool:
    """Check that a block is not marked up as boilerplate. Prose in an article header passes, as it may be the lead."""
    if block.within & HEADER and not (block.within & ARTICLE and block.is_prose):
        return False
    return not block.within & FURNITURE


def _drop_confirmed_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop elements whose name only suggests boilerplate if their content confirms it.

    An element is confirmed if it appears on more pages than the unflagged blocks, is mostly links, has no prose
    paragraph, or contains reader comments.
    """
    groups = defaultdict(list)
    for block in blocks:
        groups[block.suspect].append(block)
    unflagged = groups.pop(0, [])

    def is_boilerplate(group: list[Block]) -> bool:
        return (
            (
                bool(unflagged)
                and _median_page_count(group) > _median_page_count(unflagged)
            )
            or 2 * _prose_size(group) <= sum(len(block.text) for block in group)
            or not any(block.is_prose and block.element != "div" for block in group)
            or any(map(_is_comments_heading, group))
            or _are_attributed_entries(group)
        )

    boilerplate_ids = {
        group_id for group_id, group in groups.items() if is_boilerplate(group)
    }
    return [block for block in blocks if block.suspect not in boilerplate_ids]


def _truncate_at_comments(blocks: list[Block]) -> list[Block]:
    """Truncate at a comment section heading that follows prose. Directly below a headline it is just a comment count."""
    after_prose = False
    for index, block in enumerate(blocks):
        if block.element not in HEADING_TAGS:
            after_prose |= block.element == "p" and block.text.endswith((".", "!", "?"))
        elif block.element == "h1":
            after_prose = False
        elif (
            after_prose
            and _is_comments_heading(block)
            and _is_comment_section(block, _get_section_after(blocks, index))
        ):
            return blocks[:index]
    return blocks


def _is_comments_heading(block: Block) -> bool:
    return (
        block.element in HEADING_TAGS
        and not block.within & LINK
        and bool(COMMENTS_HEADING.fullmatch(block.text))
    )


def _get_section_after(blocks: list[Block], heading_index: int) -> list[Block]:
    """Return the blocks between the heading at `heading_index` and the next heading of the same style."""
    ends = (
        i
        for i in range(heading_index + 1, len(blocks))
        if blocks[i].look == blocks[heading_index].look
    )
    return blocks[heading_index + 1 : next(ends, None)]


def _is_comment_section(heading: Block, section: list[Block]) -> bool:
    """Check that the section's content looks like comments, since "No comment" could be an article subheading."""
    if _are_attributed_entries(section) or not any(block.is_prose for block in section):
        return True
    has_count = any(map(str.isdigit, heading.text))
    return has_count and (
        not heading.article
        or all(len(block.text) < LONG_BLOCK_LENGTH for block in section)
    )


def _are_attributed_entries(blocks: list[Block]) -> bool:
    """Check whether at least two prose blocks, and at least half, directly follow a label such as a name or date."""
    num_attributed = sum(
        text.is_prose
        and not label.is_prose
        and label.element not in (*HEADING_TAGS, "pre", "td")
        for label, text in pairwise(blocks)
    )
    return num_attributed >= 2 and 2 * num_attributed >= sum(
        block.is_prose for block in blocks
    )


def _median_page_count(blocks: list[Block]) -> int:
    return weighted_median([(block.pages, len(block.text)) for block in blocks])


def _select_marked_article(blocks: list[Block]) -> list[Block]:
    """Select the page's articles plus the main section's headline, or else the whole main section, excluding teasers.

    If the main section has the headline and most of the prose outside the articles, all articles with a heading are
    teasers. Otherwise, teasers are articles that start with a link and are less than half as long as the longest.
    """
    articles = defaultdict(list)
    for block in blocks:
        articles[block.article].append(block)
    main_blocks = [block for block in articles.pop(0, []) if block.within & MAIN]
    sizes = {key: _prose_size(group) for key, group in articles.items()}
    if not (max_size := max(sizes.values(), default=0)):
        return main_blocks if _prose_size(main_blocks) else []
    headlines = [
        block
        for block in blocks
        if block.element == "h1" and (block.article or block.within & MAIN)
    ]
    main_headline = (
        headlines[0]
        if headlines and not any(block.article for block in headlines)
        else None
    )
    all_titled = all(
        group[0].element in HEADING_TAGS or group[0].within & LINK
        for group in articles.values()
    )
    if main_headline and all_titled and _prose_size(main_blocks) > 2 * max_size:
        return main_blocks
    full_articles = {
        key
        for key, group in articles.items()
        if not group[0].within & LINK or 2 * sizes[key] >= max_size
    }
    return [
        block
        for block in blocks
        if block.article in full_articles or block is main_headline
    ]


def _select_content_container(blocks: list[Block], body: Block) -> list[Block]:
    """Narrow to a container named like an article if it holds `body` and, with the headline, most of the prose."""
    content = [
        block for block in blocks if block.within & CONTENT or block.element == "h1"
    ]
    return (
        content
        if body.within & CONTENT and 2 * _prose_size(content) >= _prose_size(blocks)
        else blocks
    )


def _trim_to_article(blocks: list[Block], body: Block) -> list[Block]:
    """If the article starts with a headline, drop the blocks before it and trailing loose text styled unlike `body`."""
    start = next(
        index
        for index, block in enumerate(blocks)
        if block.look == body.look or block.element == "h1"
    )
    if blocks[start].look == body.look:
        return blocks
    ends = (
        index
        for index, block in enumerate(blocks)
        if block.look == body.look or not _is_loose(block)
    )
    return blocks[start : max(ends) + 1]


def _is_loose(block: Block) -> bool:
    return block.element in CONTAINER_TAGS and not block.within & CONTENT


def _drop_link_lists(blocks: list[Block], body: Block) -> list[Block]:
    """Drop link blocks unless they are styled like `body` and have prose both before and after them."""
    prose = [index for index, block in enumerate(blocks) if not block.within & LINK]
    return [
        block
        for block in blocks[prose[0] : prose[-1] + 1]
        if not block.within & LINK or block.look == body.look
    ]
