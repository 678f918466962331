"""Tokenize an HTML page into the runs of text between its tags, each annotated with its enclosing markup.

Like a browser, the scanner tolerates malformed HTML such as unclosed and stray tags. It runs in time linear in the
page length.
"""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+ (?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
      | !-- .*? (?:-->|\Z)
      | [!?/][^>]*+ >?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
TAG_NAME = re.compile(r"/?([^\s/]+)")
ATTRIBUTE = re.compile(r"""([^\s=]++)\s*+(?:=\s*+("[^"]*"|'[^']*'|\S*))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDING_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
LIST_TAGS = frozenset("dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form label menu nav object select svg template "
    "video".split()
)
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar".split()
)
HEADER_NAMES = frozenset(["header", "masthead"])
# Generic container elements, and the keywords that mark one as holding the main content.
CONTAINER_TAGS = frozenset(["body", "div", "section"])
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Words after one of these qualifiers, as in "has-sidebar" or "tag-cookies", do not describe the element itself.
QUALIFIERS = frozenset(["category", "has", "no", "tag", "with", "without"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CODE_TAGS = frozenset(["code", "pre"])

# Bit flags for `within`, describing the markup that encloses a token. `FURNITURE` marks boilerplate.
LINK = 1
HEADER = 2
FURNITURE = 4
MAIN = 8
ARTICLE = 16
CONTENT = 32
# Boilerplate that, unlike a form or a keyword-matched container, never wraps a whole page.
DEFINITE_BOILERPLATE = 64
# `HINTED` is a weak boilerplate signal: a keyword in a longer name, in an id, or on a span or quotation. It may just
# describe the topic, so inside content the element is only suspected boilerplate. In code, such names denote syntax.
HINTED, CODE = 128, 256


class Token(NamedTuple):
    """A run of decoded `text`. `block` is the index of its block, and `look` is that block's tag name and class.

    `article` is the 1-based index of the outermost enclosing article, or 0 if there is none. `suspect` is the same
    for the outermost enclosing `HINTED` element.
    """

    text: str
    block: int
    look: str
    within: int
    article: int
    suspect: int


class Tag(NamedTuple):
    name: str
    closes: bool
    is_block: bool
    is_empty: bool
    look: str
    marks: int


@dataclass(slots=True)
class Element:
    """An open element. `block` is the tag of the nearest block-level element, which may be this one.

    `article` and `suspect` are as in `Token`, and `furniture` is the id of the innermost boilerplate element.
    """

    name: str
    block: Tag
    within: int = 0
    article: int = 0
    suspect: int = 0
    furniture: int = 0


def tokenize(page: str) -> list[Token]:
    """Return a page's visible text tokens in order. Whitespace is a token only after other text in the same block."""
    parts = MARKUP.split(page)
    tokens = []
    boilerplate_ids = []
    block_index = 0
    elements = OpenElementStack()
    for raw_tag, text in zip([None, *parts[2::3]], parts[::3]):
        if raw_tag:
            tag = (
                _parse_tag(raw_tag)
                if len(raw_tag) < 200
                else _parse_tag.__wrapped__(raw_tag)
            )
            block_index += tag.is_block
            if tag.closes:
                elements.close(tag.name)
            elif not tag.is_empty:
                elements.open(tag)
        if text and (
            not text.isspace() or (tokens and tokens[-1].block == block_index)
        ):
            parent = elements.stack[-1]
            context = parent.block.look, parent.within, parent.article, parent.suspect
            tokens.append(Token(_unescape(text), block_index, *context))
            boilerplate_ids.append(parent.furniture)
    return (
        _unmark_page_wrapper(tokens, boilerplate_ids, elements.wrapper)
        if elements.wrapper
        else tokens
    )


def _unmark_page_wrapper(
    tokens: list[Token], boilerplate_ids: list[int], wrapper_id: int
) -> list[Token]:
    """Clear the boilerplate flag on the headline's wrapper if it has more prose than lies outside all boilerplate."""
    prose_lengths = Counter()
    for token, boilerplate_id in zip(tokens, boilerplate_ids):
        prose_lengths[boilerplate_id] += (
            0 if token.within & (LINK | HEADER) else len(token.text.strip())
        )
    if prose_lengths[wrapper_id] <= prose_lengths[0]:
        return tokens
    return [
        (
            token._replace(within=token.within & ~FURNITURE)
            if boilerplate_id == wrapper_id
            else token
        )
        for token, boilerplate_id in zip(tokens, boilerplate_ids)
    ]


class OpenElementStack:
    """The elements open at the current parse position, outermost first."""

    def __init__(self) -> None:
        self.stack = [Element("", _parse_tag("body"))]
        self._counts: dict[str, int] = defaultdict(int)
        self._found = self._articles = self._titled_articles = self._suspects = (
            self._furniture
        ) = 0
        self._around_headline: int | None = None

    @property
    def wrapper(self) -> int | None:
        """The id of the boilerplate around the first headline, or None if the page has an article or main element."""
        return None if self._found or self._articles else self._around_headline

    def open(self, tag: Tag) -> None:
        enclosing_block = self.stack[-1].block.name
        if tag.is_block and (
            enclosing_block == "p"
            or (enclosing_block == tag.name and enclosing_block in LIST_TAGS)
        ):
            self.close(enclosing_block)
        parent = self.stack[-1]
        block = tag if tag.is_block else parent.block
        element = Element(
            tag.name,
            block,
            parent.within | tag.marks,
            parent.article,
            parent.suspect,
            parent.furniture,
        )
        self.stack.append(element)
        self._counts[tag.name] += 1
        if tag.marks & HINTED and parent.within & (MAIN | ARTICLE | CONTENT | CODE):
            element.within = parent.within | tag.marks & ~FURNITURE
            if not parent.suspect and not element.within & CODE:
                element.suspect = self._suspects = self._suspects + 1
        elif tag.marks & FURNITURE:
            element.furniture = self._furniture = self._furniture + 1
        if tag.marks & ARTICLE and not parent.article:
            element.article = self._articles = self._articles + 1
        if tag.marks & MAIN:
            self._trust_wrappers(MAIN)
        elif tag.name in HEADING_TAGS:
            self._open_heading(element)

    def close(self, name: str) -> None:
        remaining = self._counts[name] - 1
        while self._counts[name] > remaining >= 0:
            self._counts[self.stack.pop().name] -= 1

    def _open_heading(self, heading: Element) -> None:
        """Record a heading, clearing `HEADER` if it is an article's first heading or an `h1` inside the content."""
        is_headline = heading.name == "h1"
        if heading.article > self._titled_articles or (
            is_headline and heading.within & (MAIN | ARTICLE | CONTENT)
        ):
            heading.within &= ~HEADER
            self._titled_articles = max(self._titled_articles, heading.article)
        if is_headline:
            self._trust_wrappers(heading.within & ARTICLE)
            if self._around_headline is None and not heading.within & (
                HEADER | DEFINITE_BOILERPLATE
            ):
                self._around_headline = heading.furniture

    def _trust_wrappers(self, landmark: int) -> None:
        """Clear the boilerplate flag on all open elements at the first main element or first article headline.

        These elements wrap the content, even if one is a form or has a class like "has-sidebar".
        """
        if landmark & ~self._found:
            self._found |= landmark
            for element in self.stack:
                element.within &= ~FURNITURE


@lru_cache(maxsize=2**14)
def _parse_tag(written: str) -> Tag:
    name_match = TAG_NAME.match(written)
    name = name_match[1].lower()
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE.findall(written, name_match.end())
    }
    keywords = _extract_element_names(name, attributes)
    is_hidden = _is_hidden(attributes)
    has_boilerplate_keyword = not keywords.isdisjoint(BOILERPLATE_NAMES)
    has_boilerplate_markup = name in BOILERPLATE_TAGS or is_hidden
    flags = (
        LINK * (name == "a")
        | HEADER * (name == "header" or not keywords.isdisjoint(HEADER_NAMES))
        | FURNITURE * (has_boilerplate_markup or has_boilerplate_keyword)
        | HINTED
        * (
            has_boilerplate_keyword
            and not has_boilerplate_markup
            and not _is_explicit_boilerplate(name, attributes)
        )
        | CODE * (name in CODE_TAGS)
        | DEFINITE_BOILERPLATE
        * (is_hidden or (name in BOILERPLATE_TAGS and name != "form"))
        | MAIN * (name == "main" or attributes.get("role") == "main")
        | ARTICLE * (name == "article")
        | CONTENT * (name in CONTAINER_TAGS and not keywords.isdisjoint(CONTENT_NAMES))
    )
    is_empty = name in VOID_TAGS or (name == "svg" and written.endswith("/"))
    return Tag(
        name,
        written[0] == "/",
        name in BLOCK_TAGS,
        is_empty,
        f"{name}.{attributes.get('class', '')}",
        flags,
    )


def _extract_element_names(tag_name: str, attributes: dict[str, str]) -> set[str]:
    """Return the keywords that describe an element. A heading's id is ignored because it is derived from its text."""
    if tag_name in ("html", "body"):
        return set()
    keys = (
        ("class", "role")
        if tag_name in HEADING_TAGS
        else ("class", "role", "id", "itemprop")
    )
    keywords = set()
    for label in " ".join(attributes.get(key, "") for key in keys).split():
        keywords.update(
            takewhile(
                lambda part: part not in QUALIFIERS,
                map(str.lower, NAME_PART.findall(label)),
            )
        )
    return keywords


def _is_explicit_boilerplate(tag_name: str, attributes: dict[str, str]) -> bool:
    """Return whether a block element has a class or role made only of boilerplate keywords, or the id "comments"."""
    if tag_name not in BLOCK_TAGS or tag_name in ("blockquote", *CODE_TAGS):
        return False
    labels = map(
        NAME_PART.findall,
        f"{attributes.get('class', '')} {attributes.get('role', '')}".split(),
    )
    has_boilerplate_label = any(
        parts and BOILERPLATE_NAMES.issuperset(map(str.lower, parts))
        for parts in labels
    )
    return has_boilerplate_label or attributes.get("id") == "comments"


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = bool(HIDING_STYLE.search(attributes.get("style", "")))
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _unescape(text: str) -> str:
    """Decode HTML character references, shortening numeric ones that are too long to parse.

    Python rejects integers with thousands of digits. Such a reference is out of range anyway unless it is zero-padded.
    """
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
