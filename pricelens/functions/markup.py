"""Parse product cards from an HTML page.

Spark's XPath functions need well-formed XML, which shop pages are not, so this runs in Python.
The parser makes a single pass over the tags without building a DOM tree.
"""

import html
import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import astuple, dataclass
from operator import attrgetter
from urllib.parse import urljoin

# Matches one markup token: a script or style block, tag, comment or declaration. A tag truncated
# at the end of the page is dropped. Splitting on this yields alternating text and markup tokens.
_MARKUP = re.compile(
    r"""(<(?: script(?=[\s/>]) .*? (?:</script(?=[\s/>])[^>]*>?|\Z)
            | style(?=[\s/>]) .*? (?:</style(?=[\s/>])[^>]*>?|\Z)
            | /?[a-z] (?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+ >
            | !(?=--) .*? (?:--!?>|\Z)
            | [!?/][^>]*>? ))
       | <[a-z].*""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG = re.compile(
    r"<(/?)((?!(?:script|style)[\s/>])[a-z][^\s/>]*)", re.ASCII | re.IGNORECASE
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
# In a URL, "&copy=1" is a query parameter, not an HTML entity.
_URL_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+;)")
_PLAIN_PATH = re.compile(r"(?:/[\w-]+)+")
# Exclude the four control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE = re.compile(r"[^\S\x1c-\x1f]+")

# Void elements have no end tag. Spacing tags are replaced with a space in extracted text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SPACING_TAGS = frozenset("br div p li h1 h2 h3 h4 h5 h6".split())


@dataclass(frozen=True)
class CardLayout:
    """CSS classes that identify a product card and its fields in a shop's theme."""

    card: str = "card__information"
    heading: str = "card__heading"
    link: str = "full-unstyled-link"
    price: str = "card__product-price"
    offer: str = "card__product-price-offer"


@dataclass(slots=True)
class _Tag:
    """A parsed start or end tag, keeping only the CSS classes used by the layout."""

    name: str
    is_end: bool
    classes: frozenset[str]
    href: str | None


@dataclass(slots=True)
class _Element:
    """A card or card field element whose content spans a range of the page's tokens."""

    href: str | None
    start: int
    end: int


class CardReader:
    """Parses a batch of pages, caching parsed tags because pages repeat the same few."""

    def __init__(self, layout: CardLayout):
        self._layout = layout
        self._classes = frozenset(astuple(layout))
        self._tags: dict[str | None, _Tag | None] = {None: None}

    def read(self, page_html: str, url: str) -> list[tuple]:
        """Return (name, link, price text, offer text, has required fields) for each card."""
        layout = self._layout
        tokens = _MARKUP.split(page_html)
        origin = _resolve_url(url, "/")[:-1]
        elements = self._find_elements(tokens)
        field_elements = [
            elements[class_name]
            for class_name in (layout.heading, layout.link, layout.price, layout.offer)
        ]
        cards = []
        for card in elements[layout.card]:
            heading, anchor, price, offer = [
                _find_first_descendant(card, candidates)
                for candidates in field_elements
            ]
            link = anchor and anchor.href
            if link is not None:
                link = (
                    origin + link
                    if _PLAIN_PATH.fullmatch(link)
                    else _resolve_url(url, link)
                )
            name, *prices = [
                field and _extract_text(field, tokens)
                for field in (heading, price, offer)
            ]
            cards.append((name, link, *prices, bool(heading and anchor and price)))
        return cards

    def _find_elements(self, tokens: list[str]) -> dict[str, list[_Element]]:
        """Group elements by CSS class, in document order.

        Modifies ``tokens`` in place, replacing markup with a space or an empty string.
        """
        elements_by_class = {class_name: [] for class_name in self._classes}
        open_tags = []
        open_elements = []
        open_counts = defaultdict(int)
        for index in range(1, len(tokens), 2):
            markup = tokens[index]
            tag = (
                self._tags[markup] if markup in self._tags else self._take_apart(markup)
            )
            tokens[index] = " " if tag and tag.name in _SPACING_TAGS else ""
            if tag is None:
                continue
            if tag.is_end:
                # An end tag also closes any unclosed descendants. Unmatched end tags are ignored.
                is_open = open_counts[tag.name] > 0
                while is_open:
                    open_elements.pop().end = index
                    open_counts[open_tags[-1]] -= 1
                    is_open = open_tags.pop() != tag.name
                continue
            is_void = tag.name in _VOID_TAGS
            element = _Element(tag.href, index, index if is_void else len(tokens))
            for class_name in tag.classes:
                elements_by_class[class_name].append(element)
            if not is_void:
                open_tags.append(tag.name)
                open_elements.append(element)
                open_counts[tag.name] += 1
        return elements_by_class

    def _take_apart(self, markup: str) -> _Tag | None:
        """Parse and cache a tag. Return None for scripts, styles, comments and other non-tags."""
        tag = None
        if tag_match := _TAG.match(markup):
            # For duplicate attributes, the first occurrence takes precedence.
            attributes = reversed(
                _ATTRIBUTE.findall(markup, tag_match.end(), len(markup) - 1)
            )
            values = {name.lower(): "".join(value) for name, *value in attributes}
            classes = self._classes.intersection(
                _CLASS_NAME.findall(values.get("class", ""))
            )
            tag = _Tag(
                tag_match[2].lower(), bool(tag_match[1]), classes, values.get("href")
            )
        self._tags[markup] = tag
        return tag


def _find_first_descendant(
    card: _Element, candidates: list[_Element]
) -> _Element | None:
    index = bisect_right(candidates, card.start, key=attrgetter("start"))
    is_descendant = index < len(candidates) and candidates[index].start < card.end
    return candidates[index] if is_descendant else None


def _extract_text(element: _Element, tokens: list[str]) -> str:
    text = "".join(
        map(html.unescape, filter(None, tokens[element.start : element.end]))
    )
    return _WHITESPACE.sub(" ", text).strip(" ")


def _resolve_url(page_url: str, href: str) -> str:
    href = _URL_ENTITY.sub(lambda entity: html.unescape(entity[0]), href).strip()
    try:
        return urljoin(page_url, href)
    except ValueError:
        return href
