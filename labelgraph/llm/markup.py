"""Tokenize HTML into tags and text, annotated with content and boilerplate signals from markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level, void and common inline HTML elements.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b cite code em font i img small span strong sub sup time u".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose content is not rendered as text, and boilerplate elements around an article.
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# ARIA roles and class/ID keywords that also indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
STRONG_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs masthead navbar newsletter
    pagination popup promo sponsored""".split()
)
BOILERPLATE_NAMES = STRONG_BOILERPLATE_NAMES | frozenset(
    """banner comment comments consent cookie cookies footer header menu modal nav navigation notice
    pager related replies share sharing sidebar social sponsor subscribe widget""".split()
)
# Keywords that only describe a container's layout or position, as in `cookie-bar` or `site-footer`.
LAYOUT_NAMES = frozenset(
    """area article articles bar block body bottom box button buttons container entry form icons
    inner item items left link links list main outer page panel post posts primary right secondary
    section site slot stories thread top unit wrap wrapper""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` describe an element's state rather than its role.
STATE_NAME_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_]\S*")
# Numeric character references that may exceed Python's digit limit for integer parsing.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{600,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Element roles, ordered from least to most likely to contain the article.
UNSEEN, FURNITURE, HEADER, SUSPECT, HINTED, ORDINARY, NAMED_CONTENT, MAIN, ARTICLE = (
    range(9)
)
# Boilerplate cues from a token's enclosing elements, weakest first: none, a partial class/ID match,
# a boilerplate class/ID or a form, and a boilerplate tag or ARIA role.
CUES = PLAIN, HINT, NAMED, FRAMED = "plain", "hint", "named", "framed"


class Token(NamedTuple):
    """An HTML tag (`text` is None) or a text node.

    `kind` identifies the tag or the text's container, and `line` is its block index.
    `cue` is the strength of the boilerplate signal (menus, adverts, etc.), and `marked` is whether
    the markup identifies the token as article content. Both are soft signals used for scoring.
    """

    kind: str
    text: str | None
    words: int
    line: int
    cue: str
    marked: bool


@dataclass(eq=False)
class _Element:
    tag: str
    role: int = ORDINARY
    parent: _Element | None = None
    block: _Element | None = None
    depth: int = 0
    words: int = 0
    linked: bool = False
    unseen: bool = False
    titled: bool = False
    cue: str = PLAIN
    marked: bool = False

    @property
    def furniture(self) -> bool:
        return self.cue in (NAMED, FRAMED)


def _classify_element(tag: str, attributes: dict[str, str]) -> int:
    if tag in NON_TEXT_TAGS:
        return UNSEEN
    if tag in ("html", "body"):
        return ORDINARY
    names, aria_role = [], attributes.get("role", "").lower()
    if attributes:
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
            return UNSEEN
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "itemprop")
        )
        names = [
            {*map(str.lower, NAME_WORD_PATTERN.findall(n))}
            for n in STATE_NAME_PATTERN.sub("", raw_names).split()
        ]
    if tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ROLES:
        return HEADER if tag == "header" else FURNITURE
    if tag in HEADING_TAGS:
        return ORDINARY
    if "main" in (tag, aria_role):
        return MAIN
    boilerplate_matches = [words for words in names if words & BOILERPLATE_NAMES]
    for words in boilerplate_matches:
        if (
            words & STRONG_BOILERPLATE_NAMES
            or not words - BOILERPLATE_NAMES - LAYOUT_NAMES
        ):
            return HEADER if "header" in words else SUSPECT
    if tag == "form":
        return SUSPECT
    if "article" in (tag, aria_role):
        return ARTICLE
    if boilerplate_matches:
        return HINTED
    return (
        NAMED_CONTENT
        if tag != "p" and any(w & CONTENT_NAMES for w in names)
        else ORDINARY
    )


class _PageParser(HTMLParser):
    """Collects a page's elements and (element, text or None) parse events in document order."""

    def __init__(self):
        super().__init__()
        self.current = _Element("body")
        self.current.block = self.current
        self.elements = [self.current]
        self.events = []
        self.open = defaultdict(list)

    def _close(self, element: _Element) -> None:
        while self.current is not element.parent:
            self.open[self.current.tag].pop()
            self.current = self.current.parent
        self.events.append((element, None))

    def handle_starttag(self, tag, attrs):
        block = self.current.block
        ends_paragraph = block.tag == "p" and tag in BLOCK_TAGS and tag != "br"
        if ends_paragraph or (block.tag == tag and tag in OPTIONAL_END_TAGS):
            self._close(block)
        parent = self.current
        role = _classify_element(
            tag, {name: value or "" for name, value in attrs if name != "href"}
        )
        element = _Element(
            tag, role, parent, depth=parent.depth + 1, titled=tag in ("h1", "main")
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.linked = parent.linked or tag == "a"
        element.unseen = parent.unseen or role == UNSEEN
        self.elements.append(element)
        self.events.append((element, None))
        if tag not in VOID_TAGS:
            self.open[tag].append(element)
            self.current = element

    def handle_endtag(self, tag):
        if self.open[tag]:
            element = self.open[tag][-1]
            # A misnested formatting end tag must not close blocks opened inside its element.
            is_formatting = (
                tag in INLINE_TAGS and tag != "a" and element.role == ORDINARY
            )
            if not is_formatting or element.depth > self.current.block.depth:
                self._close(element)

    def handle_data(self, data):
        if not self.current.unseen:
            self.events.append((self.current, data))


def _aggregate_subtree_stats(
    elements: list[_Element], word_counts: list[tuple[_Element, int]]
) -> None:
    """Aggregate `words` (excluding boilerplate) and `titled` over each element's subtree."""
    for element in elements:
        element.words = 0
    for element, n_words in word_counts:
        element.words += 0 if element.furniture else n_words
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.titled |= element.titled


def _get_element_cue(element: _Element, root: _Element) -> str:
    """Return the boilerplate cue, ignoring names on page wrappers and syntax-highlighted code."""
    has_most_words = 2 * element.words > root.words
    if element.role == HINTED:
        return PLAIN if has_most_words else HINT
    if element.role == FURNITURE or element.tag == "header":
        return FRAMED
    return (
        PLAIN
        if element.block.tag == "pre" or (has_most_words and element.titled)
        else NAMED
    )


def _annotate_elements(
    elements: list[_Element], word_counts: list[tuple[_Element, int]]
) -> None:
    """Set each element's boilerplate `cue` and flag the article subtree as `marked`."""
    root = elements[0]
    _aggregate_subtree_stats(elements, word_counts)
    for element in elements[1:]:
        element.cue = element.parent.cue
        if UNSEEN < element.role < ORDINARY:
            element.cue = max(
                element.cue, _get_element_cue(element, root), key=CUES.index
            )
    _aggregate_subtree_stats(elements, word_counts)
    candidates = [
        element
        for element in elements
        if element.role > ORDINARY
        and not element.furniture
        and (
            2 * element.words > root.words or (element.titled and element.role >= MAIN)
        )
    ]
    article = max(candidates, key=lambda e: (e.role, e.titled, e.words), default=None)
    for element in elements[1:]:
        element.marked = element is article or element.parent.marked
        # Headings in the header of an article or one of its sections count as article content.
        container = element.block.parent
        if (
            element.block.tag in HEADING_TAGS
            and container.role == HEADER
            and container.marked
        ):
            element.cue = container.parent.cue


def tokenize_html(html: str) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML and decoding character references."""
    parser = _PageParser()
    # Some parser versions reject marked sections, which HTML treats as comments.
    parser.feed(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html).replace("<![", "<!_["))
    parser.close()
    events = [
        (element, text, len(text.split()) if text else 0)
        for element, text in parser.events
    ]
    _annotate_elements(
        parser.elements,
        [(element, n_words) for element, _, n_words in events if n_words],
    )
    tokens, line = [], 0
    for element, text, n_words in events:
        block_tag = element.block.tag
        if text is not None:
            kind = f"{block_tag} link" if element.linked else f"{block_tag} text"
        elif element.block is element:
            kind, line = block_tag, line + 1
        else:
            kind = (
                f"{block_tag} {element.tag if element.tag in INLINE_TAGS else 'other'}"
            )
        tokens.append(Token(kind, text, n_words, line, element.cue, element.marked))
    return tokens
