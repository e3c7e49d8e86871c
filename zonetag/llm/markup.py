"""Parse an HTML page into a tree of block elements and a list of text blocks.

The parser tolerates unclosed and unmatched tags, and runs in time linear in the page length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Container tags divide a page into regions; flow tags divide a region's text into blocks.
CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
_FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup"
    " li ol p pre summary tfoot th thead ul".split()
)
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo"
    " related share sidebar social sponsor sponsored subscribe".split()
)
# Tags treated as menus when their link density is high.
_MENU_TAGS = frozenset("center div ol section td ul".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_NON_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|button"
)
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    rf"|<({_NON_CONTENT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|([^<]++|<)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMBERING = re.compile(r"[-_]\d+")
_NAME_SEPARATOR = re.compile(r"\d?(?:[-_]+|$)")


@dataclass(eq=False)
class Element:
    """A block element. ``role`` is a hash of its DOM path, and ``label`` is its first class or its id.

    ``prose`` counts the characters in its subtree, excluding links and boilerplate (``is_furniture``).
    """

    tag: str
    label: str
    role: int
    parent: Element | None
    is_furniture: bool = False
    holds_title: bool = False
    prose: int = 0
    links: int = 0
    link_chars: int = 0
    children: list[Element] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: ``elements`` in document order, root first, and ``blocks`` as (element, text) pairs."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]

    @classmethod
    def parse(cls, markup: str) -> Page:
        parser = _PageParser()
        for _, slash, tag, attributes, text in _TOKEN.findall(
            markup.removeprefix("\ufeff")
        ):
            if text:
                parser.add_text(text)
            elif tag:
                parser.add_tag(tag.lower(), bool(slash), attributes)
        parser.end_block()
        _classify_boilerplate(parser.page.elements)
        return parser.page


class _PageParser:
    def __init__(self):
        self.top = Element("body", "", 0, None)
        self.page = Page([self.top], [])
        self.open_tags = Counter()
        self.siblings = Counter()
        self.texts = []
        self.link_chars = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        # Replace oversized numeric references: no code point is that long, and int() rejects thousands of digits.
        text = (
            html.unescape(re.sub(r"&#\d{64,};?", "\ufffd", text))
            if "&" in text
            else text
        )
        self.texts.append(text)
        self.link_chars += self.in_link * len(text)

    def add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _FLOW_TAGS or tag in CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
            self.end_block()
            if not is_end:
                self._open(tag, attributes)
            elif self.open_tags[tag]:
                while self._close() != tag:
                    pass
        elif tag == "a":
            self.in_link = not is_end and "href" in attributes.lower()
            self.top.links += self.in_link
        elif tag in ("br", "hr"):
            self.end_block()

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                self.page.blocks.append((self.top, text))
                self.top.prose += max(0, len(text) - self.link_chars)
                self.top.link_chars += self.link_chars
            self.texts, self.link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        while self.top.tag == "p" or self.top.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        label, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        path_segment = label
        if tag in CONTAINER_TAGS and not label:
            path_segment = self.siblings[self.top, tag] = (
                self.siblings[self.top, tag] + 1
            )
        path_hash = (
            xxhash.xxh64_intdigest(f"{tag} {path_segment}".encode(), self.top.role) >> 1
        )
        element = Element(
            tag,
            label,
            path_hash,
            self.top,
            is_boilerplate or tag in _BOILERPLATE_TAGS,
            holds_title=tag == "h1",
        )
        self.top.children.append(element)
        self.page.elements.append(element)
        self.open_tags[tag] += 1
        self.top = element

    def _close(self) -> str:
        closed, self.top = self.top, self.top.parent
        self.open_tags[closed.tag] -= 1
        self.in_link &= closed.tag in _FLOW_TAGS
        return closed.tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's label, stripped of numbering, and whether it is hidden or has a boilerplate name."""
    values = {
        name: "".join(quoted)
        for name, *quoted in _ATTRIBUTE.findall(attributes.lower())
    }
    names = _NUMBERING.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    ).split()
    # Match names like "sidebar-left" and "site-footer", but not modifiers like "has-sidebar" or long slugs.
    has_boilerplate_name = any(
        len(words) <= 3
        and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        and {"has", "no", "with"}.isdisjoint(words)
        for words in (list(filter(None, _NAME_SEPARATOR.split(name))) for name in names)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return names[0] if names else "", has_boilerplate_name or is_hidden


def _classify_boilerplate(elements: list[Element]) -> None:
    """Flag boilerplate elements, then propagate the other elements' prose counts and title flags up the tree."""
    prose_chars = Counter()
    title_ancestors = set()
    main_containers = set()
    with_paragraphs = set()
    for element in reversed(elements[1:]):
        parent = element.parent
        prose_chars[element] += element.prose
        prose_chars[parent] += prose_chars[element]
        parent.links += element.links
        parent.link_chars += element.link_chars
        if element.holds_title or element in title_ancestors:
            title_ancestors.add(parent)
        if element.tag in ("p", "h1") or element in with_paragraphs:
            with_paragraphs.add(parent)
        if (
            element in main_containers
            or element.tag == "main"
            or (element.tag == "article" and element in title_ancestors)
        ):
            main_containers.update((element, parent))

    paragraph_parents = {
        element.parent for element in elements if element.tag == "p"
    } - {elements[0]}
    in_article = set()
    for element in elements[1:]:
        parent = element.parent
        if element.tag in ("article", "main") or parent in in_article:
            in_article.add(element)
        if element.tag == "header" or element.label in ("header", "site-header"):
            # A page header is boilerplate; an article header is not.
            element.is_furniture |= (
                element not in in_article and parent not in paragraph_parents
            )
        if (
            element.links > 1
            and element.link_chars > 2 * prose_chars[element]
            and element not in with_paragraphs
        ):
            element.is_furniture |= element.tag == "div" or (
                element.tag in _MENU_TAGS and element not in in_article
            )
        # A form or an element with a boilerplate name may wrap the article itself.
        is_wrapper = element in main_containers or (
            element in title_ancestors
            and 2 * prose_chars[element] > prose_chars[elements[0]]
        )
        element.is_furniture = parent.is_furniture or (
            element.is_furniture and not is_wrapper
        )

    for element in reversed(elements[1:]):
        if element.is_furniture:
            element.prose, element.holds_title = 0, False
        element.parent.prose += element.prose
        element.parent.holds_title |= element.holds_title
