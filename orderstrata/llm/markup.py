"""Tokenize HTML into a flat sequence of tag and text tokens, each with a feature.

Real-world HTML is often malformed, so parsing never fails: unclosed elements end with their parent
or the page, and unmatched end tags are ignored. Parsing time is linear in the page length.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Maps each HTML tag name to its structural role in the page's text.
ROLES = {
    name: role
    for role, names in {
        "heading": "h1 h2 h3 h4 h5 h6",
        "paragraph": "p blockquote pre br address figure figcaption details summary",
        "list": "ul ol li dl dt dd",
        "table": "table caption thead tbody tfoot tr td th",
        "box": "html head body div section center hr fieldset hgroup article main nav aside header "
        "footer form menu dialog",
    }.items()
    for name in names.split()
}
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = "script|style|title|noscript|template|textarea|iframe|svg"
CONTENT_ELEMENTS = frozenset(["article", "main"])
BOILERPLATE_ELEMENTS = frozenset(
    "nav aside header footer form menu dialog button select".split()
)
# Keywords in an element's class, id or role that indicate main content or boilerplate.
CONTENT_HINTS = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_HINTS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright sidebar aside
    complementary widget related share social cookie cookies consent notice popup modal newsletter
    subscribe signup comment comments replies""".split()
)

_MARKUP_RE = re.compile(
    rf"""<(?:
        (?P<unshown>{NON_RENDERED_TAGS})(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=unshown)\s*>|\Z))
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_ATTRIBUTE_RE = re.compile("class|id|role|itemprop|hidden|style", re.IGNORECASE)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*+[1-9][0-9]{7,};?|(?<=&#)0+(?=[0-9])")


class Token(NamedTuple):
    """A tag, or the text between two tags. ``amount`` is 1 for a tag and the word count for text.

    ``feature`` is ``(kind, zone, role)``, where kind is "word" or "tag". The zone is "content" or
    "furniture" (boilerplate) if the markup indicates it, "edge" for an article's boundary tags, and
    "plain" otherwise.
    """

    position: int
    feature: tuple[str, str, str]
    amount: int
    text: str
    breaks_block: bool


@dataclass(slots=True)
class Element:
    """A parsed HTML element. ``mark`` is the zone indicated by its own tag and attributes."""

    name: str
    parent: "Element | None"
    start: int
    role: str
    mark: str | None = None
    end: int | None = None
    zone: str = "plain"
    words: int = 0
    holds_headline: bool = False
    holds_article: bool = False

    @property
    def is_article(self) -> bool:
        """Whether the markup identifies this element as a self-contained article."""
        return self.mark == "content" and (
            self.name == "article" or self.holds_headline
        )

    def is_wrapper(self, page_word_count: int) -> bool:
        """Return whether the element only wraps the article, e.g. one with class "has-sidebar"."""
        if self.name in ("article", "header", "nav", "footer"):
            return False
        if self.mark == "content":
            return self.holds_article
        return self.holds_headline and 2 * self.words > page_word_count


class Page:
    """A parsed HTML page: its elements, and its tags and text nodes in document order."""

    def __init__(self, html: str):
        self._root = self._top = Element("", None, 0, "box")
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[int, Element, str | None, int]] = []
        self.elements: list[Element] = []
        position = 0
        for match in _MARKUP_RE.finditer(html):
            start = match.start()
            if start > position:
                self._add_text(position, html[position:start])
            position = match.end()
            if match["name"] and match["slash"]:
                self._close(match["name"].lower(), start)
            elif match["name"]:
                self._begin(match["name"].lower(), match["attributes"], start)
        if position < len(html):
            self._add_text(position, html[position:])
        self._assign_zones()

    def tokens(self, use_hints: bool = True) -> list[Token]:
        """Return the page's tokens. If ``use_hints`` is false, every token's zone is "plain"."""
        tokens = []
        for position, element, text, word_count in self._parts:
            zone = element.zone if use_hints else "plain"
            if text is not None:
                tokens.append(
                    Token(
                        position, ("word", zone, element.role), word_count, text, False
                    )
                )
                continue
            role = ROLES.get(element.name, "inline")
            # Skip nested boilerplate tags, so that an ad inside an article is penalised only for
            # its two outer tags, however much markup it contains.
            if zone == "furniture" == element.parent.zone:
                continue
            if zone == "content" and element.mark == "content" != element.parent.zone:
                zone = "edge"
            elif zone == "furniture" and element.parent.zone == "content":
                zone = "content"
            tokens.append(Token(position, ("tag", zone, role), 1, "", role != "inline"))
        return tokens

    def _add_text(self, position: int, text: str) -> None:
        if "&" in text:
            # Sanitise overlong character references: int() rejects numbers with thousands of digits.
            text = unescape(
                _OVERLONG_CHAR_REF_RE.sub(lambda m: "�" * (m[0][0] == "&"), text)
            )
        word_count = len(text.split())
        self._top.words += word_count
        self._parts.append((position, self._top, text, word_count))

    def _begin(self, name: str, attributes: str, position: int) -> None:
        if name == self._top.name and name in ("p", "li", "dt", "dd", "td", "th", "a"):
            self._close(name, position)
        parent = self._top
        role = "link" if name == "a" else ROLES.get(name, parent.role)
        element = Element(
            name, parent, position, role, _classify_element(name, attributes)
        )
        self.elements.append(element)
        self._parts.append((position, element, None, 0))
        if name not in VOID_ELEMENTS:
            self._top = element
            self._open[name] += 1

    def _close(self, name: str, position: int) -> None:
        while self._open[name]:
            element, self._top = self._top, self._top.parent
            element.end = position
            self._open[element.name] -= 1
            if element.name == name:
                self._parts.append((position, element, None, 0))
                return

    def _assign_zones(self) -> None:
        """Assign each element the zone given by its ``mark``, falling back to its parent's zone."""
        for element in reversed(self.elements):
            parent = element.parent
            parent.words += element.words
            parent.holds_headline |= element.holds_headline or element.name in (
                "h1",
                "main",
            )
            parent.holds_article |= element.holds_article or element.is_article
        for element in self.elements:
            parent = element.parent
            if element.mark and element.is_wrapper(self._root.words):
                element.mark = None
            if parent.zone != "furniture":
                element.zone = element.mark or parent.zone
            else:
                # The headline of an article is often nested in that article's own header.
                is_headline = element.name == "h1" and parent.parent.zone == "content"
                element.zone = "content" if is_headline else "furniture"


def _classify_element(name: str, attributes: str) -> str | None:
    if name in BOILERPLATE_ELEMENTS:
        return "furniture"
    if name in CONTENT_ELEMENTS:
        return "furniture" if "comment" in _parse_hints(attributes)[0] else "content"
    if name in ("html", "body") or not _HINT_ATTRIBUTE_RE.search(attributes):
        return None
    keywords, is_hidden = _parse_hints(attributes)
    if is_hidden or (
        keywords & BOILERPLATE_HINTS and ROLES.get(name, "heading") != "heading"
    ):
        return "furniture"
    return (
        "content"
        if keywords & CONTENT_HINTS and ROLES.get(name) in ("box", "table")
        else None
    )


def _parse_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop, and whether it is hidden."""
    values = dict(_ATTRIBUTE_RE.findall(attributes.lower()))
    hint_text = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return frozenset(re.findall("[a-z]+", hint_text)), is_hidden
