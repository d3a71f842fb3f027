"""Parse HTML into a well-formed tree of block elements and text blocks.

Inline markup is dropped, so a text block is all the text between two block tags or line breaks.
Missing end tags are inferred and unmatched ones ignored, so any input can be parsed in linear time.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML elements grouped by their role in a page's text.
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead tr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = """address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre
    summary ul"""
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | frozenset(_PROSE_TAGS.split())
_BREAK_TAGS = frozenset(("br", "hr"))
_WIDGET_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
# Generic inline elements, and the labels that identify one as boilerplate.
_SPAN_TAGS = frozenset(("ins", "span"))
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"\b(?:ads?|adsbygoogle|advert\w*|banner|footer)\b|\.hidden(?!-)"
)
# Elements that a start tag implicitly closes. Any block also closes a paragraph, heading or span.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_AUTO_CLOSED_TAGS = HEADING_TAGS | {"p", "span"}

# Tags, and words in class names, ids and roles, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies footer form header hidden masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related search share sidebar social sponsor sponsored
    subscribe widget""".split()
)
DISCUSSION_WORDS = frozenset("comment comments discussion replies reply".split())
ARTICLE_TAGS = frozenset(("article", "main"))
_MARKS = BOILERPLATE_TAGS | BOILERPLATE_WORDS | DISCUSSION_WORDS | ARTICLE_TAGS
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z0-9]+")

# Number of outermost and innermost nesting levels preserved when flattening a deeply nested page.
_OUTER_LEVELS, _INNER_LEVELS = 60, 30

_TOKEN = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
          | (script|style|title|textarea|iframe) (?=[\s/>]) (?: [^>]*/> | .*? (?:</\1\s*>|\Z) )
          | (/?) ([a-z][^\s/>]*) ( [^>=]* (?: =\s* (?:"[^"]*"|'[^']*')? [^>=]* )* ) >?
          | [!?/] [^>]* >? )
      | ( <[^<]* | [^<]+ )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Prefixes of class names that describe a state or topic rather than the element itself.
_MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "category-", "tag-")


class TextBlock(NamedTuple):
    """A block of text, with its position in the page and its number of link characters."""

    place: int
    text: str
    link_chars: int


class Element(NamedTuple):
    """A block element. ``label`` joins its tag, classes, id and roles, e.g. ``div.story.wide``."""

    label: str
    children: list


def parse_page(page: str) -> Element:
    """Parse a page into a tree of blocks, excluding scripts, styles, comments and controls."""
    parser = _PageParser()
    for token in _TOKEN.finditer(page):
        _, closing_slash, tag, attributes, text = token.groups()
        if text:
            parser.add_text(text)
        elif closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_text()
    if parser.deepest > _OUTER_LEVELS + _INNER_LEVELS:
        _limit_nesting_depth(parser.root)
    return parser.root


def split_label_words(label: str) -> set[str]:
    """Split an element label into a set of lowercase words."""
    return {word.lower() for word in _NAME_WORD.findall(label)}


def _limit_nesting_depth(root: Element) -> None:
    """Flatten the tree by unwrapping elements between the outer and inner levels.

    The outermost element with each marker word is preserved, so its content can still be classified
    as an article, menu or comment. There are few marker words, which keeps traversals shallow.
    """
    elements, heights = [root], {}
    for element in elements:
        elements.extend(
            child for child in element.children if isinstance(child, Element)
        )
    for element in reversed(elements):
        child_heights = (heights.get(id(child), 0) for child in element.children)
        heights[id(element)] = 1 + max(child_heights, default=0)

    queue = [(root, 1, set())]
    for element, level, ancestor_markers in queue:
        child_stack = element.children[::-1]
        element.children.clear()
        while child_stack:
            child = child_stack.pop()
            if heights.get(id(child), 0) > _INNER_LEVELS:
                is_middle_level = level >= _OUTER_LEVELS
                child_markers = (
                    split_label_words(child.label) & _MARKS
                    if is_middle_level
                    else set()
                )
                if is_middle_level and child_markers <= ancestor_markers:
                    child_stack.extend(reversed(child.children))
                    continue
                queue.append((child, level + 1, ancestor_markers | child_markers))
            element.children.append(child)


class _PageParser:
    def __init__(self):
        self.root = Element("body", [])
        # Open tags, each paired with its list of children, or None inside a widget.
        self._stack: list[tuple[str, list | None]] = [("", self.root.children)]
        self._open = Counter()
        self._parts: list[str] = []
        self.deepest = self._texts = self._link_chars = self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1][1] is not None:
            self._parts.append(text := _decode_entities(raw_text))
            if self._link_depth:
                self._link_chars += len(text.strip())

    def end_text(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            children = next(
                children
                for _, children in reversed(self._stack)
                if children is not None
            )
            children.append(
                TextBlock(self._texts, text, min(self._link_chars, len(text)))
            )
            self._texts += 1
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes.lower() else 0
        elif tag in _BREAK_TAGS:
            self.end_text()
        elif tag in _WIDGET_TAGS and not attributes.endswith("/"):
            self._push(tag, None)
        elif tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._stack[-1][0] in _AUTO_CLOSED_TAGS
                or self._stack[-1][0] in tags_to_close
            ):
                self._pop()
            children = self._stack[-1][1]
            if children is not None:
                self.end_text()
                children.append(element := Element(_build_label(tag, attributes), []))
                children = element.children
                self.deepest = max(self.deepest, len(self._stack) + 1)
            self._push(tag, children)
        elif (tag in _SPAN_TAGS or "-" in tag) and not attributes.endswith("/"):
            if self._open[tag] or _BOILERPLATE_LABEL_PATTERN.search(
                _build_label(tag, attributes)
            ):
                self._push(tag, None)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_text()

    def _push(self, tag: str, children: list | None) -> None:
        self._stack.append((tag, children))
        self._open[tag] += 1

    def _pop(self) -> str:
        if self._stack[-1][1] is not None:
            self.end_text()
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return tag


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with
    thousands of digits.
    """
    return html.unescape(
        _OVERLONG_CHAR_REF.sub(r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _build_label(tag: str, attributes: str) -> str:
    if not attributes:
        return tag
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag in HEADING_TAGS:
        # A heading's id is derived from its text and carries no layout information.
        values.pop("id", None)
    elif "class" in values:
        values["id"] = values.get("id", "").rstrip("0123456789")
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    names = {
        _NUMERIC_SUFFIX.sub("*", name)
        for name in raw_names
        if not name.startswith(_MODIFIER_PREFIXES)
    }
    if "hidden" in values or _HIDING_STYLE.search(values.get("style", "")):
        names.add("hidden")
    return ".".join([tag, *sorted(names)])
