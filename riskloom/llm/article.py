"""Main content extraction: select the wrapper slots that contain the article.

The wrapper's structure identifies most boilerplate: static text is the site template, link-heavy
slots are menus, and repeated records are comments or teasers. The article is the innermost element
containing most of the remaining text, within the ``<article>`` that has the page title if there is
one. Elements explicitly marked up as non-content are pruned first.
"""

import re
from collections.abc import Callable

from riskloom.llm.markup import (
    ARTICLE_TAGS,
    CONTAINER_TAGS,
    DISCUSSION_WORDS,
    HEADING_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    TextBlock,
    split_label_words,
)
from riskloom.llm.wrappers import GROUP, TEXT, Term

_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_CONTENT_BLOCK_TAGS = frozenset("blockquote figure h1 pre table".split())

# Per-character content weights, based on the context the text appears in.
_IN_FIXED_TEXT = 0.001
_IN_RECORD = 0.05
_IN_REPEATED_BOX = 0.3
_IN_STORY = 5.0
# Descend into the highest-weighted container only if it outweighs its parent's prose by this factor.
_DOMINANCE_RATIO = 4.0


def extract_main_text(page: Term) -> str:
    """Return the article text, in document order, from a page matched against its wrapper."""
    _prune(page, _is_always_boilerplate)
    remaining_chars = _count_non_link_chars(page)
    _prune(
        page,
        lambda element, in_article: _is_boilerplate(
            element, in_article, remaining_chars
        ),
    )
    article = _find_article_element(page)
    parts = (
        _find_article_parts(article) + _find_simple_containers(article)
        if article
        else _find_article_parts(page)
    )
    slots = dict.fromkeys(slot for part in parts for slot in _find_text_slots(part))
    titles = {
        slot for part in parts for title in _find_titles(part) for slot in title.walk()
    }

    prose = [slot for slot in slots if not _is_menu(slot)]
    max_pages = max((slot.pages for slot in prose), default=0)
    template = {
        slot for slot in prose if _is_static(slot) and 2 * slot.pages >= max_pages
    }
    # If a site's pages are duplicates, the article itself is static and must be kept.
    if 2 * sum(map(_mean_chars, template)) >= sum(map(_mean_chars, prose)):
        template = set()
    selected = set(prose) - template | titles
    blocks = {block for slot in selected for block in slot.texts}
    return "\n".join(
        block.text
        for block in sorted(blocks | _find_links_within_prose(selected - titles, parts))
    )


def _find_links_within_prose(prose: set[Term], parts: list[Term]) -> set[TextBlock]:
    """Return link blocks between prose blocks, skipping any ``<div>`` that contains no prose."""
    positions = [block.place for slot in prose for block in slot.texts]
    first = min(positions, default=0)
    last = max(positions, default=0)
    link_blocks, queue = set(), list(parts)
    for term in queue:
        if term.label == TEXT and _is_menu(term) and not _is_static(term):
            link_blocks.update(
                block for block in term.texts if first < block.place < last
            )
        elif _tag(term) != "div" or not prose.isdisjoint(term.walk()):
            queue.extend(term.body)
    return link_blocks


def _find_article_element(page: Term) -> Term | None:
    """Return the innermost non-repeated ``<article>`` containing all non-static titles, if any."""
    titles = {title for title in _find_titles(page) if not _is_static(title.walk()[-1])}
    articles = (term for term in reversed(page.walk()) if _tag(term) == "article")
    return next(
        (
            a
            for a in articles
            if not a.repeated and set() < titles <= {*_find_titles(a)}
        ),
        None,
    )


def _find_simple_containers(article: Term) -> list[Term]:
    """Return containers with no repeated containers or records, such as comments or teasers."""

    def is_repeated_item(term: Term) -> bool:
        return term.repeated and _tag(term) in CONTAINER_TAGS or _is_record(term)

    return [
        c
        for c in _find_layout_containers(article)
        if not any(map(is_repeated_item, c.walk()))
    ]


def _prune(
    term: Term, should_drop: Callable[[Term, bool], bool], in_article: bool = False
) -> None:
    """Remove elements matching ``should_drop`` and flatten groups into repeated terms, in place."""
    body = []
    for child in term.body:
        if child.label == TEXT:
            body.append(child)
        elif child.label == GROUP or not should_drop(child, in_article):
            _prune(child, should_drop, in_article or _tag(child) in ARTICLE_TAGS)
            if child.label == GROUP:
                for member in child.body:
                    member.repeated = True
                body.extend(child.body)
            elif child.body:
                body.append(child)
    term.body = body


def _is_always_boilerplate(element: Term, _in_article: bool) -> bool:
    if _tag(element) in ARTICLE_TAGS and not element.repeated and _find_titles(element):
        return False
    return _tag(element) in BOILERPLATE_TAGS or bool(
        split_label_words(element.label) & DISCUSSION_WORDS
    )


def _is_boilerplate(element: Term, in_article: bool, page_chars: int) -> bool:
    keywords = split_label_words(element.label) & BOILERPLATE_WORDS
    if keywords == {"header"}:
        if in_article:
            return not any(
                _tag(term) in HEADING_TAGS or _tag(term) == "th"
                for term in element.walk()
            )
        # Keep the article's own header, identified by a title that varies across pages.
        return not any(
            slot.constant is None
            for t in _find_titles(element)
            for slot in _find_text_slots(t)
        )
    # A page-level container may be a form or be named after its sidebar, yet still hold the article.
    return bool(keywords) and not (
        2 * _count_non_link_chars(element) > page_chars
        and any(
            _tag(term) == "h1" or _tag(term) in ARTICLE_TAGS for term in element.walk()
        )
    )


def _find_article_parts(page: Term) -> list[Term]:
    """Return the parts of the main content element, plus any title and intro just before it."""
    weights = _compute_content_weights(page)
    element, intro = page, []
    while True:
        containers = _find_layout_containers(element)
        own_weight = sum(
            weights[part] for part in element.body if part not in containers
        )
        # Only body text can outweigh or continue other body text.
        lacks_body_text = not _has_body_text(element)
        candidates = [
            c for c in containers if lacks_body_text or _contains_nested_body_text(c)
        ]
        best = max(candidates, key=weights.get, default=None)
        if best is None or weights[best] <= _DOMINANCE_RATIO * own_weight:
            break
        before = element.body[: element.body.index(best)]
        title_indices = [
            i
            for i, p in enumerate(before)
            if any(weights[t] >= 1 for t in _find_titles(p))
        ]
        intro = before[title_indices[-1] :] if title_indices else intro
        element = best

    if best and _DOMINANCE_RATIO * weights[best] >= own_weight:
        del containers[best]
    parts = _trim_non_prose(
        element.body, {*containers, *(p for p in element.body if not weights[p])}
    )
    return parts if any(map(_find_titles, parts)) else intro + parts


def _trim_non_prose(parts: list[Term], non_prose: set[Term]) -> list[Term]:
    """Trim leading and trailing non-prose parts, plus any static heading before the trailing ones."""
    indices = [
        i
        for i, part in enumerate(parts)
        if part not in non_prose
        or any(_tag(term) in _CONTENT_BLOCK_TAGS for term in part.walk())
    ]
    if (
        indices
        and indices[-1] < len(parts) - 1
        and _is_static_heading(parts[indices[-1]])
    ):
        indices.pop()
    return parts[indices[0] : indices[-1] + 1] if indices else []


def _find_layout_containers(element: Term) -> dict[Term, None]:
    """Return the child containers used for layout rather than prose, in document order."""
    containers = [part for part in element.body if _tag(part) in CONTAINER_TAGS]
    has_sections = sum(container.label == "section" for container in containers) > 1
    has_body_text = _has_body_text(element)

    def is_prose(box: Term) -> bool:
        if box.repeated and not _is_record(box):
            return (
                _tag(box) == "section"
                or _starts_with_major_heading(box)
                or not has_body_text
            )
        return has_sections and box.label == "section"

    return dict.fromkeys(
        container for container in containers if not is_prose(container)
    )


def _compute_content_weights(page: Term) -> dict[Term, float]:
    weights = {}
    for term in reversed(page.walk()):
        if term.label == TEXT:
            factor = 0 if _is_menu(term) else _IN_FIXED_TEXT if _is_static(term) else 1
            weights[term] = factor * _mean_chars(term)
        else:
            weights[term] = _weight_multiplier(term) * sum(map(weights.get, term.body))
    return weights


def _weight_multiplier(element: Term) -> float:
    if _is_record(element):
        return _IN_RECORD
    if element.repeated and _tag(element) == "div":
        return _IN_REPEATED_BOX
    return _IN_STORY if _tag(element) in ARTICLE_TAGS or _is_story(element) else 1


def _is_story(element: Term) -> bool:
    """Return whether the element directly contains both a non-static title and body text."""
    titles = (part for part in element.body if _tag(part) == "h1")
    return any(not _is_static(title.walk()[-1]) for title in titles) and _has_body_text(
        element
    )


def _has_body_text(element: Term) -> bool:
    """Return whether the element directly contains multiple blocks, including a paragraph or text.

    Titles and containers are not counted.
    """
    prose = [
        part
        for part in element.body
        if _tag(part) not in CONTAINER_TAGS and _tag(part) != "h1"
    ]
    return any(
        _tag(part) in ("p", TEXT) and (part.repeated or len(prose) > 1)
        for part in prose
    )


def _contains_nested_body_text(box: Term) -> bool:
    children = (part for part in box.body if _tag(part) in CONTAINER_TAGS)
    return not _is_record(box) and (
        _has_body_text(box) or any(map(_contains_nested_body_text, children))
    )


def _is_record(term: Term) -> bool:
    """Return whether the term is a repeated multi-field container, e.g. a comment and its author."""
    has_fields = (
        term.repeated and len(term.body) > 1 and _tag(term) in ("article", "div", "li")
    )
    return has_fields and not _starts_with_major_heading(term)


def _starts_with_major_heading(box: Term) -> bool:
    return _tag(box.body[0]) in ("h1", "h2")


def _is_static_heading(part: Term) -> bool:
    return _tag(part) in _SUBHEADING_TAGS and _is_static(part.walk()[-1])


def _is_static(slot: Term) -> bool:
    return slot.constant is not None and slot.pages > 1


def _is_menu(slot: Term) -> bool:
    """Return whether the slot's link density exceeds 50%, both site-wide and on this page."""
    page_link_excess = sum(
        2 * block.link_chars - len(block.text) for block in slot.texts
    )
    return 2 * slot.link_chars > slot.chars and page_link_excess > 0


def _mean_chars(slot: Term) -> float:
    return (slot.chars - slot.link_chars) / slot.pages


def _count_non_link_chars(term: Term) -> int:
    return sum(
        len(block.text) - block.link_chars
        for node in term.walk()
        for block in node.texts
    )


def _find_text_slots(term: Term) -> list[Term]:
    return [node for node in term.walk() if node.label == TEXT]


def _find_titles(term: Term) -> list[Term]:
    return [node for node in term.walk() if _tag(node) == "h1"]


def _tag(term: Term) -> str:
    return term.label.partition(".")[0]
