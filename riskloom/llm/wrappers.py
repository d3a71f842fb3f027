"""Wrapper induction: infer union-free regular expressions that describe the pages of a site.

Follows RoadRunner (Crescenzi, Mecca and Merialdo, 2001). Each page is itself such an expression,
and two expressions are generalised by aligning them. Text mismatches become slots. On tag
mismatches, repeating sequences become repeated groups, and terms on only one side become optional.
"""

import json
import operator
import zlib
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import xxhash

from riskloom.llm.markup import CONTAINER_TAGS, Element, TextBlock

TEXT, GROUP = "#text", "#group"

_MAX_GROUP_LENGTH = 4
_GENERIC_TAGS = CONTAINER_TAGS | {"ol", "ul"}


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node: a text, an element with child terms in ``body``, or a repeating group.

    Terms with the same ``key`` can be aligned. ``pages`` counts the pages containing the term. Text
    terms also accumulate ``chars`` and ``link_chars``, and store their hash in ``constant`` unless
    the text varies. In a single page's expression, ``texts`` holds the source text blocks.
    """

    key: str
    label: str
    body: list["Term"]
    repeated: bool = False
    optional: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    texts: list[TextBlock] = field(default_factory=list)

    def __str__(self) -> str:
        body_str = " ".join(map(str, self.body))
        if self.label == TEXT:
            pattern = "#slot" if self.constant is None else "#fixed"
        else:
            pattern = (
                f"({body_str})"
                if self.label == GROUP
                else f"<{self.label}>{body_str}</>"
            )
        return pattern + ("", "?", "+", "*")[2 * self.repeated + self.optional]

    def walk(self) -> list["Term"]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms.extend(term.body)
        return terms


def expression_of(node: Element | TextBlock) -> Term:
    """Build a single page's expression, merging repeats and dropping elements without text."""
    if isinstance(node, TextBlock):
        text_hash = xxhash.xxh3_64_intdigest(node.text.encode(errors="replace"))
        stats = {
            "chars": len(node.text),
            "link_chars": node.link_chars,
            "constant": text_hash,
        }
        return Term(TEXT, TEXT, [], texts=[node], **stats)
    body = _merge_repeats(
        [term for term in map(expression_of, node.children) if term.body or term.texts]
    )
    return Term(_make_key(node.label, body), node.label, body)


def generalise(wrapper: Term, other: Term, count: Callable = operator.add) -> Term:
    """Generalise ``wrapper`` in place to also match ``other``, which must not be reused."""
    if wrapper.body or other.body:
        body = []
        for left, right in align(wrapper.body, other.body):
            term = generalise(left, right, count) if left and right else left or right
            term.optional |= not (left and right)
            body.append(term)
        wrapper.body = body
    wrapper.repeated |= other.repeated
    wrapper.optional |= other.optional
    wrapper.pages = count(wrapper.pages, other.pages)
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.constant = wrapper.constant if wrapper.constant == other.constant else None
    wrapper.texts += other.texts
    return wrapper


def match(page: Term, wrapper: Term) -> None:
    """Copy the wrapper's statistics to matching page terms. Unmatched terms keep their own."""
    page.repeated |= wrapper.repeated
    page.pages, page.constant = wrapper.pages, wrapper.constant
    page.chars, page.link_chars = wrapper.chars, wrapper.link_chars
    for page_term, wrapper_term in align(page.body, wrapper.body) if page.body else ():
        if page_term and wrapper_term:
            match(page_term, wrapper_term)


def align(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, pairing unmatched terms with None."""
    if [term.key for term in left] == [term.key for term in right]:
        yield from zip(left, right)
        return
    left, right = _regroup(left, right), _regroup(right, left)
    left_positions = _index_positions(left)
    right_positions = _index_positions(right)
    left_index = right_index = 0
    while left_index < len(left) and right_index < len(right):
        left_term, right_term = left[left_index], right[right_index]
        if left_term.key == right_term.key:
            yield left_term, right_term
            left_index, right_index = left_index + 1, right_index + 1
        elif _alignment_priority(
            left_term, right_positions, right_index
        ) <= _alignment_priority(right_term, left_positions, left_index):
            yield left_term, None
            left_index += 1
        else:
            yield None, right_term
            right_index += 1
    yield from ((left_term, None) for left_term in left[left_index:])
    yield from ((None, right_term) for right_term in right[right_index:])


def named_keys(page: Term) -> set[str]:
    """Return the keys containing a class name or id, which a site may generate per page."""
    return {term.key for term in page.walk() if term.label != GROUP and "." in term.key}


def remove_keys(page: Term, keys: set[str]) -> Term:
    """Remove elements with the given keys, and any groups containing them, in place."""

    def should_keep(term: Term) -> bool:
        return (
            all(map(should_keep, term.body))
            if term.label == GROUP
            else term.key not in keys
        )

    for term in page.walk() if keys else ():
        term.body = list(filter(should_keep, term.body))
    return page


def to_bytes(wrapper: Term) -> bytes:
    """Serialise a wrapper as compressed JSON, excluding the source text blocks."""

    def encode_term(term: Term) -> list:
        structure = [
            term.key,
            term.label,
            list(map(encode_term, term.body)),
            term.repeated,
            term.optional,
        ]
        return [*structure, term.pages, term.chars, term.link_chars, term.constant]

    return zlib.compress(json.dumps(encode_term(wrapper)).encode())


def from_bytes(stored: bytes) -> Term:
    """Deserialise a wrapper produced by ``to_bytes``."""

    def decode_term(key: str, label: str, body: list, *fields) -> Term:
        return Term(key, label, [decode_term(*child) for child in body], *fields)

    return decode_term(*json.loads(zlib.decompress(stored)))


def _merge_repeats(terms: list[Term]) -> list[Term]:
    """Merge consecutive repeats of a term or a short sequence of terms, from left to right."""
    merged: list[Term] = []
    for term in terms:
        if merged and merged[-1].key == term.key:
            generalise(merged[-1], term, max).repeated = True
        else:
            merged.append(term)
    return merged if len(merged) < 4 else _merge_repeated_groups(merged)


def _merge_repeated_groups(terms: list[Term]) -> list[Term]:
    keys, merged, pos = [term.key for term in terms], [], 0
    while pos < len(terms):
        sizes = range(2, _MAX_GROUP_LENGTH + 1)
        size = next(
            (n for n in sizes if keys[pos : pos + n] == keys[pos + n : pos + 2 * n]),
            None,
        )
        if size is None:
            merged.append(terms[pos])
            pos += 1
            continue
        group_keys = keys[pos : pos + size]
        merged.append(_make_group(terms[pos : pos + size]))
        while keys[(pos := pos + size) : pos + size] == group_keys:
            generalise(
                merged[-1], _make_group(terms[pos : pos + size]), max
            ).repeated = True
    return merged


def _make_group(terms: list[Term]) -> Term:
    n_pages = max(term.pages for term in terms)
    return Term(" ".join(term.key for term in terms), GROUP, terms, pages=n_pages)


def _regroup(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group the sequences that match a single occurrence of a repeated group in ``other_terms``."""
    group_keys = {other.key for other in other_terms if other.label == GROUP}
    if not group_keys:
        return terms
    keys, grouped, pos = [term.key for term in terms], [], 0
    while pos < len(terms):
        sizes = range(min(_MAX_GROUP_LENGTH, len(terms) - pos), 1, -1)
        size = next(
            (n for n in sizes if " ".join(keys[pos : pos + n]) in group_keys), 1
        )
        grouped.append(_make_group(terms[pos : pos + size]) if size > 1 else terms[pos])
        pos += size
    return grouped


def _make_key(label: str, body: list[Term]) -> str:
    """Build an alignment key, qualifying unnamed containers and lists by their leading tags."""
    if not body or label not in _GENERIC_TAGS and "*" not in label:
        return label
    tag_path, first_child = [label], body[0]
    while first_child.body:
        tag_path += [] if first_child.label == GROUP else [first_child.label]
        first_child = first_child.body[0]
    return ">".join(
        [*tag_path, "a" if 2 * first_child.link_chars > first_child.chars else TEXT]
    )


def _index_positions(terms: list[Term]) -> dict[str, deque]:
    positions = defaultdict(deque)
    for pos, term in enumerate(terms):
        positions[term.key].append(pos)
    return positions


def _alignment_priority(
    term: Term, other_positions: dict[str, deque], start: int
) -> tuple:
    """Return a term's priority for a later match: named terms first, then the nearer match."""
    positions = other_positions[term.key]
    while positions and positions[0] < start:
        positions.popleft()
    return ("." in term.label, start - positions[0]) if positions else ()
