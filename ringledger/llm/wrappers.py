"""Infer union-free regular expressions over HTML tokens by alignment (Crescenzi, Mecca and Merialdo, 2001).

Each page is represented as an expression. Aligning it with another generalises it at each mismatch:

* differing text becomes a slot;
* a sequence that repeats consecutively becomes a repeated group, ``(...)+``;
* a sequence present on only one side becomes optional, ``(...)?``.

The parts that stay constant across pages form the host's template. The merged expression is its wrapper.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from xxhash import xxh32_intdigest, xxh64_intdigest

from ringledger.llm.html_tokens import CONTAINER_TAGS, StartToken, TextToken, Token

ROOT, TEXT, LINK, GROUP = "#root", "#text", "#link", "#group"
# Text counts as part of the template once it is unchanged across this many distinct articles.
MAX_SAMPLE_HASHES = 3

_MAX_GROUP_LENGTH = 4
_MAX_NAME_LENGTH = 60


@dataclass(slots=True, eq=False)
class Term:
    """An element, group or text node in an expression tree, with its observed statistics.

    ``values`` and ``articles`` hold sample hashes of the texts seen at this node and of the articles
    they appeared with. ``blocks`` and ``learnt`` apply to a single page: they hold the positions of
    the term's texts in the token stream and the wrapper term that it matched.
    """

    label: StartToken
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    values: list[int] = field(default_factory=list)
    articles: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    learnt: Term | None = None

    @property
    def is_text(self) -> bool:
        return self.label.tag in (TEXT, LINK)

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.children)

    def size(self) -> int:
        return sum(1 for _ in self.walk())

    def shape(self) -> int:
        """Return a structural hash. Expressions with the same shape merge to the same wrapper in any order."""
        structure = [
            (*term.label, term.repeated, term.optional, len(term.children))
            for term in self.walk()
        ]
        return xxh64_intdigest(json.dumps(structure)) >> 1

    def __str__(self) -> str:
        """Format the expression, with ``TEXT`` for a slot and ``"..."`` for constant text."""
        tag = self.label.tag
        inner = "".join(map(str, self.children))
        if self.is_text:
            inner = "TEXT" if len(self.values) > 1 else '"..."'
        elif tag not in (ROOT, GROUP):
            inner = f"<{tag}>{inner}</{tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner

    def to_json(self) -> str:
        def serialize(term: Term) -> list:
            stats = (
                term.optional,
                term.repeated,
                term.pages,
                term.chars,
                term.values,
                term.articles,
            )
            return [term.label, list(map(serialize, term.children)), *stats]

        return json.dumps(serialize(self), separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> Term:
        def deserialize(label: list, children: list, *stats) -> Term:
            return Term(
                StartToken(*label), [deserialize(*child) for child in children], *stats
            )

        return deserialize(*json.loads(text))


def build_expression(tokens: list[Token]) -> Term:
    """Build the expression tree for one page, collapsing repeated sequences."""
    longest_text = max(
        (token.text for token in tokens if isinstance(token, TextToken)),
        key=len,
        default="",
    )
    article_hashes = [xxh32_intdigest(longest_text)]
    stack = [Term(StartToken(ROOT))]
    for position, token in enumerate(tokens):
        if isinstance(token, TextToken):
            label = StartToken(LINK if token.is_link else TEXT)
            text_hashes = [xxh32_intdigest(token.text)]
            text_term = Term(
                label,
                chars=len(token.text),
                values=text_hashes,
                articles=article_hashes,
                blocks=[position],
            )
            stack[-1].children.append(text_term)
        elif token:
            stack.append(Term(token))
        else:
            element = stack.pop()
            # Distinguish unnamed containers by the label of their first child.
            if (
                element.children
                and element.label.tag in CONTAINER_TAGS
                and not element.label.name
            ):
                first_label = element.children[0].label
                element.label = element.label._replace(
                    name=f">{first_label.tag}{first_label.name}"[:_MAX_NAME_LENGTH]
                )
            element.children = _collapse_repeats(element.children)
            stack[-1].children.append(element)
    stack[0].children = _collapse_repeats(stack[0].children)
    return stack[0]


def _get_labels(terms: list[Term]) -> list[StartToken]:
    return [term.label for term in terms]


def _make_group(members: list[Term]) -> Term:
    name = format(xxh32_intdigest(json.dumps(_get_labels(members))), "x")
    return Term(StartToken(GROUP, name), members, pages=members[0].pages)


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive runs with the same labels into one repeated term, shortest runs first."""
    for length in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * length:
            break
        labels, collapsed, start = _get_labels(terms), [], 0
        while start < len(terms):
            end = start + length
            while (
                end < len(terms)
                and labels[end : end + length] == labels[start : start + length]
            ):
                end += length
            if end == start + length:
                collapsed.append(terms[start])
                start += 1
                continue
            runs = (terms[i : i + length] for i in range(start, end, length))
            first, *others = (
                _make_group(run) if length > 1 else run[0] for run in runs
            )
            for other in others:
                merge_wrapper(first, other, same_page=True)
            first.repeated = True
            collapsed.append(first)
            start = end
        terms = collapsed
    return terms


def _group_matching_runs(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group each run in ``terms`` that matches a repeated group in ``other_terms``, so the two sequences align."""
    for run in {
        term.label: _get_labels(term.children)
        for term in other_terms
        if term.label.tag == GROUP
    }.values():
        labels, grouped, start = _get_labels(terms), [], 0
        while start < len(terms):
            length = len(run) if labels[start : start + len(run)] == run else 1
            grouped.append(
                _make_group(terms[start : start + length])
                if length > 1
                else terms[start]
            )
            start += length
        terms = grouped
    return terms


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences and yield the pairs in order.

    On a mismatch, look ahead in each sequence for the other's current label and advance the side
    with the nearer match. Skipped terms are paired with ``None``.
    """
    if _get_labels(left) == _get_labels(right):
        yield from zip(left, right)
        return
    left, right = _group_matching_runs(left, right), _group_matching_runs(right, left)
    left_distance = _make_distance_lookup(left)
    right_distance = _make_distance_lookup(right)
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i].label == right[j].label:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif left_distance(i, right[j].label) <= right_distance(j, left[i].label):
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1
    yield from ((term, None) for term in left[i:])
    yield from ((None, term) for term in right[j:])


def _make_distance_lookup(terms: list[Term]) -> Callable[[int, StartToken], float]:
    """Return a function that computes the distance from a position to the next term with a given label."""
    positions_by_label = defaultdict(list)
    for position, term in enumerate(terms):
        positions_by_label[term.label].append(position)

    def distance(start: int, label: StartToken) -> float:
        positions = positions_by_label.get(label, ())
        next_index = bisect_left(positions, start)
        return (
            positions[next_index] - start if next_index < len(positions) else math.inf
        )

    return distance


def merge_wrapper(wrapper: Term, other: Term, same_page: bool = False) -> None:
    """Generalise ``wrapper`` in place so that it also matches ``other``, whose terms are reused without copying."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.chars += other.chars
    if same_page:
        wrapper.blocks += other.blocks
        wrapper.values = [
            (31 * wrapper_hash + other_hash) & 0xFFFFFFFF
            for wrapper_hash, other_hash in zip(wrapper.values, other.values)
        ]
    else:
        wrapper.pages += other.pages
        wrapper.values = sorted({*wrapper.values, *other.values})[:2]
        wrapper.articles = sorted({*wrapper.articles, *other.articles})[
            :MAX_SAMPLE_HASHES
        ]
    if wrapper.is_text:
        return
    children = []
    for left, right in _align_terms(wrapper.children, other.children):
        if left and right:
            merge_wrapper(left, right, same_page)
        else:
            (left or right).optional = True
        children.append(left or right)
    wrapper.children = children


def count_new_terms(wrapper: Term, other: Term) -> int:
    """Count the terms that merging ``other`` would add to ``wrapper``."""
    pairs = _align_terms(wrapper.children, other.children)
    return sum(
        count_new_terms(left, right) if left else right.size()
        for left, right in pairs
        if right
    )


def match(page: Term, wrapper: Term) -> None:
    """Set ``learnt`` on each page term to its matching wrapper term. The wrapper is not modified."""
    page.learnt = wrapper
    if page.children:
        for page_term, wrapper_term in _align_terms(page.children, wrapper.children):
            if page_term and wrapper_term:
                match(page_term, wrapper_term)
