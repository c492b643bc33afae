"""Main content extraction: select the wrapper slots that contain the article.

A wrapper separates variable slots from template text, but ads, menus and comments also vary between
pages. The article is the single region whose slots contain the most text, averaged over the host's
pages. Semantic markup is trusted, and lists of repeated records are down-weighted.
"""

from __future__ import annotations

from collections.abc import Iterator

from ringledger.llm.html_tokens import CONTAINER_TAGS, HEADING_TAGS, ElementRole
from ringledger.llm.wrappers import GROUP, LINK, ROOT, TEXT, MAX_SAMPLE_HASHES, Term

_TEMPLATE_WEIGHT = 0.05
_RECORD_WEIGHT = 0.25
_HEADLINE_WEIGHT = 3
_DECLARED_WEIGHT = 2
# A declared article below this share of the page's weight is a teaser; text beside a container below this share of its score is a caption.
_MINOR_SHARE = 0.25
_PAGE_CONTAINER_SHARE = 0.8
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "dd", "figcaption", "p", "pre"}


def find_article_blocks(page: Term) -> list[int]:
    """Return the sorted indices of the article's text blocks in a page that has been matched against its wrapper.

    Subtrees with no match in the wrapper are scored using this page's statistics only.
    """
    min_template_pages = (page.learnt or page).pages / 2
    template_terms = {
        term for term in page.walk() if _is_template(term, min_template_pages)
    }
    _remove_boilerplate(page, _total_mean_chars(page))
    weights: dict[Term, float] = {}
    _compute_weights(page, template_terms, weights)
    region = _find_declared_article(page, weights) or _find_densest_container(
        page, weights
    )

    slots = list(_iter_text_slots(region))
    # If every slot is template text, the host's pages are duplicates of one article, so keep all slots.
    slots = [slot for slot in slots if slot not in template_terms] or slots
    blocks = sorted(block for slot in slots for block in slot.blocks)
    if blocks and not _has_headline(region):
        headline_slots = (
            slot
            for term in page.walk()
            if term.label.tag == "h1"
            for slot in term.children
        )
        candidate_slots = (
            slot
            for slot in headline_slots
            if slot.label.tag == TEXT and slot not in template_terms
        )
        blocks = (
            sorted(
                block
                for slot in candidate_slots
                for block in slot.blocks
                if block < blocks[0]
            )[-1:]
            + blocks
        )
    return blocks


def _is_template(term: Term, min_pages: float) -> bool:
    wrapper_term = term.learnt
    if wrapper_term is None or wrapper_term.pages < min_pages:
        return False
    return (
        wrapper_term.values == term.values
        and len(wrapper_term.articles) >= MAX_SAMPLE_HASHES
    )


def _mean_slot_chars(slot: Term) -> float:
    stats = slot.learnt or slot
    return stats.chars / stats.pages if slot.label.tag == TEXT else 0


def _total_mean_chars(term: Term) -> float:
    return sum(map(_mean_slot_chars, term.walk()))


def _has_headline(term: Term) -> bool:
    return any(node.label.tag == "h1" for node in term.walk())


def _is_page_container(term: Term, page_chars: float) -> bool:
    """Return whether an element marked as boilerplate actually wraps the whole page, as some forms do."""
    if term.label.tag not in CONTAINER_TAGS:
        return False
    if any(node.label.role == ElementRole.MAIN for node in term.walk()):
        return True
    articles = (node for node in term.walk() if node.label.tag == "article")
    return _has_headline(term) and (
        any(map(_has_headline, articles))
        or _total_mean_chars(term) >= _PAGE_CONTAINER_SHARE * page_chars
    )


def _remove_boilerplate(term: Term, page_chars: float) -> None:
    term.children = [
        child
        for child in term.children
        if child.label.role != ElementRole.FURNITURE
        or _is_page_container(child, page_chars)
    ]
    for child in term.children:
        _remove_boilerplate(child, page_chars)


def _compute_weights(
    term: Term, template_terms: set[Term], weights: dict[Term, float]
) -> float:
    weight = _mean_slot_chars(term) + sum(
        _compute_weights(child, template_terms, weights) for child in term.children
    )
    is_record = (
        term.repeated
        and term.label.tag in ("article", "div", "li")
        and len(term.children) > 1
    )
    weights[term] = weight * (
        _TEMPLATE_WEIGHT
        if term in template_terms
        else _RECORD_WEIGHT if is_record else 1
    )
    return weights[term]


def _find_declared_article(page: Term, weights: dict[Term, float]) -> Term | None:
    candidates = [
        term for term in page.walk() if term.label.role == ElementRole.ARTICLE
    ]
    best = max(
        candidates,
        key=lambda term: (_has_headline(term) and not term.repeated, weights[term]),
        default=None,
    )
    is_teaser = (
        best
        and best.children
        and not _has_headline(best)
        and weights[best] < _MINOR_SHARE * weights[page]
    )
    return None if is_teaser else best


def _find_densest_container(page: Term, weights: dict[Term, float]) -> Term:
    """Descend into the highest-scoring child container, stopping when its siblings belong to the same article."""

    def score(container: Term) -> float:
        role_boost = (
            _DECLARED_WEIGHT if container.label.role >= ElementRole.CONTENT else 1
        )
        return (
            weights[container]
            * role_boost
            * (_HEADLINE_WEIGHT if _has_headline(container) else 1)
        )

    region = next(
        (term for term in page.walk() if term.label.role == ElementRole.MAIN), page
    )
    while containers := [
        child for child in region.children if child.label.tag in CONTAINER_TAGS
    ]:
        best = max(containers, key=score)
        non_container_weight = sum(
            weights[child]
            for child in region.children
            if child.label.tag not in CONTAINER_TAGS | {"h1"}
        )
        has_h1_child = region.label.tag != ROOT and any(
            child.label.tag == "h1" for child in region.children
        )
        is_article_fragment = best.repeated or (
            best.label.tag == "section" and not _has_headline(best)
        )
        if (
            has_h1_child
            or is_article_fragment
            or non_container_weight >= _MINOR_SHARE * score(best)
        ):
            break
        region = best
    return region


def _iter_text_slots(term: Term, tag: str = "") -> Iterator[Term]:
    """Yield a region's text slots, skipping standalone links and nested articles with no headline (comments or teasers)."""
    tag = tag if term.label.tag == GROUP else term.label.tag
    for child in term.children:
        if child.label.tag == TEXT or (child.label.tag == LINK and tag in _PROSE_TAGS):
            yield child
        elif child.label.tag != "article" or _has_headline(child):
            yield from _iter_text_slots(child, tag)
