"""Tokenise HTML into a well-nested stream of block-level start, end and text tokens.

Inline markup is flattened into the text. Scripts, styles, comments and form controls are dropped.
Missing end tags are inserted and unmatched ones are ignored, so any string can be tokenised.
"""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 100

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout elements that only group other elements.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary "
        "tfoot th thead ul".split()
    )
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
# Keywords in class names, ids and roles that identify boilerplate and main content, respectively.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer form gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_STATE_WORDS = frozenset("category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""
      <!-- (?: -?> | .*? (?: --!?> | \Z ) )                          # a comment
    | <[!?] [^>]* >?                                                # a declaration
    | < (/?) ([a-zA-Z][^\s/>]*)                                     # a tag's name,
      ( (?: [^>=]++ | =\s*+"[^"]*" | =\s*+'[^']*' | = )*+ ) >?      # and its attributes, which may quote a '>'
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")
_LINK_DENSITY_THRESHOLD = 0.7


class ElementRole(IntEnum):
    """Semantic role of an element, inferred from its tag and attributes. ``FURNITURE`` marks boilerplate."""

    PLAIN = 0
    FURNITURE = 1
    CONTENT = 2
    MAIN = 3
    ARTICLE = 4


class StartToken(NamedTuple):
    """An element's start tag. ``name`` is its first class or its id, with page-specific digits stripped."""

    tag: str
    name: str = ""
    role: int = ElementRole.PLAIN


class TextToken(NamedTuple):
    """A decoded, whitespace-normalised text block. ``is_link`` is true if its link density reaches the threshold."""

    text: str
    is_link: bool


END = None
Token = StartToken | TextToken | None


@lru_cache(maxsize=1 << 14)
def _build_start_token(tag: str, attributes: str, in_article: bool) -> StartToken:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        *attrs.get("class", "").split(),
        *attrs.get("id", "").split(),
        *attrs.get("role", "").split(),
    ]
    split_names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    words = {
        word
        for parts in split_names
        if parts and parts[0] not in _STATE_WORDS
        for word in parts
    }
    boilerplate_hints = (
        set() if tag in HEADING_TAGS else words & _BOILERPLATE_WORDS
    ) | {tag} & _BOILERPLATE_TAGS
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or re.search(r"display:\s*none", attrs.get("style", ""))
    )
    if is_hidden or boilerplate_hints - ({"header"} if in_article else set()):
        role = ElementRole.FURNITURE
    elif (
        tag == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articleBody"
    ):
        role = ElementRole.ARTICLE
    elif tag == "main" or attrs.get("role") == "main":
        role = ElementRole.MAIN
    else:
        role = ElementRole.CONTENT if words & _CONTENT_WORDS else ElementRole.PLAIN
    return StartToken(
        tag, re.sub(r"[-_][0-9]+|[0-9]{3,}", "", names[0])[:40] if names else "", role
    )


class _Tokeniser:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_parts: list[str] = []
        self._link_depth: int | None = None
        self._muted: list[str] = []

    def feed(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : match.start()])
            position = match.end()
            slash, tag, attributes = match.groups()
            tag = (tag or "").lower()
            if not tag or tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
                continue
            if tag in _BREAK_TAGS:
                self._end_text()
            elif slash:
                self._end_tag(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    html, position
                )
                position = end_match.start() if end_match else len(html)
        self._text(html[position:])
        self._end_text()
        while self._open:
            self._close()

    def _text(self, raw: str) -> None:
        if raw and not self._muted:
            text = (
                unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw)
                )
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            if self._link_depth is not None:
                self._link_parts.append(text)

    def _end_text(self) -> None:
        if words := "".join(self._parts).split():
            link_chars = sum(map(len, "".join(self._link_parts).split()))
            text = " ".join(words)
            self.tokens.append(
                TextToken(
                    text,
                    link_chars
                    >= _LINK_DENSITY_THRESHOLD * (len(text) - len(words) + 1),
                )
            )
        self._parts, self._link_parts = [], []

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._start_inline(tag, attributes)
            return
        self._end_text()
        self._muted.clear()
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while self._open and (
            (open_tag := self._open[-1][0]) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in implied_end_tags
        ):
            self._close()
        # Elements nested beyond MAX_DEPTH still split text blocks, but emit no start or end tokens.
        is_emitted = len(self._open) < MAX_DEPTH
        if is_emitted:
            self.tokens.append(
                _build_start_token(tag, attributes, self._open_tags["article"] > 0)
            )
        self._open.append((tag, is_emitted))
        self._open_tags[tag] += 1

    def _start_inline(self, tag: str, attributes: str) -> None:
        if attributes.endswith("/") and tag != "a":
            return
        if self._muted:
            if tag == self._muted[0]:
                self._muted.append(tag)
        elif tag in _CONTROL_TAGS or (
            attributes
            and _build_start_token(tag, attributes, True).role == ElementRole.FURNITURE
        ):
            self._muted.append(tag)
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            self._muted.clear()
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif self._muted and tag == self._muted[0]:
            self._muted.pop()
        elif tag == "a":
            self._link_depth = None

    def _close(self) -> str:
        tag, is_emitted = self._open.pop()
        self._open_tags[tag] -= 1
        if is_emitted:
            self.tokens.append(END)
        if self._link_depth is not None and len(self._open) < self._link_depth:
            self._link_depth = None
        return tag


def tokenise(html: str | None) -> list[Token]:
    tokeniser = _Tokeniser()
    tokeniser.feed((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    return tokeniser.tokens
