"""Parse HTML into leaf blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from cohortwise.workspace import pickle_module_by_value

# HTML tags grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span"
    " strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
RAW_TEXT_TAGS = ("iframe", "script", "style", "textarea", "title")
DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Open elements that each start tag implicitly closes. Any block-level tag also closes a <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Page regions, mapped to the tag names and the class, id and role keywords that identify them.
REGION_KEYWORDS = {
    "article": "article content entry main post story",
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail recommended related share sidebar social tags widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice paywall popup",
    "advert": "ad ads advert advertisement promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond",
}

_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z))"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(
    r"(?<![\w-])(?:category|tag)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


class Element(NamedTuple):
    """An open HTML element, including the state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = "body"
    container: int = 0
    ancestors: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    is_unseen: bool = False
    is_link: bool = False


class Block(NamedTuple):
    """A leaf block with its normalized text, link density and enclosing element."""

    text: str
    link_share: float
    place: Element


class Page(NamedTuple):
    title: str
    blocks: list[Block]


_TRACKED_ANCESTORS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol pre section table ul".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _make_child_element(
    parent: Element, tag: str, attributes: str, position: int
) -> Element:
    keywords, is_hidden = [tag], parent.is_unseen or tag in HIDDEN_TAGS
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            keywords += _NAME_PARTS.findall(_STATE_CLASS.sub("", value))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            is_hidden = True
    is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
    if tag in INLINE_TAGS:
        return parent._replace(tag=tag, is_unseen=is_hidden, is_link=is_link)
    return Element(
        tag,
        tag,
        parent.container if tag in _TEXT_BLOCK_TAGS else position,
        parent.ancestors | {tag} if tag in _TRACKED_ANCESTORS else parent.ancestors,
        parent.regions.union(
            filter(None, (_REGION_BY_KEYWORD.get(word.lower()) for word in keywords))
        ),
        is_hidden,
        is_link,
    )


class _BlockParser:
    """Stack-based parser for a single page that tolerates unclosed and unmatched tags."""

    def __init__(self):
        self.stack = [Element()]
        self.open_tags = Counter()
        self.blocks = []
        self.parts = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        element = self.stack[-1]
        if text and not element.is_unseen:
            self.parts.append(_decode_entities(text))
            self.link_chars += (
                len(_normalize_whitespace(self.parts[-1])) if element.is_link else 0
            )

    def end_block(self) -> None:
        if self.parts and not self.stack[-1].is_unseen:
            if text := _normalize_whitespace("".join(self.parts)):
                self.blocks.append(
                    Block(text, self.link_chars / len(text), self.stack[-1])
                )
            self.parts, self.link_chars = [], 0

    def start(self, tag: str, attributes: str, position: int) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            child = _make_child_element(self.stack[-1], tag, attributes, position)
            if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
                self.end_block()
                while (open_tag := self.stack[-1].block_tag) in {
                    "p",
                    *IMPLIED_END_TAGS.get(tag, ()),
                }:
                    self.end(open_tag)
                    child = _make_child_element(
                        self.stack[-1], tag, attributes, position
                    )
            self.stack.append(child)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        if tag not in INLINE_TAGS:
            self.end_block()
        # An inline end tag never closes a block element that was opened inside it.
        while tag not in INLINE_TAGS or self.stack[-1].tag in INLINE_TAGS:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def parse_page(html: str) -> Page:
    """Parse any string into a title and visible leaf blocks in document order, in linear time.

    Character references are decoded, whitespace and ``<br>`` collapse to single spaces, and empty
    blocks are dropped.
    """
    parser, title, offset = _BlockParser(), "", 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[offset : match.start()])
        offset = match.end()
        if not match["tag"]:
            if not title and (match["raw"] or "").lower() == "title":
                title = _normalize_whitespace(_decode_entities(match["content"] or ""))
        elif (tag := match["tag"].lower()) in DOCUMENT_TAGS:
            parser.end_block()
        elif match["end"]:
            parser.end(tag)
        else:
            parser.start(tag, f" {match['attributes']}", offset)
    parser.add_text(html[offset:])
    while parser.stack[-1].is_unseen:
        parser.stack.pop()
    parser.end_block()
    return Page(title, parser.blocks)


pickle_module_by_value(__name__)
