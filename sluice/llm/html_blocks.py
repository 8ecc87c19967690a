"""Parse HTML into a sequence of leaf blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that neither begin nor end a block of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content browsers do not render as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Maps elements with optional end tags to the start tags that close them. Any block tag closes <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Page-level elements, whose classes carry no information about individual blocks.
PAGE_TAGS = frozenset(["html", "head", "body"])
# Larger paths are truncated to their tags and the innermost element's names.
MAX_PATH_NAMES = 256

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "tag-cookies" describe the page rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|\s)(?:has|with|no|tag|category)[-_]\S*|[-_]with[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text block with its enclosing tag, path and link density (fraction of text in links).

    The path contains the tags of all ancestor elements, plus dot-prefixed tokens from their ids,
    classes and roles.
    """

    text: str
    tag: str
    path: frozenset[str]
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: frozenset[str]
    in_link: bool
    silent: bool


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Older versions of the parser reject unknown marked sections; browsers treat them as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=4_096)
def _extend_path(path: frozenset[str], tag: str, names: str) -> frozenset[str]:
    if len(path) > MAX_PATH_NAMES:
        path = frozenset(
            sorted(name for name in path if name[0] != ".")[: MAX_PATH_NAMES // 2]
        )
    tokens = _NAME_PARTS.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    return path.union(
        [tag] if tag not in INLINE_TAGS else [], (f".{t.lower()}" for t in tokens)
    )


def _extract_names(attributes: list[tuple[str, str | None]]) -> str:
    names = []
    for name, value in attributes:
        if name in ("id", "class", "role", "itemprop"):
            names.append(value or "")
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            names.append("hidden")
    return " ".join(names)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", "body", frozenset(), False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        is_block = tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS
        if is_block and not self._stack[-1].silent:
            self.end_block()
            while (
                open_tag := self._stack[-1].block_tag
            ) == "p" or tag in IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self._close(open_tag)
        if tag in VOID_TAGS or tag in PAGE_TAGS:
            return
        parent = self._stack[-1]
        self._open[tag] += 1
        self._stack.append(
            _Element(
                tag,
                tag if is_block else parent.block_tag,
                _extend_path(parent.path, tag, _extract_names(attrs)),
                parent.in_link
                or tag == "a"
                and any(name == "href" for name, _ in attrs),
                parent.silent or tag in NON_CONTENT_TAGS,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and not self._stack[-1].silent:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].silent:
            self._pieces.append((data, self._stack[-1]))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        """Flush the text buffered since the last block-level tag into a block."""
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            non_blank = [
                (len(data), element) for data, element in fragments if data.strip()
            ]
            path = frozenset.intersection(*(element.path for _, element in non_blank))
            link_chars = sum(length for length, element in non_blank if element.in_link)
            link_density = link_chars / sum(length for length, _ in non_blank)
            self.blocks.append(
                Block(text, non_blank[0][1].block_tag, path, link_density)
            )
