"""Fault-tolerant parsing of HTML pages into flat arrays of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

from boardpress.llm.html.names import BOILERPLATE_MASK, get_element_hints

# Node types: the page root, a text block, a control or other inline boilerplate candidate within a text
# block, a custom element, and the block-level elements.
TAGS = (
    "#page #text #control #inline #custom address article aside blockquote body caption center dd details dialog"
    " div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol"
    " p pre section summary table tbody td tfoot th thead tr ul"
).split()
TAG_IDS = {name: tag_id for tag_id, name in enumerate(TAGS)}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")

# Elements whose content is never page text. Raw text elements end at their first end tag; the others can nest.
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
_SKIPPED_TAG_PATTERNS = {
    name: re.compile(rf"<(/?){name}(?![^\s/>])[^<>]*>?", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
    + "audio canvas datalist object select svg template video".split()
}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"button", "label"}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Forest:
    """The DOM trees of a batch of pages, stored as arrays with one entry per node in document order.

    For each text block, ``chars`` counts all characters, ``linked`` those inside links, and ``marked`` those
    inside controls and other inline boilerplate candidates. Only these candidates become inline nodes, as
    children of their block. Such a block has an entry in ``parts``, a list of ``(node, text run)`` pairs.
    ``levels`` groups the nodes by depth, starting with the page roots.
    """

    def __init__(self, pages: Iterable[str]):
        parser = _ForestParser()
        for html in pages:
            parser.read(html)
        self.texts = parser.texts
        self.parts = parser.parts
        columns = np.array(parser.nodes, np.int64).reshape(-1, 7).T
        (
            self.parent,
            self.depth,
            self.tag,
            self.hints,
            self.chars,
            self.linked,
            self.marked,
        ) = columns
        self.page = np.cumsum(self.depth == 0) - 1
        self.blocks = np.flatnonzero(self.tag == TAG_IDS["#text"])
        self.levels = np.split(
            np.argsort(self.depth, kind="stable"),
            np.cumsum(np.bincount(self.depth))[:-1],
        )

    def text_without(self, block: int, excluded_nodes: Container[int]) -> str:
        """Return a block's text without the excluded inline nodes. The block must be in ``parts``."""
        return " ".join(
            "".join(
                text for node, text in self.parts[block] if node not in excluded_nodes
            ).split()
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its ancestors."""
        sums = values.astype(np.int64)
        for level in self.levels[1:]:
            sums[level] += sums[self.parent[level]]
        return sums

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at the root of its page."""
        return values[self.levels[0]][self.page]


@dataclass(eq=False)
class _BoilerplateCandidate:
    """An open inline element that may be boilerplate. ``n_open`` tracks nesting of elements with the same tag."""

    name: str
    hints: int
    level: int
    n_open: int = 1


class _ForestParser:
    def __init__(self):
        self.nodes: list[tuple] = []
        self.texts: list[str] = []
        self.parts: dict[int, list[tuple[int, str]]] = {}
        self._known_hints: dict[tuple[str, str], int] = {}

    def read(self, html: str) -> None:
        self._open, self._open_names = [("#page", len(self.nodes))], Counter()
        self.nodes.append((len(self.nodes), 0, TAG_IDS["#page"], 0, 0, 0, 0))
        self._run, self._owners, self._linked, self._marked = [], [], 0, 0
        self._in_link, self._suspect, self._never_closed = False, None, set()
        pos = 1 if html.startswith("\ufeff") else 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            pos = markup.end()
            closing_slash, name, attributes = markup.groups()
            if not name:
                continue
            name = name.lower()
            if closing_slash:
                self._end(name)
            elif name in _SKIPPED_TAG_PATTERNS:
                pos = self._end_of_silence(
                    html, pos, name, looks_empty=attributes.endswith("/")
                )
            else:
                self._start(name, attributes)
        self._text(html[pos:])
        self._end_block()

    def _end_of_silence(self, html: str, pos: int, name: str, looks_empty: bool) -> int:
        """Return the end offset of a skipped element.

        Except for SVG, self-closing syntax is honoured only if no matching end tag follows.
        """
        if name in self._never_closed or (looks_empty and name == "svg"):
            return pos
        n_open = 1
        for tag_match in _SKIPPED_TAG_PATTERNS[name].finditer(html, pos):
            if tag_match[1]:
                n_open -= 1
            elif looks_empty:
                return pos
            elif name not in _RAW_TEXT_TAGS and not tag_match[0].endswith("/>"):
                n_open += 1
            if not n_open:
                return tag_match.end()
        self._never_closed.add(name)
        return len(html) if name in _RAW_TEXT_TAGS and not looks_empty else pos

    def _start(self, name: str, attributes: str) -> None:
        if name in TAG_IDS or ("-" in name and self._open[-1][0] != "p"):
            self._end_block()
            while (
                innermost := self._open[-1][0]
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(name, ()):
                self._pop()
            # Ignore hints on <body>, whose classes can describe components anywhere on the page.
            tag, hints = TAG_IDS.get(name, TAG_IDS["#custom"]), (
                0 if name == "body" else self._hints(name, attributes)
            )
            self.nodes.append((self._open[-1][1], len(self._open), tag, hints, 0, 0, 0))
            self._open.append((name, len(self.nodes) - 1))
            self._open_names[name] += 1
        elif name in ("br", "hr"):
            self._end_block()
        elif name not in _VOID_TAGS:
            if name == "a":
                self._in_link = "href" in attributes.lower()
            if self._suspect:
                self._suspect.n_open += name == self._suspect.name
            elif (
                hints := self._hints(name, attributes)
            ) & BOILERPLATE_MASK or name in _CONTROL_TAGS:
                self._suspect = _BoilerplateCandidate(name, hints, len(self._open))

    def _end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        if self._suspect and name == self._suspect.name:
            self._suspect.n_open -= 1
            if not self._suspect.n_open:
                self._suspect = None
        elif self._open_names.get(name):
            self._end_block()
            self._in_link = False
            while self._pop() != name:
                pass
        elif name == "p":
            self._end_block()

    def _pop(self) -> str:
        name, _ = self._open.pop()
        self._open_names[name] -= 1
        if self._suspect and self._suspect.level > len(self._open):
            self._suspect = None
        return name

    def _text(self, text: str) -> None:
        if "&" in text:
            # Truncate long numeric references so they can be parsed. Out-of-range values stay out of range.
            text = unescape(
                _LONG_CHAR_REF_PATTERN.sub(
                    lambda match: "&#0" + match[1].lstrip("0")[:8], text
                )
            )
        self._run.append(text)
        self._owners.append(self._suspect)
        if self._suspect:
            self._marked += len(text.strip())
        elif self._in_link:
            self._linked += len(text.strip())

    def _end_block(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            char_counts = (
                len(text),
                min(self._linked, len(text)),
                min(self._marked, len(text)),
            )
            self.nodes.append(
                (self._open[-1][1], len(self._open), TAG_IDS["#text"], 0, *char_counts)
            )
            self.texts.append(text)
            if self._marked:
                self._add_inline_nodes(len(self.nodes) - 1)
        self._run, self._owners, self._linked, self._marked = [], [], 0, 0

    def _add_inline_nodes(self, block: int) -> None:
        node_by_owner = {None: block}
        for candidate in self._owners:
            if candidate not in node_by_owner:
                node_by_owner[candidate] = len(self.nodes)
                tag = TAG_IDS[
                    "#control" if candidate.name in _CONTROL_TAGS else "#inline"
                ]
                self.nodes.append(
                    (block, len(self._open) + 1, tag, candidate.hints, 0, 0, 0)
                )
        self.parts[block] = [
            (node_by_owner[owner], text) for owner, text in zip(self._owners, self._run)
        ]

    def _hints(self, *element: str) -> int:
        if element not in self._known_hints:
            self._known_hints[element] = get_element_hints(*element)
        return self._known_hints[element]
