"""Parse an HTML page into an element tree whose leaves are runs of visible text.

Every block element becomes a node. So do custom elements and inline elements with a class, id,
role or itemprop, since they may hold an ad or a notice. These split a text block into separate
runs without ending the block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from html import unescape
from itertools import groupby

TEXT_TAG = "#text"

# HTML elements grouped by browser layout behavior. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre search section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)

# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Each pattern also terminates at end of input, so a truncated page still parses in one pass.
_MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)"""
    r"""(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or text run. ``parent`` is an index into the page's node list, or -1 for the root.

    A text run stores its ``block`` number and any whitespace ``before`` and ``after`` its ``text``.
    ``is_inline`` is true for inline elements with no block descendants, and for runs that share
    their block with another run.
    """

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    block: int = -1
    before: str = ""
    after: str = ""
    is_inline: bool = False


def join_text_runs(runs: Iterable[Node]) -> str:
    """Concatenate the given text runs in order, with one line per block."""
    blocks = (
        "".join(run.before + run.text + run.after for run in block)
        for _, block in groupby(runs, lambda run: run.block)
    )
    return "\n".join(block.replace("  ", " ").strip(" ") for block in blocks)


def _is_hidden(attributes: Mapping[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "html")]
        self._open = [0]
        self._open_blocks = [0]
        self._n_open = Counter()
        self._n_blocks, self._last_run = 0, None
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        # The element being skipped: its tag, the stack depth at its start and its nesting depth.
        self._skipped = ""
        self._skip_floor = 0
        self._skip_depth = 0

    def _end_run(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join(self._pieces)
        prev_run = self._last_run
        before = " " * raw_text[:1].isspace()
        after = " " * raw_text[-1:].isspace()
        if prev_run and before:
            prev_run.after = before
        if text := " ".join(raw_text.split()):
            run = Node(
                self._open[-1], TEXT_TAG, "", text, min(self._link_chars, len(text))
            )
            run.block, run.after = self._n_blocks, after
            if prev_run:
                run.before, run.is_inline, prev_run.is_inline = (
                    prev_run.after,
                    True,
                    True,
                )
            self.nodes.append(run)
            self._last_run = run
        self._pieces, self._link_chars = [], 0

    def end_block(self) -> None:
        self._end_run()
        self._n_blocks, self._last_run = self._n_blocks + 1, None

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        if tag in _BLOCK_TAGS:
            self._open_blocks.pop()
        self._n_open[tag] -= 1
        if len(self._open) < self._skip_floor:
            self._skipped, self._skip_floor = "", 0
        return tag

    def _close(self, tag: str) -> None:
        while self._n_open[tag] and self._close_innermost() != tag:
            pass

    def _open_element(self, tag: str, attributes: Mapping[str, str]) -> None:
        names = " ".join(
            [attributes[name] for name in _NAME_ATTRIBUTES if name in attributes]
        )
        self.nodes.append(
            Node(self._open[-1], tag, names, is_inline=tag not in _BLOCK_TAGS)
        )
        self._open.append(len(self.nodes) - 1)
        self._n_open[tag] += 1

    def _open_block(self, tag: str, attributes: Mapping[str, str]) -> None:
        self.end_block()
        if not self._skipped or self._skipped in _BLOCK_TAGS:
            while self.nodes[self._open_blocks[-1]].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close_innermost()
        ancestor = self.nodes[self._open[-1]]
        while ancestor.is_inline:
            ancestor.is_inline, ancestor = False, self.nodes[ancestor.parent]
        self._open_element(tag, attributes)
        self._open_blocks.append(self._open[-1])

    def start(self, tag: str, attributes: Mapping[str, str]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        if tag in _BREAK_TAGS:
            self.end_block()
            return
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes
        if tag == self._skipped:
            self._skip_depth += 1
        elif not self._skipped and (tag in _NON_TEXT_TAGS or _is_hidden(attributes)):
            self._skipped, self._skip_floor, self._skip_depth = tag, len(self._open), 1
        elif not self._skipped and tag not in _BLOCK_TAGS:
            # An element nested in one with the same tag needs a node so its end tag matches it.
            if (
                self._n_open[tag]
                or "-" in tag
                or not attributes.keys().isdisjoint(_NAME_ATTRIBUTES)
            ):
                self._end_run()
                self._open_element(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close(tag)
            return
        if tag == "a":
            self._in_link = False
        if tag == self._skipped:
            self._skip_depth -= 1
            if not self._skip_depth:
                self._skipped, self._skip_floor = "", 0
        elif not self._skipped and self._n_open[tag]:
            self._end_run()
            self._close(tag)

    def add_text(self, raw: str) -> None:
        if raw and not self._skipped:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._link_chars += len(self._pieces[-1]) * self._in_link


def parse_page(html: str) -> list[Node]:
    """Parse possibly malformed HTML into a list of nodes in pre-order.

    Every block tag and line break ends a text block. Character references are decoded, and
    whitespace is collapsed and trimmed. Text in comments, scripts, styles, form controls, embedded
    objects and hidden elements is skipped.
    """
    builder = _TreeBuilder()
    pos = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
    while match := _MARKUP.search(html, pos):
        builder.add_text(html[pos : match.start()])
        pos, (slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if slash:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)},
            )
            if tag in _NON_TEXT_TAGS and attributes.endswith("/"):
                builder.end(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes
