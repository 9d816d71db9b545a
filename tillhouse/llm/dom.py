"""Parse HTML pages into block-level DOM trees, with semantic cues derived from tags and attributes."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level HTML tags, grouped by semantic role.
_BLOCK_TAGS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "display": "blockquote pre figure figcaption details summary address",
    "box": "div section center",
}

# Common keywords in class, id and role attributes, grouped by semantic role.
ATTRIBUTE_WORDS = {
    "content": "article content entry main post story prose text",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "masthead": "header masthead banner topbar logo branding",
    "colophon": "footer contentinfo copyright colophon legal foot",
    "sidebar": "sidebar side aside complementary widget rail related recommended popular trending",
    "notice": "cookie cookies consent gdpr notice alert dialog popup modal overlay disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "signup": "newsletter subscribe signup login search form share sharing social",
    "comments": "comment comments reply replies respond responses discussion",
    "layout": "wrap wrapper container layout page inner",
}

# Elements whose content is not rendered as text, and tags that neither contain text nor start a new block.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)

# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "p li",
    "dt": "p dt dd",
    "dd": "p dt dd",
    "td": "p td th",
    "th": "p td th",
    "tr": "p td th tr",
}

# Each role maps to one bit in a node's cue bitmask.
CUE_BITS = {name: 1 << bit for bit, name in enumerate([*_BLOCK_TAGS, *ATTRIBUTE_WORDS])}
_TAG_CUES = {
    tag: CUE_BITS[name] for name, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_WORD_CUES = {
    word: CUE_BITS[name]
    for name, words in ATTRIBUTE_WORDS.items()
    for word in words.split()
}
CONTENT_MASK = CUE_BITS["article"] | CUE_BITS["main"] | CUE_BITS["content"]
BOILERPLATE_MASK = sum(
    CUE_BITS[name]
    for name in "nav footer aside form menu colophon sidebar notice advert signup comments".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
         )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Modifier classes such as "has-comments" or "tag-social" describe an element without identifying its role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)-\S*")

# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Traits(NamedTuple):
    """A node's own and cumulative cues, its depth, and the depths of the nearest content and boilerplate cues."""

    cues: int = 0
    inherited: int = 0
    depth: int = 0
    content_depth: int = 0
    clutter_depth: int = 0

    def of_child(self, cues: int) -> "Traits":
        depth = self.depth + 1
        content_depth = depth if cues & CONTENT_MASK else self.content_depth
        boilerplate_depth = depth if cues & BOILERPLATE_MASK else self.clutter_depth
        return Traits(
            cues, self.inherited | cues, depth, content_depth, boilerplate_depth
        )


class DomForest:
    """Block-level DOM trees for a batch of pages, with parents stored before children and text runs in the leaves.

    A run is the text between two block boundaries or line breaks. Runs are stored in document order,
    so each node spans ``runs[first_runs[node]:end_runs[node]]``.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.traits: list[Traits] = []
        self.attributes: list[str] = []
        self.first_runs: list[int] = []
        self.end_runs: list[int] = []
        self.runs: list[str] = []
        self.run_nodes: list[int] = []
        self.link_chars: list[int] = []
        for html in pages:
            root = self.add_node(-1, 0, len(self.runs))
            self.roots.append(root)
            _PageParser(self, root).read(html)
            self._give_loose_runs_leaves(root)

    def add_node(
        self, parent: int, cues: int, first_run: int, attributes: str = ""
    ) -> int:
        """Add a node and return its index. The node spans a single run until its end is set."""
        self.traits.append(
            (self.traits[parent] if parent >= 0 else Traits()).of_child(cues)
        )
        self.parents.append(parent)
        self.attributes.append(attributes)
        self.first_runs.append(first_run)
        self.end_runs.append(first_run + 1)
        return len(self.parents) - 1

    def subtree_sums(self, run_values: Iterable[float]) -> np.ndarray:
        """Sum the per-run values over each node's subtree."""
        prefix_sums = np.cumsum([0, *run_values])
        return prefix_sums[self.end_runs] - prefix_sums[self.first_runs]

    def _give_loose_runs_leaves(self, root: int) -> None:
        """Move each run attached to an internal node into its own leaf, so it is scored separately from its container."""
        internal_nodes = set(self.parents[root:])
        for run_idx in range(self.first_runs[root], len(self.runs)):
            if self.run_nodes[run_idx] in internal_nodes:
                self.run_nodes[run_idx] = self.add_node(
                    self.run_nodes[run_idx], 0, run_idx
                )


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unseen: bool


class _PageParser:
    """Linear-time parser that adds one page to a forest, with browser-like recovery from malformed markup."""

    def __init__(self, forest: DomForest, root: int) -> None:
        self._forest = forest
        self._stack = [_OpenElement("", root, False)]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._link_chars, self._in_link = 0, False

    def read(self, html: str) -> None:
        # Each text segment is followed by the four capture groups of the next markup match.
        parts = [*_MARKUP.split(html), None, None, None, None]
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and not self._stack[-1].unseen:
                self._pending.append(
                    unescape(_DECIMAL_CHAR_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self._link_chars += self._in_link * len(text)
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag == "a":
                self._in_link = not closing_slash and "href" in attributes.lower()
            if tag in ("br", "hr"):
                self._end_run()
            elif closing_slash:
                while self._open_tags[tag] and self._close() != tag:
                    pass
            else:
                self._open(tag, attributes)
        while self._stack:
            self._close()

    def _open(self, tag: str, attributes: str) -> None:
        cues, is_hidden = _parse_attributes(attributes) if attributes else (0, False)
        if is_block := tag in _TAG_CUES:
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, "p").split():
                self._close()
        _, parent, in_hidden_subtree = self._stack[-1]
        if in_hidden_subtree or is_hidden or tag in _NON_TEXT_TAGS:
            if not attributes.endswith("/"):
                self._push(_OpenElement(tag, parent, True))
        elif is_block:
            self._end_run()
            node = self._forest.add_node(
                parent, cues | _TAG_CUES[tag], len(self._forest.runs), attributes
            )
            self._push(_OpenElement(tag, node, False))

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _close(self) -> str:
        tag, node, is_hidden = self._stack[-1]
        if not is_hidden:
            self._end_run()
            self._forest.end_runs[node] = len(self._forest.runs)
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self._pending and (run := " ".join("".join(self._pending).split())):
            self._forest.runs.append(run)
            self._forest.run_nodes.append(self._stack[-1].node)
            self._forest.link_chars.append(min(self._link_chars, len(run)))
        self._pending, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the cue bitmask for a tag's attributes and whether they hide the element."""
    cues, is_hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD.findall(_MODIFIER_CLASS.sub("", value)):
                cues |= _WORD_CUES.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            is_hidden = True
    return cues, is_hidden
