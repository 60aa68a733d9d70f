"""Parse HTML into a tree of block elements and text nodes, tolerating unbalanced tags."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# HTML block elements, split into prose elements and containers that only hold other blocks.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section table tbody td tfoot th thead tr".split()
)
# Tags, and keywords in classes, ids and ARIA roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination paywall popup "
    "promo recommended related replies reply respond responses search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Deeper elements still split text blocks but are flattened, which bounds recursion depth.
_MAX_DEPTH = 100

_TOKEN_PATTERN = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))++)
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)
      .*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(
    r"(?<![0-9])(?:[A-Z]?[a-z]++|[A-Z]++)(?![0-9]+[A-Za-z])"
)
# Modifier classes describe an element's context or topic, not the element itself.
_MODIFIER_PREFIX_PATTERN = re.compile("(?:has|with|without|no|tag|category)[-_]")
# Too large to be a code point, and Python refuses to convert very long digit strings to int.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Markup(NamedTuple):
    """A parsed start tag. ``label`` is the tag plus its first class or id, with digits removed."""

    tag: str
    label: str
    is_furniture: bool = False
    is_header: bool = False


@dataclass(slots=True, eq=False)
class Node:
    """A block element or text node. ``linked`` counts the characters of ``text`` inside links."""

    markup: Markup
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes


_TEXT_MARKUP = Markup(TEXT, TEXT)


def has_tag(nodes: list[Node], tag: str) -> bool:
    return any(node.markup.tag == tag for node in nodes)


def unlinked_length(nodes: list[Node]) -> int:
    return sum(len(node.text) - node.linked for node in nodes)


def parse_page(html: str) -> Node:
    """Parse any string as HTML, stripping scripts, styles, comments and inline markup."""
    builder = _TreeBuilder()
    for text, _, closing, tag, attributes in _TOKEN_PATTERN.findall(
        html.removeprefix("\ufeff")
    ):
        if text:
            builder.add_text(text)
        elif closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.end_block()
    return builder.root


@lru_cache(maxsize=1024)
def _parse_start_tag(tag: str, attributes: str) -> Markup:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    non_modifier_names = (
        name for name in names if not _MODIFIER_PREFIX_PATTERN.match(name)
    )
    words = {
        word.lower()
        for name in non_modifier_names
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if tag in HEADING_TAGS or tag in ("html", "body", "main"):
        boilerplate_markers = set()
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        boilerplate_markers.add("hidden")
    label = f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag
    return Markup(
        tag, label, bool(boilerplate_markers), boilerplate_markers == {"header"}
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node(Markup("#page", "#page"))
        self._open = [self.root]
        self._unnested = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            text = unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
            self._pieces.append(text)
            self._linked += len(text) if self._in_link else 0
            self._after_break = self._after_break and text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
            self._end_implied(tag)
            if len(self._open) < _MAX_DEPTH:
                node = Node(_parse_start_tag(tag, attributes))
                self._open[-1].children.append(node)
                self._open.append(node)
            else:
                self._unnested += 1
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
            self._in_link = False
            if self._unnested:
                self._unnested -= 1
            else:
                self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        elif tag == "a":
            self._in_link = False
        elif tag in self._muted_by[:1]:
            self._muted_by.pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            text_node = Node(_TEXT_MARKUP, [], text, min(self._linked, len(text)))
            self._open[-1].children.append(text_node)
        self._pieces, self._muted_by, self._linked, self._after_break = [], [], 0, False

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Skip inline boilerplate text, except in ``pre``, where "comment" is syntax highlighting."""
        if self._muted_by:
            skips_text = tag == self._muted_by[0]
        else:
            skips_text = (
                self._open[-1].markup.tag != "pre"
                and _parse_start_tag(tag, attributes).is_furniture
            )
        if skips_text:
            self._muted_by.append(tag)

    def _end_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        innermost = self._open[-1].markup.tag
        if innermost == "p" or innermost in HEADING_TAGS and tag in PROSE_TAGS:
            self._open.pop()

    def _end_nearest(
        self, tags: frozenset[str] | set[str], boundary_tags: set[str]
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].markup.tag
            if tag in tags:
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return
