"""Identify which slots of a site's wrapper contain the article.

Once a site's pages are aligned, the inferred wrapper shows which slots contain page-specific prose
and which contain links or repeated template text. The article is the element where page-specific
prose is concentrated, excluding any boilerplate inside it.
"""

from collections import Counter
from collections.abc import Container, Iterable, Iterator

from waypost.llm.furniture import find_declared_boilerplate
from waypost.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT,
    Node,
    has_tag,
    unlinked_length,
)
from waypost.llm.wrappers import Term, infer_wrapper

# Thresholds on the share of page-specific prose. Below FAIR_SHARE, an element is template or
# secondary content. At or below COPIES_SHARE, all pages are treated as duplicates. At or above
# _DOMINANT_SHARE, a single child is treated as its parent's main content.
FAIR_SHARE = 0.25
COPIES_SHARE = 0.05
_DOMINANT_SHARE = 0.55


class SiteModel:
    """A site's wrapper, with the total text length and page-specific prose length of each term.

    ``template`` contains the text nodes identified as non-prose from other pages of the same host.
    """

    def __init__(self, pages: list[Node], template: Container[Node] = ()):
        terms = infer_wrapper(pages).walk()
        self._terms = {node: term for term in terms for node in term.matches}
        self._furniture = {
            node for page in pages for node in find_declared_boilerplate(page)
        }
        self._stories: dict[Node, tuple[str, ...]] = {}
        for nodes in map(Node.walk, pages):
            self._stories |= dict.fromkeys(nodes, article_fingerprint(nodes))
        self._size: Counter[Term] = Counter()
        self._prose: Counter[Term] = Counter()
        self._in_records: Counter[Term] = Counter()
        self._titled: set[Term] = set()
        self._weigh_slots([term for term in terms if term.label == TEXT], template)
        for term in reversed(terms):
            self._sum_up(term)

    def article_blocks(self, page: Node) -> Iterator[str]:
        main = self._declared(page, "main") or page
        article = self._declared(main, "article") or self._narrow(main)
        return self._blocks(
            article, article.markup.tag not in ("#page", "html", "body")
        )

    def _weigh_slots(self, slots: list[Term], template: Container[Node]) -> None:
        """Compute each slot's total text and prose lengths, counting each distinct text once.

        Unlinked text counts as prose unless another article has it in the same slot, or most
        articles have it in any slot.
        """
        unlinked_chars: Counter[Term] = Counter()
        site_doc_freq = self._stories_per_text(
            node for slot in slots for node in slot.matches
        )
        max_doc_freq = max(len(set(self._stories.values())) / 2, 2)
        for slot in slots:
            slot_doc_freq = self._stories_per_text(slot.matches)
            for text, text_node in {node.text: node for node in slot.matches}.items():
                self._size[slot] += len(text)
                if text_node in template:
                    continue
                unlinked_chars[slot] += len(text) - text_node.linked
                if slot_doc_freq[text] == 1 and site_doc_freq[text] <= max_doc_freq:
                    self._prose[slot] += len(text) - text_node.linked
        if self._prose.total() <= COPIES_SHARE * unlinked_chars.total():
            self._prose = unlinked_chars

    def _stories_per_text(self, text_nodes: Iterable[Node]) -> Counter[str]:
        return Counter(
            text
            for text, _ in {(node.text, self._stories[node]) for node in text_nodes}
        )

    def _sum_up(self, term: Term) -> None:
        for part in term.parts:
            is_boilerplate = part.matches and self._furniture.issuperset(part.matches)
            if not is_boilerplate:
                for char_counts in (self._size, self._prose, self._in_records):
                    char_counts[term] += char_counts[part]
            if part in self._titled and (
                not is_boilerplate or part.matches[0].markup.is_header
            ):
                self._titled.add(term)
        if _is_record(term):
            self._in_records[term] = self._prose[term]
        if has_tag(term.matches[:1], "h1") and not self._is_template(term):
            self._titled.add(term)

    def _is_template(self, term: Term) -> bool:
        return self._prose[term] < FAIR_SHARE * self._size[term]

    def _weight(self, node: Node) -> float:
        """Return the mean prose length per match of the node's term, excluding record lists."""
        term = self._terms[node]
        return (self._prose[term] - self._in_records[term]) / len(term.matches)

    def _contents(self, node: Node) -> list[Node]:
        return [child for child in node.children if child not in self._furniture]

    def _has_title(self, node: Node) -> bool:
        return self._terms[node] in self._titled

    def _declared(self, root: Node, tag: str) -> Node | None:
        """Return the best element with ``tag``, or None if there is none or it is only a teaser."""
        candidates, queue = [], [root]
        for node in queue:
            if node.markup.tag == tag:
                candidates.append(node)
            else:
                queue += self._contents(node)
        if not candidates:
            return None
        best = max(
            candidates,
            key=lambda node: (self._has_title(node), unlinked_length(node.walk())),
        )
        has_enough_prose = self._weight(best) >= FAIR_SHARE * self._weight(root)
        return best if has_enough_prose or has_tag(best.walk(), "h1") else None

    def _narrow(self, node: Node) -> Node:
        """Trim an element to the children spanning the article's first through last part."""
        children = [
            c for c in self._contents(node) if not self._is_template(self._terms[c])
        ]
        parts = self._article_parts(children)
        if not parts:
            return node
        if len(parts) == 1 and _is_container(parts[0]):
            return self._narrow(parts[0])
        headers = [
            c for c in node.children if c.markup.is_header and self._has_title(c)
        ]
        start = min(map(node.children.index, [parts[0], *headers]))
        return Node(
            node.markup, node.children[start : node.children.index(parts[-1]) + 1]
        )

    def _article_parts(self, children: list[Node]) -> list[Node]:
        """Select body text, titles, and containers that are prose-heavy or continue the text."""
        total_weight = sum(map(self._weight, children))
        containers = [
            child for child in children if _is_container(child) and self._weight(child)
        ]
        prose_heavy = [
            node
            for node in containers
            if self._weight(node) >= FAIR_SHARE * total_weight
        ]
        has_dominant = any(
            self._weight(node) >= _DOMINANT_SHARE * total_weight for node in prose_heavy
        )
        selected = (
            prose_heavy
            if has_dominant
            else [*prose_heavy, *filter(_continues_text, containers)]
        )
        labels = {self._terms[node].label for node in selected}
        return [
            child
            for child in children
            if self._has_title(child)
            or self._terms[child].label in labels
            or (not _is_container(child) and self._weight(child))
        ]

    def _blocks(self, node: Node, in_article: bool) -> Iterator[str]:
        for child in node.children:
            markup = child.markup
            if child in self._furniture:
                if markup.is_header and in_article:
                    for heading in (
                        n for n in child.walk() if n.markup.tag in HEADING_TAGS
                    ):
                        if not self._is_template(self._terms[heading]):
                            yield from self._blocks(heading, in_article)
                continue
            # Keep plain text inside an article, even if it is duplicated on other pages.
            is_plain = markup.tag in HEADING_TAGS or markup.label == markup.tag != "div"
            if in_article and is_plain or not self._is_template(self._terms[child]):
                yield from (
                    [child.text]
                    if markup.tag == TEXT
                    else self._blocks(child, in_article)
                )


def _is_container(node: Node) -> bool:
    return node.markup.tag != TEXT and node.markup.tag not in PROSE_TAGS


def _continues_text(box: Node) -> bool:
    """Return whether a container is a table or section, or starts with a subheading or paragraph."""
    first_child_tag = box.children[0].markup.tag if box.children else None
    return box.markup.tag in ("table", "section") or first_child_tag in (
        "h2",
        "h3",
        "p",
    )


def _is_record(term: Term) -> bool:
    """Return whether a term is a repeated multi-field div, such as a comment, and not a section."""
    if not term.repeated or not has_tag(term.matches[:1], "div") or len(term.parts) < 2:
        return False
    return not any(map(_continues_text, term.matches))


def article_fingerprint(nodes: list[Node]) -> tuple[str, ...]:
    """Return a page's longest text and titles, used as a key to detect duplicate articles."""
    titles = (
        child.text
        for node in nodes
        if node.markup.tag == "h1"
        for child in node.children
    )
    return max((node.text for node in nodes), key=len), *titles
