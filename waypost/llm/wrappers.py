"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Pages are aligned with the wrapper one at a time, level by level. Text nodes always align and form
a slot. On a tag mismatch, a consecutively repeated sequence becomes a repeated group, and one that
is missing on either side becomes optional. See Crescenzi, Mecca and Merialdo, VLDB 2001.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

from waypost.llm.html_blocks import TEXT, Node

_MAX_GROUP_LENGTH = 4
_LAYOUT_TAGS = frozenset({"center", "div", "section", "table", "tbody", "td", "tr"})

Label = str | tuple[str, ...]
# (label or group, matched nodes for each member, number of consecutive occurrences)
_Run = tuple[Label, list[list[Node]], int]


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper term: an element containing ``parts``, a text slot, or a group.

    A group's label is the tuple of its parts' labels. ``matches`` holds the nodes, across all
    pages, that were aligned with the term.
    """

    label: Label
    parts: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    matches: list[Node] = field(default_factory=list)

    def walk(self) -> list["Term"]:
        terms = [self]
        for term in terms:
            terms += term.parts
        return terms

    def __str__(self) -> str:
        """Render the expression, e.g. ``<ul>(<li>#text</li>)+</ul>``. Constant text is inlined."""
        inner = "".join(map(str, self.parts))
        if self.label == TEXT:
            texts = {node.text for node in self.matches}
            inner = texts.pop() if len(texts) == 1 < len(self.matches) else TEXT
        elif isinstance(self.label, str):
            markup = self.matches[0].markup
            inner = f"<{markup.label}>{inner}</{markup.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def infer_wrapper(pages: Iterable[Node]) -> Term:
    """Infer a wrapper from ``pages`` incrementally. Each node is added to one term's matches."""
    wrapper = Term(())
    for page in pages:
        _match_node(wrapper, page)
    return wrapper


def _match_node(term: Term, node: Node) -> None:
    is_first_match = not term.matches
    term.matches.append(node)
    if not term.parts and not node.children:
        return
    known_labels = [part.label for part in term.parts]
    runs = list(_collapse_repeats(node.children, known_labels))
    aligned_parts = []
    for part, run in _align_runs(term.parts, known_labels, runs):
        if run is None:
            part.optional = True
        else:
            part = part or Term(run[0], optional=not is_first_match)
            _merge_run(part, run)
        aligned_parts.append(part)
    term.parts = aligned_parts


def _merge_run(term: Term, run: _Run) -> None:
    label, members, repeat_count = run
    if isinstance(label, tuple):
        term.parts = term.parts or [Term(member) for member in label]
        term.repeated = True
    for part, nodes in zip(term.parts if isinstance(label, tuple) else [term], members):
        part.repeated |= len(nodes) > repeat_count
        for node in nodes:
            _match_node(part, node)


def label_of(node: Node) -> str:
    """Return the label used to align a node.

    An unnamed layout tag is ambiguous on its own, so its first child's label is appended.
    """
    if node.markup.label in _LAYOUT_TAGS and node.children:
        return f"{node.markup.label} {label_of(node.children[0])}"
    return node.markup.label


def _collapse_repeats(nodes: list[Node], known_labels: list[Label]) -> Iterator[_Run]:
    """Collapse nodes into runs of one label, a consecutively repeated group, or a known group."""
    runs = [list(run) for _, run in groupby(nodes, label_of)]
    labels = tuple(label_of(run[0]) for run in runs)
    known_groups = {label for label in known_labels if isinstance(label, tuple)}
    start = 0
    while start < len(runs):
        for size in range(2, min(_MAX_GROUP_LENGTH, len(runs) - start) + 1):
            group, end = labels[start : start + size], start + size
            while labels[end : end + size] == group:
                end += size
            if end - start > size or group in known_groups:
                runs_by_member = (
                    runs[first:end:size] for first in range(start, start + size)
                )
                members = [
                    [node for run in member for node in run]
                    for member in runs_by_member
                ]
                yield group, members, (end - start) // size
                start = end
                break
        else:
            yield labels[start], [runs[start]], 1
            start += 1


def _align_runs(
    parts: list[Term], known_labels: list[Label], runs: list[_Run]
) -> Iterator[tuple[Term | None, _Run | None]]:
    """Align parts with runs by label, in order. Unmatched items are paired with None."""
    run_labels = [run[0] for run in runs]
    if run_labels == known_labels:
        yield from zip(parts, runs)
        return
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, known_labels, run_labels
    ).get_opcodes():
        if opcode == "equal":
            yield from zip(parts[i1:i2], runs[j1:j2])
        else:
            yield from ((part, None) for part in parts[i1:i2])
            yield from ((None, run) for run in runs[j1:j2])
