"""Detect boilerplate such as menus, notices and comments from a page's markup and headings."""

import re

from waypost.llm.html_blocks import HEADING_TAGS, Node, has_tag, unlinked_length

# Matches the headings of comment sections and related-article lists in several languages.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|commentaires?|comentarios?|kommentare?|responses"
    r"|replies|leave a (?:comment|reply)|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)


def find_declared_boilerplate(root: Node) -> list[Node]:
    """Return the outermost elements marked as boilerplate, except those that wrap the article."""
    boilerplate, content = _split_boilerplate(root)
    has_title = has_tag(content, "h1")
    content_length = unlinked_length(content)
    for node in boilerplate:
        _, inner_content = _split_boilerplate(node)
        has_sole_title = (
            has_tag(inner_content, "h1") and not has_title and not node.markup.is_header
        )
        if (
            has_tag(node.walk(), "main")
            or has_sole_title
            and unlinked_length(inner_content) > content_length
        ):
            return [
                other for other in boilerplate if other is not node
            ] + find_declared_boilerplate(node)
    return boilerplate


def _split_boilerplate(root: Node) -> tuple[list[Node], list[Node]]:
    boilerplate, content = [], [root]
    for node in content:
        for child in node.children:
            (
                boilerplate
                if child.markup.is_furniture or _is_appendix(child)
                else content
            ).append(child)
    return boilerplate, content


def _is_appendix(node: Node) -> bool:
    if node.markup.tag not in ("div", "section") or not node.children:
        return False
    heading = node.children[0]
    is_subheading = heading.markup.tag in HEADING_TAGS and heading.markup.tag != "h1"
    return is_subheading and any(
        _APPENDIX_HEADING_PATTERN.fullmatch(run.text) for run in heading.children
    )
