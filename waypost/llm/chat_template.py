"""Chat template that delimits turns and escapes message text to prevent marker injection.

::

    [SYS]Be brief.[/SYS][INST]Hello[/INST][ANS]Hi</s>[ROLE]tool[SAYS]42[/ROLE]

Escaping doubles each backslash and inserts a backslash after the first character of each control
string. Every control string in the output is therefore a real marker, and `unescape` restores the
original text exactly.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# The tokenizer prepends this token, so it is never rendered but must still be escaped.
_BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = "[ROLE]", "[SAYS]", "[/ROLE]"
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *(m for pair in _ROLE_MARKERS.values() for m in pair),
    *_CUSTOM_ROLE_MARKERS,
)

_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)")


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    escaped = text.replace("\\", "\\\\")
    return _CONTROL_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(message: Message) -> tuple[str, str, str]:
    """Return the opening marker, escaped text and closing marker of a turn."""
    role_start, separator, role_end = _CUSTOM_ROLE_MARKERS
    custom_markers = role_start + escape(message.role) + separator, role_end
    opening, closing = _ROLE_MARKERS.get(message.role, custom_markers)
    return opening, escape(message.text), closing


def parse_turns(formatted: str) -> Iterator[Message]:
    """Parse a string of complete rendered turns into messages."""
    segments = _CONTROL_PATTERN.split(formatted)
    role_start, separator, _ = _CUSTOM_ROLE_MARKERS
    role = ""
    for marker, text in zip(segments[1::2], segments[2::2]):
        if marker == role_start:
            role = unescape(text)
        elif marker == separator or marker in _ROLE_BY_OPENING_MARKER:
            yield Message(_ROLE_BY_OPENING_MARKER.get(marker, role), unescape(text))
