"""A chat template that round-trips losslessly for any turn content.

Each turn is formatted as its text between two markers, followed by a newline::

    [SYS]Be brief.[/SYS]
    [INST]Hello[/INST]
    [ANSWER]Hi.</s>
    [ROLE]tool[/ROLE]Any other role is named.</s>

A marker inside a text or role is escaped with a backslash after its first character, as in ``[\\INST]``.
A marker that already has backslashes there gets one more, so removing one always reverses the escape.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
END_MARKER = "</s>"
MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", END_MARKER),
}

# Matches the rest of a marker after its first character. Behaves the same in Java and Python regexes.
_MARKER_TAIL = r"(?:/?(?:SYS|INST|ANSWER|ROLE)\]|/?s>)"
_ESCAPED_MARKER_PATTERN = re.compile(rf"([\[<])\\(?=\\*+{_MARKER_TAIL})")
_ROLE_BY_OPENER = {opener: role for role, (opener, _) in MARKERS.items()}
_TURN_PATTERN = re.compile(
    rf"(?:({'|'.join(map(re.escape, _ROLE_BY_OPENER))})|\[ROLE\](.*?)\[/ROLE\])"
    rf"(.*?)(?:{'|'.join(re.escape(closer) for _, closer in MARKERS.values())})\n",
    re.DOTALL,
)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(?=\\*+{_MARKER_TAIL})", r"$1\\")


def unescape(text: str) -> str:
    return _ESCAPED_MARKER_PATTERN.sub(r"\1", text)


def format_turn_parts(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """Return a turn's opening marker, escaped text and newline-terminated closing marker."""
    opener = F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE]"))
    closer = F.lit(END_MARKER)
    for name, (prefix, suffix) in MARKERS.items():
        opener = F.when(role == name, prefix).otherwise(opener)
        closer = F.when(role == name, suffix).otherwise(closer)
    return opener, escape(text), F.concat(closer, F.lit("\n"))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse ``formatted`` into (role, original text) pairs. Raise ``ValueError`` if it does not match the template."""
    turns, position = [], 0
    while position < len(formatted):
        match = _TURN_PATTERN.match(formatted, position)
        if not match:
            raise ValueError(f"no turn begins at character {position}")
        opener, role, text = match.groups()
        turns.append(
            (_ROLE_BY_OPENER[opener] if opener else unescape(role), unescape(text))
        )
        position = match.end()
    return turns
