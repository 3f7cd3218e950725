"""A literal-prefix prefilter that rules out most regexes in a long list with one cheap scan.

Java tries each regex at every position in a string. Most spam patterns start with one of a few literal
prefixes, so they can be skipped for text that contains none of those prefixes, which is the common case.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_ALTERNATION = r"\w+(?:\|\w+)*"
_LITERAL_PREFIX_PATTERN = re.compile(
    rf"(?:\(({_WORD_ALTERNATION})\)|(\w+))(?![?*+{{]|\\Q)"
)


def extract_literal_prefixes(regex: str) -> list[str]:
    """Return literal prefixes that cover every match of ``regex``, or an empty list if not easily determined."""
    if re.fullmatch(_WORD_ALTERNATION, regex):
        return regex.split("|")
    prefix_match = _LITERAL_PREFIX_PATTERN.match(regex)
    if prefix_match is None or "|" in re.sub(
        rf"\({_WORD_ALTERNATION}\)", "", regex[prefix_match.end() :]
    ):
        return []
    return (prefix_match[1] or prefix_match[2]).split("|")


def _build_character_class(characters: Sequence[str]) -> str:
    """Build a character class from sorted characters, nesting ranges so Java does a binary search, not a scan."""
    if len(characters) <= 4:
        return f"[{''.join(characters)}]"
    halves = characters[: len(characters) // 2], characters[len(characters) // 2 :]
    return (
        "["
        + "".join(
            f"[{half[0]}-{half[-1]}&&{_build_character_class(half)}]" for half in halves
        )
        + "]"
    )


def contains_any(text: Column, words: Collection[str]) -> Column:
    """Return whether ``text`` contains any of ``words``, which must consist of letters, digits and underscores."""
    if not words:
        return F.lit(False)
    first_char_class = _build_character_class(sorted({word[0] for word in words}))
    return text.rlike(f"(?={first_char_class})(?:{'|'.join(sorted(words))})")
