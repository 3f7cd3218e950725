"""Column expressions for stripping markup from text.

Each pattern is anchored to the end of the previous match and captures the text it skips, so matching stops at
the first unclosed construct. Otherwise, text with many ``<`` characters would be rescanned from each one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.text import trim_controls

_NEXT_TAG_PATTERN = r"((?:[^<]++|<>)*+)<[^>]++>"


def _strip_tags(text: Column) -> Column:
    return F.regexp_replace(text, rf"\G{_NEXT_TAG_PATTERN}", "$1")


def _strip_blocks(text: Column, tag: str) -> Column:
    return F.regexp_replace(
        text, rf"(?is)\G((?:[^<]++|<(?!{tag}))*+)<{tag}[^>]*+>.*?</{tag}>", "$1"
    )


def strip_tags(text: Column) -> Column:
    """Remove ``<...>`` tags. The text is trimmed only if it contained a tag."""
    has_tag = text.contains("<") & text.rlike(f"^{_NEXT_TAG_PATTERN}")
    return F.when(has_tag, trim_controls(_strip_tags(text))).otherwise(text)


def strip_html(text: Column) -> Column:
    """Remove script blocks, style blocks and tags, in that order, then trim. HTML entities are not decoded."""
    return trim_controls(
        _strip_tags(_strip_blocks(_strip_blocks(text, "script"), "style"))
    )
