"""Column expressions for splitting lines, parsing integers strictly and rendering text templates."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Han characters (U+4E00 to U+9FBF) as a code point range and a regex character class.
HAN_RANGE = range(0x4E00, 0x9FBF + 1)
HAN = f"[{chr(HAN_RANGE[0])}-{chr(HAN_RANGE[-1])}]"

_CONTROL_CHARS = "".join(map(chr, range(0x21)))


def split_fields(line: Column, separator: str) -> Column:
    """Split on every ``separator`` character, with no quote handling, and drop trailing empty fields.

    An empty line yields one empty field. A null or separator-only line yields an empty array.
    """
    # A single literal character takes Spark's fast path, which avoids compiling a regex.
    pattern = separator if separator in " \t#,;" else re.escape(separator)
    trimmed = F.regexp_replace(line, rf"(?<!{pattern}){pattern}++\z", "")
    return (
        F.when(~line.endswith(separator), F.split(line, pattern))
        .when(trimmed != "", F.split(trimmed, pattern))
        .otherwise(F.array())
    )


def sliding(array_col: str, field_names: Sequence[str]) -> Column:
    """Return a sliding-window struct starting at each element of an array column, null-padded past the end."""
    size = F.size(array_col)
    return F.arrays_zip(
        *[
            F.slice(array_col, offset + 1, size).alias(name)
            for offset, name in enumerate(field_names)
        ]
    )


def strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign as an integer, returning null for other input or on overflow."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(data_type))


def trim_controls(text: Column) -> Column:
    """Trim spaces and control characters (up to U+0020) from both ends. Full-width spaces are preserved."""
    return F.btrim(text, F.lit(_CONTROL_CHARS))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` contains no characters above U+0020."""
    return (text < "!") & (trim_controls(text) == "")


def render_template(template: str) -> Column:
    """Fill each ``{name}`` placeholder from the column of that name. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(F.col(name).cast("string"))
    return F.concat_ws("", *parts)


def format_counts(counts: Column) -> Column:
    """Format a map of counts as space-separated ``word:count`` entries, sorted by word."""
    entries = F.sort_array(F.map_entries(counts))
    return F.array_join(
        F.transform(entries, lambda entry: F.concat_ws(":", entry.key, entry.value)),
        " ",
    )
