"""Column expressions shared by corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_CHARACTER)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it at each use, even in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def alias_input_columns(df: DataFrame) -> list[Column]:
    """Alias input columns by position to avoid name collisions with an operator's intermediate columns."""
    return [
        F.col(f"`{name.replace('`', '``')}`").alias(f"aside_{i}")
        for i, name in enumerate(df.columns)
    ]


def restore_input_columns(df: DataFrame, **added: Column) -> list[Column]:
    """Undo :func:`alias_input_columns`. Columns in ``added`` replace those of the same name or are appended."""
    restored = [
        added.pop(name.lower(), F.col(f"aside_{i}")).alias(name)
        for i, name in enumerate(df.columns)
    ]
    return [*restored, *(column.alias(name) for name, column in added.items())]
