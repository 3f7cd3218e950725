"""Parse delimited lines into typed fields. Malformed lines get a rejection reason instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import split_fields, strict_integer
from tidewatch.operators.layout import compute_once


def parse_delimited(
    df: DataFrame,
    line_col: str,
    separator: str,
    field_names: Sequence[str],
    int_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the leading fields of ``line_col`` into ``field_names``, adding a ``reason`` that is null for valid lines.

    Quoting is not supported, and extra fields are ignored. The reason is ``short`` if fields are missing.
    ``int_fields`` maps each 64-bit integer field to the reason to report when it fails to parse. The fields of a
    rejected line are null.
    """
    int_fields = int_fields or {}
    raw_fields = {name: F.get("_fields", idx) for idx, name in enumerate(field_names)}
    parsed = df.withColumn(
        "_fields", split_fields(F.col(line_col), separator)
    ).withColumns(
        {
            name: strict_integer(text) if name in int_fields else text
            for name, text in raw_fields.items()
        }
    )
    reason = F.when(F.size("_fields") < len(field_names), "short")
    for name, error_code in int_fields.items():
        reason = reason.when(F.col(name).isNull(), error_code)
    values = {name: F.when(reason.isNull(), F.col(name)) for name in field_names}
    return compute_once(parsed, **values, reason=reason).drop("_fields")
