"""Strict JSON decoding with Spark's built-in parser.

``from_json`` alone is lenient: it coerces the number 7 to the string "7" and ignores anything after the first
value. To preserve types, every string in the input is first prefixed with a marker. The input is then parsed
inside an array that ends with an unmarked sentinel object, which the input cannot forge and which the parser
reaches only if everything before it is valid. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.text import strict_integer

_STRING_MARKER = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_WHITE_SPACE = " \t\r\n"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _fields(field_names: Sequence[str]) -> str:
    return ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in field_names)


def _parse_object_list(text: Column, field_names: Sequence[str]) -> Column:
    """Parse comma-separated JSON objects into an array, returning null for any other input."""
    marked = F.regexp_replace(
        text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_MARKER}$1'
    )
    with_sentinel = F.concat(F.lit('{"objects":['), marked, F.lit(',{"end":true}]}'))
    schema = (
        f"objects array<struct<{_fields(field_names)}, end: boolean>>, corrupt string"
    )
    return let(
        F.from_json(with_sentinel, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            parsed.corrupt.isNull()
            & F.try_element_at(parsed.objects, F.lit(-1))["end"],
            F.slice(parsed.objects, 1, F.size(parsed.objects) - 1),
        ),
    )


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse ``field_names`` for the ``get_*_field`` accessors. Return null unless ``text`` is a single JSON object."""
    return let(
        _parse_object_list(text, field_names),
        lambda objects: F.when(F.size(objects) == 1, objects[0]),
    )


def parse_objects(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a JSON object or array of objects into an array of ``parse_object`` structs, or null for other input."""
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    is_array = trimmed.startswith("[") & trimmed.endswith("]")
    unwrapped = F.when(
        is_array, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)
    ).otherwise(text)
    objects = let(
        _parse_object_list(unwrapped, field_names),
        lambda arr: F.when(is_array | (F.size(arr) == 1), arr),
    )
    return F.when(trimmed.rlike(rf"^\[[{_WHITE_SPACE}]*\]\z"), F.array()).otherwise(
        objects
    )


def get_string_field(parsed: Column, name: str) -> Column:
    """Return the field's value, or null if it is not a JSON string."""
    value = parsed[_STRING_MARKER + name]
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def get_int_field(parsed: Column, name: str) -> Column:
    """Return the field's value, or null unless it is a 32-bit integer with no fraction or exponent."""
    return strict_integer(parsed[_STRING_MARKER + name], "int")


def get_object_field(parsed: Column, name: str, field_names: Sequence[str]) -> Column:
    """Parse ``field_names`` from a nested object. All fields read as null if the value is not an object."""
    value = parsed[_STRING_MARKER + name]
    return F.from_json(
        F.when(value.startswith("{"), value), f"struct<{_fields(field_names)}>"
    )


def encode_object(*columns: str, **extra_fields: Column) -> Column:
    """Serialize ``columns`` and ``extra_fields`` as a single-line JSON object, including null fields."""
    aliased = [value.alias(name) for name, value in extra_fields.items()]
    return F.to_json(F.struct(*columns, *aliased), {"ignoreNullFields": "false"})
