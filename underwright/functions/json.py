"""Strict JSON parsing inside the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from underwright.functions.sql import literal, quoted

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def parse_strict_json(text: str, fields: Mapping[str, str], array: bool = False) -> str:
    """Parse a JSON object, or an array of objects if ``array`` is set, into ``struct(value, lossy)``.

    ``value`` is null unless the entire input is standard JSON of the expected shape. ``lossy`` is true if a field could
    not be parsed as its declared type. Keys must match exactly, and duplicate keys resolve to the last value.

    Spark's parser ignores content after the first complete value and accepts a single object as an array. To detect
    both cases, a sentinel containing a hash of the input is appended before parsing. The sentinel is parsed as the
    second element only if the input is exactly one complete value.
    """
    record_type = f"STRUCT<{', '.join(f'{quoted(name)}: {data_type}' for name, data_type in fields.items())}, _seal: STRING>"
    schema = f"parts ARRAY<{f'ARRAY<{record_type}>' if array else record_type}>, fault STRING"
    open_bracket, close_bracket, sentinel = (
        ("[", "]", "get(get(e.parts, 1), 0)") if array else ("", "", "get(e.parts, 1)")
    )
    digest = f"string(xxhash64({text}))"
    wrapped_json = f"""concat('{{"parts":[', {text}, ',{open_bracket}{{"_seal":"', {digest}, '"}}{close_bracket}]}}')"""
    value = (
        f"IF(size(e.parts) = 2 AND {sentinel}._seal = {digest}, get(e.parts, 0), NULL)"
    )
    parsed = f"from_json({wrapped_json}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), e -> named_struct('value', {value}, 'lossy', e.fault IS NOT NULL))[0]"


def json_number(variant: str, allow_decimal_strings: bool = False) -> str:
    """Cast a JSON number to double; null otherwise. ``allow_decimal_strings`` also accepts quoted plain decimals."""
    is_numeric = (
        f"left(schema_of_variant({variant}), 7) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    )
    if allow_decimal_strings:
        is_numeric += (
            rf" OR try_cast({variant} AS STRING) RLIKE r'\A-?[0-9]++(\.[0-9]++)?\z'"
        )
    return f"IF({is_numeric}, try_cast({variant} AS DOUBLE), NULL)"
