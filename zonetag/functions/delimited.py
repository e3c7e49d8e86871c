"""SQL expressions for parsing and formatting tab-delimited lines.

A field either contains no double quotes or is fully quoted. A quoted field may contain tabs and
represents a literal quote by doubling it. There is no escape character and nothing is trimmed.

Spark's CSV source is not used because it requires the same number of fields on every line, and it
accepts or repairs malformed quoting that must be reported here.
"""

from __future__ import annotations

from collections.abc import Sequence

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^"\t]*+)'
_LINE = rf"\A{_FIELD}(?:\t{_FIELD})*+\z"
_FIELD_VALUE = r'"?+((?<=")(?:[^"]++|"")*+|[^\t]*+)"?+\t'


def parse_fields(line: str) -> str:
    """Parse a line into an array of field values, or null if its quoting is malformed."""
    unquoted = rf"regexp_extract_all(concat({line}, '\t'), r'{_FIELD_VALUE}', 1)"
    return rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, '\t', -1)
        WHEN {line} NOT RLIKE r'{_LINE}' THEN NULL
        WHEN NOT contains({line}, '""') THEN {unquoted}
        ELSE transform({unquoted}, _value -> replace(_value, '""', '"')) END"""


def join_fields(values: str) -> str:
    """Join an array of values with tabs, without quoting."""
    return rf"array_join({values}, '\t')"


def format_plain_line(columns: Sequence[str]) -> str:
    """Join columns with tabs, without quoting, writing nulls as the string ``null``."""
    return _format_line([f"coalesce(string({column}), 'null')" for column in columns])


def format_quoted_line(columns: Sequence[str]) -> str:
    """Join columns with tabs, quoting only where needed and writing nulls as empty fields."""
    fields = [f"coalesce(string({column}), '')" for column in columns]
    return _format_line(
        [
            rf"""IF(contains({field}, '"') OR contains({field}, '\t'),
                concat('"', replace({field}, '"', '""'), '"'), {field})"""
            for field in fields
        ]
    )


def _format_line(fields: Sequence[str]) -> str:
    return (
        rf"replace(replace(concat_ws('\t', {', '.join(fields)}), '\r', ' '), '\n', ' ')"
    )
