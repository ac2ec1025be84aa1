"""Split CSV lines whose schema is not known in advance, which `from_csv` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A quoted field ends at its closing quote, or at the end of the line if unterminated.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Double-quoted fields may contain commas and doubled quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def split_records(text: Column) -> Column:
    """Split a file's contents into records, preserving line breaks inside quoted fields."""
    field_pattern = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'
    return regexp_extract_all(text, lit(f"{field_pattern}(?:,{field_pattern})*+"), 0)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors write at the start of a file."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
