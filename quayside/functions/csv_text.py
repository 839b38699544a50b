"""Parse CSV records and fields from a string column.

The dialect uses comma delimiters, double quotes around fields that need them, doubled quotes as escapes, and
LF or CRLF record terminators. Backslashes are literal. The regexes use atomic groups throughout, so Java
matches them iteratively, without backtracking or overflowing the stack on long fields.

Spark's ``from_csv`` is not used: it needs the field count up front, drops NUL characters inside quotes,
corrupts the records that follow a U+FFFF, and fails the job on a record with more than 20,480 fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

# The same dialect, expressed as options for Spark's CSV reader and writer.
DIALECT = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_LINE = r"(?>[^\r\n]+|\r(?!\n))++"
# Quoted fields may contain line breaks. A quote in the middle of an unquoted field is a literal character.
_MULTILINE_RECORD = r'(?>[^"\r\n]+|(?<![^,\n"])"(?>[^"]*)"|"|\r(?!\n))++'
_NO_OPEN_QUOTE = r'\A(?>[^"]+|(?<![^,"])"(?>[^"]*)"|(?<=[^,"])")*+\z'
_FIELD_AND_COMMA = r'((?>"(?>[^"]*)")*+[^,]*),'


def csv_records(text: Column, multiline: bool = True) -> Column:
    """Split file contents into raw records, including the header and excluding line terminators and empty lines.

    With ``multiline=False`` each line is a record, so an unclosed quote cannot consume subsequent lines.
    """
    return regexp_extract_all(text, lit(_MULTILINE_RECORD if multiline else _LINE), 0)


def to_standard_dialect(line: Column, separator: str, escape: str) -> Column:
    """Normalize a line from another dialect just enough for ``has_unclosed_quote`` to check it."""
    if escape != DIALECT["escape"]:
        line = regexp_replace(line, f'{re.escape(escape)}["{re.escape(escape)}]', "_")
    if separator != DIALECT["sep"]:
        line = array_join(
            transform(split(line, re.escape(separator)), _replace_commas), ","
        )
    return line


def _replace_commas(text: Column) -> Column:
    return translate(text, ",", "_")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, meaning the record spans multiple lines."""
    return line.contains('"') & ~line.rlike(_NO_OPEN_QUOTE)


def csv_fields(record: Column) -> Column:
    """Split a record into any number of fields and unquote them. Empty fields become empty strings."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def csv_header(text: Column) -> Column:
    """Return the lowercased fields of a file's first record, or null if the file has no records."""
    return csv_fields(lower(regexp_substr(text, lit(_MULTILINE_RECORD))))


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
