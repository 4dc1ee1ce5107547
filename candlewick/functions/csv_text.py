"""Parse CSV text into lines and fields, and serialize it back.

Spark's CSV reader maps columns by position and doesn't track line numbers. Column order varies
between downloaded files and errors are reported by line, so the text is parsed with string
functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"( *{_QUOTED_FIELD_PATTERN} *|[^,]*),"
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(value))


def lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, stripping any byte order mark."""
    return F.split(F.regexp_replace(text, _BYTE_ORDER_MARK, ""), r"\r?\n")


def first_line(text: Column) -> Column:
    """Return the first element of ``lines`` without splitting the rest of the file."""
    return F.regexp_replace(
        F.substring_index(text, "\n", 1), rf"{_BYTE_ORDER_MARK}|\r\z", ""
    )


def records(text: Column) -> Column:
    """Split ``join_lines`` output into records, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))


def cells(line: Column) -> Column:
    """Split a line into unquoted fields. The slower regex runs only on lines containing a quote."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _unquote(text: Column) -> Column:
    trimmed = F.trim(text)
    unescaped = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(trimmed.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
        text
    )


def cell(row: Column, position: Column | int) -> Column:
    """Return the trimmed field at the 1-based ``position``, or an empty string if it is missing."""
    return F.coalesce(F.trim(F.get(row, position - 1)), F.lit(""))


def quote(text: Column) -> Column:
    """Quote and escape ``text`` as a CSV field if it contains a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def join_cells(row: Column, width: Column) -> Column:
    """Join an array of fields into a CSV line, padded with empty fields to ``width``."""
    padding = F.array_repeat(F.lit(""), width - F.size(row))
    return F.array_join(F.concat(F.transform(row, quote), padding), ",")


def join_lines(file_lines: Column) -> Column:
    """Join an array of lines into file content, terminating each line with LF."""
    return F.concat(F.array_join(file_lines, "\n"), F.lit("\n"))
