"""Column expressions for splitting and reading delimited text.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN, infinities and hex forms do not qualify.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"

# One CSV field per match, matched against the line with a comma put in
# front: the comma that opens the field, then a quoted field (doubled quotes
# inside) or an unquoted run up to the next comma.  Every match consumes its
# comma, so no match is empty and no field is skipped.  Written without
# nested repetition of an alternation, so long quoted fields do not deepen
# the regex engine's stack.
CSV_FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs, carriage returns and other ASCII white space."""
    return F.trim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    return trim_ws(c) == F.lit("")


def csv_raw_fields(line: Column) -> Column:
    """Split on commas outside double quotes, keeping each field's quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def csv_fields(line: Column) -> Column:
    """Split on commas outside double quotes; unquote quoted fields.

    Enclosing quotes are removed and a doubled quote inside becomes one quote,
    so a quoted name containing commas stays one field.
    """
    raw = csv_raw_fields(line)
    return F.transform(
        raw,
        lambda x: F.when(
            (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
            F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def plain_fields(line: Column, delimiter: str) -> Column:
    """Split on a single-character delimiter, keeping trailing empty fields."""
    return F.split(line, _regex_escape(delimiter), -1)


def field_at(fields: Column, offset: int) -> Column:
    """Zero-based field, or null when the line is shorter."""
    return F.get(fields, offset)


def decimal_or_null(text: Column) -> Column:
    """The trimmed text as a double when it is a decimal number, else null."""
    t = trim_ws(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_or_null(text: Column, type_: str = "bigint") -> Column:
    """The trimmed text as an integer when it is written as one, else null."""
    t = trim_ws(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_))


def _regex_escape(ch: str) -> str:
    return "\\" + ch if ch in r".^$*+?()[]{}|\\" else ch
