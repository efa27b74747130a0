"""Readers for the labelled county-year files of both mortality jobs.

Input is a lines table ``(path, line_no, line)``: one row per raw text line
with its file and 1-based line number.  Parsing is one pass of built-in expressions:

* blank lines and header lines (field 0 is ``county_id``) are dropped
  wherever they occur, not only at the top of a file;
* fields are split on tab (quotes mean nothing) or on commas outside double
  quotes, by layout;
* the class and the 15 features are read as decimal doubles after trimming;
  a short line or a bad value in a used field fails the query and names the
  file, line and column.  Fields the jobs never read are never checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.parsing import (
    csv_fields, decimal_or_null, field_at, integer_or_null, is_blank, plain_fields, trim_ws,
)
from airlens.layouts import CARDIO, COUNTY_FIELD, HEADER_MARKER, RESP, YEAR_FIELD, LabelledLayout


def split_fields(line: Column, layout: LabelledLayout) -> Column:
    """The line's fields as an array of strings, by the layout's rules."""
    if layout.quoted:
        return csv_fields(line)
    return plain_fields(line, layout.delimiter)


def _tokenized(lines: DataFrame, layout: LabelledLayout) -> DataFrame:
    """Lines with their fields as ``_f``.

    The split sits in a one-element explode: a filter that reads ``_f``
    cannot be pushed below a generator, so the split runs once per line
    instead of once per reference.
    """
    fields = split_fields(F.col("line"), layout)
    return lines.select("path", "line_no", "line", F.explode(F.array(fields)).alias("_f"))


def _is_header(fields: Column) -> Column:
    return trim_ws(field_at(fields, COUNTY_FIELD)) == F.lit(HEADER_MARKER)


def _first_problem(layout: LabelledLayout) -> Column:
    """Why a data line cannot be parsed, or null when it can.

    Reads the split fields ``_f`` and the parsed values ``_v``; names the
    first used column that is empty or not a number.
    """
    n = F.size(F.col("_f"))
    bad = F.array_compact(F.array(*[
        F.when(F.col(f"_v.{name}").isNull(),
               F.lit(f"column {name} (field {offset}) is empty or not a number"))
        for name, offset in layout.used_fields()
    ]))
    first_missing = None
    for name, offset in sorted(layout.used_fields(), key=lambda x: x[1]):
        msg = F.lit(f"column {name} (field {offset}) is missing")
        first_missing = F.when(n <= offset, msg) if first_missing is None else first_missing.when(n <= offset, msg)
    return F.when(
        n < layout.min_fields,
        F.format_string("has %d fields, at least %d are needed: %s", n, F.lit(layout.min_fields), first_missing),
    ).otherwise(F.get(bad, 0))


def _keep_or_fail(layout: LabelledLayout) -> Column:
    """True for a data line, false for blank and header lines; raises otherwise.

    One CASE expression, so the checks run in this order on every row and no
    optimizer rewrite can skip or reorder them.  A single ``raise_error``
    keeps the generated code small.
    """
    problem = _first_problem(layout)
    return (
        F.when(is_blank(F.col("line")), F.lit(False))
        .when(_is_header(F.col("_f")), F.lit(False))
        .when(problem.isNotNull(), F.raise_error(F.format_string(
            "%s: %s line %d %s", F.lit(layout.name), F.col("path"), F.col("line_no"), problem)))
        .otherwise(F.lit(True))
    )


def parse_labelled(lines: DataFrame, layout: LabelledLayout, keys: bool | tuple[str, ...] = False,
                   extra: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """Typed rows ``(path, line_no, <class>, 15 features)`` of a lines table.

    With ``keys=True`` the county id (field 0) and year (field 3) are added as
    integers; a line where either is not an integer fails the query.  A tuple
    with one of the names adds, and checks, only that key.
    ``extra`` names further (column, offset) fields, added as trimmed text
    (null when the line is shorter); they are never checked.
    """
    f = F.col("_f")
    values = [decimal_or_null(field_at(f, off)).alias(name) for name, off in layout.used_fields()]
    tok = _tokenized(lines, layout).select(
        "path", "line_no", "line", "_f", F.explode(F.array(F.struct(*values))).alias("_v"))
    kept = tok.where(_keep_or_fail(layout))
    cols = [F.col("path"), F.col("line_no").cast("bigint").alias("line_no")]
    cols += [F.col(f"_v.{name}").alias(name) for name, _ in layout.used_fields()]
    cols += [trim_ws(field_at(f, off)).alias(name) for name, off in extra]
    if keys:
        where = F.format_string("%s line %d", F.col("path"), F.col("line_no"))
        for name, off, typ in (("county_id", COUNTY_FIELD, "bigint"), ("year", YEAR_FIELD, "int")):
            if keys is not True and name not in keys:
                continue
            v = integer_or_null(field_at(f, off), typ)
            cols.append(F.when(v.isNull(), F.raise_error(F.format_string(
                "%s: %s, %s (field %d) is not an integer: '%s'", F.lit(layout.name), where,
                F.lit(name), F.lit(off), F.coalesce(field_at(f, off), F.lit(""))))).otherwise(v).alias(name))
    # Emitting the typed columns from a generator keeps the optimizer from
    # carrying the parse expressions upward as constraints, which otherwise
    # grows planning time sharply for every filter placed above a parse.
    return kept.select(F.inline(F.array(F.struct(*cols))))


def parse_resp(lines: DataFrame, keys: bool | tuple[str, ...] = False) -> DataFrame:
    return parse_labelled(lines, RESP, keys)


def parse_cardio(lines: DataFrame, keys: bool = False, extra: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    return parse_labelled(lines, CARDIO, keys, extra)


def line_findings(lines: DataFrame, layout: LabelledLayout) -> DataFrame:
    """Every reason a parse would drop or reject a line, one row per finding.

    Columns: source, path, line_no, problem, field.  Problems are ``blank``,
    ``header``, ``short`` and ``not_number`` (one per bad used field, with
    its offset).  Lines with no finding give no row.
    """
    tok = _tokenized(lines, layout)
    f = F.col("_f")
    n = F.size(f)
    blank = is_blank(F.col("line"))
    header = ~blank & _is_header(f)
    short = ~blank & ~header & (n < layout.min_fields)
    bad_fields = F.array_compact(F.array(*[
        F.when(decimal_or_null(field_at(f, off)).isNull(), F.lit(off)) for _, off in layout.used_fields()
    ]))
    null_int = F.lit(None).cast("int")
    findings = F.when(blank, F.array(F.struct(F.lit("blank").alias("problem"), null_int.alias("field")))) \
        .when(header, F.array(F.struct(F.lit("header").alias("problem"), null_int.alias("field")))) \
        .when(short, F.array(F.struct(F.lit("short").alias("problem"), null_int.alias("field")))) \
        .otherwise(F.transform(F.array_sort(bad_fields),
                               lambda off: F.struct(F.lit("not_number").alias("problem"), off.alias("field"))))
    return tok.select(
        F.lit(layout.name).alias("source"), "path", F.col("line_no").cast("bigint").alias("line_no"),
        F.explode(findings).alias("_x"),
    ).select("source", "path", "line_no", "_x.problem", F.col("_x.field").cast("int").alias("field"))

