"""Delimited text: splitting lines into fields and typing them.

Fields are separated by commas (or another one-character separator); a double quote may enclose a field (commas
inside it, doubled quotes escaping a quote) and is removed; empty fields are
NULL, and a blank line is one empty field. Splitting is one regular
expression per line evaluated in the JVM, and it also yields the field
count, which Spark's own CSV reader does not report.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.convert import converter

def _field_pattern(sep: str) -> str:
    # One field after its leading separator: a quoted field that ends at a
    # separator or at the end of the line, or any run of other characters. The
    # possessive repeats never go back, so a long field can't exhaust the stack.
    s = re.escape(sep)
    return rf'{s}("(?:[^"]++|"")*+"(?={s}|$)|[^{s}]*)'


def raw_fields(line: Column, sep: str = ",") -> Column:
    """The line's fields as written (quotes kept); always at least one."""
    if len(sep) != 1:
        raise ValueError("the field separator must be one character")
    clean = F.regexp_replace(line, r"\r$", "")
    return F.regexp_extract_all(F.concat(F.lit(sep), clean), F.lit(_field_pattern(sep)), F.lit(1))


def unquote(field: Column) -> Column:
    """A field without its enclosing quotes (doubled quotes undone); empty is NULL."""
    quoted = field.rlike(r'^"[\s\S]*"$') & (F.length(field) >= 2)
    body = field.substr(F.lit(2), F.length(field) - 2)
    value = F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def fields(line: Column, sep: str = ",") -> Column:
    """Field texts of a line: quotes removed, empty fields NULL."""
    return F.transform(raw_fields(line, sep), unquote)


@dataclass(frozen=True)
class Field:
    """A target column taken from a 1-based field position with a type."""

    name: str
    type: str
    position: int


def fields_for(names_types: Sequence[tuple[str, str]], positions: Sequence[int] | None = None) -> list[Field]:
    """Fields from (name, type) pairs, at positions 1.. or the given ones."""
    pos = list(positions) if positions is not None else list(range(1, len(names_types) + 1))
    return [Field(n, t, p) for (n, t), p in zip(names_types, pos)]


def typed_rows(rows: DataFrame, columns: Sequence[Field], width: int | None = None) -> DataFrame:
    """Add typed columns and ``errors`` to rows that carry ``fields``.

    With ``width`` a line with another field count has one width error and
    no conversion errors. Otherwise each non-NULL field that does not
    convert gives a conversion error naming the target column in upper case.
    """
    f = F.col("fields")
    texts = {c.name: F.try_element_at(f, F.lit(c.position)) for c in columns}
    typed = {c.name: converter(c.type)(texts[c.name]).cast(c.type) for c in columns}
    conv_errors = [
        F.when(
            texts[c.name].isNotNull() & typed[c.name].isNull(),
            F.struct(
                F.lit(c.name.upper()).alias("column_name"),
                F.lit("conversion").alias("error_kind"),
                F.concat(F.lit("cannot convert '"), texts[c.name], F.lit(f"' to {c.type} for {c.name.upper()}")).alias("error"),
            ),
        )
        for c in columns
    ]
    err_type = "struct<column_name:string,error_kind:string,error:string>"
    conversions = F.filter(F.array(*conv_errors).cast(f"array<{err_type}>"), lambda e: e.isNotNull())
    if width is not None:
        width_error = F.array(
            F.struct(
                F.lit(None).cast("string").alias("column_name"),
                F.lit("width").alias("error_kind"),
                F.concat(F.lit(f"expected {width} fields, found "), F.size(f).cast("string")).alias("error"),
            )
        ).cast(f"array<{err_type}>")
        errors = F.when(F.size(f) != width, width_error).otherwise(conversions)
    else:
        errors = conversions
    return rows.select("*", *[typed[c.name].alias(c.name) for c in columns], errors.alias("errors"))
