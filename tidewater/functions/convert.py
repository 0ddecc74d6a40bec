"""Text-to-type conversions for loading staged files.

Each returns NULL when the text does not convert, so a loader can flag the
field (non-NULL text, NULL result) instead of failing the job. Numbers may
carry surrounding spaces, a fraction or an exponent and round half away from
zero; dates must be real calendar days written YYYY-MM-DD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(text: Column, type_: str = "decimal(38,0)") -> Column:
    """Decimal from text; the cast rounds half away from zero."""
    return F.trim(text).try_cast(type_)


def to_bigint(text: Column) -> Column:
    """bigint from text, rounding through decimal(38,0) (2.5 gives 3)."""
    return to_decimal(text).try_cast("bigint")


def to_date(text: Column) -> Column:
    """A real calendar day written exactly as YYYY-MM-DD."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def to_boolean(text: Column, true_tokens=("true",), false_tokens=("false",)) -> Column:
    """Boolean from text: only the given tokens, compared without case."""
    t = F.lower(F.trim(text))
    return F.when(t.isin(*true_tokens), F.lit(True)).when(t.isin(*false_tokens), F.lit(False))


def to_text(text: Column) -> Column:
    """Text kept exactly as it is."""
    return text


CONVERTERS = {
    "bigint": to_bigint,
    "decimal(38,0)": to_decimal,
    "date": to_date,
    "boolean": to_boolean,
    "string": to_text,
}


def converter(type_: str):
    """The conversion function for a declared column type."""
    t = type_.replace(" ", "").lower()
    if t in CONVERTERS:
        return CONVERTERS[t]
    if t.startswith("decimal"):
        return lambda c: to_decimal(c, t)
    raise ValueError(f"no text conversion for type {type_!r}")
