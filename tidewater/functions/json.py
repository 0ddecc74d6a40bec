"""JSON documents as Spark variants: checking, paths and typed reads.

A document is valid when its text is exactly one JSON value, white space
around it allowed. Object keys may be quoted strings or bare names; duplicate
keys, empty text, text cut short and trailing text after the value are
invalid. Spark's JSON reader stops after the first value, so the check parses
the document inside a two-element array whose second element is a marker: a
document with trailing text cannot leave the marker intact in position 1.
The one parse yields both the validity and the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options of a strict JSON parse that also accepts bare object keys.
PARSE_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}

# What remains of a bare key with other characters than letters, digits and
# underscores, once all strings are emptied.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BAD_KEY = r'[^\p{L}\p{N}_\s"{}\[\],:][\p{L}\p{N}_]*\s*:'

_MARKER = "tidewater:end-of-document:7c1f0e"


def _wrapped(text: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')), "variant", PARSE_OPTIONS)


def _has_bad_key(text: Column) -> Column:
    return F.regexp_replace(text, _STRING, '""').rlike(_BAD_KEY)


def parse_checked(text: Column) -> Column:
    """Struct ``(value variant, valid boolean)`` from one parse of ``text``.

    ``valid`` is NULL for NULL text; ``value`` is NULL unless valid.
    """
    w = _wrapped(text)
    ok = (
        w.isNotNull()
        & (F.try_variant_get(w, "$[1]", "string") == F.lit(_MARKER))
        & F.try_variant_get(w, "$[2]", "variant").isNull()
        & ~_has_bad_key(text)
    )
    valid = F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(ok, F.lit(False)))
    return F.struct(F.when(valid, F.try_variant_get(w, "$[0]", "variant")).alias("value"), valid.alias("valid"))


def parse(text: Column) -> Column:
    """The document as a variant, NULL when it is not valid JSON."""
    return parse_checked(text)["value"]


def check_error(text: Column, valid: Column) -> Column:
    """NULL for a valid document, otherwise a short description of the fault."""
    alone = F.from_json(text, "variant", PARSE_OPTIONS)
    return (
        F.when(valid, F.lit(None).cast("string"))
        .when(text.isNull(), F.lit(None).cast("string"))
        .when(F.trim(text) == "", F.lit("empty document"))
        .when(_has_bad_key(text), F.lit("malformed JSON: object key with other characters needs quotes"))
        .when(alone.isNull(), F.lit("malformed JSON: cut short, bad token or duplicate object key"))
        .otherwise(F.lit("trailing text after the JSON value"))
    )


def kind(value: Column) -> Column:
    """JSON type of a variant: object, array, string, integer, decimal,
    boolean or null; NULL for SQL NULL.

    Integers are numbers written without fraction or exponent; Spark keeps
    them as integral types (or as wide decimals beyond 64 bits).
    """
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$"), F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )


def get(value: Column, path: str, type_: str = "variant") -> Column:
    """Read ``path`` as ``type_``; NULL when missing or not convertible."""
    return F.try_variant_get(value, path, type_)


def text(value: Column, path: str = "$") -> Column:
    """A scalar at ``path`` as text; JSON null and containers give NULL."""
    v = F.try_variant_get(value, path, "variant")
    return F.when(~kind(v).isin("object", "array", "null"), F.try_variant_get(v, "$", "string"))


def number(value: Column, path: str, type_: str = "decimal(38,0)") -> Column:
    """A number or numeric string at ``path``, rounded half away from zero.

    Decimal targets round on the cast; integral targets go through
    ``decimal(38,0)`` first, so 2.5 gives 3 for both.
    """
    v = F.try_variant_get(value, path, "variant")
    as_text = F.trim(F.try_variant_get(v, "$", "string"))
    if type_.startswith("decimal"):
        num = F.try_variant_get(v, "$", type_)
        from_text = as_text.try_cast(type_)
    else:
        num = F.try_variant_get(v, "$", "decimal(38,0)").try_cast(type_)
        from_text = as_text.try_cast("decimal(38,0)").try_cast(type_)
    k = kind(v)
    return F.when(k == "string", from_text).when(k.isin("integer", "decimal"), num)


def boolean(value: Column, path: str) -> Column:
    """JSON true/false, or the text true/false in any case; else NULL."""
    t = F.lower(F.try_variant_get(value, path, "string"))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def canonical(value: Column) -> Column:
    """Compact JSON text with object keys sorted; strings quoted and escaped."""
    return F.to_json(value)


def record(*columns: str) -> Column:
    """The named columns (all, when none are named) as one variant object,
    such as a Parquet record queried as a single value."""
    cols = [F.col(f"`{c}`") for c in columns] if columns else [F.col("*")]
    return F.to_variant_object(F.struct(*cols))
