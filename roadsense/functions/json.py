"""Strict JSON reading through Spark's VARIANT type.

``try_parse_json`` stops after the first complete value, so text such as
``{"a":1} thanks`` would parse. A body counts as exactly one JSON value only
when it parses both inside ``[ ... ]`` and as the value of ``{"v": ... }``:
trailing text would have to begin with ``]`` to pass the first wrap and with
``}`` to pass the second, which no text does at once.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark type names that schema_of_variant reports for JSON numbers.
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FRACTIONAL = ["FLOAT", "DOUBLE"]

# A string holding a decimal number, as ingest accepts for readings.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def keep_last_key(spark: SparkSession) -> None:
    """Let the session read an object that repeats a key as most JSON libraries do: the last value stays.

    Spark's own default rejects the whole document. Every operator that parses JSON calls this.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_exact(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value (blank space allowed), else null."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("\n}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as VARIANT; null when absent or ``v`` is no object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def members(v: Column, names: list[str]) -> Column:
    """Struct of the named members of a JSON object as VARIANT, found in one pass; null when ``v`` is no object."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'{n}: variant' for n in names)}>")


def json_type_name(v: Column) -> Column:
    """Spark's type name for a VARIANT value, such as ``OBJECT<...>``, ``STRING`` or ``VOID``."""
    return F.schema_of_variant(v)


def kind(v: Column) -> Column:
    """JSON kind in lower case: object, array, string, number, boolean or null; null when absent."""
    t = json_type_name(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def is_object(v: Column) -> Column:
    return F.coalesce(json_type_name(v).startswith("OBJECT"), F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type_name(v)
    return F.coalesce(t.isin(*_INTEGRAL, *_FRACTIONAL) | t.startswith("DECIMAL"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type_name(v) == "STRING", F.lit(False))


def is_numeric_text(v: Column) -> Column:
    return is_string(v) & F.coalesce(F.try_variant_get(v, "$", "string").rlike(DECIMAL_TEXT), F.lit(False))


def is_numeric(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number."""
    return is_number(v) | is_numeric_text(v)


def as_double(v: Column) -> Column:
    """The number as a double, reading decimal-number strings too; null otherwise."""
    return F.when(is_numeric(v), F.try_variant_get(v, "$", "double"))


def is_whole_number(v: Column) -> Column:
    d = F.try_variant_get(v, "$", "double")
    return is_number(v) & F.coalesce((d == F.floor(d)) & (F.abs(d) <= 2147483647), F.lit(False))


def as_int(v: Column) -> Column:
    """A whole JSON number (3200 or 3200.0) as an int; null otherwise (3200.5, strings, ...)."""
    return F.when(is_whole_number(v), F.try_variant_get(v, "$", "double").cast("int"))


def as_string(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def is_string_array(v: Column) -> Column:
    """A JSON array whose elements are all strings (an empty array counts)."""
    t = json_type_name(v)
    arr = F.try_variant_get(v, "$", "array<string>")
    return F.coalesce(
        t.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(arr, lambda x: x.isNull()), F.lit(False)
    )


def as_string_array(v: Column) -> Column:
    return F.when(is_string_array(v), F.try_variant_get(v, "$", "array<string>"))


def object_keys(v: Column) -> Column:
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def bind(value: Column, fn) -> Column:
    """``fn(v)`` with ``v`` bound to ``value``, so ``value`` is computed once however often ``fn`` uses it.

    Filter pushdown replaces a column alias by its whole expression at every
    place it is used; an expression that refers to a parsed document forty
    times would parse it forty times. Inside ``bind`` the document is one
    lambda variable, so it is parsed once per row wherever the result goes.
    """
    return F.transform(F.array(value), fn).getItem(0)
