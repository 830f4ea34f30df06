"""Strict JSON handling on top of Spark's variant type.

``try_parse_json`` already rejects single quotes, trailing commas, NaN, duplicate keys and raw
control characters, but it ignores text after the first value. The text is therefore parsed
as the only element of an array, ``[text]``: trailing text then becomes a syntax error inside
the array, except after a ']' in the text itself, and only such text is parsed a second time
as an object member. Fields are read straight from the parsed array through paths under
``$[0]``, so the object is never copied out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Path of the parsed value inside the one-element array that ``strict_array`` returns.
IN_ARRAY = "$[0]"


def strict_array(text: Column) -> Column:
    """``[text]`` as a variant when ``text`` is exactly one strict JSON value, else NULL."""
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = as_element.isNotNull() & F.variant_get(as_element, "$[1]", "variant").isNull()
    closed = F.when(~text.contains("]"), F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull())
    return F.when(single & closed, as_element)


def strict_object_array(text: Column) -> Column:
    """``[text]`` as a variant when ``text`` is exactly one strict JSON object, else NULL;
    read its members with ``base=IN_ARRAY``."""
    return F.when(text.rlike(r"^\s*\{"), strict_array(text))


def parse_strict(text: Column) -> Column:
    """Variant of ``text`` if it is exactly one strict JSON value, else NULL."""
    return F.variant_get(strict_array(text), IN_ARRAY, "variant")


def parse_strict_object(text: Column) -> Column:
    """Variant of ``text`` if it is exactly one strict JSON object, else NULL."""
    return F.variant_get(strict_object_array(text), IN_ARRAY, "variant")


def object_span(text: Column) -> Column:
    """Text from the first '{' to the last '}', across lines; NULL when there is no such pair."""
    span = F.regexp_extract(text, r"(?s)\{.*\}", 0)
    return F.when(span != "", span)


def path(key: str, base: str = "$") -> str:
    """A variant path selecting one member of the object at ``base``."""
    return base + "['" + key.replace("'", "\\'") + "']"


def field(value: Column, key: str, base: str = "$") -> Column:
    """The member ``key`` of the object at ``base`` as a variant; SQL NULL when absent."""
    return F.variant_get(value, path(key, base), "variant")


def field_type(value: Column, key: str, base: str = "$") -> Column:
    """Type name of member ``key``: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN',
    'VOID' for JSON null, 'OBJECT<..>' or 'ARRAY<..>'; NULL when absent."""
    return F.schema_of_variant(field(value, key, base))


def is_json_null(value: Column, key: str, base: str = "$") -> Column:
    """Whether member ``key`` is present and JSON null."""
    return F.coalesce(F.is_variant_null(field(value, key, base)), F.lit(False))


def string_field(value: Column, key: str, base: str = "$") -> Column:
    """Member ``key`` when it is a JSON string, else NULL."""
    return F.when(field_type(value, key, base) == "STRING", F.try_variant_get(value, path(key, base), "string"))


def text_field(value: Column, key: str, base: str = "$") -> Column:
    """Member ``key`` as text: strings as written, numbers and booleans as their JSON text,
    objects and arrays as JSON; NULL when absent or JSON null."""
    return F.when(~is_json_null(value, key, base), F.try_variant_get(value, path(key, base), "string"))


def number_field(value: Column, key: str, base: str = "$") -> Column:
    """Member ``key`` as a double when it is a JSON number, else NULL."""
    kind = field_type(value, key, base)
    numeric = kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL(")
    return F.when(numeric, F.try_variant_get(value, path(key, base), "double"))


def is_integer_type(kind: Column) -> Column:
    """Whether a variant type name is an integer type."""
    return kind.isin(*INTEGER_TYPES) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def integer_field(value: Column, key: str, base: str = "$") -> Column:
    """Member ``key`` as a long when it is a JSON integer that fits, else NULL."""
    return F.when(is_integer_type(field_type(value, key, base)), F.try_variant_get(value, path(key, base), "bigint"))


def with_strict_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``: ``[text]`` as a variant when ``text`` is exactly one strict JSON
    object, else NULL; read its members with ``base=IN_ARRAY``.

    The parse is projected as a column of its own before it is tested, so each row is parsed
    once (a parse inside both the test and the value of one CASE would run twice).
    """
    staged = (df.withColumn("_json_text", text)
              .withColumn("_json_array", F.try_parse_json(F.concat(F.lit("["), F.col("_json_text"), F.lit("]")))))
    raw, array = F.col("_json_text"), F.col("_json_array")
    closed = F.when(~raw.contains("]"), F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"r":'), raw, F.lit("}"))).isNotNull())
    ok = (array.isNotNull() & F.variant_get(array, "$[1]", "variant").isNull() & raw.rlike(r"^\s*\{") & closed)
    return staged.withColumn(name, F.when(ok, array)).drop("_json_text", "_json_array")
