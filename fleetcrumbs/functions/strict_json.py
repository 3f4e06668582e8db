"""Reading a text as exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Closes the wrapping array; no feed sends it, so finding it second proves that the text held one value.
_END = "end of the one value"


def wrapped_json(text: Column) -> Column:
    """The text parsed inside an array, as a variant; null if it is not valid JSON.

    Surrounding white space is allowed; single quotes and ``NaN`` are not.  Of a repeated key the last value
    counts, which takes a setting of the session: Spark would otherwise refuse the whole text.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def is_one_value(wrapped: Column) -> Column:
    """Whether the wrapped text held exactly one value, with nothing before or behind it."""
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == _END, F.lit(False)) \
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()


def member(wrapped: Column, key: str, kind: str = "variant") -> Column:
    """A key of the wrapped object, or null if it is absent or of another kind."""
    return F.try_variant_get(wrapped, f"$[0].{key}", kind)


def json_elements(text: Column) -> Column:
    """The elements of a text that is one JSON array, each as JSON text as it was written; else null."""
    wrapped = wrapped_json(text)
    values = F.try_variant_get(wrapped, "$[0]", "array<variant>")
    written = F.from_json(F.btrim(text, F.lit(" \t\r\n")), "array<string>", {"mode": "PERMISSIVE"})

    def element(raw: Column, value: Column) -> Column:
        # Strings lose their quotes and nulls their text when an array is read as strings.
        plain = F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
        return F.when(plain, F.coalesce(F.to_json(value), F.lit("null"))).otherwise(raw)

    is_array = F.btrim(text, F.lit(" \t\r\n")).startswith("[")
    return F.when(is_array & is_one_value(wrapped), F.zip_with(written, values, element))
