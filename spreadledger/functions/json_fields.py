"""Typed access to raw JSON bodies.

Bodies are parsed once into a VARIANT with ``try_parse_json``, which yields NULL for truncated or
empty text but ignores text after a document. So the body is parsed as the first element of an array
whose second element is a marker; a body that is not exactly one document moves or hides the marker.
Fields are then read by JSON path, with the JSON type checked where the type itself carries meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadledger.functions.once import computed_once


#: Text that no body holds at its end.
END_MARKER = "end of the landed body"


def with_document(df: DataFrame, body: str, name: str) -> DataFrame:
    """Add the parsed ``body`` as column ``name``; NULL unless it is exactly one JSON document."""
    text = F.concat(F.lit("["), F.col(body), F.lit(f',"{END_MARKER}"]'))
    wrapped = df.withColumn(name, computed_once(F.try_parse_json(text)))
    complete = F.try_variant_get(F.col(name), "$[1]", "string") == F.lit(END_MARKER)
    return wrapped.withColumn(name, computed_once(F.when(complete, F.variant_get(F.col(name), "$[0]", "variant"))))


def json_type(doc: Column, path: str = "$") -> Column:
    """The JSON type name of the value at ``path`` (OBJECT<...>, ARRAY<...>, STRING, BOOLEAN, ...)."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def is_object(doc: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(doc, path).startswith("OBJECT"), F.lit(False))


def is_string(doc: Column, path: str) -> Column:
    return F.coalesce(json_type(doc, path) == F.lit("STRING"), F.lit(False))


def json_boolean(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON boolean, otherwise NULL (the string "true" is not one)."""
    text = F.to_json(F.variant_get(doc, path, "variant"))
    return F.when(text == F.lit("true"), F.lit(True)).when(text == F.lit("false"), F.lit(False))


def json_text(doc: Column, path: str) -> Column:
    """A JSON string's characters, any other JSON value as its JSON text; NULL when absent or null."""
    return F.try_variant_get(doc, path, "string")


def json_levels(doc: Column, path: str) -> Column:
    """An array of price levels with their fields as text."""
    return F.try_variant_get(doc, path, "array<struct<book:string,price:string,amount:string>>")
