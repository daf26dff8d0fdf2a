"""Landed market-data responses, read with the response schemas.

A landed row holds the raw body of one poll together with the book that was asked for and the
arrival time. The readers parse each body once and expose the envelope flag and the payload fields
the monitor uses, as text; no row is dropped or added, so the readers work unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.functions.json_fields import is_object, json_boolean, json_levels, json_text, with_document
from spreadledger.functions.once import computed_once

TICKER_FIELDS = ["book", "created_at", "bid", "ask"]


def with_parsed_body(raw: DataFrame) -> DataFrame:
    """The raw rows with ``_doc``, the body parsed once per row (see ``computed_once``)."""
    return with_document(raw, "body", "_doc")


def ticker_feed(raw: DataFrame) -> DataFrame:
    """response_id, requested_book, received_at, success and the payload's book, created_at, bid, ask.

    ``success`` is the body's JSON boolean, NULL when the body is unreadable or the flag is missing
    or not a boolean. Payload fields are a JSON string's characters or another value's JSON text.
    """
    doc = F.col("_doc")
    return with_parsed_body(raw).select(
        "response_id",
        "requested_book",
        "received_at",
        json_boolean(doc, "$.success").alias("success"),
        *[json_text(doc, f"$.payload.{f}").alias(f) for f in TICKER_FIELDS],
    )


def order_book_feed(raw: DataFrame) -> DataFrame:
    """response_id, requested_book, received_at, success, updated_at and the ask and bid levels."""
    doc = F.col("_doc")
    return with_parsed_body(raw).select(
        "response_id",
        "requested_book",
        "received_at",
        json_boolean(doc, "$.success").alias("success"),
        json_text(doc, "$.payload.updated_at").alias("updated_at"),
        json_levels(doc, "$.payload.asks").alias("asks"),
        json_levels(doc, "$.payload.bids").alias("bids"),
    )


def envelope(raw: DataFrame) -> DataFrame:
    """The raw rows with the parsed document, the success flag and whether the payload is an object."""
    doc = F.col("_doc")
    return with_parsed_body(raw).select(
        "*",
        json_boolean(doc, "$.success").alias("success"),
        is_object(doc, "$.payload").alias("_has_payload"),
    )


def envelope_for_pricing(raw: DataFrame, first_field: str) -> DataFrame:
    """As ``envelope``, but the payload's type is only inspected when ``first_field`` is missing.

    Pricing needs every payload field, and an absent or non-object payload leaves them all NULL,
    so for the usual well-formed response the type check is skipped.
    """
    doc = F.col("_doc")
    present = F.variant_get(doc, f"$.payload.{first_field}", "variant").isNotNull()
    return with_parsed_body(raw).select(
        "*",
        json_boolean(doc, "$.success").alias("success"),
        (present | is_object(doc, "$.payload")).alias("_has_payload"),
    )
