"""Posted spread records: validation of the five required fields.

A record is valid when its body is one JSON object in which ``orderbook_timestamp`` and ``book``
are JSON strings and ``bid``, ``ask`` and ``spread`` are each a JSON number or a string holding a
decimal number. Extra fields are ignored and the spread is passed through unchanged, never
recomputed. Valid and invalid records together are the whole input, with no overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadledger.functions.json_fields import is_object, is_string, json_text, json_type
from spreadledger.functions.prices import is_decimal_text
from spreadledger.sources.feeds import with_parsed_body

NUMBER_FIELDS = ["bid", "ask", "spread"]
TEXT_FIELDS = ["orderbook_timestamp", "book"]


def _numeric(doc: Column, field: str) -> Column:
    """A JSON number, or a JSON string holding decimal number text."""
    kind = json_type(doc, f"$.{field}")
    text = json_text(doc, f"$.{field}")
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.coalesce(is_number | ((kind == F.lit("STRING")) & is_decimal_text(text)), F.lit(False))


def assess_submissions(raw: DataFrame) -> DataFrame:
    """Every submission with its typed fields and ``reject_reason`` (NULL when valid)."""
    doc = F.col("_doc")
    parsed = with_parsed_body(raw).select("submission_id", "received_at", "_doc")
    checks = [(is_object(doc), "not a JSON object")]
    checks += [(is_string(doc, f"$.{f}"), f"bad {f}") for f in TEXT_FIELDS]
    checks += [(_numeric(doc, f), f"bad {f}") for f in NUMBER_FIELDS]
    reason = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        reason = F.when(~ok, F.lit(label)).otherwise(reason)
    return parsed.select(
        "submission_id",
        "received_at",
        *[json_text(doc, f"$.{f}").alias(f) for f in TEXT_FIELDS],
        *[json_text(doc, f"$.{f}").try_cast("double").alias(f) for f in NUMBER_FIELDS],
        reason.alias("reject_reason"),
    )


def valid(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reject_reason").isNull()).select(
        "submission_id", *TEXT_FIELDS, *NUMBER_FIELDS
    )


def invalid(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reject_reason").isNotNull()).select("submission_id", "reject_reason")
