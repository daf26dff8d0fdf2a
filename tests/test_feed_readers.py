"""Feed readers against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json

from spreadledger.plans import market_jobs
from spreadledger.sources import tables
from tests.conftest import data_dir


def _document(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def _levels(payload, side):
    if not isinstance(payload, dict) or not isinstance(payload.get(side), list):
        return None
    return [
        (_text(level.get("book")), _text(level.get("price")), _text(level.get("amount")))
        if isinstance(level, dict) else None
        for level in payload[side]
    ]


def test_order_book_reader_matches_python(spark):
    sf = f"{data_dir()}/odd"
    raw = {r.response_id: r.body for r in tables.order_book_responses(spark, sf).collect()}
    rows = market_jobs.order_book_feed_read(spark, sf).collect()
    assert len(rows) == len(raw)
    for row in rows:
        doc = _document(raw[row.response_id])
        success = doc.get("success") if doc else None
        assert row.success == (success if isinstance(success, bool) else None)
        payload = doc.get("payload") if doc else None
        assert row.updated_at == (_text(payload.get("updated_at")) if isinstance(payload, dict) else None)
        for side in ("asks", "bids"):
            expected = _levels(payload, side)
            got = getattr(row, side)
            if expected is None or any(level is None for level in expected):
                assert got is None or expected is None
                continue
            assert [(lv.book, lv.price, lv.amount) for lv in got] == expected
