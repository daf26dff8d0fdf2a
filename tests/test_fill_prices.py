"""Average prices of trades that use up several order-book levels."""

from __future__ import annotations

import json
import math
from fractions import Fraction

import pytest

from spreadledger.operators import market
from spreadledger.plans import market_jobs
from spreadledger.sources import tables
from tests.conftest import data_dir


def _fill(levels, amount, best_last):
    """The average price by exact fractions, or None where the levels hold too little."""
    offers = []
    for level in levels:
        size = level.get("amount")
        try:
            size = Fraction(str(size)) if math.isfinite(float(size)) else 0
        except (TypeError, ValueError):
            size = 0
        if size > 0:
            offers.append((Fraction(str(level["price"])), size))
    left, cost = Fraction(amount), Fraction(0)
    for price, size in sorted(offers, reverse=best_last):
        taken = min(left, size)
        left, cost = left - taken, cost + taken * price
    return None if left else float(cost / Fraction(amount))


def _book(asks, bids):
    """A made-up order-book answer."""
    def side(levels):
        return [{"book": "btc_mxn", "price": p, "amount": a} for p, a in levels]

    payload = {"updated_at": "2024-07-01T00:00:00+00:00", "asks": side(asks), "bids": side(bids)}
    return json.dumps({"success": True, "payload": payload})


def test_levels_are_used_from_the_best_price_on(spark):
    bodies = [
        _book([("11", "9"), ("10", "2")], [("9", "5")]),
        _book([("10", "0.1")] * 50, [("9", "4.999999")]),
        _book([("10", "1e300"), ("9", "-3"), ("8", "abc"), ("7", None), ("6", "0")], [("9.5", "1"), ("10.5", "4")]),
        None,
    ]
    rows = [(i, "btc_mxn", None, body) for i, body in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "response_id long, requested_book string, received_at timestamp, body string")
    found = {r.response_id: (r.fill_ask, r.fill_bid) for r in market.order_book_fill_prices(raw).collect()}
    assert found == {
        0: (pytest.approx(10.6), 9.0),
        1: (pytest.approx(10.0), None),
        2: (10.0, pytest.approx(10.3)),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fill_prices_match_exact_fractions(spark, folder):
    sf = f"{data_dir()}/{folder}"
    bodies = {r.response_id: r.body for r in tables.order_book_responses(spark, sf).collect()}
    spreads = {r.response_id: r.book for r in market_jobs.order_book_spreads(spark, sf).collect()}
    rows = market_jobs.order_book_fill_prices(spark, sf).collect()
    assert {r.response_id: r.book for r in rows} == spreads and len(rows) > 0
    for row in rows:
        payload = json.loads(bodies[row.response_id])["payload"]
        for found, side, best_last in ((row.fill_ask, "asks", False), (row.fill_bid, "bids", True)):
            expected = _fill(payload[side], 5, best_last)
            assert found == (None if expected is None else pytest.approx(expected, rel=1e-12))
