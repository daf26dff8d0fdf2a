"""Pricing of hand-made quotes: the formula's order, rejects, time shapes and order-book levels.

The response bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from spreadledger import schemas
from spreadledger.operators import market
from spreadledger.sources import feeds, submissions

RECEIVED = dt.datetime(2024, 7, 15, 12, 0, 0)


def ticker(book="btc_mxn", created_at="2024-07-15T08:23:30+00:00", bid="1023069.98", ask="1023070.02", success=True):
    payload = {"book": book, "created_at": created_at, "bid": bid, "ask": ask, "volume": "1.0"}
    return json.dumps({"success": success, "payload": payload})


def responses(spark, bodies):
    rows = [(i + 1, "btc_mxn", RECEIVED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_RESPONSE)


def priced(spark, bodies):
    return {r.response_id: r for r in market.assess_ticker_responses(responses(spark, bodies)).collect()}


def test_spread_keeps_the_formula_order(spark):
    rows = priced(
        spark,
        [
            ticker(),
            ticker(bid="999", ask="1000"),
            ticker(bid="99.9", ask="100"),
            ticker(bid="17.982", ask="18"),
            ticker(bid="101", ask="100"),
            ticker(bid="0", ask="100"),
        ],
    )
    assert rows[1].spread == 3.909800820598076e-06
    assert rows[2].spread == 0.1
    assert rows[3].spread == 0.09999999999999432
    assert rows[4].spread == 0.1000000000000038
    assert rows[5].spread == -1.0
    assert rows[6].spread == 100.0
    assert all(r.reject_reason is None for r in rows.values())


def test_alerts_are_strictly_above_the_threshold(spark):
    spreads = market.ticker_spreads(
        responses(spark, [ticker(bid="999", ask="1000"), ticker(bid="17.982", ask="18"), ticker(bid="101", ask="100")])
    )
    assert [r.response_id for r in market.spread_alerts(spreads).collect()] == [2]


@pytest.mark.parametrize(
    "body",
    [
        ticker(ask="0"),
        ticker(ask="abc"),
        ticker(bid="nan"),
        ticker(ask="Infinity"),
        ticker(bid=None),
        ticker(book=None),
        ticker(success=False),
        json.dumps({"success": "true", "payload": {"book": "b"}}),
        json.dumps({"success": True}),
        json.dumps({"success": True, "payload": "text"}),
        '{"success":true,"payload":{"book":"btc_mxn","bid":"1',
        ticker() + " trailing",
        "",
        None,
        ticker(created_at="2024-07-15T08:23:30.123+00:00"),
        ticker(created_at="2024-07-15T08:23:30"),
        ticker(created_at="2024-02-30T08:23:30+00:00"),
    ],
)
def test_bad_quotes_are_rejected_with_a_reason(spark, body):
    (row,) = priced(spark, [body]).values()
    assert row.reject_reason is not None


@pytest.mark.parametrize("suffix", ["Z", "+0000", "+00:00", "-06:00", "+0530"])
def test_offsets_are_accepted(spark, suffix):
    (row,) = priced(spark, [ticker(created_at=f"2024-07-15T23:30:00{suffix}")]).values()
    assert row.reject_reason is None


def test_partition_keys_use_the_quote_clock(spark):
    spreads = market.ticker_spreads(responses(spark, [ticker(created_at="2024-07-15T23:30:00-06:00")]))
    (row,) = market.with_partition_keys(spreads).collect()
    assert (row.year, row.month, row.day, row.hour) == ("2024", "07", "15", "23")
    assert row.path == "year=2024/month=07/day=15/hour=23/book=btc_mxn"


def test_repeats_are_kept_and_first_received_wins(spark):
    rows = [
        (1, "btc_mxn", dt.datetime(2024, 7, 15, 12, 0, 5), ticker()),
        (2, "btc_mxn", dt.datetime(2024, 7, 15, 12, 0, 1), ticker()),
        (3, "btc_mxn", dt.datetime(2024, 7, 15, 12, 0, 1), ticker()),
    ]
    raw = spark.createDataFrame(rows, schemas.FEED_RESPONSE)
    assert market.ticker_spreads(raw).count() == 3
    assessed = market.assess_ticker_responses(raw)
    (first,) = market.first_received(market.accepted(assessed).join(raw.select("response_id", "received_at"), "response_id")).collect()
    assert first.response_id == 2


def test_accepted_and_rejected_cover_the_feed(spark, tables_root):
    from spreadledger.sources import tables

    raw = tables.ticker_responses(spark, f"{tables_root}/odd")
    assessed = market.assess_ticker_responses(raw)
    accepted = {r[0] for r in market.accepted(assessed).select("response_id").collect()}
    rejected = {r[0] for r in market.rejected(assessed).select("response_id").collect()}
    every = {r[0] for r in raw.select("response_id").collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == every


def book_body(asks, bids, updated_at="2024-07-15T08:00:00+00:00", book="xrp_mxn"):
    def level(price):
        return {"book": book, "price": price, "amount": "1.0"}

    return json.dumps({"success": True, "payload": {"updated_at": updated_at, "asks": [level(p) for p in asks],
                                                    "bids": [level(p) for p in bids]}})


def test_order_book_levels_compare_as_numbers(spark):
    raw = responses(
        spark,
        [
            book_body(["10.5", "9.5"], ["9", "8.5"]),
            book_body(["11"], ["9.5", "10.5"]),
            book_body([], ["9"]),
            book_body(["10", "abc"], ["9"]),
            book_body(["10", None], ["9"]),
        ],
    )
    rows = {r.response_id: r for r in market.assess_order_books(raw).collect()}
    assert (rows[1].ask, rows[1].bid, rows[1].reject_reason) == (9.5, 9.0, None)
    assert (rows[2].ask, rows[2].bid, rows[2].reject_reason) == (11.0, 10.5, None)
    assert rows[2].spread == (11.0 - 10.5) * 100 / 11.0
    assert all(rows[i].reject_reason is not None for i in (3, 4, 5))


def test_feed_reader_keeps_every_row(spark):
    raw = responses(spark, [ticker(), None, "{broken", json.dumps({"success": "yes"})])
    rows = feeds.ticker_feed(raw).collect()
    assert len(rows) == 4
    assert [r.success for r in rows] == [True, None, None, None]
    assert rows[0].bid == "1023069.98"


def test_submissions_pass_the_spread_through(spark):
    good = {"orderbook_timestamp": "2024-07-15T08:23:30+00:00", "book": "btc_mxn", "bid": 790000.0,
            "ask": 800000.0, "spread": 0.0002, "extra": 1}
    rows = [
        (1, RECEIVED, json.dumps(good)),
        (2, RECEIVED, json.dumps({**good, "spread": "1.10"})),
        (3, RECEIVED, json.dumps({**good, "bid": "abc"})),
        (4, RECEIVED, json.dumps({k: v for k, v in good.items() if k != "ask"})),
        (5, RECEIVED, json.dumps({**good, "ask": None})),
        (6, RECEIVED, json.dumps({**good, "book": 5})),
        (7, RECEIVED, "{not json"),
        (8, RECEIVED, json.dumps(good)),
    ]
    assessed = submissions.assess_submissions(spark.createDataFrame(rows, schemas.SPREAD_SUBMISSION))
    valid = {r.submission_id: r for r in submissions.valid(assessed).collect()}
    invalid = {r.submission_id for r in submissions.invalid(assessed).collect()}
    assert set(valid) == {1, 2, 8}
    assert invalid == {3, 4, 5, 6, 7}
    assert valid[1].spread == 0.0002 and valid[2].spread == 1.10


def test_spreads_equal_python_arithmetic_on_random_prices(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    prices = st.decimals(min_value="0.00000001", max_value="10000000", places=8, allow_nan=False, allow_infinity=False)
    bodies = []

    @settings(max_examples=200, database=None, derandomize=True)
    @given(prices, prices)
    def collect(bid, ask):
        bodies.append((str(bid), str(ask)))

    collect()
    rows = priced(spark, [ticker(bid=b, ask=a) for b, a in bodies])
    for i, (b, a) in enumerate(bodies, start=1):
        bid, ask = float(b), float(a)
        assert rows[i].spread == (ask - bid) * 100 / ask
