"""Feed outages, and order books beside the latest ticker quote, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from spreadledger.operators import activity, market

START = dt.datetime(2024, 7, 15, tzinfo=dt.timezone.utc)


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_outages_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(book, _at(rng.randrange(0, 40_000, 50)), rng.choice([None, None, "bad bid"])) for book in "ab" for _ in range(90)]
    # Exactly the gap is no outage; "silent" never gives a usable response.
    rows += [("even", _at(600 * i), None) for i in range(67)] * 2 + [("silent", _at(9), "bad bid")] * 3
    assessed = spark.createDataFrame(rows, "requested_book string, received_at timestamp, reject_reason string")
    gap, first, last = dt.timedelta(minutes=10), min(r[1] for r in rows), max(r[1] for r in rows)
    want = []
    for book in {r[0] for r in rows}:
        usable = sorted({t for b, t, reason in rows if b == book and not reason})
        for a, b in zip([None, *usable], [*usable, None], strict=True):
            if (b or last) - (a or first) > gap or a is b is None:
                n = sum(r[0] == book and r[2] is not None and (not a or r[1] > a) and (not b or r[1] < b) for r in rows)
                want.append((book, a and a.timestamp(), b and b.timestamp(), n))
    found = [
        (r.requested_book, r.silent_from and r.silent_from.timestamp(), r.silent_until and r.silent_until.timestamp(), r.rejected_responses)
        for r in market.feed_outages(assessed).collect()
    ]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert ("silent", None, None, 3) in found and not any(r[0] == "even" and r[1] and r[2] for r in found)
    assert market.feed_outages(assessed.limit(0)).collect() == []


def test_latest_quotes_equal_a_plain_search(spark):
    rng = random.Random(6)

    def spreads(n: int, first_id: int):
        rows = []
        for i in range(n):
            seconds, hours = rng.randrange(0, 90_000, 300), rng.choice([0, -6, 2])
            clock = (_at(seconds) + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S")
            offset = "Z" if hours == 0 else f"{hours:+03d}:00"
            rows.append((first_id + i, clock + offset, rng.choice("abc" if first_id else "ab"), float(i), seconds))
        return rows

    tickers, books = spreads(120, 0), spreads(80, 1000)
    schema = "response_id long, orderbook_timestamp string, book string, spread double, seconds long"
    found = market.with_latest_quote(spark.createDataFrame(books, schema), spark.createDataFrame(tickers, schema)).collect()
    want = set()
    for i, _, book, spread, seconds in books:
        before = [(t[4], -t[0], t[3]) for t in tickers if t[2] == book and t[4] <= seconds]
        at, nth, theirs = max(before, default=(None, None, None))
        want.add((i, book, spread, None if at is None else -nth, theirs, None if at is None else seconds - at))
    assert len(found) == len(books) and {tuple(r) for r in found} == want


def test_balances_add_exactly(spark):
    schema = "user_id string, event_timestamp timestamp_ntz, currency string, amount double, tx_status string"
    day = dt.datetime(2021, 5, 14, 23, 59, 59, 999999)
    deposits = [("u", day, "btc", x, "complete") for x in (0.1, 0.2)] + [("u", day, "btc", 5.0, "COMPLETE"), ("v", day, "btc", 1e300, "complete")]
    deposits += [("u", day, "btc", float("nan"), "complete"), ("u", day, None, 1.0, "complete"), ("u", None, "btc", 1.0, "complete")]
    withdrawals = [("u", day + dt.timedelta(days=3), "btc", 0.3, "complete")]
    found = activity.daily_balances(spark.createDataFrame(deposits, schema), spark.createDataFrame(withdrawals, schema)).collect()
    assert {(r.user_id, r.event_date.day, r.deposited, r.withdrawn, r.balance) for r in found} == {
        ("u", 14, 0.3, 0.0, 0.3), ("u", 17, 0.0, 0.3, 0.0), ("v", 14, 1e300, 0.0, 1e300)
    }
