"""The polling source: one partition per book and endpoint, every poll landed once."""

from __future__ import annotations

import json
import sys
import time

from pyspark import cloudpickle
from pyspark.sql import functions as F

from spreadledger.operators import market
from spreadledger.sources import poll_stream
from spreadledger.streaming.monitor import DRAIN


def canned_ticker(poll: dict) -> str:
    """Answers every poll with the same made-up ticker body for the polled book."""
    payload = {"book": poll["book"], "created_at": "2024-07-15T08:00:00+00:00", "bid": "99.9", "ask": "100"}
    return json.dumps({"success": True, "payload": payload})


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_polled_rounds_are_landed_once(spark, scratch, monkeypatch):
    polled = poll_stream.poll_stream(spark, canned_ticker, ["btc_mxn", "usd_mxn"], max_rounds=3)
    query = poll_stream.write_landed_stream(polled, f"{scratch}/landed", f"{scratch}/progress", DRAIN)
    query.awaitTermination()
    # Restarted much later, a finite run has nothing left to poll.
    monkeypatch.setattr(poll_stream.time, "time", lambda: time.time_ns() / 1e9 + 3600)
    poll_stream.write_landed_stream(polled, f"{scratch}/landed", f"{scratch}/progress", DRAIN).awaitTermination()
    landed = spark.read.parquet(f"{scratch}/landed")
    assert landed.count() == 6
    assert landed.select("response_id").distinct().count() == 6
    assert {r.requested_book for r in landed.select("requested_book").distinct().collect()} == {"btc_mxn", "usd_mxn"}
    spreads = market.ticker_spreads(landed.where(F.col("endpoint") == "ticker").drop("endpoint"))
    assert spreads.count() == 6
    assert {r.spread for r in spreads.select("spread").distinct().collect()} == {0.09999999999999432}


def test_a_finite_run_ends_after_its_rounds_and_a_live_one_goes_on(monkeypatch):
    now = [1000.0]
    monkeypatch.setattr(poll_stream.time, "time", lambda: now[0])
    finite = poll_stream.PollReader(["a", "b"], ["ticker"], 1.0, 3, canned_ticker)
    start = finite.initialOffset()
    now[0] += 3600
    (first, _), end = finite.partitions(start, finite.latestOffset()), finite.latestOffset()
    assert (first.first_round, first.end_round) == (1000, 1003)
    restarted = poll_stream.PollReader(["a", "b"], ["ticker"], 1.0, 3, canned_ticker)
    assert restarted.latestOffset() == end
    live = poll_stream.PollReader(["a"], ["ticker"], 1.0, None, canned_ticker)
    (late,) = live.partitions({"round": 4000}, live.latestOffset())
    assert (late.first_round, late.first_polled, late.end_round) == (4000, 4591, 4601)
