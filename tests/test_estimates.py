"""Jobs without an exact SQL statement, checked against brute-force computations in Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from spreadledger.plans import market_jobs, warehouse_reports
from tests.conftest import data_dir


def test_approx_active_users_within_tolerance(spark):
    sf = f"{data_dir()}/odd"
    exact = defaultdict(set)
    for table in ("deposits", "withdrawals"):
        for row in spark.read.parquet(f"{sf}/{table}.parquet").select("event_timestamp", "user_id").collect():
            if row.event_timestamp is not None:
                day = exact[row.event_timestamp.date()]
                if row.user_id is not None:
                    day.add(row.user_id)
    estimates = {r.event_date: r.approx_active_users for r in warehouse_reports.approx_active_users_by_day(spark, sf).collect()}
    assert set(estimates) == set(exact)
    for day, users in exact.items():
        assert abs(estimates[day] - len(users)) <= max(2, 0.05 * len(users))


def test_quantiles_are_group_values_near_the_target_rank(spark):
    sf = f"{data_dir()}/sf0.01"
    groups = defaultdict(list)
    for row in market_jobs.ticker_spreads(spark, sf).collect():
        groups[(row.book, dt.date.fromisoformat(row.orderbook_timestamp[:10]))].append(row.spread)
    result = market_jobs.approx_spread_quantiles_by_book_day(spark, sf).collect()
    assert {(r.book, r.quote_date) for r in result} == set(groups)
    for r in result:
        values = sorted(groups[(r.book, r.quote_date)])
        assert r.quotes == len(values)
        for estimate, q in ((r.p50_spread, 0.5), (r.p99_spread, 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, "an estimate must be a value of its group"
            target = q * len(values)
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(values)) + 1


def _instant(text: str) -> dt.datetime:
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    elif text[-5] in "+-" and text[-3] != ":":
        text = text[:-2] + ":" + text[-2:]
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)


def test_hourly_stats_match_a_python_grouping(spark):
    sf = f"{data_dir()}/sf0.01"
    groups = defaultdict(list)
    for row in market_jobs.ticker_spreads(spark, sf).collect():
        hour = _instant(row.orderbook_timestamp).replace(minute=0, second=0, microsecond=0)
        groups[(row.book, hour.replace(tzinfo=None))].append(row.spread)
    rows = market_jobs.spread_stats_by_book_hour_batch(spark, sf).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.book, r.window_start)]
        assert r.quotes == len(values)
        assert r.window_end - r.window_start == dt.timedelta(hours=1)
        assert (r.min_spread, r.max_spread) == (min(values), max(values))
        assert math.isclose(r.avg_spread, sum(values) / len(values), rel_tol=1e-9)


def test_reports_do_not_depend_on_the_session_time_zone(spark):
    sf = f"{data_dir()}/sf0.01"
    before = warehouse_reports.login_counts_in_range(spark, sf).collect()
    keys = market_jobs.spread_partition_keys(spark, sf).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        assert sorted(warehouse_reports.login_counts_in_range(spark, sf).collect()) == sorted(before)
        assert sorted(market_jobs.spread_partition_keys(spark, sf).collect()) == sorted(keys)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
