"""Breach episodes and parameterised reports against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import groupby

from spreadledger.operators.market import spread_breach_episodes
from spreadledger.plans.warehouse_refresh import parameterized_sql_report


def test_episodes_are_the_longest_runs_above_the_threshold(spark):
    # Made-up quotes: a few books, equal times, runs that cross hours, and other offsets.
    rng, start, rows = random.Random(5), datetime(2024, 7, 15, 22, tzinfo=timezone.utc), []
    for i in range(600):
        at = start + timedelta(minutes=rng.randrange(400))
        shown = at.astimezone(timezone(timedelta(hours=rng.choice([0, -6]))))
        calm = at.hour == 1 or rng.random() < 0.2
        rows.append((i, shown.isoformat(), rng.choice("ab"), 0.1 if calm else 0.2 + i / 1e4, at))
    expected = set()
    rows.sort(key=lambda r: (r[2], r[4], r[0]))
    for (book, breach), run in groupby(rows, key=lambda r: (r[2], r[3] > 0.1)):
        run = list(run)
        if breach:
            ends = int(run[0][4].timestamp()), int(run[-1][4].timestamp())
            expected.add((book, run[0][0], run[-1][0], *ends, len(run), max(r[3] for r in run)))
    quotes = spark.createDataFrame([r[:4] for r in rows], "response_id long, orderbook_timestamp string, book string, spread double")
    found = spread_breach_episodes(quotes).selectExpr(
        "book", "first_response_id", "last_response_id", "unix_timestamp(started_at)", "unix_timestamp(ended_at)", "quotes", "max_spread"
    )
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(expected) and set(result) == expected


def test_report_parameters_are_only_values(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    assert parameterized_sql_report(spark, folder).count() > 0
    assert parameterized_sql_report(spark, folder, currency="mxn' OR '1'='1").count() == 0
