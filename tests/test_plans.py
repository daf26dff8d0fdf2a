"""Physical plans: filters reach the scan, no Python in the report path, bounded broadcasts only."""

from __future__ import annotations

import pytest

from spreadledger.plans import market_jobs, warehouse_reports
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        warehouse_reports.active_users_on_day,
        warehouse_reports.users_without_deposit,
        warehouse_reports.user_activity_profile,
        warehouse_reports.daily_activity_backfill,
        market_jobs.ticker_spreads,
        market_jobs.order_book_spreads,
        market_jobs.spread_submission_ingest,
    ],
)
def test_no_python_in_the_plan(spark, capsys, job):
    text = plan_text(job(spark, f"{data_dir()}/sf0.01"), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_day_filter_reaches_the_scan(spark, capsys):
    text = plan_text(warehouse_reports.deposit_total_on_day(spark, f"{data_dir()}/sf0.01"), capsys)
    assert "PushedFilters: [IsNotNull(event_timestamp), IsNotNull(currency), GreaterThanOrEqual(event_timestamp" in text
    assert "ReadSchema: struct<event_timestamp:timestamp_ntz,amount:double,currency:string>" in text


def test_book_filter_reaches_the_scan_before_parsing(spark, capsys):
    from spreadledger.operators import market
    from spreadledger.sources import tables

    raw = tables.ticker_responses(spark, f"{data_dir()}/sf0.01")
    text = plan_text(market.ticker_spreads(market.for_books(raw)), capsys)
    assert "PushedFilters: [In(requested_book" in text


def test_null_guard_is_a_subquery_not_a_join(spark, capsys):
    text = plan_text(warehouse_reports.users_without_deposit(spark, f"{data_dir()}/sf0.01"), capsys)
    assert "Subquery" in text and "LeftAnti" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
