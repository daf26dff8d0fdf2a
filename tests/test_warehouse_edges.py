"""Report semantics on a handful of hand-made rows: day bounds, NULL users, repeats, case."""

from __future__ import annotations

import datetime as dt

import pytest

from spreadledger import schemas
from spreadledger.operators import inspection, model, reports
from spreadledger.plans.warehouse_refresh import ad_hoc_sql_report
from spreadledger.sinks.report_csv import current_reports

T = dt.datetime


@pytest.fixture(scope="module")
def snapshots(spark):
    users = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",), (None,)], schemas.USER_SNAPSHOT)
    deposits = spark.createDataFrame(
        [
            (1, T(2020, 8, 19, 23, 59, 59, 999999), "a", 1.0, "mxn", "complete"),
            (2, T(2020, 8, 20, 0, 0, 0), "a", 10.0, "mxn", "complete"),
            (3, T(2020, 8, 20, 12, 0, 0), "a", 20.0, "mxn", "failed"),
            (3, T(2020, 8, 20, 12, 0, 0), "a", 20.0, "mxn", "failed"),
            (4, T(2020, 8, 20, 23, 59, 59, 999999), "a", 0.5, "btc", "complete"),
            (5, T(2020, 8, 21, 0, 0, 0), "a", 100.0, "mxn", "complete"),
            (6, T(2020, 8, 20, 23, 30, 0), "z", 7.0, "MXN", "complete"),
            (7, T(2020, 8, 20, 9, 0, 0), "b", None, "mxn", "complete"),
        ],
        schemas.DEPOSITS,
    )
    withdrawals = spark.createDataFrame(
        [
            (1, T(2020, 8, 20, 10, 0, 0), "a", 5.0, "app", "mxn", "complete"),
            (2, T(2020, 8, 20, 11, 0, 0), "c", 2.0, "web", "usd", "complete"),
        ],
        schemas.WITHDRAWALS,
    )
    events = spark.createDataFrame(
        [
            (1, T(2020, 8, 20, 0, 0, 0), "a", "login"),
            (2, T(2020, 8, 21, 0, 0, 0), "a", "login"),
            (3, T(2020, 8, 21, 0, 0, 1), "a", "login"),
            (4, T(2020, 8, 19, 8, 0, 0), "b", "login"),
            (5, T(2020, 8, 20, 9, 0, 0), "b", "Login"),
            (6, T(2020, 8, 20, 9, 0, 0), "c", "login "),
        ],
        schemas.USER_EVENTS,
    )
    return {
        "users": model.user_dimension(users),
        "deposits": model.deposit_fact(deposits),
        "withdrawals": model.withdrawal_fact(withdrawals),
        "logins": model.login_fact(events),
        "raw_deposits": deposits,
    }


def test_active_users_counts_both_tables_once(snapshots):
    assert reports.active_users_on_day(snapshots["deposits"], snapshots["withdrawals"]).first()[0] == 4


def test_users_without_deposit(spark, snapshots):
    rows = reports.users_without_deposit(snapshots["users"], snapshots["deposits"]).collect()
    assert sorted(r.user_id for r in rows) == ["c", "d"]


def test_one_deposit_without_user_empties_the_list(spark, snapshots):
    nameless = spark.createDataFrame([(9, T(2020, 8, 20), None, 1.0, "mxn", "complete")], schemas.DEPOSITS)
    deposits = snapshots["deposits"].unionByName(model.deposit_fact(nameless))
    assert reports.users_without_deposit(snapshots["users"], deposits).count() == 0
    safe = reports.users_without_deposit(snapshots["users"], deposits, null_aware=False).collect()
    assert sorted(r.user_id for r in safe) == ["c", "d"]


def test_frequent_depositors_all_time_and_as_of(snapshots):
    assert [tuple(r) for r in reports.frequent_depositors(snapshots["deposits"]).collect()] == [("a", 6)]
    assert reports.frequent_depositors(snapshots["deposits"], as_of="2020-08-20").count() == 0
    assert [tuple(r) for r in reports.frequent_depositors(snapshots["deposits"], 4, as_of="2020-08-20").collect()] == [
        ("a", 5)
    ]


def test_last_login_ignores_other_spellings(snapshots):
    rows = {r.user_id: r.last_login for r in reports.last_login(snapshots["logins"]).collect()}
    assert rows == {"a": T(2020, 8, 21, 0, 0, 1), "b": T(2020, 8, 19, 8, 0, 0)}


def test_login_range_includes_end_midnight_only(snapshots):
    rows = [tuple(r) for r in reports.login_counts_in_range(snapshots["logins"]).collect()]
    assert rows == [("a", 2)]


def test_currency_counts_and_total(snapshots):
    assert reports.deposit_currency_count(snapshots["deposits"]).first()[0] == 3
    assert reports.withdrawal_currency_count(snapshots["withdrawals"]).first()[0] == 2
    assert reports.deposit_total_on_day(snapshots["deposits"]).first()[0] == pytest.approx(50.0)


def test_total_is_null_when_nothing_matches(snapshots):
    row = reports.deposit_total_on_day(snapshots["deposits"], "2019-01-01").collect()
    assert len(row) == 1 and row[0][0] is None


def test_daily_totals_put_null_totals_first(spark, snapshots):
    null_day = spark.createDataFrame([(8, T(2020, 1, 1), "b", None, "mxn", "complete")], schemas.DEPOSITS)
    rows = reports.daily_deposit_totals(snapshots["deposits"].unionByName(model.deposit_fact(null_day))).collect()
    assert rows[0].total_amount_deposited is None
    totals = [r.total_amount_deposited for r in rows[1:]]
    assert totals == sorted(totals, reverse=True)


def test_busiest_days_break_ties_by_date(snapshots):
    rows = inspection.busiest_days(snapshots["raw_deposits"], k=2).collect()
    assert [r.mcount for r in rows] == [3, 1]
    assert rows[0].mdate == dt.date(2020, 8, 20)
    assert rows[1].mdate == dt.date(2020, 8, 19)


def test_latest_times_keep_repeats_and_rank_null_first(spark, snapshots):
    with_null = snapshots["raw_deposits"].unionByName(
        spark.createDataFrame([(9, None, "a", 1.0, "mxn", "complete")], schemas.DEPOSITS)
    )
    rows = [r[0] for r in inspection.latest_timestamps(with_null, k=4).collect()]
    assert rows[0] is None
    assert rows[1:] == [T(2020, 8, 21), T(2020, 8, 20, 23, 59, 59, 999999), T(2020, 8, 20, 23, 30)]


def test_daily_activity_matches_single_day_reports(snapshots):
    day = {r.event_date: r for r in reports.daily_activity(snapshots["deposits"], snapshots["withdrawals"]).collect()}
    row = day[dt.date(2020, 8, 20)]
    assert (row.active_users, row.unique_currencies_deposited, row.unique_currencies_withdrew) == (4, 3, 2)
    assert day[dt.date(2020, 8, 21)].unique_currencies_withdrew == 0


def test_user_profile_lists_every_known_user(snapshots):
    rows = {
        r.user_id: r
        for r in reports.user_activity_profile(
            snapshots["users"], snapshots["deposits"], snapshots["withdrawals"], snapshots["logins"]
        ).collect()
    }
    assert set(rows) == {"a", "b", "c", "d"}
    assert (rows["a"].deposit_count, rows["a"].withdrawal_count, rows["a"].login_count) == (6, 1, 3)
    assert rows["d"].deposit_count == 0 and rows["d"].last_login is None


def test_decimal_totals_do_not_depend_on_partitioning(spark):
    from tests.conftest import data_dir

    deposits = model.deposit_fact(spark.read.parquet(f"{data_dir()}/sf0.01/deposits.parquet"))
    one = reports.daily_deposit_totals(deposits, decimal_scale=8).collect()
    other = reports.daily_deposit_totals(deposits.repartition(7, "user_id"), decimal_scale=8).collect()
    assert one == other
    plain = {r.day: r.total_amount_deposited for r in reports.daily_deposit_totals(deposits).collect()}
    for r in one:
        assert r.total_amount_deposited == pytest.approx(plain[r.day], rel=1e-9)


def test_report_returns_the_rows_that_it_exports(spark, tables_root, scratch):
    sql = "SELECT user_id, rand() AS drawn, uuid() AS label FROM `user` LIMIT 20"
    returned = ad_hoc_sql_report(spark, f"{tables_root}/odd", sql, "draw", scratch)
    exported = spark.read.option("header", True).csv(f"{current_reports(spark, scratch)}/draw")
    assert {(r.label, r.drawn) for r in returned.collect()} == {(r.label, float(r.drawn)) for r in exported.collect()}
    assert returned.count() == 20
