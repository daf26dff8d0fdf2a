"""The model: dense surrogate ids, dimensions, audits and the published daily refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spreadledger import schemas
from spreadledger.operators import audits, model
from spreadledger.operators.reports import login_counts_in_range
from spreadledger.plans import warehouse_refresh
from spreadledger.sinks import model_store
from tests.conftest import data_dir

T = dt.datetime


def _python_order(rows, columns):
    def key(row):
        return tuple((row[c] is None, row[c] if row[c] is not None else 0) for c in columns)

    return sorted(rows, key=key)


def _shuffled_rows(df):
    """Rows written by each shuffle of the plan that ``df`` was collected with."""
    plans, found = [df._jdf.queryExecution().executedPlan()], {}
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind == "ReusedExchangeExec":
            plans.append(plan.child())
        elif kind == "ShuffleExchangeExec":
            found[plan.id()] = plan.metrics().apply("shuffleRecordsWritten").value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return list(found.values())


def test_transaction_ids_are_a_dense_global_rank(spark):
    deposits = spark.read.parquet(f"{data_dir()}/odd/deposits.parquet")
    withdrawals = spark.read.parquet(f"{data_dir()}/odd/withdrawals.parquet")
    numbered = model.transaction_surrogate_ids(deposits, withdrawals).collect()
    assert sorted(r.id for r in numbered) == list(range(1, len(numbered) + 1))
    dep = [r.asDict() | {"t": 0} for r in deposits.withColumn("interface", F.lit(None).cast("string")).collect()]
    wd = [r.asDict() | {"t": 1} for r in withdrawals.collect()]
    expected = _python_order(
        dep + wd, ["t", "event_timestamp", "id", "user_id", "amount", "currency", "tx_status", "interface"]
    )
    by_id = sorted(numbered, key=lambda r: r.id)
    for want, got in zip(expected, by_id, strict=True):
        assert (want["event_timestamp"], want["user_id"], want["amount"]) == (got.event_timestamp, got.user_id, got.amount)


@pytest.mark.parametrize("zone", ["America/Mexico_City", "America/New_York"])
def test_ids_do_not_depend_on_the_session_time_zone(spark, zone):
    # New York skips 02:00 to 03:00 on this day, Mexico City on the other.
    times = [T(y, m, d, h, minute) for y, m, d in [(2022, 3, 13), (2022, 4, 3)] for h in (1, 2, 3) for minute in (0, 30)]
    rows = [(i, t, "a", "login") for i, t in enumerate(reversed(times))]
    events = spark.createDataFrame(rows, schemas.USER_EVENTS)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        numbered = model.event_surrogate_ids(events).where("event_table = 'event'").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.event_timestamp for r in numbered] == times


def test_ids_do_not_depend_on_partitioning(spark):
    events = spark.read.parquet(f"{data_dir()}/odd/user_events.parquet")
    first = model.event_surrogate_ids(events)
    second = model.event_surrogate_ids(events.repartition(13, "user_id"))
    assert first.exceptAll(second).count() == 0
    logins = events.where(F.col("event_name") == "login").count()
    assert first.count() == events.count() + logins


def test_code_dimensions_fail_when_a_code_is_null(spark):
    deposits = spark.read.parquet(f"{data_dir()}/odd/deposits.parquet")
    withdrawals = spark.read.parquet(f"{data_dir()}/odd/withdrawals.parquet")
    for dimension in (model.currency_dimension, model.status_dimension):
        with_null = deposits.withColumn("tx_status", F.when(F.col("id") != F.lit(deposits.first().id), F.col("tx_status")))
        with pytest.raises(Exception, match="cannot be a key"):
            dimension(with_null, withdrawals).count()
    clean = model.currency_dimension(deposits.where("currency IS NOT NULL"), withdrawals.where("currency IS NOT NULL"))
    codes = {r.currency_code for r in clean.collect()}
    assert {"mxn", "MXN"} <= codes


def test_orphans_are_reported_not_removed(spark):
    users = spark.createDataFrame([("a",), (None,)], schemas.USER_SNAPSHOT)
    deposits = spark.createDataFrame(
        [(1, T(2020, 8, 20), "a", 1.0, "mxn", "ok"), (2, T(2020, 8, 20), "z", 1.0, "mxn", "ok"),
         (3, T(2020, 8, 20), "z", 1.0, "mxn", "ok"), (4, T(2020, 8, 20), None, 1.0, "mxn", "ok")],
        schemas.DEPOSITS,
    )
    rows = audits.orphan_key_audit(model.user_dimension(users), {"deposit": deposits}).collect()
    assert [tuple(r) for r in rows] == [("deposit", "z", 2)]
    assert model.deposit_fact(deposits).count() == 4


def test_domain_audit_counts_characters(spark):
    events = spark.createDataFrame([(1, T(2020, 1, 1), "u" * 33, "é" * 32)], schemas.USER_EVENTS)
    rows = {r.column_name: r.violations for r in audits.domain_audit({"user_events": events}, {"user_events": {"user_id": 32, "event_name": 32}}).collect()}
    assert rows == {"user_id": 1, "event_name": 0}


def test_refresh_publishes_and_a_failed_run_keeps_the_previous_model(spark, scratch, capsys):
    sf = f"{data_dir()}/sf0.001"
    snaps = warehouse_refresh.staging_snapshots(spark, sf)
    root = f"{scratch}/model"
    run_id, counts = warehouse_refresh.refresh_model(spark, snaps, root)
    assert model_store.current_run(spark, root) == run_id
    assert counts["deposit"] == snaps["deposits"].count()
    assert counts["login_event"] == snaps["user_events"].where(F.col("event_name") == "login").count()

    bad = dict(snaps)
    bad["deposits"] = snaps["deposits"].withColumn("currency", F.lit(None).cast("string"))
    with pytest.raises(warehouse_refresh.ModelValidationError):
        warehouse_refresh.refresh_model(spark, bad, root)
    assert model_store.current_run(spark, root) == run_id

    second_id, second_counts = warehouse_refresh.refresh_model(spark, snaps, root)
    assert second_counts == counts
    before = model_store.read_model_table(spark, root, "deposit", run_id)
    after = model_store.read_model_table(spark, root, "deposit", second_id)
    assert before.exceptAll(after).count() == 0

    reports = warehouse_refresh.model_reports(spark, root)
    assert reports["query1"].columns == ["active_users"]
    day = model_store.read_model_table(spark, root, "deposit").where(F.col("event_date") == dt.date(2020, 8, 20))
    capsys.readouterr()
    day.explain()
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out


def test_each_fact_reads_only_its_own_numbered_rows(spark, capsys):
    built = warehouse_refresh.build_model(warehouse_refresh.staging_snapshots(spark, f"{data_dir()}/odd"))
    for name, table in {"deposit": "type", "withdrawal": "type", "event": "event_table", "login_event": "event_table"}.items():
        capsys.readouterr()
        built[name].explain()
        assert f"PartitionFilters: [isnotnull({table}" in capsys.readouterr().out


def test_tables_are_counted_while_they_are_written(spark, scratch):
    deposits = spark.createDataFrame(
        [(1, T(2020, 8, 20), "a", 1.0, "mxn", "ok"), (1, T(2020, 8, 20), "a", 1.0, "mxn", "ok"), (None, None, None, None, "mxn", "ok")],
        schemas.DEPOSITS,
    )
    assert model_store.write_fact(model.deposit_fact(deposits), f"{scratch}/deposit") == 3
    assert model_store.write_fact(model.deposit_fact(deposits.limit(0)), f"{scratch}/no_deposit") == 0
    assert model_store.write_dimension(model.currency_dimension(deposits, deposits.limit(0)), f"{scratch}/currency") == 1


def test_a_model_with_a_table_that_cannot_be_read_back_is_not_published(spark, scratch):
    snaps = warehouse_refresh.staging_snapshots(spark, f"{data_dir()}/sf0.001")
    snaps["user_events"] = snaps["user_events"].where(F.col("event_name") != "login")
    built = warehouse_refresh.build_model(snaps)
    assert built["login_event"].count() == 0 and built["event"].count() == snaps["user_events"].count()
    # Without rows there are no day folders, and so no columns to read.
    with pytest.raises(AnalysisException):
        warehouse_refresh.refresh_model(spark, snaps, f"{scratch}/model")
    with pytest.raises(AnalysisException):
        model_store.current_run(spark, f"{scratch}/model")


def test_login_counts_read_only_the_days_asked_for(spark, scratch, capsys):
    logins = spark.createDataFrame(
        [(1, T(2020, 8, 19, 23, 59, 59), "a", "login"), (2, T(2020, 8, 20), "a", "login"), (3, T(2020, 8, 21), "a", "login"),
         (4, T(2020, 8, 21, 0, 0, 1), "a", "login"), (5, T(2020, 8, 20, 5), None, "login"), (6, None, "a", "login")],
        schemas.USER_EVENTS,
    )
    model_store.write_fact(model.login_fact(logins), f"{scratch}/login_event")
    counts = login_counts_in_range(spark.read.parquet(f"{scratch}/login_event"), "2020-08-20", "2020-08-21")
    capsys.readouterr()
    counts.explain()
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out
    assert {(r.user_id, r.login_count) for r in counts.collect()} == {("a", 2), (None, 1)}


def test_hot_buckets_are_split_and_ids_stay_the_same(spark):
    deposits = spark.read.parquet(f"{data_dir()}/odd/deposits.parquet").withColumn("_table", F.lit(0))
    columns = ["user_id", "amount", "currency", "tx_status"]
    usual = model.with_dense_ids(deposits, ["_table"], "event_timestamp", "id", columns, id_column="rank")
    split = model.with_dense_ids(
        deposits, ["_table"], "event_timestamp", "id", columns, id_column="rank", hot_rows=1, block_bits=2
    )
    assert usual.exceptAll(split).count() == 0 and usual.count() == deposits.count()


def test_crowded_days_seconds_and_rows_without_a_time_keep_the_order(spark):
    at = [None, T(2020, 8, 20), T(2020, 8, 20, 0, 0, 0, 5), T(2020, 8, 20, 0, 0, 1), T(2020, 8, 21, 23, 59, 59, 999999), T(9999, 12, 31)]
    rows = [(part, t, i, user) for part in (0, 1) for t in at for i in (None, -7, 1, 2, 9) for user in (None, "a", "b", "b")]
    df = spark.createDataFrame(rows, "part int, t timestamp_ntz, id long, user string")
    in_order = _python_order([dict(zip(df.columns, row)) for row in rows], df.columns)
    expected = [(n, *row.values()) for n, row in enumerate(in_order, 1)]
    for hot_rows, chunk_rows in ((100_000, 100_000), (30, 1), (6, 2), (1, 1)):
        numbered = model.with_dense_ids(
            df, ["part"], "t", "id", ["user"], id_column="rank", block_bits=2, hot_rows=hot_rows, chunk_rows=chunk_rows
        )
        found = [(r["rank"], r.part, r.t, r.id, r.user) for r in numbered.collect()]
        assert sorted(found, key=lambda row: row[0]) == expected


def test_numbering_shuffles_the_rows_twice(spark):
    """Once to collapse copies, once to rank them; the lists of buckets are small when days are quiet."""
    rows = spark.range(2000).selectExpr("2 * id AS id", "0 AS part", "TIMESTAMP_NTZ '2021-05-14 10:00:00' + make_dt_interval(0, 0, 0, id) AS t")
    numbered = model.with_dense_ids(rows, ["part"], "t", "id", [], id_column="rank")
    assert len(numbered.collect()) == 2000
    assert sum(n for n in _shuffled_rows(numbered) if n >= 1000) == 4000


def test_many_copies_expand_into_consecutive_ids(spark):
    row = (1, T(2020, 8, 20, 10, 0, 0), "a", 1.0, "mxn", "ok")
    other = (2, T(2020, 8, 20, 10, 0, 0), "b", 2.0, "mxn", "ok")
    deposits = spark.createDataFrame([row] * 25 + [other] * 3, schemas.DEPOSITS).withColumn("_table", F.lit(0))
    numbered = model.with_dense_ids(
        deposits, ["_table"], "event_timestamp", "id", ["user_id"], id_column="rank", chunk_rows=4
    ).collect()
    assert sorted(r.rank for r in numbered) == list(range(1, 29))
    assert {r.rank for r in numbered if r.user_id == "a"} == set(range(1, 26))


def test_ad_hoc_sql_takes_named_parameters(spark):
    from spreadledger.plans import warehouse_refresh

    snaps = warehouse_refresh.staging_snapshots(spark, f"{data_dir()}/sf0.001")
    views = {"deposit": model.deposit_fact(snaps["deposits"])}
    result = warehouse_refresh.run_sql_report(
        spark, views, "SELECT COUNT(*) AS n FROM deposit WHERE currency_code = :currency", {"currency": "mxn"}
    )
    expected = snaps["deposits"].where(F.col("currency") == "mxn").count()
    assert result.columns == ["n"] and result.first().n == expected


def test_numbering_does_not_shuffle_rows_for_the_list_of_busy_seconds(spark):
    rows = spark.range(5).selectExpr("id", "0 AS part", "TIMESTAMP_NTZ '2021-05-14 10:00:00' + make_dt_interval(0, 0, 0, id) AS t")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = model.with_dense_ids(rows, ["part"], "t", "id", [], id_column="rank")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.id, r["rank"]) for r in numbered.collect()) == [(i, i + 1) for i in range(5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan
