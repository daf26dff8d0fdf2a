"""Refreshing stored facts day by day, on small made-up transactions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spreadledger import schemas
from spreadledger.operators import model
from spreadledger.plans.warehouse_refresh import refresh_changed_days
from spreadledger.sinks.day_store import day_fingerprints, read_days, refresh_days


def deposit(i, day, user="a", amount=1.0, status="complete"):
    return (i, dt.datetime(2021, 1, day, i % 24) if day else None, user, amount, "mxn", status)


BEFORE = [deposit(1, 1), deposit(2, 1), deposit(3, 2), deposit(3, 2), deposit(4, 3), deposit(5, None), deposit(6, 5)]
AFTER = [
    deposit(1, 1), deposit(2, 1),  # the same rows
    deposit(3, 2), deposit(3, 2, status="reversed"),  # as many rows, one with another value
    deposit(4, 4),  # a new day, and none left on the 3rd
    deposit(5, None), deposit(5, None),  # a repeat without a date
    deposit(6, 5, user=None),
]


def facts(spark, rows):
    return {"deposit": model.deposit_fact(spark.createDataFrame(rows, schemas.DEPOSITS))}


def stored(spark, root, fact):
    return read_days(spark, root, "deposit", fact.schema)


def test_only_changed_days_are_written(spark, scratch):
    first, second = facts(spark, BEFORE), facts(spark, AFTER)
    assert refresh_days(spark, first, scratch).count() == 5
    kept = stored(spark, scratch, first["deposit"])
    files = {r.event_date: r.f for r in kept.select("event_date", F.input_file_name().alias("f")).distinct().collect()}

    changes = {(r.event_date and r.event_date.day): (r.rows_before, r.rows_after) for r in refresh_days(spark, second, scratch).collect()}
    assert changes == {2: (2, 2), 3: (1, 0), 4: (0, 1), None: (1, 2), 5: (1, 1)}
    now = stored(spark, scratch, second["deposit"])
    assert Counter(now.collect()) == Counter(second["deposit"].collect())
    moved = {r.event_date: r.f for r in now.select("event_date", F.input_file_name().alias("f")).distinct().collect()}
    assert {day for day, file in moved.items() if files.get(day) == file} == {dt.date(2021, 1, 1)}
    assert Counter(kept.collect()) == Counter(first["deposit"].collect())  # a reader of the first list goes on

    assert refresh_days(spark, second, scratch).collect() == []
    assert Counter(stored(spark, scratch, second["deposit"]).collect()) == Counter(second["deposit"].collect())


def test_failed_refresh_leaves_the_facts_readable(spark, scratch):
    first = facts(spark, BEFORE)
    refresh_days(spark, first | {"other": first["deposit"]}, scratch)
    failing = F.when(F.col("event_date") == dt.date(2021, 1, 4), F.raise_error(F.lit("stopped"))).otherwise(F.col("user_id"))
    broken = {"deposit": facts(spark, AFTER)["deposit"].withColumn("user_id", failing)}
    with pytest.raises(Exception, match="stopped"):
        refresh_days(spark, broken, scratch)
    assert Counter(stored(spark, scratch, first["deposit"]).collect()) == Counter(first["deposit"].collect())
    # A table that a refresh doesn't name keeps its days.
    refresh_days(spark, facts(spark, AFTER), scratch)
    assert read_days(spark, scratch, "other", first["deposit"].schema).count() == len(BEFORE)


def test_fingerprints_count_repeats_and_tell_columns_apart(spark):
    def digest(rows):
        df = spark.createDataFrame(rows, "event_date date, a string, b string").repartition(3)
        return [r.digest for r in day_fingerprints(df).collect()]

    day = dt.date(2021, 1, 1)
    assert digest([(day, "x", None), (day, "y", "z")]) == digest([(day, "y", "z"), (day, "x", None)])
    assert digest([(day, "x", None)]) != digest([(day, None, "x")])
    assert digest([(day, "x", "x"), (day, "y", "y")]) != digest([(day, "x", "x"), (day, "x", "x")])


def test_warehouse_facts_equal_those_of_the_new_snapshot(spark, tables_root, scratch):
    names = ("deposits", "withdrawals", "user_events")
    new = {n: spark.read.parquet(f"{tables_root}/odd/{n}.parquet") for n in names}
    refresh_changed_days(spark, {n: t.where("id % 50 <> 3") for n, t in new.items()}, scratch)
    changes = refresh_changed_days(spark, new, scratch)
    assert {r.table_name for r in changes.collect()} <= {"deposit", "withdrawal", "event"}
    for name, fact in {"withdrawal": model.withdrawal_fact(new["withdrawals"]), "event": model.event_fact(new["user_events"])}.items():
        found = read_days(spark, scratch, name, fact.schema)
        assert found.exceptAll(fact).count() == fact.exceptAll(found).count() == 0
    assert refresh_changed_days(spark, new, scratch).count() == 0
