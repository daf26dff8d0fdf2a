"""Values that must survive storage and parsing, and gaps that must stay visible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spreadledger import schemas
from spreadledger.functions.clock import has_quote_time_shape, quote_instant
from spreadledger.functions.json_fields import with_document
from spreadledger.functions.prices import parse_price
from spreadledger.operators import audits
from spreadledger.plans import warehouse_refresh
from spreadledger.sinks.report_csv import export_report
from spreadledger.sinks.csv_text import KEEP_TEXT, READ_TEXT
from spreadledger.sources import snapshots_csv
from spreadledger.sources.poll_stream import PollReader
from tests.conftest import data_dir

# Made up to be awkward for CSV.
AWKWARD = ["a ", " a", "", 'say "hi"', "back\\slash", "a,b", None]


def test_every_due_round_lands_and_late_ones_are_empty():
    reader = PollReader(["btc_mxn"], ["ticker"], 1.0, None, lambda poll: "{}", 10)
    rows = [row for part in reader.partitions({"round": 0}, {"round": 100}) for row in reader.read(part)]
    assert len({row[0] for row in rows}) == len(rows) == 100
    assert [row[3] for row in rows] == [None] * 90 + ["{}"] * 10


def test_reports_and_snapshots_keep_text(spark, scratch):
    rows = [(i, None, text, text) for i, text in enumerate(AWKWARD)]
    events = spark.createDataFrame(rows, schemas.USER_EVENTS)
    export_report(events, f"{scratch}/report")
    back = spark.read.schema("id long, t string, user_id string, event_name string").options(header=True, **READ_TEXT)
    assert {(r.id, r.user_id) for r in back.csv(f"{scratch}/report").collect()} == set(enumerate(AWKWARD))
    events.write.options(header=True, **KEEP_TEXT).csv(f"{scratch}/events.csv")
    loaded = snapshots_csv.load_snapshot(spark, f"{scratch}/events.csv", schemas.USER_EVENTS)
    assert loaded.exceptAll(events).count() == 0 and loaded.count() == len(AWKWARD)


def test_a_body_is_exactly_one_document(spark):
    good = ['{"a": 1}', ' [1, 2] ', '"x"']
    bad = ['{"a": 1}] garbage', '{"a": 1} x', '{"a": 1}, {"b": 2}', '{"a"', "", None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    parsed = with_document(rows, "body", "doc").select("body", F.col("doc").isNotNull().alias("ok")).collect()
    assert {r.body for r in parsed if r.ok} == set(good)


def test_numbers_and_times_end_where_the_text_ends(spark):
    row = spark.range(1).select(
        parse_price(F.lit("99\n")).alias("price"),
        has_quote_time_shape(F.lit("2024-07-15T08:00:00Z\n")).alias("broken"),
        has_quote_time_shape(F.lit("2024-07-15T08:00:60Z")).alias("leap"),
        has_quote_time_shape(F.lit("2024-07-15T08:00:59Z")).alias("good"),
        quote_instant(F.lit("2024-07-15T20:00:00+19:00")).cast("long").alias("far"),
        quote_instant(F.lit("2024-07-14T19:30:00-0530")).cast("long").alias("west"),
        quote_instant(F.lit("2024-07-15T01:00:00Z")).cast("long").alias("utc"),
    ).first()
    assert (row.price, row.broken, row.leap, row.good) == (None, False, False, True)
    assert row.far == row.west == row.utc


def test_subtype_rules_report_a_seeded_violation(spark):
    typed = "type string"
    deposits = spark.createDataFrame([("deposit",), ("withdrawal",), (None,)], typed)
    withdrawals = spark.createDataFrame([("withdrawal",), ("deposit",), ("deposit",)], typed)
    logins = spark.createDataFrame([("login",), ("logout",)], "event_name string")
    found = audits.subtype_rule_audit(deposits, withdrawals, logins).collect()
    assert {r.table_name: r.violations for r in found} == {"deposit": 1, "withdrawal": 2, "login_event": 1}


def test_ad_hoc_sql_binds_parameters_and_leaves_views_alone(spark, scratch):
    spark.range(3).createOrReplaceTempView("deposit")
    sql = "SELECT count(*) AS n FROM deposit WHERE currency_code = :code"
    found = warehouse_refresh.ad_hoc_sql_report(spark, f"{data_dir()}/sf0.001", sql, out=f"{scratch}/out", args={"code": "mxn"})
    want = spark.read.parquet(f"{data_dir()}/sf0.001/deposits.parquet").where("currency = 'mxn'").count()
    assert found.first().n == want > 0
    assert spark.table("deposit").columns == ["id"]
    spark.catalog.dropTempView("deposit")
