"""CSV input and output: positional snapshot loads and report exports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spreadledger import schemas
from spreadledger.sinks.report_csv import current_reports, export_report, export_reports
from spreadledger.sources import snapshots_csv

T = dt.datetime


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_fields_bind_by_position_and_keep_odd_values(spark, scratch):
    # Made-up rows for the test; the header names are deliberately wrong, since fields bind by position.
    path = write_text(
        f"{scratch}/deposits.csv",
        "a,b,c,d,e,f\n"
        '1,2020-08-20 23:30:00-06,"",1.5,mxn,complete\n'
        "2,,,,,\n"
        '3,2020-08-20 10:00:00.123456,"Ünï cödé ",-2,MXN,COMPLETE\n'
        "3,2020-08-20 10:00:00.123456,abc,1e-9,mxn,failed\n",
    )
    rows = snapshots_csv.load_snapshot(spark, path, schemas.DEPOSITS).orderBy("id", "amount").collect()
    assert rows[0].event_timestamp == T(2020, 8, 20, 23, 30) and rows[0].user_id == ""
    assert rows[1].event_timestamp is None and rows[1].user_id is None and rows[1].amount is None
    assert rows[2].event_timestamp == T(2020, 8, 20, 10, 0, 0, 123456) and rows[2].user_id == "Ünï cödé "
    assert rows[3].amount == 1e-9


def test_a_bad_value_fails_the_file(spark, scratch):
    path = write_text(f"{scratch}/withdrawals.csv", "id,t,u,a,i,c,s\nx1,2020-08-20 10:00:00,u,1,app,mxn,complete\n")
    with pytest.raises(PySparkException):
        snapshots_csv.load_snapshot(spark, path, schemas.WITHDRAWALS).collect()


def test_round_trip_of_a_snapshot_table(spark, tables_root, scratch):
    source = spark.read.parquet(f"{tables_root}/odd/deposits.parquet")
    source.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        f"{scratch}/deposits.csv"
    )
    loaded = snapshots_csv.load_snapshot(spark, f"{scratch}/deposits.csv", schemas.DEPOSITS)
    assert loaded.exceptAll(source).count() == 0 and source.exceptAll(loaded).count() == 0


def _lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(part, encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    return lines


def test_export_keeps_header_nulls_and_microseconds(spark, scratch):
    empty = spark.createDataFrame([], "user_id string, login_count bigint")
    assert export_report(empty, f"{scratch}/empty") == 0
    assert _lines(f"{scratch}/empty") == ["user_id,login_count"]

    null_total = spark.range(1).select(F.lit(None).cast("double").alias("total_amount_deposited"))
    assert export_report(null_total, f"{scratch}/null") == 1
    back = spark.read.option("header", True).csv(f"{scratch}/null").collect()
    assert len(back) == 1 and back[0][0] in (None, "")
    for part in glob.glob(f"{scratch}/null/part-*.csv"):
        with open(part, encoding="utf-8") as handle:
            assert handle.readline().strip() == "total_amount_deposited"

    stamps = spark.createDataFrame([("a", T(2020, 8, 21, 0, 0, 0, 1))], "user_id string, last_login timestamp_ntz").coalesce(1)
    export_report(stamps, f"{scratch}/stamps")
    assert _lines(f"{scratch}/stamps") == ["user_id,last_login", "a,2020-08-21 00:00:00.000001"]


def test_each_export_run_replaces_the_current_set(spark, scratch):
    first = spark.createDataFrame([("a", 1)], "user_id string, login_count bigint").coalesce(1)
    second = spark.createDataFrame([("b", 2), ("c", 3)], "user_id string, login_count bigint").coalesce(1)
    assert export_reports({"query5": first}, f"{scratch}/out") == {"query5": 1}
    earlier = current_reports(spark, f"{scratch}/out")
    assert export_reports({"query5": second}, f"{scratch}/out") == {"query5": 2}
    now = current_reports(spark, f"{scratch}/out")
    assert now != earlier
    assert _lines(f"{now}/query5") == ["user_id,login_count", "b,2", "c,3"]
    assert _lines(f"{earlier}/query5") == ["user_id,login_count", "a,1"]


def test_profile_infers_types_per_dataset(spark, scratch):
    write_text(f"{scratch}/folder/deposits.csv", "id,event_timestamp,user_id,amount\n1,2020-08-20 10:00:00,ab12,1.5\n")
    write_text(f"{scratch}/folder/users.csv", "user_id\nab12\n")
    profile, preview = snapshots_csv.profile_csv_folder(spark, f"{scratch}/folder")
    types = {(r.dataset, r.column_name): r.inferred_type for r in profile.collect()}
    assert types[("deposits", "id")] in {"int", "bigint"}
    assert types[("deposits", "event_timestamp")].startswith("timestamp")
    assert types[("deposits", "amount")] == "double"
    assert types[("users", "user_id")] == "string"
    assert preview.count() == 2


def test_profile_of_a_folder_without_datasets_is_empty(spark, scratch):
    write_text(f"{scratch}/folder/notes.txt", "not a dataset\n")
    profile, preview = snapshots_csv.profile_csv_folder(spark, f"{scratch}/folder")
    assert profile.collect() == preview.collect() == []


def test_bad_lines_are_set_apart_whole(spark, scratch):
    # Made-up rows for the test; the header names are deliberately wrong, and some lines are faulty.
    good = ['1,2020-08-20 23:30:00-06,"",1.5,mxn,complete', '2,,,,,', '3,2020-08-20 10:00:00,"a, ""b""\\ ",-2,MXN,x ']
    bad = {
        '4,2021-02-30 10:00:00,"u",n/a,mxn,x': "event_timestamp",
        "5,2021-02-03 10:00:00,u,n/a,mxn,x": "amount",
        "x6,,,,,": "id",
        "7,2021-02-03 10:00:00,u,1,mxn": None,
        "8,2021-02-03 10:00:00,u,1,mxn,x,y": None,
        "9\u0001z,,,,,": "id",
    }
    header = "a,b,c,d,e,f"
    write_text(f"{scratch}/deposits.csv/1.csv", "\n".join([header, *good, *list(bad)[:3]]) + "\n")
    write_text(f"{scratch}/deposits.csv/2.csv", "\r\n".join([header, *list(bad)[3:]]))
    write_text(f"{scratch}/good.csv", "\n".join([header, *good]))
    write_text(f"{scratch}/users.csv", 'user_id\nab12\n\n""\na,b\n')
    sound, rejected = snapshots_csv.split_snapshot(spark, f"{scratch}/deposits.csv", schemas.DEPOSITS)
    strict = snapshots_csv.load_snapshot(spark, f"{scratch}/good.csv", schemas.DEPOSITS)
    assert sound.schema == strict.schema
    assert sorted(sound.collect(), key=repr) == sorted(strict.collect(), key=repr)
    assert {r.line: r.column_name for r in rejected.collect()} == bad
    with pytest.raises(PySparkException):
        snapshots_csv.load_snapshot(spark, f"{scratch}/deposits.csv", schemas.DEPOSITS).collect()

    paths = {"deposits": f"{scratch}/deposits.csv", "user_snapshot": f"{scratch}/users.csv"}
    apart = snapshots_csv.stage_sound_rows(spark, paths, f"{scratch}/staging").collect()
    assert {r.line: r.id for r in apart} == dict(zip(bad, (4, 5, None, 7, 8, None), strict=True)) | {"a,b": None}
    users = spark.read.parquet(f"{scratch}/staging/user_snapshot").collect()
    assert sorted(r.user_id or repr(r.user_id) for r in users) == ["''", "None", "ab12"]
