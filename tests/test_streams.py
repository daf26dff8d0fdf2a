"""Streaming queries: equal to batch, no duplicates after a restart, alerts reach the sender."""

from __future__ import annotations

import json
import os
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from spreadledger import schemas
from spreadledger.plans import market_jobs
from spreadledger.sources import tables
from spreadledger.streaming import  monitor


def _land(spark, tables_dir: str, folder: str, ids: tuple[int, int] | None = None) -> None:
    """Copy some landed ticker responses into ``folder`` as a new file, as a poller would."""
    rows = tables.ticker_responses(spark, tables_dir)
    if ids:
        rows = rows.where(F.col("response_id").between(*ids))
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_and_restart_adds_nothing(spark, tables_root, scratch):
    sf = f"{tables_root}/sf0.01"
    landing = f"{scratch}/landing/ticker_responses.parquet"
    bounds = tables.ticker_responses(spark, sf).agg(F.min("response_id"), F.max("response_id")).first()
    middle = (bounds[0] + bounds[1]) // 2
    _land(spark, sf, landing, (bounds[0], middle))

    def drain():
        assessed = monitor.assessed_quotes(tables.stream_ticker_responses(spark, f"{scratch}/landing"))
        monitor.wait_all([monitor.start_spread_stream(assessed, f"{scratch}/out", f"{scratch}/progress")])

    drain()
    drain()
    _land(spark, sf, landing, (middle + 1, bounds[1]))
    drain()
    streamed = spark.read.parquet(f"{scratch}/out")
    batch = market_jobs.ticker_spreads(spark, sf)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


class RecordingSender:
    """Records messages in a file per executor task; stands in for a chat webhook in tests."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, key: str, body: dict) -> bool:
        with open(os.path.join(self.folder, f"{key}.json"), "w") as handle:
            json.dump(body, handle)
        return True


class FailingSender:
    def __call__(self, key: str, body: dict) -> bool:
        raise ConnectionError("receiver is down")


# The senders run in executor Python workers, which cannot import this test module by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _post(spark, folder: str, ids: range) -> None:
    """Made-up submissions; every fourth has a time that names no folder."""
    bodies = [
        json.dumps({"orderbook_timestamp": "soon" if i % 4 == 0 else "2024-07-15T08:23:30Z", "book": "btc_mxn",
                    "bid": 1.0, "ask": 2.0, "spread": float(i)})
        for i in ids
    ]
    rows = pd.DataFrame({"submission_id": list(ids), "received_at": pd.Timestamp("2024-07-15", tz="UTC"), "body": bodies})
    spark.createDataFrame(rows, schemas.SPREAD_SUBMISSION).write.mode("append").parquet(folder)


def test_one_landed_file_is_priced_by_several_tasks(spark, scratch):
    landed = f"{scratch}/landing/ticker_responses.parquet"
    payload = {"book": "btc_mxn", "created_at": "2024-07-01T08:00:00+00:00", "bid": "90", "ask": "100"}  # made up
    body = json.dumps({"success": True, "payload": payload})

    def files_after(ids: range) -> set[str]:
        rows = spark.range(ids.start, ids.stop, ids.step, 1).select(
            F.col("id").alias("response_id"), F.lit("btc_mxn").alias("requested_book"),
            F.lit("2024-07-01").cast("timestamp").alias("received_at"), F.lit(body).alias("body"),
        )
        rows.write.mode("append").parquet(landed)
        monitor.price_once(tables.stream_ticker_responses(spark, f"{scratch}/landing"), scratch)
        return set(monitor.read_priced(spark, scratch).inputFiles())

    many = files_after(range(0, 40 * monitor.IDS_PER_TASK, monitor.IDS_PER_TASK // 10))
    assert len(many) > 1
    few = files_after(range(50 * monitor.IDS_PER_TASK, 50 * monitor.IDS_PER_TASK + 100))
    assert len(few - many) == 1
    assert monitor.read_priced(spark, scratch).count() == 500
