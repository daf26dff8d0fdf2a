"""Polling the exchange's public endpoints and landing each raw response as a table row.

A poll plan is a DataFrame with one row per request: ``poll_id`` (a unique number), ``book`` and
``endpoint`` (``ticker`` or ``order_book``). ``land_responses`` spreads the plan over the executors
with ``mapInPandas``; each task calls the caller-supplied fetcher for its rows and returns the raw
body text with the book asked for and the arrival time. Nothing is parsed at this stage, so a
landed response can always be replayed through the pricing jobs, in batch or as a stream.

A fetcher is any picklable callable ``fetch(poll: dict) -> str | None`` returning the body text.
``HttpFetcher`` calls a base URL supplied by the caller; there is no default endpoint.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spreadledger import schemas

Fetcher = Callable[[dict], "str | None"]

LANDED = StructType([*schemas.FEED_RESPONSE.fields, StructField("endpoint", StringType())])

ENDPOINT_PATHS = {"ticker": "ticker", "order_book": "order_book"}


class HttpFetcher:
    """GETs ``{base_url}/{endpoint}/?book={book}``; a failed request lands as a NULL body."""

    def __init__(self, base_url: str, timeout: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, poll: dict) -> str | None:
        query = urllib.parse.urlencode({"book": poll["book"]})
        url = f"{self.base_url}/{ENDPOINT_PATHS[poll['endpoint']]}/?{query}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.read().decode("utf-8", errors="replace")
        except OSError:
            return None


def poll_plan(spark, books: list[str], endpoints: list[str], polls_per_book: int, first_id: int = 0) -> DataFrame:
    """One row per request: every book and endpoint, ``polls_per_book`` rounds, numbered from ``first_id``."""
    n_books, n_endpoints = len(books), len(endpoints)
    seq = F.col("id")
    book = F.element_at(F.array(*[F.lit(b) for b in books]), (seq % n_books + 1).cast("int"))
    endpoint = F.element_at(
        F.array(*[F.lit(e) for e in endpoints]), (F.floor(seq / n_books) % n_endpoints + 1).cast("int")
    )
    return spark.range(polls_per_book * n_books * n_endpoints).select(
        (F.lit(first_id) + seq).alias("poll_id"),
        book.alias("book"),
        endpoint.alias("endpoint"),
        F.floor(seq / (n_books * n_endpoints)).alias("round"),
    )


def land_responses(plan: DataFrame, fetch: Fetcher) -> DataFrame:
    """Fetch every planned request on the executors; returns the landed-response schema plus endpoint."""
    out_schema = "response_id long, requested_book string, received_at timestamp, body string, endpoint string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            polls = batch.to_dict("records")
            bodies, arrived = [], []
            for poll in polls:
                bodies.append(fetch(poll))
                arrived.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(
                {
                    "response_id": batch["poll_id"].astype("int64"),
                    "requested_book": batch["book"],
                    "received_at": pd.Series(arrived, dtype="datetime64[us, UTC]"),
                    "body": bodies,
                    "endpoint": batch["endpoint"],
                }
            )

    return plan.mapInPandas(run, out_schema)


def write_landed(landed: DataFrame, landing_dir: str) -> None:
    """Append landed responses under ``endpoint=`` folders, one table per endpoint."""
    landed.select(*schemas.FEED_RESPONSE.fieldNames(), "endpoint").write.mode("append").partitionBy("endpoint").parquet(
        landing_dir
    )


def not_landed(plan: DataFrame, landing_dir: str) -> DataFrame:
    """The polls of ``plan`` whose answers are not in the landing folder yet, so that a job can run again."""
    try:
        landed = read_landed(plan.sparkSession, landing_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return plan
    return plan.join(landed.select(F.col("response_id").alias("poll_id"), "endpoint"), ["poll_id", "endpoint"], "left_anti")


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(landing_dir)


def stream_landed(spark: SparkSession, landing_dir: str, endpoint: str = "ticker") -> DataFrame:
    """The answers of one endpoint as a stream of landed files.

    The folder is read from its root, so that only committed files count where a stream fills it.
    """
    return spark.readStream.schema(LANDED).parquet(landing_dir).where(F.col("endpoint") == endpoint).drop("endpoint")


# Fetching runs in executor Python workers; shipping this module by value means the workers need
# only PySpark and pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
