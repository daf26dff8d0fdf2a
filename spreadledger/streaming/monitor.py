"""Structured Streaming queries of the spread monitor.

Landed responses are read as a file stream, so any poll can be replayed and every query keeps its
own progress in a checkpoint folder: a restart resumes after the last committed batch. The
transformations are the batch operators of ``spreadledger.operators.market`` unchanged.

Queries:

- ``price_once``: every response with its spread or reject reason, in a table that the archive and
  the alerts read as a stream, so that a body is parsed once however many outputs there are.
- ``start_spread_stream``: accepted spreads of the configured books into a Parquet sink.
- ``start_spread_archive``: accepted spreads into the partitioned CSV archive (file sink,
  exactly once), with a trigger every ten minutes by default.
- ``start_alert_stream``: spreads above the threshold, sent as they arrive through a caller-supplied
  sender and logged per batch; it does not wait for the archive.
- ``start_spread_stats``: hourly statistics per book, a stateful aggregate without a watermark so
  late quotes still count; its state is one row per book and hour, and each batch appends the
  hours it changed to a log that ``read_spread_stats`` resolves.
- ``start_first_received``: repeated polls of a quote reduced to the first received; its state is
  one row per distinct quote.

Outputs are only ever appended: file sinks commit exactly once, and the logs written from
``foreachBatch`` are keyed by batch id so that readers drop a replayed batch's repeats.

The archive and the stats are stateless or keyed by small keys; nothing in these queries collects
data on the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spreadledger.operators import market
from spreadledger.sinks.alerts import Sender, deliver
from spreadledger.sinks.archive import IDS_PER_FILE, archive_layout, archive_rows, streamed_archive_rows
from spreadledger.sinks.csv_text import KEEP_TEXT

ARCHIVE_EVERY = "10 minutes"


@dataclass(frozen=True)
class Trigger:
    """How often a query runs: ``available_now`` drains what has landed and stops."""

    available_now: bool = False
    every: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.every:
            return writer.trigger(processingTime=self.every)
        return writer


DRAIN = Trigger(available_now=True)


#: Landing numbers whose responses are priced by one task.
IDS_PER_TASK = 10_000


def dealt_out(responses: DataFrame, ids_per_task: int = IDS_PER_TASK) -> DataFrame:
    """The responses in blocks of landing numbers, spread over all tasks.

    A landed file is read by as few tasks as it has row groups, and one row group can hold millions of
    short responses. A small batch stays within a few blocks, so it does not end up in many small files.
    """
    n = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col("response_id")
    return responses.repartition(n, number - number % F.lit(ids_per_task))


def assessed_quotes(responses: DataFrame, books=None) -> DataFrame:
    """Every response (of the configured books, when given) with its spread or reject reason."""
    rows = responses if books is None else market.for_books(responses, books)
    return market.assess_ticker_responses(dealt_out(rows))


def _accepted(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reject_reason").isNull())


def share_once(rows: DataFrame, folder: str, apart: str, trigger: Trigger = DRAIN) -> tuple[StreamingQuery, DataFrame]:
    """Write a stream to a table that several queries read; returns the writing query and the table as a stream.

    The boolean column ``apart`` becomes the table's folders. Readers see committed files only, each
    row once, also after a restart. With a draining trigger the table is complete on return, and
    grows no more while its readers drain it: all of them see the same rows.
    """
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/rows").partitionBy(apart)
    query = trigger.apply(writer.option("checkpointLocation", f"{folder}/progress")).start()
    if trigger.available_now:
        wait_all([query])
    return query, rows.sparkSession.readStream.schema(rows.schema).parquet(f"{folder}/rows")


def price_once(
    responses: DataFrame, run: str, books=None, trigger: Trigger = DRAIN
) -> tuple[StreamingQuery, DataFrame]:
    """Price the responses into a table under ``run``; rejected ones lie in a folder of their own."""
    assessed = assessed_quotes(responses, books).withColumn("accepted", F.col("reject_reason").isNull())
    return share_once(assessed, f"{run}/priced", "accepted", trigger)


def read_priced(spark: SparkSession, run: str, threshold: float = market.DEFAULT_THRESHOLD) -> DataFrame:
    """Accepted spreads that ``price_once`` wrote under ``run``, each with its ``alerted`` flag."""
    fields = "response_id long, orderbook_timestamp string, book string, bid double, ask double, spread double, accepted boolean"
    priced = spark.read.schema(fields).parquet(f"{run}/priced/rows").where("accepted")
    alerted = F.coalesce(F.col("spread") > F.lit(float(threshold)), F.lit(False))
    return priced.select(*market.SPREAD_COLUMNS, alerted.alias("alerted"))


def read_rejected(spark: SparkSession, run: str) -> DataFrame:
    """Responses that ``price_once`` rejected under ``run``, with their reasons."""
    fields = "response_id long, requested_book string, received_at timestamp, reject_reason string, accepted boolean"
    return spark.read.schema(fields).parquet(f"{run}/priced/rows").where("not accepted").drop("accepted")


def start_spread_stream(assessed: DataFrame, out: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Accepted spreads into a Parquet file sink."""
    rows = _accepted(assessed).select(*market.SPREAD_COLUMNS)
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_archive(
    spreads: DataFrame, id_column: str, archive: str, checkpoint: str, trigger: Trigger,
    grain: str = "hour", by_book: bool = True, ids_per_file: int = IDS_PER_FILE,
) -> StreamingQuery:
    """Append a stream of spread records to the CSV archive, with a header in every file.

    A draining query first counts the new rows of each folder, with progress of its own, so that only
    busy folders get several files. One that keeps running archives what lands without counting it.
    """
    layout, sizes = archive_layout(grain, by_book), None
    if trigger.available_now:
        folder = f"{checkpoint}_sizes/run={uuid.uuid4().hex}"
        keys = archive_rows(spreads, grain, by_book).select(*layout)
        wait_all([start_batch_counts(keys, folder, f"{checkpoint}_sizes/progress", layout, trigger)])
        counted = spreads.sparkSession.read.schema(", ".join([*(f"{c} string" for c in layout), "rows long"]))
        sizes = counted.parquet(folder).groupBy(*layout).agg(F.sum("rows").alias("rows"))
    rows = streamed_archive_rows(spreads, id_column, grain, by_book, ids_per_file, sizes)
    writer = (
        rows.writeStream.format("csv")
        .options(header=True, **KEEP_TEXT)
        .option("path", archive)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*layout)
    )
    return trigger.apply(writer).start()


def start_spread_archive(assessed: DataFrame, archive: str, checkpoint: str,
                         trigger: Trigger = Trigger(every=ARCHIVE_EVERY), grain: str = "hour",
                         by_book: bool = True, ids_per_file: int = IDS_PER_FILE) -> StreamingQuery:
    """Accepted spreads appended to the CSV archive."""
    spreads = _accepted(assessed).select(*market.SPREAD_COLUMNS)
    return start_archive(spreads, "response_id", archive, checkpoint, trigger, grain, by_book, ids_per_file)


class _AlertBatch:
    """Sends one micro-batch of alerts from the executors and appends it to the log under its batch id.

    A replayed batch appends its rows again and may send its messages again, under the same keys;
    readers of the log keep one row per response.
    """

    def __init__(self, sender: Sender, log_dir: str):
        self.sender = sender
        self.log_dir = log_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sender = self.sender
        batch.persist()
        try:
            batch.select("response_id", "text").foreachPartition(lambda rows: deliver(rows, sender))
            batch.write.mode("append").parquet(f"{self.log_dir}/batch={batch_id}")
        finally:
            batch.unpersist()


def start_alert_stream(assessed: DataFrame, sender: Sender, log_dir: str, checkpoint: str,
                       threshold: float = market.DEFAULT_THRESHOLD, trigger: Trigger = DRAIN) -> StreamingQuery:
    """One message per accepted quote above the threshold, sent as its batch arrives."""
    alerts = market.alert_text(market.spread_alerts(_accepted(assessed), threshold))
    writer = alerts.writeStream.foreachBatch(_AlertBatch(sender, log_dir)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_alert_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per alerted response; a replayed batch's second copy of a row is dropped."""
    return spark.read.parquet(log_dir).select("response_id", "text").dropDuplicates(["response_id"])


class _AppendBatch:
    """Appends each micro-batch's changed rows to its own folder under ``log_dir``.

    Nothing is ever overwritten or removed; a replayed batch only repeats rows of its own batch id.
    """

    def __init__(self, log_dir: str):
        self.log_dir = log_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.log_dir}/batch={batch_id}")


class BatchCounts:
    """Writes how many rows each micro-batch has, per value of ``keys``, under a folder of this run.

    Only a batch that this run itself repeats is overwritten.
    """

    def __init__(self, folder: str, keys: list[str]):
        self.folder, self.keys = folder, keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")


def start_batch_counts(
    rows: DataFrame, folder: str, checkpoint: str, keys: list[str] | None = None, trigger: Trigger = DRAIN
) -> StreamingQuery:
    """Count the rows of a stream into the new ``folder``, which can be read even if none come."""
    keys = keys or []
    fields = [f for f in rows.schema.fields if f.name in keys] + [T.StructField("rows", T.LongType())]
    rows.sparkSession.createDataFrame([], T.StructType(fields)).write.parquet(f"{folder}/batch=-1")
    writer = rows.writeStream.foreachBatch(BatchCounts(folder, keys)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_spread_stats(assessed: DataFrame, log_dir: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Hourly spread statistics per book; each batch logs the hours it changed, late quotes included."""
    stats = market.spread_stats_by_book_hour(_accepted(assessed).select(*market.SPREAD_COLUMNS))
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(_AppendBatch(log_dir))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def read_spread_stats(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current statistics: for each book and hour, the row of the latest batch that changed it."""
    log = spark.read.parquet(log_dir)
    latest = F.max_by(F.struct("window_end", "quotes", "min_spread", "max_spread", "avg_spread"), "batch")
    return (
        log.groupBy("book", "window_start")
        .agg(latest.alias("_s"))
        .select("book", "window_start", "_s.window_end", "_s.quotes", "_s.min_spread", "_s.max_spread", "_s.avg_spread")
    )


def start_first_received(assessed: DataFrame, log_dir: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Per distinct quote, the earliest received response so far; each batch logs its changed quotes."""
    accepted = _accepted(assessed)
    best = accepted.groupBy(*market.QUOTE_IDENTITY).agg(
        F.min(F.struct("received_at", "response_id", "spread")).alias("_first")
    )
    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(_AppendBatch(log_dir))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def read_first_received(spark: SparkSession, log_dir: str) -> DataFrame:
    """The final deduplicated spreads: the smallest logged candidate of each quote."""
    log = spark.read.parquet(log_dir)
    return (
        log.groupBy(*market.QUOTE_IDENTITY)
        .agg(F.min("_first").alias("_first"))
        .select(
            F.col("_first.response_id").alias("response_id"),
            "orderbook_timestamp",
            "book",
            "bid",
            "ask",
            F.col("_first.spread").alias("spread"),
        )
    )


def wait_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for drained queries to finish; re-raises the first failure."""
    for q in queries:
        q.awaitTermination(timeout)
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
