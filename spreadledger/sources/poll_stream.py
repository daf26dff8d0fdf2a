"""A streaming source that polls the exchange's public endpoints, one partition per book and endpoint.

Each micro-batch covers the polling rounds that fell due since the previous one (one round every
``interval_seconds``); the executor task of a partition calls the fetcher once per round for its
book and endpoint. Offsets are round numbers, so the checkpointed progress says which rounds were
already landed. A live feed cannot be replayed, so a restarted batch polls again and may see newer
quotes: write this stream straight to a landing folder (``write_landed_stream``) and run pricing,
archiving and alerting from there, where replay is exact.

Fetchers are the same picklable callables as for ``sources.landing``: ``fetch(poll) -> str | None``
with ``poll`` holding ``poll_id``, ``book`` and ``endpoint``.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from spreadledger.sources.landing import Fetcher

SCHEMA = "response_id long, requested_book string, received_at timestamp, body string, endpoint string"


@dataclass
class PollPartition(InputPartition):
    book: str
    endpoint: str
    slot: int
    first_round: int
    first_polled: int
    end_round: int


class PollReader(DataSourceStreamReader):
    """Rounds of a live feed are numbered on the wall clock (seconds since the epoch over the
    interval), so a restarted query continues from its checkpointed round.

    A finite run numbers its rounds from 0 on; its first offset also holds the clock's round, which
    keeps the ids of different runs apart. Restarted, it polls what is left of its rounds.
    """

    def __init__(self, books, endpoints, interval, max_rounds, fetch, max_catch_up=10):
        self.max_catch_up = max_catch_up
        self.books = books
        self.endpoints = endpoints
        self.interval = interval
        self.max_rounds = max_rounds
        self.fetch = fetch

    def _now_round(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        now = self._now_round()
        return {"round": now} if self.max_rounds is None else {"round": 0, "clock": now}

    def latestOffset(self) -> dict:
        return {"round": self._now_round() + 1 if self.max_rounds is None else self.max_rounds}

    def partitions(self, start: dict, end: dict):
        """Every due round lands a row. A past quote cannot be fetched any more, so only the latest
        ``max_catch_up`` rounds are polled; earlier ones land with a NULL body, which shows the gap."""
        clock = start.get("clock", 0)
        first, last = clock + start["round"], clock + end["round"]
        polled = first if self.max_rounds is not None else max(first, last - self.max_catch_up)
        pairs = [(b, e) for e in self.endpoints for b in self.books]
        return [
            PollPartition(book, endpoint, slot, first, polled, last) for slot, (book, endpoint) in enumerate(pairs)
        ]

    def read(self, partition: PollPartition) -> Iterator[tuple]:
        slots = len(self.books) * len(self.endpoints)
        for round_no in range(partition.first_round, partition.end_round):
            poll_id = round_no * slots + partition.slot
            poll = {"poll_id": poll_id, "book": partition.book, "endpoint": partition.endpoint}
            body = self.fetch(poll) if round_no >= partition.first_polled else None
            yield (poll_id, partition.book, dt.datetime.now(dt.timezone.utc), body, partition.endpoint)

    def commit(self, end: dict) -> None:
        pass


def poll_source(fetch: Fetcher) -> type[DataSource]:
    """A data source class, named ``exchange_poll``, whose readers use ``fetch``.

    Options: ``books`` and ``endpoints`` (comma-separated), ``interval_seconds`` (default 1) and
    ``max_rounds`` (that many rounds are polled without waiting for the clock, restarts included, for
    dry runs; unset for a live feed) and ``max_catch_up_rounds`` (default 10).
    """

    class ExchangePoll(DataSource):
        @classmethod
        def name(cls) -> str:
            return "exchange_poll"

        def schema(self) -> str:
            return SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            books = [b.strip() for b in self.options["books"].split(",") if b.strip()]
            endpoints = [e.strip() for e in self.options.get("endpoints", "ticker").split(",") if e.strip()]
            max_rounds = self.options.get("max_rounds")
            return PollReader(
                books,
                endpoints,
                float(self.options.get("interval_seconds", "1")),
                int(max_rounds) if max_rounds else None,
                fetch,
                int(self.options.get("max_catch_up_rounds", "10")),
            )

    return ExchangePoll


def poll_stream(
    spark: SparkSession, fetch: Fetcher, books: list[str], endpoints=("ticker",), interval_seconds: float = 1.0,
    max_rounds: int | None = None, max_catch_up_rounds: int = 10,
) -> DataFrame:
    """A stream of landed-response rows polled from the exchange.

    When a batch comes late, the latest ``max_catch_up_rounds`` due rounds are polled and those
    before them land with a NULL body.
    """
    spark.dataSource.register(poll_source(fetch))
    reader = (
        spark.readStream.format("exchange_poll")
        .option("books", ",".join(books))
        .option("endpoints", ",".join(endpoints))
        .option("interval_seconds", str(interval_seconds))
        .option("max_catch_up_rounds", str(max_catch_up_rounds))
    )
    if max_rounds is not None:
        reader = reader.option("max_rounds", str(max_rounds))
    return reader.load()


def write_landed_stream(polled: DataFrame, landing_dir: str, checkpoint: str, trigger=None):
    """Land polled responses under ``endpoint=`` folders through an exactly-once file sink."""
    writer = (
        polled.writeStream.format("parquet")
        .partitionBy("endpoint")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint)
    )
    if trigger is not None:
        writer = trigger.apply(writer)
    return writer.start()


# Polling runs in executor Python workers; shipping this module by value means the workers need
# only PySpark, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
