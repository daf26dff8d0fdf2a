"""The normalized exchange model: dimensions, facts, parent views and surrogate ids.

Facts keep every staging row (repeats, orphan users and NULL users included) and add
``event_date`` so they can be stored partitioned by day. Dimensions come from distinct values; a
dimension key can never be NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.functions.days import calendar_date, ntz

TRANSACTION_COLUMNS = ["event_timestamp", "user_id", "amount", "currency_code", "tx_status_code", "type"]
EVENT_COLUMNS = ["event_timestamp", "user_id", "event_name"]
LOGIN = "login"


def known_users(users: DataFrame) -> DataFrame:
    """User snapshot rows that name a user; the empty record is dropped, repeats are kept."""
    return users.where(F.col("user_id").isNotNull()).select("user_id")


def user_dimension(users: DataFrame) -> DataFrame:
    """Each distinct known user id once. Users seen only in facts are not added."""
    return known_users(users).distinct()


def no_nulls_in(df: DataFrame, column: str) -> Column:
    """A predicate that is true when ``column`` holds no NULL anywhere in ``df``.

    It is an uncorrelated scalar subquery: Spark runs the pushed-down ``IS NULL`` count once and
    folds the answer into the outer filter, with no join and nothing collected by the caller.
    """
    nulls = df.where(F.col(column).isNull()).select(F.count(F.lit(1)))
    return nulls.scalar() == F.lit(0)


def _code_dimension(deposits: DataFrame, withdrawals: DataFrame, source: str, code: str) -> DataFrame:
    values = deposits.select(F.col(source).alias(code)).unionByName(withdrawals.select(F.col(source).alias(code)))
    failure = F.raise_error(F.lit(f"A NULL {source} cannot be a key of its dimension.")).cast("boolean")
    return values.distinct().where(F.when(no_nulls_in(values, code), F.lit(True)).otherwise(failure))


def currency_dimension(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Distinct currencies of deposits and withdrawals, exact text.

    A NULL currency cannot be a dimension key, so its presence fails whatever reads the result.
    """
    return _code_dimension(deposits, withdrawals, "currency", "currency_code")


def status_dimension(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Distinct transaction statuses of deposits and withdrawals, exact text; fails if any is NULL."""
    return _code_dimension(deposits, withdrawals, "tx_status", "tx_status_code")


def deposit_fact(deposits: DataFrame) -> DataFrame:
    return deposits.select(
        "event_timestamp",
        "user_id",
        "amount",
        F.col("currency").alias("currency_code"),
        F.col("tx_status").alias("tx_status_code"),
        F.lit("deposit").alias("type"),
        calendar_date().alias("event_date"),
    )


def withdrawal_fact(withdrawals: DataFrame) -> DataFrame:
    return withdrawals.select(
        "event_timestamp",
        "user_id",
        "amount",
        F.col("currency").alias("currency_code"),
        F.col("tx_status").alias("tx_status_code"),
        F.lit("withdrawal").alias("type"),
        "interface",
        calendar_date().alias("event_date"),
    )


def event_fact(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS, calendar_date().alias("event_date"))


def login_fact(events: DataFrame) -> DataFrame:
    """Events named exactly 'login'; 'Login', 'login ' and NULL are other events."""
    return event_fact(events).where(F.col("event_name") == F.lit(LOGIN))


def all_transactions(deposits_fact: DataFrame, withdrawals_fact: DataFrame) -> DataFrame:
    """The transaction parent: both facts on their shared columns, repeats kept."""
    return deposits_fact.select(*TRANSACTION_COLUMNS).unionByName(withdrawals_fact.select(*TRANSACTION_COLUMNS))


def all_events(events_fact: DataFrame, logins_fact: DataFrame) -> DataFrame:
    """The event parent: every event, then every login a second time, as the parent returns them."""
    return events_fact.select(*EVENT_COLUMNS).unionByName(logins_fact.select(*EVENT_COLUMNS))


FAR_DATE = dt.date(9999, 12, 31)
FAR_SECOND = dt.datetime(9999, 12, 31, 23, 59, 59)
FAR_CLOCK = 24 * 3600
LAST_BLOCK = 2**62


def with_dense_ids(
    df: DataFrame,
    leading: list[str],
    ts: str,
    source_id: str,
    rest: list[str],
    id_column: str = "id",
    block_bits: int = 20,
    hot_rows: int = 100_000,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Number rows densely from 1 in the order (leading, ts, source_id, *rest), NULLs last.

    The ids are a global rank, computed without a single-partition sort:

    - Exact copies are collapsed first (a partial-then-final count), so a row repeated many times
      is ranked once and later expanded into a consecutive range of ids.
    - Rows fall into buckets that follow the order: one per (leading, day of ``ts``), and for rows
      without a time one per block of 2**block_bits source ids. A bucket holding more than
      ``hot_rows`` rows is split by second, and a second that still does by exact time and source
      id block. So there are few buckets, and the lists of them are small beside the rows.
    - Bucket sizes come from aggregates; a running sum over days (a few thousand rows) and, per
      day, over its buckets gives each bucket's offset, and a running sum of copies inside the
      bucket gives each row's first id.
    - Ids are given where the rows are ranked. Only rows with more than ``chunk_rows`` copies are
      cut into chunks of that size, which are spread over tasks and expanded there.

    Copies are interchangeable, so the output is the same on every run and under any partitioning.
    """
    order = [F.col(c).asc_nulls_last() for c in [*leading, ts, source_id, *rest]]
    columns = df.columns
    time = F.col(ts)
    id_block = F.coalesce(F.shiftright(F.col(source_id), block_bits), F.lit(LAST_BLOCK))
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = copies.select(
        "*",
        F.coalesce(F.to_date(time), F.lit(FAR_DATE)).alias("_day"),
        # The far date can also be a row's own.
        time.isNull().alias("_untimed"),
        F.when(time.isNull(), id_block).otherwise(F.lit(0).cast("long")).alias("_block"),
    )
    day_key = [*leading, "_day"]
    bucket_key = [*day_key, "_untimed", "_block"]
    # From the clock fields: truncating a time without a zone would go through the session's.
    second = F.coalesce(F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time), F.lit(FAR_CLOCK))
    splits = [
        {"_second": (second, F.lit(FAR_CLOCK))},
        {"_time": (F.coalesce(time, ntz(FAR_SECOND)), ntz(FAR_SECOND)), "_id_block": (id_block, F.lit(0).cast("long"))},
    ]
    sizes = placed.groupBy(*bucket_key).agg(F.sum("_copies").alias("_rows"))
    for split in splits:
        whole = {name: unsplit for name, (_, unsplit) in split.items()}
        # At most one hot bucket per ``hot_rows`` rows: broadcast, so that the rows are not shuffled for it.
        hot = F.broadcast(sizes.where(F.col("_rows") > hot_rows).select(*bucket_key, F.lit(True).alias("_hot")))
        parts = placed.join(hot, bucket_key).withColumns({name: value for name, (value, _) in split.items()})
        placed = placed.join(hot, bucket_key, "left").withColumns(
            {name: F.when(F.col("_hot"), value).otherwise(unsplit) for name, (value, unsplit) in split.items()}
        ).drop("_hot")
        bucket_key = [*bucket_key, *split]
        sizes = sizes.where(F.col("_rows") <= hot_rows).withColumns(whole).unionByName(
            parts.groupBy(*bucket_key).agg(F.sum("_copies").alias("_rows"))
        )
    day_sizes = sizes.groupBy(*day_key).agg(F.sum("_rows").alias("_day_rows"))
    every_day = Window.orderBy(*day_key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_offsets = day_sizes.select(*day_key, (F.sum("_day_rows").over(every_day) - F.col("_day_rows")).alias("_day_offset"))
    within_day = Window.partitionBy(*day_key).orderBy(*bucket_key[len(day_key):]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = sizes.select(*bucket_key, (F.sum("_rows").over(within_day) - F.col("_rows")).alias("_offset")).join(
        day_offsets, day_key
    )
    in_bucket = Window.partitionBy(*bucket_key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def ranked(rows: DataFrame) -> DataFrame:
        earlier = rows.withColumn("_earlier", F.sum("_copies").over(in_bucket) - F.col("_copies"))
        first = F.col("_day_offset") + F.col("_offset") + F.col("_earlier") + F.lit(1)
        return earlier.join(offsets, bucket_key).select(*columns, "_copies", first.alias("_first"))

    def numbered(rows: DataFrame, start: Column, end: Column) -> DataFrame:
        return rows.select(*columns, F.explode(F.sequence(start, end)).alias(id_column))

    after = F.col("_first") + F.col("_copies")
    usual = ranked(placed).where(F.col("_copies") <= chunk_rows)
    # Only the few buckets that are larger than a chunk can hold such a row; the others are not ranked again.
    large = F.broadcast(sizes.where(F.col("_rows") > chunk_rows).select(*bucket_key))
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / F.lit(chunk_rows)).cast("long"))
    spread = (
        ranked(placed.join(large, bucket_key, "left_semi"))
        .where(F.col("_copies") > chunk_rows)
        .select("*", F.explode(chunks).alias("_chunk"))
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_first", "_chunk")
    )
    start = F.col("_first") + F.col("_chunk") * F.lit(chunk_rows)
    return numbered(usual, F.col("_first"), after - 1).unionByName(
        numbered(spread, start, F.least(start + F.lit(chunk_rows), after) - 1)
    )


def transaction_surrogate_ids(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Dense ids from one shared sequence: every deposit first, then every withdrawal.

    Within each table rows are ordered by time, source id, user, amount, currency, status and
    interface, ascending with NULLs last; text compares by code point.
    """
    dep = deposits.select(
        F.lit(0).alias("_table"),
        F.col("id").alias("_source_id"),
        "event_timestamp",
        "user_id",
        "amount",
        F.col("currency").alias("currency_code"),
        F.col("tx_status").alias("tx_status_code"),
        F.lit("deposit").alias("type"),
        F.lit(None).cast("string").alias("interface"),
    )
    wd = withdrawals.select(
        F.lit(1).alias("_table"),
        F.col("id").alias("_source_id"),
        "event_timestamp",
        "user_id",
        "amount",
        F.col("currency").alias("currency_code"),
        F.col("tx_status").alias("tx_status_code"),
        F.lit("withdrawal").alias("type"),
        "interface",
    )
    numbered = with_dense_ids(
        dep.unionByName(wd),
        ["_table"],
        "event_timestamp",
        "_source_id",
        ["user_id", "amount", "currency_code", "tx_status_code", "interface"],
    )
    return numbered.select(
        "id", "event_timestamp", "user_id", "amount", "currency_code", "tx_status_code", "type", "interface"
    )


def event_surrogate_ids(events: DataFrame) -> DataFrame:
    """Dense ids from the shared event sequence: every event first, then every login again."""
    base = events.select(F.col("id").alias("_source_id"), *EVENT_COLUMNS)
    rows = base.select(F.lit(0).alias("_table"), F.lit("event").alias("event_table"), "*").unionByName(
        base.where(F.col("event_name") == F.lit(LOGIN)).select(
            F.lit(1).alias("_table"), F.lit("login_event").alias("event_table"), "*"
        )
    )
    numbered = with_dense_ids(rows, ["_table"], "event_timestamp", "_source_id", ["user_id", "event_name"])
    return numbered.select("id", "event_table", *EVENT_COLUMNS)
