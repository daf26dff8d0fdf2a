"""Pricing of polled quotes: acceptance, spreads, rejects, alerts and per-book summaries.

Every step up to the spread is a narrow projection of one landed response, so pricing never
shuffles and runs identically in batch and in a stream. A response is either accepted (one spread
record) or rejected with a reason; the two sets are disjoint and cover the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.functions.clock import clock_date, clock_parts, has_quote_time_shape, quote_instant
from spreadledger.functions.json_fields import json_levels, json_text
from spreadledger.functions.once import computed_once
from spreadledger.functions.prices import is_decimal_text, is_finite, parse_price, spread_percent
from spreadledger.sources.feeds import envelope, envelope_for_pricing

DEFAULT_THRESHOLD = 0.1  # percent: 0.1 means a spread of 0.1% of the ask
DEFAULT_BOOKS = ("btc_mxn", "usd_mxn")

AMOUNT = "decimal(36,18)"

SPREAD_COLUMNS = ["response_id", "orderbook_timestamp", "book", "bid", "ask", "spread"]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failed check, or NULL when every check passes; computed once per row."""
    reason = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        reason = F.when(~ok, F.lit(label)).otherwise(reason)
    return computed_once(reason)


def _price_ok(text: Column) -> Column:
    return is_decimal_text(text) & is_finite(text.try_cast("double"))


def unwrap_ticker_responses(raw: DataFrame) -> DataFrame:
    """Successful responses with an object payload: response_id and the payload fields as text."""
    doc = F.col("_doc")
    return (
        envelope(raw)
        .where(F.coalesce(F.col("success"), F.lit(False)) & F.col("_has_payload"))
        .select("response_id", *[json_text(doc, f"$.payload.{f}").alias(f) for f in ["book", "created_at", "bid", "ask"]])
    )


def assess_ticker_responses(raw: DataFrame) -> DataFrame:
    """Every response with its priced fields and ``reject_reason`` (NULL when accepted).

    Columns: response_id, requested_book, received_at, orderbook_timestamp, book, bid, ask, spread,
    reject_reason.
    """
    doc = F.col("_doc")
    quotes = envelope_for_pricing(raw, "book").select(
        "response_id",
        "requested_book",
        "received_at",
        "_doc",
        "success",
        "_has_payload",
        json_text(doc, "$.payload.book").alias("book"),
        json_text(doc, "$.payload.created_at").alias("orderbook_timestamp"),
        json_text(doc, "$.payload.bid").alias("_bid"),
        json_text(doc, "$.payload.ask").alias("_ask"),
    )
    bid = parse_price(F.col("_bid"))
    ask = parse_price(F.col("_ask"))
    reason = _first_failure(
        [
            (F.col("_doc").isNotNull(), "unreadable body"),
            (F.coalesce(F.col("success"), F.lit(False)), "not successful"),
            (F.col("_has_payload"), "missing payload"),
            (F.col("book").isNotNull(), "missing book"),
            (_price_ok(F.col("_bid")), "bad bid"),
            (_price_ok(F.col("_ask")), "bad ask"),
            (F.coalesce(ask != F.lit(0.0), F.lit(False)), "zero ask"),
            (has_quote_time_shape(F.col("orderbook_timestamp")), "bad timestamp"),
        ]
    )
    return quotes.select(
        "response_id",
        "requested_book",
        "received_at",
        "orderbook_timestamp",
        "book",
        bid.alias("bid"),
        ask.alias("ask"),
        spread_percent(bid, ask).alias("spread"),
        reason.alias("reject_reason"),
    )


def ticker_spreads(raw: DataFrame) -> DataFrame:
    """Accepted quotes: response_id, orderbook_timestamp (text as given), book, bid, ask, spread."""
    return accepted(assess_ticker_responses(raw))


def accepted(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reject_reason").isNull()).select(*SPREAD_COLUMNS)


def rejected(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reject_reason").isNotNull()).select("response_id", "requested_book", "reject_reason")


def quote_rejects(raw: DataFrame) -> DataFrame:
    """Responses that yield no spread record, with the first failed condition as the reason."""
    return rejected(assess_ticker_responses(raw))


def assess_order_books(raw: DataFrame) -> DataFrame:
    """Every order-book response priced from its best levels, with ``reject_reason``.

    The best ask is the lowest ask and the best bid the highest bid, compared as numbers (a text
    comparison would rank 10.5 below 9.5). All work is per row, over the level arrays.
    """
    return _assess_levels(raw).drop("_asks", "_bids")


def _assess_levels(raw: DataFrame) -> DataFrame:
    """The assessed order books with their price levels."""
    doc = F.col("_doc")
    books = envelope_for_pricing(raw, "asks").select(
        "response_id",
        "requested_book",
        "received_at",
        "_doc",
        "success",
        "_has_payload",
        json_text(doc, "$.payload.updated_at").alias("orderbook_timestamp"),
        json_levels(doc, "$.payload.asks").alias("_asks"),
        json_levels(doc, "$.payload.bids").alias("_bids"),
    )
    ask_prices = F.transform("_asks", lambda level: parse_price(level["price"]))
    bid_prices = F.transform("_bids", lambda level: parse_price(level["price"]))

    def all_priced(prices: Column) -> Column:
        return F.coalesce(~F.exists(prices, lambda p: p.isNull()), F.lit(False))

    def non_empty(levels: str) -> Column:
        return F.coalesce(F.size(levels) > 0, F.lit(False))

    ask = F.array_min(ask_prices)
    bid = F.array_max(bid_prices)
    book = F.get(F.col("_asks"), 0)["book"]
    reason = _first_failure(
        [
            (F.col("_doc").isNotNull(), "unreadable body"),
            (F.coalesce(F.col("success"), F.lit(False)), "not successful"),
            (F.col("_has_payload"), "missing payload"),
            (non_empty("_asks"), "no asks"),
            (non_empty("_bids"), "no bids"),
            (all_priced(ask_prices), "bad ask level"),
            (all_priced(bid_prices), "bad bid level"),
            (F.coalesce(ask != F.lit(0.0), F.lit(False)), "zero ask"),
            (book.isNotNull(), "missing book"),
            (has_quote_time_shape(F.col("orderbook_timestamp")), "bad timestamp"),
        ]
    )
    return books.select(
        "response_id",
        "requested_book",
        "received_at",
        "orderbook_timestamp",
        book.alias("book"),
        bid.alias("bid"),
        ask.alias("ask"),
        spread_percent(bid, ask).alias("spread"),
        reason.alias("reject_reason"),
        "_asks",
        "_bids",
    )


def order_book_spreads(raw: DataFrame) -> DataFrame:
    return accepted(assess_order_books(raw))


def order_book_fill_prices(raw: DataFrame, amount: float | str = 5) -> DataFrame:
    """The average price of buying (``fill_ask``) and of selling (``fill_bid``) ``amount`` at once.

    One row per accepted snapshot. Levels are used up from the best price on, the last one in part.
    Levels without a positive decimal amount count as empty. A side that holds less than ``amount``
    gives NULL. Amounts add exactly, to 18 decimal places.
    """
    return _assess_levels(raw).where(F.col("reject_reason").isNull()).select(
        "response_id",
        "book",
        _fill_price("_asks", amount, lowest_first=True).alias("fill_ask"),
        _fill_price("_bids", amount, lowest_first=False).alias("fill_bid"),
    )


def _fill_price(levels: str, amount: float | str, lowest_first: bool) -> Column:
    wanted = F.lit(str(amount)).cast(AMOUNT)

    def offer(level: Column) -> Column:
        size = parse_price(level["amount"])
        # Far more than is wanted may not fit the decimal type, and serves no better than enough.
        held = F.when(size > F.lit(2.0 * float(amount)), wanted).otherwise(
            F.when(size > 0, level["amount"].try_cast(AMOUNT))
        )
        return F.struct(parse_price(level["price"]).alias("price"), held.alias("held"))

    offers = F.filter(F.transform(levels, offer), lambda o: o["held"] > 0)

    def take(state: Column, o: Column) -> Column:
        taken = F.least(state["open"], o["held"])
        return F.struct(
            (state["open"] - taken).cast(AMOUNT).alias("open"),
            (state["cost"] + taken.cast("double") * o["price"]).alias("cost"),
        )

    start = F.struct(wanted.alias("open"), F.lit(0.0).alias("cost"))
    return F.aggregate(
        F.sort_array(offers, asc=lowest_first),
        start,
        take,
        lambda state: F.when(state["open"] == 0, state["cost"] / F.lit(float(amount))),
    )


def spread_alerts(spreads: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Spreads strictly above the threshold (percent). Negative spreads never alert."""
    return spreads.where(F.col("spread") > F.lit(float(threshold)))


def for_books(df: DataFrame, books=DEFAULT_BOOKS, column: str = "requested_book") -> DataFrame:
    return df.where(F.col(column).isin(list(books)))


def with_partition_keys(spreads: DataFrame) -> DataFrame:
    """Zero-padded year, month, day and hour from the quote's own clock, and the archive path."""
    parts = clock_parts(F.col("orderbook_timestamp"))
    keyed = spreads.select("*", *[v.alias(k) for k, v in parts.items()])
    path = F.concat(
        F.lit("year="), F.col("year"), F.lit("/month="), F.col("month"), F.lit("/day="), F.col("day"),
        F.lit("/hour="), F.col("hour"), F.lit("/book="), F.col("book"),
    )
    return keyed.withColumn("path", path)


def per_book_threshold_alerts(spreads: DataFrame, monitored: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Quotes above their book's own threshold, for active monitored books only.

    The monitored-book list has one row per book, a configuration table whose size is the number
    of listed books, not the data volume. No hint forces a broadcast: the planner broadcasts it
    after checking its size against the broadcast threshold, so the quotes are not shuffled, and it
    would fall back to a shuffled join if the list ever grew past that size.
    """
    thresholds = monitored.where(F.col("active")).select(
        "book", F.coalesce(F.col("alert_threshold"), F.lit(float(default))).alias("threshold")
    )
    return (
        spreads.join(thresholds, "book")
        .where(F.col("spread") > F.col("threshold"))
        .select("response_id", "book", "spread", "threshold")
    )


def quote_reject_summary(assessed: DataFrame) -> DataFrame:
    """Per requested book: responses, accepted and rejected, where responses = accepted + rejected."""
    ok = F.col("reject_reason").isNull()
    return assessed.groupBy("requested_book").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
    )


def alert_counts_by_book_day(spreads: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return (
        spreads.groupBy("book", clock_date(F.col("orderbook_timestamp")).alias("quote_date"))
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_if(F.col("spread") > F.lit(float(threshold))).alias("alerts"),
            F.max("spread").alias("max_spread"),
        )
    )


def approx_spread_quantiles_by_book_day(spreads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile per book and day from a fixed-size quantile sketch per group."""
    q = F.percentile_approx("spread", [0.5, 0.99], accuracy)
    return (
        spreads.groupBy("book", clock_date(F.col("orderbook_timestamp")).alias("quote_date"))
        .agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q"))
        .select("book", "quote_date", "quotes", F.col("_q")[0].alias("p50_spread"), F.col("_q")[1].alias("p99_spread"))
    )


def spread_stats_by_book_hour(spreads: DataFrame) -> DataFrame:
    """Count, min, max and mean spread per book and whole UTC hour of the quote's instant."""
    return (
        spreads.groupBy("book", F.window(quote_instant(F.col("orderbook_timestamp")), "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.min("spread").alias("min_spread"),
            F.max("spread").alias("max_spread"),
            F.avg("spread").alias("avg_spread"),
        )
        .select("book", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "quotes", "min_spread", "max_spread", "avg_spread")
    )


def feed_outages(assessed: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Stretches of the feed, longer than the gap, in which a book gave no usable response.

    ``silent_from`` and ``silent_until`` are the usable responses around a stretch, NULL where the feed
    begins or ends with it; both are NULL for a book that never gave one. ``rejected_responses`` are the
    book's unusable ones in between.

    The feed is cut into spans as long as the gap. No outage fits inside one, so only the first and
    last usable response of each span matter, and what is ordered within a book doesn't grow with the
    number of responses.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("received_at")
    responses = assessed.where(F.col("received_at").isNotNull()).select(
        "requested_book", at.alias("at"), F.floor(at / gap).alias("span"), F.col("reject_reason").isNull().alias("usable")
    )
    feed = assessed.select(at.alias("at"))
    starts, ends = feed.agg(F.min("at")).scalar(), feed.agg(F.max("at")).scalar()

    in_span = Window.partitionBy("requested_book", "span")
    usable_at = F.when(F.col("usable"), F.col("at"))
    spans = (
        responses.withColumns({"first": F.min(usable_at).over(in_span), "last": F.max(usable_at).over(in_span)})
        .groupBy("requested_book", "span", "first", "last")
        .agg(
            F.count_if(~F.col("usable") & (F.col("at") < F.col("first"))).alias("before"),
            F.count_if(~F.col("usable") & (F.col("at") > F.col("last"))).alias("after"),
            F.count_if(F.col("first").isNull()).alias("silent"),
        )
    )
    # One more row for each book stands for the end of the feed.
    feed_end = responses.select("requested_book").distinct().withColumn("at_end", F.lit(True))
    in_order = Window.partitionBy("requested_book").orderBy(F.col("at_end").asc_nulls_first(), "span")
    so_far = F.sum(F.coalesce("silent", F.lit(0))).over(in_order)
    stretches = (
        spans.unionByName(feed_end, allowMissingColumns=True)
        .withColumn("silent", so_far)
        .where(F.col("first").isNotNull() | F.col("at_end"))
        .select(
            "requested_book",
            F.lag("last").over(in_order).alias("since"),
            F.col("first").alias("until"),
            (
                F.coalesce(F.lag("after").over(in_order), F.lit(0))
                + F.col("silent") - F.coalesce(F.lag("silent").over(in_order), F.lit(0))
                + F.coalesce("before", F.lit(0))
            ).alias("rejected_responses"),
        )
    )
    length = F.coalesce("until", ends) - F.coalesce("since", starts)
    never = F.col("since").isNull() & F.col("until").isNull()
    return stretches.where(never | (length > gap)).select(
        "requested_book",
        F.timestamp_micros("since").alias("silent_from"),
        F.timestamp_micros("until").alias("silent_until"),
        "rejected_responses",
    )


def with_latest_quote(order_books: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each order-book spread beside the ticker spread that its book quoted last, at or before its time.

    Times are compared as instants; of several quotes of one time the lowest ``response_id`` counts.
    Quotes are looked for within the hour of the snapshot first. The last one of an earlier hour is
    carried into it, so only one row for each hour is ordered within a whole book.
    """
    at = quote_instant(F.col("orderbook_timestamp"))
    quote = F.struct(at.alias("at"), (-F.col("response_id")).alias("nth"), "spread")
    keys = ["book", F.date_trunc("hour", at).alias("hour")]
    quotes = tickers.select(*keys, quote.alias("quote"))
    snapshots = order_books.select(*keys, at.alias("at"), "response_id", F.col("spread").alias("order_book_spread"))

    earlier = Window.partitionBy("book").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = quotes.groupBy("book", "hour").agg(F.max("quote").alias("quote"))
    carried = (
        hours.unionByName(snapshots.select("book", "hour").distinct(), allowMissingColumns=True)
        .groupBy("book", "hour")
        .agg(F.max("quote").alias("quote"))
        .select("book", "hour", F.max("quote").over(earlier).alias("quote"))
        .where(F.col("quote").isNotNull())
    )
    # Rows of the same time are peers in this window, so a quote of the very same second counts.
    in_hour = Window.partitionBy("book", "hour").orderBy("at")
    known = quotes.unionByName(carried).withColumn("at", F.col("quote.at"))
    return (
        snapshots.unionByName(known, allowMissingColumns=True)
        .withColumn("quote", F.max("quote").over(in_hour))
        .where(F.col("response_id").isNotNull())
        .select(
            "response_id",
            "book",
            "order_book_spread",
            (-F.col("quote.nth")).alias("ticker_response_id"),
            F.col("quote.spread").alias("ticker_spread"),
            (F.unix_seconds("at") - F.unix_seconds("quote.at")).alias("quote_age_seconds"),
        )
    )


QUOTE_IDENTITY = ["book", "orderbook_timestamp", "bid", "ask"]


def first_received(assessed_accepted: DataFrame) -> DataFrame:
    """One row per distinct quote (book, time, bid, ask): the earliest received, then lowest id.

    ``min`` over a (received_at, response_id, ...) struct picks that row inside one aggregate, so a
    quote polled many times is combined map-side and no group is ever collected whole.
    """
    best = F.min(F.struct("received_at", "response_id", "spread")).alias("_first")
    return assessed_accepted.groupBy(*QUOTE_IDENTITY).agg(best).select(
        F.col("_first.response_id").alias("response_id"),
        "orderbook_timestamp",
        "book",
        "bid",
        "ask",
        F.col("_first.spread").alias("spread"),
    )


def alert_text(spreads: DataFrame, prefix: str = "Alert! Spread exceeded threshold: ") -> DataFrame:
    """response_id and the alert message: a fixed prefix, then the spread record as JSON."""
    record = F.to_json(F.struct("orderbook_timestamp", "book", "bid", "ask", "spread"))
    return spreads.select("response_id", F.concat(F.lit(prefix), record).alias("text"))


def spread_breach_episodes(spreads: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Unbroken runs of a book's quotes above the threshold, in the order of their instants.

    Quotes are ordered within an hour of a book. Only the first and last run of an hour can go on in
    another one, so no more than those are ordered within a book.
    """
    quotes = spreads.select(
        "book",
        F.struct(quote_instant(F.col("orderbook_timestamp")).alias("at"), "response_id").alias("first"),
        "spread",
        (F.col("spread") > F.lit(float(threshold))).alias("breach"),
    ).select("*", F.col("first").alias("last"), F.lit(1).alias("quotes"), F.date_trunc("hour", "first.at").alias("hour"))
    runs = _joined_while_alike(quotes.withColumnRenamed("spread", "max_spread"), ["book", "hour"])
    in_hour = Window.partitionBy("book", "hour")
    placed = runs.withColumn("inner", (F.col("run") > F.min("run").over(in_hour)) & (F.col("run") < F.max("run").over(in_hour)))
    edges = _joined_while_alike(placed.where(~F.col("inner")).drop("run"), ["book"], apart="hour")
    columns = ["book", "breach", "first", "last", "quotes", "max_spread"]
    return placed.where("inner").select(*columns).unionByName(edges.select(*columns)).where("breach").select(
        "book",
        F.col("first.response_id").alias("first_response_id"),
        F.col("last.response_id").alias("last_response_id"),
        F.col("first.at").alias("started_at"),
        F.col("last.at").alias("ended_at"),
        "quotes",
        "max_spread",
    )


def _joined_while_alike(pieces: DataFrame, keys: list[str], apart: str | None = None) -> DataFrame:
    """Neighbouring pieces that are both above the threshold, or both not, as one.

    Pieces with the same value of ``apart`` are known to have others between them and stay apart.
    """
    in_order = Window.partitionBy(*keys).orderBy("first")
    changes = F.coalesce(F.col("breach") != F.lag("breach").over(in_order), F.lit(True))
    if apart:
        changes |= F.col(apart) == F.lag(apart).over(in_order)
    return (
        pieces.withColumn("_changes", changes.cast("long"))
        .withColumn("run", F.sum("_changes").over(in_order))
        .groupBy(*keys, "run", "breach")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("quotes").alias("quotes"),
            F.max("max_spread").alias("max_spread"),
        )
    )
