"""Spread-monitor jobs over landed feed tables, run once in batch.

Each job takes a session and the folder holding ``ticker_responses``, ``order_book_responses``,
``spread_submissions`` and ``monitored_books``. The streaming forms of the same jobs live in
``spreadledger.streaming.monitor`` and share every transformation with these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger.operators import market
from spreadledger.sources import feeds, submissions, tables


def ticker_feed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.ticker_feed(tables.ticker_responses(spark, tables_dir))


def order_book_feed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.order_book_feed(tables.order_book_responses(spark, tables_dir))


def unwrap_ticker_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.unwrap_ticker_responses(tables.ticker_responses(spark, tables_dir))


def ticker_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.ticker_spreads(tables.ticker_responses(spark, tables_dir))


def quote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.quote_rejects(tables.ticker_responses(spark, tables_dir))


def quote_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.quote_reject_summary(market.assess_ticker_responses(tables.ticker_responses(spark, tables_dir)))


def order_book_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.order_book_spreads(tables.order_book_responses(spark, tables_dir))


def order_book_fill_prices(spark: SparkSession, tables_dir: str, amount: float | str = 5) -> DataFrame:
    """What trading ``amount`` at once costs against each order-book snapshot."""
    return market.order_book_fill_prices(tables.order_book_responses(spark, tables_dir), amount)


def spread_alerts(spark: SparkSession, tables_dir: str, threshold: float = market.DEFAULT_THRESHOLD) -> DataFrame:
    return market.spread_alerts(ticker_spreads(spark, tables_dir), threshold)


def spread_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = market.with_partition_keys(ticker_spreads(spark, tables_dir))
    return keyed.select("response_id", "book", "year", "month", "day", "hour", "path")


def per_book_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.per_book_threshold_alerts(ticker_spreads(spark, tables_dir), tables.monitored_books(spark, tables_dir))


def alert_counts_by_book_day(spark: SparkSession, tables_dir: str, threshold: float = market.DEFAULT_THRESHOLD) -> DataFrame:
    return market.alert_counts_by_book_day(ticker_spreads(spark, tables_dir), threshold)


def spread_breach_episodes(spark: SparkSession, tables_dir: str, threshold: float = market.DEFAULT_THRESHOLD) -> DataFrame:
    """Consecutive quotes above the threshold as one incident each."""
    return market.spread_breach_episodes(ticker_spreads(spark, tables_dir), threshold)


def ticker_feed_outages(spark: SparkSession, tables_dir: str, gap_minutes: int = 10) -> DataFrame:
    """When the monitor was blind: stretches without a usable ticker quote of a book."""
    return market.feed_outages(market.assess_ticker_responses(tables.ticker_responses(spark, tables_dir)), gap_minutes)


def order_book_ticker_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether order books and tickers agree: each order-book spread with the latest ticker spread before it."""
    return market.with_latest_quote(order_book_spreads(spark, tables_dir), ticker_spreads(spark, tables_dir))


def approx_spread_quantiles_by_book_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_spread_quantiles_by_book_day(ticker_spreads(spark, tables_dir))


def ticker_spreads_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    assessed = market.assess_ticker_responses(tables.ticker_responses(spark, tables_dir))
    return market.first_received(assessed.where(F.col("reject_reason").isNull()))


def spread_stats_by_book_hour_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.spread_stats_by_book_hour(ticker_spreads(spark, tables_dir))


def spread_submission_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.valid(submissions.assess_submissions(tables.spread_submissions(spark, tables_dir)))


def spread_submission_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.invalid(submissions.assess_submissions(tables.spread_submissions(spark, tables_dir)))


# Plain-SQL statements of the ticker jobs, over the landed ``ticker_responses`` table.
TICKER_PRICING_CTES = r"""
WITH parsed AS (
  SELECT response_id, requested_book, received_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM ticker_responses
), fields AS (
  SELECT response_id, requested_book, received_at,
         CASE WHEN json_type(doc, '$.success') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.success') AS BOOLEAN) END
           AS success,
         json_type(doc, '$.payload') = 'OBJECT' AS has_payload,
         doc ->> '$.payload.book' AS book, doc ->> '$.payload.created_at' AS created_at,
         doc ->> '$.payload.bid' AS bid, doc ->> '$.payload.ask' AS ask
  FROM parsed
), priced AS (
  SELECT *, TRY_CAST(bid AS DOUBLE) AS bid_value, TRY_CAST(ask AS DOUBLE) AS ask_value,
         coalesce(success, false) AND coalesce(has_payload, false) AND book IS NOT NULL
         AND regexp_full_match(bid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(ask, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(bid AS DOUBLE)) AND isfinite(TRY_CAST(ask AS DOUBLE))
         AND TRY_CAST(ask AS DOUBLE) <> 0
         AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
         AND try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS accepted
  FROM fields
), spreads AS (
  SELECT response_id, requested_book, created_at AS orderbook_timestamp, book, bid_value AS bid, ask_value AS ask,
         (ask_value - bid_value) * 100 / ask_value AS spread
  FROM priced WHERE accepted
)
"""

UNWRAP_TICKER_RESPONSES_SQL = TICKER_PRICING_CTES + """
SELECT response_id, book, created_at, bid, ask FROM fields WHERE coalesce(success, false) AND has_payload
"""

TICKER_SPREADS_SQL = TICKER_PRICING_CTES + """
SELECT response_id, orderbook_timestamp, book, bid, ask, spread FROM spreads
"""

SPREAD_ALERTS_SQL = TICKER_PRICING_CTES + """
SELECT response_id, orderbook_timestamp, book, bid, ask, spread FROM spreads WHERE spread > 0.1
"""

SPREAD_PARTITION_KEYS_SQL = TICKER_PRICING_CTES + """
SELECT response_id, book, substr(orderbook_timestamp, 1, 4) AS year, substr(orderbook_timestamp, 6, 2) AS month,
       substr(orderbook_timestamp, 9, 2) AS day, substr(orderbook_timestamp, 12, 2) AS hour,
       'year=' || substr(orderbook_timestamp, 1, 4) || '/month=' || substr(orderbook_timestamp, 6, 2)
       || '/day=' || substr(orderbook_timestamp, 9, 2) || '/hour=' || substr(orderbook_timestamp, 12, 2)
       || '/book=' || book AS path
FROM spreads
"""

PER_BOOK_THRESHOLD_ALERTS_SQL = TICKER_PRICING_CTES + """
SELECT s.response_id, s.book, s.spread, coalesce(m.alert_threshold, 0.1) AS threshold
FROM spreads s JOIN monitored_books m ON s.book = m.book
WHERE m.active AND s.spread > coalesce(m.alert_threshold, 0.1)
"""

QUOTE_REJECT_SUMMARY_SQL = TICKER_PRICING_CTES + """
SELECT requested_book, COUNT(*) AS responses, COUNT(*) FILTER (WHERE accepted) AS accepted,
       COUNT(*) FILTER (WHERE NOT coalesce(accepted, false)) AS rejected
FROM priced GROUP BY requested_book
"""

ALERT_COUNTS_BY_BOOK_DAY_SQL = TICKER_PRICING_CTES + """
SELECT book, CAST(substr(orderbook_timestamp, 1, 10) AS DATE) AS quote_date, COUNT(*) AS quotes,
       COUNT(*) FILTER (WHERE spread > 0.1) AS alerts, MAX(spread) AS max_spread
FROM spreads GROUP BY 1, 2
"""

TICKER_SPREADS_DEDUPLICATED_SQL = TICKER_PRICING_CTES + """
, ranked AS (
  SELECT s.*, ROW_NUMBER() OVER (PARTITION BY s.book, s.orderbook_timestamp, s.bid, s.ask
                                 ORDER BY p.received_at, s.response_id) AS rn
  FROM spreads s JOIN priced p USING (response_id)
)
SELECT response_id, orderbook_timestamp, book, bid, ask, spread FROM ranked WHERE rn = 1
"""

TICKER_FEED_READ_SQL = TICKER_PRICING_CTES + """
SELECT response_id, requested_book, received_at, success, book, created_at, bid, ask FROM fields
"""


def order_book_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-book responses that yield no spread, with the first failed condition as the reason."""
    return market.rejected(market.assess_order_books(tables.order_book_responses(spark, tables_dir)))


ORDER_BOOK_SPREADS_SQL = r"""
WITH parsed AS (
  SELECT response_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM order_book_responses
), fields AS (
  SELECT response_id,
         coalesce(json_type(doc, '$.success') = 'BOOLEAN' AND CAST(json_extract(doc, '$.success') AS BOOLEAN), false)
           AS ok,
         doc ->> '$.payload.updated_at' AS orderbook_timestamp,
         CASE WHEN json_type(doc, '$.payload.asks') = 'ARRAY' THEN CAST(json_extract(doc, '$.payload.asks') AS JSON[]) END
           AS asks,
         CASE WHEN json_type(doc, '$.payload.bids') = 'ARRAY' THEN CAST(json_extract(doc, '$.payload.bids') AS JSON[]) END
           AS bids
  FROM parsed
), levels AS (
  SELECT *, list_transform(asks, lambda x: x ->> '$.price') AS ask_text, list_transform(bids, lambda x: x ->> '$.price') AS bid_text,
         asks[1] ->> '$.book' AS book
  FROM fields
), priced AS (
  SELECT *, list_min(list_transform(ask_text, lambda x: TRY_CAST(x AS DOUBLE))) AS ask,
         list_max(list_transform(bid_text, lambda x: TRY_CAST(x AS DOUBLE))) AS bid
  FROM levels
  WHERE ok AND len(ask_text) > 0 AND len(bid_text) > 0
    AND list_bool_and(list_transform(ask_text, lambda x: coalesce(
          regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)), false)))
    AND list_bool_and(list_transform(bid_text, lambda x: coalesce(
          regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)), false)))
)
SELECT response_id, orderbook_timestamp, book, bid, ask, (ask - bid) * 100 / ask AS spread
FROM priced
WHERE ask <> 0 AND book IS NOT NULL
  AND regexp_full_match(orderbook_timestamp,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
  AND try_strptime(substr(orderbook_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
"""


TICKER_FEED_OUTAGES_SQL = TICKER_PRICING_CTES + """
, feed AS (SELECT MIN(received_at) AS starts, MAX(received_at) AS ends FROM priced
), usable AS (
  SELECT DISTINCT requested_book, received_at AS t FROM priced WHERE accepted
), stretches AS (
  SELECT requested_book, LAG(t) OVER (PARTITION BY requested_book ORDER BY t) AS silent_from, t AS silent_until FROM usable
  UNION ALL
  SELECT requested_book, MAX(received_at) FILTER (accepted), NULL FROM priced GROUP BY requested_book
)
SELECT s.requested_book, s.silent_from, s.silent_until,
       (SELECT COUNT(*) FROM priced p WHERE p.requested_book = s.requested_book AND NOT coalesce(p.accepted, false)
        AND (s.silent_from IS NULL OR p.received_at > s.silent_from)
        AND (s.silent_until IS NULL OR p.received_at < s.silent_until)) AS rejected_responses
FROM stretches s, feed
WHERE coalesce(silent_until, ends) - coalesce(silent_from, starts) > INTERVAL 10 MINUTE
   OR (silent_from IS NULL AND silent_until IS NULL)
"""


# The instant of a quote; the offset after the clock fields is Z, +HH:MM or +HHMM.
_INSTANT = """
strptime(substr(orderbook_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
  TRY_CAST(orderbook_timestamp[20:20] || '1' AS INT)
  * (TRY_CAST(orderbook_timestamp[21:22] AS INT) * 60 + TRY_CAST(right(orderbook_timestamp, 2) AS INT)), 0))
"""

ORDER_BOOK_TICKER_COMPARISON_SQL = f"""
WITH quotes AS (
  SELECT book, t, arg_min(response_id, response_id) AS response_id, arg_min(spread, response_id) AS spread
  FROM (SELECT *, {_INSTANT} AS t FROM ({TICKER_SPREADS_SQL})) GROUP BY book, t
), snapshots AS (SELECT *, {_INSTANT} AS t FROM ({ORDER_BOOK_SPREADS_SQL}))
SELECT s.response_id, s.book, s.spread AS order_book_spread, q.response_id AS ticker_response_id,
       q.spread AS ticker_spread, date_diff('second', q.t, s.t) AS quote_age_seconds
FROM snapshots s ASOF LEFT JOIN quotes q ON s.book = q.book AND s.t >= q.t
"""


SPREAD_SUBMISSION_INGEST_SQL = r"""
WITH parsed AS (
  SELECT submission_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM spread_submissions
), typed AS (
  SELECT submission_id, doc,
         json_type(doc, '$.orderbook_timestamp') = 'VARCHAR' AND json_type(doc, '$.book') = 'VARCHAR' AS texts_ok,
         list_bool_and(list_transform(['$.bid', '$.ask', '$.spread'], lambda p: coalesce(
           json_type(doc, p) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(doc, p) = 'VARCHAR'
               AND regexp_full_match(doc ->> p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
           false))) AS numbers_ok
  FROM parsed WHERE doc IS NOT NULL
)
SELECT submission_id, doc ->> '$.orderbook_timestamp' AS orderbook_timestamp, doc ->> '$.book' AS book,
       TRY_CAST(doc ->> '$.bid' AS DOUBLE) AS bid, TRY_CAST(doc ->> '$.ask' AS DOUBLE) AS ask,
       TRY_CAST(doc ->> '$.spread' AS DOUBLE) AS spread
FROM typed WHERE coalesce(texts_ok, false) AND numbers_ok
"""
