"""User-activity and inspection reports as jobs over a folder of staging tables.

Each job takes a session and the folder holding ``deposits``, ``withdrawals``, ``user_events`` and
``user_snapshot`` and returns the report as a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over those tables, for cross-checking against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadledger.operators import activity, inspection, model, reports
from spreadledger.sources import tables


def _deposit_fact(spark, tables_dir):
    return model.deposit_fact(tables.deposits(spark, tables_dir))


def _withdrawal_fact(spark, tables_dir):
    return model.withdrawal_fact(tables.withdrawals(spark, tables_dir))


def _login_fact(spark, tables_dir):
    return model.login_fact(tables.user_events(spark, tables_dir))


def _user_dim(spark, tables_dir):
    return model.user_dimension(tables.user_snapshot(spark, tables_dir))


def active_users_on_day(spark: SparkSession, tables_dir: str, day: str = reports.DEFAULT_DAY) -> DataFrame:
    """Distinct users who deposited or withdrew on ``day``."""
    return reports.active_users_on_day(_deposit_fact(spark, tables_dir), _withdrawal_fact(spark, tables_dir), day)


ACTIVE_USERS_ON_DAY_SQL = """
SELECT COUNT(DISTINCT user_id) AS active_users FROM (
  SELECT user_id FROM deposits WHERE CAST(event_timestamp AS DATE) = DATE '2020-08-20'
  UNION ALL
  SELECT user_id FROM withdrawals WHERE CAST(event_timestamp AS DATE) = DATE '2020-08-20'
) t
"""


def users_without_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known users who never deposited; a deposit without a user empties the list."""
    return reports.users_without_deposit(_user_dim(spark, tables_dir), _deposit_fact(spark, tables_dir))


USERS_WITHOUT_DEPOSIT_SQL = """
SELECT DISTINCT user_id FROM user_snapshot
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM deposits)
"""


def users_without_deposit_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known users who never deposited, ignoring deposits that name no user."""
    return reports.users_without_deposit(
        _user_dim(spark, tables_dir), _deposit_fact(spark, tables_dir), null_aware=False
    )


USERS_WITHOUT_DEPOSIT_NULL_SAFE_SQL = """
SELECT DISTINCT user_id FROM user_snapshot u
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.user_id = u.user_id)
"""


def frequent_depositors(spark: SparkSession, tables_dir: str, more_than: int = reports.DEFAULT_MORE_THAN) -> DataFrame:
    return reports.frequent_depositors(_deposit_fact(spark, tables_dir), more_than)


FREQUENT_DEPOSITORS_SQL = """
SELECT user_id, COUNT(*) AS deposit_count FROM deposits GROUP BY user_id HAVING COUNT(*) > 5
"""


def frequent_depositors_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = reports.DEFAULT_DAY, more_than: int = reports.DEFAULT_MORE_THAN
) -> DataFrame:
    return reports.frequent_depositors(_deposit_fact(spark, tables_dir), more_than, as_of=as_of)


FREQUENT_DEPOSITORS_AS_OF_SQL = """
SELECT user_id, COUNT(*) AS deposit_count FROM deposits
WHERE CAST(event_timestamp AS DATE) <= DATE '2020-08-20'
GROUP BY user_id HAVING COUNT(*) > 5
"""


def last_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_login(_login_fact(spark, tables_dir))


LAST_LOGIN_SQL = """
SELECT user_id, MAX(event_timestamp) AS last_login FROM user_events
WHERE event_name = 'login' GROUP BY user_id
"""


def login_counts_in_range(
    spark: SparkSession, tables_dir: str, start: str = reports.DEFAULT_RANGE[0], end: str = reports.DEFAULT_RANGE[1]
) -> DataFrame:
    return reports.login_counts_in_range(_login_fact(spark, tables_dir), start, end)


LOGIN_COUNTS_IN_RANGE_SQL = """
SELECT user_id, COUNT(*) AS login_count FROM user_events
WHERE event_name = 'login'
  AND event_timestamp BETWEEN TIMESTAMP '2020-08-20 00:00:00' AND TIMESTAMP '2020-08-21 00:00:00'
GROUP BY user_id
"""


def deposit_currency_count(spark: SparkSession, tables_dir: str, day: str = reports.DEFAULT_DAY) -> DataFrame:
    return reports.deposit_currency_count(_deposit_fact(spark, tables_dir), day)


DEPOSIT_CURRENCY_COUNT_SQL = """
SELECT COUNT(DISTINCT currency) AS unique_currencies_deposited FROM deposits
WHERE CAST(event_timestamp AS DATE) = DATE '2020-08-20'
"""


def withdrawal_currency_count(spark: SparkSession, tables_dir: str, day: str = reports.DEFAULT_DAY) -> DataFrame:
    return reports.withdrawal_currency_count(_withdrawal_fact(spark, tables_dir), day)


WITHDRAWAL_CURRENCY_COUNT_SQL = """
SELECT COUNT(DISTINCT currency) AS unique_currencies_withdrew FROM withdrawals
WHERE CAST(event_timestamp AS DATE) = DATE '2020-08-20'
"""


def deposit_total_on_day(
    spark: SparkSession, tables_dir: str, day: str = reports.DEFAULT_DAY, currency: str = reports.DEFAULT_CURRENCY
) -> DataFrame:
    return reports.deposit_total_on_day(_deposit_fact(spark, tables_dir), day, currency)


DEPOSIT_TOTAL_ON_DAY_SQL = """
SELECT SUM(amount) AS total_amount_deposited FROM deposits
WHERE CAST(event_timestamp AS DATE) = DATE '2020-08-20' AND currency = 'mxn'
"""


def daily_deposit_totals(spark: SparkSession, tables_dir: str, currency: str = reports.DEFAULT_CURRENCY) -> DataFrame:
    return reports.daily_deposit_totals(_deposit_fact(spark, tables_dir), currency)


DAILY_DEPOSIT_TOTALS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS day, SUM(amount) AS total_amount_deposited FROM deposits
WHERE currency = 'mxn' GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS FIRST
"""


def daily_deposit_totals_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_deposit_totals_by_currency(_deposit_fact(spark, tables_dir))


DAILY_DEPOSIT_TOTALS_BY_CURRENCY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, currency AS currency_code,
       COUNT(*) AS deposit_count, SUM(amount) AS total_amount_deposited
FROM deposits WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""


def login_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.login_counts_by_day(_login_fact(spark, tables_dir))


LOGIN_COUNTS_BY_DAY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, user_id, COUNT(*) AS login_count
FROM user_events WHERE event_name = 'login' AND event_timestamp IS NOT NULL GROUP BY 1, 2
"""


def daily_activity_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_activity(_deposit_fact(spark, tables_dir), _withdrawal_fact(spark, tables_dir))


DAILY_ACTIVITY_BACKFILL_SQL = """
WITH t AS (
  SELECT CAST(event_timestamp AS DATE) AS d, user_id, currency AS dc, NULL AS wc FROM deposits
  UNION ALL
  SELECT CAST(event_timestamp AS DATE), user_id, NULL, currency FROM withdrawals
)
SELECT d AS event_date, COUNT(DISTINCT user_id) AS active_users,
       COUNT(DISTINCT dc) AS unique_currencies_deposited, COUNT(DISTINCT wc) AS unique_currencies_withdrew
FROM t WHERE d IS NOT NULL GROUP BY d
"""


def approx_active_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_users_by_day(_deposit_fact(spark, tables_dir), _withdrawal_fact(spark, tables_dir))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_activity_profile(
        _user_dim(spark, tables_dir),
        _deposit_fact(spark, tables_dir),
        _withdrawal_fact(spark, tables_dir),
        _login_fact(spark, tables_dir),
    )


USER_ACTIVITY_PROFILE_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM user_snapshot WHERE user_id IS NOT NULL),
d AS (SELECT user_id, COUNT(*) AS n FROM deposits GROUP BY 1),
w AS (SELECT user_id, COUNT(*) AS n FROM withdrawals GROUP BY 1),
l AS (SELECT user_id, COUNT(*) AS n, MAX(event_timestamp) AS last_login FROM user_events
      WHERE event_name = 'login' GROUP BY 1)
SELECT u.user_id, COALESCE(d.n, 0) AS deposit_count, COALESCE(w.n, 0) AS withdrawal_count,
       COALESCE(l.n, 0) AS login_count, l.last_login
FROM u LEFT JOIN d USING (user_id) LEFT JOIN w USING (user_id) LEFT JOIN l USING (user_id)
"""


def withdrawal_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspection.time_span(tables.withdrawals(spark, tables_dir))


WITHDRAWAL_TIME_SPAN_SQL = """
SELECT MIN(event_timestamp) AS "min", MAX(event_timestamp) AS "max" FROM withdrawals
"""


def withdrawal_day_of_month_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspection.day_of_month_span(tables.withdrawals(spark, tables_dir))


WITHDRAWAL_DAY_OF_MONTH_SPAN_SQL = """
SELECT CAST(MIN(EXTRACT(day FROM event_timestamp)) AS INTEGER) AS "min",
       CAST(MAX(EXTRACT(day FROM event_timestamp)) AS INTEGER) AS "max" FROM withdrawals
"""


def daily_distinct_withdrawers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspection.daily_distinct_users(tables.withdrawals(spark, tables_dir))


DAILY_DISTINCT_WITHDRAWERS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS mdate, COUNT(DISTINCT user_id) AS mcount FROM withdrawals GROUP BY 1
"""


def daily_distinct_depositors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspection.daily_distinct_users(tables.deposits(spark, tables_dir))


DAILY_DISTINCT_DEPOSITORS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS mdate, COUNT(DISTINCT user_id) AS mcount FROM deposits GROUP BY 1
"""


def latest_withdrawal_times(spark: SparkSession, tables_dir: str, k: int = inspection.DEFAULT_K) -> DataFrame:
    return inspection.latest_timestamps(tables.withdrawals(spark, tables_dir), k)


LATEST_WITHDRAWAL_TIMES_SQL = """
SELECT event_timestamp FROM withdrawals ORDER BY event_timestamp DESC NULLS FIRST LIMIT 10
"""


def highest_withdrawal_days_of_month(spark: SparkSession, tables_dir: str, k: int = inspection.DEFAULT_K) -> DataFrame:
    return inspection.highest_days_of_month(tables.withdrawals(spark, tables_dir), k)


HIGHEST_WITHDRAWAL_DAYS_OF_MONTH_SQL = """
SELECT DISTINCT CAST(EXTRACT(day FROM event_timestamp) AS INTEGER) AS day_of_month FROM withdrawals
ORDER BY day_of_month DESC NULLS FIRST LIMIT 10
"""


def latest_withdrawal_dates(spark: SparkSession, tables_dir: str, k: int = inspection.DEFAULT_K) -> DataFrame:
    return inspection.latest_dates(tables.withdrawals(spark, tables_dir), k)


LATEST_WITHDRAWAL_DATES_SQL = """
SELECT DISTINCT CAST(event_timestamp AS DATE) AS event_date FROM withdrawals
ORDER BY event_date DESC NULLS FIRST LIMIT 10
"""


def busiest_withdrawal_days(spark: SparkSession, tables_dir: str, k: int = inspection.DEFAULT_K) -> DataFrame:
    return inspection.busiest_days(tables.withdrawals(spark, tables_dir), k)


BUSIEST_WITHDRAWAL_DAYS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS mdate, COUNT(DISTINCT user_id) AS mcount FROM withdrawals
GROUP BY 1 ORDER BY mcount DESC, mdate ASC NULLS FIRST LIMIT 10
"""


def busiest_deposit_days(spark: SparkSession, tables_dir: str, k: int = inspection.DEFAULT_K) -> DataFrame:
    return inspection.busiest_days(tables.deposits(spark, tables_dir), k)


BUSIEST_DEPOSIT_DAYS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS mdate, COUNT(DISTINCT user_id) AS mcount FROM deposits
GROUP BY 1 ORDER BY mcount DESC, mdate ASC NULLS FIRST LIMIT 10
"""


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's events grouped into sessions that a longer pause separates."""
    return activity.user_sessions(tables.user_events(spark, tables_dir), gap_minutes)


USER_SESSIONS_SQL = """
WITH ordered AS (
  SELECT *, LAG(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS before
  FROM user_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
  SELECT *, SUM(CASE WHEN event_timestamp <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id ORDER BY event_timestamp, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT user_id, MIN(event_timestamp) AS session_start, MAX(event_timestamp) AS session_end,
  COUNT(*) AS events, COUNT(*) FILTER (event_name = 'login') AS logins
FROM numbered GROUP BY user_id, session
"""


def user_retention_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each starting month are active in later months."""
    return activity.user_retention_by_month(tables.deposits(spark, tables_dir), tables.withdrawals(spark, tables_dir))


USER_RETENTION_BY_MONTH_SQL = """
WITH active AS (
  SELECT user_id, CAST(DATE_TRUNC('month', event_timestamp) AS DATE) AS month FROM deposits
  UNION SELECT user_id, CAST(DATE_TRUNC('month', event_timestamp) AS DATE) FROM withdrawals
), firsts AS (
  SELECT user_id, MIN(month) AS cohort_month FROM active WHERE month IS NOT NULL GROUP BY user_id
)
SELECT cohort_month, CAST(DATE_DIFF('month', cohort_month, month) AS INTEGER) AS months_since, COUNT(*) AS active_users
FROM active JOIN firsts USING (user_id) WHERE month IS NOT NULL GROUP BY ALL
"""


def withdrawals_with_previous_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each withdrawal with the user's last login before it; those without a recent one stand out."""
    return activity.with_previous_login(tables.withdrawals(spark, tables_dir), _login_fact(spark, tables_dir))


WITHDRAWALS_WITH_PREVIOUS_LOGIN_SQL = """
WITH logins AS (
  SELECT DISTINCT user_id, event_timestamp AS previous_login FROM user_events
  WHERE event_name = 'login' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT w.id, w.event_timestamp, w.user_id, w.amount, w.currency, l.previous_login
FROM withdrawals w ASOF LEFT JOIN logins l ON w.user_id = l.user_id AND w.event_timestamp >= l.previous_login
"""


def daily_account_balances(spark: SparkSession, tables_dir: str, status: str = "complete") -> DataFrame:
    """Balances of every user and currency by day, so that overdrawn accounts stand out."""
    return activity.daily_balances(tables.deposits(spark, tables_dir), tables.withdrawals(spark, tables_dir), status)


DAILY_ACCOUNT_BALANCES_SQL = """
WITH moved AS (
  SELECT user_id, currency, CAST(event_timestamp AS DATE) AS event_date, CAST(amount AS DECIMAL(38,18)) AS d, 0 AS w
  FROM deposits WHERE tx_status = 'complete' AND isfinite(amount)
  UNION ALL
  SELECT user_id, currency, CAST(event_timestamp AS DATE), 0, CAST(amount AS DECIMAL(38,18))
  FROM withdrawals WHERE tx_status = 'complete' AND isfinite(amount)
), days AS (
  SELECT user_id, currency, event_date, SUM(d) AS deposited, SUM(w) AS withdrawn FROM moved
  WHERE user_id IS NOT NULL AND currency IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
)
SELECT user_id, currency, event_date, CAST(deposited AS DOUBLE) AS deposited, CAST(withdrawn AS DOUBLE) AS withdrawn,
       CAST(SUM(deposited - withdrawn) OVER (PARTITION BY user_id, currency ORDER BY event_date) AS DOUBLE) AS balance
FROM days
"""
