"""User-activity reports over the transaction and event facts.

Every report counts every fact row: repeats and every status included. User ids, currencies and
event names compare as exact text. Day reports accept either a fact with an ``event_date`` column
(partition pruning) or raw snapshot rows (a pushed-down timestamp range).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadledger.functions.days import as_date, between_midnights, on_day, up_to_day_end
from spreadledger.operators.model import no_nulls_in

DEFAULT_DAY = "2020-08-20"
DEFAULT_RANGE = ("2020-08-20", "2020-08-21")
DEFAULT_CURRENCY = "mxn"
DEFAULT_MORE_THAN = 5


def amount_sum(decimal_scale: int | None = None) -> Column:
    """Sum of ``amount``, skipping NULLs; NULL when there is none.

    A sum of doubles depends on the order rows are added in, so its last bits can change with
    the partitioning. With ``decimal_scale`` the amounts are added as exact decimals with that many
    fraction digits and the total converted back, which makes it repeatable; choose a scale fine
    enough for the smallest amounts, since finer digits are rounded away.
    """
    if decimal_scale is None:
        return F.sum("amount")
    exact = F.sum(F.col("amount").cast(f"decimal(38,{decimal_scale})"))
    return exact.cast("double")


def active_users_on_day(deposits: DataFrame, withdrawals: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Distinct users with a deposit or a withdrawal that day; logins do not count."""
    users = deposits.where(on_day(deposits, day)).select("user_id").unionByName(
        withdrawals.where(on_day(withdrawals, day)).select("user_id")
    )
    return users.agg(F.count_distinct("user_id").alias("active_users"))


def users_without_deposit(users_dim: DataFrame, deposits: DataFrame, null_aware: bool = True) -> DataFrame:
    """Known users who never deposited.

    With ``null_aware`` (the semantics of SQL's ``NOT IN``) one deposit without a user empties
    the result, since that user cannot be ruled out. The depositor side is reduced to distinct ids
    before the anti join, so a busy account contributes one row per map task, not all its deposits.
    """
    depositors = deposits.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    result = users_dim.select("user_id").join(depositors, "user_id", "left_anti")
    if null_aware:
        result = result.where(no_nulls_in(deposits, "user_id"))
    return result


def frequent_depositors(
    deposits: DataFrame, more_than: int = DEFAULT_MORE_THAN, as_of: str | dt.date | None = None
) -> DataFrame:
    """Users with more than ``more_than`` deposits, over all time or up to the end of ``as_of``.

    NULL users form one group of their own. Counting is a partial-then-final aggregate, so a hot
    account is combined on each map task before the shuffle.
    """
    rows = deposits if as_of is None else deposits.where(up_to_day_end(deposits, as_of))
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("deposit_count"))
    return counts.where(F.col("deposit_count") > F.lit(more_than))


def last_login(logins: DataFrame) -> DataFrame:
    """Latest login time per user; users without a login are absent."""
    return logins.groupBy("user_id").agg(F.max("event_timestamp").alias("last_login"))


def login_counts_in_range(
    logins: DataFrame, start: str | dt.date = DEFAULT_RANGE[0], end: str | dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Logins per user between two midnights, both included.

    Of a model table partitioned by ``event_date``, only the folders of these days are read.
    """
    rows = logins.where(between_midnights(start, end))
    if "event_date" in logins.columns:
        rows = rows.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"))


def _distinct_codes_on_day(df: DataFrame, day, name: str) -> DataFrame:
    return df.where(on_day(df, day)).agg(F.count_distinct("currency_code").alias(name))


def deposit_currency_count(deposits: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    return _distinct_codes_on_day(deposits, day, "unique_currencies_deposited")


def withdrawal_currency_count(withdrawals: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    return _distinct_codes_on_day(withdrawals, day, "unique_currencies_withdrew")


def deposit_total_on_day(
    deposits: DataFrame,
    day: str | dt.date = DEFAULT_DAY,
    currency: str = DEFAULT_CURRENCY,
    decimal_scale: int | None = None,
) -> DataFrame:
    """Sum of one currency's deposits that day; one row, NULL when nothing matches."""
    rows = deposits.where(on_day(deposits, day) & (F.col("currency_code") == F.lit(currency)))
    return rows.agg(amount_sum(decimal_scale).alias("total_amount_deposited"))


def daily_deposit_totals(
    deposits: DataFrame, currency: str = DEFAULT_CURRENCY, decimal_scale: int | None = None
) -> DataFrame:
    """Deposit total per day in one currency, largest first with NULL totals first."""
    return (
        deposits.where(F.col("currency_code") == F.lit(currency))
        .groupBy(F.col("event_date").alias("day"))
        .agg(amount_sum(decimal_scale).alias("total_amount_deposited"))
        .orderBy(F.col("total_amount_deposited").desc_nulls_first(), F.col("day").asc_nulls_first())
    )


def daily_deposit_totals_by_currency(deposits: DataFrame, decimal_scale: int | None = None) -> DataFrame:
    """Deposit count and total for every day and currency; NULL times are ignored."""
    return (
        deposits.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "currency_code")
        .agg(F.count(F.lit(1)).alias("deposit_count"), amount_sum(decimal_scale).alias("total_amount_deposited"))
    )


def login_counts_by_day(logins: DataFrame) -> DataFrame:
    return (
        logins.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(F.count(F.lit(1)).alias("login_count"))
    )


def daily_activity(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The day reports for every day at once: active users and distinct currencies per table.

    One aggregate over both tables. Spark expands each row once per distinct measure and
    deduplicates (day, value) pairs map-side, so only distinct pairs cross the shuffle.
    """
    rows = (
        deposits.select("event_date", "user_id", F.col("currency_code").alias("dep_currency"),
                        F.lit(None).cast("string").alias("wd_currency"))
        .unionByName(
            withdrawals.select("event_date", "user_id", F.lit(None).cast("string").alias("dep_currency"),
                               F.col("currency_code").alias("wd_currency"))
        )
        .where(F.col("event_date").isNotNull())
    )
    return rows.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("dep_currency").alias("unique_currencies_deposited"),
        F.count_distinct("wd_currency").alias("unique_currencies_withdrew"),
    )


def approx_active_users_by_day(deposits: DataFrame, withdrawals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per day; fixed-size sketches per day."""
    users = deposits.select("event_date", "user_id").unionByName(withdrawals.select("event_date", "user_id"))
    return (
        users.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_active_users"))
    )


def user_activity_profile(users_dim: DataFrame, deposits: DataFrame, withdrawals: DataFrame, logins: DataFrame) -> DataFrame:
    """Per known user: deposit, withdrawal and login counts and the last login.

    Each fact is aggregated by user first, so the joins see one row per user per table; all four
    sides are hash-partitioned on user_id and the joins add no further shuffle.
    """
    dep = deposits.groupBy("user_id").agg(F.count(F.lit(1)).alias("deposit_count"))
    wd = withdrawals.groupBy("user_id").agg(F.count(F.lit(1)).alias("withdrawal_count"))
    lg = logins.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("login_count"), F.max("event_timestamp").alias("last_login")
    )
    joined = users_dim.select("user_id").join(dep, "user_id", "left").join(wd, "user_id", "left").join(lg, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce("deposit_count", F.lit(0)).alias("deposit_count"),
        F.coalesce("withdrawal_count", F.lit(0)).alias("withdrawal_count"),
        F.coalesce("login_count", F.lit(0)).alias("login_count"),
        "last_login",
    )
