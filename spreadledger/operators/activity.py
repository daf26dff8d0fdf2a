"""What users do over time: sessions, retention and the login before a withdrawal.

One account holds a large share of all rows, so nothing sorts all rows of a user together. Rows are
ordered within a user's day, and only summaries of days are ordered within a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Amounts up to this size add exactly, to 18 decimal places; larger ones add as doubles.
EXACT_BELOW = 1e12


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a user's events in which no pause is longer than the gap, with events and logins.

    Events without a user or a time are left out. Each day is cut into pieces first; a day has no
    more pieces than gaps fit into it, and pieces that continue across midnight are joined.
    """
    is_login = F.col("event_name") == "login"
    moments = (
        events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("user_id", F.col("event_timestamp").alias("session_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_login).alias("logins"))
        .withColumns({"session_end": F.col("session_start"), "day": F.to_date("session_start")})
    )
    pieces = _joined_while_close(moments, ["user_id", "day"], gap_minutes)
    return _joined_while_close(pieces, ["user_id"], gap_minutes).select(
        "user_id", "session_start", "session_end", "events", "logins"
    )


def _joined_while_close(pieces: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    latest = F.lag("session_end").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    apart = F.coalesce(F.col("session_start") > latest, F.lit(True))
    return (
        pieces.withColumn("_apart", apart.cast("long"))
        .withColumn("_session", F.sum("_apart").over(in_order))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
        )
        .drop("_session")
    )


def user_retention_by_month(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Active users per first month and months since then; any deposit or withdrawal counts."""
    month = F.trunc(F.to_date("event_timestamp"), "month").alias("month")
    active = deposits.select("user_id", month).unionByName(withdrawals.select("user_id", month)).dropna().distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def with_previous_login(withdrawals: DataFrame, logins: DataFrame) -> DataFrame:
    """Each withdrawal with the user's latest login at or before it, however long ago.

    The login is looked for among those of the same day, then in the last earlier day with one.
    """
    day = F.to_date("event_timestamp").alias("_day")
    wanted = ["id", "event_timestamp", "user_id", "amount", "currency"]
    moments = logins.select("user_id", "event_timestamp").dropna().distinct()
    both = withdrawals.select(*wanted, day, F.lit(True).alias("_withdrawal")).unionByName(
        moments.select("*", day, F.col("event_timestamp").alias("_login")), allowMissingColumns=True
    )
    # Rows of the same time are peers in this window, so a login at the very same moment counts.
    same_day = F.max("_login").over(Window.partitionBy("user_id", "_day").orderBy("event_timestamp"))
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        both.where(F.col("user_id").isNotNull() & F.col("_day").isNotNull())
        .groupBy("user_id", "_day")
        .agg(F.max("_login").alias("_last"))
        .select("user_id", "_day", F.max("_last").over(before).alias("_earlier"))
    )
    return (
        both.withColumn("_same_day", same_day)
        .where("_withdrawal")
        .join(earlier, ["user_id", "_day"], "left")
        .select(*wanted, F.coalesce("_same_day", "_earlier").alias("previous_login"))
    )


def daily_balances(deposits: DataFrame, withdrawals: DataFrame, status: str = "complete") -> DataFrame:
    """What each user held in each currency at the end of every day with a transaction of ``status``.

    Rows without a user, time, currency or finite amount are left out. Amounts add as decimals, so that
    0.1 and 0.2 deposited and 0.3 withdrawn leave exactly 0. Days are added up before they are put in
    order, so an account's window has one row for each day.
    """
    def moved(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where(F.col("tx_status") == status).select(
            "user_id", "currency", F.to_date("event_timestamp").alias("event_date"), "amount", F.lit(kind).alias("kind")
        )

    rows = moved(deposits, "deposited").unionByName(moved(withdrawals, "withdrawn")).dropna()
    rows = rows.where(F.abs("amount") < float("inf"))
    exact = F.abs("amount") < EXACT_BELOW

    def total(kind: str) -> Column:
        own = F.col("kind") == kind
        return F.struct(
            F.coalesce(F.sum(F.when(own & exact, F.col("amount").try_cast("decimal(28,18)"))), F.lit(0)).alias("exact"),
            F.coalesce(F.sum(F.when(own & ~exact, F.col("amount"))), F.lit(0.0)).alias("large"),
        )

    days = rows.groupBy("user_id", "currency", "event_date").agg(
        total("deposited").alias("deposited"), total("withdrawn").alias("withdrawn")
    )
    so_far = Window.partitionBy("user_id", "currency").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)

    def held(part: str) -> Column:
        return F.sum(F.col(f"deposited.{part}") - F.col(f"withdrawn.{part}")).over(so_far).cast("double")

    return days.select(
        "user_id",
        "currency",
        "event_date",
        *[(F.col(f"{x}.exact").cast("double") + F.col(f"{x}.large")).alias(x) for x in ("deposited", "withdrawn")],
        (held("exact") + held("large")).alias("balance"),
    )
