"""Integrity audits of the staging snapshots and the model.

The model's constraints (primary keys, foreign keys, subtype rules, declared text lengths) are run
as audits that return the violating values instead of rejecting rows. All audits are aggregates:
they shuffle at most one row per distinct key per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_audit(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys that are NULL or occur in more than one row, per table.

    ``keyed`` maps a table name to (table, key column). Returns table_name, key_value (as text,
    NULL for the NULL key) and occurrences. The keys of all tables go through one aggregate, so
    the audit is a single shuffle; repeated keys are combined map-side.
    """
    keys = _union_all(
        [
            df.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"))
            for name, (df, key) in keyed.items()
        ]
    )
    counts = keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def orphan_key_audit(users_dim: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL user is missing from the user dimension, counted per user.

    The users of all facts are counted in one aggregate before a single anti join, so a busy user
    contributes one row per table; the orphans are only reported, never removed from the facts.
    """
    users = _union_all(
        [df.select(F.lit(name).alias("table_name"), "user_id") for name, df in facts.items()]
    ).where(F.col("user_id").isNotNull())
    per_user = users.groupBy("table_name", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_user.join(users_dim.select("user_id"), "user_id", "left_anti").select("table_name", "user_id", "rows")


def subtype_rule_audit(deposits_fact: DataFrame, withdrawals_fact: DataFrame, logins_fact: DataFrame) -> DataFrame:
    """Rows of each subtype table that break its rule; a NULL value passes, as in a CHECK."""
    checks = [
        ("deposit", deposits_fact, F.col("type") != F.lit("deposit")),
        ("withdrawal", withdrawals_fact, F.col("type") != F.lit("withdrawal")),
        ("login_event", logins_fact, F.col("event_name") != F.lit("login")),
    ]
    return _union_all(
        [
            df.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("violations")).select(
                F.lit(name).alias("table_name"), "violations"
            )
            for name, df, bad in checks
        ]
    )


def domain_audit(tables: dict[str, DataFrame], lengths: dict[str, dict[str, int]]) -> DataFrame:
    """Values longer than their declared length, counted per table and column (0 when none).

    Length is in Unicode characters; NULL passes. One aggregate pass per table computes all of its
    columns at once.
    """
    frames = []
    for name, columns in lengths.items():
        df = tables[name]
        counts = df.agg(
            *[F.count_if(F.coalesce(F.length(c) > F.lit(n), F.lit(False))).alias(c) for c, n in columns.items()]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        frames.append(
            counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, violations)").select(
                F.lit(name).alias("table_name"), "column_name", "violations"
            )
        )
    return _union_all(frames)


def length_violations(tables: dict[str, DataFrame], lengths: dict[str, dict[str, int]]) -> DataFrame:
    """The domain audit's non-zero rows."""
    return domain_audit(tables, lengths).where(F.col("violations") > 0)
