"""Model-building and audit jobs over a folder of staging tables.

Facts are stored partitioned by ``event_date`` in a new run folder under the shared checkpoint
folder and returned as read back, so a caller sees exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spreadledger import schemas, workspace
from spreadledger.operators import audits, model
from spreadledger.sinks.model_store import write_fact
from spreadledger.sources import tables


def known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.known_users(tables.user_snapshot(spark, tables_dir))


def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.user_dimension(tables.user_snapshot(spark, tables_dir))


USER_DIMENSION_SQL = "SELECT DISTINCT user_id FROM user_snapshot WHERE user_id IS NOT NULL"

KNOWN_USERS_SQL = "SELECT user_id FROM user_snapshot WHERE user_id IS NOT NULL"


def currency_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.currency_dimension(tables.deposits(spark, tables_dir), tables.withdrawals(spark, tables_dir))


CURRENCY_DIMENSION_SQL = """
WITH v AS (SELECT currency AS currency_code FROM deposits UNION ALL SELECT currency FROM withdrawals)
SELECT DISTINCT currency_code FROM v
WHERE (SELECT COUNT(*) FROM v WHERE currency_code IS NULL) = 0
"""


def status_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.status_dimension(tables.deposits(spark, tables_dir), tables.withdrawals(spark, tables_dir))


STATUS_DIMENSION_SQL = """
WITH v AS (SELECT tx_status AS tx_status_code FROM deposits UNION ALL SELECT tx_status FROM withdrawals)
SELECT DISTINCT tx_status_code FROM v
WHERE (SELECT COUNT(*) FROM v WHERE tx_status_code IS NULL) = 0
"""


def _stored_fact(spark: SparkSession, fact: DataFrame, name: str) -> DataFrame:
    path = f"{workspace.new_run_dir(spark, 'facts')}/{name}"
    write_fact(fact, path)
    fields = [f for f in fact.schema.fields if f.name != "event_date"]
    schema = T.StructType(fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def deposit_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deposit row with renamed codes, the type tag and its event date, stored by day."""
    return _stored_fact(spark, model.deposit_fact(tables.deposits(spark, tables_dir)), "deposit")


DEPOSIT_FACT_SQL = """
SELECT event_timestamp, user_id, amount, currency AS currency_code, tx_status AS tx_status_code,
       'deposit' AS type, CAST(event_timestamp AS DATE) AS event_date FROM deposits
"""


def withdrawal_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_fact(spark, model.withdrawal_fact(tables.withdrawals(spark, tables_dir)), "withdrawal")


WITHDRAWAL_FACT_SQL = """
SELECT event_timestamp, user_id, amount, currency AS currency_code, tx_status AS tx_status_code,
       'withdrawal' AS type, interface, CAST(event_timestamp AS DATE) AS event_date FROM withdrawals
"""


def event_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_fact(spark, model.event_fact(tables.user_events(spark, tables_dir)), "event")


EVENT_FACT_SQL = """
SELECT event_timestamp, user_id, event_name, CAST(event_timestamp AS DATE) AS event_date FROM user_events
"""


def login_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_fact(spark, model.login_fact(tables.user_events(spark, tables_dir)), "login_event")


LOGIN_FACT_SQL = """
SELECT event_timestamp, user_id, event_name, CAST(event_timestamp AS DATE) AS event_date
FROM user_events WHERE event_name = 'login'
"""


def all_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.all_transactions(
        model.deposit_fact(tables.deposits(spark, tables_dir)),
        model.withdrawal_fact(tables.withdrawals(spark, tables_dir)),
    )


ALL_TRANSACTIONS_SQL = """
SELECT event_timestamp, user_id, amount, currency AS currency_code, tx_status AS tx_status_code,
       'deposit' AS type FROM deposits
UNION ALL
SELECT event_timestamp, user_id, amount, currency, tx_status, 'withdrawal' FROM withdrawals
"""


def all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.user_events(spark, tables_dir)
    return model.all_events(model.event_fact(events), model.login_fact(events))


ALL_EVENTS_SQL = """
SELECT event_timestamp, user_id, event_name FROM user_events
UNION ALL
SELECT event_timestamp, user_id, event_name FROM user_events WHERE event_name = 'login'
"""


def transaction_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.transaction_surrogate_ids(tables.deposits(spark, tables_dir), tables.withdrawals(spark, tables_dir))


TRANSACTION_SURROGATE_IDS_SQL = """
WITH t AS (
  SELECT 0 AS tbl, id AS sid, event_timestamp, user_id, amount, currency AS currency_code,
         tx_status AS tx_status_code, 'deposit' AS type, CAST(NULL AS VARCHAR) AS interface FROM deposits
  UNION ALL
  SELECT 1, id, event_timestamp, user_id, amount, currency, tx_status, 'withdrawal', interface FROM withdrawals
)
SELECT ROW_NUMBER() OVER (ORDER BY tbl, event_timestamp NULLS LAST, sid NULLS LAST, user_id NULLS LAST,
         amount NULLS LAST, currency_code NULLS LAST, tx_status_code NULLS LAST, interface NULLS LAST) AS id,
       event_timestamp, user_id, amount, currency_code, tx_status_code, type, interface
FROM t
"""


def event_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.event_surrogate_ids(tables.user_events(spark, tables_dir))


EVENT_SURROGATE_IDS_SQL = """
WITH t AS (
  SELECT 0 AS tbl, 'event' AS event_table, id AS sid, event_timestamp, user_id, event_name FROM user_events
  UNION ALL
  SELECT 1, 'login_event', id, event_timestamp, user_id, event_name FROM user_events WHERE event_name = 'login'
)
SELECT ROW_NUMBER() OVER (ORDER BY tbl, event_timestamp NULLS LAST, sid NULLS LAST, user_id NULLS LAST,
         event_name NULLS LAST) AS id,
       event_table, event_timestamp, user_id, event_name
FROM t
"""


def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.primary_key_audit(
        {
            "deposits": (tables.deposits(spark, tables_dir), "id"),
            "withdrawals": (tables.withdrawals(spark, tables_dir), "id"),
            "user_events": (tables.user_events(spark, tables_dir), "id"),
            "user_snapshot": (tables.user_snapshot(spark, tables_dir), "user_id"),
        }
    )


PRIMARY_KEY_AUDIT_SQL = """
SELECT 'deposits' AS table_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM deposits GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'withdrawals', CAST(id AS VARCHAR), COUNT(*) FROM withdrawals GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'user_events', CAST(id AS VARCHAR), COUNT(*) FROM user_events GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'user_snapshot', user_id, COUNT(*) FROM user_snapshot GROUP BY user_id HAVING user_id IS NULL OR COUNT(*) > 1
"""


def orphan_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_key_audit(
        model.user_dimension(tables.user_snapshot(spark, tables_dir)),
        {
            "deposit": tables.deposits(spark, tables_dir),
            "withdrawal": tables.withdrawals(spark, tables_dir),
            "event": tables.user_events(spark, tables_dir),
        },
    )


ORPHAN_KEY_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM user_snapshot WHERE user_id IS NOT NULL),
f AS (
  SELECT 'deposit' AS table_name, user_id FROM deposits
  UNION ALL SELECT 'withdrawal', user_id FROM withdrawals
  UNION ALL SELECT 'event', user_id FROM user_events
)
SELECT table_name, user_id, COUNT(*) AS "rows" FROM f
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u)
GROUP BY table_name, user_id
"""


def subtype_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.user_events(spark, tables_dir)
    return audits.subtype_rule_audit(
        model.deposit_fact(tables.deposits(spark, tables_dir)),
        model.withdrawal_fact(tables.withdrawals(spark, tables_dir)),
        model.login_fact(events),
    )


SUBTYPE_RULE_AUDIT_SQL = """
WITH d AS (SELECT 'deposit' AS type FROM deposits),
w AS (SELECT 'withdrawal' AS type FROM withdrawals),
l AS (SELECT event_name FROM user_events WHERE event_name = 'login')
SELECT 'deposit' AS table_name, COUNT(*) FILTER (WHERE type <> 'deposit') AS violations FROM d
UNION ALL SELECT 'withdrawal', COUNT(*) FILTER (WHERE type <> 'withdrawal') FROM w
UNION ALL SELECT 'login_event', COUNT(*) FILTER (WHERE event_name <> 'login') FROM l
"""


def domain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshots = {name: tables.read_table(spark, tables_dir, name) for name in schemas.DECLARED_LENGTHS}
    return audits.domain_audit(snapshots, schemas.DECLARED_LENGTHS)


DOMAIN_AUDIT_SQL = """
SELECT 'user_snapshot' AS table_name, 'user_id' AS column_name, COUNT(*) FILTER (WHERE length(user_id) > 32) AS violations FROM user_snapshot
UNION ALL SELECT 'deposits', 'user_id', COUNT(*) FILTER (WHERE length(user_id) > 32) FROM deposits
UNION ALL SELECT 'deposits', 'currency', COUNT(*) FILTER (WHERE length(currency) > 16) FROM deposits
UNION ALL SELECT 'deposits', 'tx_status', COUNT(*) FILTER (WHERE length(tx_status) > 16) FROM deposits
UNION ALL SELECT 'withdrawals', 'user_id', COUNT(*) FILTER (WHERE length(user_id) > 32) FROM withdrawals
UNION ALL SELECT 'withdrawals', 'interface', COUNT(*) FILTER (WHERE length(interface) > 16) FROM withdrawals
UNION ALL SELECT 'withdrawals', 'currency', COUNT(*) FILTER (WHERE length(currency) > 16) FROM withdrawals
UNION ALL SELECT 'withdrawals', 'tx_status', COUNT(*) FILTER (WHERE length(tx_status) > 16) FROM withdrawals
UNION ALL SELECT 'user_events', 'user_id', COUNT(*) FILTER (WHERE length(user_id) > 32) FROM user_events
UNION ALL SELECT 'user_events', 'event_name', COUNT(*) FILTER (WHERE length(event_name) > 32) FROM user_events
"""
