"""The daily warehouse job: validate the snapshots, rebuild the model, publish it, export reports.

Steps:

1. Validate before writing anything: no NULL currency or status (they become dimension keys), no
   text longer than its declared length, and every subtype table holding only its own rows. Any
   violation raises ``ModelValidationError`` and publishes nothing.
2. Build the seven model tables. Transactions and events take dense surrogate ids from their
   shared sequences; the id assignment is stored once and both facts of a sequence are cut
   from it.
3. Write every table into a new run folder (facts partitioned by ``event_date``) together with the
   orphan-user audit, then publish the run with a single commit record. A failed run leaves the
   previous model current.
4. Export the eight user-activity reports, read from the published model, as CSV.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger import schemas, workspace
from spreadledger.operators import audits, model, reports
from spreadledger.sinks import model_store
from spreadledger.sinks.day_store import refresh_days
from spreadledger.sinks.report_csv import export_reports
from spreadledger.sources import tables

MODEL_TABLES = ["user", "currency", "tx_status", "deposit", "withdrawal", "event", "login_event"]


class ModelValidationError(ValueError):
    """The snapshots break a rule of the model; nothing was published."""


def validation_failures(snapshots: dict[str, DataFrame]) -> list[str]:
    """Human-readable rule violations; one small aggregate per snapshot table."""
    failures = []
    for name in ("deposits", "withdrawals"):
        df = snapshots[name]
        row = df.agg(
            F.count_if(F.col("currency").isNull()).alias("currency"),
            F.count_if(F.col("tx_status").isNull()).alias("tx_status"),
        ).first()
        failures += [f"{name}.{c}: {row[c]} NULL values" for c in ("currency", "tx_status") if row[c]]
    lengths = audits.length_violations(snapshots, schemas.DECLARED_LENGTHS).collect()
    failures += [f"{r['table_name']}.{r['column_name']}: {r['violations']} values too long" for r in lengths]
    subtype = audits.subtype_rule_audit(
        model.deposit_fact(snapshots["deposits"]),
        model.withdrawal_fact(snapshots["withdrawals"]),
        model.login_fact(snapshots["user_events"]),
    ).where(F.col("violations") > 0)
    failures += [f"{r['table_name']}: {r['violations']} rows of another kind" for r in subtype.collect()]
    return failures


def _stored(numbered: DataFrame, table: str) -> DataFrame:
    """The rows written once and read back, in a folder for each ``table``: a fact reads only its own rows."""
    path = workspace.new_run_dir(numbered.sparkSession, "surrogate_ids")
    numbered.write.partitionBy(table).parquet(path)
    return numbered.sparkSession.read.schema(numbered.schema).parquet(path)


def build_model(snapshots: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven model tables, facts with surrogate ids and ``event_date``."""
    deposits, withdrawals, events = snapshots["deposits"], snapshots["withdrawals"], snapshots["user_events"]
    transactions = _stored(model.transaction_surrogate_ids(deposits, withdrawals), "type")
    numbered_events = _stored(model.event_surrogate_ids(events), "event_table")
    with_date = F.to_date("event_timestamp").alias("event_date")
    tx_columns = ["id", "event_timestamp", "user_id", "amount", "currency_code", "tx_status_code", "type"]
    return {
        "user": model.user_dimension(snapshots["user_snapshot"]),
        "currency": model.currency_dimension(deposits, withdrawals),
        "tx_status": model.status_dimension(deposits, withdrawals),
        "deposit": transactions.where(F.col("type") == "deposit").select(*tx_columns, with_date),
        "withdrawal": transactions.where(F.col("type") == "withdrawal").select(*tx_columns, "interface", with_date),
        "event": numbered_events.where(F.col("event_table") == "event").select(
            "id", *model.EVENT_COLUMNS, with_date
        ),
        "login_event": numbered_events.where(F.col("event_table") == "login_event").select(
            "id", *model.EVENT_COLUMNS, with_date
        ),
    }


def refresh_model(spark: SparkSession, snapshots: dict[str, DataFrame], model_root: str) -> tuple[str, dict[str, int]]:
    """Validate, build, write and publish the model; returns (run id, rows written per table)."""
    failures = validation_failures(snapshots)
    if failures:
        raise ModelValidationError("; ".join(failures))
    run_id = uuid.uuid4().hex
    run = model_store.run_path(model_root, run_id)
    counts = {}
    for name, df in build_model(snapshots).items():
        write = model_store.write_fact if "event_date" in df.columns else model_store.write_dimension
        counts[name] = write(df, f"{run}/{name}")
    # The audit is taken from what was written, not from the inputs again. Every table must open before it is published.
    written = {name: model_store.read_model_table(spark, model_root, name, run_id) for name in counts}
    facts = {t: written[t] for t in ("deposit", "withdrawal", "event")}
    audits.orphan_key_audit(written["user"], facts).write.parquet(f"{run}/_audit_orphans")
    model_store.publish(spark, model_root, run_id)
    return run_id, counts


def model_reports(spark: SparkSession, model_root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The eight user-activity reports over a published model, with their default parameters."""
    def read(table: str) -> DataFrame:
        return model_store.read_model_table(spark, model_root, table, run_id)

    deposit, withdrawal, login = read("deposit"), read("withdrawal"), read("login_event")
    return {
        "query1": reports.active_users_on_day(deposit, withdrawal),
        "query2": reports.users_without_deposit(read("user"), deposit),
        "query3": reports.frequent_depositors(deposit),
        "query4": reports.last_login(login),
        "query5": reports.login_counts_in_range(login),
        "query6": reports.deposit_currency_count(deposit),
        "query7": reports.withdrawal_currency_count(withdrawal),
        "query8": reports.deposit_total_on_day(deposit),
    }


def staging_snapshots(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, tables_dir, name) for name in schemas.SNAPSHOTS}


def warehouse_daily_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild, audit and publish the model from the staging tables, then export the reports.

    Returns one row per published model table with its row count.
    """
    root = root or workspace.new_run_dir(spark, "warehouse")
    run_id, counts = refresh_model(spark, staging_snapshots(spark, tables_dir), f"{root}/model")
    export_reports(model_reports(spark, f"{root}/model", run_id), f"{root}/reports")
    return spark.createDataFrame([(t, counts[t]) for t in MODEL_TABLES], "table_name string, row_count bigint")


def refresh_changed_days(spark: SparkSession, snapshots: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring the stored deposit, withdrawal and event facts up to date with new snapshots.

    Only days whose rows changed are written. Returns them: ``table_name, event_date, rows_before,
    rows_after``. Read the facts with ``sinks.day_store.read_days``.
    """
    facts = {
        "deposit": model.deposit_fact(snapshots["deposits"]),
        "withdrawal": model.withdrawal_fact(snapshots["withdrawals"]),
        "event": model.event_fact(snapshots["user_events"]),
    }
    return refresh_days(spark, facts, root)


def report_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Export the eight reports, computed over the staging tables, as one CSV output each."""
    out = out or workspace.new_run_dir(spark, "reports")
    snaps = staging_snapshots(spark, tables_dir)
    deposit = model.deposit_fact(snaps["deposits"])
    withdrawal = model.withdrawal_fact(snaps["withdrawals"])
    login = model.login_fact(snaps["user_events"])
    named = {
        "query1": reports.active_users_on_day(deposit, withdrawal),
        "query2": reports.users_without_deposit(model.user_dimension(snaps["user_snapshot"]), deposit),
        "query3": reports.frequent_depositors(deposit),
        "query4": reports.last_login(login),
        "query5": reports.login_counts_in_range(login),
        "query6": reports.deposit_currency_count(deposit),
        "query7": reports.withdrawal_currency_count(withdrawal),
        "query8": reports.deposit_total_on_day(deposit),
    }
    written = export_reports(named, out)
    return spark.createDataFrame(sorted(written.items()), "report string, row_count bigint")


DEFAULT_AD_HOC_SQL = """
SELECT currency_code, tx_status_code, type, COUNT(*) AS transactions, SUM(amount) AS total_amount
FROM all_transactions
GROUP BY currency_code, tx_status_code, type
"""


def run_sql_report(spark: SparkSession, views: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the model tables, registered as temporary views by name.

    ``args`` binds named parameters (``:day``) safely instead of formatting them into the text.
    Column names come from the result. The names are free again afterwards: the statement is bound
    to its tables when it is analysed, and temporary views of the caller are put back.
    """
    own = {t.name: spark.table(f"`{t.name}`") for t in spark.catalog.listTables() if t.isTemporary and t.name in views}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=args or None)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)


def ad_hoc_sql_report(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_AD_HOC_SQL, name: str = "ad_hoc",
                      out: str | None = None, args: dict | None = None) -> DataFrame:
    """Run a SQL statement, with named parameters if any, over the model built from the staging tables and export it as a report."""
    snaps = staging_snapshots(spark, tables_dir)
    deposit, withdrawal = model.deposit_fact(snaps["deposits"]), model.withdrawal_fact(snaps["withdrawals"])
    events = snaps["user_events"]
    views = {
        "user": model.user_dimension(snaps["user_snapshot"]),
        "deposit": deposit,
        "withdrawal": withdrawal,
        "event": model.event_fact(events),
        "login_event": model.login_fact(events),
        "all_transactions": model.all_transactions(deposit, withdrawal),
        "all_events": model.all_events(model.event_fact(events), model.login_fact(events)),
    }
    # Stored once, so that the export and the returned rows are the same whatever the statement does.
    stored = f"{workspace.new_run_dir(spark, 'ad_hoc_result')}/{name}"
    run_sql_report(spark, views, sql, args).write.parquet(stored)
    result = spark.read.parquet(stored)
    export_reports({name: result}, out or workspace.new_run_dir(spark, "ad_hoc"))
    return result


TRANSACTION_TOTALS_SQL = """
SELECT type, tx_status_code, COUNT(*) AS transactions, SUM(amount) AS total_amount
FROM all_transactions
WHERE currency_code = :currency
  AND CAST(event_timestamp AS DATE) BETWEEN CAST(:first_day AS DATE) AND CAST(:last_day AS DATE)
GROUP BY type, tx_status_code
"""


def parameterized_sql_report(spark: SparkSession, tables_dir: str, currency: str = "mxn",
                             first_day: str = "2021-05-01", last_day: str = "2021-05-31",
                             out: str | None = None) -> DataFrame:
    """Transactions and their total per type and status, for one currency and a range of days."""
    args = {"currency": currency, "first_day": first_day, "last_day": last_day}
    return ad_hoc_sql_report(spark, tables_dir, TRANSACTION_TOTALS_SQL, "transaction_totals", out, args)
