"""Batch jobs that write report tables, with a command line.

    python -m ledgerlens.plans.jobs monthly   --tables IN --out OUT --month 2026-06-01 --as-of 2026-06-15
    python -m ledgerlens.plans.jobs fire      --tables IN --out OUT --as-of 2026-06-15 --start 2023-01-01 [--scenarios PATH]
    python -m ledgerlens.plans.jobs portfolio --tables IN --out OUT --as-of 2026-06-15
    python -m ledgerlens.plans.jobs history   --tables IN --out OUT --as-of 2026-06-15
    python -m ledgerlens.plans.jobs clean     --tables IN --out OUT
    python -m ledgerlens.plans.jobs export    --tables IN --out OUT
    python -m ledgerlens.plans.jobs suggest   --tables IN --out OUT
    python -m ledgerlens.plans.jobs refresh   --tables IN --out OUT
    python -m ledgerlens.plans.jobs text      --tables IN --out OUT --as-of 2026-06-15 --start 2023-01-01
    python -m ledgerlens.plans.jobs merge     --tables IN --out OUT
    python -m ledgerlens.plans.jobs stream-postings|stream-spend|stream-ratios|stream-prices --tables IN --out OUT

Report tables are written with mode overwrite, so a rerun gives the same output;
per-ledger tables are partitioned by ``ledger_id``. ``refresh`` replaces only the
partitions of ledgers whose ledger text changed. ``merge`` and the streams keep their
progress below OUT: run again with the same folder, they go on where they stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportParams
from ..operators import balances, categorize, facts, investments, odds, planning, portfolio, quality, spending
from ..session import JOB_CONF, materialize
from ..sources import ledger_export, ledger_text
from ..sources import postings as posting_source
from ..sources.tables import LedgerTables, SCENARIOS, read_table, table_path
from ..streaming import postings_stream
from . import posting_jobs, text_dashboard


def _write(df: DataFrame, path: str, by_ledger: bool = True) -> None:
    w = df.write.mode("overwrite")
    (w.partitionBy("ledger_id") if by_ledger else w).parquet(path)


def monthly_dashboard(spark: SparkSession, tables_dir: str, out: str, params: ReportParams) -> None:
    """Dashboard rows, category totals with history comparison, expense listing and ratios."""
    t = LedgerTables.read(spark, tables_dir)
    flows = materialize(facts.flow_facts(t.postings, t.prices, params))
    expenses = facts.expenses_of(flows, params)
    totals = spending.period_totals(flows, params)
    cats = spending.category_totals(expenses, params)
    _write(spending.monthly_overview(totals, cats, params), f"{out}/overview")
    _write(cats, f"{out}/category_totals")
    _write(spending.category_vs_history(cats, spending.category_history_avg(expenses, params)), f"{out}/category_vs_history")
    _write(spending.expense_listing(expenses, params), f"{out}/expense_listing")
    _write(spending.monthly_expense_ratios(flows, params), f"{out}/monthly_ratios")


def fire_report(spark: SparkSession, tables_dir: str, out: str, params: ReportParams, scenarios_path: str | None = None) -> None:
    """Progress per scenario, contribution plans with their odds, and each trajectory joined with its coast curve."""
    t = LedgerTables.read(spark, tables_dir)
    scenarios = spark.read.schema(SCENARIOS).parquet(scenarios_path) if scenarios_path else t.scenarios
    histories = materialize(balances.networth_and_invested(t.postings, t.prices, t.ledgers, params))
    daily = histories.select("ledger_id", "date", F.col("net_worth_total").alias("net_worth"))
    flows = facts.flow_facts(spending.trailing_postings(t.postings, params), t.prices, params)
    income = spending.trailing_income(facts.incomes_of(flows, params), params)
    expenses = spending.trailing_expenses(facts.expenses_of(flows, params), params)
    initial = daily.filter(F.col("date") == F.lit(params.as_of)).select("ledger_id", F.col("net_worth").alias("initial"))
    plans = materialize(planning.contribution_plans(scenarios, income, expenses, initial, params))
    yoy = balances.networth_yoy(histories, t.ledgers, params)
    _write(planning.fire_progress(planning.fire_targets(scenarios), yoy), f"{out}/progress")
    _write(plans.select("ledger_id", "scenario_id", *planning.PLANS, "goal_met"), f"{out}/plans")
    _write(odds.retirement_odds(plans), f"{out}/odds")
    trajectory = planning.networth_trajectory(daily, scenarios, planning.networth_projection(plans, params))
    _write(planning.trajectory_vs_coast(trajectory, planning.coast_curve(scenarios, params)), f"{out}/trajectory")


def portfolio_report(spark: SparkSession, tables_dir: str, out: str, params: ReportParams) -> None:
    """Holdings with weights, allocation slices now and by month, gains, returns and the daily sub-portfolio history."""
    t = LedgerTables.read(spark, tables_dir)
    h = materialize(portfolio.holdings(t.postings, t.prices, t.commodities, t.ledgers, params))
    w = portfolio.holding_weights(h)
    _write(h.join(w.select("ledger_id", "ticker", "weight"), ["ledger_id", "ticker"]), f"{out}/holdings")
    _write(portfolio.portfolio_allocation(h, w), f"{out}/allocation")
    history = portfolio.allocation_history(t.postings, t.prices, t.commodities, t.ledgers, params)
    history.repartition("date").write.mode("overwrite").partitionBy("date").parquet(f"{out}/allocation_history")
    gains = investments.investment_gains(t.postings, t.prices, params)
    _write(gains, f"{out}/gains")
    _write(investments.investment_returns(t.postings, t.prices, t.ledgers, params), f"{out}/returns", by_ledger=False)
    _write(balances.subportfolio_history(t.postings, t.prices, t.ledgers, params), f"{out}/subportfolio_history")


def daily_history(spark: SparkSession, tables_dir: str, out: str, params: ReportParams) -> None:
    """The daily net-worth history in every valuation currency, partitioned by ledger."""
    t = LedgerTables.read(spark, tables_dir)
    _write(balances.networth_daily(t.postings, t.prices, t.ledgers, params), f"{out}/networth_daily")


def clean_table(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The clean posting table, its quarantine and the unbalanced-transaction list beside it."""
    t = LedgerTables.read(spark, tables_dir)
    posting_jobs.write_clean_postings(t.postings, t.ledgers, out)
    # From the raw log: without its invalid legs, a transaction would balance or not by accident.
    _write(quality.unbalanced_transactions(t.postings), f"{out}/unbalanced", by_ledger=False)


def export_text(spark: SparkSession, tables_dir: str, out: str) -> None:
    """One ledger file for each ledger and a shared one, for tools that read ledger text."""
    t = LedgerTables.read(spark, tables_dir)
    directives = ledger_export.directives(posting_source.clean_postings(t.postings, t.ledgers), t.prices, t.commodities)
    ledger_export.write_files(directives, t.ledgers, out)


def category_suggestions(spark: SparkSession, tables_dir: str, out: str, params: ReportParams) -> None:
    """A suggested category for every uncategorized expense."""
    t = LedgerTables.read(spark, tables_dir)
    suggested = categorize.suggest_categories(facts.expense_facts(t.postings, t.prices, params))
    _write(suggested, f"{out}/category_suggestions", by_ledger=False)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _replace_ledgers(rows: DataFrame, ledgers: DataFrame, path: str) -> None:
    """Replace the rows of ``ledgers`` in the table at ``path``; other ledgers stay as they are.

    Dynamic overwrite replaces only partitions that receive rows. A ledger that had rows
    and has none now gets an empty partition.
    """
    spark = rows.sparkSession
    emptied = []
    if _exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select("ledger_id").distinct()
        gone = stored.join(ledgers, "ledger_id", "left_semi").join(rows, "ledger_id", "left_anti")
        emptied = [row["ledger_id"] for row in gone.collect()]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ledger_id").parquet(path)
    empty = spark.createDataFrame([], rows.drop("ledger_id").schema)
    for ledger in emptied:
        empty.write.mode("overwrite").parquet(f"{path}/ledger_id={ledger}")


def refresh_changed(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Rebuild the tables of ledgers whose text differs from what was last built, and of no others.

    The fingerprint of each ledger's latest revision is compared with the one stored when its
    tables were built; a ledger without one counts as changed. The list of changed ledgers is
    written first, then their postings, prices, commodities, load problems and failed balance
    checks replace the old ones. The fingerprints come last, so a run that stops before is simply repeated. Options
    are no part of a fingerprint; their small table is written anew for all ledgers. Returns
    the list of changed ledgers.
    """
    latest = ledger_text.latest_revisions(LedgerTables.read(spark, tables_dir).ledger_files)
    current = materialize(ledger_text.fingerprints(latest).select("ledger_id", "fingerprint"))
    built = f"{out}/built"
    changed = current
    if _exists(spark, built):
        stored = spark.read.schema(current.schema).parquet(built)
        changed = materialize(current.join(stored, ["ledger_id", "fingerprint"], "left_anti"))
    ledgers = changed.select("ledger_id")
    _write(ledgers, f"{out}/changed_ledgers", by_ledger=False)
    _write(ledger_text.options(ledger_text.file_lines(latest)), f"{out}/options", by_ledger=False)
    lines = ledger_text.file_lines(latest.join(ledgers, "ledger_id", "left_semi"))
    postings, problems = ledger_text.transactions(lines)
    tables = {
        "postings": postings,
        "prices": ledger_text.prices(lines),
        "commodities": ledger_text.commodities(lines),
        "load_problems": problems,
        "failed_balances": ledger_text.balance_assertions(lines, postings).filter(~F.col("holds")),
    }
    for name, rows in tables.items():
        _replace_ledgers(materialize(rows), ledgers, f"{out}/{name}")
    _replace_ledgers(changed, ledgers, built)
    return ledgers


def _date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _stream(name: str, spark: SparkSession, tables_dir: str, out: str, params: ReportParams) -> None:
    """Process the rows that arrived since the last run of the stream ``name``."""
    t = LedgerTables.read(spark, tables_dir)
    postings, progress = table_path(tables_dir, "postings"), f"{out}/_checkpoint"
    if name == "postings":
        postings_stream.ingest_postings_stream(spark, postings, t.ledgers, out, progress)
    elif name == "spend":
        postings_stream.daily_spend_stream(spark, postings, t.prices, out, progress, params)
    elif name == "ratios":
        postings_stream.monthly_ratios_stream(spark, postings, t.prices, out, progress, params)
    else:
        postings_stream.latest_prices_stream(spark, table_path(tables_dir, "prices"), f"{out}/latest", progress)


STREAMS = ["postings", "spend", "ratios", "prices"]
JOBS = ["monthly", "fire", "portfolio", "history", "clean", "export", "suggest", "refresh", "text", "merge", *[f"stream-{x}" for x in STREAMS]]


def _merge(spark: SparkSession, tables_dir: str, out: str) -> None:
    t = LedgerTables.read(spark, tables_dir)
    posting_jobs.upsert_by_day(spark, t.postings, t.ledgers, out)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="ledgerlens.plans.jobs")
    ap.add_argument("job", choices=JOBS)
    ap.add_argument("--tables", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--as-of", type=_date, default=None)
    ap.add_argument("--start", type=_date, default=None)
    ap.add_argument("--month", type=_date, default=None)
    ap.add_argument("--scenarios", default=None)
    a = ap.parse_args(argv)
    base = ReportParams()
    params = ReportParams(
        start=a.start or base.start, as_of=a.as_of or base.as_of, month=a.month
    )
    spark = SparkSession.builder.appName(f"ledgerlens-{a.job}").config(map=JOB_CONF).getOrCreate()
    jobs = {
        "monthly": lambda: monthly_dashboard(spark, a.tables, a.out, params),
        "fire": lambda: fire_report(spark, a.tables, a.out, params, a.scenarios),
        "portfolio": lambda: portfolio_report(spark, a.tables, a.out, params),
        "history": lambda: daily_history(spark, a.tables, a.out, params),
        "clean": lambda: clean_table(spark, a.tables, a.out),
        "export": lambda: export_text(spark, a.tables, a.out),
        "suggest": lambda: category_suggestions(spark, a.tables, a.out, params),
        "refresh": lambda: refresh_changed(spark, a.tables, a.out),
        "text": lambda: text_dashboard.build(spark, read_table(spark, a.tables, "ledger_files"), a.out, params),
        "merge": lambda: _merge(spark, a.tables, a.out),
        **{f"stream-{x}": lambda x=x: _stream(x, spark, a.tables, a.out, params) for x in STREAMS},
    }
    jobs[a.job]()


if __name__ == "__main__":
    main()
