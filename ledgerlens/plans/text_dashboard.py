"""A monthly dashboard for ledgers that exist only as text files."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..operators import balances, facts
from ..sources import ledger_text
from ..sources.tables import POSTINGS, PRICES


def ledgers_of(files: DataFrame, options: DataFrame) -> DataFrame:
    """Every ledger of ``files`` with the root names that its options set; the last option wins."""

    def root(option: str, default: str) -> Column:
        last = F.max_by("value", F.when(F.col("name") == option, F.col("line_no")))
        return F.coalesce(F.when(F.max(F.col("name") == option), last), F.lit(default))

    named = options.groupBy("ledger_id").agg(
        root("name_assets", "Assets").alias("assets_root"), root("name_liabilities", "Liabilities").alias("liabilities_root")
    )
    return files.select("ledger_id").distinct().join(named, "ledger_id", "left").fillna(
        {"assets_root": "Assets", "liabilities_root": "Liabilities"}
    )


def write_parsed(files: DataFrame, out: str) -> None:
    """Parse the latest revisions and write their postings, prices, options, commodities and load problems.

    A line that can't be read becomes a load problem and stops nothing else. Tables that an
    earlier run left in ``out`` are replaced.
    """
    lines = ledger_text.file_lines(ledger_text.latest_revisions(files))
    postings, problems = ledger_text.transactions(lines)
    tables = {
        "postings": postings,
        "prices": ledger_text.prices(lines),
        "options": ledger_text.options(lines),
        "commodities": ledger_text.commodities(lines),
        "load_problems": problems,
    }
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")


def monthly_dashboard(postings: DataFrame, prices: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Each ledger's USD income, expenses, share spent and net worth for every month up to the report's.

    Net worth is that of the month's first day. Months without a value show 0, and no share
    where there is no income.
    """
    usd = dataclasses.replace(params, targets=("USD",))
    amount, kind = F.col("amount_usd"), F.col("kind")
    flows = facts.flow_facts(postings.filter(F.col("date") >= F.lit(params.start)), prices, usd)
    months = flows.groupBy("ledger_id", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.when(kind == facts.INCOME, F.abs(amount))).alias("income_usd"),
        F.sum(F.when(kind == facts.EXPENSE, amount)).alias("expenses_usd"),
    )
    worth = balances.networth_monthly(postings, prices, ledgers, params).withColumnRenamed("date", "month")
    rows = worth.join(months, ["ledger_id", "month"], "left").fillna(0.0, ["income_usd", "expenses_usd"])
    ratio = F.when(F.col("income_usd") != 0, F.round(F.try_divide("expenses_usd", "income_usd"), 2))
    return rows.select("ledger_id", "month", "income_usd", "expenses_usd", ratio.alias("expense_ratio"), "net_worth")


def build(spark: SparkSession, files: DataFrame, out: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Parse ledger files into tables below ``out`` and write the dashboard from them.

    Each ledger is valued by the quotes in its own file alone. A rerun replaces all tables.
    """
    write_parsed(files, out)
    unknown = F.lit(None).cast("timestamp")
    postings = spark.read.parquet(f"{out}/postings").withColumn("loaded_at", unknown).select(*POSTINGS.names)
    prices = spark.read.parquet(f"{out}/prices").withColumnsRenamed({"line_no": "seq"}).withColumn("loaded_at", unknown)
    ledgers = ledgers_of(files, spark.read.parquet(f"{out}/options"))
    report = monthly_dashboard(postings, prices.select(*PRICES.names), ledgers, params)
    report.write.mode("overwrite").parquet(f"{out}/dashboard")
    return spark.read.schema(report.schema).parquet(f"{out}/dashboard")
