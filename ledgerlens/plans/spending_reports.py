"""Spending report jobs: each reads the input tables of a folder and returns one report.

Every function takes ``(spark, tables_dir)`` plus optional parameters and returns a
lazy DataFrame; nothing is collected. Reports that need both expense and income
rows take them from one converted ``flow_facts`` pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..operators import facts, spending, valuation
from ..sources.postings import unique_postings
from ..sources.tables import LedgerTables


def _tables(spark: SparkSession, tables_dir: str) -> LedgerTables:
    return LedgerTables.read(spark, tables_dir)


def _flows(
    spark: SparkSession, tables_dir: str, params: ReportParams, kinds=(facts.EXPENSE, facts.INCOME), dates=None
) -> DataFrame:
    """Converted expense and income rows; ``dates`` = (first, end) keeps first ≤ date < end.

    The date range is applied to the raw log, before de-duplication: copies of a
    posting are identical, so this is exact, and the range reaches the Parquet scan.
    """
    t = _tables(spark, tables_dir)
    postings = t.postings
    if dates is not None:
        postings = postings.filter((F.col("date") >= F.lit(dates[0])) & (F.col("date") < F.lit(dates[1])))
    return facts.flow_facts(postings, t.prices, params, kinds)


def _month(params: ReportParams):
    return (params.report_month, params.next_month)


def _expenses(spark, tables_dir, params, dates=None):
    return facts.expenses_of(_flows(spark, tables_dir, params, (facts.EXPENSE,), dates), params)


def _incomes(spark, tables_dir, params, dates=None):
    return facts.incomes_of(_flows(spark, tables_dir, params, (facts.INCOME,), dates), params)


def price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate per scope, pair and day, with inverse pairs."""
    return valuation.price_table(_tables(spark, tables_dir).prices)


def rate_as_of(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Latest known rate to each report currency for every currency and date the postings use."""
    from pyspark.sql import functions as F

    t = _tables(spark, tables_dir)
    probes = unique_postings(t.postings).select(
        "ledger_id", F.col("currency").alias("base"), "date", F.explode(F.array(*[F.lit(x) for x in params.targets])).alias("quote")
    )
    rates = valuation.lookup_rates(probes, valuation.price_table(t.prices))
    return rates.select(
        "ledger_id", F.col("base").alias("currency"), "date", F.col("quote").alias("target"), "rate", "rate_date"
    )


def convert_positions(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Every posting in each report currency at its own date, one row per posting and target."""
    from pyspark.sql import functions as F

    t = _tables(spark, tables_dir)
    conv = valuation.convert_postings(t.postings, t.prices, params.targets)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(x).alias("target"), F.col(f"amount_{x.lower()}").alias("value")) for x in params.targets])
    )
    return conv.select("ledger_id", "txn_id", "leg", stacked.alias("v")).select(
        "ledger_id", "txn_id", "leg", "v.target", "v.value"
    )


def market_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting valued at market in its cost currency on its own date."""
    t = _tables(spark, tables_dir)
    return valuation.market_values(unique_postings(t.postings), t.prices).select(
        "ledger_id", "txn_id", "leg", "value_number", "value_currency", "priced"
    )


def expense_facts(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return _expenses(spark, tables_dir, params)


def income_facts(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return _incomes(spark, tables_dir, params).drop("tags")


def monthly_expense_ratios(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.monthly_expense_ratios(_flows(spark, tables_dir, params), params)


def lifetime_expense_ratios(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.lifetime_expense_ratios(_flows(spark, tables_dir, params), params)


def net_expense_ratio(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.net_expense_ratio(_flows(spark, tables_dir, params), params)


def expense_ratio_band(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.expense_ratio_band(_flows(spark, tables_dir, params, dates=_month(params)), params)


def period_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.period_totals(_flows(spark, tables_dir, params, dates=_month(params)), params)


def category_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.category_totals(_expenses(spark, tables_dir, params, _month(params)), params)


def category_history_avg(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.category_history_avg(_expenses(spark, tables_dir, params), params)


def category_vs_history(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    exp = _expenses(spark, tables_dir, params)
    return spending.category_vs_history(
        spending.category_totals(exp, params), spending.category_history_avg(exp, params)
    )


def expenses_in_month(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.expenses_in_month(_expenses(spark, tables_dir, params, _month(params)), params)


def income_in_month(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.income_in_month(_incomes(spark, tables_dir, params, _month(params)), params)


def expense_listing(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.expense_listing(_expenses(spark, tables_dir, params, _month(params)), params)


def budget_remaining(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.budget_remaining(spending.period_totals(_flows(spark, tables_dir, params, dates=_month(params)), params), params)


def trailing_income(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.trailing_income(_incomes(spark, tables_dir, params), params)


def trailing_expenses(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.trailing_expenses(_expenses(spark, tables_dir, params), params)


def monthly_overview(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    flows = _flows(spark, tables_dir, params, dates=_month(params))
    totals = spending.period_totals(flows, params)
    cats = spending.category_totals(facts.expenses_of(flows, params), params)
    return spending.monthly_overview(totals, cats, params)


def rolling_savings_rate(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.rolling_savings_rate(_flows(spark, tables_dir, params), params)


def category_month_trend(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.category_month_trend(_expenses(spark, tables_dir, params), params)


def payee_top_spend(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return spending.payee_top_spend(_expenses(spark, tables_dir, params, (spending.add_months(params.report_month, -12), params.report_month)), params)


def series_long(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    from ..operators import reshape

    return reshape.series_long(monthly_expense_ratios(spark, tables_dir, params))


def series_wide(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    from ..operators import reshape

    return reshape.series_wide(series_long(spark, tables_dir, params))


def report_labels(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    from ..operators import reshape

    totals = spending.period_totals(_flows(spark, tables_dir, params, dates=_month(params)), params)
    return reshape.report_labels(totals, spending.budget_remaining(totals, params))
