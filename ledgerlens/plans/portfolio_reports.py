"""Portfolio and retirement-planning report jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..operators import balances, facts, investments, odds, planning, portfolio, spending
from ..session import materialize, store
from ..sources.tables import LedgerTables


def commodity_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return portfolio.commodity_catalog(t.commodities, t.ledgers)


def _holdings(t: LedgerTables, params: ReportParams) -> DataFrame:
    return portfolio.holdings(t.postings, t.prices, t.commodities, t.ledgers, params)


def holdings(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return _holdings(LedgerTables.read(spark, tables_dir), params)


def holding_weights(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return portfolio.holding_weights(_holdings(LedgerTables.read(spark, tables_dir), params))


def portfolio_allocation(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    h = materialize(_holdings(LedgerTables.read(spark, tables_dir), params))
    return portfolio.portfolio_allocation(h, portfolio.holding_weights(h))


def allocation_history(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return portfolio.allocation_history(t.postings, t.prices, t.commodities, t.ledgers, params)


def investment_returns(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return investments.investment_returns(t.postings, t.prices, t.ledgers, params)


def investment_gains(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return investments.investment_gains(t.postings, t.prices, params)


def select_postings(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return portfolio.select_postings(LedgerTables.read(spark, tables_dir).postings, params)


def fire_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.fire_targets(LedgerTables.read(spark, tables_dir).scenarios)


def _plans(t: LedgerTables, params: ReportParams, daily_usd: DataFrame | None = None) -> DataFrame:
    """Contribution plans; today's net worth comes from ``daily_usd`` when the caller has it,
    else from a one-day valuation."""
    flows = facts.flow_facts(spending.trailing_postings(t.postings, params), t.prices, params)
    income = spending.trailing_income(facts.incomes_of(flows, params), params)
    expenses = spending.trailing_expenses(facts.expenses_of(flows, params), params)
    if daily_usd is None:
        initial = balances.networth_on(t.postings, t.prices, t.ledgers, params.as_of)
    else:
        initial = daily_usd.filter(F.col("date") == F.lit(params.as_of)).select("ledger_id", "net_worth")
    initial = initial.withColumnRenamed("net_worth", "initial")
    return planning.contribution_plans(t.scenarios, income, expenses, initial, params)


def contribution_plans(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    p = _plans(LedgerTables.read(spark, tables_dir), params)
    return p.select("ledger_id", "scenario_id", "probable", "possible", "conservative", "optimal", "goal_met")


def networth_projection(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return planning.networth_projection(_plans(LedgerTables.read(spark, tables_dir), params), params)


def _daily_usd(t: LedgerTables, params: ReportParams) -> DataFrame:
    usd_only = t.ledgers.withColumn("operating_currencies", F.array().cast("array<string>"))
    return balances.networth_daily(t.postings, t.prices, usd_only, params)


def _trajectory(t: LedgerTables, params: ReportParams) -> DataFrame:
    daily = store(_daily_usd(t, params).select("ledger_id", "date", "net_worth"), "daily-networth")
    projection = planning.networth_projection(_plans(t, params, daily), params)
    return planning.networth_trajectory(daily, t.scenarios, projection)


def networth_trajectory(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return _trajectory(LedgerTables.read(spark, tables_dir), params)


def coast_curve(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return planning.coast_curve(LedgerTables.read(spark, tables_dir).scenarios, params)


def fire_progress(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    histories = balances.networth_and_invested(t.postings, t.prices, t.ledgers, params, balances.compared_days(params))
    yoy = balances.networth_yoy(histories, t.ledgers, params)
    return planning.fire_progress(planning.fire_targets(t.scenarios), yoy)


def trajectory_vs_coast(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return planning.trajectory_vs_coast(_trajectory(t, params), planning.coast_curve(t.scenarios, params))


def goal_reach_month(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    p = _plans(LedgerTables.read(spark, tables_dir), params)
    return planning.goal_reach_month(p, planning.networth_projection(p, params))


def retirement_odds(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return odds.retirement_odds(_plans(LedgerTables.read(spark, tables_dir), params))
