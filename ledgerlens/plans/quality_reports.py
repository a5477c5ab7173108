"""Account, data-quality, distribution and model report jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, ReportParams
from ..operators import balances, categorize, closure, facts, forecast, quality, spending
from ..sources.tables import LedgerTables
from .balance_reports import snapshots


def account_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return quality.account_hierarchy(t.postings, t.ledgers)


def trial_balance(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return quality.trial_balance(LedgerTables.read(spark, tables_dir).postings, params)


def account_tree_rollup(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return quality.account_tree_rollup(LedgerTables.read(spark, tables_dir).postings, params)


def unbalanced_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unbalanced_transactions(LedgerTables.read(spark, tables_dir).postings)


def duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_postings(LedgerTables.read(spark, tables_dir).postings)


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_postings(LedgerTables.read(spark, tables_dir).postings)


def price_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_feed_gaps(LedgerTables.read(spark, tables_dir).prices)


def payee_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payee_normalize(LedgerTables.read(spark, tables_dir).postings)


def approx_distinct_payees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_payees(LedgerTables.read(spark, tables_dir).postings)


def ratio_percentiles(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    ratios = spending.monthly_expense_ratios(facts.flow_facts(t.postings, t.prices, params), params)
    return quality.expense_ratio_spread(ratios)


def networth_quantiles(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return quality.networth_spread(snapshots(t, params))


def rate_closure(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return closure.rate_closure(t.prices, t.ledgers, params)


def unpriced_positions(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return closure.unpriced_positions(t.postings, t.prices, t.ledgers, params)


def expense_category_model(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return categorize.suggest_categories(facts.expense_facts(t.postings, t.prices, params))


def expense_forecast(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    t = LedgerTables.read(spark, tables_dir)
    return forecast.expense_forecast(facts.expense_facts(t.postings, t.prices, params), params)
