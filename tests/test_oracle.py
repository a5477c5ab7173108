"""Spark reports against independent DuckDB statements over the sf0.01 tables."""

import pytest
from ledgerlens.plans import quality_reports, spending_reports


def test_odd_tables_run(spark, data_root):
    """The odd copy of the tables (nulls, repeated rows and keys) goes through the main reports."""
    folder = f"{data_root}/odd"
    for report in (spending_reports.monthly_expense_ratios, quality_reports.unbalanced_transactions):
        report(spark, folder).collect()
