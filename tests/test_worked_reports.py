"""Report steps on small tables with worked answers: planning, allocation, labels and payees."""

import datetime as dt

import pytest

from ledgerlens.config import ReportParams
from ledgerlens.operators import portfolio, reshape, spending

D = dt.date
PARAMS = ReportParams(start=D(2023, 1, 1), as_of=D(2023, 3, 15))
SCENARIO = (
    "ledger_id string, scenario_id string, years int, return_rate double, swr double, dream double,"
    " save_rate double, birth_date date"
)


def test_allocation_leaves_cash_out_after_weighing(spark):
    holdings = spark.createDataFrame(
        [("lg", "A", "equity", "growth", 30.0), ("lg", "B", "equity", "GROWTH", 10.0), ("lg", "C", "bond", "", 20.0),
         ("lg", "USD", "currency", "growth", 40.0)],
        "ledger_id string, ticker string, asset_class string, portfolio string, value double",
    )
    rows = portfolio.portfolio_allocation(holdings, portfolio.holding_weights(holdings)).collect()
    got = {r.ticker: (r.portfolio, r.weight, r.share, r["rank"]) for r in rows}
    assert got == {"A": ("Growth", 0.3, 0.75, 1), "B": ("Growth", 0.1, 0.25, 2), "C": ("Sin portfolio", 0.2, 1.0, 1)}


def test_labels_shorten_large_values(spark):
    totals = spark.createDataFrame(
        [("lg", 2_500_000.0, 1_000_000.0, 100_000.0, None)],
        "ledger_id string, expenses_ars double, expenses_usd double, income_ars double, income_usd double",
    )
    budget = spark.createDataFrame(
        [("lg", -5_000_000.0, 150_000.0)], "ledger_id string, left_over_ars double, daily_budget_ars double"
    )
    (row,) = reshape.report_labels(totals, budget).collect()
    assert tuple(row)[1:] == ("$2.5 M", "1000.0 K USD", "$100000.00", None, "$-5000000.00", "$150.0 K")


def test_top_payees_join_spellings(spark):
    day = D(2023, 2, 1)
    rows = [("lg", 1, day, "Corner  Shop", 5.0), ("lg", 1, day, "corner shop", 6.0), ("lg", 2, day, "Bakery", 11.0),
            ("lg", 3, day, None, 99.0), ("lg", 4, D(2023, 3, 1), "Late", 99.0), ("lg", 5, day, "Kiosk", 12.0)]
    expenses = spark.createDataFrame(rows, "ledger_id string, txn_id long, date date, payee string, amount_usd double")
    got = sorted(tuple(r)[1:] for r in spending.payee_top_spend(expenses, PARAMS, top=2).collect())
    assert got == [(1, "kiosk", 12, 1), (2, "bakery", 11, 1)]
    got = sorted(tuple(r)[1:] for r in spending.payee_top_spend(expenses, PARAMS).collect())
    assert got[2] == (3, "corner shop", 11, 1)
