"""Hand-worked answers on a twelve-transaction ledger."""

import datetime as dt

import pytest

from golden import PARAMS, write_golden
from ledgerlens.plans import portfolio_reports, spending_reports


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_golden(spark, folder)
    return folder


def test_expense_amounts(spark, golden_dir):
    rows = {r.txn_id: r for r in spending_reports.expense_facts(spark, golden_dir, PARAMS).collect()}
    assert rows[2].amount_usd == pytest.approx(100)
    assert rows[4].amount_usd == pytest.approx(300)
    assert rows[6].amount_usd == pytest.approx(200)
    assert rows[10].amount_usd == pytest.approx(400)
    assert (rows[10].category, rows[10].subcategory) == ("Rent", "Rent")


def test_monthly_ratios(spark, golden_dir):
    params = PARAMS.__class__(start=PARAMS.start, as_of=PARAMS.as_of)
    got = {r.month: (r.gross, r.net) for r in spending_reports.monthly_expense_ratios(spark, golden_dir, params).collect()}
    assert got == {dt.date(2023, 1, 1): (20.0, 5.0), dt.date(2023, 2, 1): (8.0, 10.0), dt.date(2023, 3, 1): (20.0, 20.0)}


def test_holdings_with_bridges(spark, golden_dir):
    got = {r.ticker: (r.value, r.weight) for r in portfolio_reports.holding_weights(spark, golden_dir, PARAMS).collect()}
    assert got["ETF"] == pytest.approx((600, 0.6))
    assert got["LOCAL"] == pytest.approx((200, 0.2))
    assert got["REIT"] == pytest.approx((200, 0.2))


def test_fire_targets(spark, golden_dir):
    (r,) = portfolio_reports.fire_targets(spark, golden_dir).collect()
    assert r.dream_total == pytest.approx(1_714_285.71, abs=0.01)
    assert r.coast_number == pytest.approx(330_471.72, abs=0.01)


def test_balance_sheet_months(spark, golden_dir):
    from ledgerlens.operators import balances
    from ledgerlens.sources.tables import LedgerTables

    t = LedgerTables.read(spark, golden_dir)
    flows = balances.monthly_flows(t.postings, t.prices, t.ledgers)
    every = {r.date.month: r.net_worth for r in balances.balance_sheet(flows, PARAMS.__class__(as_of=PARAMS.as_of)).collect()}
    assert every == pytest.approx({1: 1600, 2: 3700, 3: 5300, 4: 5200})
    matched = {r.date.month: r.net_worth for r in balances.balance_sheet(flows, PARAMS, matched_months_only=True).collect()}
    assert matched == pytest.approx({1: 1600, 3: 3200})


def test_trailing_averages(spark, golden_dir):
    params = PARAMS.__class__(start=PARAMS.start, as_of=PARAMS.as_of, trailing_months=3)
    (inc,) = spending_reports.trailing_income(spark, golden_dir, params).collect()
    assert (inc.avg_income_usd, inc.avg_job_income_usd) == pytest.approx((2166.67, 1333.33), abs=0.01)
    (exp,) = spending_reports.trailing_expenses(spark, golden_dir, params).collect()
    assert exp.avg_expenses_usd == pytest.approx(300, abs=0.01)


def test_nested_transactions_flatten(spark):
    from ledgerlens.sources.postings import postings_from_transactions

    nested = spark.createDataFrame(
        [("lg", 1, dt.date(2024, 1, 1), "p", "n", ["t"], [("Assets:Bank", 5.0, "USD"), ("Income:Job", -5.0, "USD")])],
        "ledger_id string, txn_id long, date date, payee string, narration string, tags array<string>,"
        " postings array<struct<account:string, units:double, currency:string>>",
    )
    rows = sorted((r.leg, r.account, float(r.units)) for r in postings_from_transactions(nested).collect())
    assert rows == [(0, "Assets:Bank", 5.0), (1, "Income:Job", -5.0)]
