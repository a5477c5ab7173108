"""Laws the reports must obey, on the smallest tables and on small invented inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import quality, reshape
from ledgerlens.plans import portfolio_reports, quality_reports, spending_reports
from ledgerlens.sources.tables import LEDGER_FILES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_weights_sum_to_one(spark, folder):
    w = portfolio_reports.holding_weights(spark, folder)
    for r in w.groupBy("ledger_id").agg(F.sum("weight").alias("s"), F.sum("value").alias("v")).collect():
        if r.v:
            assert r.s == pytest.approx(1.0)


def test_series_round_trip(spark, folder):
    ratios = spending_reports.monthly_expense_ratios(spark, folder)
    long = reshape.series_long(ratios)
    assert long.count() == 2 * ratios.count()
    back = reshape.series_long(reshape.series_wide(long).withColumnRenamed("x", "month"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, long.collect()))


def test_rollup_law(spark, folder):
    roll = {(r.ledger_id, r.node, r.currency): r.units for r in quality_reports.account_tree_rollup(spark, folder).collect()}
    own = {(r.ledger_id, r.account, r.currency): r.units for r in quality_reports.trial_balance(spark, folder).collect()}
    for (lg, node, ccy), units in roll.items():
        children = sum(
            u for (l2, n2, c2), u in roll.items()
            if l2 == lg and c2 == ccy and n2.startswith(node + ":") and n2.count(":") == node.count(":") + 1
        )
        assert units == own.get((lg, node, ccy), 0) + children


def test_category_totals_add_up(spark, folder):
    cats = spending_reports.category_totals(spark, folder).groupBy("ledger_id").agg(F.sum("expenses_usd").alias("c"))
    totals = {r.ledger_id: r.expenses_usd for r in spending_reports.period_totals(spark, folder).collect()}
    for r in cats.collect():
        assert r.c == pytest.approx(totals[r.ledger_id] or 0.0)


# Invented ledger text for the parser tests; it is made up for the test, not a real ledger.
TEXT_A = "\n".join([
    'option "title" "Test"',
    '  option "operating_currency" "USD"  ; main',
    "2024-01-01 commodity ABC",
    '  name: "Alpha"',
    '  name: "Alpha Two"',
    '  asset-class: "equity"',
    "2024-02-30 price ABC 1.5 USD",
    "2024-01-02 price ABC 1.25 USD ; close",
    '2024-01-03 * "Shop" "groceries" #food',
    "  Expenses:Food  10.00 USD",
    "  Assets:Bank",
    "garbage line",
    "2024-01-04 open Assets:Bank",
])
TEXT_B = "\n".join([
    "2024-01-04 open   Assets:Bank",
    '2024-01-03 * "Shop" "groceries" #food',
    "  Expenses:Food   10.00 USD",
    "  ; a comment",
    "  Assets:Bank",
    "",
    "2024-01-02 price ABC 1.25 USD ; close",
    "2024-01-01 commodity ABC",
    '  name: "Alpha"',
    '  name: "Alpha Two"',
    '  asset-class: "equity"',
    "2024-01-01 commodity ABC",
    '  name: "Alpha"',
    '  name: "Alpha Two"',
    '  asset-class: "equity"',
])


def _files(spark):
    ts = dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(1, "lg_a", 1, ts, "a.ledger", TEXT_A), (2, "lg_a", 2, ts, "a.ledger", TEXT_B)], LEDGER_FILES
    )


def test_unbalanced_detects_residual(spark):
    from decimal import Decimal

    from ledgerlens.sources.tables import POSTINGS

    ts = dt.datetime(2024, 1, 1)
    day = dt.date(2024, 1, 1)

    def leg(txn, leg_no, units, ccy, cost=None, cost_ccy=None):
        u = None if units is None else Decimal(units)
        c = None if cost is None else Decimal(cost)
        return ("lg", txn, leg_no, day, "Assets:X", u, ccy, c, cost_ccy, None, None, None, None, [], ts)

    rows = [
        leg(1, 0, "10", "USD"), leg(1, 1, "-10", "USD"),
        leg(2, 0, "2", "ETF", "100", "USD"), leg(2, 1, "-199.99", "USD"),
        leg(3, 0, "5", "USD"), leg(3, 1, None, "USD"),
    ]
    got = {(r.txn_id, r.weight_currency): r.residual for r in quality.unbalanced_transactions(spark.createDataFrame(rows, POSTINGS)).collect()}
    assert got == {(2, "USD"): Decimal("0.01"), (3, "USD"): None}


def test_category_model_follows_payee_mode(spark, data_root):
    """Suggestions for uncategorized rows follow the payee key's most frequent category."""
    from collections import Counter, defaultdict

    from ledgerlens.functions.text import payee_key_text
    from ledgerlens.operators import facts
    from ledgerlens.plans import quality_reports
    from ledgerlens.sources.tables import LedgerTables

    folder = f"{data_root}/sf0.01"
    t = LedgerTables.read(spark, folder)
    rows = facts.expense_facts(t.postings, t.prices).select("ledger_id", "txn_id", "leg", "account", "category", "payee").collect()
    counts = defaultdict(Counter)
    for r in rows:
        if r.account != "Expenses:Uncategorized" and r.payee is not None:
            counts[payee_key_text(r.payee)][r.category] += 1
    todo = {(r.ledger_id, r.txn_id, r.leg): r for r in rows if r.account == "Expenses:Uncategorized"}
    got = quality_reports.expense_category_model(spark, folder).collect()
    assert {(g.ledger_id, g.txn_id, g.leg) for g in got} == set(todo)
    labels = {r.category for r in rows if r.account != "Expenses:Uncategorized"}
    checked = hits = 0
    for g in got:
        assert g.category in labels and 0 <= g.confidence <= 1
        p = todo[(g.ledger_id, g.txn_id, g.leg)].payee
        if p is not None and payee_key_text(p) in counts:
            c = counts[payee_key_text(p)]
            checked += 1
            hits += c[g.category] == max(c.values())
    assert checked and hits / checked >= 0.9


def test_ratio_percentiles_rank_error(spark, data_root):
    """Each percentile is a value of the month whose rank is within the allowed distance."""
    import math
    from collections import defaultdict

    folder = f"{data_root}/sf0.01"
    values = defaultdict(list)
    for r in spending_reports.monthly_expense_ratios(spark, folder).collect():
        if r.gross is not None:
            values[r.month].append(r.gross)
    got = quality_reports.ratio_percentiles(spark, folder).collect()
    assert {g.month for g in got} == set(values)
    for g in got:
        vs = sorted(values[g.month])
        n = len(vs)
        assert g.ledgers == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_forecast_formula(spark, data_root):
    """Forecast = mean of the last twelve months × the calendar month's seasonal index."""
    from collections import defaultdict

    from ledgerlens.config import DEFAULT
    from ledgerlens.operators import forecast, facts
    from ledgerlens.sources.tables import LedgerTables

    folder = f"{data_root}/sf0.001"
    t = LedgerTables.read(spark, folder)
    exp = facts.expense_facts(t.postings, t.prices)
    series = defaultdict(dict)
    for r in forecast.monthly_spend(exp).collect():
        series[r.ledger_id][r.month] = r.spend
    got = forecast.expense_forecast(exp).collect()
    assert got
    for g in got:
        s = series[g.ledger_id]
        recent = [v for m, v in s.items() if m >= dt.date(2025, 6, 1)]
        level = sum(recent) / len(recent)
        mean = sum(s.values()) / len(s)
        cal = [v for m, v in s.items() if m.month == g.month.month]
        index = (sum(cal) / len(cal)) / mean if cal and mean else 1.0
        assert g.forecast_usd == pytest.approx(level * index, rel=1e-9, abs=1e-9)
        assert DEFAULT.report_month <= g.month


def test_ledgers_do_not_leak(spark, folder):
    """A ledger's daily net worth is the same whether or not other ledgers are in the tables."""
    from ledgerlens.operators import balances
    from ledgerlens.sources.tables import LedgerTables

    t = LedgerTables.read(spark, folder)
    one = sorted(r.ledger_id for r in t.ledgers.collect())[0]
    full = balances.networth_daily(t.postings, t.prices, t.ledgers).filter(F.col("ledger_id") == one)
    alone = balances.networth_daily(
        t.postings.filter(F.col("ledger_id") == one), t.prices, t.ledgers.filter(F.col("ledger_id") == one)
    )
    a = {(r.currency, r.date): r.net_worth for r in full.collect()}
    b = {(r.currency, r.date): r.net_worth for r in alone.collect()}
    assert a and set(a) == set(b)
    for k, v in a.items():
        assert b[k] == pytest.approx(v, rel=1e-9, abs=1e-6), k
