"""Returns, gains, allocation over time and retirement odds against plain readings of their rules."""

import copy
import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReportParams
from ledgerlens.operators import investments, odds, portfolio
from ledgerlens.plans import portfolio_reports
from ledgerlens.sources.tables import LedgerTables
from test_bruteforce import Book

END = dt.date(2026, 6, 15)
START = dt.date(2025, 6, 15)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def book(spark, folder):
    return Book(spark, folder)


def solved(spark, *equations):
    rows = [(i, [(float(a), float(t)) for a, t in terms]) for i, terms in enumerate(equations)]
    table = spark.createDataFrame(rows, "id int, terms array<struct<amount:double,years:double>>").repartition(1)
    found = table.select("id", investments.solve_return(F.col("terms")).alias("x")).collect()
    return [row["x"] for row in sorted(found)]


def test_return_equation(spark):
    # In y = (1 + x)^0.5: the products name the solutions for y.
    def quadratic(a, b, scale=1.0):
        return [(scale, 1.0), (-scale * (a + b), 0.5), (scale * a * b, 0.0)]

    found = solved(
        spark,
        [(1000, 1), (-1100, 0)],
        quadratic(1.5, 0.9),
        quadratic(1.2, 1.2004, 1e4),
        [(1, 1), (1, 0.5), (1, 0)],
        [(0, 1), (0, 0)],
        [(1, 1), (-100, 0)],
        [(100, 1), (-100, 0)],
    )
    assert found[0] == pytest.approx(0.1)
    assert found[1] == pytest.approx(0.9**2 - 1)
    assert found[2] == pytest.approx(1.2**2 - 1)
    assert found[3:6] == [None, None, None]
    assert found[6] == pytest.approx(0, abs=1e-12)


def test_investment_returns_solve_each_ledgers_flows(spark, folder, book):
    invested = copy.copy(book)
    invested.postings = [p for p in book.postings if p.account.startswith("Assets:Inversiones")]
    rows = portfolio_reports.investment_returns(spark, folder).collect()
    assert {row.ledger_id for row in rows} == set(book.ledgers)
    solutions = 0
    for row in rows:
        for value, day in ((row.start_value, START), (row.end_value, END)):
            want = invested.networth(row.ledger_id, "USD", day)
            assert value == pytest.approx(want["assets"] + want["liabilities"], rel=1e-9, abs=1e-6)
        flows = []
        for p in invested.postings:
            if p.ledger_id != row.ledger_id or p.units is None or not START <= p.date < END:
                continue
            if book.r(p.ledger_id, p.currency, "USD", END) is None and not book.bridge(p.ledger_id, p.currency, "USD", END):
                continue
            each, currency = 1.0, p.currency
            if p.price_number is not None and p.price_currency is not None:
                each, currency = float(p.price_number), p.price_currency
            elif p.cost_number is not None and p.cost_currency is not None:
                each, currency = float(p.cost_number), p.cost_currency
            rate = book.r(p.ledger_id, currency, "USD", p.date)
            if rate is not None:
                flows.append((float(p.units) * each * rate, (END - p.date).days / 365))
        assert row.contributed == pytest.approx(sum(a for a, _ in flows), rel=1e-9, abs=1e-6)

        def left(x, row=row, flows=flows):
            return row.start_value * (1 + x) + sum(a * (1 + x) ** t for a, t in flows) - row.end_value

        grid = np.expm1(np.linspace(math.log(0.01), math.log(11), 20_001))
        signs = np.sign(left(grid))
        crossings = grid[:-1][signs[:-1] * signs[1:] < 0]
        if row.yearly_return is None:
            assert not len(crossings)
        else:
            solutions += 1
            assert left(row.yearly_return) == pytest.approx(0, abs=1e-6 * (1 + abs(row.end_value)))
            assert abs(row.yearly_return) <= min(abs(crossings)) + 1e-3
    assert solutions


def test_investment_gains_match_rules(spark, folder, book):
    def rate(ledger, base, quote, day):
        direct = book.r(ledger, base, quote, day)
        if direct is None and (bridge := book.bridge(ledger, base, quote, day)):
            return bridge[2]
        return direct

    want = defaultdict(lambda: [0.0, 0.0, 0.0])
    for p in book.postings:
        if p.account.split(":")[:2] != ["Assets", "Inversiones"] or p.units is None or p.date > END:
            continue
        if p.cost_number is not None and p.cost_currency is not None:
            each, currency = float(p.cost_number), p.cost_currency
        elif p.price_number is not None and p.price_currency is not None:
            each, currency = float(p.price_number), p.price_currency
        else:
            continue
        entry = want[p.ledger_id, p.currency, currency]
        entry[0] += float(p.units)
        entry[1] += float(p.units) * each
        if p.units < 0 and p.cost_number is not None and p.price_number is not None:
            converted = rate(p.ledger_id, p.price_currency, currency, p.date)
            if converted is not None:
                entry[2] -= float(p.units) * (float(p.price_number) * converted - float(p.cost_number))
    got = {(r.ledger_id, r.ticker, r.basis_currency): r for r in portfolio_reports.investment_gains(spark, folder).collect()}
    assert set(got) == set(want) and any(entry[2] for entry in want.values())
    for key, (units, cost, realized) in want.items():
        row = got[key]
        assert (float(row.units), row.book_cost, row.realized) == pytest.approx((units, cost, realized), rel=1e-9, abs=1e-6)
        market = rate(key[0], key[1], key[2], END)
        assert row.market_value == (None if market is None else pytest.approx(units * market, rel=1e-9, abs=1e-6))
        assert row.unrealized == (None if market is None else pytest.approx(units * market - cost, rel=1e-9, abs=1e-6))


def test_allocation_history_equals_holdings_of_each_month(spark, folder):
    t = LedgerTables.read(spark, folder)
    history = portfolio_reports.allocation_history(spark, folder).cache()
    days = {row.date for row in history.select("date").distinct().collect()}
    assert min(days) >= dt.date(2023, 1, 1) and max(days) == dt.date(2026, 6, 1)
    for day in (dt.date(2023, 1, 1), dt.date(2024, 3, 1), dt.date(2026, 6, 1)):
        before = t.postings.filter(F.col("date") < F.lit(day))
        held = portfolio.holdings(before, t.prices, t.commodities, t.ledgers, ReportParams(as_of=day)).cache()
        slices = portfolio.portfolio_allocation(held, portfolio.holding_weights(held)).collect()
        got = {(r.ledger_id, r.ticker): r for r in history.filter(F.col("date") == F.lit(day)).collect()}
        assert set(got) == {(r.ledger_id, r.ticker) for r in slices}
        groups = defaultdict(list)
        for r in slices:
            row = got[r.ledger_id, r.ticker]
            assert (row.portfolio, row.asset_class) == (r.portfolio, r.asset_class)
            assert (row.value, row.weight) == pytest.approx((r.value, r.weight), rel=1e-9, abs=1e-9)
            groups[r.ledger_id, r.portfolio].append(row)
        for rows in groups.values():
            total = sum(r.value for r in rows)
            by_class = defaultdict(float)
            for r in rows:
                by_class[r.asset_class] += r.value
            ordered = sorted(rows, key=lambda r: r.slice_no)
            assert [r.slice_no for r in ordered] == list(range(1, len(rows) + 1))
            for a, b in zip(ordered[:-1], ordered[1:], strict=True):
                assert a.asset_class > b.asset_class or (a.asset_class == b.asset_class and (-a.value, a.ticker) < (-b.value, b.ticker))
            for r in rows:
                assert r.class_share == (pytest.approx(by_class[r.asset_class] / total) if total else None)


def test_odds_without_payments_follow_the_normal_law():
    spread, months = 0.15 / math.sqrt(12), 240
    for target in (2e5, 4e5, 9e5):
        # The logarithm of a month's growth, to the fourth order of its spread.
        mean = 0.004 - (spread**2) / 2 + 0.004 * spread**2 - 0.004**2 / 2
        z = (math.log(target / 2e5) - months * mean) / (spread * math.sqrt(months))
        assert odds.chance(2e5, 0, target, 0.004, months, spread) == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), abs=0.01)


@pytest.mark.parametrize("initial, payment, months", [(1e5, 800, 120), (4e5, -2500, 360), (-2e4, 1500, 60), (0, 100, 2)])
def test_odds_match_simulated_paths(initial, payment, months):
    draw = np.random.default_rng(1)
    spread = 0.15 / math.sqrt(12)
    worth = np.full(20_000, float(initial))
    for _ in range(months):
        worth = worth * (1 + draw.normal(0.003, spread, len(worth))) + payment
    for share in (0.1, 0.5, 0.9):
        target = float(np.quantile(worth, share))
        assert odds.chance(initial, payment, target, 0.003, months, spread) == pytest.approx(1 - share, abs=0.015)


def test_odds_of_plans(spark):
    plans = spark.createDataFrame(
        [
            ("a", "now", 0, 0.05, 100.0, 100.0, None, None, None, None),
            ("a", "short", 0, 0.05, 99.0, 100.0, None, None, None, None),
            ("a", "year", 1, 0.0, 0.0, 100.0, 1e6, 10.0, -5.0, None),
            ("b", "unknown", 10, 0.05, None, 100.0, 1.0, 1.0, 1.0, 1.0),
        ],
        "ledger_id string, scenario_id string, years int, return_rate double, initial double, target double,"
        " conservative double, probable double, optimal double, possible double",
    )
    got = {(r.scenario_id, r.plan): r.success for r in odds.retirement_odds(plans).collect()}
    assert len(got) == 16
    assert {got["now", plan] for plan in odds.PLANS} == {1.0}
    assert {got["short", plan] for plan in odds.PLANS} == {0.0}
    assert {got["unknown", plan] for plan in odds.PLANS} == {None}
    assert got["year", "conservative"] == pytest.approx(1) and got["year", "optimal"] == pytest.approx(0, abs=1e-6)
    assert got["year", "probable"] > 0.95 and got["year", "possible"] is None
