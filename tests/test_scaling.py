"""Steps whose stored or repeated rows must not grow faster than their input. All rows are made up for the tests."""

import datetime as dt
import time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReportParams
from ledgerlens.operators import balances, categorize, closure, facts, spending, valuation
from ledgerlens.session import materialize, store
from ledgerlens.sources.tables import LEDGERS, POSTINGS, PRICES

DAY = dt.date(2024, 1, 5)


def _posting(ledger, txn, loaded=dt.datetime(2024, 1, 6), account="Assets:Inversiones:US"):
    return (ledger, txn, 0, DAY, account, Decimal(2), "EUR", None, None, None, None, "Shop", "food", [], loaded)


def _shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*")}


@pytest.mark.parametrize("keep", [materialize, lambda rows: store(rows, "sums")])
def test_stored_rows_leave_no_shuffle_files(spark, keep):
    before = _shuffle_files(spark)
    kept = keep(spark.range(10_000).groupBy((F.col("id") % 5_000).alias("key")).agg(F.sum("id").alias("total")))
    for _ in range(50):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert kept.agg(F.count("*"), F.sum("total")).first()[:] == (5_000, 49_995_000)


@pytest.mark.parametrize("history", [balances.networth_daily, balances.subportfolio_history, balances.networth_and_invested])
def test_daily_histories_are_not_stored_day_by_day(spark, monkeypatch, history):
    names = [f"lg_{i}" for i in range(30)]
    postings = spark.createDataFrame([_posting(name, 1) for name in names], POSTINGS)
    ledgers = spark.createDataFrame([(name, name, [], "Assets", "Liabilities", None) for name in names], LEDGERS)
    prices = spark.createDataFrame([(1, None, DAY, "EUR", "USD", Decimal("1.5"), None)], PRICES)
    params = ReportParams(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 3, 10))
    stored = []

    def counting(keep):
        def counted(*args):
            kept = keep(*args)
            stored.append(kept.count())
            return kept

        return counted

    monkeypatch.setattr(balances, "materialize", counting(balances.materialize))
    monkeypatch.setattr(balances, "store", counting(balances.store))
    rows = history(postings, prices, ledgers, params).collect()
    days = 70
    assert len(rows) == len(names) * days
    value = next(c for c in rows[0].asDict() if c.startswith("net_worth"))
    assert {row[value] for row in rows if row["date"] <= DAY} == {0.0}
    assert {row[value] for row in rows if row["date"] > DAY} == {3.0}
    assert max(stored) < 10 * days


def test_categories_read_the_expenses_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def category(account):
        read.add(1)
        return account.split(":")[1]

    names = ["Expenses:Food", "Expenses:Food", "Expenses:Uncategorized", "Expenses:Uncategorized"]
    rows = [_posting("lg_a", i, account=name) for i, name in enumerate(names)]
    expenses = spark.createDataFrame(rows, POSTINGS).withColumn("payee", F.when(F.col("txn_id") < 3, F.col("payee")))
    found = categorize.suggest_categories(expenses.withColumn("category", category.asNondeterministic()("account"))).collect()
    assert {row["txn_id"]: row["category"] for row in found} == {2: "Food", 3: "Food"}
    assert read.value <= 2 * len(rows)


def test_daily_sums_drop_copies_and_add_up_in_one_shuffle(spark):
    postings = spark.createDataFrame([_posting("lg_a", 1), _posting("lg_a", 1), _posting("lg_a", 2)], POSTINGS)
    ledgers = spark.createDataFrame([("lg_a", "a", [], "Assets", "Liabilities", None)], LEDGERS)
    sums = balances.sided_postings(postings, F.broadcast(ledgers), {})
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(row["side"], row["date"], row["units"]) for row in sums.collect()] == [("assets", DAY, Decimal(4))]


def test_conversion_shuffles_whole_postings_once(spark):
    postings = spark.createDataFrame([_posting("lg_a", 1), _posting("lg_a", 1), _posting("lg_a", 2)], POSTINGS)
    prices = spark.createDataFrame([(1, None, DAY, "EUR", "USD", Decimal("1.5"), None)], PRICES)
    rows = valuation.convert_postings(postings, prices)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "txn_id" in line for line in plan.splitlines()) == 0
    assert sorted((row["txn_id"], row["amount_usd"], row["payee"]) for row in rows.collect()) == [(1, 3.0, "Shop"), (2, 3.0, "Shop")]


def test_reports_of_a_few_days_value_only_those(spark, monkeypatch):
    postings = spark.createDataFrame([_posting("lg_a", 1), _posting("lg_a", 2)], POSTINGS)
    ledgers = spark.createDataFrame([(name, name, [], "Assets", "Liabilities", None) for name in ("lg_a", "lg_b")], LEDGERS)
    quotes = [(1, None, DAY, "EUR", "USD", Decimal("1.5"), None), (2, "lg_a", dt.date(2024, 2, 1), "EUR", "USD", Decimal(2), None)]
    prices = spark.createDataFrame(quotes, PRICES)
    params = ReportParams(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 3, 10))
    days = [dt.date(2023, 12, 28), dt.date(2024, 1, 1), dt.date(2024, 1, 28), dt.date(2024, 1, 30), dt.date(2024, 3, 10)]
    whole = {(r["ledger_id"], r["date"]): r for r in balances.networth_and_invested(postings, prices, ledgers, params).collect()}
    stored, materialize = [], balances.materialize

    def counted(rows):
        kept = materialize(rows)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(balances, "materialize", counted)
    rows = balances.networth_and_invested(postings, prices, ledgers, params, days).collect()
    assert {(r["ledger_id"], r["date"]): r for r in rows} == {key: row for key, row in whole.items() if key[1] in days}
    assert len(rows) == 8 and max(r["net_worth_all"] for r in rows) == 8.0
    assert max(stored) <= 2 * len(days)


def test_plans_convert_only_the_postings_their_averages_add_up(spark):
    params = ReportParams(start=dt.date(2020, 1, 1), as_of=dt.date(2024, 7, 31))
    days = [dt.date(2023, 6, 1), dt.date(2023, 12, 29), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 31)]
    days += [dt.date(2024, 6, 29), dt.date(2024, 6, 30), dt.date(2024, 7, 30), dt.date(2024, 7, 31), dt.date(2024, 9, 1)]
    rows = [
        ("lg_a", 10 * i + j, 0, day, account, Decimal(2**i), "USD", None, None, None, None, "Shop", "food", [], None)
        for i, day in enumerate(days)
        for j, account in enumerate(["Expenses:Food", "Income:Job:Job"])
    ]
    postings = spark.createDataFrame(rows, POSTINGS)
    prices = spark.createDataFrame([], PRICES)

    def averages(kept):
        flows = facts.flow_facts(kept, prices, params)
        income = spending.trailing_income(facts.incomes_of(flows, params), params).first()
        return income["avg_income_usd"], spending.trailing_expenses(facts.expenses_of(flows, params), params).first()

    kept = spending.trailing_postings(postings, params)
    assert averages(kept) == averages(postings)
    assert {row["date"] for row in kept.collect()} == set(days[2:9])


def test_monthly_flows_do_not_store_the_day_sums(spark, monkeypatch):
    rows = [_posting("lg_a", i)[:8] + (cost,) + _posting("lg_a", i)[9:] for i, cost in enumerate([None, None, "", "ARS"])]
    postings = spark.createDataFrame(rows + rows[:1], POSTINGS)
    ledgers = spark.createDataFrame([("lg_a", "a", [], "Assets", "Liabilities", None)], LEDGERS)
    quotes = [(1, None, DAY, "EUR", "USD", Decimal("1.5"), None), (2, None, DAY, "EUR", "ARS", Decimal(10), None)]
    quotes.append((3, None, DAY, "ARS", "USD", Decimal("0.2"), None))
    stored, materialize = [], balances.materialize

    def noted(rows):
        stored.extend(rows.columns)
        return materialize(rows)

    monkeypatch.setattr(balances, "materialize", noted)
    flows = balances.monthly_flows(postings, spark.createDataFrame(quotes, PRICES), ledgers).collect()
    assert [(row["side"], row["year"], row["month"], row["amount"]) for row in flows] == [("assets", 2024, 1, 13.0)]
    assert "units" not in stored


def test_unpriced_positions_sum_postings_once(spark):
    ledgers = spark.createDataFrame([("lg_a", "a", [], "Assets", "Liabilities", None)], LEDGERS)
    postings = spark.createDataFrame([_posting("lg_a", 1), _posting("lg_a", 2)], POSTINGS)
    found = closure.unpriced_positions(postings, spark.createDataFrame([], PRICES), ledgers)
    assert "txn_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(row["currency"], row["units"]) for row in found.collect()] == [("EUR", Decimal(4))]
