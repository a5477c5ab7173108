"""Spending reports over the expense and income fact tables.

Every report is one grouped aggregation with conditional sums, so the gross and net
views, both currencies and both fact kinds come out of a single pass and a single
shuffle on the grouping key (led by ``ledger_id``). Month slices are written as date
ranges so that a date-partitioned fact table is pruned by partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions.text import payee_key
from .facts import EXPENSE, INCOME, is_excluded

# ---------------------------------------------------------------------------------------
# Date arithmetic on parameters (plain Python: parameters are literals in the plan)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month offset, clamping the day to the length of the target month."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    nxt = dt.date(year + (month // 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def months_between(start: dt.date, end: dt.date) -> int:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    return (end.year - start.year) * 12 + (end.month - start.month)


def in_month(params: ReportParams) -> Column:
    return (F.col("date") >= F.lit(params.report_month)) & (F.col("date") < F.lit(params.next_month))


def _month() -> Column:
    return F.trunc("date", "month")


def _ratio(num: Column, den: Column) -> Column:
    """num ÷ den, null when either is null or the divisor is 0."""
    return F.try_divide(num, den)


def _band(ratio: Column, params: ReportParams) -> Column:
    return (
        F.when(ratio.isNull(), F.lit(None).cast("string"))
        .when(ratio < params.ideal_ratio, F.lit("ideal"))
        .when(ratio < params.critical_ratio, F.lit("warning"))
        .otherwise(F.lit("critical"))
    )


def _sum_if(cond: Column, value: str = "amount_usd") -> Column:
    return F.sum(F.when(cond, F.col(value)))


def _is_exp() -> Column:
    return F.col("kind") == EXPENSE


def _is_inc() -> Column:
    return F.col("kind") == INCOME


def _income_abs(value: str) -> Column:
    return F.when(_is_inc(), F.abs(F.col(value))).otherwise(F.col(value))


def _ratio_sums(params: ReportParams) -> list[Column]:
    """Counts and the four sums behind gross and net spend ratios, over ``flow_facts`` rows."""
    usd = _income_abs("amount_usd")
    return [
        F.count(F.when(_is_exp(), 1)).alias("expense_rows"),
        F.count(F.when(_is_inc(), 1)).alias("income_rows"),
        F.count(F.when(_is_exp() & ~is_excluded(params), 1)).alias("net_expense_rows"),
        F.count(F.when(_is_inc() & (F.col("origin") == params.core_origin), 1)).alias("job_income_rows"),
        F.sum(F.when(_is_exp(), usd)).alias("expenses"),
        F.sum(F.when(_is_inc(), usd)).alias("income"),
        F.sum(F.when(_is_exp() & ~is_excluded(params), usd)).alias("net_expenses"),
        F.sum(F.when(_is_inc() & (F.col("origin") == params.core_origin), usd)).alias("job_income"),
    ]


# ---------------------------------------------------------------------------------------
# Spend ratios


def monthly_expense_ratios(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Per ledger and month up to the report month: gross and net share of income spent, in percent.

    gross = 100 × expenses ÷ all income; net = 100 × non-excluded expenses ÷ core job
    income; both rounded to 2 decimals. A month needs at least one expense and one
    income row; a missing net side leaves net null.
    """
    agg = (
        flows.filter(F.col("date") < F.lit(params.next_month))
        .groupBy("ledger_id", _month().alias("month"))
        .agg(*_ratio_sums(params))
    )
    return agg.filter((F.col("expense_rows") > 0) & (F.col("income_rows") > 0)).select(
        "ledger_id",
        "month",
        F.round(F.lit(100.0) * _ratio(F.col("expenses"), F.col("income")), 2).alias("gross"),
        F.round(F.lit(100.0) * _ratio(F.col("net_expenses"), F.col("job_income")), 2).alias("net"),
    )


def lifetime_expense_ratios(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Per ledger over its whole history: gross and net spend ratio as a ratio of sums, in percent."""
    agg = flows.groupBy("ledger_id").agg(*_ratio_sums(params))
    return agg.filter((F.col("expense_rows") > 0) & (F.col("income_rows") > 0)).select(
        "ledger_id",
        F.round(F.lit(100.0) * _ratio(F.col("expenses"), F.col("income")), 2).alias("gross"),
        F.round(F.lit(100.0) * _ratio(F.col("net_expenses"), F.col("job_income")), 2).alias("net"),
    )


def net_expense_ratio(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Per month with both: non-excluded expenses ÷ core job income, as an unrounded fraction."""
    agg = flows.groupBy("ledger_id", _month().alias("month")).agg(*_ratio_sums(params))
    return agg.filter((F.col("net_expense_rows") > 0) & (F.col("job_income_rows") > 0)).select(
        "ledger_id", "month", _ratio(F.col("net_expenses"), F.col("job_income")).alias("ratio")
    )


def expense_ratio_band(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The report month's spend against all of its income, rounded to cents and banded."""
    agg = flows.filter(in_month(params)).groupBy("ledger_id").agg(*_ratio_sums(params))
    gross = F.round(_ratio(F.col("expenses"), F.col("income")), 2)
    net = F.round(_ratio(F.col("net_expenses"), F.col("income")), 2)
    return agg.select(
        "ledger_id",
        gross.alias("gross_ratio"),
        _band(gross, params).alias("gross_band"),
        net.alias("net_ratio"),
        _band(net, params).alias("net_band"),
    )


# ---------------------------------------------------------------------------------------
# Month totals


def period_totals(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The report month's income and expenses per ledger, gross and net, in USD and ARS.

    ``unpriced`` counts the month's rows whose USD amount could not be converted.
    """
    net = _is_exp() & ~is_excluded(params)
    return (
        flows.filter(in_month(params))
        .groupBy("ledger_id")
        .agg(
            _sum_if(_is_exp(), "amount_usd").alias("expenses_usd"),
            _sum_if(_is_exp(), "amount_ars").alias("expenses_ars"),
            _sum_if(net, "amount_usd").alias("net_expenses_usd"),
            _sum_if(net, "amount_ars").alias("net_expenses_ars"),
            F.sum(F.when(_is_inc(), F.abs("amount_usd"))).alias("income_usd"),
            F.sum(F.when(_is_inc(), F.abs("amount_ars"))).alias("income_ars"),
            F.count(F.when(F.col("amount_usd").isNull(), 1)).cast("long").alias("unpriced"),
        )
    )


def category_totals(expenses: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The report month's expenses per ledger and category, gross and net; marks the largest."""
    net = ~is_excluded(params)
    agg = (
        expenses.filter(in_month(params))
        .groupBy("ledger_id", "category")
        .agg(
            F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("expenses_usd"),
            F.coalesce(F.sum("amount_ars"), F.lit(0.0)).alias("expenses_ars"),
            F.coalesce(_sum_if(net, "amount_usd"), F.lit(0.0)).alias("net_usd"),
            F.coalesce(_sum_if(net, "amount_ars"), F.lit(0.0)).alias("net_ars"),
        )
    )
    top = F.max("expenses_usd").over(Window.partitionBy("ledger_id"))
    return agg.withColumn("largest", F.col("expenses_usd") == top)


def category_history_avg(expenses: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Average monthly spend per category before the report month since the start.

    Every category a ledger ever used appears; the divisor is the number of whole
    months from the start to the report month (null when it is not positive), and
    spend before the start still counts in the sum. Values round to whole units.
    """
    n = months_between(params.start, params.report_month)
    before = F.col("date") < F.lit(params.report_month)
    net = before & ~is_excluded(params)

    def avg(cond: Column, value: str) -> Column:
        total = F.coalesce(_sum_if(cond, value), F.lit(0.0))
        return F.round(total / F.lit(float(n)), 0) if n > 0 else F.lit(None).cast("double")

    return expenses.groupBy("ledger_id", "category").agg(
        avg(before, "amount_usd").alias("avg_usd"),
        avg(before, "amount_ars").alias("avg_ars"),
        avg(net, "amount_usd").alias("net_avg_usd"),
        avg(net, "amount_ars").alias("net_avg_ars"),
    )


def category_vs_history(totals: DataFrame, history: DataFrame) -> DataFrame:
    """The month's category totals stacked with the historic averages of the same categories."""
    period = totals.select(
        "ledger_id",
        "category",
        F.lit("period").alias("kind"),
        F.col("expenses_usd").alias("amount_usd"),
        F.col("expenses_ars").alias("amount_ars"),
    )
    historic = history.join(totals.select("ledger_id", "category"), ["ledger_id", "category"], "left_semi").select(
        "ledger_id",
        "category",
        F.lit("historic").alias("kind"),
        F.col("avg_usd").alias("amount_usd"),
        F.col("avg_ars").alias("amount_ars"),
    )
    return period.unionByName(historic)


def expenses_in_month(expenses: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The report month's expense rows, flagged when the net view leaves them out."""
    return expenses.filter(in_month(params)).select(
        "ledger_id",
        "txn_id",
        "leg",
        "date",
        "category",
        "subcategory",
        "amount_usd",
        "amount_ars",
        is_excluded(params).alias("excluded"),
    )


def income_in_month(incomes: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The report month's income rows."""
    return incomes.filter(in_month(params)).select(
        "ledger_id", "txn_id", "leg", "date", "origin", "amount_usd", "amount_ars"
    )


def expense_listing(expenses: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The report month's expenses as a register: date, ``category ⟶ subcategory``, narration, USD."""
    return expenses.filter(in_month(params)).select(
        "ledger_id",
        "txn_id",
        "leg",
        "date",
        F.concat_ws(" ⟶ ", "category", "subcategory").alias("label"),
        F.col("narration").alias("description"),
        "amount_usd",
    )


def _days_left(params: ReportParams) -> int:
    last_day = params.next_month - dt.timedelta(days=1)
    return (last_day - params.as_of).days + 1


def budget_remaining(totals: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Pesos left this month under the ideal spend ratio, and the daily budget for the days left."""
    days = _days_left(params)
    left = F.lit(params.ideal_ratio) * F.col("income_ars") - F.col("expenses_ars")
    net_left = F.lit(params.ideal_ratio) * F.col("income_ars") - F.col("net_expenses_ars")

    def daily(x: Column) -> Column:
        return x / F.lit(float(days)) if days > 0 else F.when(x.isNotNull(), F.lit(0.0))

    return totals.select(
        "ledger_id",
        left.alias("left_over_ars"),
        net_left.alias("net_left_over_ars"),
        F.lit(days).cast("int").alias("days_left"),
        daily(left).alias("daily_budget_ars"),
        daily(net_left).alias("net_daily_budget_ars"),
    )


# ---------------------------------------------------------------------------------------
# Trailing averages


def trailing_postings(postings: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The postings of all days that ``trailing_income`` or ``trailing_expenses`` add up.

    Both averages are null for ledgers without such postings, so the others need no conversion.
    """
    until = params.report_month - dt.timedelta(days=1)
    first = min(add_months(until, -params.trailing_months), add_months(params.as_of, -params.trailing_months))
    return postings.filter((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(max(until, params.as_of))))


def trailing_income(incomes: DataFrame, params: ReportParams = DEFAULT, origins: tuple[str, ...] | None = None) -> DataFrame:
    """Average monthly USD income over the trailing months before the current month.

    All income counts over (from, until]; core job income over [from, until), where
    until is the last day of the previous month and from is N months before it.
    ``origins`` widens the second column from core job income to the listed origins.
    """
    n = params.trailing_months
    until = params.report_month - dt.timedelta(days=1)
    start = add_months(until, -n)
    d = F.col("date")
    all_in = (d > F.lit(start)) & (d <= F.lit(until))
    job_in = (d >= F.lit(start)) & (d < F.lit(until)) & F.col("origin").isin(*(origins or (params.core_origin,)))
    return incomes.groupBy("ledger_id").agg(
        (_sum_if(all_in) / F.lit(float(n))).alias("avg_income_usd"),
        (_sum_if(job_in) / F.lit(float(n))).alias("avg_job_income_usd"),
    )


def trailing_expenses(
    expenses: DataFrame, params: ReportParams = DEFAULT, drop_subcategories: tuple[str, ...] = ()
) -> DataFrame:
    """Average monthly USD spending over [as_of − N months, as_of); tags are ignored.

    ``drop_subcategories`` leaves the listed subcategories out of the sum.
    """
    n = params.trailing_months
    d = F.col("date")
    window = (d >= F.lit(add_months(params.as_of, -n))) & (d < F.lit(params.as_of))
    if drop_subcategories:
        window = window & ~F.col("subcategory").isin(*drop_subcategories)
    return expenses.groupBy("ledger_id").agg((_sum_if(window) / F.lit(float(n))).alias("avg_expenses_usd"))


# ---------------------------------------------------------------------------------------
# Dashboard rows and trends


def monthly_overview(totals: DataFrame, categories: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """One dashboard row per ledger: income, expenses, ratio and band, money left, top category."""
    days = _days_left(params)
    ratio = F.round(_ratio(F.col("expenses_usd"), F.col("income_usd")), 2)
    left = F.lit(params.ideal_ratio) * F.col("income_ars") - F.col("expenses_ars")
    daily = left / F.lit(float(days)) if days > 0 else F.when(left.isNotNull(), F.lit(0.0))
    top = (
        categories.filter("largest")
        .groupBy("ledger_id")
        .agg(F.min("category").alias("top_category"))
    )
    return totals.join(top, "ledger_id", "left").select(
        "ledger_id",
        "income_usd",
        "income_ars",
        "expenses_usd",
        "expenses_ars",
        ratio.alias("expense_ratio"),
        _band(ratio, params).alias("band"),
        left.alias("left_over_ars"),
        daily.alias("daily_budget_ars"),
        "top_category",
    )


def rolling_savings_rate(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Twelve-month rolling income, spending and savings rate, month by month without gaps.

    Months are first densified per ledger with ``sequence`` from its first month to
    the report month, so the 12-row frame always spans twelve calendar months.
    """
    m = params.report_month
    monthly = flows.groupBy("ledger_id", _month().alias("month")).agg(
        F.sum(F.when(_is_inc(), F.abs("amount_usd"))).alias("income"),
        F.sum(F.when(_is_exp(), F.col("amount_usd"))).alias("expenses"),
    )
    spine = (
        monthly.groupBy("ledger_id")
        .agg(F.min("month").alias("first"))
        .filter(F.col("first") <= F.lit(m))
        .select("ledger_id", F.explode(F.sequence("first", F.lit(m), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    w = Window.partitionBy("ledger_id").orderBy("month").rowsBetween(-11, 0)
    dense = spine.join(monthly, ["ledger_id", "month"], "left")
    inc = F.coalesce(F.sum(F.coalesce("income", F.lit(0.0))).over(w), F.lit(0.0))
    exp = F.coalesce(F.sum(F.coalesce("expenses", F.lit(0.0))).over(w), F.lit(0.0))
    out = dense.select("ledger_id", "month", inc.alias("income_12m"), exp.alias("expenses_12m"))
    return out.withColumn(
        "savings_rate", _ratio(F.col("income_12m") - F.col("expenses_12m"), F.col("income_12m"))
    )


def category_month_trend(expenses: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Categories ranked within each ledger month, with share of the month and last month's spend."""
    agg = (
        expenses.filter(F.col("date") < F.lit(params.next_month))
        .groupBy("ledger_id", _month().alias("month"), "category")
        .agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("expenses_usd"))
    )
    by_month = Window.partitionBy("ledger_id", "month")
    by_cat = Window.partitionBy("ledger_id", "category").orderBy("month")
    prev_month = F.lag("month").over(by_cat)
    prev_val = F.lag("expenses_usd").over(by_cat)
    return agg.select(
        "ledger_id",
        "month",
        "category",
        "expenses_usd",
        _ratio(F.col("expenses_usd"), F.sum("expenses_usd").over(by_month)).alias("share"),
        F.rank().over(by_month.orderBy(F.desc("expenses_usd"))).cast("int").alias("rank"),
        F.when(prev_month == F.add_months("month", -1), prev_val).alias("prev_usd"),
    )


def with_payee_key(df: DataFrame) -> DataFrame:
    """Attach ``payee_key``; the key is computed once per distinct payee string."""
    keys = df.select("payee").filter(F.col("payee").isNotNull()).distinct()
    keys = keys.withColumn("payee_key", payee_key("payee"))
    return df.join(keys, "payee", "left")


def payee_top_spend(expenses: DataFrame, params: ReportParams = DEFAULT, top: int = 10) -> DataFrame:
    """Each ledger's top payees by USD spending over the twelve months before the report month."""
    start = add_months(params.report_month, -12)
    rows = expenses.filter(
        (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(params.report_month)) & F.col("payee").isNotNull()
    )
    agg = (
        with_payee_key(rows)
        .groupBy("ledger_id", "payee_key")
        .agg(
            F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("expenses_usd"),
            F.countDistinct("txn_id").alias("transactions"),
        )
    )
    w = Window.partitionBy("ledger_id").orderBy(F.desc("expenses_usd"), F.col("payee_key"))
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("ledger_id", "rank", "payee_key", "expenses_usd", "transactions")
    )
