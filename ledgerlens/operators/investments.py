"""What investments earned: money-weighted yearly returns, and realized and unrealized gains."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions.accounts import history_investment
from ..session import materialize
from ..sources.postings import unique_postings
from .balances import inventory_on, sided_postings, value_history
from .portfolio import investment_postings
from .valuation import lookup_rates, price_table, usable_rates

# Yearly returns that count as a solution lie between these.
LOWEST_RETURN, HIGHEST_RETURN = -0.99, 10.0
# Log returns are searched in so many steps, and each solution is halved in on so many times.
STEPS, HALVINGS = 280, 60


def basis() -> tuple[Column, Column]:
    """What a posting's units cost each: number and currency of its cost, else of its price, else null."""
    cost = F.col("cost_number").isNotNull() & F.col("cost_currency").isNotNull()
    price = F.col("price_number").isNotNull() & F.col("price_currency").isNotNull()
    return (
        F.when(cost, F.col("cost_number")).when(price, F.col("price_number")).cast("double"),
        F.when(cost, F.col("cost_currency")).when(price, F.col("price_currency")),
    )


def investment_gains(postings: DataFrame, prices: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Realized and unrealized gain per ledger, commodity and the currency it was bought in.

    A sale takes its units out at the cost that it states, and realizes their price on the sale's
    date less that cost. What is left is valued on the valuation date. Missing direct rates are
    bridged; a sale whose price can't be converted is left out, and a holding without a rate has no
    market value.
    """
    number, currency = basis()
    price = F.col("price_number").isNotNull() & F.col("price_currency").isNotNull()
    sold = (F.col("units") < 0) & F.col("cost_number").isNotNull() & price
    rows = (
        investment_postings(postings, params)
        .filter(F.col("date") <= F.lit(params.as_of))
        .withColumns({"basis": number, "basis_currency": currency})
        .filter(F.col("basis").isNotNull())
        .select(
            "ledger_id",
            F.col("currency").alias("ticker"),
            "basis_currency",
            "units",
            (F.col("units").cast("double") * F.col("basis")).alias("book_cost"),
            F.when(sold, F.col("price_currency")).alias("price_currency"),
            F.when(sold, F.col("date")).alias("sold_on"),
            F.when(sold, -F.col("units").cast("double") * F.col("price_number").cast("double")).alias("proceeds"),
            F.when(sold, -F.col("units").cast("double") * F.col("cost_number").cast("double")).alias("sold_cost"),
        )
    )
    # A day's sales share one rate, so they are summed before it is looked up.
    key = ["ledger_id", "ticker", "basis_currency"]
    daily = materialize(
        rows.groupBy(*key, "price_currency", "sold_on").agg(
            *[F.sum(x).alias(x) for x in ("units", "book_cost", "proceeds", "sold_cost")]
        )
    )
    sales = daily.filter(F.col("sold_on").isNotNull()).select(
        "ledger_id", F.col("price_currency").alias("base"), F.col("basis_currency").alias("quote"), F.col("sold_on").alias("date")
    )
    held = daily.select(
        "ledger_id", F.col("ticker").alias("base"), F.col("basis_currency").alias("quote"), F.lit(params.as_of).alias("date")
    )
    rates = materialize(usable_rates(sales.union(held), price_table(prices)))
    at_sale = rates.select(
        "ledger_id", F.col("base").alias("price_currency"), F.col("quote").alias("basis_currency"), F.col("date").alias("sold_on"), "rate"
    )
    now = rates.filter(F.col("date") == F.lit(params.as_of)).select(
        "ledger_id", F.col("base").alias("ticker"), F.col("quote").alias("basis_currency"), F.col("rate").alias("market")
    )
    gain = F.col("proceeds") * F.col("rate") - F.col("sold_cost")
    totals = (
        daily.join(at_sale, ["ledger_id", "price_currency", "basis_currency", "sold_on"], "left")
        .groupBy(*key)
        .agg(
            F.sum("units").cast("decimal(38,6)").alias("units"),
            F.sum("book_cost").alias("book_cost"),
            F.coalesce(F.sum(gain), F.lit(0.0)).alias("realized"),
        )
    )
    value = F.col("units").cast("double") * F.col("market")
    return totals.join(now, key, "left").select(
        *key, "units", "book_cost", value.alias("market_value"), (value - F.col("book_cost")).alias("unrealized"), "realized"
    )


def _dated_sum(terms: Column, log_return: Column, slope: bool = False) -> Column:
    """Sum of amount × e^(years × log_return) over ``terms``, or its derivative."""

    def value(x: Column) -> Column:
        grown = x["amount"] * F.exp(x["years"] * log_return)
        return grown * x["years"] if slope else grown

    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + value(x))


def _halved_in(terms: Column, low: Column, high: Column, slope: bool = False) -> Column:
    """Where the sum (or its derivative) changes its sign between ``low`` and ``high``."""

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        before = (_dated_sum(terms, middle, slope) < 0) == ends["negative"]
        return F.struct(
            F.when(before, middle).otherwise(ends["low"]).alias("low"),
            F.when(before, ends["high"]).otherwise(middle).alias("high"),
            ends["negative"].alias("negative"),
        )

    start = F.struct(low.alias("low"), high.alias("high"), (_dated_sum(terms, low, slope) < 0).alias("negative"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda ends: (ends["low"] + ends["high"]) / 2)


def solve_return(terms: Column) -> Column:
    """The yearly return x for which the sum of amount × (1 + x)^years is 0.

    ``terms`` is an array of structs (amount, years). Of several solutions the one nearest 0 counts;
    the result is null without one in the allowed range, or when all amounts are 0. A step of the
    search whose ends have the same sign is divided at the turning point between them, which finds
    two solutions that lie close together.
    """
    low, high = math.log1p(LOWEST_RETURN), math.log1p(HIGHEST_RETURN)
    width = (high - low) / STEPS

    def point(i: Column) -> Column:
        at = F.lit(low) + i * F.lit(width)
        return F.struct(at.alias("at"), _dated_sum(terms, at).alias("value"), _dated_sum(terms, at, slope=True).alias("slope"))

    points = F.transform(F.sequence(F.lit(0), F.lit(STEPS)), point)

    def spans(points: Column) -> Column:
        def span(a: Column, i: Column) -> Column:
            b = F.get(points, i + 1)
            whole = F.struct(a["at"].alias("low"), b["at"].alias("high"))
            crosses = (a["value"] < 0) != (b["value"] < 0)
            # Above 0 the sum falls and then rises, or the other way round below 0.
            turns = F.when(a["value"] < 0, (a["slope"] > 0) & (b["slope"] < 0)).otherwise((a["slope"] < 0) & (b["slope"] > 0))

            def halves(turn: Column) -> Column:
                reaches = (_dated_sum(terms, turn) < 0) != (a["value"] < 0)
                both = F.array(
                    F.struct(a["at"].alias("low"), turn.alias("high")), F.struct(turn.alias("low"), b["at"].alias("high"))
                )
                return F.when(reaches, both)

            turning = F.transform(F.array(_halved_in(terms, a["at"], b["at"], slope=True)), halves)[0]
            return F.when(crosses, F.array(whole)).when(turns, turning)

        found = F.transform(F.slice(points, 1, STEPS), span)
        return F.flatten(F.array_compact(found))

    found = F.transform(F.array(points), spans)[0]
    returns = F.transform(found, lambda x: F.expm1(_halved_in(terms, x["low"], x["high"])))
    nearest = F.array_min(F.transform(returns, lambda x: F.struct(F.abs(x).alias("size"), x.alias("value"))))
    return F.when(F.exists(terms, lambda x: x["amount"] != 0), nearest["value"])


def investment_returns(
    postings: DataFrame, prices: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT, days: int = 365
) -> DataFrame:
    """The yearly return of each ledger's investments over the last ``days`` days, money-weighted.

    Start and end values are those of the daily investment history. Purchases and sales between them
    count at their price, else cost, else plain units, in USD on their date. Currencies that can't be
    valued on the last day are left out, and so are flows without a rate on their date. Flows of a
    day are summed, so a ledger brings at most one term a day to the equation.
    """
    end = params.as_of
    start = end - dt.timedelta(days=days)
    invested = sided_postings(postings, ledgers).filter(history_investment("account", params.investment_root))
    usd = ledgers.select("ledger_id", F.array(F.lit("USD")).alias("targets"))
    values = value_history(inventory_on(invested, [start, end]), prices, usd)
    worth = F.coalesce("assets", F.lit(0.0)) + F.coalesce("liabilities", F.lit(0.0))
    totals = values.groupBy("ledger_id").agg(
        *[
            F.sum(F.when(F.col("date") == F.lit(day), worth)).alias(name)
            for name, day in (("start_value", start), ("end_value", end))
        ]
    )

    priced = F.col("price_number").isNotNull() & F.col("price_currency").isNotNull()
    cost = F.col("cost_number").isNotNull() & F.col("cost_currency").isNotNull()
    each = F.when(priced, F.col("price_number")).when(cost, F.col("cost_number")).otherwise(F.lit(1)).cast("double")
    flows = materialize(
        unique_postings(postings.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))))
        .filter(history_investment("account", params.investment_root) & F.col("units").isNotNull())
        .groupBy(
            "ledger_id",
            "date",
            "currency",
            F.when(priced, F.col("price_currency")).when(cost, F.col("cost_currency")).otherwise(F.col("currency")).alias("base"),
        )
        .agg(F.sum(F.col("units").cast("double") * each).alias("amount"))
    )
    table = materialize(price_table(prices))
    usd_rate = F.lit("USD").alias("quote")
    rates = lookup_rates(flows.select("ledger_id", "base", usd_rate, "date"), table).select("ledger_id", "base", "date", "rate")
    usable = (
        usable_rates(flows.select("ledger_id", F.col("currency").alias("base"), usd_rate, F.lit(end).alias("date")), table)
        .filter(F.col("rate").isNotNull())
        .select("ledger_id", F.col("base").alias("currency"))
    )
    daily = (
        flows.join(usable, ["ledger_id", "currency"], "left_semi")
        .join(rates, ["ledger_id", "base", "date"])
        .filter(F.col("rate").isNotNull())
        .groupBy("ledger_id", "date")
        .agg(F.sum(F.col("amount") * F.col("rate")).alias("amount"))
    )
    years = F.datediff(F.lit(end), "date") / F.lit(365.0)
    flowed = daily.groupBy("ledger_id").agg(
        F.sum("amount").alias("contributed"), F.array_sort(F.collect_list(F.struct("amount", years.alias("years")))).alias("flows")
    )
    none = F.array().cast("array<struct<amount:double,years:double>>")
    rows = (
        ledgers.select("ledger_id")
        .join(totals, "ledger_id", "left")
        .join(flowed, "ledger_id", "left")
        .select(
            "ledger_id",
            *[F.coalesce(x, F.lit(0.0)).alias(x) for x in ("start_value", "end_value", "contributed")],
            F.coalesce("flows", none).alias("flows"),
        )
    )
    ends = F.array(
        F.struct(F.col("start_value").alias("amount"), F.lit(days / 365).alias("years")),
        F.struct((-F.col("end_value")).alias("amount"), F.lit(0.0).alias("years")),
    )
    rows = materialize(rows.withColumn("terms", F.concat("flows", ends)))
    return rows.select("ledger_id", "start_value", "end_value", "contributed", solve_return(F.col("terms")).alias("yearly_return"))
