"""Commodity catalog, investment holdings, weights and allocation slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams, month_starts
from ..functions.accounts import history_investment, holdings_investment
from ..session import materialize
from ..sources.postings import unique_postings
from .balances import inventory_on
from .valuation import bridge_lookup, join_keys, price_table, rate_factors

SHARED_SCOPE = "*"
# Largest shared table (rows) that is broadcast to every ledger; above it a shuffle join is used.
BROADCAST_ROWS = 2_000_000
CATALOG_KEYS = ("name", "asset-class", "portfolio")
HIDDEN_KEYS = ("filename", "lineno")


def scoped(df: DataFrame) -> DataFrame:
    """Add ``scope``: the row's ledger_id, or the shared scope when it is null."""
    return df.withColumn("scope", F.coalesce(F.col("ledger_id"), F.lit(SHARED_SCOPE))).drop("ledger_id")


def join_visible(ledger_ids: DataFrame, rows: DataFrame) -> DataFrame:
    """Every row a ledger sees: its own rows and all shared rows, with the ledger's id.

    Shared rows match every ledger, so they are joined separately: broadcast when
    their measured count is within ``BROADCAST_ROWS`` (shared tables do not grow
    with the number of ledgers), while private rows are joined on the ledger key.
    """
    ids = ledger_ids.select("ledger_id").distinct()
    shared = scoped(rows.filter(F.col("ledger_id").isNull()))
    own = rows.filter(F.col("ledger_id").isNotNull())
    side = F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared
    # Every ledger id meets the shared scope key; shared rows carry it from their null ledger_id.
    keyed_ids = ids.select("ledger_id", F.when(F.col("ledger_id").isNotNull(), F.lit(SHARED_SCOPE)).alias("scope"))
    fan = keyed_ids.join(side, "scope").drop("scope")
    return fan.unionByName(own.join(ids, "ledger_id"))


def commodity_catalog(commodities: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Per ledger and visible ticker: the first declaration's name, class, portfolio and other metadata.

    The winner is the smallest (date, seq) among shared and own declarations. Missing
    keys give empty strings; ``meta`` keeps the other keys (less file position) or is
    null when none are left.
    """
    visible = join_visible(ledgers, commodities.select("ledger_id", "ticker", "date", "seq", "meta"))
    win = visible.groupBy("ledger_id", "ticker").agg(
        F.min_by("meta", F.struct("date", "seq")).alias("meta")
    )
    return win.select("ledger_id", "ticker", *catalog_columns())


def held_declarations(held: DataFrame, commodities: DataFrame, ledgers: DataFrame) -> DataFrame:
    """The first visible declaration of each held (ledger_id, ticker): ledger_id, ticker, meta.

    The same rule as ``commodity_catalog``, but only for what ledgers hold: declarations are first
    reduced to one per scope and ticker. Undeclared tickers and unknown ledgers get no row.
    """
    order = F.struct("date", "seq")
    first = commodities.groupBy("ledger_id", "ticker").agg(
        F.min(order).alias("order"), F.min_by("meta", order).alias("meta")
    )
    own = first.filter(F.col("ledger_id").isNotNull()).select("ledger_id", "ticker", F.struct("order", "meta").alias("own"))
    shared = first.filter(F.col("ledger_id").isNull()).select("ticker", F.struct("order", "meta").alias("shared"))
    known = held.select("ledger_id", "ticker").distinct().join(ledgers.select("ledger_id"), "ledger_id", "left_semi")
    both = known.join(own, ["ledger_id", "ticker"], "left").join(shared, "ticker", "left")
    earlier = F.col("own").isNull() | (F.col("shared.order") < F.col("own.order"))
    meta = F.when(F.coalesce(earlier, F.lit(False)), F.col("shared.meta")).otherwise(F.col("own.meta"))
    return both.filter(F.col("own").isNotNull() | F.col("shared").isNotNull()).select("ledger_id", "ticker", meta.alias("meta"))


def catalog_columns() -> list[Column]:
    """name, asset_class, portfolio and the other metadata from a declaration's ``meta``."""
    drop = [*CATALOG_KEYS, *HIDDEN_KEYS]
    rest = F.map_filter("meta", lambda k, v: ~k.isin(*drop))
    return [
        *[F.coalesce(F.try_element_at("meta", F.lit(k)), F.lit("")).alias(k.replace("-", "_")) for k in CATALOG_KEYS],
        F.when(F.size(rest) > 0, rest).alias("meta"),
    ]


def investment_postings(postings: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Unique postings with units under the investment root (whole segments)."""
    return unique_postings(postings).filter(
        holdings_investment("account", params.investment_root) & F.col("units").isNotNull()
    )


def value_holdings(groups: DataFrame, prices: DataFrame, commodities: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Holdings per ledger, date and commodity with USD value and catalog columns.

    ``groups`` has ledger_id, date, currency, cost_currency and units. A group (currency c, cost
    currency k, units u) is worth u × r'(c→USD), else u × r(c→k) × r'(k→USD), else 0, where r' fills
    a missing direct USD rate with a one-step bridge for declared commodities. Only positive unit
    totals are kept.
    """
    groups = materialize(groups)
    table = materialize(price_table(prices))
    keys = groups.select("ledger_id", "date", "currency", "cost_currency").distinct()
    factors = materialize(rate_factors(keys, table, F.array(F.lit("USD"))))
    unpriced = (
        factors.filter(F.col("direct").isNull()).select("ledger_id", "currency", "date")
        .unionByName(
            factors.filter(F.col("cost_currency").isNotNull() & F.col("onward").isNull()).select(
                "ledger_id", F.col("cost_currency").alias("currency"), "date"
            )
        )
        .distinct()
    )
    held = groups.select("ledger_id", F.col("currency").alias("ticker")).union(unpriced.select("ledger_id", "currency"))
    catalog = materialize(held_declarations(held, commodities, ledgers))
    need = unpriced.join(
        catalog.select("ledger_id", F.col("ticker").alias("currency")), ["ledger_id", "currency"], "left_semi"
    ).withColumn("target", F.lit("USD"))
    bridges = materialize(bridge_lookup(need, table).select("ledger_id", "currency", "date", F.col("rate").alias("bridge_c")))
    of_cost = bridges.select("ledger_id", F.col("currency").alias("cost_currency"), "date", F.col("bridge_c").alias("bridge_k"))
    rated = factors.join(bridges, ["ledger_id", "currency", "date"], "left").join(
        of_cost, ["ledger_id", "cost_currency", "date"], "left"
    )
    factor = F.coalesce(
        F.coalesce("direct", "bridge_c"), F.col("market") * F.coalesce("onward", "bridge_k"), F.lit(0.0)
    )
    valued = join_keys(groups, rated.select("ledger_id", "date", "currency", "cost_currency", factor.alias("factor")))
    kept = (
        valued.groupBy("ledger_id", "date", F.col("currency").alias("ticker"))
        .agg(
            F.sum("units").cast("decimal(38,6)").alias("units"),
            F.sum(F.col("units").cast("double") * F.coalesce("factor", F.lit(0.0))).alias("value"),
        )
        .filter(F.col("units") > 0)
    )
    return kept.join(catalog, ["ledger_id", "ticker"], "left").select(
        "ledger_id", "date", "ticker", "units", "value", *catalog_columns()
    )


def holdings(
    postings: DataFrame, prices: DataFrame, commodities: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT
) -> DataFrame:
    """Investment holdings per ledger and commodity with USD value on the valuation date.

    Postings of any date count. See ``value_holdings`` for their value.
    """
    groups = (
        investment_postings(postings, params)
        .groupBy("ledger_id", "currency", "cost_currency")
        .agg(F.sum("units").alias("units"))
        .withColumn("date", F.lit(params.as_of))
    )
    return value_holdings(groups, prices, commodities, ledgers).select(
        "ledger_id", "ticker", "name", "asset_class", "portfolio", "units", "value", "meta"
    )


def allocation_history(
    postings: DataFrame, prices: DataFrame, commodities: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT
) -> DataFrame:
    """How each ledger's portfolios were split by asset class and holding on every month start.

    Each month start values the postings before it at that day's prices. One pass covers all months:
    units come from the changes between month starts. Cash is dropped after the weights were
    computed. Slices run by asset class, then value, both descending, then ticker.
    """
    days = [day for day in month_starts(params.start, params.report_month) if day >= params.start]
    groups = inventory_on(investment_postings(postings, params), days, keys=())
    held = value_holdings(groups, prices, commodities, ledgers)
    total = F.sum("value").over(Window.partitionBy("ledger_id", "date"))
    rows = held.withColumn("weight", F.try_divide(F.col("value"), total)).filter(F.col("asset_class") != "currency")
    rows = rows.withColumn("portfolio", _portfolio_label(F.col("portfolio")))
    portfolio = Window.partitionBy("ledger_id", "date", "portfolio")
    of_class = F.sum("value").over(Window.partitionBy("ledger_id", "date", "portfolio", "asset_class"))
    return rows.select(
        "ledger_id",
        "date",
        "ticker",
        "portfolio",
        "asset_class",
        "value",
        "weight",
        F.try_divide(of_class, F.sum("value").over(portfolio)).alias("class_share"),
        F.row_number().over(portfolio.orderBy(F.desc("asset_class"), F.desc("value"), "ticker")).cast("int").alias("slice_no"),
    )


def holding_weights(holdings_df: DataFrame) -> DataFrame:
    """Each holding's share of the ledger's total holdings value (null when the total is 0)."""
    total = F.sum("value").over(Window.partitionBy("ledger_id"))
    return holdings_df.select("ledger_id", "ticker", "value", F.try_divide(F.col("value"), total).alias("weight"))


def _portfolio_label(p: Column) -> Column:
    return F.when(p == "", F.lit("Sin portfolio")).otherwise(
        F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.expr("substring(portfolio, 2)")))
    )


def portfolio_allocation(holdings_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Non-cash holdings split by labelled portfolio, ranked and shared within each portfolio.

    Cash (asset class ``currency``) is dropped after weights were computed, so the
    shown weights may sum below 1; ``share`` is the value's share within its slice.
    """
    rows = holdings_df.select("ledger_id", "ticker", "asset_class", "portfolio").join(
        weights.select("ledger_id", "ticker", "value", "weight"), ["ledger_id", "ticker"]
    )
    rows = rows.filter(F.col("asset_class") != "currency").withColumn("portfolio", _portfolio_label(F.col("portfolio")))
    slice_w = Window.partitionBy("ledger_id", "portfolio")
    return rows.select(
        "ledger_id",
        "ticker",
        "portfolio",
        "asset_class",
        "value",
        "weight",
        F.try_divide(F.col("value"), F.sum("value").over(slice_w)).alias("share"),
        F.row_number().over(slice_w.orderBy(F.desc("value"), F.asc("ticker"))).cast("int").alias("rank"),
    )


def select_postings(postings: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Which accounts count as investments for histories and for holdings, and their sub-portfolios."""
    accounts = postings.select("ledger_id", "account").distinct()
    hist = history_investment("account", params.investment_root)
    hold = holdings_investment("account", params.investment_root)
    lower = F.lower(F.col("account"))
    return accounts.filter(hist | hold).select(
        "ledger_id",
        "account",
        hist.alias("history_investment"),
        hold.alias("holdings_investment"),
        *[(hist & lower.startswith(prefix)).alias(name) for name, prefix in params.subportfolios],
    )
