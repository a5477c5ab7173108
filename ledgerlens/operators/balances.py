"""Balances and net-worth histories.

Postings are reduced to daily deltas per position group *before* anything meets a
calendar. A running sum over each group's change days gives validity intervals,
and ``explode(sequence(...))`` turns them into daily rows, so the dense history is
generated directly instead of joining postings to a date spine on an inequality.
Daily values are summed where the days are generated, so only intervals are stored
and shuffled, and rates of the shared feed are worked out once for all ledgers.
Each window partition is one position group with at most one row per change day,
so a ledger holding a large share of all postings still splits into many bounded
partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams, month_starts
from ..functions.accounts import side
from ..session import materialize, store
from ..sources.postings import with_roots
from .valuation import LATEST, join_keys, bridge_lookup, price_table, rate_factors

GROUP = ["currency", "cost_currency"]
ONE_DAY = dt.timedelta(days=1)
# Monthly factor rows of the shared feed up to which they are broadcast.
BROADCAST_MONTHS = 300_000


def sided_postings(postings: DataFrame, ledgers: DataFrame, by: dict[str, Column] | None = None) -> DataFrame:
    """Daily unit sums of asset and liability accounts, with a ``side`` column.

    Units are summed per ledger, side, currency, cost currency, day and the columns of ``by``,
    which are worked out from each posting (by default its account). Null units are left out.

    Copies of a posting are equal in every column, so they meet wherever equal days of a position
    meet: one shuffle serves both their removal and the sums, and carries only these columns of
    asset and liability postings.
    """
    by = {"account": F.col("account")} if by is None else by
    day = ["ledger_id", *GROUP, "date"]
    p = with_roots(postings.filter(F.col("units").isNotNull()), ledgers)
    p = p.withColumn("side", side("account", F.col("assets_root"), F.col("liabilities_root"))).filter(F.col("side").isNotNull())
    rows = p.select(*day, "side", *[value.alias(name) for name, value in by.items()], "txn_id", "leg", "units")
    return rows.repartition(*day).distinct().groupBy(*day, "side", *by).agg(F.sum("units").alias("units"))


def date_spine(ledgers: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Every calendar day from start through as_of for each ledger; empty when start > as_of."""
    days = F.sequence(F.lit(params.start), F.lit(params.as_of)) if params.start <= params.as_of else F.array()
    return ledgers.select("ledger_id", F.explode(days.cast("array<date>")).alias("date")).withColumn(
        "month_start", F.dayofmonth("date") == 1
    )


def _dates(days: list[dt.date]) -> Column:
    return F.array(*[F.lit(day) for day in days]).cast("array<date>")


def _valued_days(days: list[dt.date] | None, params: ReportParams) -> list[dt.date] | None:
    """The days whose values the listed report days show, ascending; None stands for every day."""
    if days is None:
        return None
    return sorted({max(day, params.start + ONE_DAY) for day in days if params.start <= day <= params.as_of})


def _holding_spans(
    sided: DataFrame, params: ReportParams, keys: tuple[str, ...], days: list[dt.date] | None = None
) -> DataFrame:
    """Units of each position group from one change (``eff``) to the day before the next (``until``).

    If only certain ``days`` are asked for, a change counts from the first of them that it reaches.
    """
    first = params.start + ONE_DAY
    gkeys = ["ledger_id", *keys, *GROUP]
    eff = F.greatest(F.date_add("date", 1), F.lit(first))
    if days is not None:
        eff = F.get(F.filter(_dates(days), lambda day: day > F.col("date")), F.lit(0))
    events = sided.withColumn("eff", eff).filter(F.col("eff") <= F.lit(params.as_of))
    if days is None:
        # Rows are sums of days already, so they go straight to where the running sum needs them.
        events = events.repartition(*gkeys)
    events = events.groupBy(*gkeys, "eff").agg(F.sum("units").alias("delta"))
    w = Window.partitionBy(*gkeys).orderBy("eff")
    return events.select(
        *gkeys,
        "eff",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,6)").alias("units"),
        F.coalesce(F.date_sub(F.lead("eff").over(w), 1), F.lit(params.as_of)).alias("until"),
    )


def running_inventory(
    sided: DataFrame, params: ReportParams = DEFAULT, keys: tuple[str, ...] = ("side",)
) -> DataFrame:
    """Units held per ledger, group and day, counting postings strictly before the day.

    Days run from start + 1 through as_of. A group appears from the day after its
    first posting and stays, zero sums included. ``keys`` are extra grouping columns
    beside ledger_id, currency and cost_currency (by default the side).
    """
    spans = _holding_spans(sided, params, keys)
    return spans.select(
        "ledger_id",
        F.explode(F.sequence("eff", "until")).alias("date"),
        *keys,
        *GROUP,
        "units",
    )


def inventory_on(postings: DataFrame, days: list[dt.date], keys: tuple[str, ...] = ("side",)) -> DataFrame:
    """Units held per ledger, group and listed day, counting postings strictly before the day.

    Like ``running_inventory``, for a few chosen days: each posting counts from the first listed day
    after it, so the history between the days is never built.
    """
    days = sorted(set(days))
    listed = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    gkeys = ["ledger_id", *keys, *GROUP]
    events = (
        postings.withColumn("place", F.size(F.filter(listed, lambda day: day <= F.col("date"))))
        .filter(F.col("place") < len(days))
        .groupBy(*gkeys, "place")
        .agg(F.sum("units").alias("delta"))
    )
    w = Window.partitionBy(*gkeys).orderBy("place")
    spans = events.select(
        *gkeys,
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,6)").alias("units"),
        "place",
        (F.coalesce(F.lead("place").over(w), F.lit(len(days))) - 1).alias("until"),
    )
    held_on = F.slice(listed, F.col("place") + 1, F.col("until") - F.col("place") + 1)
    return spans.select(*gkeys, "units", F.explode(held_on).alias("date"))


def _targets(ledgers: DataFrame) -> DataFrame:
    """Each ledger's valuation currencies: its operating currencies plus USD."""
    return ledgers.select(
        "ledger_id", F.array_union(F.coalesce("operating_currencies", F.array().cast("array<string>")), F.array(F.lit("USD"))).alias("targets")
    )


def _bridged_factors(factors: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``factor`` and ``factor_if_left``, with bridged rates where direct ones are missing.

    A bridge stands in for a missing direct rate only for currencies that market valuation
    leaves over (``left_over``): a group's cost currency if it has a market price, else its own.
    ``factor`` is the group's own: direct, else market × (onward, else bridged onward), else bridged
    direct without a market price. ``factor_if_left`` is set where a bridged direct rate comes first
    once some other group leaves this group's currency over.
    """
    priced = F.col("market").isNotNull()
    rest = factors.filter(F.col("direct").isNull())
    # Most priced groups are in a currency that their ledger never leaves over; they need no bridge.
    left = factors.select("ledger_id", F.col("left_over").alias("currency")).distinct()
    need = (
        rest.filter(~priced).select("ledger_id", "currency", "target", "date")
        .union(rest.filter(priced).join(left, ["ledger_id", "currency"], "left_semi").select("ledger_id", "currency", "target", "date"))
        .union(rest.filter(priced & F.col("onward").isNull()).select("ledger_id", "cost_currency", "target", "date"))
        .distinct()
    )
    bridges = materialize(bridge_lookup(need, table).select("ledger_id", "currency", "target", "date", "rate").distinct())
    # Only the rows that need a bridge meet the bridge table; the rest pass through unshuffled.
    rest = rest.join(bridges.withColumnRenamed("rate", "bridge"), ["ledger_id", "currency", "target", "date"], "left").join(
        bridges.select(
            "ledger_id", F.col("currency").alias("cost_currency"), "target", "date", F.col("rate").alias("cost_bridge")
        ),
        ["ledger_id", "cost_currency", "target", "date"],
        "left",
    )
    own = F.when(priced, F.col("market") * F.coalesce("onward", "cost_bridge")).otherwise(F.col("bridge"))
    direct = factors.filter(F.col("direct").isNotNull()).withColumns(
        {"factor": F.col("direct"), "factor_if_left": F.lit(None).cast("double")}
    )
    return direct.unionByName(
        rest.withColumns({"factor": own, "factor_if_left": F.when(priced, F.col("bridge"))}).drop("bridge", "cost_bridge")
    )


def value_history(
    inventory: DataFrame,
    prices: DataFrame,
    targets: DataFrame,
    keys: tuple[str, ...] = (),
    bridge: bool = True,
) -> DataFrame:
    """Assets and liabilities per ledger, extra keys, target and day, at each day's prices.

    ``inventory`` is a daily ``running_inventory`` with a ``side`` column; ``targets``
    maps each ledger to its array of valuation currencies. A group is worth units ×
    direct rate, else × market price × onward rate, with bridged rates for what is
    left (see ``_bridged_factors``); unvalued groups add nothing.
    """
    table = materialize(price_table(prices))
    inventory = materialize(inventory)
    keys_df = inventory.select("ledger_id", "date", *GROUP).distinct().join(targets, "ledger_id")
    left = F.when(F.col("market").isNotNull(), F.col("cost_currency")).otherwise(F.col("currency"))
    factors = materialize(rate_factors(keys_df, table, F.col("targets")).withColumn("left_over", left))
    if bridge:
        factors = materialize(_bridged_factors(factors, table))
    else:
        factors = factors.withColumns({"factor": F.col("direct"), "factor_if_left": F.lit(None).cast("double")})
    factors = factors.select("ledger_id", "date", *GROUP, "target", "factor", "factor_if_left", "left_over")
    valued = join_keys(inventory, factors, "inner")
    of = ["ledger_id", *keys, "target", "date"]
    amount = F.col("units").cast("double") * F.col("factor")
    totals = valued.groupBy(*of).agg(*_by_side(amount))
    if not bridge or factors.filter(F.col("factor_if_left").isNotNull()).isEmpty():
        return totals
    return _with_left_over(totals, valued, of)


def _by_side(amount: Column) -> list[Column]:
    return [F.sum(F.when(F.col("side") == side, amount)).alias(side) for side in ("assets", "liabilities")]


def _changes(valued: DataFrame, of: list[str]) -> DataFrame:
    """``more_assets`` and ``more_liabilities`` of groups whose currency another group leaves over that day."""
    open_groups = valued.filter(F.col("factor_if_left").isNotNull())
    names = open_groups.select("ledger_id", "currency").distinct()
    left = (
        valued.select(*of, F.col("left_over").alias("currency"))
        .join(names, ["ledger_id", "currency"], "left_semi")
        .distinct()
    )
    units = F.col("units").cast("double")
    change = units * F.col("factor_if_left") - F.coalesce(units * F.col("factor"), F.lit(0.0))
    return (
        open_groups.join(left, [*of, "currency"], "left_semi")
        .groupBy(*of)
        .agg(*_by_side(change))
        .withColumnsRenamed({"assets": "more_assets", "liabilities": "more_liabilities"})
    )


def _with_left_over(totals: DataFrame, valued: DataFrame, of: list[str]) -> DataFrame:
    """Give groups their bridged direct rate on days when another group leaves their currency over."""
    return totals.join(_changes(valued, of), of, "left").select(
        *of,
        *[
            F.when(F.col(f"more_{side}").isNull(), F.col(side))
            .otherwise(F.coalesce(side, F.lit(0.0)) + F.col(f"more_{side}"))
            .alias(side)
            for side in ("assets", "liabilities")
        ],
    )


def _spread(rows: DataFrame, *by: str) -> DataFrame:
    """Deal rows over all shuffle partitions, however small they are, before each becomes many days."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def _cost_key() -> Column:
    """The cost currency as a plain join key: no cost currency is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), "cost_currency"), F.lit("")).alias("cost_key")


def _private_pairs(table: DataFrame, targets: DataFrame) -> DataFrame:
    """Pairs (ledger_id, base, quote) whose direct or bridged rate may differ from the shared feed's.

    These are the pairs a ledger quotes itself, and those with a bridge into one of its valuation
    currencies of which at least one leg is its own.
    """
    own = table.filter(F.col("ledger_id").isNotNull()).select("ledger_id", "base", "quote").distinct()
    shared = table.filter(F.col("ledger_id").isNull()).select("base", "quote").distinct()
    into = targets.select("ledger_id", F.explode("targets").alias("quote"))
    first = own.withColumnRenamed("quote", "via")
    own_into = own.join(into, ["ledger_id", "quote"], "left_semi").withColumnRenamed("base", "via")
    shared_into = into.join(shared, "quote").withColumnRenamed("base", "via")
    pairs = ["ledger_id", "base", "quote"]
    return (
        own.union(first.join(own_into, ["ledger_id", "via"]).select(*pairs))
        .union(first.join(shared_into, ["ledger_id", "via"]).select(*pairs))
        .union(shared.withColumnRenamed("quote", "via").join(own_into, "via").select(*pairs))
        .distinct()
    )


def _daily_factors(
    spans: DataFrame, prices: DataFrame, targets: DataFrame, params: ReportParams, days: list[dt.date] | None
) -> tuple[DataFrame, DataFrame]:
    """Each position group's ``view`` of the quotes, and the daily factors of each view.

    Ledgers see the same rates wherever their own quotes take no part, so those factors are worked
    out once for all ledgers (view ``shared``). Only groups that a private quote can touch get
    factors of their own ledger.
    """
    table = materialize(price_table(prices))
    groups = spans.groupBy("ledger_id", *GROUP).agg(F.min("eff").alias("first")).join(targets, "ledger_id")
    groups = materialize(groups.select("*", _cost_key()))
    target = F.explode("targets").alias("target")
    rates = F.array(
        F.struct(F.col("currency").alias("base"), F.col("target").alias("quote")),
        F.struct(F.col("currency").alias("base"), F.col("cost_currency").alias("quote")),
        F.struct(F.col("cost_currency").alias("base"), F.col("target").alias("quote")),
    )
    private = (
        groups.select("ledger_id", "currency", "cost_currency", "cost_key", target)
        .select("ledger_id", "currency", "cost_key", F.inline(rates))
        .join(_private_pairs(table, targets), ["ledger_id", "base", "quote"], "left_semi")
        .select("ledger_id", "currency", "cost_key", F.concat(F.lit("of "), "ledger_id").alias("view"))
        .distinct()
    )
    groups = materialize(
        groups.join(private, ["ledger_id", "currency", "cost_key"], "left").withColumn("view", F.coalesce("view", F.lit("shared")))
    )
    seen = groups.select("view", *GROUP, "first", target).groupBy("view", *GROUP, "target").agg(F.min("first").alias("first"))
    dates = _days_between(F.col("first"), F.lit(params.as_of), days)
    keys = _spread(seen).select(F.col("view").alias("ledger_id"), *GROUP, "target", F.explode(dates).alias("date"))
    table = table.withColumn("ledger_id", F.concat(F.lit("of "), "ledger_id"))
    left = F.when(F.col("market").isNotNull(), F.col("cost_currency")).otherwise(F.col("currency"))
    factors = store(rate_factors(keys, table, F.array("target")).withColumn("left_over", left), "direct-factors")
    factors = _bridged_factors(factors, table).select(
        F.col("ledger_id").alias("view"), *GROUP, _cost_key(), "target", "date", "factor", "factor_if_left", "left_over"
    )
    return groups, store(factors, "factors")


def _days_between(first: Column, until: Column, days: list[dt.date] | None) -> Column:
    """All dates from ``first`` to ``until``, or those of them that ``days`` lists."""
    if days is None:
        return F.sequence(first, until)
    return F.filter(_dates(days), lambda day: (first <= day) & (day <= until))


def _left_over_changes(
    spans: DataFrame, groups: DataFrame, factors: DataFrame, keys: list[str], days: list[dt.date] | None
) -> DataFrame | None:
    """What daily values change by where a group leaves over a currency that another group is held in.

    Then the bridged direct rate of that currency comes first (see ``_bridged_factors``). None if there is
    no such pair of groups in any ledger.
    """
    key = ["view", "currency", "cost_key", "target"]
    marks = factors.groupBy(*key).agg(
        F.max(F.col("factor_if_left").isNotNull()).alias("open"), F.collect_set("left_over").alias("leaves")
    )
    held = groups.select("ledger_id", "view", "currency", "cost_key", F.explode("targets").alias("target")).join(marks, key)
    names = (
        held.filter("open").select("ledger_id", "target", "currency")
        .join(held.select("ledger_id", "target", F.explode("leaves").alias("currency")), ["ledger_id", "target", "currency"], "left_semi")
        .distinct()
    )
    names = materialize(names.groupBy("ledger_id", "target").agg(F.collect_set("currency").alias("names")))
    if names.isEmpty():
        return None
    taking_part = held.join(names, ["ledger_id", "target"]).filter(
        (F.col("open") & F.array_contains("names", F.col("currency"))) | F.arrays_overlap("names", "leaves")
    )
    valued = (
        spans.select("*", _cost_key())
        .join(taking_part.select("ledger_id", *key), ["ledger_id", "currency", "cost_key"])
        .select("*", F.explode(_days_between(F.col("eff"), F.col("until"), days)).alias("date"))
        .join(factors.drop(*GROUP[1:]), [*key, "date"])
    )
    of = ["ledger_id", *keys, "target", "date"]
    return _changes(valued, of)


def _daily_amounts(
    spans: DataFrame,
    prices: DataFrame,
    ledgers: DataFrame,
    targets: DataFrame,
    params: ReportParams,
    keys: tuple[str, ...],
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Valued holdings per ledger, target and report day, dealt out so that sums by day need no further shuffle.

    Holdings stay spans of days, cut at month ends, until all spans of a ledger's month lie in one
    partition. Only there are they spread over the days, so the dense history is never stored or sent.
    Every ledger has a row without ``side`` and amount for each day. The start day shows the values
    of the day after it.

    If ``days`` lists the only days to value, each of them takes the place of a month.
    """
    spans = store(spans, "spans")
    groups, factors = _daily_factors(spans, prices, targets, params, days)
    month = (F.trunc("date", "month") if days is None else F.col("date")).alias("month")
    by_month = (
        factors.select("view", "currency", "cost_key", "target", "date", month, "factor")
        .repartition("view", "currency", "cost_key", "target", "month")
        .groupBy("view", "currency", "cost_key", "target", "month")
        .agg(F.min("date").alias("since"), F.sort_array(F.collect_list(F.struct("date", "factor"))).alias("f"))
        .withColumn("factors", F.col("f.factor"))
        .filter(F.exists("factors", lambda x: x.isNotNull()))
        .drop("f")
    )
    by_month = store(by_month, "monthly-factors")
    last = max(params.as_of, params.start + ONE_DAY)

    def cut(rows: DataFrame, first: Column, until: Column) -> DataFrame:
        if days is not None:
            rows = rows.withColumn("month", F.explode(_days_between(first, until, days)))
            return rows.withColumns({"first": F.col("month"), "until": F.col("month")})
        months = F.sequence(F.trunc(first, "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
        rows = rows.withColumns({"_first": first, "_until": until}).select("*", F.explode(months).alias("month"))
        return rows.withColumns(
            {"first": F.greatest("_first", "month"), "until": F.least("_until", F.last_day("month"))}
        ).drop("_first", "_until")

    own = ["since", "factors"]
    columns = ["ledger_id", "month", *keys, "side", "currency", "cost_key", "targets", "first", "until", "units", *own]
    pieces = cut(
        spans.select("*", _cost_key()).join(
            groups.select("ledger_id", "currency", "cost_key", "targets", "view"), ["ledger_id", "currency", "cost_key"]
        ),
        F.col("eff"),
        F.col("until"),
    ).withColumn("units", F.col("units").cast("double"))
    none = {"since": F.lit(None).cast("date"), "factors": F.lit(None).cast("array<double>")}
    shared = pieces.filter(F.col("view") == "shared").withColumns(none).select(*columns)
    private = (
        pieces.filter(F.col("view") != "shared")
        .join(by_month.filter(F.col("view") != "shared"), ["view", "currency", "cost_key", "month"])
        .withColumns({"targets": F.array("target"), "currency": F.lit(None).cast("string")})
        .select(*columns)
    )
    empty = {name: F.lit(None).cast(pieces.schema[name].dataType) for name in (*keys, "side", "currency", "cost_key", "units")}
    every_day = cut(ledgers.select("ledger_id").join(targets, "ledger_id"), F.lit(params.start + ONE_DAY), F.lit(last))
    rows = shared.union(private).union(every_day.withColumns(empty | none).select(*columns))
    changes = _left_over_changes(spans, groups, factors, [*keys], days)
    if changes is not None:
        sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"more_{s}").alias("units")) for s in ("assets", "liabilities")])
        changes = changes.select("*", F.inline(sides)).withColumns(
            {"month": month, "targets": F.array("target"), "first": F.col("date"), "until": F.col("date"),
             "currency": F.lit(None).cast("string"), "cost_key": F.lit(None).cast("string"),
             "since": F.col("date"), "factors": F.array(F.lit(1.0))}
        )
        rows = rows.union(changes.filter(F.col("units").isNotNull()).select(*columns))

    known = by_month.filter(F.col("view") == "shared").select(
        "currency", "cost_key", "target", "month", F.col("since").alias("_since"), F.col("factors").alias("_factors")
    )
    known = F.broadcast(known) if known.count() <= BROADCAST_MONTHS else known
    rows = _spread(rows, "ledger_id", "month").withColumn("target", F.explode("targets"))
    rows = rows.join(known, ["currency", "cost_key", "target", "month"], "left").withColumns(
        {"since": F.coalesce("since", "_since"), "factors": F.coalesce("factors", "_factors")}
    )
    rows = rows.filter(F.col("factors").isNotNull() | F.col("side").isNull())
    return rows.select(
        "ledger_id", "month", *keys, "side", "target", "units", "since", "factors", F.explode(F.sequence("first", "until")).alias("date")
    ).withColumn("amount", F.col("units") * F.get("factors", F.datediff("date", "since")))


def _daily_sums(
    amounts: DataFrame, sums: list[Column], params: ReportParams, days: list[dt.date] | None = None
) -> DataFrame:
    """Sums per ledger, target and report day (0 where nothing is valued); the start day repeats the next day's.

    ``days`` keeps only the listed report days.
    """
    totals = amounts.groupBy("ledger_id", "month", "target", "date").agg(*sums)
    first = F.lit(params.start + ONE_DAY)
    shown = F.when(F.col("date") == first, F.array(F.lit(params.start), first)).otherwise(F.array("date"))
    rows = (
        totals.withColumn("date", F.explode(shown))
        .filter((F.col("date") <= F.lit(params.as_of)) & (F.lit(params.start) <= F.lit(params.as_of)))
        .drop("month")
    )
    return rows if days is None else rows.filter(F.array_contains(_dates(days), F.col("date")))


def _total(when: Column, name: str) -> Column:
    return F.coalesce(F.sum(F.when(when, F.col("amount"))), F.lit(0.0)).alias(name)


def networth_daily(
    postings: DataFrame,
    prices: DataFrame,
    ledgers: DataFrame,
    params: ReportParams = DEFAULT,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Daily assets, liabilities and net worth of each ledger in each of its valuation currencies.

    Day d holds postings before d valued at prices as of d; the start day repeats
    the next day's values. Ledgers without postings get zeros. Reports that read only a few
    days list them in ``days``, and no other day is valued.
    """
    valued = _valued_days(days, params)
    spans = _holding_spans(sided_postings(postings, ledgers, {}), params, ("side",), valued)
    amounts = _daily_amounts(spans, prices, ledgers, _targets(ledgers), params, (), valued)
    sums = [_total(F.col("side") == name, name) for name in ("assets", "liabilities")]
    return _daily_sums(amounts, sums, params, days).select(
        "ledger_id",
        F.col("target").alias("currency"),
        "date",
        (F.col("assets") + F.col("liabilities")).alias("net_worth"),
        "liabilities",
        "assets",
    )


def _series_history(
    postings: DataFrame,
    prices: DataFrame,
    ledgers: DataFrame,
    series: dict[str, Column],
    params: ReportParams,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Daily USD net worth of several posting subsets, side by side on the date.

    ``series`` tells for each name which postings belong to it; overlaps are allowed. One row per ledger
    in ``ledgers`` and report day, one ``net_worth_<name>`` per series (0 if empty).
    """
    named = F.array_compact(F.array(*[F.when(belongs, F.lit(name)) for name, belongs in series.items()]))
    tagged = sided_postings(postings, ledgers, {"series": named}).withColumn("series", F.explode("series"))
    usd = ledgers.select("ledger_id", F.array(F.lit("USD")).alias("targets"))
    valued = _valued_days(days, params)
    spans = _holding_spans(tagged, params, ("series", "side"), valued)
    amounts = _daily_amounts(spans, prices, ledgers, usd, params, ("series",), valued)
    sums = [_total(F.col("series") == name, f"net_worth_{name}") for name in series]
    return _daily_sums(amounts, sums, params, days).drop("target")


def subportfolio_history(
    postings: DataFrame, prices: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT
) -> DataFrame:
    """Daily USD value of all investments and of each sub-portfolio, side by side.

    ``all`` takes accounts starting with the investment root (raw text); each
    sub-portfolio takes those whose lower-cased account starts with its prefix.
    """
    invested = postings.filter(F.col("account").startswith(params.investment_root))
    lower = F.lower(F.col("account"))
    series = {"all": F.lit(True)} | {name: lower.startswith(prefix) for name, prefix in params.subportfolios}
    return _series_history(invested, prices, ledgers, series, params)


def networth_and_invested(
    postings: DataFrame,
    prices: DataFrame,
    ledgers: DataFrame,
    params: ReportParams = DEFAULT,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Daily USD net worth (``net_worth_total``) and invested value (``net_worth_all``) in one pass.

    ``days`` lists the only days to value, by default every day.
    """
    series = {"total": F.lit(True), "all": F.col("account").startswith(params.investment_root)}
    return _series_history(postings, prices, ledgers, series, params, days)


def networth_monthly(postings: DataFrame, prices: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """USD net worth on the first of each month, counting postings on or before that day.

    Groups are valued at market in their cost currency, then directly in USD; groups
    without the USD rate are skipped.
    """
    sided = sided_postings(postings, ledgers, {})
    d = F.col("date")
    next_first = F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))
    gkeys = ["ledger_id", "side", *GROUP]
    events = (
        sided.withColumn("eff", F.greatest(next_first, F.lit(params.start)))
        .filter(F.col("eff") <= F.lit(params.report_month))
        .groupBy(*gkeys, "eff")
        .agg(F.sum("units").alias("delta"))
    )
    w = Window.partitionBy(*gkeys).orderBy("eff")
    one_month = F.expr("INTERVAL 1 MONTH")
    spans = events.select(
        *gkeys,
        "eff",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("units"),
        F.coalesce(F.add_months(F.lead("eff").over(w), -1), F.lit(params.report_month)).alias("until"),
    )
    inv = spans.select(
        "ledger_id", F.explode(F.sequence("eff", "until", one_month)).alias("date"), "side", *GROUP, "units"
    )
    table = price_table(prices)
    keys_df = inv.select("ledger_id", "date", *GROUP).distinct()
    factors = rate_factors(keys_df, table, F.array(F.lit("USD")))
    factor = F.when(F.col("market").isNotNull(), F.col("market") * F.col("onward")).otherwise(F.col("direct"))
    factors = factors.select("ledger_id", "date", *GROUP, factor.alias("factor"))
    valued = join_keys(inv, factors, "inner")
    nw = valued.groupBy("ledger_id", "date").agg(
        F.sum(F.col("units").cast("double") * F.col("factor")).alias("net_worth")
    )
    months = F.sequence(F.lit(params.start), F.lit(params.report_month), one_month) if params.start <= params.report_month else F.array().cast("array<date>")
    rows = ledgers.select("ledger_id", F.explode(months).alias("date"))
    return rows.join(nw, ["ledger_id", "date"], "left").select(
        "ledger_id", "date", F.coalesce("net_worth", F.lit(0.0)).alias("net_worth")
    )


def _usd_market_factor(keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Market value then direct to USD: market × onward when a market price exists, else direct."""
    factors = rate_factors(keys, price_table(prices), F.array(F.lit("USD")))
    factor = F.when(F.col("market").isNotNull(), F.col("market") * F.col("onward")).otherwise(F.col("direct"))
    return factors.select("ledger_id", "date", *GROUP, factor.alias("factor"))


def monthly_flows(postings: DataFrame, prices: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Monthly USD movement of assets and of liabilities, each posting valued at its own date."""
    # With a plain key for the cost currency, the day sums can stay where they are when their factors arrive.
    keyed = postings.withColumn("cost_currency", _cost_key())
    sided = sided_postings(keyed, ledgers, {})
    keys = materialize(postings.select("ledger_id", "date", *GROUP).distinct())
    factors = _usd_market_factor(keys, prices).filter(F.col("factor").isNotNull())
    valued = sided.join(factors.withColumn("cost_currency", _cost_key()), ["ledger_id", *GROUP, "date"])
    return valued.groupBy(
        "ledger_id", "side", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum(F.col("units").cast("double") * F.col("factor")).alias("amount"))


def balance_sheet(flows: DataFrame, params: ReportParams = DEFAULT, matched_months_only: bool = False) -> DataFrame:
    """Month-end balances as running sums of the monthly flows, never revalued.

    Every month with movement on either side keeps its row. ``matched_months_only``
    keeps only months with movement on both sides, and their flows alone feed the
    running sums, as an inner join of the two sides would.
    """
    month = F.make_date("year", "month", F.lit(1))
    monthly = flows.groupBy("ledger_id", month.alias("date")).agg(
        F.sum(F.when(F.col("side") == "assets", F.col("amount"))).alias("a"),
        F.sum(F.when(F.col("side") == "liabilities", F.col("amount"))).alias("l"),
        F.count(F.when(F.col("side") == "assets", 1)).alias("na"),
        F.count(F.when(F.col("side") == "liabilities", 1)).alias("nl"),
    )
    if matched_months_only:
        monthly = monthly.filter((F.col("na") > 0) & (F.col("nl") > 0))
    w = Window.partitionBy("ledger_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = monthly.select(
        "ledger_id",
        "date",
        F.coalesce(F.sum("a").over(w), F.lit(0.0)).alias("assets"),
        F.coalesce(F.sum("l").over(w), F.lit(0.0)).alias("liabilities"),
    ).filter(F.col("date") <= F.lit(params.report_month))
    return out.withColumn("net_worth", F.col("assets") + F.col("liabilities"))


def balance_totals(
    postings: DataFrame, prices: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT, until: dt.date | None = None
) -> DataFrame:
    """Assets, liabilities, net worth and invested money in USD at the latest known prices.

    ``until`` keeps only postings dated before that day (all dates when None).
    """
    sided = sided_postings(postings, ledgers, {"invested": F.col("account").startswith(params.investment_root)})
    if until is not None:
        sided = sided.filter(F.col("date") < F.lit(until))
    groups = sided.groupBy("ledger_id", *GROUP).agg(
        F.sum(F.when(F.col("side") == "assets", F.col("units"))).alias("a_units"),
        F.sum(F.when(F.col("side") == "liabilities", F.col("units"))).alias("l_units"),
        F.sum(F.when(F.col("invested"), F.col("units"))).alias("i_units"),
        F.sum("units").alias("units"),
    )
    keys = groups.select("ledger_id", F.lit(LATEST).alias("date"), *GROUP)
    factors = _usd_market_factor(keys, prices).drop("date")
    valued = groups.join(
        factors,
        [groups["ledger_id"] == factors["ledger_id"], groups["currency"] == factors["currency"],
         groups["cost_currency"].eqNullSafe(factors["cost_currency"])],
        "left",
    ).select(groups["*"], factors["factor"])

    def val(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c).cast("double") * F.col("factor")), F.lit(0.0))

    totals = valued.groupBy("ledger_id").agg(
        val("a_units").alias("assets"),
        val("l_units").alias("liabilities"),
        val("i_units").alias("invested"),
        F.count(F.when(F.col("factor").isNull() & (F.col("units") != 0), 1)).cast("long").alias("unpriced"),
    )
    return ledgers.select("ledger_id").join(totals, "ledger_id", "left").select(
        "ledger_id",
        F.coalesce("assets", F.lit(0.0)).alias("assets"),
        F.coalesce("liabilities", F.lit(0.0)).alias("liabilities"),
        (F.coalesce("assets", F.lit(0.0)) + F.coalesce("liabilities", F.lit(0.0))).alias("net_worth"),
        F.coalesce("invested", F.lit(0.0)).alias("invested"),
        F.coalesce("unpriced", F.lit(0)).cast("long").alias("unpriced"),
    )


def snapshot_days(params: ReportParams = DEFAULT) -> list[dt.date]:
    """The days that ``monthly_snapshots`` reads: day 28 of every month before the report month."""
    days = [day.replace(day=28) for day in month_starts(params.start, params.report_month)]
    return [day for day in days if params.start <= day < params.report_month]


def compared_days(params: ReportParams = DEFAULT, days_back: int = 364) -> list[dt.date]:
    """The two days that ``networth_yoy`` reads."""
    return [params.as_of - dt.timedelta(days=days_back), params.as_of]


def monthly_snapshots(daily_usd: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Day 28 of every month before the report month from the USD daily history."""
    return daily_usd.filter(
        (F.dayofmonth("date") == 28) & (F.col("date") < F.lit(params.report_month))
    ).select("ledger_id", "date", "net_worth", "liabilities", "assets")


def networth_yoy(histories: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT, days_back: int = 364) -> DataFrame:
    """Latest USD net worth and invested money against their values ``days_back`` days earlier.

    ``histories`` has ledger_id, date, net_worth_total and net_worth_all per day.
    """
    earlier, latest = compared_days(params, days_back)
    pick = histories.filter(F.col("date").isin(F.lit(latest), F.lit(earlier))).groupBy("ledger_id").agg(
        F.max(F.when(F.col("date") == F.lit(latest), F.col("net_worth_total"))).alias("net_worth"),
        F.max(F.when(F.col("date") == F.lit(earlier), F.col("net_worth_total"))).alias("net_worth_year_ago"),
        F.max(F.when(F.col("date") == F.lit(latest), F.col("net_worth_all"))).alias("invested"),
        F.max(F.when(F.col("date") == F.lit(earlier), F.col("net_worth_all"))).alias("invested_year_ago"),
    )
    out = ledgers.select("ledger_id").join(pick, "ledger_id", "left")

    def change(now: str, before: str) -> Column:
        return F.try_divide(F.col(now) - F.col(before), F.col(before))

    return out.select(
        "ledger_id",
        "net_worth",
        "net_worth_year_ago",
        change("net_worth", "net_worth_year_ago").alias("net_worth_change"),
        "invested",
        "invested_year_ago",
        change("invested", "invested_year_ago").alias("invested_change"),
    )


def networth_on(postings: DataFrame, prices: DataFrame, ledgers: DataFrame, day: dt.date) -> DataFrame:
    """USD net worth of each ledger on one day, valued as the daily history values it.

    Postings before the day are summed per position group and valued at that day's
    prices, so one day costs one group-sized valuation instead of a dense history.
    """
    sided = sided_postings(postings, ledgers, {}).filter(F.col("date") < F.lit(day))
    inv = sided.groupBy("ledger_id", "side", *GROUP).agg(F.sum("units").alias("units")).withColumn(
        "date", F.lit(day)
    )
    usd = ledgers.select("ledger_id", F.array(F.lit("USD")).alias("targets"))
    values = value_history(inv, prices, usd)
    out = ledgers.select("ledger_id").join(values, "ledger_id", "left")
    return out.select(
        "ledger_id",
        (F.coalesce("assets", F.lit(0.0)) + F.coalesce("liabilities", F.lit(0.0))).alias("net_worth"),
    )
