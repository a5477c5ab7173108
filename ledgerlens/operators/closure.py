"""Currency-graph closure and the positions no allowed route can value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..session import materialize
from .balances import GROUP, sided_postings
from .portfolio import join_visible
from .valuation import bridge_lookup, conversion_factor, price_table, rate_factors


def edges_on(prices: DataFrame, ledgers: DataFrame, day: dt.date) -> DataFrame:
    """Each ledger's currency graph on ``day``: every pair with an as-of rate, inverses included.

    Per scope and pair the latest quote date ≤ day wins; between the shared and the
    ledger's own scope, the later (date, seq) wins.
    """
    table = price_table(prices).filter(F.col("date") <= F.lit(day))
    latest = table.groupBy("ledger_id", "base", "quote").agg(
        F.max_by(F.struct("date", "seq", "rate"), F.struct("date", "seq")).alias("q")
    )
    visible = join_visible(ledgers.select("ledger_id"), latest)
    return visible.groupBy("ledger_id", "base", "quote").agg(F.max("q").alias("q")).select(
        "ledger_id", "base", "quote", F.col("q.rate").alias("rate")
    ).filter(F.col("base") != F.col("quote"))


def rate_closure(prices: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Every reachable ordered pair of each ledger's graph along a shortest chain of quotes.

    Breadth-first: round h extends the pairs first reached in round h − 1 by one
    edge and keeps pairs not reached before. Among chains of equal length, the one
    whose list of intermediate codes is smallest wins; extending each pair's best
    chain gives the best chain of the next round, since every shortest chain's
    prefixes are themselves shortest. Each round is checkpointed, so the lineage
    stays one round deep.
    """
    edges = materialize(edges_on(prices, ledgers, params.as_of))
    frontier = edges.select(
        "ledger_id", "base", "quote", F.lit(1).alias("hops"), F.array().cast("array<string>").alias("via"), "rate"
    )
    frontier = materialize(frontier)
    reached = frontier
    step = edges.select("ledger_id", F.col("base").alias("mid"), F.col("quote").alias("next"), F.col("rate").alias("edge_rate"))
    while not frontier.isEmpty():
        ext = (
            frontier.join(step, (frontier["ledger_id"] == step["ledger_id"]) & (frontier["quote"] == step["mid"]))
            .select(
                frontier["ledger_id"],
                frontier["base"],
                step["next"].alias("quote"),
                (frontier["hops"] + 1).alias("hops"),
                F.concat(frontier["via"], F.array(frontier["quote"])).alias("via"),
                (frontier["rate"] * step["edge_rate"]).alias("rate"),
            )
            .filter(F.col("base") != F.col("quote"))
            .join(reached.select("ledger_id", "base", "quote"), ["ledger_id", "base", "quote"], "left_anti")
        )
        best = ext.groupBy("ledger_id", "base", "quote").agg(
            F.min_by(F.struct("hops", "via", "rate"), F.col("via")).alias("b")
        ).select("ledger_id", "base", "quote", "b.hops", "b.via", "b.rate")
        frontier = materialize(best)
        reached = materialize(reached.unionByName(frontier))
    return reached.select(
        "ledger_id", "base", "quote", F.col("hops").cast("int").alias("hops"), F.array_join("via", ">").alias("via"), "rate"
    )


def unpriced_positions(postings: DataFrame, prices: DataFrame, ledgers: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Open positions on the valuation date that no allowed route values in USD.

    A group (currency, cost currency) of asset and liability postings dated on or
    before the day is unpriced when neither the direct rate, nor the route through
    the cost currency, nor a one-step bridge of the currency gives a USD value.
    """
    d = params.as_of
    groups = materialize(
        sided_postings(postings, ledgers, {})
        .filter(F.col("date") <= F.lit(d))
        .groupBy("ledger_id", *GROUP)
        .agg(F.sum("units").cast("decimal(38,6)").alias("units"))
        .filter(F.col("units") != 0)
    )
    table = materialize(price_table(prices))
    keys = groups.select("ledger_id", F.lit(d).alias("date"), *GROUP)
    factors = rate_factors(keys, table, F.array(F.lit("USD"))).withColumn("factor", conversion_factor())
    factors = materialize(factors)
    need = factors.filter(F.col("direct").isNull()).select("ledger_id", "currency", "target", "date")
    bridged = bridge_lookup(need, table).filter(F.col("rate").isNotNull()).select("ledger_id", "currency")
    unvalued = factors.filter(F.col("factor").isNull()).select("ledger_id", *GROUP).join(
        bridged, ["ledger_id", "currency"], "left_anti"
    )
    return groups.join(
        unvalued,
        [groups["ledger_id"] == unvalued["ledger_id"], groups["currency"] == unvalued["currency"],
         groups["cost_currency"].eqNullSafe(unvalued["cost_currency"])],
        "left_semi",
    ).select("ledger_id", "currency", "cost_currency", "units")
