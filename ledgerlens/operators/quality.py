"""Account structure, balances per account and data-quality profiles of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions.accounts import depth, root, segment, utc_date
from ..sources.postings import POSTING_KEY, unique_postings, with_roots
from .spending import with_payee_key

UNBALANCED_TOLERANCE = "0.005"


def account_hierarchy(postings: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Each (ledger, account): root, type from the ledger's roots, depth and segments 2 and 3."""
    accounts = with_roots(postings.select("ledger_id", "account").distinct(), ledgers)
    r = root("account")
    kind = (
        F.when(r == F.col("assets_root"), "assets")
        .when(r == F.col("liabilities_root"), "liabilities")
        .when(r == "Income", "income")
        .when(r == "Expenses", "expenses")
        .when(r == "Equity", "equity")
        .otherwise("other")
    )
    return accounts.select(
        "ledger_id",
        "account",
        r.alias("root"),
        kind.alias("type"),
        depth("account").cast("int").alias("depth"),
        segment("account", 2).alias("segment_2"),
        segment("account", 3).alias("segment_3"),
    )


def _counted(postings: DataFrame, params: ReportParams) -> DataFrame:
    return unique_postings(postings).filter(
        (F.col("date") <= F.lit(params.as_of)) & F.col("units").isNotNull()
    )


def trial_balance(postings: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Units per ledger, account and currency up to the cutoff, with the number of postings."""
    return _counted(postings, params).groupBy("ledger_id", "account", "currency").agg(
        F.sum("units").cast("decimal(38,6)").alias("units"), F.count(F.lit(1)).alias("postings")
    )


def account_tree_rollup(postings: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Units of every account-tree node: its own postings plus everything below it.

    Postings are first summed per account, then each account total is repeated once
    per ancestor prefix, so the fan-out is per account, not per posting.
    """
    per_account = _counted(postings, params).groupBy("ledger_id", "account", "currency").agg(
        F.sum("units").alias("units")
    )
    prefixes = F.expr(
        "transform(sequence(1, size(split(account, ':', -1))),"
        " i -> named_struct('depth', i, 'node', substring_index(account, ':', i)))"
    )
    nodes = per_account.select("ledger_id", "currency", "units", F.explode(prefixes).alias("n"))
    return nodes.groupBy("ledger_id", F.col("n.node").alias("node"), "currency").agg(
        F.first("n.depth").cast("int").alias("depth"), F.sum("units").cast("decimal(38,6)").alias("units")
    )


def leg_weights(postings: DataFrame) -> DataFrame:
    """Each leg's balancing weight: units × cost, else units × price, else units; exact decimals."""
    w = (
        F.when(F.col("cost_number").isNotNull(), F.col("units") * F.col("cost_number"))
        .when(F.col("price_number").isNotNull(), F.col("units") * F.col("price_number"))
        .otherwise(F.col("units").cast("decimal(38,14)"))
    )
    ccy = (
        F.when(F.col("cost_number").isNotNull(), F.col("cost_currency"))
        .when(F.col("price_number").isNotNull(), F.col("price_currency"))
        .otherwise(F.col("currency"))
    )
    return postings.withColumns({"weight": w.cast("decimal(38,14)"), "weight_currency": ccy})


def unbalanced_transactions(postings: DataFrame) -> DataFrame:
    """Transactions whose legs do not sum to zero in some weight currency (|residual| > 0.005)."""
    legs = leg_weights(unique_postings(postings))
    groups = legs.groupBy("ledger_id", "txn_id", "weight_currency").agg(
        F.when(F.count(F.when(F.col("units").isNull(), 1)) > 0, F.lit(None)).otherwise(F.sum("weight")).cast(
            "decimal(38,14)"
        ).alias("residual")
    )
    return groups.filter(F.col("residual").isNull() | (F.abs("residual") > F.lit(UNBALANCED_TOLERANCE).cast("decimal(38,14)")))


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Posting keys delivered more than once, with the number of rows per key."""
    return postings.groupBy(*POSTING_KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def late_postings(postings: DataFrame) -> DataFrame:
    """Per ledger and month: postings by how many days after their date they reached the log."""
    p = unique_postings(postings).withColumn("lag", F.datediff(utc_date("loaded_at"), F.col("date")))
    lag = F.col("lag")
    return p.groupBy("ledger_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.when(lag < 0, 1)).alias("early"),
        F.count(F.when((lag >= 0) & (lag <= 2), 1)).alias("on_time"),
        F.count(F.when((lag >= 3) & (lag <= 30), 1)).alias("late"),
        F.count(F.when(lag > 30, 1)).alias("very_late"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def price_feed_gaps(prices: DataFrame) -> DataFrame:
    """Profile of each quoted series: span, quote days, largest gap, zero rates, days quoted twice.

    Copies share their seq, so counting distinct seq values makes them count once.
    """
    series = ["ledger_id", "base", "quote"]
    days = prices.groupBy(*series, "date").agg(
        F.countDistinct("seq").alias("quotes"),
        F.countDistinct(F.when(F.col("rate") == 0, F.col("seq"))).alias("zeros"),
    )
    w = Window.partitionBy(*series).orderBy("date")
    gaps = days.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    return gaps.groupBy(*series).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("quote_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        F.sum("zeros").cast("long").alias("zero_rates"),
        F.count(F.when(F.col("quotes") >= 2, 1)).alias("multi_quote_days"),
    )


def payee_normalize(postings: DataFrame) -> DataFrame:
    """Payee spellings grouped by key (case, spacing and Unicode form folded), with usage.

    ``spelling`` is the raw payee used by the most transactions, the smallest string on ties.
    """
    rows = with_payee_key(
        unique_postings(postings).filter(F.col("payee").isNotNull()).select("ledger_id", "txn_id", "payee")
    ).select("ledger_id", "payee_key", "payee", "txn_id").distinct()
    per_key = rows.groupBy("ledger_id", "payee_key").agg(
        F.countDistinct("payee").alias("variants"), F.countDistinct("txn_id").alias("transactions")
    )
    per_spelling = rows.groupBy("ledger_id", "payee_key", "payee").agg(F.count(F.lit(1)).alias("n"))
    best = per_spelling.groupBy("ledger_id", "payee_key").agg(
        F.min_by("payee", F.struct((-F.col("n")).alias("neg_n"), F.col("payee"))).alias("spelling")
    )
    return per_key.join(best, ["ledger_id", "payee_key"])


def approx_distinct_payees(postings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct payee keys per ledger and year (HyperLogLog++, about 1% error)."""
    rows = postings.filter(F.col("payee").isNotNull()).select("ledger_id", F.year("date").alias("year"), "payee").distinct()
    keyed = with_payee_key(rows)
    return keyed.groupBy("ledger_id", "year").agg(
        F.approx_count_distinct("payee_key", relative_error).cast("double").alias("payees")
    )


def spread(values: DataFrame, by: str, value: str, quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate percentiles of ``value`` per ``by`` (non-null values only)."""
    v = values.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(quantiles.values()), accuracy)
    agg = v.groupBy(by).agg(F.count(F.lit(1)).alias("ledgers"), q.alias("q"))
    return agg.select(by, "ledgers", *[F.col("q")[i].alias(name) for i, name in enumerate(quantiles)])


def expense_ratio_spread(ratios: DataFrame) -> DataFrame:
    return spread(ratios, "month", "gross", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def networth_spread(snapshots: DataFrame) -> DataFrame:
    return spread(snapshots, "date", "net_worth", {"p10": 0.1, "p50": 0.5, "p90": 0.9})

