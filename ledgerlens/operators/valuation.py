"""Multi-currency valuation: the daily price table, as-of rate lookups and conversions.

Quotes come in two scopes: a shared feed (``ledger_id`` null) that every ledger sees,
and private quotes of one ledger. A ledger's view merges both; on a pair and day
quoted in both scopes the greater ``seq`` wins.

Spark has no public as-of join, so lookups follow one pattern: reduce the probes to
distinct (scope, pair, date) keys, stack them with the quote rows, and carry the last
quote forward with ``last(..., ignorenulls)`` over a window partitioned by scope and
pair, ordered by date. Each window partition then holds at most one quote and one
probe per calendar day, however many postings a ledger has, so a hot ledger cannot
build an oversized partition. The shared feed is resolved once per (pair, date), not
once per ledger, and joined back on (pair, date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Probe date meaning "the latest quote of each pair, whatever its date".
LATEST = dt.date(9999, 12, 31)

def price_table(prices: DataFrame) -> DataFrame:
    """One winning rate per scope, pair and day, inverse pairs added.

    A quote (b, q, x, seq) is a candidate for b→q with x and, when x ≠ 0, for q→b with
    1/x. Per (ledger_id, base, quote, date) the greatest seq wins; exact copies of a
    quote share seq and values, so they need no separate removal.
    """
    rate = F.col("rate").cast("double")
    direct = prices.select(
        "ledger_id", "base", "quote", "date", rate.alias("rate"), "seq", F.lit(False).alias("inverted")
    )
    inverse = prices.filter(F.col("rate") != 0).select(
        "ledger_id",
        F.col("quote").alias("base"),
        F.col("base").alias("quote"),
        "date",
        (F.lit(1.0) / rate).alias("rate"),
        "seq",
        F.lit(True).alias("inverted"),
    )
    win = F.max_by(F.struct("rate", "seq", "inverted"), F.struct("seq", ~F.col("inverted")))
    return (
        direct.unionByName(inverse)
        .groupBy("ledger_id", "base", "quote", "date")
        .agg(win.alias("w"))
        .select("ledger_id", "base", "quote", "date", "w.rate", "w.seq", "w.inverted")
    )


def _carry_forward(
    probes: DataFrame, quotes: DataFrame, keys: list[str], payload: list[str] | None = None
) -> DataFrame:
    """For each probe (keys, date): the latest quote (keys, date ≤ probe date) as struct ``hit``.

    ``hit`` holds ``rate_date`` (the quote's date) and the ``payload`` columns of the
    quote (by default seq and rate). Quotes sort before probes of the same day, so a
    quote on the probe date counts.
    """
    payload = payload or ["seq", "rate"]
    q = quotes.select(
        *keys,
        "date",
        F.lit(0).alias("_probe"),
        F.struct(F.col("date").alias("rate_date"), *payload).alias("_q"),
    )
    p = probes.select(*keys, "date", F.lit(1).alias("_probe"), F.lit(None).cast(q.schema["_q"].dataType).alias("_q"))
    w = Window.partitionBy(*keys).orderBy("date", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    return (
        q.unionByName(p)
        .withColumn("hit", F.last("_q", ignorenulls=True).over(w))
        .filter(F.col("_probe") == 1)
        .select(*keys, "date", "hit")
    )


# Largest dense shared rate table (pair-days) that is broadcast; above it the shared
# feed is looked up with the same carry-forward window as private quotes.
DENSE_SHARED_ROWS = 5_000_000


def _shared_daily(shared: DataFrame) -> tuple[DataFrame, dt.date] | None:
    """Each shared pair's as-of rate for every day from its first quote to the feed's last date.

    Returns (table, horizon), or None when there is no shared quote or the table would
    exceed ``DENSE_SHARED_ROWS``. The shared feed does not grow with the number of
    ledgers, so its pair-days are bounded by pairs × calendar days; the row count is
    checked before anything is broadcast. A probe after the horizon takes the
    horizon's rate, since no shared quote is later.
    """
    span = shared.groupBy("base", "quote").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    stats = span.agg(F.max("hi").alias("h"), F.min("lo").alias("lo")).first()
    if stats is None or stats["h"] is None:
        return None
    horizon = stats["h"]
    size = span.agg(F.sum(F.datediff(F.lit(horizon), "lo") + 1).alias("n")).first()["n"] or 0
    if size > DENSE_SHARED_ROWS:
        return None
    w = Window.partitionBy("base", "quote").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.lit(horizon))
    spans = shared.select("base", "quote", "date", "seq", "rate", until.alias("until"))
    daily = spans.select(
        "base",
        "quote",
        F.explode(F.sequence("date", "until")).alias("day"),
        F.struct(F.col("date").alias("rate_date"), "seq", "rate").alias("shared"),
    )
    return daily, horizon


def lookup_rates(probes: DataFrame, table: DataFrame) -> DataFrame:
    """As-of rates r(base→quote, date) in each ledger's merged view.

    ``probes`` has ledger_id, base, quote, date (duplicates allowed). The result has one
    row per distinct probe with ``rate``, ``rate_date`` and ``rate_seq``: the winning
    quote of the latest quote date ≤ date, scopes merged by greater seq; 1 on the date
    itself when base equals quote; nulls when no quote exists.

    Private quotes use the carry-forward window per (ledger, pair). The shared feed is
    a dense daily table joined by broadcast on (pair, day) when its size allows,
    otherwise the same window per pair over the distinct (pair, date) probes.
    """
    keys = probes.select("ledger_id", "base", "quote", "date").distinct()
    own_quotes = table.filter(F.col("ledger_id").isNotNull())
    shared_quotes = table.filter(F.col("ledger_id").isNull()).drop("ledger_id")
    dense = _shared_daily(shared_quotes)
    if dense is None:
        own = _carry_forward(keys, own_quotes, ["ledger_id", "base", "quote"]).withColumnRenamed("hit", "own")
        shared = _carry_forward(
            keys.select("base", "quote", "date").distinct(), shared_quotes, ["base", "quote"]
        ).withColumnRenamed("hit", "shared")
        joined = own.join(shared, ["base", "quote", "date"], "left")
    else:
        daily, horizon = dense
        # Only probes of pairs a ledger quotes privately go through the window.
        own_pairs = own_quotes.select("ledger_id", "base", "quote").distinct()
        private = keys.join(own_pairs, ["ledger_id", "base", "quote"], "left_semi")
        hits = materialize(_carry_forward(private, own_quotes, ["ledger_id", "base", "quote"]).withColumnRenamed("hit", "own"))
        side = F.broadcast(hits) if hits.count() <= BROADCAST_HITS else hits
        with_own = keys.join(side, ["ledger_id", "base", "quote", "date"], "left")
        day = F.least(with_own["date"], F.lit(horizon))
        joined = with_own.join(
            F.broadcast(daily),
            (with_own["base"] == daily["base"]) & (with_own["quote"] == daily["quote"]) & (day == daily["day"]),
            "left",
        ).select(with_own["ledger_id"], with_own["base"], with_own["quote"], with_own["date"], "own", "shared")
    best = F.greatest(F.col("own"), F.col("shared"))
    same = F.col("base") == F.col("quote")
    return joined.select(
        "ledger_id",
        "base",
        "quote",
        "date",
        F.when(same, F.lit(1.0)).otherwise(best.rate).alias("rate"),
        F.when(same, F.col("date")).otherwise(best.rate_date).alias("rate_date"),
        F.when(same, F.lit(None).cast("long")).otherwise(best.seq).alias("rate_seq"),
    )


ROLES = ("direct", "market", "onward")
# Private-quote hits (rows) up to which they are broadcast to the position keys.
BROADCAST_HITS = 2_000_000


def _role_pairs() -> dict[str, tuple[str, str]]:
    """(base, quote) columns of each rate a position needs."""
    return {"direct": ("currency", "target"), "market": ("currency", "cost_currency"), "onward": ("cost_currency", "target")}


def rate_factors(keys: DataFrame, table: DataFrame, targets: Column) -> DataFrame:
    """Rates needed to value positions, per (ledger_id, date, currency, cost_currency, target).

    ``keys`` holds distinct position keys; ``targets`` is an array column of target
    currencies. Output columns:
      direct  r(currency→target, date)
      market  r(currency→cost_currency, date), the market price in the cost currency
      onward  r(cost_currency→target, date)

    Shared-feed rates come from the dense daily shared table through map-side
    broadcast joins; only positions of (ledger, pair)s with private quotes go through
    the carry-forward window, and their hits are joined back per role. When the dense
    shared table is too large, every probe takes the windowed path.
    """
    kcols = ["ledger_id", "date", "currency", "cost_currency"]
    kt = keys.select(*kcols, F.explode(F.array_distinct(targets)).alias("target"))
    shared_quotes = table.filter(F.col("ledger_id").isNull()).drop("ledger_id")
    dense = _shared_daily(shared_quotes)
    if dense is None:
        return _rate_factors_windowed(kt, table)
    daily, horizon = dense
    roles = {r: (F.col(b), F.col(q)) for r, (b, q) in _role_pairs().items()}
    out = _attach_rates(kt, table, daily, horizon, roles)
    return out.select(*kcols, "target", *ROLES)


def _attach_rates(df: DataFrame, table: DataFrame, daily: DataFrame, horizon: dt.date, roles: dict) -> DataFrame:
    """Add one rate column per role: r(base→quote, date) in each ledger's merged view.

    ``roles`` maps a column name to (base, quote) column expressions of ``df``. Shared
    rates come from the broadcast dense daily table; private hits are computed once for
    all roles, only for (ledger, pair)s quoted privately, and joined back per role.
    """
    own_quotes = table.filter(F.col("ledger_id").isNotNull())
    own_pairs = own_quotes.select("ledger_id", "base", "quote").distinct()
    probes = (
        df.select(
            "ledger_id",
            "date",
            F.explode(F.array(*[F.struct(b.alias("base"), q.alias("quote")) for b, q in roles.values()])).alias("p"),
        )
        .select("ledger_id", "p.base", "p.quote", "date")
        .filter(F.col("base").isNotNull() & F.col("quote").isNotNull())
        .join(own_pairs, ["ledger_id", "base", "quote"], "left_semi")
        .distinct()
    )
    own_hits = materialize(_carry_forward(probes, own_quotes, ["ledger_id", "base", "quote"]))
    small_hits = own_hits.count() <= BROADCAST_HITS
    out = df.withColumn("_day", F.least(F.col("date"), F.lit(horizon)))
    for role, (b, q) in roles.items():
        out = out.withColumns({"_rb": b, "_rq": q})
        d = daily.select(
            F.col("base").alias("_b"), F.col("quote").alias("_q"), F.col("day").alias("_d"), F.col("shared").alias(f"{role}_s")
        )
        out = out.join(
            F.broadcast(d), (out["_rb"] == d["_b"]) & (out["_rq"] == d["_q"]) & (out["_day"] == d["_d"]), "left"
        ).drop("_b", "_q", "_d")
        h = own_hits.select(
            F.col("ledger_id").alias("_l"), F.col("base").alias("_b"), F.col("quote").alias("_q"),
            F.col("date").alias("_t"), F.col("hit").alias(f"{role}_o"),
        )
        out = out.join(
            F.broadcast(h) if small_hits else h,
            (out["ledger_id"] == h["_l"]) & (out["_rb"] == h["_b"]) & (out["_rq"] == h["_q"]) & (out["date"] == h["_t"]),
            "left",
        ).drop("_l", "_b", "_q", "_t")
        best = F.greatest(F.col(f"{role}_o"), F.col(f"{role}_s"))
        rate = (
            F.when(F.col("_rb").isNull() | F.col("_rq").isNull(), F.lit(None).cast("double"))
            .when(F.col("_rb") == F.col("_rq"), F.lit(1.0))
            .otherwise(best.rate)
        )
        out = out.withColumn(role, rate).drop(f"{role}_o", f"{role}_s", "_rb", "_rq")
    return out.drop("_day")


def _rate_factors_windowed(kt: DataFrame, table: DataFrame) -> DataFrame:
    """``rate_factors`` through explicit probes: every key emits its three probes, which are
    resolved together by ``lookup_rates`` and folded back by one aggregation."""
    kcols = ["ledger_id", "date", "currency", "cost_currency"]
    roles = F.array(
        *[
            F.struct(F.lit(r).alias("role"), F.col(b).alias("base"), F.col(q).alias("quote"))
            for r, (b, q) in _role_pairs().items()
        ]
    )
    probes = (
        kt.select(*kcols, "target", F.explode(roles).alias("p"))
        .select(*kcols, "target", "p.role", "p.base", "p.quote")
        .filter(F.col("base").isNotNull() & F.col("quote").isNotNull())
    )
    rates = lookup_rates(probes, table)
    joined = probes.join(rates, ["ledger_id", "base", "quote", "date"], "left")
    # Currency and target are never null, so every key keeps at least its direct probe.
    return joined.groupBy(*kcols, "target").agg(
        *[F.max(F.when(F.col("role") == r, F.col("rate"))).alias(r) for r in ROLES]
    )


def conversion_factor(target: Column | str = "target") -> Column:
    """Per-unit value in the target: direct, else through the cost currency when it differs."""
    t = F.col(target) if isinstance(target, str) else target
    via_cost = F.when(
        F.col("cost_currency").isNotNull() & (F.col("cost_currency") != t), F.col("market") * F.col("onward")
    )
    return F.coalesce(F.col("direct"), via_cost)


def position_keys(postings: DataFrame) -> DataFrame:
    return postings.select("ledger_id", "date", "currency", "cost_currency").distinct()


def join_keys(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on (ledger_id, date, currency, cost_currency); a null cost currency matches null."""
    cond = [
        left["ledger_id"] == right["ledger_id"],
        left["date"] == right["date"],
        left["currency"] == right["currency"],
        left["cost_currency"].eqNullSafe(right["cost_currency"]),
    ]
    return left.join(right, cond, how).drop(
        right["ledger_id"], right["date"], right["currency"], right["cost_currency"]
    )


def pivot_targets(factors: DataFrame, targets: tuple[str, ...], value: Column) -> DataFrame:
    """One row per position key with one ``f_<target>`` column per target currency."""
    kcols = ["ledger_id", "date", "currency", "cost_currency"]
    return factors.groupBy(*kcols).agg(
        *[F.max(F.when(F.col("target") == t, value)).alias(f"f_{t.lower()}") for t in targets]
    )


def convert_postings(postings: DataFrame, prices: DataFrame, targets: tuple[str, ...] = ("USD", "ARS")) -> DataFrame:
    """Each posting once, with ``amount_<target>``: units × the conversion factor at its date.

    ``postings`` may hold copies. They share the date and currencies that factors are joined on, so they
    are dropped where the factors arrive, and whole postings are shuffled only once.

    Conversion factors are computed once per distinct (ledger, date, currency, cost
    currency), a table far smaller than the postings, and joined back in one join.
    Each target's direct and onward rates are columns of that table, so no pivot is
    needed.
    """
    table = price_table(prices)
    keys = position_keys(postings)
    dense = _shared_daily(table.filter(F.col("ledger_id").isNull()).drop("ledger_id"))
    if dense is None:
        factors = rate_factors(keys, table, F.array(*[F.lit(t) for t in targets]))
        wide = pivot_targets(factors, targets, conversion_factor())
    else:
        daily, horizon = dense
        roles = {"market": (F.col("currency"), F.col("cost_currency"))}
        for t in targets:
            roles[f"direct_{t.lower()}"] = (F.col("currency"), F.lit(t))
            roles[f"onward_{t.lower()}"] = (F.col("cost_currency"), F.lit(t))
        rated = _attach_rates(keys, table, daily, horizon, roles)
        k = F.col("cost_currency")
        wide = rated.select(
            "ledger_id",
            "date",
            "currency",
            "cost_currency",
            *[
                F.coalesce(
                    F.col(f"direct_{t.lower()}"),
                    F.when(k.isNotNull() & (k != F.lit(t)), F.col("market") * F.col(f"onward_{t.lower()}")),
                ).alias(f"f_{t.lower()}")
                for t in targets
            ],
        )
    units = F.col("units").cast("double")
    cost_key = F.coalesce(F.concat(F.lit("="), "cost_currency"), F.lit("")).alias("_cost_key")
    on = ["ledger_id", "date", "currency", "_cost_key"]
    found = wide.select("*", cost_key).drop("cost_currency")
    rows = postings.select("*", cost_key).repartition(*on).join(found, on, "left").dropDuplicates([*on, "txn_id", "leg"])
    return rows.select(*postings.columns, *[(units * F.col(f"f_{t.lower()}")).alias(f"amount_{t.lower()}") for t in targets])


def market_values(postings: DataFrame, prices: DataFrame) -> DataFrame:
    """Market value of each posting in its cost currency on its own date.

    value_number = units × r(currency→cost_currency, date) in the cost currency when
    that rate exists (priced true); otherwise the units in their own currency.
    """
    table = price_table(prices)
    keys = position_keys(postings).filter(F.col("cost_currency").isNotNull())
    probes = keys.select("ledger_id", "date", F.col("currency").alias("base"), F.col("cost_currency").alias("quote"))
    rates = lookup_rates(probes, table).select(
        "ledger_id",
        "date",
        F.col("base").alias("currency"),
        F.col("quote").alias("cost_currency"),
        F.col("rate").alias("market"),
    )
    out = postings.join(rates, ["ledger_id", "date", "currency", "cost_currency"], "left")
    priced = F.col("market").isNotNull()
    return out.withColumns(
        {
            "value_number": F.when(priced, F.col("units").cast("double") * F.col("market")).otherwise(
                F.col("units").cast("double")
            ),
            "value_currency": F.when(priced, F.col("cost_currency")).otherwise(F.col("currency")),
            "priced": priced,
        }
    ).drop("market")


def bridge_lookup(need: DataFrame, table: DataFrame) -> DataFrame:
    """Rates to a target through one intermediate currency, as of each needed date.

    ``need`` has ledger_id, currency (x), target (T) and date (d). An intermediate
    m ∉ {x, T} qualifies on a day t ≤ d when x→m has a winning quote on day t in the
    ledger's view and r(m→T, t) exists; the bridged rate is that quote × r(m→T, t).
    The latest such t wins, then the smallest m. Returns need's distinct rows with
    ``via``, ``quote_date`` and ``rate`` (nulls when no bridge exists).

    A ledger without private quotes from x or into T sees exactly the shared bridges,
    so those are built once per (x, T, day) from the shared feed and joined back;
    only ledgers whose private quotes touch x or T build their own.
    """
    need = materialize(need.select("ledger_id", "currency", "target", "date").distinct())
    own = table.filter(F.col("ledger_id").isNotNull())
    shared = table.filter(F.col("ledger_id").isNull())
    lxt = need.select("ledger_id", "currency", "target").distinct()
    # Private quotes take part through a first leg from x, or a second leg m→T for an
    # intermediate m that the shared feed quotes x against.
    from_x = own.select("ledger_id", F.col("base").alias("currency")).distinct()
    via_shared = shared.select(F.col("base").alias("currency"), F.col("quote").alias("via")).distinct()
    into_t = own.select("ledger_id", F.col("base").alias("via"), F.col("quote").alias("target")).distinct()
    touched = (
        lxt.join(from_x, ["ledger_id", "currency"], "left_semi")
        .unionByName(
            lxt.join(via_shared, "currency").join(into_t, ["ledger_id", "via", "target"], "left_semi").drop("via")
        )
        .distinct()
    )
    keys = ["ledger_id", "currency", "target"]
    mixed = need.join(touched, keys, "left_semi")
    pure = need.join(touched, keys, "left_anti")
    return _bridges_per_ledger(mixed, table).unionByName(_bridges_shared(pure, table))


def _bridge_events(legs: DataFrame, keys: list[str], table: DataFrame) -> DataFrame:
    """Bridge events from first legs (keys, currency, target, via, date, first_leg): per
    (keys, currency, target, date) the smallest qualifying intermediate and its rate."""
    legs = legs.filter((F.col("via") != F.col("target")) & (F.col("via") != F.col("currency")))
    probe_ledger = F.col("ledger_id") if "ledger_id" in keys else F.lit(None).cast("string")
    second = lookup_rates(
        legs.select(probe_ledger.alias("ledger_id"), F.col("via").alias("base"), F.col("target").alias("quote"), "date"),
        table,
    ).select(
        *(["ledger_id"] if "ledger_id" in keys else []),
        F.col("base").alias("via"),
        F.col("quote").alias("target"),
        "date",
        F.col("rate").alias("second_leg"),
    )
    return (
        legs.join(second, [*keys, "via", "target", "date"])
        .filter(F.col("second_leg").isNotNull())
        .groupBy(*keys, "currency", "target", "date")
        .agg(F.min_by(F.struct("via", (F.col("first_leg") * F.col("second_leg")).alias("rate")), F.col("via")).alias("b"))
        .select(*keys, "currency", "target", "date", "b.via", "b.rate")
    )


def _bridge_hits(need: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    hits = _carry_forward(need, events, [*keys, "currency", "target"], ["via", "rate"])
    return hits.select(
        *keys,
        "currency",
        "target",
        "date",
        F.col("hit.via").alias("via"),
        F.col("hit.rate_date").alias("quote_date"),
        F.col("hit.rate").alias("rate"),
    )


def _bridges_shared(need: DataFrame, table: DataFrame) -> DataFrame:
    """Bridges from the shared feed alone, built once per (currency, target) and day."""
    shared = table.filter(F.col("ledger_id").isNull()).drop("ledger_id")
    xt = need.select("currency", "target").distinct()
    legs = xt.join(shared.withColumnRenamed("base", "currency"), "currency").select(
        "currency", "target", F.col("quote").alias("via"), "date", F.col("rate").alias("first_leg")
    )
    events = _bridge_events(legs, [], table)
    hits = _bridge_hits(need.select("currency", "target", "date").distinct(), events, [])
    return need.join(hits, ["currency", "target", "date"], "left").select(
        "ledger_id", "currency", "target", "date", "via", "quote_date", "rate"
    )


def _bridges_per_ledger(need: DataFrame, table: DataFrame) -> DataFrame:
    """Bridges in each ledger's merged view, for ledgers whose private quotes take part."""
    lx = need.select("ledger_id", "currency").distinct()
    shared = table.filter(F.col("ledger_id").isNull()).drop("ledger_id")
    own = table.filter(F.col("ledger_id").isNotNull())
    legs_shared = lx.join(shared.withColumnRenamed("base", "currency"), "currency")
    legs_own = lx.join(own.withColumnRenamed("base", "currency"), ["ledger_id", "currency"])
    cols = ["ledger_id", "currency", "quote", "date", "rate", "seq"]
    legs = (
        legs_shared.select(*cols)
        .unionByName(legs_own.select(*cols))
        .groupBy("ledger_id", "currency", F.col("quote").alias("via"), "date")
        .agg(F.max_by("rate", "seq").alias("first_leg"))
        .join(need.select("ledger_id", "currency", "target").distinct(), ["ledger_id", "currency"])
    )
    events = _bridge_events(legs, ["ledger_id"], table)
    return _bridge_hits(need, events, ["ledger_id"])


def usable_rates(probes: DataFrame, table: DataFrame) -> DataFrame:
    """As-of rates with a bridged rate where a pair has no direct one: ledger_id, base, quote, date, rate.

    One row for each distinct probe; the rate is null when neither exists.
    """
    keys = ["ledger_id", "base", "quote", "date"]
    direct = materialize(lookup_rates(probes.dropna(subset=["base", "quote"]), table).select(*keys, "rate"))
    need = direct.filter(F.col("rate").isNull()).select(
        "ledger_id", F.col("base").alias("currency"), F.col("quote").alias("target"), "date"
    )
    bridges = bridge_lookup(need, table).select(
        "ledger_id", F.col("currency").alias("base"), F.col("target").alias("quote"), "date", F.col("rate").alias("bridge")
    )
    return direct.join(bridges, keys, "left").select(*keys, F.coalesce("rate", "bridge").alias("rate"))
