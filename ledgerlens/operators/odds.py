"""How likely a retirement plan reaches its target when returns vary.

Net worth follows a chain of months: growth by a random return, then a payment. The chance to reach
the target is carried back from the last month to the first as a curve over net worth, held on a
grid of points. There are no simulated paths, so a rerun gives the same numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .planning import PLANS, horizon, monthly_rate

YEARLY_VOLATILITY = 0.15
# Distance of grid points, about as a share of net worth, and the share of the largest amount below
# which points lie evenly.
STEP, EVEN_BELOW = 0.03, 0.01
# A month's returns are represented by so many values of a normal distribution.
RETURNS = 7


def _last_month(worth: np.ndarray, payment: float, target: float, mean: float, spread: float) -> np.ndarray:
    """The chance that one month leads from ``worth`` to the target."""
    missing = target - payment
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = (missing / worth - 1 - mean) / spread
    above = np.array([0.5 * math.erfc(x / math.sqrt(2)) for x in np.nan_to_num(needed).tolist()])
    return np.where(worth > 0, above, np.where(worth < 0, 1 - above, float(missing <= 0)))


def chance(initial: float, payment: float, target: float, mean: float, months: int, spread: float) -> float:
    """The chance that net worth is at least ``target`` after ``months`` months.

    Each month multiplies it by 1 + x, where x is normal with ``mean`` and standard deviation
    ``spread``, and then adds ``payment``.
    """
    if months == 0:
        return float(initial >= target)
    if months == 1:
        return float(_last_month(np.array([initial]), payment, target, mean, spread)[0])
    largest = max(abs(initial), abs(payment), abs(target), 1.0)
    unit = largest * EVEN_BELOW
    growth = abs(mean) * months + 5 * spread * math.sqrt(months)
    reach = math.asinh((abs(initial) + abs(payment) * months + abs(target)) / unit) + growth
    half = math.ceil(reach / STEP)
    worth = unit * np.sinh(np.arange(-half, half + 1) * STEP)

    nodes, weights = np.polynomial.hermite_e.hermegauss(RETURNS)
    weights = weights / weights.sum()

    def follow(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grid places that each start leads to, and their shares, by cubic interpolation."""
        after = start[:, None] * (1 + mean + spread * nodes) + payment
        place = np.clip(np.arcsinh(after / unit) / STEP + half, 1, 2 * half - 2)
        low = np.minimum(place.astype(int), 2 * half - 2)
        x = place - low
        parts = [-x * (x - 1) * (x - 2) / 6, (x + 1) * (x - 1) * (x - 2) / 2, -(x + 1) * x * (x - 2) / 2, (x + 1) * x * (x - 1) / 6]
        shares = np.stack(parts, -1) * weights[:, None]
        return (low[..., None] + np.arange(-1, 3)).reshape(len(start), -1), shares.reshape(len(start), -1)

    curve = _last_month(worth, payment, target, mean, spread)
    places, shares = follow(worth)
    for _ in range(months - 2):
        curve = np.clip(np.einsum("ij,ij->i", curve[places], shares), 0, 1)
    places, shares = follow(np.array([initial]))
    return float(np.clip((curve[places] * shares).sum(), 0, 1))


@F.pandas_udf(T.DoubleType())
def _chances(
    initial: pd.Series, payment: pd.Series, target: pd.Series, mean: pd.Series, months: pd.Series, spread: pd.Series
) -> pd.Series:
    rows = zip(initial, payment, target, mean, months, spread, strict=True)
    return pd.Series([None if any(map(pd.isna, row)) else chance(*row[:4], int(row[4]), row[5]) for row in rows], dtype="float64")


def retirement_odds(plans: DataFrame, volatility: float = YEARLY_VOLATILITY) -> DataFrame:
    """The chance of each scenario to reach its target under each contribution plan.

    ``plans`` comes from ``planning.contribution_plans``. The chance is null when the initial net
    worth, the target or the plan's payment is unknown; with no years to go the payment doesn't matter.
    """
    named = F.array(*[F.struct(F.lit(name).alias("plan"), F.col(name).alias("payment")) for name in PLANS])
    rows = plans.select("*", F.explode(named).alias("p")).select(
        "ledger_id",
        "scenario_id",
        "p.plan",
        "initial",
        F.when(horizon() == 0, F.lit(0.0)).otherwise(F.col("p.payment")).alias("payment"),
        "target",
        monthly_rate().alias("mean"),
        horizon().alias("months"),
    )
    # A long plan takes far longer than any step before, so rows are dealt out evenly. They are few bytes
    # but much work: without a fixed number of partitions, adaptive execution would merge them into one task.
    partitions = int(plans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, "ledger_id", "scenario_id", "plan")
    spread = F.lit(volatility / math.sqrt(12))
    return rows.select(
        "ledger_id", "scenario_id", "plan", _chances("initial", "payment", "target", "mean", "months", spread).alias("success")
    )
