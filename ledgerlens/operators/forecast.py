"""Monthly spending forecast per ledger: trailing level times a calendar-month seasonal index.

For each ledger the monthly USD spend series is densified up to the report month.
The level is the mean of the last twelve months; the seasonal index of a calendar
month is the ledger's mean spend in that month over its history divided by its
overall monthly mean (1 when undefined). Forecast for month h ahead = level × index.
Everything is grouped aggregation over a per-ledger month grid, so the work grows
with ledgers × months, never with postings after the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams


def monthly_spend(expenses: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Dense monthly USD spend per ledger from its first expense month to the month before the report month."""
    last = F.add_months(F.lit(params.report_month), -1)
    monthly = (
        expenses.filter(F.col("date") < F.lit(params.report_month))
        .groupBy("ledger_id", F.trunc("date", "month").alias("month"))
        .agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("spend"))
    )
    spans = monthly.groupBy("ledger_id").agg(F.min("month").alias("first"))
    grid = spans.select("ledger_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.join(monthly, ["ledger_id", "month"], "left").withColumn("spend", F.coalesce("spend", F.lit(0.0)))


def expense_forecast(expenses: DataFrame, params: ReportParams = DEFAULT, horizon: int = 6) -> DataFrame:
    """Forecast of the next ``horizon`` months of USD spending per ledger, from the report month on."""
    series = monthly_spend(expenses, params)
    recent = series.filter(F.col("month") >= F.add_months(F.lit(params.report_month), -12))
    level = recent.groupBy("ledger_id").agg(F.avg("spend").alias("level"), F.count(F.lit(1)).alias("months_used"))
    overall = series.groupBy("ledger_id").agg(F.avg("spend").alias("mean"))
    seasonal = series.groupBy("ledger_id", F.month("month").alias("cal_month")).agg(F.avg("spend").alias("cal_mean"))
    base = level.join(overall, "ledger_id")
    ahead = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h")).withColumn(
        "month", F.add_months(F.lit(params.report_month), F.col("h"))
    )
    out = ahead.join(seasonal, [ahead["ledger_id"] == seasonal["ledger_id"], F.month(ahead["month"]) == seasonal["cal_month"]], "left").select(
        ahead["ledger_id"], ahead["month"], ahead["h"], "level", "mean", "cal_mean", "months_used"
    )
    index = F.coalesce(F.try_divide(F.col("cal_mean"), F.col("mean")), F.lit(1.0))
    return out.select(
        "ledger_id",
        "month",
        (F.col("h") + 1).cast("int").alias("months_ahead"),
        (F.col("level") * index).alias("forecast_usd"),
        F.col("level").alias("level_usd"),
        index.alias("seasonal_index"),
        F.col("months_used").cast("int").alias("history_months"),
    )
