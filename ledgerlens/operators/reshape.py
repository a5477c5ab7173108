"""Long and wide forms of report series, and human-readable report labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import short_number

RATIO_SERIES = ("gross", "net")


def series_long(ratios: DataFrame, series: tuple[str, ...] = RATIO_SERIES) -> DataFrame:
    """Monthly ratios in long form: one row per ledger, month and series; null values stay."""
    return ratios.unpivot(["ledger_id", "month"], list(series), "category", "y").select(
        "ledger_id", F.col("month").alias("x"), "category", "y"
    )


def series_wide(long: DataFrame, series: tuple[str, ...] = RATIO_SERIES) -> DataFrame:
    """Back to one row per ledger and month, one column per listed series.

    The series values are listed, so the pivot needs no extra pass to find them.
    """
    return long.groupBy("ledger_id", "x").pivot("category", list(series)).agg(F.first("y"))


def report_labels(totals: DataFrame, budget: DataFrame) -> DataFrame:
    """Short labels of the month's totals and budget, e.g. ``$1.2 M`` or ``950.00 USD``."""
    peso = F.lit("$")
    usd = F.lit(" USD")
    b = budget.select("ledger_id", "left_over_ars", "daily_budget_ars")
    return totals.join(b, "ledger_id", "left").select(
        "ledger_id",
        F.concat(peso, short_number(F.col("expenses_ars"))).alias("expenses_ars_label"),
        F.concat(short_number(F.col("expenses_usd")), usd).alias("expenses_usd_label"),
        F.concat(peso, short_number(F.col("income_ars"))).alias("income_ars_label"),
        F.concat(short_number(F.col("income_usd")), usd).alias("income_usd_label"),
        F.concat(peso, short_number(F.col("left_over_ars"))).alias("left_over_label"),
        F.concat(peso, short_number(F.col("daily_budget_ars"))).alias("daily_budget_label"),
    )
