"""Expense and income fact tables: one row per posting, converted at its own date.

Reports that need both tables take them from one ``flow_facts`` pass, so postings
are scanned, deduplicated and converted once for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions.accounts import segment
from .valuation import convert_postings

EXPENSE = "expense"
INCOME = "income"


def _kind() -> Column:
    acc = F.lower(F.col("account"))
    return F.when(acc.startswith("expenses"), F.lit(EXPENSE)).when(acc.startswith("income"), F.lit(INCOME))


def flow_facts(
    postings: DataFrame, prices: DataFrame, params: ReportParams = DEFAULT, kinds: tuple[str, ...] = (EXPENSE, INCOME)
) -> DataFrame:
    """Expense and income postings, deduplicated and converted to the report currencies.

    Columns: the posting key, date, account, payee, narration, kind, category
    (segment 2), subcategory and origin (segment 3), signed ``amount_<target>`` and tags
    with null turned into an empty array. Accounts count as expenses or income when
    they start with that word in any letter case.
    """
    rows = postings.withColumn("kind", _kind()).filter(F.col("kind").isin(*kinds))
    conv = convert_postings(rows, prices, params.targets)
    return conv.select(
        "ledger_id",
        "txn_id",
        "leg",
        "date",
        "account",
        "kind",
        segment("account", 2).alias("category"),
        segment("account", 3).alias("subcategory"),
        segment("account", 3).alias("origin"),
        "payee",
        "narration",
        *[F.col(f"amount_{t.lower()}") for t in params.targets],
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
    )


def expenses_of(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The expense fact table from ``flow_facts`` rows: amounts keep their sign."""
    return flows.filter(F.col("kind") == EXPENSE).select(
        "ledger_id",
        "txn_id",
        "leg",
        "date",
        "account",
        "category",
        "subcategory",
        "payee",
        "narration",
        *[F.col(f"amount_{t.lower()}") for t in sorted(params.targets)],
        "tags",
    )


def incomes_of(flows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The income fact table from ``flow_facts`` rows: absolute amounts, so a reversal adds."""
    return flows.filter(F.col("kind") == INCOME).select(
        "ledger_id",
        "txn_id",
        "leg",
        "date",
        "account",
        "origin",
        "payee",
        "narration",
        *[F.abs(F.col(f"amount_{t.lower()}")).alias(f"amount_{t.lower()}") for t in sorted(params.targets)],
        "tags",
    )


def expense_facts(postings: DataFrame, prices: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Every expense posting with category, subcategory and amounts at its own date."""
    return expenses_of(flow_facts(postings, prices, params, (EXPENSE,)), params)


def income_facts(postings: DataFrame, prices: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Every income posting with its origin and absolute amounts at its own date."""
    return incomes_of(flow_facts(postings, prices, params, (INCOME,)), params).drop("tags")


def is_excluded(params: ReportParams = DEFAULT) -> Column:
    """True when the row's tags hold the exclude tag exactly (case-sensitive); a null among them is no match."""
    return F.coalesce(F.array_contains(F.col("tags"), F.lit(params.exclude_tag)), F.lit(False))
