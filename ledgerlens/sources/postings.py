"""Clean posting table: one row per (ledger_id, txn_id, leg), invalid rows quarantined.

The posting log may deliver a posting more than once; copies are identical, so
keeping any one of them per key is exact. Validity is checked row by row with
built-in expressions, so the whole check stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.accounts import DEFAULT_ASSETS_ROOT, DEFAULT_LIABILITIES_ROOT, root

POSTING_KEY = ["ledger_id", "txn_id", "leg"]

POSTING_COLUMNS = [
    "ledger_id",
    "txn_id",
    "leg",
    "date",
    "account",
    "units",
    "currency",
    "cost_number",
    "cost_currency",
    "price_number",
    "price_currency",
    "payee",
    "narration",
    "tags",
    "loaded_at",
]

# A commodity code: an upper-case letter, then up to 22 of A-Z 0-9 ' . _ -, ending in A-Z or 0-9.
CURRENCY_PATTERN = r"^[A-Z]([A-Z0-9'._-]{0,22}[A-Z0-9])?$"
# Two or more segments, each led by an upper-case letter or digit, holding letters, digits and '-'.
ACCOUNT_PATTERN = r"^[\p{Lu}\p{Nd}][\p{L}\p{Nd}-]*(:[\p{Lu}\p{Nd}][\p{L}\p{Nd}-]*)+$"
# Roots valid in every ledger besides its own asset and liability roots.
FIXED_ROOTS = ["Income", "Expenses", "Equity"]


def unique_postings(postings: DataFrame) -> DataFrame:
    """Keep one row per posting key; copies of a key are identical, so any one is exact."""
    return postings.dropDuplicates(POSTING_KEY)


def ledger_roots(ledgers: DataFrame) -> DataFrame:
    """(ledger_id, assets_root, liabilities_root); one row per ledger."""
    return ledgers.select("ledger_id", "assets_root", "liabilities_root")


def with_roots(postings: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Attach each posting's ledger root names; a ledger missing from ``ledgers`` uses the defaults.

    ``ledgers`` has one small row per ledger, so adaptive execution broadcasts it when
    its measured size allows and falls back to a shuffle join otherwise.
    """
    return postings.join(ledger_roots(ledgers), "ledger_id", "left").withColumns(
        {
            "assets_root": F.coalesce("assets_root", F.lit(DEFAULT_ASSETS_ROOT)),
            "liabilities_root": F.coalesce("liabilities_root", F.lit(DEFAULT_LIABILITIES_ROOT)),
        }
    )


def invalid_reason(p: DataFrame | None = None) -> Column:
    """The first rule a posting breaks, or null for a valid posting (needs the root columns)."""
    r = root("account")
    return (
        F.when(F.col("units").isNull(), F.lit("null units"))
        .when(~F.coalesce(F.col("currency").rlike(CURRENCY_PATTERN), F.lit(False)), F.lit("bad currency"))
        .when(~F.coalesce(F.col("account").rlike(ACCOUNT_PATTERN), F.lit(False)), F.lit("bad account"))
        .when(
            ~(r.isin(*FIXED_ROOTS) | (r == F.col("assets_root")) | (r == F.col("liabilities_root"))),
            F.lit("unknown root"),
        )
        .when(F.col("cost_number").isNull() != F.col("cost_currency").isNull(), F.lit("partial cost"))
        .when(F.col("price_number").isNull() != F.col("price_currency").isNull(), F.lit("partial price"))
    )


def checked_postings(postings: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Unique postings with a ``reason`` column: null when valid, else the rule broken."""
    return with_roots(unique_postings(postings), ledgers).withColumn("reason", invalid_reason())


def clean_postings(postings: DataFrame, ledgers: DataFrame) -> DataFrame:
    """The valid unique postings with all posting columns unchanged."""
    return checked_postings(postings, ledgers).filter(F.col("reason").isNull()).select(*POSTING_COLUMNS)


def quarantined_postings(postings: DataFrame, ledgers: DataFrame) -> DataFrame:
    """The invalid unique postings with the reason they were set aside."""
    return checked_postings(postings, ledgers).filter(F.col("reason").isNotNull()).select(*POSTING_COLUMNS, "reason")


def postings_from_transactions(transactions: DataFrame) -> DataFrame:
    """Flatten nested transactions into posting rows.

    Input: ledger_id, txn_id, date, payee, narration, tags and ``postings``, an array
    of structs with account, units, currency, cost_number, cost_currency,
    price_number, price_currency (and optionally loaded_at on the transaction). Legs
    are numbered from 0 in array order.
    """
    header = [c for c in ("ledger_id", "txn_id", "date", "payee", "narration", "tags", "loaded_at") if c in transactions.columns]
    flat = transactions.select(*header, F.posexplode("postings").alias("leg", "p")).select(
        *header, F.col("leg").cast("int").alias("leg"), "p.*"
    )
    for c in POSTING_COLUMNS:
        if c not in flat.columns:
            flat = flat.withColumn(c, F.lit(None))
    from .tables import POSTINGS

    return flat.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in POSTINGS.fields])
