"""Write the tables back as ledger text, in the grammar that ``ledger_text`` reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN_META = ["filename", "lineno"]
# The order of entries of one day: declarations come before what uses them.
KINDS = ["commodity", "price", "transaction"]


def plain_number(number: Column | str) -> Column:
    """A decimal without an exponent or trailing zeros."""
    number = F.col(number) if isinstance(number, str) else number
    return F.regexp_replace(number.cast("string"), r"\.?0+$", "")


def _quoted(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    one_line = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), '"', "'"), r"\r\n|[\n\r]", " ")
    return F.concat(F.lit('"'), one_line, F.lit('"'))


def _amount(before: str, number: str, currency: str, after: str = "") -> Column:
    """`` {NUMBER CURRENCY}`` or the like; empty text when either is null."""
    text = F.concat(F.lit(before), plain_number(number), F.lit(" "), F.col(currency), F.lit(after))
    return F.coalesce(text, F.lit(""))


def transaction_text(postings: DataFrame) -> DataFrame:
    """One entry per transaction; date, payee, narration and tags are those of its lowest leg."""
    line = F.concat(
        F.lit("  "),
        "account",
        F.lit("  "),
        plain_number("units"),
        F.lit(" "),
        "currency",
        _amount(" {", "cost_number", "cost_currency", "}"),
        _amount(" @ ", "price_number", "price_currency"),
    )
    tags = F.array_join(F.transform(F.array_compact(F.coalesce("tags", F.array().cast("array<string>"))), lambda x: F.concat(F.lit(" #"), x)), "")
    head = F.concat(F.col("date").cast("string"), F.lit(" * "), _quoted("payee"), F.lit(" "), _quoted("narration"), tags)
    entries = postings.groupBy("ledger_id", "txn_id").agg(
        F.min_by(F.struct("date", head.alias("head")), "leg").alias("first"),
        F.array_sort(F.collect_list(F.struct("leg", line.alias("line")))).alias("legs"),
    )
    return entries.select(
        "ledger_id",
        F.lit("transaction").alias("kind"),
        F.col("txn_id").alias("id"),
        "first.date",
        F.concat_ws("\n", "first.head", F.col("legs.line")).alias("text"),
    )


def price_text(prices: DataFrame) -> DataFrame:
    """One entry per quote; rows with the same seq are copies."""
    text = F.concat_ws(" ", "date", F.lit("price"), "base", plain_number("rate"), "quote")
    return prices.dropDuplicates(["seq"]).select(
        "ledger_id", F.lit("price").alias("kind"), F.col("seq").alias("id"), "date", text.alias("text")
    )


def commodity_text(commodities: DataFrame) -> DataFrame:
    """One entry per declaration, with its metadata in the order of their keys."""
    shown = F.array_sort(F.filter(F.map_keys("meta"), lambda key: ~key.isin(*HIDDEN_META)))
    meta = F.transform(shown, lambda key: F.concat(F.lit("  "), key, F.lit(": "), _quoted(F.element_at("meta", key))))
    return commodities.dropDuplicates(["seq"]).select(
        "ledger_id",
        F.lit("commodity").alias("kind"),
        F.col("seq").alias("id"),
        "date",
        F.concat_ws("\n", F.concat_ws(" ", "date", F.lit("commodity"), "ticker"), meta).alias("text"),
    )


def directives(postings: DataFrame, prices: DataFrame, commodities: DataFrame) -> DataFrame:
    """All entries as text: ledger_id (null for what ledgers share), kind, id, date, text."""
    return transaction_text(postings).unionByName(price_text(prices)).unionByName(commodity_text(commodities))


def _headers(ledgers: DataFrame) -> DataFrame:
    def option(name: str, value: Column) -> Column:
        return F.concat(F.lit(f'option "{name}" '), _quoted(value))

    currencies = F.transform(
        F.coalesce("operating_currencies", F.array().cast("array<string>")), lambda x: option("operating_currency", x)
    )
    text = F.concat_ws(
        "\n",
        option("title", F.col("title")),
        currencies,
        option("name_assets", F.col("assets_root")),
        option("name_liabilities", F.col("liabilities_root")),
        F.lit('include "../../shared/*.txt"'),
    )
    return ledgers.select("ledger_id", F.lit(0).alias("part"), F.lit(None).cast("date").alias("date"), F.lit(0).cast("long").alias("id"), text.alias("text"))


def write_files(directives: DataFrame, ledgers: DataFrame, out_dir: str) -> None:
    """Write ``ledgers/ledger_id=X/`` with one file for each ledger, and ``shared/`` with one for all.

    Entries are in the order of their dates below a header of options, which also includes the shared
    file. A rerun replaces all files. One task writes a ledger's file, sorted on disk if it is large.
    """
    kind = F.array_position(F.array(*[F.lit(x) for x in KINDS]), F.col("kind"))
    rows = directives.select("ledger_id", F.lit(1).alias("part"), "date", "id", "text", kind.alias("kind"))
    own = rows.filter(F.col("ledger_id").isNotNull()).unionByName(_headers(ledgers).withColumn("kind", F.lit(0).cast("long")))
    order = ["part", "date", "kind", "id"]
    (
        own.repartition("ledger_id")
        .sortWithinPartitions("ledger_id", *order)
        .select("ledger_id", "text")
        .write.mode("overwrite")
        .partitionBy("ledger_id")
        .text(f"{out_dir}/ledgers")
    )
    shared = rows.filter(F.col("ledger_id").isNull()).repartition(1).sortWithinPartitions(*order)
    shared.select("text").write.mode("overwrite").text(f"{out_dir}/shared")
