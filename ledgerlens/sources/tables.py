"""Declared schemas of the input tables and a loader for a folder of Parquet files.

Tables are read with their declared schema (no inference), so a file written by
another tool with wider or reordered columns still yields the same DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTINGS = T.StructType(
    [
        T.StructField("ledger_id", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("leg", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("units", T.DecimalType(20, 6)),
        T.StructField("currency", T.StringType()),
        T.StructField("cost_number", T.DecimalType(17, 8)),
        T.StructField("cost_currency", T.StringType()),
        T.StructField("price_number", T.DecimalType(17, 8)),
        T.StructField("price_currency", T.StringType()),
        T.StructField("payee", T.StringType()),
        T.StructField("narration", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRICES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ledger_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("rate", T.DecimalType(17, 8)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COMMODITIES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ledger_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
    ]
)

LEDGERS = T.StructType(
    [
        T.StructField("ledger_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("operating_currencies", T.ArrayType(T.StringType())),
        T.StructField("assets_root", T.StringType()),
        T.StructField("liabilities_root", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("ledger_id", T.StringType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("years", T.IntegerType()),
        T.StructField("return_rate", T.DoubleType()),
        T.StructField("swr", T.DoubleType()),
        T.StructField("dream", T.DoubleType()),
        T.StructField("save_rate", T.DoubleType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

LEDGER_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("ledger_id", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "postings": POSTINGS,
    "prices": PRICES,
    "commodities": COMMODITIES,
    "ledgers": LEDGERS,
    "scenarios": SCENARIOS,
    "ledger_files": LEDGER_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class LedgerTables:
    """The input tables of one data set, read lazily."""

    postings: DataFrame
    prices: DataFrame
    commodities: DataFrame
    ledgers: DataFrame
    scenarios: DataFrame
    ledger_files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LedgerTables":
        return cls(**{name: read_table(spark, folder, name) for name in SCHEMAS})
