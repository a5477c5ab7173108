"""Balance lines and text export, on ledger text made up for the tests and on whole tables."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from ledgerlens.sources import ledger_export
from ledgerlens.sources.postings import clean_postings

ENTRIES = [
    '2024-01-01 * "a" "first"\n  Assets:Bank:Checking  100.00 USD\n  Assets:Bank:Savings  50.00 USD\n  Income:Job',
    '2024-01-05 * "b" "same day counts from the next day"\n  Assets:Bank:Checking  -30.00 USD\n  Expenses:Food',
    '2024-01-06 * "c" "other names"\n  Assets:Banking  7.00 USD\n  Assets:Bank  1.50 ARS\n  Income:Job  -7.00 USD\n  Income:Job  -1.50 ARS',
    "2024-01-05 balance Assets:Bank 150.00 USD",
    "2024-01-06 balance Assets:Bank 120.004 USD ; within the tolerance",
    "2024-01-06 balance Assets:Bank 120.004 USD ; within the tolerance",
    "2024-01-07 balance Assets:Bank:Checking 71 USD",
    "2024-01-07 balance Assets:Bank 1.50 ARS",
    "2024-01-07 balance Assets 127.00 USD",
    "2023-12-31 balance Assets:Bank 0 USD",
    "2024-02-30 balance Assets:Bank 1 USD",
    "2024-01-07 balance Assets:Bank USD",
]


@pytest.mark.parametrize("number, text", [("10.500000", "10.5"), ("100.000000", "100"), ("-0.000001", "-0.000001"), ("0.000000", "0")])
def test_plain_numbers(spark, number, text):
    row = spark.createDataFrame([(Decimal(number),)], "x decimal(20,6)").select(ledger_export.plain_number("x").alias("text")).first()
    assert row.text == text
