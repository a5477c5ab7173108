"""The dashboard of ledgers that exist only as text, on ledger text made up for the tests."""

import datetime as dt

from ledgerlens.config import ReportParams
from ledgerlens.plans import text_dashboard
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import LEDGER_FILES

PESOS = """option "name_assets" "Bienes"
option "name_assets" "Activos"
2024-01-01 price ARS 0.01 USD
2024-01-20 price ARS 0.005 USD
2024-01-02 * "Work" "pay"
  Activos:Bank  100000 ARS
  Income:Job
2024-01-25 * "Shop" "food"
  Expenses:Food  33000 ARS
  Activos:Bank
2024-01-26 * "Shop" "money back"
  Expenses:Food  -1 USD
  Activos:Bank
this line is no entry
"""
DOLLARS = """2024-01-31 * "Shop" "food"
  Expenses:Food  12.50 USD
  Liabilities:Card
2024-02-01 * "Old money" "no quote for it here"
  Assets:Bank  500 ARS
  Income:Gift
"""
PARAMS = ReportParams(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 3, 10))
JANUARY, FEBRUARY, MARCH = (dt.date(2024, month, 1) for month in (1, 2, 3))


def test_ledgers_are_valued_by_their_own_text(spark):
    day = dt.datetime(2024, 4, 1)
    latest = [(2, "pesos", 2, day, "p", PESOS), (3, "dollars", 1, day, "d", DOLLARS), (4, "empty", 1, day, "e", "")]
    older = [(1, "pesos", 1, day, "p", DOLLARS)]
    out = fresh_dir(spark, "test-text")
    wanted = {
        ("pesos", JANUARY): (1000, 164, 0.16, 0),
        ("pesos", FEBRUARY): (0, 0, None, 67000 * 0.005 + 1),
        ("pesos", MARCH): (0, 0, None, 67000 * 0.005 + 1),
        ("dollars", JANUARY): (0, 12.5, None, 0),
        ("dollars", FEBRUARY): (0, 0, None, -12.5),
        ("dollars", MARCH): (0, 0, None, -12.5),
        **{("empty", month): (0, 0, None, 0) for month in (JANUARY, FEBRUARY, MARCH)},
    }
    for rows in (latest + older, latest):
        found = text_dashboard.build(spark, spark.createDataFrame(rows, LEDGER_FILES), out, PARAMS).collect()
        assert len(found) == len(wanted)
        assert {(r.ledger_id, r.month): tuple(x if x is None else round(x, 6) for x in r[2:]) for r in found} == wanted
        problems = [(r.ledger_id, r.detail) for r in spark.read.parquet(f"{out}/load_problems").collect()]
        assert problems == [("pesos", "this line is no entry")]
