"""A hand-worked twelve-transaction ledger, written as Parquet tables for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.config import ReportParams
from ledgerlens.sources.tables import SCHEMAS

L = "lg_000000000001"
PARAMS = ReportParams(start=dt.date(2023, 1, 1), as_of=dt.date(2023, 4, 15), month=dt.date(2023, 3, 1))
T0 = dt.datetime(2023, 5, 1, 12, 0, 0)

# (txn, date, account, units, currency, cost, cost_ccy, price, price_ccy, balancing account, balancing units, tags)
TXNS = [
    (1, "2023-01-01", "Income:Work:Job", "-2000", "USD", None, None, None, None, "Assets:Bank", "2000", []),
    (2, "2023-01-05", "Expenses:Food:Groceries", "20000", "ARS", None, None, None, None, "Liabilities:Card", "-20000", []),
    (3, "2023-01-10", "Assets:Inversiones:US:Broker", "5", "ETF", "100", "USD", None, None, "Assets:Bank", "-500", []),
    (4, "2023-01-20", "Expenses:Travel:Air", "300", "USD", None, None, None, None, "Assets:Bank", "-300", ["exclude"]),
    (5, "2023-02-01", "Income:Work:Job", "-2000", "USD", None, None, None, None, "Assets:Bank", "2000", []),
    (6, "2023-02-01", "Expenses:Food:Dining", "50000", "ARS", None, None, None, None, "Assets:Cash", "-50000", []),
    (7, "2023-02-10", "Assets:Inversiones:ARG:Broker", "10", "LOCAL", "5000", "ARS", None, None, "Assets:Cash", "-50000", []),
    (8, "2023-02-10", "Assets:Inversiones:RE:Fund", "2", "REIT", None, None, "25000", "ARS", "Assets:Cash", "-50000", []),
    (9, "2023-02-15", "Income:Capital:Interest", "-500", "USD", None, None, None, None, "Assets:Bank", "500", []),
    (10, "2023-03-05", "Expenses:Rent", "160000", "ARS", None, None, None, None, "Liabilities:Card", "-160000", []),
    (11, "2023-03-31", "Income:Work:Job", "-2000", "USD", None, None, None, None, "Assets:Bank", "2000", []),
    (12, "2023-04-02", "Income:Work:Job", "100", "USD", None, None, None, None, "Assets:Bank", "-100", []),
]

# (date, base, quote, rate)
PRICES = [
    ("2023-01-01", "USD", "ARS", "200"),
    ("2023-02-01", "USD", "ARS", "250"),
    ("2023-03-01", "USD", "ARS", "400"),
    ("2023-01-10", "ETF", "USD", "100"),
    ("2023-03-10", "ETF", "USD", "120"),
    ("2023-02-10", "LOCAL", "ARS", "5000"),
    ("2023-02-10", "REIT", "ARS", "25000"),
]

# ticker, asset class, portfolio
COMMODITIES = [("ETF", "equity", "global"), ("LOCAL", "equity", "argentina"), ("REIT", "real-estate", None),
               ("USD", "currency", None), ("ARS", "currency", None)]


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def dec(s, scale):
    return None if s is None else Decimal(s).quantize(Decimal(1).scaleb(-scale))


def write_golden(spark, folder: str) -> None:
    postings = []
    for txn, date, acc, units, ccy, cost, cost_ccy, price, price_ccy, bal_acc, bal_units, tags in TXNS:
        base = dict(ledger_id=L, txn_id=txn, date=d(date), payee=f"payee {txn}", narration=f"txn {txn}", tags=tags, loaded_at=T0)
        postings.append(dict(base, leg=0, account=acc, units=dec(units, 6), currency=ccy, cost_number=dec(cost, 8),
                             cost_currency=cost_ccy, price_number=dec(price, 8), price_currency=price_ccy))
        bal_ccy = "USD" if ccy == "USD" or cost_ccy == "USD" else "ARS"
        postings.append(dict(base, leg=1, account=bal_acc, units=dec(bal_units, 6), currency=bal_ccy, cost_number=None,
                             cost_currency=None, price_number=None, price_currency=None))
    cols = [f.name for f in SCHEMAS["postings"].fields]
    rows = {
        "postings": [tuple(p[c] for c in cols) for p in postings],
        "prices": [(i, None, d(dd), b, q, dec(r, 8), T0) for i, (dd, b, q, r) in enumerate(PRICES)],
        "commodities": [
            (i, None, d("2022-12-01"), t, {k: v for k, v in {"asset-class": c, "portfolio": p, "filename": "f", "lineno": str(i)}.items() if v is not None})
            for i, (t, c, p) in enumerate(COMMODITIES)
        ],
        "ledgers": [(L, "golden", ["USD", "ARS"], "Assets", "Liabilities", T0)],
        "scenarios": [(L, "page", 30, 0.055, 3.5, 5000.0, 75.0, d("1972-02-29"))],
        "ledger_files": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
