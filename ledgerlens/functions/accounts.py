"""Column functions over colon-separated account paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ASSETS_ROOT = "Assets"
DEFAULT_LIABILITIES_ROOT = "Liabilities"


def segment(account: Column | str, n: int) -> Column:
    """Segment ``n`` (1-based) of a colon path, or its last segment when the path is shorter.

    ``Expenses:Rent`` gives ``Rent`` for both n = 2 and n = 3; empty segments count.
    """
    acc = F.col(account) if isinstance(account, str) else account
    return F.substring_index(F.substring_index(acc, ":", n), ":", -1)


def root(account: Column | str) -> Column:
    return segment(account, 1)


def depth(account: Column | str) -> Column:
    acc = F.col(account) if isinstance(account, str) else account
    return F.size(F.split(acc, ":", -1))


def side(account: Column | str, assets_root: Column, liabilities_root: Column) -> Column:
    """``assets`` or ``liabilities`` from the root segment and the ledger's root names, else null."""
    r = root(account)
    return (
        F.when(r == F.coalesce(assets_root, F.lit(DEFAULT_ASSETS_ROOT)), F.lit("assets"))
        .when(r == F.coalesce(liabilities_root, F.lit(DEFAULT_LIABILITIES_ROOT)), F.lit("liabilities"))
    )


def starts_with_ci(account: Column | str, prefix: str) -> Column:
    """Case-insensitive raw-text prefix test."""
    acc = F.col(account) if isinstance(account, str) else account
    return F.lower(acc).startswith(prefix.lower())


def history_investment(account: Column | str, investment_root: str) -> Column:
    """Investment rule of histories: the raw, case-sensitive text prefix."""
    acc = F.col(account) if isinstance(account, str) else account
    return acc.startswith(investment_root)


def holdings_investment(account: Column | str, investment_root: str) -> Column:
    """Investment rule of holdings: the leading segments equal the root's segments exactly.

    For ``Assets:Inversiones`` that is the account itself or any account below it, so
    ``Assets:InversionesX`` does not count.
    """
    acc = F.col(account) if isinstance(account, str) else account
    return (acc == F.lit(investment_root)) | acc.startswith(investment_root + ":")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
