"""Text helpers: payee keys and short number labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payee_key_text(payee: str | None) -> str | None:
    """NFKC form, trimmed, inner white-space runs collapsed to one space, then lower case."""
    if payee is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", payee).split()).lower()


@F.pandas_udf(T.StringType())
def payee_key(payees: pd.Series) -> pd.Series:
    """Vectorised ``payee_key_text``; Spark has no built-in Unicode normalisation.

    Callers apply it to distinct payee strings only and join the keys back, so the
    Python work scales with the number of spellings, not with the postings.
    """
    return payees.map(payee_key_text, na_action="ignore")


def short_number(x: Column) -> Column:
    """Label a number: above 1,000,000 as ``x.x M``, above 100,000 as ``x.x K``, else two decimals.

    Thresholds are strict and negatives are never shortened; one decimal rounds half
    to even. Null stays null.
    """
    millions = F.format_number(F.bround(x / F.lit(1_000_000.0), 1), 1)
    thousands = F.format_number(F.bround(x / F.lit(1_000.0), 1), 1)
    plain = F.format_string("%.2f", x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x > 1_000_000, F.concat(F.regexp_replace(millions, ",", ""), F.lit(" M")))
        .when(x > 100_000, F.concat(F.regexp_replace(thousands, ",", ""), F.lit(" K")))
        .otherwise(plain)
    )
