"""Independent DuckDB statements of the valuation rules, used to test the Spark plans.

They read views named after the input tables (postings, prices, ...). The as-of lookup
here is DuckDB's ASOF JOIN over each ledger's merged quote view, a different route
from the Spark window plan.
"""

# Price table: one winning quote per scope, pair and day, with inverses of non-zero quotes.
PRICE_TABLE_SQL = """
WITH cand AS (
  SELECT ledger_id, base, quote, date, CAST(rate AS DOUBLE) AS rate, seq, false AS inverted FROM prices
  UNION ALL
  SELECT ledger_id, quote, base, date, 1.0 / CAST(rate AS DOUBLE), seq, true FROM prices WHERE rate <> 0
)
SELECT DISTINCT ON (ledger_id, base, quote, date) ledger_id, base, quote, date, rate, seq, inverted
FROM cand ORDER BY ledger_id, base, quote, date, seq DESC, inverted
"""

# Common table expressions: pt (price table), scopes (ledger ids), merged (each ledger's
# view of shared and own quotes, greater seq winning per pair and day) and uniq
# (postings, one row per key).
RATES_CTE = f"""
pt AS ({PRICE_TABLE_SQL}),
scopes AS (SELECT DISTINCT ledger_id FROM postings UNION SELECT ledger_id FROM ledgers),
merged AS (
  SELECT DISTINCT ON (s.ledger_id, pt.base, pt.quote, pt.date)
         s.ledger_id AS lid, pt.base, pt.quote, pt.date, pt.rate, pt.seq
  FROM scopes s JOIN pt ON pt.ledger_id IS NULL OR pt.ledger_id = s.ledger_id
  ORDER BY s.ledger_id, pt.base, pt.quote, pt.date, pt.seq DESC
),
uniq AS (SELECT DISTINCT ON (ledger_id, txn_id, leg) * FROM postings ORDER BY ledger_id, txn_id, leg)
"""


def conversion_sql(rows: str, targets: tuple[str, ...] = ("USD", "ARS")) -> str:
    """SELECT over ``rows`` (a CTE with ledger_id, date, currency, cost_currency, units) adding
    ``amount_<t>``: units × direct rate, else × rate to the cost currency × its rate to t."""
    joins, cols = [], []
    for t in targets:
        lt = t.lower()
        joins.append(
            f"""ASOF LEFT JOIN merged d_{lt} ON d_{lt}.lid = r.ledger_id AND d_{lt}.base = r.currency
                 AND d_{lt}.quote = '{t}' AND r.date >= d_{lt}.date
               ASOF LEFT JOIN merged o_{lt} ON o_{lt}.lid = r.ledger_id AND o_{lt}.base = r.cost_currency
                 AND o_{lt}.quote = '{t}' AND r.date >= o_{lt}.date"""
        )
        direct = f"CASE WHEN r.currency = '{t}' THEN 1.0 ELSE d_{lt}.rate END"
        via = (
            f"CASE WHEN r.cost_currency IS NOT NULL AND r.cost_currency <> '{t}' "
            f"THEN m.rate * (CASE WHEN r.cost_currency = '{t}' THEN 1.0 ELSE o_{lt}.rate END) END"
        )
        cols.append(f"CAST(r.units AS DOUBLE) * COALESCE({direct}, {via}) AS amount_{lt}")
    return f"""
SELECT r.*, {", ".join(cols)}
FROM {rows} r
ASOF LEFT JOIN merged m ON m.lid = r.ledger_id AND m.base = r.currency AND m.quote = r.cost_currency
  AND r.date >= m.date
{" ".join(joins)}
"""


EXPENSE_FACTS_SQL = f"""
WITH {RATES_CTE},
rows AS (SELECT * FROM uniq WHERE lower(account) LIKE 'expenses%'),
conv AS ({conversion_sql("rows")})
SELECT ledger_id, txn_id, leg, date, account,
       split_part(account, ':', least(2, len(string_split(account, ':')))) AS category,
       split_part(account, ':', least(3, len(string_split(account, ':')))) AS subcategory,
       payee, narration, amount_ars, amount_usd, COALESCE(tags, []) AS tags
FROM conv
"""

INCOME_FACTS_SQL = f"""
WITH {RATES_CTE},
rows AS (SELECT * FROM uniq WHERE lower(account) LIKE 'income%'),
conv AS ({conversion_sql("rows")})
SELECT ledger_id, txn_id, leg, date, account,
       split_part(account, ':', least(3, len(string_split(account, ':')))) AS origin,
       payee, narration, abs(amount_ars) AS amount_ars, abs(amount_usd) AS amount_usd
FROM conv
"""
