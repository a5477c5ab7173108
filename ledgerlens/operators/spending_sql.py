"""Independent DuckDB statements of spending reports, used to test the Spark plans.

They read views named after the input tables and reuse the valuation statements.
"""

from .valuation_sql import RATES_CTE, conversion_sql

# Expense and income rows converted at their own dates, one CTE named flows.
FLOWS_CTE = f"""
{RATES_CTE},
rows AS (
  SELECT *, CASE WHEN lower(account) LIKE 'expenses%' THEN 'expense' ELSE 'income' END AS kind
  FROM uniq WHERE lower(account) LIKE 'expenses%' OR lower(account) LIKE 'income%'
),
conv AS ({conversion_sql("rows")}),
flows AS (
  SELECT ledger_id, txn_id, leg, date, account, kind,
         split_part(account, ':', least(2, len(string_split(account, ':')))) AS category,
         split_part(account, ':', least(3, len(string_split(account, ':')))) AS origin,
         CASE WHEN kind = 'income' THEN abs(amount_usd) ELSE amount_usd END AS usd,
         CASE WHEN kind = 'income' THEN abs(amount_ars) ELSE amount_ars END AS ars,
         list_contains(COALESCE(tags, []), 'exclude') AS excluded
  FROM conv
)
"""

MONTHLY_EXPENSE_RATIOS_SQL = f"""
WITH {FLOWS_CTE},
m AS (
  SELECT ledger_id, date_trunc('month', date)::DATE AS month,
         count(*) FILTER (WHERE kind = 'expense') AS e_rows,
         count(*) FILTER (WHERE kind = 'income') AS i_rows,
         sum(usd) FILTER (WHERE kind = 'expense') AS e,
         sum(usd) FILTER (WHERE kind = 'income') AS i,
         sum(usd) FILTER (WHERE kind = 'expense' AND NOT excluded) AS ne,
         sum(usd) FILTER (WHERE kind = 'income' AND origin = 'Job') AS ji
  FROM flows WHERE date < DATE '2026-07-01' GROUP BY ALL
)
SELECT ledger_id, month,
       round(100.0 * e / NULLIF(i, 0), 2) AS gross,
       round(100.0 * ne / NULLIF(ji, 0), 2) AS net
FROM m WHERE e_rows > 0 AND i_rows > 0
"""

PERIOD_TOTALS_SQL = f"""
WITH {FLOWS_CTE}
SELECT ledger_id,
       sum(usd) FILTER (WHERE kind = 'expense') AS expenses_usd,
       sum(ars) FILTER (WHERE kind = 'expense') AS expenses_ars,
       sum(usd) FILTER (WHERE kind = 'expense' AND NOT excluded) AS net_expenses_usd,
       sum(ars) FILTER (WHERE kind = 'expense' AND NOT excluded) AS net_expenses_ars,
       sum(usd) FILTER (WHERE kind = 'income') AS income_usd,
       sum(ars) FILTER (WHERE kind = 'income') AS income_ars,
       count(*) FILTER (WHERE usd IS NULL) AS unpriced
FROM flows WHERE date >= DATE '2026-06-01' AND date < DATE '2026-07-01'
GROUP BY ledger_id
"""

CATEGORY_TOTALS_SQL = f"""
WITH {FLOWS_CTE},
c AS (
  SELECT ledger_id, category,
         COALESCE(sum(usd), 0) AS expenses_usd, COALESCE(sum(ars), 0) AS expenses_ars,
         COALESCE(sum(usd) FILTER (WHERE NOT excluded), 0) AS net_usd,
         COALESCE(sum(ars) FILTER (WHERE NOT excluded), 0) AS net_ars
  FROM flows WHERE kind = 'expense' AND date >= DATE '2026-06-01' AND date < DATE '2026-07-01'
  GROUP BY ALL
)
SELECT *, expenses_usd = max(expenses_usd) OVER (PARTITION BY ledger_id) AS largest FROM c
"""

LIFETIME_EXPENSE_RATIOS_SQL = f"""
WITH {FLOWS_CTE},
m AS (
  SELECT ledger_id,
         count(*) FILTER (WHERE kind = 'expense') AS e_rows,
         count(*) FILTER (WHERE kind = 'income') AS i_rows,
         sum(usd) FILTER (WHERE kind = 'expense') AS e,
         sum(usd) FILTER (WHERE kind = 'income') AS i,
         sum(usd) FILTER (WHERE kind = 'expense' AND NOT excluded) AS ne,
         sum(usd) FILTER (WHERE kind = 'income' AND origin = 'Job') AS ji
  FROM flows GROUP BY ALL
)
SELECT ledger_id, round(100.0 * e / NULLIF(i, 0), 2) AS gross, round(100.0 * ne / NULLIF(ji, 0), 2) AS net
FROM m WHERE e_rows > 0 AND i_rows > 0
"""

TRAILING_EXPENSES_SQL = f"""
WITH {FLOWS_CTE}
SELECT ledger_id,
       sum(usd) FILTER (WHERE date >= DATE '2025-12-15' AND date < DATE '2026-06-15') / 6.0 AS avg_expenses_usd
FROM flows WHERE kind = 'expense' GROUP BY ledger_id
"""

STATEMENTS = {
    "monthly_expense_ratios": MONTHLY_EXPENSE_RATIOS_SQL,
    "lifetime_expense_ratios": LIFETIME_EXPENSE_RATIOS_SQL,
    "period_totals": PERIOD_TOTALS_SQL,
    "category_totals": CATEGORY_TOTALS_SQL,
    "trailing_expenses": TRAILING_EXPENSES_SQL,
}

EXPENSES_IN_MONTH_SQL = f"""
WITH {FLOWS_CTE}
SELECT ledger_id, txn_id, leg, date, category,
       split_part(account, ':', least(3, len(string_split(account, ':')))) AS subcategory,
       usd AS amount_usd, ars AS amount_ars, excluded
FROM flows WHERE kind = 'expense' AND date >= DATE '2026-06-01' AND date < DATE '2026-07-01'
"""

INCOME_IN_MONTH_SQL = f"""
WITH {FLOWS_CTE}
SELECT ledger_id, txn_id, leg, date, origin, usd AS amount_usd, ars AS amount_ars
FROM flows WHERE kind = 'income' AND date >= DATE '2026-06-01' AND date < DATE '2026-07-01'
"""

EXPENSE_LISTING_SQL = f"""
WITH {FLOWS_CTE}
SELECT f.ledger_id, f.txn_id, f.leg, f.date,
       f.category || ' ⟶ ' || split_part(f.account, ':', least(3, len(string_split(f.account, ':')))) AS label,
       u.narration AS description, f.usd AS amount_usd
FROM flows f JOIN uniq u USING (ledger_id, txn_id, leg)
WHERE f.kind = 'expense' AND f.date >= DATE '2026-06-01' AND f.date < DATE '2026-07-01'
"""

NET_EXPENSE_RATIO_SQL = f"""
WITH {FLOWS_CTE},
e AS (SELECT ledger_id, date_trunc('month', date)::DATE AS month, sum(usd) AS s
      FROM flows WHERE kind = 'expense' AND NOT excluded GROUP BY ALL),
i AS (SELECT ledger_id, date_trunc('month', date)::DATE AS month, sum(usd) AS s
      FROM flows WHERE kind = 'income' AND origin = 'Job' GROUP BY ALL)
SELECT e.ledger_id, e.month, e.s / NULLIF(i.s, 0) AS ratio FROM e JOIN i USING (ledger_id, month)
"""

EXPENSE_RATIO_BAND_SQL = f"""
WITH {FLOWS_CTE},
m AS (
  SELECT ledger_id,
         round(sum(usd) FILTER (WHERE kind = 'expense') / NULLIF(sum(usd) FILTER (WHERE kind = 'income'), 0), 2) AS g,
         round(sum(usd) FILTER (WHERE kind = 'expense' AND NOT excluded) / NULLIF(sum(usd) FILTER (WHERE kind = 'income'), 0), 2) AS n
  FROM flows WHERE date >= DATE '2026-06-01' AND date < DATE '2026-07-01' GROUP BY ledger_id
)
SELECT ledger_id,
       g AS gross_ratio, CASE WHEN g IS NULL THEN NULL WHEN g < 0.25 THEN 'ideal' WHEN g < 0.5 THEN 'warning' ELSE 'critical' END AS gross_band,
       n AS net_ratio, CASE WHEN n IS NULL THEN NULL WHEN n < 0.25 THEN 'ideal' WHEN n < 0.5 THEN 'warning' ELSE 'critical' END AS net_band
FROM m
"""

TRAILING_INCOME_SQL = f"""
WITH {FLOWS_CTE}
SELECT ledger_id,
       sum(usd) FILTER (WHERE date > DATE '2025-11-30' AND date <= DATE '2026-05-31') / 6.0 AS avg_income_usd,
       sum(usd) FILTER (WHERE date >= DATE '2025-11-30' AND date < DATE '2026-05-31' AND origin = 'Job') / 6.0 AS avg_job_income_usd
FROM flows WHERE kind = 'income' GROUP BY ledger_id
"""

CATEGORY_HISTORY_AVG_SQL = f"""
WITH {FLOWS_CTE}
SELECT ledger_id, category,
       round(COALESCE(sum(usd) FILTER (WHERE date < DATE '2026-06-01'), 0) / 41.0) AS avg_usd,
       round(COALESCE(sum(ars) FILTER (WHERE date < DATE '2026-06-01'), 0) / 41.0) AS avg_ars,
       round(COALESCE(sum(usd) FILTER (WHERE date < DATE '2026-06-01' AND NOT excluded), 0) / 41.0) AS net_avg_usd,
       round(COALESCE(sum(ars) FILTER (WHERE date < DATE '2026-06-01' AND NOT excluded), 0) / 41.0) AS net_avg_ars
FROM flows WHERE kind = 'expense' GROUP BY ALL
"""

STATEMENTS.update(
    {
        "expenses_in_month": EXPENSES_IN_MONTH_SQL,
        "income_in_month": INCOME_IN_MONTH_SQL,
        "expense_listing": EXPENSE_LISTING_SQL,
        "net_expense_ratio": NET_EXPENSE_RATIO_SQL,
        "expense_ratio_band": EXPENSE_RATIO_BAND_SQL,
        "trailing_income": TRAILING_INCOME_SQL,
        "category_history_avg": CATEGORY_HISTORY_AVG_SQL,
    }
)

BUDGET_REMAINING_SQL = f"""
WITH {FLOWS_CTE},
t AS (
  SELECT ledger_id,
         sum(ars) FILTER (WHERE kind = 'expense') AS expenses_ars,
         sum(ars) FILTER (WHERE kind = 'expense' AND NOT excluded) AS net_expenses_ars,
         sum(ars) FILTER (WHERE kind = 'income') AS income_ars
  FROM flows WHERE date >= DATE '2026-06-01' AND date < DATE '2026-07-01' GROUP BY ledger_id
)
SELECT ledger_id,
       0.25 * income_ars - expenses_ars AS left_over_ars,
       0.25 * income_ars - net_expenses_ars AS net_left_over_ars,
       16 AS days_left,
       (0.25 * income_ars - expenses_ars) / 16.0 AS daily_budget_ars,
       (0.25 * income_ars - net_expenses_ars) / 16.0 AS net_daily_budget_ars
FROM t
"""

ROLLING_SAVINGS_RATE_SQL = f"""
WITH {FLOWS_CTE},
m AS (
  SELECT ledger_id, date_trunc('month', date)::DATE AS month,
         sum(usd) FILTER (WHERE kind = 'income') AS inc, sum(usd) FILTER (WHERE kind = 'expense') AS exp
  FROM flows GROUP BY ALL
),
grid AS (
  SELECT ledger_id, CAST(g AS DATE) AS month
  FROM (SELECT ledger_id, min(month) AS first FROM m GROUP BY ledger_id) f,
       generate_series(CAST(f.first AS TIMESTAMP), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) AS s(g)
),
r AS (
  SELECT g.ledger_id, g.month,
         (SELECT COALESCE(sum(inc), 0) FROM m WHERE m.ledger_id = g.ledger_id AND m.month > g.month - INTERVAL 12 MONTH AND m.month <= g.month) AS income_12m,
         (SELECT COALESCE(sum(exp), 0) FROM m WHERE m.ledger_id = g.ledger_id AND m.month > g.month - INTERVAL 12 MONTH AND m.month <= g.month) AS expenses_12m
  FROM grid g
)
SELECT ledger_id, month, income_12m, expenses_12m,
       CASE WHEN income_12m = 0 THEN NULL ELSE (income_12m - expenses_12m) / income_12m END AS savings_rate
FROM r
"""

CATEGORY_MONTH_TREND_SQL = f"""
WITH {FLOWS_CTE},
c AS (
  SELECT ledger_id, date_trunc('month', date)::DATE AS month, category, COALESCE(sum(usd), 0) AS expenses_usd
  FROM flows WHERE kind = 'expense' AND date < DATE '2026-07-01' GROUP BY ALL
)
SELECT c.ledger_id, c.month, c.category, c.expenses_usd,
       c.expenses_usd / NULLIF(sum(c.expenses_usd) OVER (PARTITION BY c.ledger_id, c.month), 0) AS share,
       CAST(rank() OVER (PARTITION BY c.ledger_id, c.month ORDER BY c.expenses_usd DESC) AS INTEGER) AS rank,
       p.expenses_usd AS prev_usd
FROM c LEFT JOIN c p ON p.ledger_id = c.ledger_id AND p.category = c.category
                     AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

STATEMENTS.update(
    {
        "budget_remaining": BUDGET_REMAINING_SQL,
        "rolling_savings_rate": ROLLING_SAVINGS_RATE_SQL,
        "category_month_trend": CATEGORY_MONTH_TREND_SQL,
    }
)
