"""Independent DuckDB statements of account and data-quality reports, used to test the Spark plans."""

UNIQUE_POSTINGS = "(SELECT DISTINCT ON (ledger_id, txn_id, leg) * FROM postings ORDER BY ledger_id, txn_id, leg)"

TRIAL_BALANCE_SQL = f"""
SELECT ledger_id, account, currency, CAST(sum(units) AS DECIMAL(38,6)) AS units, count(*) AS postings
FROM {UNIQUE_POSTINGS} p
WHERE date <= DATE '2026-06-15' AND units IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_POSTINGS_SQL = """
SELECT ledger_id, txn_id, leg, count(*) AS copies FROM postings GROUP BY ALL HAVING count(*) > 1
"""

LATE_POSTINGS_SQL = f"""
WITH p AS (
  SELECT ledger_id, date, (CAST(timezone('UTC', loaded_at) AS DATE) - date) AS lag FROM {UNIQUE_POSTINGS} u
)
SELECT ledger_id, date_trunc('month', date)::DATE AS month,
       count(*) FILTER (WHERE lag < 0) AS early,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 2) AS on_time,
       count(*) FILTER (WHERE lag BETWEEN 3 AND 30) AS late,
       count(*) FILTER (WHERE lag > 30) AS very_late,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM p GROUP BY ALL
"""

UNBALANCED_TRANSACTIONS_SQL = f"""
WITH w AS (
  SELECT ledger_id, txn_id, units,
         CASE WHEN cost_number IS NOT NULL THEN cost_currency
              WHEN price_number IS NOT NULL THEN price_currency ELSE currency END AS weight_currency,
         CASE WHEN cost_number IS NOT NULL THEN CAST(units AS DECIMAL(38,14)) * cost_number
              WHEN price_number IS NOT NULL THEN CAST(units AS DECIMAL(38,14)) * price_number
              ELSE CAST(units AS DECIMAL(38,14)) END AS weight
  FROM {UNIQUE_POSTINGS} u
), g AS (
  SELECT ledger_id, txn_id, weight_currency,
         CASE WHEN count(*) FILTER (WHERE units IS NULL) > 0 THEN NULL ELSE sum(weight) END AS residual
  FROM w GROUP BY ALL
)
SELECT ledger_id, txn_id, weight_currency, CAST(residual AS DECIMAL(38,14)) AS residual
FROM g WHERE residual IS NULL OR abs(residual) > 0.005
"""

PRICE_FEED_GAPS_SQL = """
WITH d AS (
  SELECT ledger_id, base, quote, date, count(DISTINCT seq) AS quotes,
         count(DISTINCT seq) FILTER (WHERE rate = 0) AS zeros
  FROM prices GROUP BY ALL
), g AS (
  SELECT *, date - lag(date) OVER (PARTITION BY ledger_id, base, quote ORDER BY date) AS gap FROM d
)
SELECT ledger_id, base, quote, min(date) AS first_date, max(date) AS last_date, count(*) AS quote_days,
       CAST(COALESCE(max(gap), 0) AS INTEGER) AS max_gap_days, sum(zeros) AS zero_rates,
       count(*) FILTER (WHERE quotes >= 2) AS multi_quote_days
FROM g GROUP BY ALL
"""

STATEMENTS = {
    "trial_balance": TRIAL_BALANCE_SQL,
    "duplicate_postings": DUPLICATE_POSTINGS_SQL,
    "late_postings": LATE_POSTINGS_SQL,
    "unbalanced_transactions": UNBALANCED_TRANSACTIONS_SQL,
    "price_feed_gaps": PRICE_FEED_GAPS_SQL,
}

ACCOUNT_HIERARCHY_SQL = """
WITH a AS (
  SELECT DISTINCT p.ledger_id, p.account,
         COALESCE(l.assets_root, 'Assets') AS ar, COALESCE(l.liabilities_root, 'Liabilities') AS lr
  FROM postings p LEFT JOIN ledgers l USING (ledger_id)
)
SELECT ledger_id, account, split_part(account, ':', 1) AS root,
       CASE WHEN split_part(account, ':', 1) = ar THEN 'assets'
            WHEN split_part(account, ':', 1) = lr THEN 'liabilities'
            WHEN split_part(account, ':', 1) = 'Income' THEN 'income'
            WHEN split_part(account, ':', 1) = 'Expenses' THEN 'expenses'
            WHEN split_part(account, ':', 1) = 'Equity' THEN 'equity' ELSE 'other' END AS type,
       CAST(len(string_split(account, ':')) AS INTEGER) AS depth,
       split_part(account, ':', least(2, len(string_split(account, ':')))) AS segment_2,
       split_part(account, ':', least(3, len(string_split(account, ':')))) AS segment_3
FROM a
"""

SELECT_POSTINGS_SQL = """
WITH a AS (
  SELECT DISTINCT ledger_id, account,
         starts_with(account, 'Assets:Inversiones') AS h,
         (account = 'Assets:Inversiones' OR starts_with(account, 'Assets:Inversiones:')) AS k
  FROM postings
)
SELECT ledger_id, account, h AS history_investment, k AS holdings_investment,
       h AND starts_with(lower(account), 'assets:inversiones:arg') AS arg,
       h AND starts_with(lower(account), 'assets:inversiones:re') AS re,
       h AND starts_with(lower(account), 'assets:inversiones:us') AS us
FROM a WHERE h OR k
"""

DATE_SPINE_SQL = """
SELECT ledger_id, CAST(d AS DATE) AS date, day(d) = 1 AS month_start
FROM ledgers, generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-15', INTERVAL 1 DAY) AS g(d)
"""

FIRE_TARGETS_SQL = """
WITH s AS (SELECT DISTINCT ON (ledger_id, scenario_id) * FROM scenarios ORDER BY ledger_id, scenario_id),
t AS (SELECT *, CASE WHEN swr = 0 THEN NULL ELSE dream * 12 / (swr / 100) END AS dream_total FROM s)
SELECT ledger_id, scenario_id, dream_total,
       abs(trunc(dream_total) / pow(1 + return_rate / 12, years * 12)) AS coast_number
FROM t
"""

STATEMENTS.update(
    {
        "account_hierarchy": ACCOUNT_HIERARCHY_SQL,
        "select_postings": SELECT_POSTINGS_SQL,
        "fire_targets": FIRE_TARGETS_SQL,
    }
)
