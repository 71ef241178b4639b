"""DuckDB SQL building blocks for the reference SQL of the jobs.

The reference SQL states what a job returns over the same tables, registered as
views under their names; tests compare each job with it. These are fragments that
several statements share.
"""

from __future__ import annotations


def compact_date_sql(expr: str) -> str:
    """DuckDB form of a compact ``yyMMdd`` integer parsed to a DATE (null when invalid)."""
    text = f"lpad(CAST({expr} AS VARCHAR), 6, '0')"
    century = f"(CASE WHEN CAST(substr({text}, 1, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END)"
    return (f"(CASE WHEN {expr} BETWEEN 0 AND 999999 "
            f"THEN CAST(try_strptime({century} || {text}, '%Y%m%d') AS DATE) END)")


def issued_date_sql(expr: str) -> str:
    """DuckDB form of the first six characters of a text parsed like a compact date."""
    head = f"substr({expr}, 1, 6)"
    return f"(CASE WHEN regexp_full_match({head}, '[0-9]{{6}}') THEN {compact_date_sql(f'CAST({head} AS BIGINT)')} END)"


DISTINCT_TXNS_SQL = """
SELECT DISTINCT trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account
FROM bank_txns
"""

FLATTEN_SQL = f"""
WITH t AS ({DISTINCT_TXNS_SQL})
SELECT t.trans_id, t.account_id, t.date, t.type, t.operation, t.amount, t.balance, t.k_symbol, t.bank, t.account,
  a.district_id, a.frequency AS acct_freq,
  d.a2, d.a3, d.a4, d.a5, d.a6, d.a7, d.a8, d.a9, d.a10, d.a11, d.a12, d.a13, d.a14, d.a15, d.a16,
  p.type AS disp_type, c.card_id, c.type AS card_type, c.issued AS card_issued,
  l.date AS loan_date, l.amount AS loan_amount, l.duration AS loan_duration, l.payments AS loan_payments,
  l.status AS loan_status
FROM t
JOIN accounts a ON t.account_id = a.account_id
JOIN districts d ON a.district_id = d.a1
JOIN dispositions p ON p.account_id = t.account_id
JOIN cards c ON c.disp_id = p.disp_id
LEFT JOIN loans l ON l.account_id = t.account_id
"""

# The shipped feature constants, as in cardrisk.functions.features.SHIPPED_CONSTANTS.
FEATURES_SQL_TEMPLATE = """
SELECT f.*,
  CAST(isodow(d) AS BIGINT) AS f_date_day_of_week,
  CAST(week(d) AS BIGINT) AS f_date_week_number,
  CASE type WHEN 'VYDAJ' THEN 0.6007 WHEN 'PRIJEM' THEN 0.3834 WHEN 'VYBER' THEN 0.0157 ELSE 0.0001 END::DOUBLE
    AS f_type,
  (CAST(amount AS DOUBLE) - 5924.14) / 9522.73 AS f_amount,
  CAST(amount AS DOUBLE) / 7680.46 AS f_amount_to_daily_spend,
  CASE WHEN a4 IS NULL THEN 0.0 ELSE (CAST(a4 AS DOUBLE) - {a4_mean}) / {a4_std} END AS f_a4,
  CASE WHEN card_issued IS NULL THEN 0.0
       ELSE (CAST(date_diff('day', c, d) AS DOUBLE) - 311.81) / 424.63 END AS f_card_age
FROM (SELECT *, {d} AS d, {c} AS c FROM ({flatten}) r) f
"""


def features_sql(a4_mean: float = 133884.89, a4_std: float = 136913.46) -> str:
    inner = FEATURES_SQL_TEMPLATE.format(a4_mean=a4_mean, a4_std=a4_std, d=compact_date_sql("date"),
                                         c=issued_date_sql("card_issued"), flatten=FLATTEN_SQL)
    return f"SELECT * EXCLUDE (d, c) FROM ({inner}) x"


def record_columns_sql(alias: str = "") -> str:
    from cardrisk.schemas import RECORD_COLUMNS

    prefix = f"{alias}." if alias else ""
    return ", ".join(f"{prefix}{c}" for c in RECORD_COLUMNS)
