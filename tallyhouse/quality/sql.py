"""Independent DuckDB SQL reference implementations of the data quality reports, used in tests."""

from tallyhouse.operators.sql import PRICED_ROWS, total
from tallyhouse.plans.sql import INCREMENTAL_FACT_MERGE
from tallyhouse.schemas import TRANSACTION_COLUMNS

RECONCILE_STAGING_TO_FACT = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN id < max(id) OVER (PARTITION BY txn_key, is_valid) THEN 'superseded'
        ELSE 'kept' END AS fate
    FROM ({PRICED_ROWS})
)
SELECT loaded_at::DATE AS load_date, count(*) AS rows_read,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'kept') AS kept,
    {total(where="fate = 'superseded'")} AS superseded_usd,
    {total(where="fate = 'kept'")} AS kept_usd
FROM judged GROUP BY ALL
"""

RECONCILE_MARTS = """
WITH f AS (
    SELECT txn_year, txn_month, count(*) AS txns, sum(amount_usd) AS usd
    FROM fact_history WHERE status = 'success' GROUP BY ALL
), d AS (
    SELECT year(spend_date)::INT AS txn_year, month(spend_date)::INT AS txn_month,
        sum(total_txns) AS txns, sum(total_amount_usd) AS usd
    FROM prior_daily_mart GROUP BY ALL
), m AS (
    SELECT txn_year, txn_month, sum(total_txns) AS txns, sum(total_amount_usd) AS usd
    FROM prior_monthly_mart GROUP BY ALL
)
SELECT txn_year, txn_month,
    coalesce(f.txns, 0)::BIGINT AS fact_txns, coalesce(f.usd, 0)::DECIMAL(25, 2) AS fact_usd,
    coalesce(d.txns, 0)::BIGINT AS daily_txns, coalesce(d.usd, 0)::DECIMAL(25, 2) AS daily_usd,
    coalesce(m.txns, 0)::BIGINT AS monthly_txns, coalesce(m.usd, 0)::DECIMAL(25, 2) AS monthly_usd,
    daily_txns = monthly_txns AND daily_usd = monthly_usd AS marts_agree,
    marts_agree AND fact_txns = monthly_txns AND fact_usd = monthly_usd AS up_to_date
FROM f FULL JOIN d USING (txn_year, txn_month) FULL JOIN m USING (txn_year, txn_month)
"""

LATE_ROWS_RESTATEMENT = f"""
SELECT txn_date AS spend_date, category_code,
    count(*) FILTER (side = 'old') AS old_txns, count(*) FILTER (side = 'new') AS new_txns,
    {total(where="side = 'old'")} AS old_usd, {total(where="side = 'new'")} AS new_usd,
    (new_usd - old_usd)::DECIMAL(25, 2) AS change_usd
FROM (
    SELECT 'old' AS side, * FROM fact_history
    UNION ALL SELECT 'new', * FROM ({INCREMENTAL_FACT_MERGE})
)
WHERE status = 'success' AND txn_date <= (SELECT max(txn_date) FROM fact_history)
GROUP BY txn_date, category_code HAVING old_txns <> new_txns OR old_usd <> new_usd
"""

_COMPARED_COLUMNS = TRANSACTION_COLUMNS[1:]
_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS
)

DUPLICATE_CONFLICTS = f"""
SELECT coalesce(txn_id, '') AS txn_id, count(*) AS copies,
    count(DISTINCT [{", ".join(_COMPARED_COLUMNS)}]) AS variants, min(id) AS first_id, max(id) AS last_id,
    concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing
FROM raw_transactions GROUP BY 1 HAVING copies > 1
"""

STAGING_COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) - count(v) AS null_rows,
    count(*) FILTER (v = '') AS empty_rows,
    count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_rows,
    count(DISTINCT v) AS distinct_values, max(length(v))::INT AS max_length,
    first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_rows
FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS n FROM raw_transactions)
""" for name in TRANSACTION_COLUMNS)

ARRIVAL_LAG = """
SELECT txn_year, txn_month, channel, txns, late_txns,
    lags[(txns * 50 + 99) // 100] AS p50_days, lags[(txns * 95 + 99) // 100] AS p95_days,
    lags[(txns * 99 + 99) // 100] AS p99_days, lags[txns] AS max_days
FROM (
    SELECT txn_year, txn_month, channel, count(*) AS txns, count(*) FILTER (lag > 1) AS late_txns,
        list(lag ORDER BY lag) AS lags
    FROM (SELECT *, (created_at::DATE - txn_date)::INT AS lag FROM fact_history) GROUP BY ALL
)
"""

ORPHAN_REFERENCES = "UNION ALL".join(
    f"""
SELECT '{column}' AS column_name, {column} AS missing_value, count(*) AS txns,
    {total()} AS total_amount_usd, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM fact_history ANTI JOIN {dimension} USING ({column}) GROUP BY {column}
"""
    for column, dimension in (
        ("customer_id", "dim_customer"),
        ("category_code", "dim_category"),
    )
)

UNRATED_CURRENCY_EXPOSURE = f"""
SELECT currency, count(*) AS txns, count(*) FILTER (is_large_txn) AS large_txns,
    count(DISTINCT customer_id) AS customers, {total("amount_original")} AS total_original,
    (SELECT min(r.currency) FROM fx_rates r WHERE r.currency = translate(
        trim(f.currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )) AS likely_currency
FROM fact_history f ANTI JOIN fx_rates USING (currency) GROUP BY currency
"""
