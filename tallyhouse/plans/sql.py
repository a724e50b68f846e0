"""Independent DuckDB SQL reference implementations of the job outputs, used in tests."""

from tallyhouse.operators.dimensions import STANDARD_CATEGORIES
from tallyhouse.operators.sql import (
    ALERT_METRICS,
    DAILY_FIGURES,
    MONTHLY_FIGURES,
    PRICED_ROWS,
    STAGED_FACT,
    mean_in_cents,
    total,
)

_SEEDS = ", ".join(
    repr((index, *seed)) for index, seed in enumerate(STANDARD_CATEGORIES)
)
_ATTRIBUTES = "full_name, email, phone, city, country, account_type"
_INGEST_TIME = "TIMESTAMP '2025-01-02 06:00:00'"
_ANALYTICS_TIME = "TIMESTAMP '2025-01-02 08:00:00'"

SETUP_WAREHOUSE = f"""
SELECT * FROM dim_category
UNION ALL
SELECT (SELECT coalesce(max(category_id), 0) FROM dim_category) + row_number() OVER (ORDER BY n),
    code, name, category_group
FROM (VALUES {_SEEDS}) seeds(n, code, name, category_group)
WHERE code NOT IN (SELECT category_code FROM dim_category)
"""

LATEST_CUSTOMER_RECORDS = f"""
SELECT coalesce(customer_id, '') AS customer_id, {_ATTRIBUTES}, loaded_at,
    min(loaded_at) OVER (PARTITION BY coalesce(customer_id, '')) AS first_loaded_at
FROM customer_feed
QUALIFY row_number() OVER (PARTITION BY coalesce(customer_id, '') ORDER BY row_id DESC) = 1
"""

UPSERT_CUSTOMERS = f"""
WITH latest AS ({LATEST_CUSTOMER_RECORDS})
SELECT * FROM dim_customer ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT latest.* EXCLUDE (loaded_at, first_loaded_at), coalesce(created_at, {_INGEST_TIME}),
    {_INGEST_TIME}
FROM latest LEFT JOIN dim_customer USING (customer_id)
"""

CUSTOMER_HISTORY = f"""
WITH loads AS (
    SELECT coalesce(customer_id, '') AS customer_id, {_ATTRIBUTES}, loaded_at,
        to_json([{_ATTRIBUTES}])::VARCHAR AS state
    FROM customer_feed
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(customer_id, ''), loaded_at ORDER BY row_id DESC) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT customer_id, {_ATTRIBUTES}, row_number() OVER by_time::INT AS version_no,
    loaded_at AS valid_from, lead(loaded_at) OVER by_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes WINDOW by_time AS (PARTITION BY customer_id ORDER BY loaded_at)
"""

TRANSFORM_JOB = STAGED_FACT

INCREMENTAL_FACT_MERGE = f"""
WITH staged AS ({STAGED_FACT})
SELECT h.* REPLACE (
    coalesce(s.amount_usd, h.amount_usd) AS amount_usd,
    coalesce(s.is_large_txn, h.is_large_txn) AS is_large_txn,
    h.is_duplicate OR s.txn_id IS NOT NULL AS is_duplicate
)
FROM fact_history h LEFT JOIN staged s ON h.txn_id = s.txn_id
UNION ALL
SELECT * FROM staged ANTI JOIN fact_history USING (txn_id)
"""

REJECTED_TRANSACTIONS = f"""
SELECT id, txn_id, txn_date, amount, if(number IS NULL, 'bad_amount', 'bad_date') AS reason
FROM ({PRICED_ROWS}) WHERE NOT is_valid
"""

CATEGORY_SUMMARY = f"""
SELECT row_number() OVER (
    ORDER BY total_spend_usd DESC, category_code NULLS LAST, category_name NULLS LAST
)::INT AS place, *
FROM (
    SELECT category_code, category_name, sum(total_txns)::BIGINT AS total_txns,
        {total("total_amount_usd")} AS total_spend_usd,
        {mean_in_cents("avg_txn_amount")} AS avg_txn
    FROM prior_daily_mart GROUP BY ALL
)
"""

ANALYTICS_JOB = f"WITH prior_daily_mart AS ({DAILY_FIGURES}) {CATEGORY_SUMMARY}"

REFRESH_DAILY_MART = f"""
SELECT row_number() OVER (ORDER BY spend_date, category_code NULLS FIRST) AS id, *,
    {_ANALYTICS_TIME} AS updated_at
FROM ({DAILY_FIGURES})
"""

REFRESH_MONTHLY_MART = f"""
SELECT row_number() OVER (ORDER BY txn_year, txn_month) AS id, *, {_ANALYTICS_TIME} AS updated_at
FROM ({MONTHLY_FIGURES})
"""

_SAME_DAY_AND_CODE = """
p.spend_date = f.spend_date AND p.category_code IS NOT DISTINCT FROM f.category_code
"""

UPSERT_DAILY_MART = f"""
WITH fresh AS ({DAILY_FIGURES}), stored AS (
    SELECT * FROM prior_daily_mart
    WHERE id IN (SELECT min(id) FROM prior_daily_mart GROUP BY spend_date, category_code)
)
SELECT p.* FROM stored p ANTI JOIN fresh f ON {_SAME_DAY_AND_CODE}
UNION ALL
SELECT p.id, f.* REPLACE (p.category_name AS category_name), {_ANALYTICS_TIME}
FROM stored p JOIN fresh f ON {_SAME_DAY_AND_CODE}
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM prior_daily_mart)
        + row_number() OVER (ORDER BY f.spend_date, f.category_code NULLS FIRST),
    f.*, {_ANALYTICS_TIME}
FROM fresh f ANTI JOIN prior_daily_mart p ON {_SAME_DAY_AND_CODE}
"""

UPSERT_MONTHLY_MART = f"""
WITH fresh AS ({MONTHLY_FIGURES})
SELECT * FROM prior_monthly_mart ANTI JOIN fresh USING (txn_year, txn_month)
UNION ALL
SELECT id, fresh.*, {_ANALYTICS_TIME} FROM fresh JOIN prior_monthly_mart USING (txn_year, txn_month)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM prior_monthly_mart)
        + row_number() OVER (ORDER BY txn_year, txn_month),
    *, {_ANALYTICS_TIME}
FROM fresh ANTI JOIN prior_monthly_mart USING (txn_year, txn_month)
"""

EXPORT_MONTHLY_REPORT = """
SELECT 1::BIGINT AS line_no,
    'txn_year,txn_month,total_txns,total_amount_usd,avg_daily_txns,total_customers,'
    || 'credit_txns,debit_txns' AS line_text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY txn_year, txn_month),
    concat_ws(',', *COLUMNS(* EXCLUDE (id, updated_at)))
FROM prior_monthly_mart
"""

EXPORT_CATEGORY_REPORT = rf"""
SELECT 1::BIGINT AS line_no,
    'category_code,category_name,total_txns,total_spend_usd,avg_txn' AS line_text
UNION ALL
SELECT place + 1, concat_ws(',', texts[1], texts[2], total_txns, total_spend_usd, avg_txn)
FROM (
    SELECT *, [
        if(regexp_matches(t, '[,"\r\n]'), '"' || replace(t, '"', '""') || '"', coalesce(t, ''))
        FOR t IN [category_code, category_name]
    ] AS texts
    FROM ({CATEGORY_SUMMARY})
)
"""

DATABASE_ROUND_TRIP = DAILY_FIGURES

ALERT_JOB = f"""
SELECT total_txns, total_large, failure_rate, pending_rate, dupe_count,
    concat_ws('; ',
        CASE WHEN total_large > 50 THEN 'High number of large transactions: ' || total_large END,
        CASE WHEN failure_rate > 25 THEN 'High failure rate: ' || failure_rate::DOUBLE || '%' END,
        CASE WHEN dupe_count > 0 THEN 'Duplicates found: ' || dupe_count END
    ) AS alerts,
    alerts = '' AS healthy
FROM ({ALERT_METRICS})
"""
