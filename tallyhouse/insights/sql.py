"""Independent DuckDB SQL reference queries used to test the business reports."""

from tallyhouse.operators.sql import STAGED_FACT, total

_SUCCESSFUL_TXNS = "(SELECT * FROM fact_history WHERE status = 'success')"
_SPEND_AGGREGATES = f"count(*) AS total_txns, {total()} AS total_amount_usd"

CATEGORY_GROUP_ROLLUP = f"""
WITH months AS (
    SELECT txn_year, txn_month, sum(amount_usd) AS month_usd FROM {_SUCCESSFUL_TXNS} GROUP BY ALL
)
SELECT txn_year, txn_month,
    ['category', 'group', NULL, 'month'][grouping(category_group, category_code) + 1] AS grain,
    category_group, category_code, {_SPEND_AGGREGATES},
    total_amount_usd::DOUBLE / nullif(min(month_usd), 0)::DOUBLE AS month_share
FROM {_SUCCESSFUL_TXNS} LEFT JOIN dim_category USING (category_code)
    JOIN months USING (txn_year, txn_month)
GROUP BY txn_year, txn_month, ROLLUP (category_group, category_code)
"""

WEEKDAY_CHANNEL_MIX = f"""
SELECT category_code, txn_weekday,
    {total(where="channel = 'mobile'")} AS mobile_usd, {total(where="channel = 'web'")} AS web_usd,
    {total(where="channel = 'atm'")} AS atm_usd, {total(where="channel = 'branch'")} AS branch_usd,
    {total(where="channel = 'pos'")} AS pos_usd,
    (sum(amount_usd) - mobile_usd - web_usd - atm_usd - branch_usd - pos_usd)::DECIMAL(25, 2)
        AS other_usd,
    {_SPEND_AGGREGATES}
FROM {_SUCCESSFUL_TXNS} GROUP BY category_code, txn_weekday
"""

ROLLING_CATEGORY_SPEND = f"""
WITH days AS (
    SELECT category_code, txn_date, sum(amount_usd) AS amount_usd FROM {_SUCCESSFUL_TXNS} GROUP BY ALL
), calendar AS (
    SELECT category_code,
        unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS spend_date
    FROM days GROUP BY category_code
)
SELECT c.category_code, spend_date, {total(where="txn_date = spend_date")} AS day_usd,
    {total(where="spend_date - txn_date < 7")} AS last_7_usd,
    {total(where="spend_date - txn_date < 30")} AS last_30_usd,
    {total(where="year(txn_date) = year(spend_date)")} AS year_to_date_usd
FROM calendar c JOIN days d
    ON c.category_code IS NOT DISTINCT FROM d.category_code AND txn_date <= spend_date
GROUP BY c.category_code, spend_date
"""

MONTHLY_CATEGORY_GROWTH = f"""
WITH months AS (
    SELECT category_code, txn_year, txn_month, make_date(txn_year, txn_month, 1) AS first_day,
        {total()} AS usd
    FROM {_SUCCESSFUL_TXNS} GROUP BY ALL
)
SELECT m.category_code, m.txn_year, m.txn_month, m.usd AS total_amount_usd,
    p.usd AS prior_month_usd, y.usd AS prior_year_usd,
    (m.usd - p.usd)::DOUBLE / nullif(abs(p.usd), 0)::DOUBLE AS month_growth,
    (m.usd - y.usd)::DOUBLE / nullif(abs(y.usd), 0)::DOUBLE AS year_growth
FROM months m
LEFT JOIN months p ON p.category_code IS NOT DISTINCT FROM m.category_code
    AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category_code IS NOT DISTINCT FROM m.category_code
    AND y.first_day = m.first_day - INTERVAL 1 YEAR
"""

TOP_MERCHANTS_BY_CATEGORY = f"""
SELECT txn_year, txn_month, category_code,
    row_number() OVER (
        PARTITION BY txn_year, txn_month, category_code
        ORDER BY sum(amount_usd) DESC, merchant_name
    )::INT AS place,
    merchant_name, {_SPEND_AGGREGATES}, count(DISTINCT customer_id) AS customers
FROM {_SUCCESSFUL_TXNS} WHERE merchant_name <> ''
GROUP BY txn_year, txn_month, category_code, merchant_name QUALIFY place <= 5
"""

CUSTOMER_SPEND_SUMMARY = f"""
WITH favourites AS (
    SELECT customer_id, category_code AS top_category FROM {_SUCCESSFUL_TXNS}
    WHERE txn_type = 'debit' AND category_code IS NOT NULL GROUP BY customer_id, category_code
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(amount_usd) DESC, category_code) = 1
)
SELECT customer_id, account_type, count(txn_id) AS txns,
    count(*) FILTER (status = 'failed') AS failed_txns,
    {total(where="status = 'success' AND txn_type = 'debit'")} AS debit_usd,
    {total(where="status = 'success' AND txn_type = 'credit'")} AS credit_usd,
    count(DISTINCT account_id) FILTER (status = 'success' AND account_id <> '') AS accounts,
    min(txn_date) FILTER (status = 'success') AS first_date,
    max(txn_date) FILTER (status = 'success') AS last_date, top_category
FROM dim_customer LEFT JOIN fact_history USING (customer_id)
    LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, account_type, top_category
"""

SPEND_BY_COUNTRY_AND_ACCOUNT_TYPE = f"""
SELECT ['both', 'country', 'account_type', 'all'][grouping(country, account_type) + 1] AS grain,
    country, account_type, {_SPEND_AGGREGATES}, count(DISTINCT customer_id) AS customers
FROM {_SUCCESSFUL_TXNS} LEFT JOIN dim_customer USING (customer_id) GROUP BY CUBE (country, account_type)
"""

SPEND_BY_COUNTRY_AS_OF = f"""
SELECT txn_year, txn_month, country, {_SPEND_AGGREGATES}
FROM (
    SELECT txn_year, txn_month, amount_usd, if(row_id IS NULL, d.country, c.country) AS country
    FROM ({STAGED_FACT}) f
    LEFT JOIN customer_feed c ON c.customer_id = f.customer_id AND loaded_at::DATE <= txn_date
    LEFT JOIN dim_customer d ON d.customer_id = f.customer_id
    WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT customer_id, txn_date,
        date_trunc('month', min(txn_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {_SUCCESSFUL_TXNS} WHERE customer_id <> ''
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, txn_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_SPEND_CONCENTRATION = f"""
SELECT *, row_number() OVER ranking AS place,
    sum(total_amount_usd) OVER ranking::DECIMAL(25, 2) AS running_usd,
    running_usd::DOUBLE / nullif(sum(total_amount_usd) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT customer_id, {total()} AS total_amount_usd FROM {_SUCCESSFUL_TXNS}
    WHERE customer_id <> '' GROUP BY ALL
)
WINDOW ranking AS (ORDER BY total_amount_usd DESC, customer_id)
"""

ACCOUNT_DAILY_BALANCE = f"""
WITH days AS (
    SELECT account_id, txn_date, {total(where="txn_type = 'credit'")} AS credit_usd,
        {total(where="txn_type = 'debit'")} AS debit_usd
    FROM {_SUCCESSFUL_TXNS} WHERE txn_type IN ('credit', 'debit') AND account_id <> '' GROUP BY ALL
)
SELECT *, min(balance_usd) OVER (PARTITION BY account_id ORDER BY txn_date) AS lowest_balance_usd
FROM (
    SELECT *, sum(credit_usd - debit_usd)
        OVER (PARTITION BY account_id ORDER BY txn_date)::DECIMAL(25, 2) AS balance_usd
    FROM days
)
"""

_PAYMENT_KEY = "account_id, merchant_name, txn_type, currency, amount_original"

RECURRING_PAYMENTS = f"""
WITH days AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY {_PAYMENT_KEY} ORDER BY txn_date) AS gap
    FROM (
        SELECT DISTINCT {_PAYMENT_KEY}, txn_date FROM {_SUCCESSFUL_TXNS}
        WHERE account_id <> '' AND merchant_name <> '' AND txn_type <> '' AND currency <> ''
    )
), series AS (
    SELECT *, max(if(gap BETWEEN 28 AND 31, NULL, txn_date))
        OVER (PARTITION BY {_PAYMENT_KEY} ORDER BY txn_date) AS first_date
    FROM days
)
SELECT {_PAYMENT_KEY}, first_date, max(txn_date) AS last_date, count(*)::INT AS payments
FROM series GROUP BY ALL HAVING payments >= 3
"""

EXACT_ACTIVE_CUSTOMERS = f"""
SELECT ['category', 'month', NULL, 'year'][grouping(txn_month, category_code) + 1] AS grain,
    txn_year, txn_month, category_code, count(*) AS total_txns,
    count(DISTINCT customer_id) AS customers
FROM {_SUCCESSFUL_TXNS} GROUP BY txn_year, ROLLUP (txn_month, category_code)
"""

EXACT_ROLLING_CUSTOMERS = f"""
SELECT d.txn_date, count(*) FILTER (f.txn_date = d.txn_date) AS total_txns,
    count(DISTINCT customer_id) FILTER (f.txn_date = d.txn_date) AS customers_1d,
    count(DISTINCT customer_id) FILTER (f.txn_date > d.txn_date - 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_30d
FROM (SELECT DISTINCT txn_date FROM {_SUCCESSFUL_TXNS}) d
JOIN {_SUCCESSFUL_TXNS} f ON f.txn_date BETWEEN d.txn_date - 29 AND d.txn_date
GROUP BY d.txn_date
"""
