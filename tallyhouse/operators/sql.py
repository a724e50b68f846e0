"""Independent DuckDB SQL reference implementations of the operator queries, used in tests.

`printf` is used where rounding to cents depends on the exact binary value of a double.
"""

CURRENT_RATES = """
SELECT currency, rate_to_usd FROM fx_rates
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY line_no DESC) = 1
"""

NUMBER_PATTERN = (
    r"[ \t\n\r\f\v]*[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)"
    r"([eE][+-]?[0-9](_?[0-9])*)?[ \t\n\r\f\v]*"
)

PRICED_ROWS = rf"""
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount, '{NUMBER_PATTERN}')
             THEN regexp_replace(amount, '[_ \t\n\r\f\v]', '', 'g') END AS number,
        CASE WHEN regexp_full_match(txn_date, '[0-9]{{4}}-[0-9][0-9]?-[ 0-9]?[0-9]')
              AND txn_date NOT LIKE '0000%'
             THEN try_cast(replace(txn_date, ' ', '') AS DATE) END AS parsed_date
    FROM raw_transactions
)
SELECT parsed.*,
    coalesce(txn_id, '') AS txn_key,
    number IS NOT NULL AND parsed_date IS NOT NULL AS is_valid,
    number::DOUBLE AS amount_value,
    try_cast(number AS DECIMAL(15, 2)) AS amount_original,
    coalesce(rates.rate_to_usd, 1.0) AS rate,
    try_cast(printf('%.2f', amount_value * rate) AS DECIMAL(15, 2)) AS amount_usd
FROM parsed LEFT JOIN ({CURRENT_RATES}) rates ON parsed.currency = rates.currency
"""

STAGED_FACT = f"""
WITH priced AS (
    SELECT *, row_number() OVER (PARTITION BY txn_key ORDER BY id) > 1 AS repeats
    FROM ({PRICED_ROWS})
), first_copy AS (
    SELECT * FROM priced WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY txn_key ORDER BY id) = 1
), last_copy AS (
    SELECT * FROM priced WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY txn_key ORDER BY id DESC) = 1
)
SELECT f.txn_key AS txn_id, f.account_id, f.customer_id, f.parsed_date AS txn_date,
    year(f.parsed_date)::INT AS txn_year, month(f.parsed_date)::INT AS txn_month,
    day(f.parsed_date)::INT AS txn_day, dayname(f.parsed_date) AS txn_weekday,
    f.amount_original, f.currency, l.amount_usd, f.txn_type, f.merchant_name,
    f.merchant_category AS category_code, f.status, f.channel,
    l.amount_usd > 1000 AS is_large_txn, l.repeats AS is_duplicate,
    TIMESTAMP '2025-01-02 07:00:00' AS created_at
FROM first_copy f JOIN last_copy l USING (txn_key)
"""


def mean_in_cents(column: str) -> str:
    """Return SQL for a money column's exact mean in integer math, rounding half away from zero."""
    cents = f"(sum({column}) * 100)::HUGEINT"
    magnitude = f"((2 * abs({cents}) + count(*)) // (2 * count(*)))"
    return f"(sign({cents}) * {magnitude} * 0.01)::DECIMAL(15, 2)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to two decimal places."""
    return f"printf('%.2f', ({numerator})::DOUBLE / nullif({denominator}, 0) * 100)::DECIMAL(5, 2)"


def total(column: str = "amount_usd", where: str = "true") -> str:
    """Return SQL for the sum of a money column, defaulting to 0 when no rows match."""
    return f"coalesce(sum({column}) FILTER ({where}), 0)::DECIMAL(25, 2)"


DAILY_FIGURES = f"""
SELECT txn_date AS spend_date, category_code, category_name, count(*) AS total_txns,
    {total()} AS total_amount_usd, {mean_in_cents("amount_usd")} AS avg_txn_amount,
    max(amount_usd) AS max_txn_amount
FROM fact_history LEFT JOIN dim_category USING (category_code)
WHERE status = 'success' GROUP BY ALL
"""

MONTHLY_FIGURES = f"""
SELECT txn_year, txn_month, count(*) AS total_txns, {total()} AS total_amount_usd,
    (count(*) // count(DISTINCT txn_date))::DECIMAL(10, 2) AS avg_daily_txns,
    count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (txn_type = 'credit') AS credit_txns,
    count(*) FILTER (txn_type = 'debit') AS debit_txns
FROM fact_history WHERE status = 'success' GROUP BY ALL
"""

ALERT_METRICS = f"""
SELECT count(*) AS total_txns,
    count(*) FILTER (is_large_txn) AS total_large,
    count(*) FILTER (is_duplicate) AS dupe_count,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'pending') AS pending,
    {percent("failed", "total_txns")} AS failure_rate,
    {percent("pending", "total_txns")} AS pending_rate
FROM fact_history
"""

PARSE_AMOUNTS = f"SELECT id, amount, amount_value, amount_original FROM ({PRICED_ROWS})"

PARSE_DATES = f"""
SELECT id, txn_date AS date_text, parsed_date AS txn_date, year(parsed_date)::INT AS txn_year,
    month(parsed_date)::INT AS txn_month, day(parsed_date)::INT AS txn_day,
    dayname(parsed_date) AS txn_weekday
FROM ({PRICED_ROWS})
"""

CONVERT_TO_USD = f"""
SELECT id, amount_original, currency, rate AS rate_to_usd, amount_usd,
    amount_usd > 1000 AS is_large_txn
FROM ({PRICED_ROWS}) WHERE is_valid
"""

FLAG_DUPLICATES = """
SELECT id, txn_id,
    row_number() OVER (PARTITION BY coalesce(txn_id, '') ORDER BY id) AS occurrence,
    occurrence > 1 AS is_duplicate
FROM raw_transactions
"""

TRANSFORM_COUNTERS = f"""
SELECT count(*) AS rows_read, count(*) FILTER (is_valid) AS loaded,
    count(*) - count(DISTINCT txn_key) AS duplicates, count(*) FILTER (NOT is_valid) AS errors,
    count(DISTINCT txn_key) FILTER (is_valid) AS fact_rows
FROM ({PRICED_ROWS})
"""

DAILY_CATEGORY_SPEND = f"WITH fact_history AS ({STAGED_FACT}) {DAILY_FIGURES}"

TOP_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY total DESC, category_code NULLS LAST)::INT AS place, *
FROM (
    SELECT category_code, {total()} AS total FROM fact_history WHERE status = 'success' GROUP BY ALL
)
QUALIFY place <= 3
"""

FX_AS_OF_REVALUATION = """
WITH closing AS (
    SELECT currency, loaded_at::DATE AS rate_date, rate_to_usd AS rate FROM fx_rates
    QUALIFY row_number() OVER (
        PARTITION BY currency, rate_date ORDER BY loaded_at DESC, line_no DESC) = 1
)
SELECT txn_id, rate_date, coalesce(rate, 1.0) AS rate_to_usd,
    printf('%.2f', amount_original::VARCHAR::DOUBLE * rate_to_usd)::DECIMAL(25, 2) AS revalued_usd,
    (revalued_usd - amount_usd)::DECIMAL(25, 2) AS difference_usd
FROM fact_history f ASOF LEFT JOIN closing c ON f.currency = c.currency AND txn_date >= rate_date
"""

KEY_VIOLATIONS = """
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated') AS kind, count(*) AS n
FROM (
    SELECT 'raw_transactions' AS table_name, txn_id AS key_value FROM raw_transactions
    UNION ALL SELECT 'fact_history', txn_id FROM fact_history
    UNION ALL SELECT 'customer_feed', customer_id FROM customer_feed
    UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
    UNION ALL SELECT 'fx_rates', currency FROM fx_rates WHERE currency IS NOT NULL
)
GROUP BY table_name, key_value HAVING n > 1 OR key_value IS NULL
"""

TABLE_ROW_COUNTS = """
SELECT 'raw_transactions' AS table_name, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines
UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
UNION ALL SELECT 'fx_rates', count(*) FROM fx_rates
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'fact_history', count(*) FROM fact_history
UNION ALL SELECT 'txn_reviews', count(*) FROM txn_reviews
UNION ALL SELECT 'prior_daily_mart', count(*) FROM prior_daily_mart
UNION ALL SELECT 'prior_monthly_mart', count(*) FROM prior_monthly_mart
"""

TABLE_GATES = f"""
SELECT gate, table_name, row_count, row_count > 0 AS passed
FROM ({TABLE_ROW_COUNTS}) JOIN (VALUES
    ('ingest', 'raw_transactions'), ('ingest', 'dim_customer'), ('transform', 'fact_history'),
    ('analytics', 'prior_daily_mart'), ('analytics', 'prior_monthly_mart')
) gates(gate, table_name) USING (table_name)
"""

FACT_PROFILE = f"""
SELECT total_txns AS total, total_large AS large, dupe_count AS duplicates FROM ({ALERT_METRICS})
"""

CURRENCY_BREAKDOWN = """
SELECT row_number() OVER (ORDER BY count(*) DESC, currency NULLS LAST)::INT AS place, currency,
    count(*) AS n, count(*) FILTER (is_large_txn) AS large,
    count(*) FILTER (is_duplicate) AS duplicates
FROM fact_history GROUP BY currency
"""

STATUS_BREAKDOWN = f"""
SELECT status, count(*) AS n, {percent("n", "(SELECT count(*) FROM fact_history)")} AS pct
FROM fact_history GROUP BY status
"""

STATUS_RATES = f"""
SELECT total_txns, failed, pending, failure_rate, pending_rate FROM ({ALERT_METRICS})
"""

ALERT_LARGE = f"SELECT total_large, total_large > 50 AS alert FROM ({ALERT_METRICS})"

ALERT_FAILURE_RATE = f"""
SELECT failure_rate, coalesce(failure_rate > 25, false) AS alert FROM ({ALERT_METRICS})
"""

ALERT_DUPLICATES = f"SELECT dupe_count, dupe_count > 0 AS alert FROM ({ALERT_METRICS})"

TOP_LARGE_TRANSACTIONS = """
SELECT row_number() OVER (ORDER BY amount_usd DESC, txn_id)::INT AS place,
    txn_id, customer_id, amount_usd, category_code, txn_date
FROM fact_history WHERE is_large_txn AND status = 'success' QUALIFY place <= 10
"""

DUPLICATE_SAMPLE = """
SELECT txn_id, customer_id, amount_usd, txn_date FROM fact_history WHERE is_duplicate
QUALIFY row_number() OVER (ORDER BY txn_id) <= 5
"""
