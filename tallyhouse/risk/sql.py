"""Reference DuckDB SQL for the risk reports, used by tests to verify results independently."""

from tallyhouse.operators.sql import percent, total

DAILY_ALERTS = f"""
SELECT txn_date, count(*) AS total_txns, count(*) FILTER (is_large_txn) AS total_large,
    {percent("count(*) FILTER (status = 'failed')", "total_txns")} AS failure_rate,
    count(*) FILTER (is_duplicate) AS dupe_count,
    total_large > 50 AS large_alert, failure_rate > 25 AS failure_alert,
    dupe_count > 0 AS duplicate_alert,
    NOT (large_alert OR failure_alert OR duplicate_alert) AS healthy
FROM fact_history GROUP BY txn_date
"""

CHANNEL_FAILURE_SPIKES = """
WITH days AS (
    SELECT channel, txn_date, count(*) AS txns, count(*) FILTER (status = 'failed') AS failed
    FROM fact_history GROUP BY ALL
)
SELECT d.*, coalesce(sum(b.txns), 0)::BIGINT AS base_txns,
    coalesce(sum(b.failed), 0)::BIGINT AS base_failed,
    base_txns > 0 AND 4 * d.failed > d.txns
        AND d.failed * base_txns > 2 * base_failed * d.txns AS spike
FROM days d LEFT JOIN days b
    ON b.channel IS NOT DISTINCT FROM d.channel AND d.txn_date - b.txn_date BETWEEN 1 AND 28
GROUP BY d.channel, d.txn_date, d.txns, d.failed
"""

MERCHANT_FAILURE_ALERTS = f"""
SELECT merchant_name, count(*) AS txns, count(*) FILTER (status = 'failed') AS failed,
    {total(where="status = 'failed'")} AS failed_usd,
    {total(where="status = 'pending'")} AS pending_usd,
    {percent("failed", "txns")} AS failure_rate, txns >= 20 AND failure_rate > 25 AS alert
FROM fact_history WHERE merchant_name <> '' GROUP BY merchant_name
"""

ACCOUNT_VELOCITY_ALERTS = f"""
SELECT *, coalesce(sum(txns) OVER (
    PARTITION BY account_id ORDER BY txn_date
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
), 0)::BIGINT AS prior_txns
FROM (
    SELECT account_id, txn_date, count(*) AS txns, {total()} AS total_amount_usd,
        count(DISTINCT merchant_name) AS merchants
    FROM fact_history WHERE account_id <> '' GROUP BY ALL
)
QUALIFY txns >= 5 AND 6 * txns > prior_txns
"""

_DEBITS = "(SELECT * FROM fact_history WHERE status = 'success' AND txn_type = 'debit')"

THRESHOLD_SPLITTING = f"""
WITH piece AS (SELECT * FROM {_DEBITS} WHERE amount_usd BETWEEN 900 AND 1000 AND customer_id <> '')
SELECT d.customer_id, d.txn_date, count(*) AS pieces, {total()} AS total_amount_usd,
    min(p.txn_date) AS first_date
FROM (SELECT DISTINCT customer_id, txn_date FROM piece) d
JOIN piece p ON p.customer_id = d.customer_id AND d.txn_date - p.txn_date BETWEEN 0 AND 6
GROUP BY d.customer_id, d.txn_date HAVING pieces >= 3
"""

DORMANT_ACCOUNT_REACTIVATION = f"""
SELECT account_id, txn_date,
    lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date) AS previous_date,
    (txn_date - previous_date)::INT AS gap_days, count(*) AS txns, {total()} AS total_amount_usd,
    bool_or(is_large_txn) AS any_large
FROM fact_history WHERE status = 'success' AND account_id <> ''
GROUP BY account_id, txn_date QUALIFY gap_days >= 90
"""

DOUBLE_CHARGES = f"""
SELECT txn_id, first(txn_id) OVER (charge ORDER BY created_at, txn_id) AS original_txn_id,
    account_id, txn_date, amount_usd, count(*) OVER charge AS charges
FROM {_DEBITS}
WHERE amount_original > 0 AND account_id <> '' AND merchant_name <> '' AND currency <> ''
WINDOW charge AS (PARTITION BY account_id, merchant_name, currency, amount_original, txn_date)
QUALIFY txn_id <> original_txn_id
"""

FAILED_PAYMENT_RETRIES = """
SELECT f.txn_id, f.txn_date, f.amount_usd, s.txn_id AS retry_txn_id,
    (s.txn_date - f.txn_date)::INT AS days_to_retry
FROM fact_history f LEFT JOIN (
    SELECT * FROM fact_history
    WHERE status = 'success' AND account_id <> '' AND merchant_name <> '' AND currency <> ''
) s ON s.account_id = f.account_id AND s.merchant_name = f.merchant_name
    AND s.currency = f.currency AND s.amount_original = f.amount_original
    AND s.txn_date BETWEEN f.txn_date AND f.txn_date + 7
WHERE f.status = 'failed'
QUALIFY row_number() OVER (PARTITION BY f.txn_id ORDER BY s.txn_date, s.txn_id) = 1
"""

CUSTOMER_AMOUNT_OUTLIERS = f"""
WITH medians AS (
    SELECT customer_id, list_sort(list(amount_usd))[(count(*) + 1) // 2] AS median_usd
    FROM {_DEBITS} WHERE customer_id <> '' GROUP BY customer_id HAVING count(*) >= 10
), spreads AS (
    SELECT customer_id, median_usd,
        list_sort(list(abs(amount_usd - median_usd)))[(count(*) + 1) // 2] AS deviation_usd
    FROM {_DEBITS} JOIN medians USING (customer_id) GROUP BY customer_id, median_usd
)
SELECT txn_id, customer_id, txn_date, amount_usd, median_usd, deviation_usd
FROM {_DEBITS} JOIN spreads USING (customer_id)
WHERE deviation_usd > 0 AND amount_usd > median_usd + 10 * deviation_usd
"""

ADAPTIVE_LARGE_THRESHOLDS = """
WITH RECURSIVE amounts AS (
    SELECT category_code, amount_usd::DOUBLE AS amount FROM fact_history
    WHERE status = 'success' AND amount_usd > 0
), clipped AS (
    SELECT category_code, count(*) AS kept, avg(amount) + 3 * stddev_pop(amount) AS ceiling
    FROM amounts GROUP BY category_code
    UNION ALL
    SELECT a.category_code, count(*), avg(amount) + 3 * stddev_pop(amount)
    FROM amounts a JOIN clipped c
        ON a.category_code IS NOT DISTINCT FROM c.category_code AND amount <= ceiling + 1e-9
    GROUP BY a.category_code HAVING count(*) < min(kept)
)
SELECT category_code, max(kept) AS txns, min(kept) AS kept_txns,
    txns - kept_txns AS outlier_txns, arg_min(ceiling, kept) AS threshold_usd
FROM clipped GROUP BY category_code
"""

VERDICTS = """
SELECT txn_id, is_fraud AS verdict FROM txn_reviews WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC, review_id DESC) = 1
"""

FRAUD_EXPOSURE_HOPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, account_id FROM fact_history
    WHERE customer_id <> '' AND account_id <> ''
), reached(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM fact_history JOIN ({VERDICTS}) USING (txn_id) WHERE verdict AND customer_id <> ''
    UNION ALL
    SELECT b.customer_id, min(r.hops) + 1, min(r.nearest_source)
    FROM reached r JOIN links a USING (customer_id) JOIN links b USING (account_id)
    WHERE b.customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY b.customer_id
)
SELECT * FROM reached
"""

MERCHANT_RISK_PROPAGATION = f"""
WITH RECURSIVE visits AS (
    SELECT * FROM fact_history LEFT JOIN ({VERDICTS}) USING (txn_id)
    WHERE customer_id <> '' AND merchant_name <> ''
), links AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS merchants_visited
    FROM (SELECT DISTINCT customer_id, merchant_name FROM visits)
), merchants AS (
    SELECT *, coalesce(frauds / nullif(sum(frauds) OVER (), 0), 0)::DOUBLE AS seed
    FROM (
        SELECT merchant_name, count(DISTINCT customer_id) AS customers,
            count(*) FILTER (verdict) AS frauds
        FROM visits GROUP BY merchant_name
    )
), scores AS (
    SELECT 0 AS step, merchant_name, customers, frauds, seed AS risk FROM merchants
    UNION ALL
    SELECT step + 1, merchant_name, customers, frauds,
        0.15 * seed + 0.85 * sum(received / merchants_visited)
    FROM (
        SELECT step, customer_id, sum(risk / customers) AS received
        FROM scores JOIN links USING (merchant_name) WHERE step < 10 GROUP BY step, customer_id
    ) JOIN links USING (customer_id) JOIN merchants USING (merchant_name)
    GROUP BY step, merchant_name, customers, frauds, seed
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
"""
