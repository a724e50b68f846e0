"""Brute-force DuckDB reference queries used to test the matching jobs."""

from string import ascii_lowercase, ascii_uppercase


def _normalize_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
SIMILAR_CUSTOMERS = f"""
WITH people AS (
    SELECT customer_id, {_normalize_sql("city")} AS town, string_split({_normalize_sql("full_name")}, '') AS name
    FROM dim_customer WHERE trim(city, ' ') <> '' AND trim(full_name, ' ') <> ''
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, levenshtein(
    array_to_string([chr(list_position(a.name, c)) FOR c IN a.name], ''),
    array_to_string([chr(coalesce(list_position(a.name, c), 127)) FOR c IN b.name], '')
)::INT AS edits
FROM people a JOIN people b ON a.town = b.town AND a.customer_id < b.customer_id
WHERE abs(len(a.name) - len(b.name)) <= 2 AND edits <= 2
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, {_normalize_sql("email")} AS contact FROM dim_customer WHERE email LIKE '%@%'
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM dim_customer
    WHERE length(digits) >= 7
), reached AS (
    SELECT customer_id, customer_id AS other FROM dim_customer
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY customer_id
"""
