"""Risk alerts beyond the three daily rules: outages, behavioural anomalies and fraud exposure."""
