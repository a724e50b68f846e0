"""Models trained on the fact table: failure, fraud, category, segments, volume and anomalies."""
