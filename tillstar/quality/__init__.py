"""Data quality tests, audits and reports on known anomalies."""
