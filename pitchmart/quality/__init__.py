"""Data quality reports on the source feeds: constraint violations, rejected rows and anomalies."""
