"""Reusable table operators: rankings, frequency filters, join-match counting, data quality."""
