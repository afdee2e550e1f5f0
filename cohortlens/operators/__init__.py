"""Skew-tolerant DataFrame operators for data where one key holds a large share of the rows."""
