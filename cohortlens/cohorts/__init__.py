"""Cohort and module analytics: pass rates, retention and progression."""
