"""Analyses with one row per student, enrolment or attempt."""
