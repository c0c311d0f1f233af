"""Composite jobs and reports: tiers, analytics, accounting, feed checks and models."""
