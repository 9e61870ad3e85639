"""Composite plans: detection, change log, enrichment, report, analytics, jobs."""
