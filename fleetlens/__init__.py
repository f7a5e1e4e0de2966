"""Workload analytics, table reconciliation and reliability metrics for database fleets."""

__version__ = "0.1.0"
