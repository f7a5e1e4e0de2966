"""Brute-force, in-memory reference models for jobs that cannot be expressed in SQL.

Each model is named after its job, takes the data directory and produces the expected rows.
"""

from __future__ import annotations

from collections.abc import Callable

from tests.models import cluster, diagnostics, fleet, query_logs, services, workload

_MODEL_MODULES = (cluster, diagnostics, fleet, query_logs, services, workload)


def find_model(job_name: str) -> Callable | None:
    """Return the reference model for a job, or None if it has none."""
    return next(
        (
            getattr(module, job_name)
            for module in _MODEL_MODULES
            if hasattr(module, job_name)
        ),
        None,
    )
