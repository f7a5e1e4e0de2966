"""Access to a job's output directory."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

from fleetlens import filesystem
from fleetlens.session import scratch_folder
from fleetlens.sinks.tables import VersionedTable

logger = logging.getLogger("fleetlens")


class JobOutput:
    """Resolves a job's output tables under ``folder``, or a new scratch directory if it is None."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        """Return the named output as a versioned table."""
        return VersionedTable(self.spark, self.path(name))

    def report(self, **metrics: object) -> None:
        """Log the run's metrics and publish them as a new version of ``summary``."""
        metrics_json = json.dumps(metrics, sort_keys=True)
        logger.info("%s: %s", self.folder, metrics_json)
        self.table("summary").publish_files(
            lambda folder: filesystem.create_file(
                self.spark, f"{folder}/summary.json", metrics_json + "\n"
            )
        )
