"""Job reports: counts a job states about its run, logged and stored beside its output."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

from biotope.sources.tables import write_text_file

log = logging.getLogger("biotope")


def report(spark: SparkSession, folder: str, job: str, counts: dict) -> dict:
    """Log a job's counts and store them as _REPORT.json in its output folder."""
    clean = {k: (int(v) if v is not None else None) for k, v in counts.items()}
    log.info("%s: %s", job, clean)
    write_text_file(spark, f"{folder.rstrip('/')}/_REPORT.json", json.dumps({"job": job, **clean}, sort_keys=True))
    return clean
