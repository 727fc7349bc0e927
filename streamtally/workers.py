"""Making the package importable by Python workers.

Functions that run inside tasks (pandas functions, state folds, partition
writers) are shipped by reference and imported by the Python workers.  On
a cluster, install the package on the executors or pass it with
``--py-files``.  On a local session the workers share the driver's file
system, so the package's folder is added to their ``PYTHONPATH`` through the
context's worker environment.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

import streamtally


def ensure_importable(spark: SparkSession) -> None:
    """Let local Python workers import this package (no-op on clusters)."""
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: workers are set up by the server
        return
    if not sc.master.startswith("local"):
        return
    parent = os.path.dirname(os.path.dirname(os.path.abspath(streamtally.__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if parent not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (parent, current) if p)
