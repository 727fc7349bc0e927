"""Ready-to-run jobs: each takes ``(spark, folder)`` where ``folder`` holds the
landed tables as ``<name>.parquet`` and returns the job's result DataFrame."""
