"""Landing rows as an agent does: in order, in files of bounded size.

A directory read as a stream gives a job its pace only if the files are small
enough and appear in order.  :func:`land_in_order` writes a table that way.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.streaming.storage import new_job_dir


def land_in_order(
    rows: DataFrame, directory: str, order_by: Sequence[str], rows_per_file: int, files_at_once: int = 1
) -> None:
    """Write ``rows`` to ``directory`` by ascending ``order_by`` (nulls first).

    Every file but the last has exactly ``rows_per_file`` rows.  Files appear in
    groups of ``files_at_once``, each group after the one before it, so a stream
    that takes as many files a batch gets the groups as they are.
    """
    spark = rows.sparkSession
    ordered = new_job_dir(spark, "ordered-rows")
    rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    rows.withColumn("_task", F.spark_partition_id()).write.parquet(ordered)

    stored = spark.read.parquet(ordered)
    sizes = sorted(stored.groupBy("_task").count().collect())
    starts = [0, *accumulate(size for _, size in sizes)]
    tasks = [task for task, _ in sizes]
    offsets = spark.createDataFrame(list(zip(tasks, starts)), "_task INT, _start BIGINT")
    place = F.col("_metadata.row_index")  # each task has written one file, in order
    for first in range(0, starts[-1], rows_per_file * files_at_once):
        end = min(first + rows_per_file * files_at_once, starts[-1])
        some = tasks[bisect_right(starts, first) - 1 : bisect_right(starts, end - 1)]
        group = stored.where(F.col("_task").between(some[0], some[-1])).withColumn("_place", place)
        group = group.join(F.broadcast(offsets), "_task").withColumn("_place", F.col("_place") + F.col("_start"))
        group = group.where((F.col("_place") >= first) & (F.col("_place") < end))
        group = group.withColumn("_file", F.floor(F.col("_place") / rows_per_file)).drop("_task", "_start", "_place")
        group.repartition(files_at_once, "_file").write.partitionBy("_file").mode("append").parquet(directory)
