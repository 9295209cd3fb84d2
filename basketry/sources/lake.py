"""The Parquet lake of order lines: writing it and reading it back.

The lake is partitioned by ``order_date`` (the UTC day of ``order_ts``), so
a time-bounded read prunes whole folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.timefmt import utc_day
from basketry.operators.parse import lake_lines
from basketry.schemas import LAKE_COLUMNS, LAKE_LINE
from basketry.sources import store as versions
from basketry.sources.fs import path_exists


def with_order_date(lines: DataFrame) -> DataFrame:
    """Add ``order_date``, the UTC day of ``order_ts``."""
    return lines.withColumn("order_date", utc_day(F.col("order_ts")))


def write_lake(lines: DataFrame, path: str) -> None:
    """Write lines partitioned by day; a rerun replaces the days it writes.

    Partition overwrite is dynamic, so days not in ``lines`` are kept.
    """
    (with_order_date(lines).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_date").parquet(path))


def stream_lake(lines: DataFrame, path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append streamed lines to a day-partitioned lake folder.

    The file sink's log and the checkpoint make a restart neither lose nor
    repeat rows.  Give each writer its own folder: readers trust the sink
    log and ignore files other jobs put there.
    """
    w = (with_order_date(lines).writeStream.outputMode("append").format("parquet")
         .partitionBy("order_date").option("path", path)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def scan_lake(spark: SparkSession, path: str, start: dt.datetime | None = None,
              end: dt.datetime | None = None) -> DataFrame:
    """Lines with ``start <= order_ts < end`` from a day-partitioned lake.

    With both bounds only the window's day folders are listed and read
    (``basePath`` keeps ``order_date`` as a column); the ``order_ts`` bounds
    are pushed to the Parquet reader.  Open bounds fall back to partition
    pruning on ``order_date``, and so does a lake that a stream wrote: only
    the sink's log, read from the root folder, tells which files count.
    """
    schema = T.StructType(LAKE_LINE.fields + [T.StructField("order_date", T.DateType())])
    streamed = path_exists(spark, f"{path}/_spark_metadata")
    if start is not None and end is not None and not streamed:
        days = [start.date() + dt.timedelta(days=i)
                for i in range((end.date() - start.date()).days + 1)]
        folders = [f"{path}/order_date={d.isoformat()}" for d in days]
        folders = [f for f in folders if path_exists(spark, f)]
        if not folders:
            return spark.createDataFrame([], schema).select(*LAKE_COLUMNS, "order_date")
        df = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    else:
        df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.where((F.col("order_date") >= F.lit(start.date()))
                      & (F.col("order_ts") >= F.lit(start)))
    if end is not None:
        df = df.where((F.col("order_date") <= F.lit(end.date()))
                      & (F.col("order_ts") < F.lit(end)))
    return df.select(*LAKE_COLUMNS, "order_date")


class OrderLake:
    """A lasting lake folder: batches of lines and the order stream, read as one table.

    * ``batches``: lines added in batch, each batch visible once all of it is written;
    * ``streamed``: lines that the lake job appends, visible once the sink's log names them;
    * ``checkpoint``: how far the job has read, so a new start goes on from there.

    Everything lies under ``path``, so a new process needs nothing else.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, lines: DataFrame, sequence: int | None = None) -> None:
        """Add a batch of lines.  With a ``sequence`` the batch of that number is added only once."""
        root = f"{self.path}/batches"
        number = versions.next_sequence(self.spark, root) if sequence is None else sequence
        name = versions.commit_name(number, "batch")
        if not versions.is_committed(self.spark, root, name):
            days = with_order_date(lines).hint("rebalance", "order_date")
            versions.commit(self.spark, root, name, {"lines": days}, partition_by=("order_date",))

    def follow(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Append the lines of streamed order records, from where the last start stopped."""
        return stream_lake(lake_lines(records), f"{self.path}/streamed", f"{self.path}/checkpoint", trigger)

    def scan(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """All lines with ``start <= order_ts < end``, with their ``order_date``; see :func:`scan_lake`."""
        parts = versions.current_folders(self.spark, f"{self.path}/batches", "lines")
        if path_exists(self.spark, f"{self.path}/streamed/_spark_metadata"):
            parts.append(f"{self.path}/streamed")
        if not parts:
            return with_order_date(self.spark.createDataFrame([], LAKE_LINE))
        return reduce(DataFrame.unionByName, (scan_lake(self.spark, p, start, end) for p in parts))
