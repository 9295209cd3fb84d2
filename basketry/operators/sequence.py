"""Arrival-order scans over a stream partition, without a one-task window.

A window ordered by offset over a whole stream partition runs in a single
task.  These helpers cut each partition's offsets into fixed chunks, run the
window inside each (partition, chunk), and carry the running state across
chunks through a small table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def _chunked(df: DataFrame, chunk: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("long"))


def prior_max(df: DataFrame, value: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``prior_max``: greatest ``value`` among rows of the same
    ``partition`` with a smaller ``offset`` (null for the first row).

    Offsets must be unique within a partition.
    """
    c = _chunked(df, chunk)
    inner = Window.partitionBy("partition", "_chunk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_local_max", F.max(value).over(inner))
    ends = c.groupBy("partition", "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy("partition").orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("partition", "_chunk",
                          F.max("_chunk_max").over(before).alias("_carry"))
    return (local.join(carried, ["partition", "_chunk"], "left")
            .withColumn("prior_max", F.greatest("_local_max", "_carry"))
            .drop("_chunk", "_local_max", "_carry"))


def previous_value(df: DataFrame, value: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``prev``: ``value`` of the row just before in offset order within
    the same ``partition`` (null for the first row)."""
    c = _chunked(df, chunk)
    inner = Window.partitionBy("partition", "_chunk").orderBy("offset")
    local = c.withColumn("_local_prev", F.lag(value).over(inner)) \
        .withColumn("_is_first", F.row_number().over(inner) == 1)
    ends = c.groupBy("partition", "_chunk").agg(
        F.max_by(value, "offset").alias("_last"))
    before = Window.partitionBy("partition").orderBy("_chunk")
    carried = ends.select("partition", "_chunk", F.lag("_last").over(before).alias("_carry"))
    return (local.join(carried, ["partition", "_chunk"], "left")
            .withColumn("prev", F.when(F.col("_is_first"), F.col("_carry"))
                        .otherwise(F.col("_local_prev")))
            .drop("_chunk", "_local_prev", "_is_first", "_carry"))


def running_count(df: DataFrame, flag: Column | str, name: str,
                  chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``name``: number of rows with ``flag`` true at or before this row,
    in offset order within its ``partition``."""
    c = _chunked(df, chunk).withColumn("_flag", F.col(flag).cast("long")
                                        if isinstance(flag, str) else flag.cast("long"))
    inner = Window.partitionBy("partition", "_chunk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = c.withColumn("_local", F.sum("_flag").over(inner))
    ends = c.groupBy("partition", "_chunk").agg(F.sum("_flag").alias("_n"))
    before = Window.partitionBy("partition").orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("partition", "_chunk",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    return (local.join(carried, ["partition", "_chunk"], "left")
            .withColumn(name, F.col("_local") + F.col("_carry"))
            .drop("_chunk", "_flag", "_local", "_carry"))
