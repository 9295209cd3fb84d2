"""Reading the order system's tables and its record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.schemas import LAKE_LINE, STREAM_RECORD

TABLES = ("order_events", "order_lake", "store_orders", "store_order_items",
          "order_requests")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored stream records (the broker's columns) as a batch."""
    return spark.read.schema(STREAM_RECORD).parquet(table_path(folder, "order_events"))


def read_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The order lake as a batch, with its declared schema."""
    return spark.read.schema(LAKE_LINE).parquet(table_path(folder, "order_lake"))


def read_order_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      path: str | None = None) -> DataFrame:
    """The order stream with the broker's record columns.

    With ``fmt="kafka"`` the options are the Kafka source's
    (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``...);
    ``minPartitions`` defaults to the cluster's task slots, so parsing is
    spread over all cores rather than one task per topic partition.
    Any other format reads files that hold the same columns, which is how
    stored records are replayed.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("minPartitions", str(spark.sparkContext.defaultParallelism))
    else:
        reader = reader.schema(STREAM_RECORD)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path) if path else reader.load()


def replay_order_events(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored ``order_events`` table of ``folder`` read as a stream."""
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    # The pattern takes the table as one file, as several and as a folder of files.
    return read_order_stream(spark, "parquet", opts, f"{folder.rstrip('/')}/order_events*.parquet")
