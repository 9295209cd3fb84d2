"""Running streaming queries and keeping per-batch versioned folders."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketry.sources.fs import filesystem


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; by default process what is
    available now, in as many micro-batches as the source's limits give."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a continuous query once it has done a micro-batch or found nothing to do."""
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the ``batch_id=<n>`` folders under ``path`` that hold a
    completed write."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or on replay, rewrite) the ``batch_id`` version of a table."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_version_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The latest version written by a batch before ``batch_id``."""
    earlier = [b for b in batch_ids(spark, path) if b < batch_id]
    return spark.read.parquet(f"{path}/batch_id={earlier[-1]}") if earlier else None
