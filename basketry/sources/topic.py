"""Publishing records to a topic, or to a folder with the topic's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """(key, value) with UTF-8 bytes; key is null for unkeyed records."""
    k = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    v = F.col(value) if dict(df.dtypes)[value] == "binary" else F.encode(F.col(value), "UTF-8")
    return df.select(k.alias("key"), v.alias("value"))


def publish(records: DataFrame, topic: str, fmt: str = "kafka",
            options: dict | None = None, path: str | None = None) -> None:
    """Write (key, value) records in one batch.

    ``fmt="kafka"`` sends them to ``topic`` (options hold the broker
    settings); any other format appends them, with a ``topic`` column, to
    ``path``.
    """
    out = records.withColumn("topic", F.lit(topic))
    w = out.write
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if fmt == "kafka":
        w.format("kafka").save()
    else:
        w.mode("append").format(fmt).save(path)
