"""Publishing the star schema as catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_star(spark: SparkSession, namespace: str, tables: dict[str, DataFrame],
                 location: str | None = None,
                 partitions: dict[str, list[str]] | None = None,
                 namespace_location: str | None = None) -> None:
    """Create the namespace if missing, then create or replace each table.

    With ``location`` the tables are external, stored at
    ``<location>/<table>``; otherwise they are managed by the catalog.
    ``partitions`` names partition columns per table (the fact is
    partitioned by its UTC order date).  ``namespace_location`` places a new
    namespace; an existing one keeps its own.
    """
    where = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    for name, df in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        w = df.write.mode("overwrite").format("parquet")
        if location:
            w = w.option("path", f"{location}/{name}")
        cols = (partitions or {}).get(name)
        if cols:
            w = w.partitionBy(*cols)
        w.saveAsTable(f"{namespace}.{name}")
