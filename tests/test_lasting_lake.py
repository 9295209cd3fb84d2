"""A lake folder that outlives its jobs: history, stops, restarts and unfinished writes."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.operators.parse import lake_lines
from basketry.plans.streams import extend_order_lake
from basketry.sources.lake import OrderLake
from basketry.sources.tables import read_lake, read_order_events, replay_order_events
from basketry.streaming.runner import run_to_end


def digest(rows):
    """Number and checksum of rows, whatever their order."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))).first()


def same(a, b):
    """Equal rows, repeats counted; NaN equals itself."""
    return digest(a) == digest(b)


@pytest.fixture(scope="module")
def folder(odd, tmp_path_factory):
    """The odd tables with the order records cut into five files."""
    path = tmp_path_factory.mktemp("tables")
    (path / "order_lake.parquet").symlink_to(odd + "/order_lake.parquet")
    (path / "order_events.parquet").mkdir()
    records = pq.read_table(odd + "/order_events.parquet")
    step = -(-records.num_rows // 5)
    for i in range(5):
        pq.write_table(records.slice(i * step, step), path / "order_events.parquet" / f"order_events-{i}.parquet")
    return str(path)


def whole_lake(spark, folder):
    return read_lake(spark, folder).unionByName(lake_lines(read_order_events(spark, folder)))


def test_two_starts_and_a_third_equal_one(spark, folder, tmp_path):
    lake = str(tmp_path / "lake")
    first = extend_order_lake(spark, folder, lake)
    assert same(first, whole_lake(spark, folder))
    files = sorted(map(str, (tmp_path / "lake").rglob("*.parquet")))
    assert same(extend_order_lake(spark, folder, lake), first)
    assert sorted(map(str, (tmp_path / "lake").rglob("*.parquet"))) == files


def test_unfinished_writes_stay_unseen(spark, folder, tmp_path):
    lake = OrderLake(spark, str(tmp_path))
    assert lake.scan().count() == 0
    few = read_lake(spark, folder).limit(40).cache()
    lake.add(few)
    run_to_end(lake.follow(replay_order_events(spark, folder).limit(0)))
    # Left behind by a batch and a stream that died while writing.
    few.withColumn("order_date", F.to_date("order_ts")).write.partitionBy("order_date").parquet(str(tmp_path / "batches/000000000002-batch/lines"))
    few.withColumn("order_date", F.to_date("order_ts")).write.mode("append").partitionBy("order_date").parquet(str(tmp_path / "streamed"))
    assert lake.scan().count() == 40


def test_scans_read_one_window_of_both_parts(spark, folder, tmp_path):
    lake = str(tmp_path)
    extend_order_lake(spark, folder, lake)
    start, end = (dt.datetime(2026, m, d, 6, tzinfo=dt.timezone.utc) for m, d in ((2, 27), (3, 2)))
    got = OrderLake(spark, lake).scan(start, end).drop("order_date")
    want = whole_lake(spark, folder).where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end)))
    assert not want.isEmpty() and same(got, want)


def test_the_second_start_takes_all_waiting_files_at_once(spark, odd, tmp_path):
    records = spark.read.parquet(f"{odd}/order_events.parquet")
    records.repartition(8).write.parquet(f"{tmp_path}/order_events.parquet")
    spark.read.parquet(f"{odd}/order_lake.parquet").limit(5).write.parquet(f"{tmp_path}/order_lake.parquet")
    extend_order_lake(spark, str(tmp_path), f"{tmp_path}/lake")
    batches = [f for f in (tmp_path / "lake/checkpoint/commits").iterdir() if f.name.isdigit()]
    assert 2 <= len(batches) < 8
