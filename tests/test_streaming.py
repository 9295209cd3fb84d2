"""Streams equal batch, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from basketry.operators.orders import accepted_orders
from basketry.operators.parse import lake_lines
from basketry.sources.lake import scan_lake, stream_lake
from basketry.sources.tables import replay_order_events


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write the record table as ``parts`` files in arrival (offset) order."""
    table = pq.read_table(src).sort_by([("offset", "ascending"), ("partition", "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"order_events-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture()
def split_odd(odd):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    return folder, _split(odd + "/order_events.parquet", folder, 4)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_lake_scan_ignores_files_the_stream_never_committed(spark, odd):
    out = tempfile.mkdtemp(prefix="lake-")
    stream_lake(lake_lines(replay_order_events(spark, odd)), out + "/lake", out + "/checkpoint").awaitTermination()
    day = sorted(glob.glob(out + "/lake/order_date=2*"))[-1]
    start = dt.datetime.fromisoformat(day.split("=")[1]).replace(tzinfo=dt.timezone.utc)
    window = start, start + dt.timedelta(days=1)
    before = scan_lake(spark, out + "/lake", *window).count()
    written = glob.glob(day + "/*.parquet")[0]
    shutil.copy(written, day + "/part-99999-left-behind.snappy.parquet")
    assert before > 0
    assert scan_lake(spark, out + "/lake", *window).count() == before
