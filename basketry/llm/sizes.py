"""Join sides that are sent whole to every executor only after a look at their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that may be sent to every executor: rows and the items of their arrays, a few dozen bytes each.
BROADCAST_VALUES = 1_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """The rows, checkpointed; broadcast in a join if they hold few enough values, else left to a shuffle."""
    rows = rows.checkpoint()
    items = (F.greatest(F.size(c), F.lit(0)) for c, kind in rows.dtypes if kind.startswith("array"))
    held = rows.agg(F.sum(sum(items, F.lit(1)))).first()[0] or 0
    return F.broadcast(rows) if held <= BROADCAST_VALUES else rows
