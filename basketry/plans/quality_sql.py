"""Reference SQL for the stream quality jobs that need no JSON parsing."""

OUT_OF_ORDER_EVENTS = """
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM order_events),
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM recs)
SELECT "partition", "offset", "timestamp",
       CAST(epoch_us(prior_max) - epoch_us("timestamp") AS BIGINT) AS lag_us
FROM scanned WHERE "timestamp" < prior_max
"""
