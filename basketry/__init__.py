"""basketry: order analytics on Spark.

Validates and deduplicates nested JSON order events, flattens them into a
Parquet lake of priced order lines, keeps live sales metrics (orders,
revenue, average order value, unique customers, revenue per minute and top
products), loads a customer / product / order-line star schema and reports
on it.  Every operator takes and returns DataFrames built from Spark
built-ins, so Catalyst plans and runs the work; the same operators serve
batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
