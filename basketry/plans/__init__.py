"""Jobs: each reads the order system's tables from a folder and runs one
report, audit or load end to end, returning its result as a DataFrame.

Every job has the signature ``job(spark, folder) -> DataFrame``.  Jobs that
write (lake rewrites, warehouse loads, store commits, streaming queries)
keep their outputs and checkpoints under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
