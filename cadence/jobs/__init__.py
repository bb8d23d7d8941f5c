"""Entry points: one function of (spark, folder) per result.

Each reads the stored tables of ``folder`` (``{folder}/{name}.parquet``),
runs its plan and returns the result as a lazy DataFrame. Jobs that write
tables work in a fresh folder under the session's ``spark.checkpoint.dir``
and return what they wrote, read back.
"""
