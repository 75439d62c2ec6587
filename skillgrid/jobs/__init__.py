"""Runnable jobs: each takes (spark, base) where base is the folder of stored tables.

A job reads what it needs from `<base>/<table>.parquet`, runs the operators and
returns the result DataFrame. Jobs that publish write under
`skillgrid.locations.output_root(spark)`.
"""
