"""Ready-to-run queries: functions of ``(spark, data_dir)`` over a directory of export tables.

Queries that write data use a fresh warehouse under ``spark.checkpoint.dir`` and return the data
written. To persist tables across runs, call :mod:`yardbook.jobs` and :mod:`yardbook.streaming`
with your own warehouse.
"""
