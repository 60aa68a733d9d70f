"""Job entry points.

Every job is a function ``job(spark, data_dir, ...)`` that reads its tables from ``data_dir`` and
returns its result as a DataFrame. Jobs that write output also take ``out_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``.
"""
