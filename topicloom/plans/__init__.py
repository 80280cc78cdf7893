"""Batch jobs and reports, assembled from sources and operators.

A report takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as ``<name>.parquet``. Reports that write
output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
