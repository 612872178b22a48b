"""Runnable jobs, organized into one package per domain.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that publish output also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
