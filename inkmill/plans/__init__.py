"""Predefined jobs that run on the standard tables in ``inkmill.sources.tables``.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Rerunning a streaming job with the same ``output_dir`` resumes it. A stored ``model`` is specified
either by its name in the corresponding model table or by the directory where another job saved it.
"""
