"""Core pipeline jobs that turn captured pages into cleaned listings, CSV files and the city report.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that write files use named
subfolders of ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
