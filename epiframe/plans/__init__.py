"""End-to-end jobs.  Every job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``<data_dir>/<name>.parquet``).
Jobs that publish a table write a fresh snapshot under the output folder
(``epiframe.output.dir``, else under ``spark.checkpoint.dir``) and return the
published rows read back.
"""
