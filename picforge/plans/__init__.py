"""End-to-end jobs.

Each public job takes ``(spark, tables_dir)`` — a folder holding the
catalogue extracts as ``<table>.parquet`` — plus keyword parameters whose
defaults are the production thresholds, and returns a DataFrame.  Jobs that
write files or tables do so once, into a fresh folder under the session's
``spark.checkpoint.dir``, and return what they wrote.
"""
