"""Job entry points. Each is a function of ``(spark, folder)`` that runs on an export folder.

The export folder is read-only. Jobs that write use a new folder under ``spark.checkpoint.dir``
and return the data they stored there. Each job has an equivalent DuckDB query in ``sql/``.
"""
