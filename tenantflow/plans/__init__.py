"""Runnable jobs and reports.

Each public function takes ``(spark, root)`` where ``root`` is the folder of
input tables (``<root>/<table>.parquet``), plus keyword parameters of the run
(run date, tenant, day, ...). Jobs that write put their tables in a fresh
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""
