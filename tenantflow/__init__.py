"""tenantflow: multi-tenant ELT on Apache Spark.

Tenants drop daily order and product files (Bronze). tenantflow loads them
into shared Silver tables partitioned by tenant and day, checks them against
data quality rules held in a table, merges them into per-tenant dimensions
with Type 1 and Type 2 history (Gold), keeps a tenant registry, and turns the
JSON load events into operational reports.

Layout:

* ``functions`` - reusable Column expressions (day parsing, UTC dates,
  null-safe comparison, JSON event parsing).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``sources`` - readers and writers (CSV drops, partitioned Parquet tables,
  JSON event logs).
* ``plans`` - runnable jobs and reports that take ``(spark, root)``, where
  ``root`` is a folder holding the input tables as Parquet.
* ``streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
