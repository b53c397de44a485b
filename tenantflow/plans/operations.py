"""Jobs and reports for those who run the platform: which drops to load again, and how each tenant stands."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.functions.columns import parse_day, utc_date
from tenantflow.operators import telemetry as t
from tenantflow.operators.mapping import flag
from tenantflow.operators.quality import latest_dq_run
from tenantflow.plans.inputs import bronze_orders, bronze_products, gold_products, now_utc, table
from tenantflow.plans.silver import load_table
from tenantflow.plans.telemetry import events
from tenantflow.schemas import DAY, TENANT
from tenantflow.session import work_dir


def last_load_events(events: DataFrame) -> DataFrame:
    """The last load event of each drop: its time, message and whether the load succeeded.

    An event belongs to the drop of its tenant, source table and UTC day.
    """
    source = F.regexp_extract("details", t.SOURCE_IN_DETAILS, 1)
    loads = events.where((F.col("event_type") == t.EVENT_TYPE_LOAD) & F.col("status").isin(t.SUCCESS, t.FAILED)
                         & F.col("event_time").isNotNull() & F.col("details").rlike(t.SOURCE_IN_DETAILS))
    last = F.max_by(F.struct("event_time", "message", "status"), F.struct("event_time", "event_id"))
    return loads.groupBy(source.alias("source_table"), TENANT, utc_date("event_time").alias(DAY)).agg(last.alias("last")).select(
        "source_table", TENANT, DAY, F.col("last.event_time").alias("failed_at"), "last.message", (F.col("last.status") == t.SUCCESS).alias("loaded"))


def failed_drops_reload(spark: SparkSession, root: str, now: datetime | None = None, silver: str | None = None) -> DataFrame:
    """Load the drops whose last load failed or that were never loaded into Silver; return them with the failure and their rows.

    Each drop replaces its slice as a whole, so doing it again changes nothing.
    ``silver`` holds the Silver tables and defaults to a new folder.
    """
    home, run_now = silver or work_dir(spark, "silver"), now or now_utc()
    last, done = last_load_events(events(spark, root)).checkpoint(), []
    for source, drops in (("orders", bronze_orders(spark, root)), ("products", bronze_products(spark, root))):
        own = last.where(F.col("source_table") == source).drop("source_table")
        wanted = drops.select(TENANT, F.col(DAY).alias("drop_day")).distinct().withColumn(DAY, parse_day("drop_day")).join(
            own, [TENANT, DAY], "left").where(~F.coalesce("loaded", F.lit(False))).checkpoint()
        rows = drops.join(wanted.select(TENANT, F.col("drop_day").alias(DAY)), [TENANT, DAY], "left_semi")
        slices = load_table(spark, rows, f"{home}/silver_{source}", table_name=source, source=source, now=run_now,
                            run_id=f"reload-{run_now:%Y%m%dT%H%M%S}", log_path=f"{home}/log_events")
        done.append(wanted.join(slices, [TENANT, DAY]).select(
            F.lit(source).alias("source_table"), TENANT, DAY, "failed_at", "message", F.col("row_count").alias("rows_loaded")))
    return reduce(DataFrame.union, done)


def tenant_operations_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per tenant: registration, drops, loads, data quality and Gold products.

    Each table is brought down to a row per tenant before they meet.
    """
    orders, products, gold = bronze_orders(spark, root), bronze_products(spark, root), gold_products(spark, root)
    registry = table(spark, root, "tenant_info").groupBy(F.col("TenantId").alias(TENANT)).agg(
        F.lit(True).alias("registered"), F.max(flag("IsActive")).alias("active"))
    drops = orders.select(TENANT, DAY).union(products.select(TENANT, DAY)).groupBy(TENANT).agg(F.max(parse_day(DAY)).alias("last_drop"))
    ordered = orders.groupBy(TENANT, "order_id").agg(F.lit(1)).groupBy(TENANT).agg(F.count("order_id").alias("orders"))
    live = gold.groupBy(TENANT, "product_id").agg(F.max(flag("is_active")).alias("live")).groupBy(TENANT).agg(F.count_if(
        F.col("live") & F.col("product_id").isNotNull()).alias("live_products"))
    loads = events(spark, root).where(F.col("event_type") == t.EVENT_TYPE_LOAD).groupBy(TENANT).agg(
        F.count("*").alias("loads"), F.count_if(F.col("status") == t.FAILED).alias("failed_loads"),
        F.max(F.when(F.col("status") == t.SUCCESS, F.col("event_time"))).alias("last_success_at"))
    quality = latest_dq_run(table(spark, root, "dq_results")).groupBy(F.col("tenantId").alias(TENANT)).agg(F.sum("failed_count").alias("dq_failed"))
    tenants = reduce(DataFrame.union, [part.select(TENANT) for part in (registry, drops, live)]).where(F.col(TENANT).isNotNull()).distinct()
    joined = reduce(lambda all_parts, part: all_parts.join(part, TENANT, "left"), (registry, drops, ordered, live, loads, quality), tenants)
    known = lambda name, otherwise: F.coalesce(name, F.lit(otherwise)).alias(name)
    return joined.select(TENANT, known("registered", False), known("active", False), "last_drop", known("orders", 0), known("live_products", 0),
                         known("loads", 0), known("failed_loads", 0), "last_success_at", "dq_failed")
