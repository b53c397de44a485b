"""Incremental order loads with a lasting high-water mark per tenant.

Each day is one version of the target table: the rows it loaded and, per tenant,
what came of them and the mark reached. Both become current together, so a load
that stops neither skips nor repeats rows, and a day that is done is not loaded again.

A day also keeps the ids of the orders it left behind. Which of them the tenant never
loaded is worked out for all days together when results are read, so a load
reads no rows of earlier days.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.operators.mapping import flag
from tenantflow.plans.gold import FIRST_DAY, LAST_DAY, day_range
from tenantflow.plans.inputs import silver_orders, table
from tenantflow.schemas import DAY, TENANT
from tenantflow.session import work_dir
from tenantflow.sources.versions import current_version, publish

#: What a day's load did to a tenant's orders.
RESULTS = (StructType().add(TENANT, "string").add(DAY, "date").add("loaded", "long").add("left_behind", "long")
           .add("missing_orders", "long").add("high_water_mark", "timestamp"))
ORDER_IDS = StructType().add(TENANT, "string").add(DAY, "date").add("order_id", "long")


def _read(spark: SparkSession, path: str, kind: str, schema: StructType) -> DataFrame:
    folders = current_version(spark, path).parts.get(kind, [])
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in folders]) if folders else spark.createDataFrame([], schema)


def read_loaded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows loaded so far."""
    return _read(spark, path, "rows", schema)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """What each day's load did to each tenant with rows that day."""
    first = read_loaded(spark, path, ORDER_IDS).groupBy(TENANT, "order_id").agg(F.min(DAY).alias("_first"))
    behind = _read(spark, path, "behind", ORDER_IDS).distinct().join(first, [TENANT, "order_id"], "left")
    missing = behind.where(F.col("_first").isNull() | (F.col("_first") > F.col(DAY))).groupBy(TENANT, DAY).agg(F.count(F.lit(1)).alias("_missing"))
    # Days of older tables have their number stored.
    number = F.coalesce("missing_orders", "_missing", F.lit(0)).alias("missing_orders")
    results = _read(spark, path, "results", RESULTS).join(missing, [TENANT, DAY], "left")
    return results.select(*[number if name == "missing_orders" else name for name in RESULTS.fieldNames()])


def load_day(spark: SparkSession, drop: DataFrame, unlimited: DataFrame, path: str, day: date, watermark: str = "order_ts") -> None:
    """Load a day's rows above each tenant's mark into the table at ``path``; a day that is there already stays.

    Tenants without a mark and those in ``unlimited`` load all rows. Rows at or
    below the mark, or without a watermark, stay behind for good.
    """
    version = current_version(spark, path)
    if day.isoformat() in version.parts.get("days", []):
        return
    marks = _read(spark, path, "results", RESULTS).groupBy(TENANT).agg(F.max("high_water_mark").alias("_mark"))
    everything = unlimited.select(TENANT).distinct().withColumn("_all", F.lit(True))
    above = F.col("_all").isNotNull() | F.col("_mark").isNull() | F.coalesce(F.col(watermark) > F.col("_mark"), F.lit(False))
    judged = drop.join(marks, TENANT, "left").join(everything, TENANT, "left").withColumn("_above", above)
    run = f"{version.number + 1:012d}-{uuid.uuid4().hex[:8]}"
    judged.where("_above").select(*drop.columns).hint("rebalance").write.parquet(f"{path}/rows/{run}")

    counts = judged.groupBy(TENANT).agg(
        F.count_if("_above").alias("loaded"), F.count_if(~F.col("_above")).alias("left_behind"),
        F.greatest(F.max("_mark"), F.max(F.when(F.col("_above"), F.col(watermark)))).alias("high_water_mark"))
    counts.select(TENANT, F.lit(day).alias(DAY), "loaded", "left_behind", "high_water_mark").coalesce(1).write.parquet(f"{path}/results/{run}")
    behind = judged.where(~F.col("_above") & F.col("order_id").isNotNull())
    behind.select(TENANT, F.lit(day).alias(DAY), "order_id").write.parquet(f"{path}/behind/{run}")
    add = lambda kind, value: [*version.parts.get(kind, []), value]
    publish(spark, path, version.next(rows=add("rows", f"rows/{run}"), results=add("results", f"results/{run}"),
                                      behind=add("behind", f"behind/{run}"), days=add("days", day.isoformat())))


def watermark_load_daily(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY, path: str | None = None) -> DataFrame:
    """Load the orders of each day above the tenants' marks; return what was loaded and what the marks left behind.

    Tenants whose own orders mapping says FULL load everything. ``path`` holds
    the lasting table and defaults to a new folder.
    """
    target, staging = path or work_dir(spark, "orders_by_mark"), work_dir(spark, "silver_days")
    maps = table(spark, root, "table_mapping").where(flag("is_active") & (F.col("source_table") == "orders"))
    unlimited = maps.where("tenant_id is not null and load_strategy = 'FULL'").select(TENANT)
    rows = silver_orders(spark, root).where(F.col(DAY).between(F.lit(first), F.lit(last)))
    rows.write.partitionBy(DAY).parquet(staging)
    days = spark.read.schema(rows.schema).parquet(staging).select(*rows.columns)
    for day in day_range(first, last):
        load_day(spark, days.where(F.col(DAY) == F.lit(day)), unlimited, target, day)
    return read_results(spark, target)
